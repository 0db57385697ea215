"""Reading the stored tables with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.operators import merging
from recurra.schema import EXPENSE_COLUMNS, TABLE_SCHEMAS
from recurra.sources.versions import HistoryTable


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Reads ``<folder>/<name>.parquet`` and casts it to the table's declared schema.

    Columns are selected by name, so extra stored columns are dropped and the
    column order is always the declared one.
    """
    df = spark.read.parquet(table_path(folder, name))
    schema = TABLE_SCHEMAS.get(name)
    if schema is None:
        return df
    present = set(df.columns)
    cols = []
    for f in schema.fields:
        if f.name in present:
            cols.append(F.col(f"`{f.name}`").cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def history_records(spark: SparkSession, folder: str) -> DataFrame:
    """The stored expenses with their origins: the current version where the folder holds versions, else the plain table."""
    table = HistoryTable(spark, folder)
    version = table.current()
    return table.records(version) if version else merging.with_origin(read_table(spark, folder, "expense_history"))


def expense_history(spark: SparkSession, folder: str) -> DataFrame:
    """The stored expenses, as the last job that replaced the folder's history left them."""
    return history_records(spark, folder).select(*EXPENSE_COLUMNS)
