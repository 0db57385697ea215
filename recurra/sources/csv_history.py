"""History exports as CSV: parsing CSV bodies and writing/reading CSV files exactly.

Layout: a header ``,id,amount,category,date,description,monthly,yearMonth,user``
(an unnamed index column first), comma separators, double-quoted fields that
may hold commas, quotes (doubled) and line breaks, an empty field for null,
``""`` for an empty string and ``True``/``False`` labels.

Every field is read as text and cast explicitly, never inferred, so ids such
as ``000001234`` and texts such as ``NA`` survive unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.schema import EXPENSE_COLUMNS

# One CSV record: unquoted runs and quoted fields (which may span lines), up to a line break.
RECORD_PATTERN = r'(?:[^"\r\n]++|"(?:[^"]++|"")*+")++'

# A quoted empty field is read as this marker and turned into an empty string,
# so that it stays distinct from an unquoted empty field (null).
_EMPTY_MARK = "\u0001empty\u0001"

_FIELDS = ["index"] + EXPENSE_COLUMNS
_TEXT_SCHEMA = ", ".join(f"`f{i}` STRING" for i in range(len(_FIELDS)))
_CSV_READ = {"escape": '"', "quote": '"', "emptyValue": _EMPTY_MARK, "nullValue": "",
             "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "mode": "PERMISSIVE"}


def _text(c: Column) -> Column:
    return F.when(c == F.lit(_EMPTY_MARK), F.lit("")).otherwise(c)


def parse_bodies(files: DataFrame) -> DataFrame:
    """One typed row per CSV record of each file body (header-only bodies give no rows).

    Columns are located by the header's names; the unnamed first column is the row index.
    """
    recs = files.select("file_id", F.regexp_extract_all("body", F.lit(RECORD_PATTERN), 0).alias("_recs"))
    header = F.from_csv(F.element_at("_recs", 1), _TEXT_SCHEMA, _CSV_READ)
    hdr = F.array(*[header[f"f{i}"] for i in range(len(_FIELDS))])
    rows = recs.select("file_id", hdr.alias("_hdr"),
                       F.posexplode(F.slice("_recs", 2, F.greatest(F.size("_recs") - 1, F.lit(0))))
                       .alias("_pos", "_rec"))
    parsed = rows.select("file_id", "_hdr", (F.col("_pos") + 1).cast("int").alias("record"),
                         F.from_csv("_rec", _TEXT_SCHEMA, _CSV_READ).alias("_r"))
    vals = F.array(*[parsed["_r"][f"f{i}"] for i in range(len(_FIELDS))])
    fields = {name: _text(F.try_element_at(vals, F.array_position("_hdr", name).cast("int")))
              for name in EXPENSE_COLUMNS}
    index_text = _text(F.element_at(vals, 1))
    monthly = fields["monthly"]
    return parsed.select(
        "file_id", "record",
        index_text.try_cast("bigint").alias("row_index"),
        fields["id"].alias("id"),
        fields["amount"].try_cast("double").alias("amount"),
        fields["category"].alias("category"),
        fields["date"].alias("date"),
        fields["description"].alias("description"),
        F.when(monthly == "True", F.lit(True)).when(monthly == "False", F.lit(False))
        .otherwise(F.lit(None).cast("boolean")).alias("monthly"),
        fields["yearMonth"].try_cast("int").alias("year_month"),
        fields["user"].alias("user"))


def write_history_csv(history: DataFrame, path: str) -> None:
    """Writes expense rows as CSV files in the export layout (no whitespace trimming)."""
    out = history.select(
        F.monotonically_increasing_id().cast("string").alias(""),
        "id", F.col("amount").cast("string").alias("amount"), "category", "date", "description",
        F.when(F.col("monthly"), F.lit("True")).when(~F.col("monthly"), F.lit("False")).alias("monthly"),
        F.col("yearMonth").cast("string").alias("yearMonth"), "user")
    (out.write.mode("overwrite")
     .option("header", True).option("quote", '"').option("escape", '"')
     .option("nullValue", "").option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_history_csv(spark: SparkSession, path: str) -> DataFrame:
    """Reads CSV files in the export layout back into the eight typed expense columns."""
    raw = (spark.read.schema(_TEXT_SCHEMA)
           .options(header="true", multiLine="true", **_CSV_READ)
           .csv(path))
    f = {name: _text(F.col(f"f{i + 1}")) for i, name in enumerate(EXPENSE_COLUMNS)}
    monthly = f["monthly"]
    return raw.select(
        f["id"].alias("id"),
        f["amount"].try_cast("double").alias("amount"),
        f["category"].alias("category"),
        f["date"].alias("date"),
        f["description"].alias("description"),
        F.when(monthly == "True", F.lit(True)).when(monthly == "False", F.lit(False))
        .otherwise(F.lit(None).cast("boolean")).alias("monthly"),
        f["yearMonth"].try_cast("int").alias("yearMonth"),
        f["user"].alias("user"))
