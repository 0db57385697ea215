"""Tables and intermediate results of the corpus operators."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator
from contextvars import ContextVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from recurra.session import new_work_dir

#: Text that one step holds at a time in a Python worker.
SLICE_BYTES = 4 << 20


#: Folders written by `stored` within the innermost `settled`.
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write a result to the shared work folder and read it back, so that later steps start there."""
    path = new_work_dir(df.sparkSession, job)
    df.write.parquet(path)
    if (written := _written.get()) is not None:
        written.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def settled(spark: SparkSession, job: str, make: Callable[[], DataFrame]) -> DataFrame:
    """Store what `make` returns and free the disks of what it took to get there.

    Intermediate tables that `make` stored are deleted. Shuffle files go once the driver has collected
    the plans that used them, so that is asked for here, too.
    """
    token = _written.set([])
    try:
        out = stored(make(), job)
        *between, _ = _written.get()
    finally:
        _written.reset(token)
    for path in between:
        place = spark._jvm.org.apache.hadoop.fs.Path(path)
        place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(place, True)
    gc.collect()
    spark._jvm.System.gc()
    return out


def slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of a piece stay near SLICE_BYTES; a longer text is a piece alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        start = held = 0
        for i, size in enumerate(sizes.tolist()):
            if held and held + size > SLICE_BYTES:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        if len(sizes) > start:
            yield batch.slice(start)
