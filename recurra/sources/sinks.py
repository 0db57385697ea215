"""Writing stage outputs: tables, models and update messages."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from recurra.functions import flags
from recurra.session import new_work_dir


def write_table(df: DataFrame, path: str, mode: str = "overwrite", fmt: str = "parquet") -> None:
    df.write.mode(mode).format(fmt).save(path)


def materialise(df: DataFrame, job: str) -> DataFrame:
    """Writes ``df`` as a table in a fresh folder of the shared work root and reads it back.

    This is how the jobs hand stage outputs on: the written table cuts the
    lineage (a lost executor recomputes from the table, not from the raw
    history) and is the stage output the run leaves behind.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, job)
    write_table(df, path)
    return spark.read.parquet(path)


def update_messages(predictions: DataFrame, correlation_id: str) -> DataFrame:
    """(key, value) messages setting each predicted expense's monthly flag."""
    from pyspark.sql import functions as F
    return predictions.select(
        F.col("id").alias("key"),
        flags.update_message(F.lit(correlation_id), F.col("id"), F.col("occurs_monthly") == 1).alias("value"))


@dataclass(frozen=True)
class MessageSink:
    """Where messages go: any format that Spark writes, with its options.

    File formats take ``path``. Others, such as ``kafka``, take what they need as options; key and
    value are text, as message brokers expect.
    """
    format: str = "json"
    path: str | None = None
    options: dict[str, str] = field(default_factory=dict)

    def write(self, messages: DataFrame, mode: str = "append") -> None:
        writer = messages.write.format(self.format).mode(mode).options(**self.options)
        writer.save(self.path) if self.path else writer.save()


def publish_updates(spark: SparkSession, predictions: DataFrame, correlation_id: str,
                    sink: MessageSink | None = None) -> DataFrame:
    """Publishes one update message per prediction and returns the messages."""
    messages = update_messages(predictions, correlation_id)
    (sink or MessageSink(path=new_work_dir(spark, "update_events"))).write(messages)
    return messages
