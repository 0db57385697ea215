"""Recurring series: runs of consecutive calendar months in which a match key has a payment.

A monthly payment shows up as the same (user, category, amount) key month
after month.  Grouping a key's months into runs of consecutive months gives
the series the classifier is meant to recognise, with how much of each run is
already labelled.

Scale: rows are first aggregated to one row per (key, month) with partial
aggregation before the shuffle, so a key holding a large share of all rows
reaches the window as at most one row per month it covers.  The run number
is ``month_idx - row_number()`` within the key (consecutive months share it).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recurra.operators.features import keyed
from recurra.schema import MATCH_KEY

# A run must cover at least this many consecutive months to count as a series.
MIN_MONTHS = 2


def month_of_index(idx: F.Column) -> F.Column:
    """yyyyMM from a month index (year * 12 + month - 1)."""
    return F.floor(idx / 12).cast("int") * 100 + (idx % 12).cast("int") + 1


def recurring_series(usable_rows: DataFrame, min_months: int = MIN_MONTHS) -> DataFrame:
    """One row per run of >= ``min_months`` consecutive months of a match key.

    Columns: user_id, category, amount, first_month and last_month (yyyyMM),
    months (run length), rows, labelled_recurring (rows labelled true) and
    unlabelled (rows without a label).  Repeated rows count each time.
    """
    per_month = keyed(usable_rows).groupBy(*MATCH_KEY, "month_idx").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("monthly").eqNullSafe(True)).alias("labelled_recurring"),
        F.count_if(F.col("monthly").isNull()).alias("unlabelled"))
    w = Window.partitionBy(*MATCH_KEY).orderBy("month_idx")
    runs = per_month.withColumn("_run", F.col("month_idx") - F.row_number().over(w))
    out = runs.groupBy(*MATCH_KEY, "_run").agg(
        F.min("month_idx").alias("_first"), F.max("month_idx").alias("_last"),
        F.count(F.lit(1)).cast("int").alias("months"),
        F.sum("rows").alias("rows"), F.sum("labelled_recurring").alias("labelled_recurring"),
        F.sum("unlabelled").alias("unlabelled"))
    return out.where(F.col("months") >= min_months).select(
        *MATCH_KEY, month_of_index(F.col("_first")).alias("first_month"),
        month_of_index(F.col("_last")).alias("last_month"), "months",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("labelled_recurring").cast("bigint").alias("labelled_recurring"),
        F.col("unlabelled").cast("bigint").alias("unlabelled"))


def price_changes(usable_rows: DataFrame) -> DataFrame:
    """Payments whose amount changed from one month to the next under the same words.

    A series keeps its user, category and description words; the exact-amount
    match key loses it when the price changes.  Per (user, category, words)
    and month, rows are reduced to their amount range (partial aggregation,
    so a busy key sends one row per task); a change is a month with a single
    amount whose previous calendar month also had a single, different amount.
    One row per change: user_id, category, tokens, year_month, old_amount,
    new_amount, rows (rows of the month).
    """
    key = ["user_id", "category", "tokens"]
    per_month = (keyed(usable_rows).where(F.size("tokens") > 0)
                 .groupBy(*key, "month_idx")
                 .agg(F.min("amount").alias("lo"), F.max("amount").alias("hi"), F.count(F.lit(1)).alias("rows"))
                 .where(F.col("lo") == F.col("hi")))
    prev = per_month.select(*[F.col(c).alias("p_" + c) for c in key],
                            F.col("month_idx").alias("p_month_idx"), F.col("lo").alias("old_amount"))
    cond = [per_month[c] == prev["p_" + c] for c in key] + [per_month["month_idx"] - 1 == prev["p_month_idx"]]
    j = per_month.join(prev, cond).where(F.col("lo") != F.col("old_amount"))
    return j.select(*[per_month[c] for c in key], month_of_index(per_month["month_idx"]).alias("year_month"),
                    "old_amount", F.col("lo").alias("new_amount"), F.col("rows").cast("bigint").alias("rows"))
