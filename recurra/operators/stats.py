"""Descriptive statistics over the history: words, months, labels and match keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recurra.functions import text
from recurra.operators import features as fx
from recurra.schema import LAGS, MATCH_KEY


def description_tokens(history: DataFrame) -> DataFrame:
    """Every stored row's word set and its size (bad dates and repeats included)."""
    t = text.tokens("description")
    return history.select("id", t.alias("tokens"), F.size(t).alias("n_tokens"))


def vocabulary(history: DataFrame) -> DataFrame:
    """Distinct words over all descriptions (map-side distinct before the shuffle)."""
    return history.select(F.explode(text.tokens("description")).alias("token")).distinct()


def term_counts(history: DataFrame) -> DataFrame:
    """Per word: rows containing it and total occurrences, without per-row identifiers.

    Each row becomes its distinct words with their occurrence counts (one sort
    per row), and the counts are summed per word with partial aggregation.
    """
    freq = (history.select(text.sorted_words("description").alias("_s"))
            .select("_s", text.run_starts("_s").alias("_b"))
            .select(F.inline(text.word_runs("_s", "_b"))))
    return freq.groupBy("token").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("n").cast("bigint").alias("occurrences"))


def distinct_months(usable_rows: DataFrame) -> DataFrame:
    """Months present with their row counts, ascending."""
    return (usable_rows.groupBy("year_month").agg(F.count(F.lit(1)).alias("rows"))
            .orderBy("year_month"))


def label_coverage_by_month(usable_rows: DataFrame) -> DataFrame:
    m = F.col("monthly")
    return usable_rows.groupBy("year_month").agg(
        F.count_if(m.eqNullSafe(True)).alias("monthly_true"),
        F.count_if(m.eqNullSafe(False)).alias("monthly_false"),
        F.count_if(m.isNull()).alias("unlabelled"))


def top_match_keys(usable_rows: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` largest match keys with their months, peak month and lag pair count.

    ``pairs`` sums rows(m) * rows(m - lag) over months and lags 1..4: the work
    a pairwise comparison would do, computed from per-month counts only.
    """
    per_month = fx.keyed(usable_rows).groupBy(*MATCH_KEY, "month_idx").agg(F.count(F.lit(1)).alias("cnt"))
    earlier = per_month.select(*[F.col(c).alias("e_" + c) for c in MATCH_KEY],
                               F.col("month_idx").alias("e_m"), F.col("cnt").alias("e_cnt"))
    lagged = per_month.withColumn("lag", F.explode(F.sequence(F.lit(1), F.lit(LAGS))))
    cond = [lagged[c] == earlier["e_" + c] for c in MATCH_KEY] + [
        (lagged["month_idx"] - lagged["lag"]) == earlier["e_m"]]
    pairs = (lagged.join(earlier, cond)
             .groupBy(*[lagged[c] for c in MATCH_KEY])
             .agg(F.sum(lagged["cnt"] * earlier["e_cnt"]).alias("pairs")))
    per_key = per_month.groupBy(*MATCH_KEY).agg(
        F.sum("cnt").alias("rows"), F.count(F.lit(1)).alias("months"), F.max("cnt").alias("peak"))
    ranked = per_key.join(pairs, MATCH_KEY, "left").select(
        *MATCH_KEY, "rows", "months", "peak", F.coalesce("pairs", F.lit(0)).cast("bigint").alias("pairs"))
    # A top-k report: the limit is the feature (Spark plans it as a partial top-k per task).
    return ranked.orderBy(F.col("rows").desc(), *[F.col(c).asc() for c in MATCH_KEY]).limit(k)


def approx_vocabulary_size(history: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct words (relative sd ``rsd``)."""
    words = history.select(F.explode(text.tokens("description")).alias("token"))
    return words.agg(F.approx_count_distinct("token", rsd).cast("double").alias("tokens"))


def approx_users_by_month(usable_rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    return usable_rows.groupBy("year_month").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("users"))


def unlabelled_backlog(usable_rows: DataFrame) -> DataFrame:
    return (usable_rows.where(F.col("monthly").isNull()).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("unlabelled"), F.min("year_month").alias("first_month"),
                 F.max("year_month").alias("last_month")))

