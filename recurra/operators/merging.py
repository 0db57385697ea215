"""Which of several records of an expense counts.

An expense is known from the stored history and from answers of the expenses API. A record keeps
where it came from (``fetched_at``, ``fetch_id`` and ``position`` in the answer; null if it was
stored), so the winner is the greatest record under one order. Merging is thus free of order: records
can be added one by one, in any grouping, late or twice, with the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recurra.functions import dates
from recurra.schema import EXPENSE_COLUMNS

#: Where a record came from; all null for stored expenses.
ORIGIN = {"fetched_at": "timestamp", "fetch_id": "bigint", "position": "int"}
RECORD_COLUMNS = [*EXPENSE_COLUMNS, *ORIGIN]

# From the most to the least important: the latest answer wins over older ones and over stored
# expenses; of these, a labelled one wins, then the greatest values (nulls lowest, true over false).
_ORDER = ["fetched", *ORIGIN, "labelled", "description", "amount", "category", "date", "user", "monthly"]


def with_origin(expenses: DataFrame) -> DataFrame:
    """Expenses with the columns of their origin, null where they have none; other columns are dropped."""
    return expenses.select(*EXPENSE_COLUMNS, *[(F.col(c) if c in expenses.columns else F.lit(None)).cast(t).alias(c)
                                               for c, t in ORIGIN.items()])


def fetched(elements: DataFrame) -> DataFrame:
    """Elements of API answers (``responses.flatten``) as records."""
    return with_origin(elements.withColumnRenamed("year_month", "yearMonth"))


def latest(rows: DataFrame, per_answer: bool = False) -> DataFrame:
    """One record per id, the one that counts. Records without an id are left out; NaN amounts become null.

    A single aggregation keyed by id takes the greatest record, so an id that is stored or fetched
    very often costs one partial maximum per task. With ``per_answer`` it is one record per id and
    time of arrival: all that is needed to tell what counted at any time.
    """
    best = _greatest(rows, "id", *(["fetched_at"] if per_answer else []))
    return best.select(*_values(RECORD_COLUMNS))


def _greatest(rows: DataFrame, *by: str) -> DataFrame:
    """The greatest record of each group, as ``_b``."""
    marked = rows.where(F.col("id").isNotNull()).withColumns(
        {"fetched": F.col("position").isNotNull(), "labelled": F.col("monthly").isNotNull(),
         "amount": F.nanvl("amount", F.lit(None).cast("double"))})
    return marked.groupBy(*by).agg(F.max(F.struct(*_ORDER)).alias("_b"))


def _values(columns: list[str]) -> list[Column]:
    return [F.col("id") if c == "id" else dates.valid_year_month("_b.date").alias(c) if c == "yearMonth"
            else F.col(f"_b.{c}") for c in columns]


def timeline(rows: DataFrame) -> DataFrame:
    """Every version of each expense and the time in which it was the one that counted.

    Adds ``version`` (from 1 per id), ``valid_from`` (the arrival that began it, null if it was
    stored) and ``valid_to`` (the arrival that ended it, null if it still counts). An answer that
    confirms the current values begins no version; values that come back later do.
    """
    by_time = Window.partitionBy("id").orderBy(F.col("fetched_at").asc_nulls_first())
    values = F.struct(*[c for c in EXPENSE_COLUMNS if c != "id"])
    changed = latest(rows, per_answer=True).withColumn("_before", F.lag(values).over(by_time)).withColumn(
        "_first", F.row_number().over(by_time) == 1).where(F.col("_first") | ~F.col("_before").eqNullSafe(values))
    return changed.select(*EXPENSE_COLUMNS, F.row_number().over(by_time).alias("version"), F.col("fetched_at").alias("valid_from"),
                          F.lead("fetched_at").over(by_time).alias("valid_to"))


def steps(before: DataFrame, answers: DataFrame) -> DataFrame:
    """The versions that expenses go through while answers are merged into ``before`` one by one.

    Answers count in the order of (fetched_at, fetch_id), whatever ``before`` has merged already. Adds
    ``began`` and ``ended``, the answers (as such a pair) that began and ended a version: null where it
    stood before all of them, or still stands. An answer that changes no value of an id begins no version.
    """
    answer = F.struct("fetched_at", "fetch_id")
    # Each id's records come together once, for all steps below.
    records = before.withColumn("began", F.when(F.lit(False), answer)).unionByName(answers.withColumn("began", answer)).repartition("id")
    in_turn = Window.partitionBy("id").orderBy(F.col("began").asc_nulls_first())
    counted = _greatest(records, "id", "began").withColumn("_b", F.max("_b").over(in_turn)).select(*_values(EXPENSE_COLUMNS), "began")
    values = F.struct(*[c for c in EXPENSE_COLUMNS if c != "id"])
    changed = counted.withColumn("_before", F.lag(values).over(in_turn)).withColumn("_first", F.row_number().over(in_turn) == 1)
    return changed.where(F.col("_first") | ~F.col("_before").eqNullSafe(values)).select(
        *EXPENSE_COLUMNS, "began", F.lead("began").over(in_turn).alias("ended"))
