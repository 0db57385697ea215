"""Jobs over the stored history: typing, selection, cleaning and descriptive reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.functions import dates
from recurra.operators import history, series, stats
from recurra.schema import HISTORY_START
from recurra.session import new_work_dir
from recurra.sources import sinks
from recurra.sources.tables import expense_history


def conform_history(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, normalised history; rows without a valid yyyyMMdd date go to a quarantine table."""
    good, bad = history.split_conformed(expense_history(spark, folder))
    sinks.materialise(bad, "history_quarantine")
    return good


def history_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows per kind of defect, every reason always listed."""
    return history.quality_report(expense_history(spark, folder))


def latest_expense(spark: SparkSession, folder: str) -> DataFrame:
    """One row: the most recent conformed expense (latest date, then greatest id).

    The selection jobs use it as their default anchor so that, run without
    parameters, they serve the freshest user and month of the data.
    """
    c = history.conform(expense_history(spark, folder))
    return c.agg(F.max(F.struct("date", "id", "user_id")).alias("_l")).select(
        F.col("_l.user_id").alias("user_id"), F.col("_l.date").alias("anchor"))


def expense_source(spark: SparkSession, folder: str, user: str = "all",
                   start: str = HISTORY_START) -> DataFrame:
    """History of one user (or 'all') from ``start`` onwards, as the jobs request it."""
    return history.expense_source(expense_history(spark, folder), user, start)


def lookback_history(spark: SparkSession, folder: str, user: str | None = None,
                     anchor: str | None = None, months: int = 4) -> DataFrame:
    """A user's rows from the first day of the month ``months`` before the anchor date.

    Without a user and anchor it serves the user of the latest expense,
    anchored on that expense's date.
    """
    h = expense_history(spark, folder)
    if user is None or anchor is None:
        latest = latest_expense(spark, folder).first()
        if latest.user_id is None or latest.anchor is None:
            return history.conform(h).where(F.lit(False))
        user, anchor = latest.user_id, f"{latest.anchor:%Y%m%d}"
    return history.lookback(h, user, anchor, months)


def month_slice(spark: SparkSession, folder: str, anchor: str | None = None, offset: int = -1) -> DataFrame:
    """All users' rows of the month ``offset`` months from the anchor's month (default: the latest date)."""
    h = expense_history(spark, folder)
    if anchor is None:
        latest = latest_expense(spark, folder).first()
        if latest.anchor is None:
            return history.conform(h).where(F.lit(False))
        anchor = f"{latest.anchor:%Y%m%d}"
    return history.month_slice(h, anchor, offset)


def next_month_copy(spark: SparkSession, folder: str) -> DataFrame:
    """The latest conformed expense submitted again one month later under a new id.

    This is what a single prediction usually receives (next month's payment
    of a stored series), derived from the history by one aggregation.
    """
    c = history.conform(expense_history(spark, folder))
    latest = c.agg(F.max(F.struct("date", "id", "user_id", "amount", "category", "description")).alias("_l"))
    d = F.add_months(F.col("_l.date"), 1)
    return latest.where(F.col("_l").isNotNull()).select(
        F.concat(F.col("_l.id"), F.lit("-next")).alias("id"), F.col("_l.amount").alias("amount"),
        F.col("_l.category").alias("category"), F.date_format(d, "yyyyMMdd").alias("date"),
        F.col("_l.description").alias("description"), F.lit(None).cast("boolean").alias("monthly"),
        dates.year_month(d).cast("int").alias("yearMonth"), F.col("_l.user_id").alias("user"))


def append_expenses(spark: SparkSession, folder: str, **expense) -> DataFrame:
    """History plus one unlabelled expense; duplicates are not removed.

    ``expense`` gives the new expense's fields (expense_id, user, amount,
    category, description, date); without them the next month's copy of the
    latest stored expense is appended.
    """
    h = expense_history(spark, folder)
    if expense:
        return history.append_expense(h, **expense)
    return history.typed_history(h).unionByName(next_month_copy(spark, folder))


def duplicate_expenses(spark: SparkSession, folder: str) -> DataFrame:
    return history.duplicate_ids(expense_history(spark, folder))


def history_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Conformed history sorted by date then id, written as files and returned in order."""
    ordered = history.by_date(history.conform(expense_history(spark, folder)))
    ordered.write.mode("overwrite").parquet(new_work_dir(spark, "history_by_date"))
    return ordered


def description_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return stats.description_tokens(expense_history(spark, folder))


def vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    return stats.vocabulary(expense_history(spark, folder))


def term_counts(spark: SparkSession, folder: str) -> DataFrame:
    return stats.term_counts(expense_history(spark, folder))


def distinct_months(spark: SparkSession, folder: str) -> DataFrame:
    return stats.distinct_months(history.usable(expense_history(spark, folder)))


def label_coverage_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return stats.label_coverage_by_month(history.usable(expense_history(spark, folder)))


def top_match_keys(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    return stats.top_match_keys(history.usable(expense_history(spark, folder)), k)


def approx_vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    return stats.approx_vocabulary_size(expense_history(spark, folder))


def approx_users_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return stats.approx_users_by_month(history.usable(expense_history(spark, folder)))


def unlabelled_backlog(spark: SparkSession, folder: str) -> DataFrame:
    return stats.unlabelled_backlog(history.usable(expense_history(spark, folder)))


def recurring_series(spark: SparkSession, folder: str, min_months: int = series.MIN_MONTHS) -> DataFrame:
    """Runs of consecutive months in which a (user, category, amount) key has a payment."""
    return series.recurring_series(history.usable(expense_history(spark, folder)), min_months)


def price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Months where a payment kept its words and category but changed its amount."""
    return series.price_changes(history.usable(expense_history(spark, folder)))
