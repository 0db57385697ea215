"""Preparing stored expenses: typing, normalising, selecting and cleaning history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recurra.functions import dates, text
from recurra.schema import EXPENSE_COLUMNS, EXPENSE_SCHEMA, HISTORY_START


def _require_columns(df: DataFrame, names: list[str]) -> None:
    # A missing ``user`` column would silently resolve to current_user() in SQL.
    missing = [c for c in names if c not in df.columns]
    if missing:
        raise ValueError(f"history is missing columns {missing}")


def typed_history(raw: DataFrame, keep: list[str] | tuple = ()) -> DataFrame:
    """The eight expense columns with their declared types (and ``keep``); an absent label becomes null."""
    _require_columns(raw, ["id", "amount", "category", "date", "description", "user"])
    cols = []
    for f in EXPENSE_SCHEMA.fields:
        if f.name in raw.columns:
            cols.append(F.col(f"`{f.name}`").cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return raw.select(*cols, *keep)


def _conformed_columns(date: Column) -> list[Column]:
    return [
        F.col("id"),
        F.col("user").alias("user_id"),
        F.nanvl(F.col("amount"), F.lit(None).cast("double")).alias("amount"),
        F.col("category"),
        date.alias("date"),
        F.dayofmonth(date).alias("day"),
        dates.year_month(date).alias("year_month"),
        dates.month_index(date).alias("month_idx"),
        F.col("description"),
        text.tokens("description").alias("tokens"),
        F.col("monthly"),
    ]


def split_conformed(history: DataFrame, keep_raw: bool = False, keep: list[str] | tuple = ()) -> tuple[DataFrame, DataFrame]:
    """(conformed rows, quarantined rows with a reason).

    A row is usable when its date is a valid calendar date written as eight
    digits yyyyMMdd.  The stored yearMonth is ignored and recomputed from the
    date.  Repeated rows stay.  With ``keep_raw`` the stored row is kept as a
    struct column ``raw`` (for writing results back onto the stored rows);
    ``keep`` names further columns that usable rows keep.
    """
    h = typed_history(history, keep).withColumn("_date", dates.parse_date("date"))
    raw = [raw_row().alias("raw")] if keep_raw else []
    good = h.where(F.col("_date").isNotNull()).select(*_conformed_columns(F.col("_date")), *raw, *keep)
    bad = (h.where(F.col("_date").isNull())
           .withColumn("reason", F.when(F.col("date").isNull(), F.lit("date_null"))
                       .otherwise(F.lit("date_invalid")))
           .select(*EXPENSE_COLUMNS, "reason"))
    return good, bad


def raw_row() -> Column:
    """The eight stored columns as one struct value (nulls and NaN compare equal in joins)."""
    return F.struct(*[F.col(f"`{c}`") for c in EXPENSE_COLUMNS])


def conform(history: DataFrame, keep_raw: bool = False, keep: list[str] | tuple = ()) -> DataFrame:
    """Typed, normalised expense rows (rows without a usable date are set aside)."""
    return split_conformed(history, keep_raw, keep)[0]


def since(conformed: DataFrame, start: str = HISTORY_START) -> DataFrame:
    """Rows dated on or after ``start`` (yyyyMMdd); there is no upper bound."""
    return conformed.where(F.col("date") >= F.to_date(F.lit(start), "yyyyMMdd"))


def stored_on_or_after(history: DataFrame, start: str) -> DataFrame:
    """Stored rows whose date text is not below ``start`` (yyyyMMdd), as a pushed-down scan filter.

    For text of eight digits, string order is date order, so every valid date
    on or after ``start`` passes; rows it drops are earlier or badly dated and
    would be set aside anyway.  Parquet skips row groups whose date range lies
    before ``start``.
    """
    return history.where(F.col("date") >= F.lit(start))


def usable(history: DataFrame, start: str = HISTORY_START, keep_raw: bool = False) -> DataFrame:
    """The rows the feature build walks through: conformed and dated from ``start`` on."""
    return since(conform(stored_on_or_after(history, start), keep_raw), start)


def for_user(conformed: DataFrame, user: str | None) -> DataFrame:
    """Restricts to one user (exact match); ``'all'`` or None keeps everyone."""
    if user is None or user == "all":
        return conformed
    return conformed.where(F.col("user_id") == F.lit(user))


def expense_source(history: DataFrame, user: str = "all", start: str = HISTORY_START) -> DataFrame:
    """History of one user, or of all users, from ``start`` onwards."""
    return for_user(since(conform(stored_on_or_after(history, start)), start), user)


def lookback(history: DataFrame, user: str, anchor: str, months: int = 4) -> DataFrame:
    """A user's rows from the first day of the month ``months`` before the anchor's month."""
    start = month_start_text(anchor, -months)
    return for_user(since(conform(stored_on_or_after(history, start)), start), user)


def month_start_text(anchor: str, offset: int) -> str:
    """First day (yyyyMMdd) of the month ``offset`` months after the anchor's month."""
    year, month = divmod(int(anchor[:4]) * 12 + int(anchor[4:6]) - 1 + offset, 12)
    return f"{year:04}{month + 1:02}01"


def month_slice(history: DataFrame, anchor: str, offset: int) -> DataFrame:
    """Rows of the calendar month ``offset`` months after the anchor's month (negative: before).

    Both ends of the month reach the scan as filters on the date text.
    """
    start, end = month_start_text(anchor, offset), month_start_text(anchor, offset + 1)
    stored = stored_on_or_after(history, start).where(F.col("date") < F.lit(end))
    return since(conform(stored), start)


def append_expense(history: DataFrame, expense_id: str, user: str, amount: float,
                   category: str, description: str, date: str) -> DataFrame:
    """History plus one unlabelled expense; nothing is removed or merged."""
    spark = history.sparkSession
    row = spark.createDataFrame(
        [(expense_id, float(amount) if amount is not None else None, category, date, description,
          None, int(date[:6]) if date and date[:6].isdigit() else None, user)],
        EXPENSE_SCHEMA)
    return typed_history(history).unionByName(row)


def by_date(conformed: DataFrame) -> DataFrame:
    """Conformed history in ascending date, then id (code-point) order."""
    return conformed.orderBy(F.col("date").asc(), F.col("id").asc())


def _row_fingerprint() -> Column:
    """One value per distinct stored row over all eight columns (nulls equal, NaN equal)."""
    return raw_row()


def duplicate_ids(history: DataFrame) -> DataFrame:
    """Ids stored more than once, how many distinct versions they have, and label conflicts.

    Two aggregations keyed by id (then by id and row) with map-side combining;
    a heavily repeated id costs one partial count per task, never a list.
    """
    h = typed_history(history)
    per_version = h.groupBy("id", _row_fingerprint().alias("_row")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max(F.col("monthly").eqNullSafe(True).cast("int")).alias("_t"),
        F.max(F.col("monthly").eqNullSafe(False).cast("int")).alias("_f"))
    return (per_version.groupBy("id")
            .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("versions"),
                 ((F.max("_t") == 1) & (F.max("_f") == 1)).alias("label_conflict"))
            .where(F.col("rows") >= 2)
            .select("id", "rows", "versions", "label_conflict"))


QUALITY_REASONS = ["date_null", "date_invalid", "before_2010", "amount_null", "amount_nan",
                   "category_null", "description_null", "no_tokens", "year_month_mismatch",
                   "label_null", "duplicate_row", "duplicate_id"]


def quality_report(history: DataFrame) -> DataFrame:
    """Row counts per kind of defect; every reason is always present."""
    h = typed_history(history)
    d = dates.parse_date("date")
    ym = dates.year_month(d)
    n_tokens = F.size(text.tokens("description"))
    per_row = h.agg(
        F.count_if(F.col("date").isNull()).alias("date_null"),
        F.count_if(F.col("date").isNotNull() & d.isNull()).alias("date_invalid"),
        F.count_if(d < F.to_date(F.lit(HISTORY_START), "yyyyMMdd")).alias("before_2010"),
        F.count_if(F.col("amount").isNull()).alias("amount_null"),
        F.count_if(F.isnan("amount")).alias("amount_nan"),
        F.count_if(F.col("category").isNull()).alias("category_null"),
        F.count_if(F.col("description").isNull()).alias("description_null"),
        F.count_if(F.col("description").isNotNull() & (n_tokens == 0)).alias("no_tokens"),
        F.count_if(d.isNotNull() & (F.col("yearMonth").isNull() | (F.col("yearMonth") != ym)))
        .alias("year_month_mismatch"),
        F.count_if(F.col("monthly").isNull()).alias("label_null"),
    )
    row_reasons = QUALITY_REASONS[:-2]
    stacked = ", ".join(f"'{r}', CAST({r} AS BIGINT)" for r in row_reasons)
    counts = per_row.selectExpr(f"stack({len(row_reasons)}, {stacked}) AS (reason, rows)")
    # Surplus copies: rows minus distinct rows, summed per group as (copies - 1).
    dup_rows = (h.groupBy(_row_fingerprint().alias("_row")).count()
                .agg(F.sum(F.col("count") - 1).alias("rows"))
                .select(F.lit("duplicate_row").alias("reason"),
                        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")))
    dup_ids = (h.groupBy("id").count()
               .agg(F.sum(F.col("count") - 1).alias("rows"))
               .select(F.lit("duplicate_id").alias("reason"),
                       F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")))
    return counts.unionByName(dup_rows).unionByName(dup_ids)
