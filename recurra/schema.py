"""Schemas, feature names and fixed constants shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight columns of a stored expense, as the expense service delivers them.
EXPENSE_COLUMNS = ["id", "amount", "category", "date", "description", "monthly", "yearMonth", "user"]

EXPENSE_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("category", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("monthly", T.BooleanType()),
    T.StructField("yearMonth", T.IntegerType()),
    T.StructField("user", T.StringType()),
])

# The conformed form every job works on (see operators.history.conform).
CONFORMED_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("category", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("year_month", T.IntegerType()),
    T.StructField("month_idx", T.IntegerType()),
    T.StructField("description", T.StringType()),
    T.StructField("tokens", T.ArrayType(T.StringType())),
    T.StructField("monthly", T.BooleanType()),
])
CONFORMED_COLUMNS = [f.name for f in CONFORMED_SCHEMA.fields]

# The match key: an earlier expense matches when all three are equal and non-null.
MATCH_KEY = ["user_id", "category", "amount"]

# Earliest date the training, scoring and batch jobs read (yyyyMMdd).
HISTORY_START = "20100101"

# Number of earlier calendar months an expense is compared with.
LAGS = 4

# Per-lag flag names, in model order.
LAG_FLAGS = ["sacsw1", "sacsw2", "sacsw3m", "sac1", "sac2m", "sacd", "sacd3"]

# Categories with their own indicator column, in model order (compared exactly).
FLAG_CATEGORIES = ["SUPERMERCATO", "FOOD", "VIAGGI", "PALESTRA", "SALUTE", "XMAS"]


def lag_feature_names(lags: int = LAGS) -> list[str]:
    return [f"{flag}_m{k}" for k in range(1, lags + 1) for flag in LAG_FLAGS]


def category_feature_names() -> list[str]:
    return [f"category_{c}" for c in FLAG_CATEGORIES]


# The 35 model inputs in model order: 28 lag flags, sesm, six category flags.
FEATURE_NAMES = lag_feature_names() + ["sesm"] + category_feature_names()

# Raw tables of the expense service, with the types the jobs read them as.
PREDICTION_REQUEST_SCHEMA = T.StructType([
    T.StructField("correlationId", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("user", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("description", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("online", T.BooleanType()),
    T.StructField("received_at", T.TimestampType()),
])

BATCH_REQUEST_SCHEMA = T.StructType([
    T.StructField("correlationId", T.StringType()),
    T.StructField("user", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

RESPONSE_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("user", T.StringType()),
    T.StructField("date_gte", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

HISTORY_FILE_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

MODEL_TERMS_SCHEMA = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("weight", T.DoubleType()),
])

TABLE_SCHEMAS = {
    "expense_history": EXPENSE_SCHEMA,
    "prediction_requests": PREDICTION_REQUEST_SCHEMA,
    "batch_requests": BATCH_REQUEST_SCHEMA,
    "expense_responses": RESPONSE_SCHEMA,
    "history_files": HISTORY_FILE_SCHEMA,
    "model_terms": MODEL_TERMS_SCHEMA,
}
