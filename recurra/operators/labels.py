"""Labels that most of their own series contradicts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recurra.operators.features import by_key_size, sharing, with_peers
from recurra.operators.matching import first_shared
from recurra.schema import LAGS, MATCH_KEY

#: What a row's neighbours depend on.
_SERIES = [*MATCH_KEY, "month_idx", "tokens"]


def suspect_labels(usable_rows: DataFrame) -> DataFrame:
    """Labelled rows whose neighbours mostly have the other label: id, monthly, agree, disagree.

    Neighbours are labelled rows with the same match key that share a word and lie one to four months
    before or after. Those of keys with few rows are compared directly. Rows of busy keys are never paired:
    those of a key and month with equal words are one set with two counts, each pair of sets that share a
    word meets once, and either side gets the other's counts.
    """
    quiet, busy = by_key_size(usable_rows.where(F.col("monthly").isNotNull() & (F.size("tokens") > 0)).select("id", "monthly", *_SERIES))
    near = F.filter("peers", lambda p: F.abs(p["month_idx"] - F.col("month_idx")).between(1, LAGS))
    direct = with_peers(quiet, ["id", "monthly", "month_idx", "tokens"]).withColumn("near", near).withColumn("near", sharing("near"))
    agreeing = F.size(F.filter("near", lambda p: p["monthly"] == F.col("monthly"))).cast("bigint")
    return _suspects(busy).unionByName(direct.select("id", "monthly", agreeing.alias("agree"), (F.size("near") - agreeing).alias("disagree"))
                                       .where("disagree > agree"))


def _suspects(rows: DataFrame) -> DataFrame:
    sets = rows.groupBy(*_SERIES).agg(F.count_if("monthly").alias("yes"), F.count_if(~F.col("monthly")).alias("no"))
    later = sets.select("*", F.explode("tokens").alias("word")).withColumn(
        "lag", F.explode(F.sequence(F.lit(1), F.lit(LAGS))))
    earlier = sets.select(*[F.col(c).alias(f"e_{c}") for c in sets.columns], F.explode("tokens").alias("e_word"))
    same = [F.col(c) == F.col(f"e_{c}") for c in [*MATCH_KEY, "word"]] + [F.col("month_idx") - F.col("lag") == F.col("e_month_idx")]
    pairs = later.join(earlier, reduce(Column.__and__, same)).where(first_shared(F.col("tokens"), F.col("e_tokens")) == F.col("word"))
    votes = pairs.select(*MATCH_KEY, F.explode(F.array(
        F.struct("month_idx", "tokens", F.col("e_yes").alias("yes"), F.col("e_no").alias("no")),
        F.struct(F.col("e_month_idx").alias("month_idx"), F.col("e_tokens").alias("tokens"), "yes", "no"))).alias("v")).select(*MATCH_KEY, "v.*")
    votes = votes.groupBy(*_SERIES).agg(F.sum("yes").alias("yes"), F.sum("no").alias("no"))
    agree, disagree = F.when(F.col("monthly"), F.col("yes")).otherwise(F.col("no")), F.when(F.col("monthly"), F.col("no")).otherwise(F.col("yes"))
    return rows.join(votes, _SERIES).select("id", "monthly", agree.alias("agree"), disagree.alias("disagree")).where("disagree > agree")
