"""The 35 recurring-payment features, computed for all users in one plan.

For a target expense ``t`` and a lag ``k`` in 1..4, its match set ``M`` holds
the expenses with ``t``'s user, category and amount (all non-null, exactly
equal) in the calendar month ``k`` months before ``t``'s.  With ``n = |M|`` and
``s`` the rows of ``M`` sharing a word with ``t``:

==========  ===========================================================
sacsw1      n = 1 and s = 1
sacsw2      s = 2
sacsw3m     s >= 3
sac1        n = 1 and s = 0
sac2m       n >= 2 and s = 0
sacd        some row of M falls on t's day of month
sacd3       not sacd, min day of M <= day + 3 and max day of M >= day - 3
==========  ===========================================================

``sesm`` is 1 when another target row with ``t``'s key and month shares a
word, and ``category_V`` marks six categories.  Every flag is 0 or 1, never
null.

How it scales
-------------
Most keys have a few payments: their rows are brought together by one shuffle
and compared directly, at most FEW_ROWS with each.  A key may also hold a third
of all rows (a shared family account paying the same amount every day).  The
rows of such busy keys are never paired or gathered; the plan only ever joins a
target with aggregates of bounded size:

* a day histogram per (key, month), built from 31 fixed day counters, giving
  ``n``, ``sacd`` and ``sacd3``;
* per (key, month, word): row counts (for ``sesm``) and the first four classes
  ``(id, words, count)`` containing the word: of the smallest ids if one may be
  excluded, else of the first word sets, whatever their ids.
  The flags only need ``min(s, 3)``; if a word's list is cut, its four classes
  already give three rows sharing the word (even after excluding one id), and
  otherwise the lists are complete, so ``min(s, 3)`` is exact.  The cut is a
  ``dense_rank`` filter, which Spark evaluates partially before the shuffle.

Their targets are first collapsed to distinct profiles (key, month, day, words),
so repeated rows and repeated payments are featurised once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recurra.functions import flags
from recurra.schema import FEATURE_NAMES, LAG_FLAGS, LAGS, MATCH_KEY

# Columns that fully determine a target's features (plus an excluded id for requests).
PROFILE = MATCH_KEY + ["month_idx", "day", "tokens"]

#: Rows of a match key up to which they are compared with one another directly.
FEW_ROWS = 200

# Number of distinct ids kept per (key, month, word): enough for an exact min(s, 3)
# even when one id is excluded.
CANDIDATE_IDS = 4


def keyed(df: DataFrame) -> DataFrame:
    """Rows whose match key is complete; a null key matches nothing."""
    return df.where(F.col("user_id").isNotNull() & F.col("category").isNotNull()
                    & F.col("amount").isNotNull())


def _key_hash() -> Column:
    # Adding 0.0 turns -0.0 into 0.0, which is the same amount.
    return F.xxhash64("user_id", "category", F.col("amount") + F.lit(0.0)).alias("_key")


def busy_keys(stored: DataFrame) -> DataFrame:
    """Hashes of the match keys with more than FEW_ROWS rows, so at most one for each FEW_ROWS rows.

    Keys with the same hash are counted together; at worst that makes them busy, which changes no result.
    """
    return keyed(stored).groupBy(_key_hash()).count().where(F.col("count") > FEW_ROWS).select("_key")


def by_key_size(rows: DataFrame, busy: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Rows with a complete match key: (those of keys with few rows, those of busy keys)."""
    hashed, busy = keyed(rows).withColumn("_key", _key_hash()), F.broadcast(busy_keys(rows) if busy is None else busy)
    return hashed.join(busy, "_key", "left_anti").drop("_key"), hashed.join(busy, "_key", "left_semi").drop("_key")


def with_peers(quiet: DataFrame, columns: list[str], only: Column | None = None) -> DataFrame:
    """``columns`` of each row (for which ``only`` is true), with ``peers``: all rows of its match key, itself included."""
    row = F.struct(*dict.fromkeys(columns), (F.lit(True) if only is None else only).alias("_asked"))
    keys = quiet.groupBy(*MATCH_KEY).agg(F.collect_list(row).alias("peers"))
    return keys.select("peers", F.explode(F.filter("peers", lambda p: p["_asked"])).alias("_row")).select("_row.*", "peers").drop("_asked")


def in_month(lag: int) -> Column:
    """The peers in the calendar month ``lag`` months before the row's."""
    return F.filter("peers", lambda p: p["month_idx"] == F.col("month_idx") - lag)


def sharing(peers: Column | str) -> Column:
    """Those of ``peers`` that share a word with the row."""
    return F.filter(peers, lambda p: F.arrays_overlap(p["tokens"], F.col("tokens")))


def peer_statistics(compared: DataFrame, keep: list[str]) -> DataFrame:
    """Per row and lag 1..4: ``keep``, lag, matches (the peers of that month), n, s, min_day, max_day, same_day, near_day."""
    lags = F.array(*[F.struct(F.lit(k).alias("lag"), in_month(k).alias("matches")) for k in range(1, LAGS + 1)])
    each = compared.select(*dict.fromkeys([*keep, "day", "tokens"]), F.inline(lags))
    days = F.transform("matches", lambda p: p["day"])
    return each.select(*keep, "lag", "matches", F.size("matches").cast("bigint").alias("n"),
                       F.size(sharing("matches")).cast("bigint").alias("s"),
                       F.array_min(days).alias("min_day"), F.array_max(days).alias("max_day"),
                       F.exists("matches", lambda p: p["day"] == F.col("day")).alias("same_day"),
                       F.exists("matches", lambda p: F.abs(p["day"] - F.col("day")) <= 3).alias("near_day"))


def peer_features(compared: DataFrame, mode: str, keep: list[str]) -> DataFrame:
    """``keep`` and the 35 flags of rows that have their ``peers`` (see ``profile_features`` for ``mode``)."""
    months = compared.withColumns({f"_m{k}": in_month(k) for k in range(LAGS + 1)}).drop("peers")
    stats = {}
    for k in range(1, LAGS + 1):
        stats |= {f"_n{k}": F.size(f"_m{k}"), f"_s{k}": F.size(sharing(f"_m{k}")), f"_d{k}": F.transform(f"_m{k}", lambda p: p["day"])}
    peers = F.col("_m0") if mode == "training" else F.filter("_m0", lambda p: p["monthly"].isNull())
    # A row is its own peer, but a request isn't.
    sesm = (F.size(sharing(peers)) >= (1 if mode == "request" else 2)).cast("int").alias("sesm")
    each = months.withColumns(stats)
    out = []
    for k in range(1, LAGS + 1):
        days = F.col(f"_d{k}")
        flags_of_lag = lag_flag_columns(F.col(f"_n{k}"), F.col(f"_s{k}"), F.array_contains(days, F.col("day")),
                                        F.array_min(days), F.array_max(days), F.col("day"))
        out += [c.alias(f"{name}_m{k}") for c, name in zip(flags_of_lag, LAG_FLAGS)]
    return each.select(*keep, *out, sesm, *flags.category_flags("category"))


def without_matches(rows: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` and the flags of the rows without a complete match key, which match nothing."""
    unkeyed = rows.where(F.col("user_id").isNull() | F.col("category").isNull() | F.col("amount").isNull())
    names = [n for n in FEATURE_NAMES if not n.startswith("category_")]
    return unkeyed.select(*keep, *[F.lit(0).alias(n) for n in names], *flags.category_flags("category"))


def day_histograms(stored: DataFrame) -> DataFrame:
    """Per (key, month): ``n`` and ``hist``, the (day, rows) entries of the days used, by day.

    One aggregation with a fixed buffer of 31 day counters: Spark combines
    it partially before the shuffle, so a key with many payments in a month
    sends one row per task, and no list of rows is ever gathered.
    """
    counters = [F.count_if(F.col("day") == d).alias(f"_d{d}") for d in range(1, 32)]
    per_month = keyed(stored).groupBy(*MATCH_KEY, "month_idx").agg(F.count(F.lit(1)).alias("n"), *counters)
    entries = F.array(*[F.struct(F.lit(d).alias("day"), F.col(f"_d{d}").alias("cnt")) for d in range(1, 32)])
    return per_month.select(*MATCH_KEY, "month_idx", "n", F.filter(entries, lambda e: e["cnt"] > 0).alias("hist"))


def word_table(stored: DataFrame, unlabelled_ids: bool = True) -> DataFrame:
    """Per (key, month, word): row counts, unlabelled id range and capped candidate classes.

    ``cands`` holds ``(id, tokens, c)`` for the CANDIDATE_IDS smallest ids that
    contain the word, where ``c`` counts the rows of that id and word set.
    Only requests exclude their own id; without ``unlabelled_ids``, all ids are
    null and ``cands`` holds the first CANDIDATE_IDS word sets with the word.
    """
    month = MATCH_KEY + ["month_idx"]
    classes = keyed(stored).groupBy(*month, *(["id"] if unlabelled_ids else []), "tokens").agg(
        F.count(F.lit(1)).alias("c"), F.count_if(F.col("monthly").isNull()).alias("cu"))
    null_id = F.lit(None).cast("string")
    if unlabelled_ids:
        unlabelled = F.when(F.col("cu") > 0, F.col("id"))
        sets = classes.groupBy(*month, "tokens").agg(F.sum("c").alias("c"), F.sum("cu").alias("cu"),
                                                     F.min(unlabelled).alias("lo"), F.max(unlabelled).alias("hi"))
        # Equal descriptions need no more ids than a word does.
        same_words = Window.partitionBy(*month, "tokens").orderBy("id")
        classes = classes.withColumn("_r", F.row_number().over(same_words)).where(F.col("_r") <= CANDIDATE_IDS).drop("_r")
    else:
        classes = classes.withColumn("id", null_id)
        sets = classes.withColumns({"lo": null_id, "hi": null_id})
    counts = sets.select(*month, "c", "cu", "lo", "hi", F.explode("tokens").alias("word")).groupBy(*month, "word").agg(
        F.sum("c").alias("n_rows"), F.sum("cu").alias("n_unlabelled"),
        F.min("lo").alias("unl_min_id"), F.max("hi").alias("unl_max_id"))
    w = Window.partitionBy(*month, "word").orderBy("id" if unlabelled_ids else "tokens")
    cands = (classes.select("*", F.explode("tokens").alias("word")).withColumn("_r", F.dense_rank().over(w))
             .where(F.col("_r") <= CANDIDATE_IDS)
             .groupBy(*month, "word")
             .agg(F.collect_list(F.struct("id", "tokens", "c")).alias("cands")))
    return counts.join(cands, MATCH_KEY + ["month_idx", "word"])


class StoredIndex:
    """The stored side that requests are compared with: the rows of keys with few rows, aggregates of busy keys.

    Building it once and reusing it lets many target sets (for example
    the micro-batches of a request stream) be scored without re-reading the
    whole history each time.
    """

    def __init__(self, stored: DataFrame):
        self.busy = busy_keys(stored)
        quiet, many = by_key_size(stored, self.busy)
        self.peers = quiet.groupBy(*MATCH_KEY).agg(
            F.collect_list(F.struct("id", "month_idx", "day", "tokens", "monthly")).alias("peers"))
        self.hist = day_histograms(many)
        self.words = word_table(many)
        self.own = many.select("id", *MATCH_KEY, "month_idx", "day")

    def materialised(self, write) -> "StoredIndex":
        """A copy whose tables were written (and read back) by ``write(df, name)``."""
        out = StoredIndex.__new__(StoredIndex)
        out.busy = write(self.busy, "stored_busy_keys")
        out.peers = write(self.peers, "stored_peers")
        out.hist = write(self.hist, "stored_day_histograms")
        out.words = write(self.words, "stored_word_table")
        out.own = write(self.own, "stored_ids")
        return out


def request_flags(targets: DataFrame, stored: StoredIndex, keep: list[str]) -> DataFrame:
    """``keep`` and the 35 flags of each target, compared with the stored rows that don't have its ``exclude_id``.

    ``targets`` have a complete match key.
    """
    quiet, busy = by_key_size(targets, stored.busy)
    others = F.filter("peers", lambda p: ~p["id"].eqNullSafe(F.col("exclude_id")))
    peers = F.coalesce(others, F.array().cast(stored.peers.schema["peers"].dataType))
    compared = quiet.join(stored.peers, MATCH_KEY, "left").withColumn("peers", peers)
    profiles = busy.select(*_profile_cols(True)).distinct()
    feats = profile_features(profiles, stored, "request", exclude=True)
    cols = list(dict.fromkeys([*keep, *_profile_cols(True)]))
    return peer_features(compared, "request", keep).unionByName(
        attach_features(busy.select(*cols), feats, exclude=True, keep=keep))


def _profile_cols(exclude: bool) -> list[str]:
    return PROFILE + (["exclude_id"] if exclude else [])


def _with_lags(df: DataFrame, first: int = 1, last: int = LAGS) -> DataFrame:
    return df.withColumn("lag", F.explode(F.sequence(F.lit(first), F.lit(last))))


def _renamed(df: DataFrame, prefix: str, cols: list[str]) -> DataFrame:
    return df.select(*[F.col(c).alias(prefix + c) if c in cols else F.col(c) for c in df.columns])


def _on_earlier_month(left: DataFrame, right: DataFrame, prefix: str, extra: list[str] = ()) -> Column:
    """Join condition: same match key (and ``extra`` columns), right month = left month - lag."""
    cond = [left[c] == right[prefix + c] for c in MATCH_KEY + list(extra)]
    cond.append((left["month_idx"] - left["lag"]) == right[prefix + "month_idx"])
    return reduce(lambda x, y: x & y, cond)


def lag_day_stats(profiles: DataFrame, stored: DataFrame | StoredIndex, exclude: bool = False) -> DataFrame:
    """Per (profile, lag): n, min_day, max_day, same_day, near_day.

    ``near_day`` tells whether a single row of M lies within 3 days of the
    target's day.  With ``exclude`` the rows whose id equals the profile's
    ``exclude_id`` are taken out of M.
    """
    pc = _profile_cols(exclude)
    index = stored if isinstance(stored, StoredIndex) else None
    p = _with_lags(profiles.select(*pc))
    hist = _renamed(index.hist if index else day_histograms(stored), "h_", MATCH_KEY + ["month_idx"])
    joined = p.join(hist, _on_earlier_month(p, hist, "h_"), "left").select(*pc, "lag", "hist")
    if exclude:
        own_rows = index.own if index else keyed(stored).select("id", *MATCH_KEY, "month_idx", "day")
        own = _renamed(own_rows, "o_", ["id"] + MATCH_KEY + ["month_idx", "day"])
        pe = p.where(F.col("exclude_id").isNotNull())
        removed = (pe.join(own, _on_earlier_month(pe, own, "o_")
                           & (pe["exclude_id"] == own["o_id"]))
                   .groupBy(*pc, "lag", "o_day").agg(F.count(F.lit(1)).alias("_x"))
                   .groupBy(*pc, "lag")
                   .agg(F.map_from_entries(F.collect_list(F.struct("o_day", "_x"))).alias("_xmap")))
        joined = joined.join(removed, pc + ["lag"], "left")
        joined = joined.withColumn("hist", F.filter(
            F.transform("hist", lambda h: F.struct(
                h["day"].alias("day"),
                (h["cnt"] - F.coalesce(F.element_at(F.col("_xmap"), h["day"]), F.lit(0))).alias("cnt"))),
            lambda h: h["cnt"] > 0)).drop("_xmap")
    h = F.coalesce(F.col("hist"), F.array().cast("array<struct<day:int,cnt:bigint>>"))
    days = F.transform(h, lambda e: e["day"])
    d = F.col("day")
    return joined.select(
        *pc, "lag",
        F.aggregate(h, F.lit(0).cast("bigint"), lambda acc, e: acc + e["cnt"]).alias("n"),
        F.array_min(days).alias("min_day"),
        F.array_max(days).alias("max_day"),
        F.exists(days, lambda x: x == d).alias("same_day"),
        F.exists(days, lambda x: F.abs(x - d) <= 3).alias("near_day"))


def _word_matches(profiles: DataFrame, words: DataFrame, exclude: bool, first: int, last: int) -> DataFrame:
    pc = _profile_cols(exclude)
    pw = _with_lags(profiles.select(*pc, F.explode("tokens").alias("word")), first, last)
    wt = _renamed(words, "w_", MATCH_KEY + ["month_idx", "word"])
    return pw.join(wt, _on_earlier_month(pw, wt, "w_", ["word"])).select(
        *pc, "lag", "n_rows", "n_unlabelled", "unl_min_id", "unl_max_id", "cands")


def lag_word_counts(profiles: DataFrame, words: DataFrame, exclude: bool = False) -> DataFrame:
    """Per (profile, lag) with at least one shared word: ``s3 = min(s, 3)``."""
    pc = _profile_cols(exclude)
    m = _word_matches(profiles, words, exclude, 1, LAGS)
    c = m.select(*pc, "lag", F.explode("cands").alias("cand"))
    if exclude:
        c = c.where(F.col("exclude_id").isNull() | (F.col("cand.id") != F.col("exclude_id")))
    return (c.select(*pc, "lag", F.col("cand.id").alias("_id"), F.col("cand.tokens").alias("_t"),
                     F.col("cand.c").alias("_c"))
            .dropDuplicates(pc + ["lag", "_id", "_t"])
            .groupBy(*pc, "lag").agg(F.least(F.sum("_c"), F.lit(3)).alias("s3")))


def same_month_flags(profiles: DataFrame, words: DataFrame, mode: str, exclude: bool = False) -> DataFrame:
    """Per profile with a shared word in its own month: ``sesm``.

    ``mode`` is ``training`` (another stored row shares a word), ``inference``
    (another unlabelled row does) or ``request`` (a stored unlabelled row with
    another id does).
    """
    pc = _profile_cols(exclude)
    m = _word_matches(profiles, words, exclude, 0, 0)
    if mode == "training":
        hit = F.col("n_rows") >= 2
    elif mode == "inference":
        hit = F.col("n_unlabelled") >= 2
    elif mode == "request":
        x = F.col("exclude_id") if exclude else F.lit(None).cast("string")
        hit = F.col("unl_min_id").isNotNull() & (
            x.isNull() | (F.col("unl_min_id") != x) | (F.col("unl_max_id") != x))
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return m.groupBy(*pc).agg(F.max(hit.cast("int")).alias("sesm"))


def lag_flag_columns(n: Column, s3: Column, same_day: Column, min_day: Column, max_day: Column,
                     day: Column) -> list[Column]:
    """The seven flags of one lag from its statistics, in model order."""
    s3 = F.coalesce(s3, F.lit(0))
    n = F.coalesce(n, F.lit(0))
    same = F.coalesce(same_day, F.lit(False))
    near = (~same) & (n > 0) & (min_day <= day + 3) & (max_day >= day - 3)
    return [
        ((n == 1) & (s3 == 1)).cast("int"),
        (s3 == 2).cast("int"),
        (s3 >= 3).cast("int"),
        ((n == 1) & (s3 == 0)).cast("int"),
        ((n >= 2) & (s3 == 0)).cast("int"),
        same.cast("int"),
        F.coalesce(near, F.lit(False)).cast("int"),
    ]


def lag_statistics(profiles: DataFrame, stored: DataFrame, words: DataFrame | None = None,
                   exclude: bool = False) -> DataFrame:
    """Per (profile, lag): n, s3, min_day, max_day, same_day, near_day (one row per lag 1..4)."""
    pc = _profile_cols(exclude)
    words = words if words is not None else word_table(stored)
    days = lag_day_stats(profiles, stored, exclude)
    shared = lag_word_counts(profiles, words, exclude)
    return (days.join(shared, pc + ["lag"], "left")
            .select(*pc, "lag", "n", F.coalesce("s3", F.lit(0)).alias("s3"),
                    "min_day", "max_day", "same_day", "near_day"))


def _shared_rows(cands: Column, exclude: bool) -> Column:
    """min(s, 3) from the candidate classes gathered over all of a target's words."""
    if exclude:
        cands = F.filter(cands, lambda c: F.col("exclude_id").isNull() | (c["id"] != F.col("exclude_id")))
    distinct = F.array_distinct(cands)
    return F.least(F.aggregate(distinct, F.lit(0).cast("bigint"), lambda acc, c: acc + c["c"]), F.lit(3))


def profile_features(profiles: DataFrame, stored: DataFrame | StoredIndex, mode: str,
                     exclude: bool = False) -> DataFrame:
    """Per distinct profile: the 28 lag flags and sesm.

    The per-lag day statistics and the word matches (lags 0..4) are stacked
    in one long table and widened by a single aggregation on the profile;
    the candidate classes of all of a profile's words are merged there, at
    most CANDIDATE_IDS ids per word, so the buffer is bounded by the
    profile's word count.
    """
    pc = _profile_cols(exclude)
    if isinstance(stored, StoredIndex):
        words = stored.words
    else:
        words = word_table(stored, unlabelled_ids=(mode == "request"))
    days = lag_day_stats(profiles, stored, exclude)
    m = _word_matches(profiles, words, exclude, 0, LAGS)
    if mode == "training":
        hit = F.col("n_rows") >= 2
    elif mode == "inference":
        hit = F.col("n_unlabelled") >= 2
    elif mode == "request":
        x = F.col("exclude_id") if exclude else F.lit(None).cast("string")
        hit = F.col("unl_min_id").isNotNull() & (
            x.isNull() | (F.col("unl_min_id") != x) | (F.col("unl_max_id") != x))
    else:
        raise ValueError(f"unknown mode {mode!r}")
    cand_type = "array<struct<id:string,tokens:array<string>,c:bigint>>"
    null_l = F.lit(None).cast("bigint")
    null_i = F.lit(None).cast("int")
    stacked = days.select(*pc, "lag", "n", "min_day", "max_day", "same_day",
                          null_i.alias("sesm"), F.lit(None).cast(cand_type).alias("cands")).unionByName(
        m.select(*pc, "lag", null_l.alias("n"), null_i.alias("min_day"), null_i.alias("max_day"),
                 F.lit(None).cast("boolean").alias("same_day"),
                 F.when(F.col("lag") == 0, hit.cast("int")).alias("sesm"),
                 F.when(F.col("lag") > 0, F.col("cands")).alias("cands")))
    aggs = []
    for k in range(1, LAGS + 1):
        at = F.col("lag") == k
        aggs += [F.max(F.when(at, F.col(c))).alias(f"_{c}_{k}") for c in ("n", "min_day", "max_day", "same_day")]
        aggs.append(F.flatten(F.collect_list(F.when(at, F.col("cands")))).alias(f"_cands_{k}"))
    aggs.append(F.max("sesm").alias("_sesm"))
    wide = stacked.groupBy(*pc).agg(*aggs)
    out = [F.col(c) for c in pc]
    for k in range(1, LAGS + 1):
        cols = lag_flag_columns(F.col(f"_n_{k}"), _shared_rows(F.col(f"_cands_{k}"), exclude),
                                F.col(f"_same_day_{k}"), F.col(f"_min_day_{k}"), F.col(f"_max_day_{k}"),
                                F.col("day"))
        out += [c.alias(f"{name}_m{k}") for c, name in zip(cols, LAG_FLAGS)]
    out.append(F.coalesce(F.col("_sesm"), F.lit(0)).alias("sesm"))
    return wide.select(*out)


def attach_features(targets: DataFrame, features: DataFrame, exclude: bool = False,
                    keep: list[str] | None = None) -> DataFrame:
    """Gives every target row its profile's flags (zeros when it has none) and category flags."""
    pc = _profile_cols(exclude)
    keep = keep or []
    lag_names = [n for n in FEATURE_NAMES if not n.startswith("category_")]
    f = _renamed(features, "f_", pc)
    cond = reduce(lambda x, y: x & y, [targets[c] == f["f_" + c] for c in pc])
    # Targets with an incomplete key have no profile and get zeros.
    j = targets.join(f, cond, "left")
    cols = [targets[c] for c in keep]
    cols += [F.coalesce(f[name], F.lit(0)).cast("int").alias(name) for name in lag_names]
    j = j.select(*cols, targets["category"].alias("_category"))
    return j.select(*keep, *lag_names, *flags.category_flags("_category"))


def build_features(usable_rows: DataFrame, training: bool, extra: list[str] | tuple = (),
                   only: Column | None = None) -> DataFrame:
    """Feature rows for the usable history.

    Training: every row is a target and keeps its label.  Inference: only
    unlabelled rows are targets, and sesm only looks at other unlabelled
    rows; matches for the lag flags still come from every usable row.
    One output row per target row, repeats included.  ``extra`` target
    columns are carried through to the output.  Where ``only`` is given, rows
    for which it isn't true are no targets; they still count as matches.
    """
    mode = "training" if training else "inference"
    asked = F.lit(True) if training else F.col("monthly").isNull()
    if only is not None:
        asked = asked & F.coalesce(only, F.lit(False))
    label = ["monthly"] if training else []
    out = list(dict.fromkeys(["id", *label, *extra]))
    quiet, busy = by_key_size(usable_rows)
    compared = with_peers(quiet, [*out, "category", "month_idx", "day", "tokens", "monthly"], asked)
    keep = list(dict.fromkeys([*out, *PROFILE]))
    targets = busy.where(asked)
    feats = profile_features(targets.select(*PROFILE).distinct(), busy, mode)
    parts = [peer_features(compared, mode, out), attach_features(targets.select(*keep), feats, keep=keep),
             without_matches(usable_rows.where(asked), out)]
    columns = ["id", *FEATURE_NAMES, *label, *[e for e in extra if e not in ("id", *label)]]
    return reduce(DataFrame.unionAll, [p.select(*columns) for p in parts])
