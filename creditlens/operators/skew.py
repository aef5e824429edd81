"""Joins of a large table to a per-key table when a few keys hold much of it.

One debtor may own a large share of all invoices. A plain shuffle join on
debtor_id sends every invoice of that debtor to one task. `split_join`
splits each hot key over several tasks instead:

1. Rows per key are counted with a map-side partial aggregation (callers
   pass counts from a one-column scan when they have one).
2. Keys with more than `rows_per_split` rows are hot; each gets
   ceil(rows / rows_per_split) splits. There are at most
   total rows / rows_per_split hot keys, a size bound that grows with the
   split size, not with the data, so the hot-key table is broadcast.
3. A row of the large side goes to split pmod(xxhash64(spread_by), splits)
   of its key (a deterministic hash, so a retried task sends rows to the
   same split); the per-key side is repeated once per split of a hot key
   and once for every other key.
4. The two sides are joined on (key, split).

The result equals `large.join(small, key, how)` for inner, left, left_semi
and left_anti joins: every large row still meets exactly the small rows of
its key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key with more rows than this on the large side is split over several
# tasks. A session can override it with the setting named below.
ROWS_PER_SPLIT = 2_000_000
ROWS_PER_SPLIT_CONF = "creditlens.skew.rowsPerSplit"

_SPLITS, _SPLIT = "_splits", "_split"


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """Rows per key: (key, _n)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))


def session_split_size(spark) -> int:
    """The split size of the session (ROWS_PER_SPLIT unless overridden)."""
    return int(spark.conf.get(ROWS_PER_SPLIT_CONF, str(ROWS_PER_SPLIT)))


def hot_keys(counts: DataFrame, key: str, rows_per_split: int = ROWS_PER_SPLIT) -> DataFrame:
    """(key, _splits) for the keys with more than `rows_per_split` rows."""
    return counts.where(F.col("_n") > F.lit(rows_per_split)).select(
        key, F.ceil(F.col("_n") / F.lit(float(rows_per_split))).cast("int").alias(_SPLITS))


def split_join(large: DataFrame, small: DataFrame, key: str, how: str, spread_by: str,
               counts: DataFrame | None = None, rows_per_split: int | None = None) -> DataFrame:
    """`large.join(small, key, how)` with hot keys split over several tasks.

    `spread_by` names a column of `large` that varies within a key (a row
    id). `counts` gives rows per key of `large` as (key, _n); by default they
    are counted from `large` itself. `rows_per_split` defaults to the
    session's setting.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how}")
    counts = key_counts(large, key) if counts is None else counts
    size = rows_per_split or session_split_size(large.sparkSession)
    # Bounded: at most (rows of large) / size keys.
    hot = F.broadcast(hot_keys(counts, key, size))
    splits = F.coalesce(F.col(_SPLITS), F.lit(1))
    big = large.join(hot, key, "left").select(
        *[F.col(c) for c in large.columns],
        F.pmod(F.xxhash64(F.col(spread_by)), splits.cast("long")).cast("int").alias(_SPLIT))
    per_key = small.join(hot, key, "left").select(
        *[F.col(c) for c in small.columns],
        F.explode(F.sequence(F.lit(0), splits - 1)).alias(_SPLIT))
    return big.join(per_key, [key, _SPLIT], how).drop(_SPLIT)
