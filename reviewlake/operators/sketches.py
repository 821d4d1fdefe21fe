"""Approximate answers in bounded memory for very large inputs.

Both sketches split the item domain into ``buckets`` hash buckets and
aggregate one sketch per bucket.  Each task keeps at most one partial sketch
per bucket and only sketches are shuffled; because buckets hold disjoint
items, their results simply add up, and the final merges run as ``buckets``
parallel tasks instead of one task merging every partial sketch.

* Distinct counting uses a HyperLogLog sketch (``hll_sketch_agg``) per bucket;
  the estimate is the sum of the bucket estimates, whose independent errors
  partly cancel.
* Frequent items use a two-pass heavy-hitter plan.  Pass one builds a
  frequent-items sketch (``approx_top_k``) per bucket and keeps the items
  whose estimated count reaches half the support threshold; their number is
  bounded by the threshold (at most about ``2 / support``), not by the data.
  Pass two recounts only those candidates exactly, filtering the input with a
  hash-set membership test, so reported counts are exact and the aggregation
  state never exceeds the candidate count.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Largest frequent-items map Spark accepts for approx_top_k.
MAX_ITEMS_TRACKED = 1_000_000


def _bucket(col: str, buckets: int):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets))


def approx_distinct(df: DataFrame, col: str, lg_config_k: int = 14, buckets: int = 64) -> DataFrame:
    """One row ``estimate`` (double): the approximate number of distinct
    non-null values of ``col``.  Each bucket's sketch has a relative standard
    error of about 1.04 / 2^(lg_config_k/2) (0.8% at 14); small buckets are
    counted almost exactly."""
    per_bucket = df.groupBy(_bucket(col, buckets).alias("_b")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_config_k)).alias("_n")
    )
    return per_bucket.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("double").alias("estimate"))


def frequent_items(df: DataFrame, col: str, support: float, buckets: int = 16) -> DataFrame:
    """Items whose count is at least ``support`` times the row count of ``df``,
    with their exact counts: ``(<col>, n)``.

    The per-bucket sketch tracks ``16 / support`` items, so its count error is
    below a fifth of the threshold; every item at or above the threshold
    therefore shows up among its bucket's top ``2 / support`` with an estimate
    of at least half the threshold.  Only that bounded candidate list is
    brought to the driver.
    """
    if not 0 < support < 1:
        raise ValueError("support must be in (0, 1)")
    k = math.ceil(2 / support)
    tracked = math.ceil(16 / support)
    if tracked > MAX_ITEMS_TRACKED:
        raise ValueError(f"support must be at least {16 / MAX_ITEMS_TRACKED}")
    per_bucket = df.where(F.col(col).isNotNull()).groupBy(_bucket(col, buckets).alias("_b")).agg(
        F.expr(f"approx_top_k(`{col}`, {k}, {tracked})").alias("_top"),
        F.count(F.lit(1)).alias("_rows"),
    )
    all_rows = F.sum("_rows").over(Window.partitionBy())
    candidates = (
        per_bucket.select("_top", all_rows.alias("_total"))
        .select(F.explode("_top").alias("_t"), "_total")
        .where(F.col("_t.count") >= F.col("_total") * F.lit(support / 2))
        .select(F.col("_t.item").alias("item"), "_total")
        .collect()
    )
    if not candidates:
        return df.where(F.lit(False)).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    total = candidates[0]["_total"]
    threshold = math.ceil(support * total)
    return (
        df.where(F.col(col).isin([r["item"] for r in candidates]))
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= F.lit(threshold))
    )
