"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.staging import stage


def hang_on_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Join neighbours of each node to the smallest node among it and them: its
    larger neighbours, or itself and its smaller ones.  Both keep components."""
    both = edges.union(edges.select("b", "a")) if larger else edges
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    joined = both.join(least.select("a", F.least("a", "least").alias("m")), "a")
    if larger:
        out = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        out = joined.select("b", "m").union(joined.select("a", "m")).toDF("a", "b")
    return out.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (two columns of one
    type, without nulls), where ``component`` is the smallest node that can be
    reached.

    Alternates two local steps until every node hangs directly on the smallest
    one; the number of rounds grows with the logarithm of the longest path.
    Each round is written out, so lineage does not grow."""
    a, b = edges.columns
    now = stage(edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")), "links")
    state = None
    while True:
        now = stage(hang_on_smallest(hang_on_smallest(now, larger=True), larger=False), "links")
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state or seen[0] == 0:
            break
        state = seen
    roots = now.select(F.col("b").alias("a"), "b").distinct()
    return now.union(roots).toDF("node", "component")
