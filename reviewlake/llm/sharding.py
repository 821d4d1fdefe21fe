"""Weighted rendezvous hashing of records over shards.

Every shard draws a score for every record from a hash of the record's key and
the shard's number; the highest score wins.  A score depends on nothing but
that pair and the shard's weight, so adding a shard moves only the records
that the new shard wins, and removing one moves only its own records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reviewlake.llm.staging import without

CHUNKS = 256


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (its index in ``weights``) that wins ``key``.  A shard's
    expected share of the records is its share of the weights; a shard of
    weight 0 gets none.  A null key is hashed as a value of its own."""
    if not any(w > 0 for w in weights) or any(w < 0 for w in weights):
        raise ValueError("weights must not be negative, and one must be above zero")
    identity = F.coalesce(F.concat(F.lit("k"), key.cast("string")), F.lit(""))
    draws = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            uniform = (F.shiftrightunsigned(F.xxhash64(identity, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
            draws.append(F.struct((F.lit(-float(weight)) / F.ln(uniform)).alias("score"), F.lit(shard).alias("shard")))
    return F.greatest(*draws)["shard"] if len(draws) > 1 else draws[0]["shard"]


def number_slots(rows: DataFrame, shard: str, key: str, slot: str = "slot", chunks: int = CHUNKS) -> DataFrame:
    """Number the rows of each shard from 0 without gaps.

    Each shard is cut into chunks by a hash of the key; rows are numbered
    inside their chunk and moved up by the sizes of the chunks before it, so no
    task ever holds a whole shard.  The chunk sizes are at most shards times
    ``chunks`` rows and can be broadcast.  Rows of one key get neighbouring
    slots, in the order of their other columns."""
    chunk = F.pmod(F.xxhash64(F.lit("slot"), F.col(key)), F.lit(chunks)).cast("int")
    cut = rows.withColumn("_chunk", chunk)
    sizes = cut.groupBy(shard, "_chunk").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(shard).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(shard, "_chunk", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    others = [c for c in rows.columns if c not in (shard, key) and rows.schema[c].dataType.typeName() != "map"]
    inside = Window.partitionBy(shard, "_chunk").orderBy(key, *others)
    return (
        cut.join(F.broadcast(starts), [shard, "_chunk"])
        .withColumn(slot, (F.col("_start") + F.row_number().over(inside) - 1).cast("long"))
        .select(*without(rows, slot), slot)
    )


def shard_records(docs: DataFrame, weights: Sequence[float], key: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot`` to every row of ``docs`` (columns of these
    names are replaced).  An empty table stays empty; equal keys share a shard."""
    placed = docs.select(*without(docs, "shard", "slot"), rendezvous_shard(F.col(key), weights).alias("shard"))
    return number_slots(placed, "shard", key)
