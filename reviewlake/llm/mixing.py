"""Mixing sources to target weights by apportioning equal blocks of tokens.

Blocks go to the sources as seats go to parties by the method of Sainte-Laguë:
always to the source with the highest quotient of its target over 1, 3, 5, ...
of the blocks it has.  All blocks whose quotient is at least half a block's size are
given, which is the same as rounding each target to whole blocks.  The order of
the quotients also says how far the mix has got when a block is given, and so
which output shard it falls into: every shard has whole-number quotas, and the
first shards alone are apportioned like the whole.

A source's own tokens are laid out in a seeded order and cut into blocks of the
same size.  The quotas are filled with these blocks in another seeded order,
all of them once before any is repeated.  Sources too small to be apportioned
well in large blocks are apportioned among each other in smaller ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reviewlake.llm.staging import stage, without

SHARDS = 64
#: A source's target is at least so many blocks, and less than four times as many.
LEAST_BLOCKS = 256
CHUNKS = 256
MAX_REPEATS = 3


def source_targets(sizes: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``(source, weight, source_size)`` with ``target``: all tokens shared by
    weight, where no source gets more than ``max_repeats`` times its size and
    what it can't take goes to the others by weight.

    The share per unit of weight starts as if no source were full.  It rises as
    full ones leave the rest to the others, until no more get full."""
    cap = F.col("source_size") * max_repeats
    level = 0.0
    while True:
        full = cap <= F.lit(level) * F.col("weight")
        of_full, open_weight, total = sizes.agg(
            F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight"))), F.sum("source_size")
        ).first()
        if not open_weight or (left := (total - (of_full or 0)) / open_weight) <= level:
            break
        level = left
    return sizes.withColumn("target", F.least(cap.cast("double"), F.lit(level) * F.col("weight")))


def block_size(target: Column) -> Column:
    """A power of four, so that sources of similar targets share it."""
    return F.greatest(F.lit(1), F.pow(F.lit(4.0), F.floor(F.log(4.0, target / LEAST_BLOCKS)))).cast("long")


def shard_quotas(targets: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``(source, block, shard, drawn, quota)``: how many blocks of ``block``
    tokens each source gives to each output shard, and to those before it.

    The quotient of a source's block number s is target / (2 s + 1).  Blocks are
    given down to a quotient of block / 2; shard k ends where
    the quotient has come down to shards / (k + 1) times that."""
    given = lambda shard: F.round(F.col("target") * shard / (F.col("block") * shards)).cast("long")
    return (
        targets.where("target > 0")
        .select("source", "target", block_size(F.col("target")).alias("block"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
        .select("source", "block", "shard", given(F.col("shard")).alias("drawn"), (given(F.col("shard") + 1) - given(F.col("shard"))).alias("quota"))
    )


def drawn_blocks(targets: DataFrame, quotas: DataFrame, seed: int) -> DataFrame:
    """One row per block of each source's own tokens: ``times`` is how often
    the quotas draw it, ``before`` how many tokens they take from the blocks
    that lie before it."""
    sizes = targets.select("source", "source_size", block_size(F.col("target")).alias("block")).where("source_size > 0")
    last = F.ceil(F.col("source_size") / F.col("block")).cast("long") - 1
    own = sizes.withColumn("number", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    seeded = Window.partitionBy("source").orderBy(F.xxhash64(F.lit(seed), F.col("source"), F.col("number")), "number")
    own = own.withColumns({"_turn": F.row_number().over(seeded) - 1, "_blocks": last + 1})
    # Draw d of a source takes the block whose turn is d, again from the first after the last.
    draws = quotas.where("quota > 0").select(
        F.col("source").alias("_of"), F.explode(F.sequence("drawn", F.col("drawn") + F.col("quota") - 1)).alias("_draw")
    )
    counts = sizes.select("source", F.ceil(F.col("source_size") / F.col("block")).cast("long").alias("_blocks"))
    turns = (
        draws.join(counts, F.col("_of").eqNullSafe(F.col("source")))
        .groupBy("_of", (F.col("_draw") % F.col("_blocks")).alias("_at"))
        .agg(F.count(F.lit(1)).alias("times"))
    )
    length = F.least(F.col("block"), F.col("source_size") - F.col("number") * F.col("block"))
    preceding = Window.partitionBy("source").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    return (
        own.join(turns, F.col("source").eqNullSafe(F.col("_of")) & (F.col("_turn") == F.col("_at")), "left")
        .withColumn("times", F.coalesce("times", F.lit(0)))
        .withColumn("before", F.coalesce(F.sum(F.col("times") * length).over(preceding), F.lit(0)))
        .select("source", "number", "times", "before")
    )


def mix_sources(
    rows: DataFrame,
    weights: DataFrame,
    size: str = "size",
    source: str = "source",
    key: str = "doc_id",
    seed: int = 42,
    shards: int = SHARDS,
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken`` to every row (columns of
    these names are replaced).

    ``size`` holds a row's tokens, ``weights`` one positive ``weight`` per
    ``source`` (null is a source like any other).  ``taken`` is how many tokens
    the mix takes from the row, repeats counted, at most three times its size.
    Rows of size 0, or null, take nothing.  Equal rows may be taken unequally;
    they stay separate rows.  The same rows, weights and seed give the same mix."""
    tokens = F.coalesce(F.col(size), F.lit(0)).cast("long")
    rows = rows.select(*without(rows, "source_size", "target", "taken"))
    sums = rows.groupBy(F.col(source).alias("_source")).agg(F.sum(tokens).alias("source_size"))
    sizes = sums.join(weights, F.col("_source").eqNullSafe(weights["source"])).select("source", "weight", "source_size")
    targets = stage(source_targets(stage(sizes, "mix_sources")), "mix_targets")
    quotas = stage(shard_quotas(targets, shards), "mix_quotas")
    blocks = stage(drawn_blocks(targets, quotas, seed), "mix_blocks")

    # Lay each source's rows out in a seeded order. A source is cut into chunks
    # by the leading bits of that order, so that no task sums up a whole source.
    order = F.xxhash64(F.lit(seed), F.col(key))
    chunk = F.pmod(F.shiftrightunsigned(order, 48), F.lit(CHUNKS)).cast("int")
    laid = rows.withColumns({"_order": order, "_chunk": chunk, "_size": tokens})
    chunks = laid.groupBy(F.col(source).alias("_of"), F.col("_chunk").alias("_at")).agg(F.sum("_size").alias("_sum"))
    before = Window.partitionBy("_of").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    starts = chunks.select("_of", "_at", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(source, "_chunk").orderBy("_order", key, "_size")
    running = F.sum("_size").over(inside.rowsBetween(Window.unboundedPreceding, 0))
    plan = targets.select(F.col("source").alias("_for"), "source_size", "target", block_size(F.col("target")).alias("_block"))
    placed = (
        laid.withColumn("_running", running)
        .join(stage(starts, "mix_chunks"), F.col(source).eqNullSafe(F.col("_of")) & (F.col("_chunk") == F.col("_at")))
        .join(plan, F.col(source).eqNullSafe(F.col("_for")))
        .withColumn("_end", F.col("_start") + F.col("_running"))
        .withColumn("_begin", F.col("_end") - F.col("_size"))
    )

    def block_at(name: str, token: Column) -> tuple[DataFrame, Column]:
        side = blocks.select(*[F.col(c).alias(f"_{name}_{c}") for c in blocks.columns])
        return side, F.col(source).eqNullSafe(F.col(f"_{name}_source")) & (F.floor(token / F.col("_block")) == F.col(f"_{name}_number"))

    def taken_before(name: str, offset: Column) -> Column:
        inner = offset - F.col(f"_{name}_number") * F.col("_block")
        return F.col(f"_{name}_before") + F.col(f"_{name}_times") * inner

    taken = F.coalesce(taken_before("last", F.col("_end")) - taken_before("first", F.col("_begin")), F.lit(0))
    return (
        placed.join(*block_at("first", F.col("_begin")), "left")
        .join(*block_at("last", F.col("_end") - 1), "left")
        .select(*without(rows), "source_size", "target", F.when(F.col("_size") > 0, taken).otherwise(0).cast("long").alias("taken"))
    )


def repeating_weights(rows: DataFrame, source: str = "source", cycle: int = 3) -> DataFrame:
    """A weight for every source: 1, 2, ..., ``cycle`` and again from 1, in the
    order of the sources' names, null last."""
    names = rows.select(F.col(source).alias("source")).distinct()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return names.select("source", ((place - 1) % cycle + 1).cast("double").alias("weight"))


def realise_mix(mixed: DataFrame, columns: list[str], size: str = "size", key: str = "doc_id", seed: int = 42) -> DataFrame:
    """The mixed documents themselves: each row as often as the mix takes it.
    A part of a document is rounded to the whole one or nothing by a seeded
    draw, so sources keep their shares and texts stay whole; a document of
    size 0 is not in the mix."""
    share = F.col("taken") / F.col(size)
    draw = F.pmod(F.xxhash64(F.lit(seed), F.lit("copy"), F.col(key)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    copies = F.when(F.col(size) > 0, F.floor(share + draw)).otherwise(0).cast("int")
    return mixed.select(*columns, F.explode(F.array_repeat(F.lit(0), copies)).alias("_copy")).drop("_copy")
