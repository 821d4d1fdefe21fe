"""Nearest neighbours by a permutation index.

A bounded sample of the vectors are pivots.  Every vector is represented by the
order in which its nearest pivots come, and posted in the inverted files of
these pivots together with their places in that order.  Vectors that point the
same way see the pivots in much the same order: the footrule distance, the sum
over a query's nearest pivots of how far each has moved in the other's order,
is found by adding up the posting lists of these few pivots.

Candidates are then reranked by their inner products.  How far down the
footrule order they lie is not fixed by a number: pairs of the sample show how
large the footrule of vectors at a given angle gets, and every row is reranked
whose footrule allows an angle that would bring it among the nearest ones.  Long
vectors reach a large inner product at a wider angle, and so do the neighbours
of a query that has no near ones.

Rows are indexed in blocks, each with inverted files of its own, and every
block answers a block of queries at a time.  So no pivot's posting list, however
popular, has to fit into one task, and only the nearest rows of each block leave it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reviewlake.llm.staging import stage
from reviewlake.llm.vectors import complete_vectors, is_complete, matrix

SAMPLE = 4096
PIVOTS = 256
#: How many of its nearest pivots a row is posted under, and how many of its
#: own a query looks up.
POSTED, LOOKED_UP = 64, 32
#: For each neighbour wanted, so many rows by footrule show how near they are.
TRIED = 32
#: The share of pairs at an angle whose footrules the bound for it covers.
COVERED = 0.97
ANGLE_STEPS = 40
#: Pairs that a step must have for a bound of its own.
LEAST_PAIRS = 200
#: At most so many rows and queries meet in a task; small tables are spread over
#: ``LEAST_BLOCKS`` tasks while blocks stay above ``SMALL_BLOCK`` rows.
ROWS_PER_BLOCK, QUERIES_PER_BLOCK = 65_536, 32_768
LEAST_BLOCKS, SMALL_BLOCK = 32, 8_192


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@dataclass(frozen=True)
class PermutationIndex:
    """``pivots`` are unit vectors, ``bounds`` the largest footrules to expect
    at the cosines -1 to 1 in equal steps."""

    pivots: np.ndarray
    bounds: np.ndarray

    @property
    def posted(self) -> int:
        return min(POSTED, len(self.pivots))

    @property
    def looked_up(self) -> int:
        return min(LOOKED_UP, len(self.pivots))

    def orders(self, vectors: np.ndarray) -> np.ndarray:
        """The nearest pivots of each vector, nearest first."""
        return np.argsort(-(vectors @ self.pivots.T), axis=1, kind="stable")[:, : self.posted]

    @classmethod
    def fit(cls, sample: np.ndarray, pivots: int = PIVOTS) -> PermutationIndex:
        index = cls(unit(sample[:pivots]), np.empty(0))
        rows, queries = unit(sample), unit(sample[-(len(sample) // 8 or 1) :])
        files = InvertedFiles(index, rows)
        footrules = np.concatenate([files.footrules(order) for order in index.orders(queries)])
        steps = np.clip(np.floor((queries @ rows.T).ravel() * ANGLE_STEPS / 2 + ANGLE_STEPS / 2), 0, ANGLE_STEPS - 1)
        # Until pairs are many enough to tell, a wider angle's bound holds.
        bounds, bound = np.empty(ANGLE_STEPS), np.inf
        for step in range(ANGLE_STEPS):
            at = footrules[steps == step]
            if len(at) >= LEAST_PAIRS:
                bound = min(bound, np.quantile(at, COVERED, method="higher"))
            bounds[step] = bound
        return cls(index.pivots, bounds)

    def bound(self, cosine: np.ndarray) -> np.ndarray:
        """The largest footrule to expect of vectors at this cosine or above."""
        step = np.floor(cosine * ANGLE_STEPS / 2 + ANGLE_STEPS / 2)
        return np.where(cosine > 1 + 1e-9, -1, self.bounds[np.clip(step, 0, ANGLE_STEPS - 1).astype(np.int64)])


class InvertedFiles:
    """For each pivot the vectors it is near to, and its places in their orders."""

    def __init__(self, index: PermutationIndex, vectors: np.ndarray):
        self.index, self.n = index, len(vectors)
        pivots = index.orders(vectors).ravel()
        by_pivot = np.argsort(pivots, kind="stable")
        self.rows = (by_pivot // index.posted).astype(np.int32)
        self.places = (by_pivot % index.posted).astype(np.int16)
        self.starts = np.searchsorted(pivots[by_pivot], np.arange(len(index.pivots) + 1))

    def footrules(self, order: np.ndarray) -> np.ndarray:
        """The footrule distance of every row from a query's order of pivots; a
        pivot that a row is not posted under counts as one place after its last."""
        near = order[: self.index.looked_up]
        lists = [slice(self.starts[pivot], self.starts[pivot + 1]) for pivot in near]
        rows, places = (np.concatenate([column[x] for x in lists]) for column in (self.rows, self.places))
        own = np.repeat(np.arange(len(near), dtype=np.int16), [x.stop - x.start for x in lists])
        missing = self.index.posted - np.arange(len(near))
        return missing.sum() - np.bincount(rows, self.index.posted - own - np.abs(places - own), self.n)


def products(rows: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products, summed row by row: equal vectors have equal products."""
    return np.einsum("ij,j->i", rows, query)


def nearest_rows(
    index: PermutationIndex, rows: np.ndarray, queries: np.ndarray, own: list[int | None], k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query the numbers of the ``k`` nearest rows and their inner
    products, nearest first, equal ones in the order of ``rows``.  ``own`` is
    the row that is the query itself, if it is among them."""
    lengths, files = np.linalg.norm(rows, axis=1), InvertedFiles(index, rows)
    for query, order, itself in zip(queries, index.orders(queries), own):
        footrules = files.footrules(order)
        if itself is not None:
            footrules[itself] = np.inf
        candidates = np.ones(len(rows), bool)
        if len(rows) > TRIED * k:
            first = np.argpartition(footrules, TRIED * k)[: TRIED * k]
            # The product that others have to reach.
            needed = np.partition(products(rows[first], query), -k)[-k]
            candidates = footrules <= index.bound(needed / (lengths * np.linalg.norm(query)))
            candidates[first] = True
        if itself is not None:
            candidates[itself] = False
        at = np.flatnonzero(candidates)
        found = products(rows[at], query)
        best = np.argsort(-found, kind="stable")[:k]
        yield at[best], found[best]


def one_per_key(table: pa.Table, size: int) -> tuple[pa.Array, np.ndarray]:
    """Keys and vectors in the order of the keys.  Of vectors that share a key
    the smallest stays."""
    keys, vectors = table.column("key").combine_chunks(), matrix(table.column("vector").combine_chunks(), size)
    ranks = pc.rank(keys, tiebreaker="dense").to_numpy()
    repeats = len(ranks) > 0 and ranks.max() < len(ranks)
    order = np.lexsort((*vectors.T[::-1], ranks) if repeats else (ranks,))
    order = order[np.diff(ranks[order], prepend=0) > 0]
    return keys.take(pa.array(order)), vectors[order]


def bounded_sample(rows: DataFrame, count: int, key: str, vector: str, most: int = SAMPLE) -> np.ndarray:
    """At most ``most`` vectors, drawn by a hash of their keys."""
    drawn = F.xxhash64(F.lit("pivots"), key)
    share = min(1.0, 2 * most / max(count, 1))
    some = rows.where(F.pmod(drawn, F.lit(1 << 30)) < int(share * (1 << 30)))
    return np.array([r[0] for r in some.orderBy(drawn, key, vector).select(vector).head(most)], np.float64)


def nearest_neighbours(rows: DataFrame, queries: DataFrame, k: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``(query_id, rank, key, score)``: for each of ``queries`` the ``k`` rows
    found with the largest inner products, equal ones by smaller key.

    Both tables have the columns ``key`` and ``vector``.  A query is not its own
    neighbour: rows with its key are left out.  All rows are found if there are
    at most ``k`` others.  Vectors that are null, empty, zero, not finite or of
    an unusual length take no part (see ``vectors.complete_vectors``), nor do
    rows without a key; of rows that share a key the one with the smallest
    vector stands for all."""
    usable, size = complete_vectors(rows.where(F.col(key).isNotNull()), key, vector)
    usable = stage(usable.where(F.exists(vector, lambda c: c != 0)), "neighbours_rows")
    count = usable.count()
    kind = usable.schema[key].dataType.simpleString()
    asked = queries.select(key, vector).where(F.col(key).isNotNull() & is_complete(F.col(vector)))
    asked = asked.where((F.size(vector) == size) & F.exists(vector, lambda c: c != 0))
    index = PermutationIndex.fit(bounded_sample(usable, count, key, vector)) if count else None
    row_blocks = max(1, ceil(count / ROWS_PER_BLOCK), min(LEAST_BLOCKS, count // SMALL_BLOCK))
    query_blocks = max(1, ceil(asked.count() / QUERIES_PER_BLOCK))

    def dealt(side: DataFrame, own: str, blocks: int, other: str, others: int, asks: bool) -> DataFrame:
        """``side`` in blocks, sent to each block of the other side."""
        return side.select(
            F.pmod(F.xxhash64(F.lit(own), key), F.lit(blocks)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other),
            F.lit(asks).alias("asks"),
            F.col(key).alias("key"),
            F.col(vector).alias("vector"),
        )

    def search(table: pa.Table) -> pa.Table:
        asks = table.column("asks")
        own_keys, own = one_per_key(table.filter(asks), size)
        keys, vectors = one_per_key(table.filter(pc.invert(asks)), size)
        itself = pc.index_in(own_keys, value_set=keys).to_pylist()
        found = list(nearest_rows(index, vectors, own, itself, k)) if len(keys) else []
        at, scores = (np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.int64), np.empty(0))
        of = np.repeat(np.arange(len(found)), [len(a) for a, _ in found])
        columns = [own_keys.take(pa.array(of)), keys.take(pa.array(at)), pa.array(scores)]
        return pa.Table.from_arrays(columns, names=["query_id", key, "score"])

    sides = dealt(usable, "row_block", row_blocks, "query_block", query_blocks, False).unionByName(
        dealt(asked, "query_block", query_blocks, "row_block", row_blocks, True)
    )
    found = sides.groupBy("row_block", "query_block").applyInArrow(search, f"query_id {kind}, `{key}` {kind}, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), key))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", key, "score")
