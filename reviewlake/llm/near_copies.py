"""Near duplicates by SimHash and a self-join of a binary trie.

Fingerprints are the leaves of a trie, one bit per level.  The join walks down
pairs of nodes together, counts the bits in which their paths differ and drops
a pair as soon as that exceeds the budget; pairs of leaves that remain are
links.  The upper levels are walked by sending every fingerprint to the pairs
of subtrees it can have links in, the lower ones inside each pair of subtrees.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import ceil, log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.components import connected_components
from reviewlake.llm.staging import stage

BITS = 64
HASH_SEED = 42
SUBTREE = 1 << 14
PAIRS_AT_ONCE = 1 << 16
VOTES_AT_ONCE = 1 << 14


def simhash(text: bytes, shingle: int) -> int:
    """A bit is set if it is set in over half the hashes of the text's word
    shingles, repeats included.  A text of fewer words is one shingle; a text
    without words has the fingerprint 0."""
    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(b" ".join(words[i : i + shingle]), HASH_SEED) for i in range(n)), np.uint64, n)
    votes = np.zeros(BITS, np.int64)
    for start in range(0, n, VOTES_AT_ONCE):
        rows = hashes[start : start + VOTES_AT_ONCE].astype(">u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(rows, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > n).tobytes(), "big")


def fingerprint(docs: DataFrame, shingle: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, fingerprint)`` of every row, the fingerprint as a signed long."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = (simhash(t.as_py() or b"", shingle) for t in batch.column(1))
            values = np.fromiter(prints, np.uint64, batch.num_rows).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values)], names=[key, "fingerprint"])

    kind = docs.schema[key].dataType.simpleString()
    body = F.col(text).cast("binary").alias("text")
    return docs.select(key, body).mapInArrow(hashed, f"`{key}` {kind}, fingerprint long")


def split_nodes(values: np.ndarray, low: np.ndarray, bit: int) -> np.ndarray:
    """Where the second child of each node begins: nodes are ranges of the
    sorted ``values`` that start at ``low`` and agree above ``bit``."""
    mask = np.uint64(1 << bit)
    first = (values[low] & ~(mask | (mask - np.uint64(1)))) | mask
    return np.searchsorted(values, first)


def close_pairs(a: np.ndarray, b: np.ndarray, bit: int, budget: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of sorted distinct values of ``a`` and ``b`` that differ in
    at most ``budget`` bits.  All of ``a``, and all of ``b``, agree above
    ``bit``.  If ``a`` is ``b``, every pair comes once."""
    if not len(a) or not len(b):
        return
    itself = a is b
    differ = int(np.bitwise_count((a[0] ^ b[0]) >> np.uint64(bit + 1))) if bit < BITS - 1 else 0
    stack = [(bit, np.array([[0], [len(a)], [0], [len(b)], [differ]], np.int64))]
    while stack:
        bit, nodes = stack.pop()
        nodes = nodes[:, nodes[4] <= budget]
        if nodes.shape[1] > PAIRS_AT_ONCE:
            half = nodes.shape[1] // 2
            stack += [(bit, nodes[:, :half]), (bit, nodes[:, half:])]
            continue
        wide, tall = nodes[1] - nodes[0], nodes[3] - nodes[2]
        small = (wide * tall <= 16) | (bit < 0)
        if small.any():
            leaf, n = nodes[:, small], (wide * tall)[small]
            of = np.repeat(np.arange(len(n)), n)
            at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            i, j = leaf[0, of] + at // tall[small][of], leaf[2, of] + at % tall[small][of]
            near = np.bitwise_count(a[i] ^ b[j]) <= budget
            if itself:
                near &= i < j
            yield i[near], j[near]
        nodes = nodes[:, ~small]
        if nodes.shape[1]:
            a0, a2, b0, b2, differ = nodes
            a1, b1 = split_nodes(a, a0, bit), split_nodes(b, b0, bit)
            children = [(a0, a1, b0, b1, differ), (a1, a2, b1, b2, differ), (a0, a1, b1, b2, differ + 1)]
            mirrored = np.stack([a1, a2, b0, b1, differ + 1])
            if itself:
                mirrored = mirrored[:, a0 != b0]
            below = np.concatenate([*(np.stack(c) for c in children), mirrored], axis=1)
            stack.append((bit - 1, below[:, (below[0] < below[1]) & (below[2] < below[3])]))


def hang(i: np.ndarray, j: np.ndarray, n: int) -> np.ndarray:
    """For nodes 0 to n-1 and links ``i``-``j``: the smallest node reachable."""
    root = np.arange(n)
    while True:
        a, b = root[i], root[j]
        if (a == b).all():
            return root
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != root[root]).any():
            root = root[root]


def subtree_pairs(prefix_bits: int, distance: int) -> list[int]:
    """What to flip in a subtree's number to get those within ``distance``."""
    flips = range(min(distance, prefix_bits) + 1)
    return [sum(1 << bit for bit in bits) for n in flips for bits in combinations(range(prefix_bits), n)]


def linked_fingerprints(prints: DataFrame, distance: int = 2, subtree: int = SUBTREE) -> DataFrame:
    """Links ``(a, b)`` between the distinct ``fingerprint`` values of
    ``prints``, enough to connect all that are connected by steps of at most
    ``distance`` bits.

    ``subtree`` is the number of fingerprints aimed at per subtree; the number
    of levels that are walked by sending fingerprints follows from it.  Each
    pair of subtrees returns one link per fingerprint at most, not all pairs:
    fingerprints that it connects hang on the smallest of them."""
    count = prints.count()
    prefix = min(16, max(0, ceil(log2(max(count, 1) / subtree))))
    own = F.shiftrightunsigned("fingerprint", BITS - prefix) if prefix else F.lit(0).cast("long")
    others = F.transform(F.array(*[F.lit(x).cast("long") for x in subtree_pairs(prefix, distance)]), own.bitwiseXOR)
    sent = prints.select("fingerprint", own.alias("own"), F.explode(others).alias("other")).select(
        F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "fingerprint"
    )

    def walk(table: pa.Table) -> pa.Table:
        low, high = table.column("low")[0].as_py(), table.column("high")[0].as_py()
        values = np.sort(table.column("fingerprint").to_numpy().view(np.uint64))
        bit = BITS - 1 - prefix
        cut = np.searchsorted(values, np.uint64(high << (bit + 1))) if low != high else 0
        a, b = (values[:cut], values[cut:]) if cut else (values, values)
        root = np.arange(len(values))
        for i, j in close_pairs(a, b, bit, distance) if low == high or 0 < cut < len(values) else ():
            root = hang(np.concatenate([np.arange(len(values)), i]), np.concatenate([root, j + cut]), len(values))
        hung = np.flatnonzero(root != np.arange(len(values)))
        ends = [pa.array(values[x].view(np.int64)) for x in (hung, root[hung])]
        return pa.Table.from_arrays(ends, names=["a", "b"])

    return sent.groupBy("low", "high").applyInArrow(walk, "a long, b long")


def near_copies(docs: DataFrame, shingle: int = 3, distance: int = 2, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, fingerprint, component_id)`` of every row of ``docs``.

    Documents whose fingerprints differ in at most ``distance`` bits are linked;
    ``component_id`` is the smallest key that can be reached over links, a
    document's own included.  Null and empty texts share the fingerprint 0 and
    are linked like any other; repeated rows share their component; a null key
    is never a component's name unless all its keys are null."""
    prints = stage(fingerprint(docs, shingle, key, text), "simhash")
    distinct = stage(prints.groupBy("fingerprint").agg(F.min(key).alias("first")), "simhash_distinct")
    joined = connected_components(linked_fingerprints(distinct.select("fingerprint"), distance))
    member = distinct.join(joined, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    names = member.groupBy("component").agg(F.min("first").alias("component_id"))
    named = stage(member.join(names, "component").select("fingerprint", "component_id"), "simhash_named")
    return prints.join(named, "fingerprint").select(key, "fingerprint", "component_id")
