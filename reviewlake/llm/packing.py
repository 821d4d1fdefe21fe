"""Packing tokenized documents into sequences of a fixed length.

Only lengths matter to the packing, and there are no more different lengths
than tokens in a sequence.  So the plan is made from how often each length
occurs, a table whose size does not depend on the number of documents, and
every step of it fixes many equal sequences at once.  The pieces themselves
stay distributed and look their places up by length and number.
"""

from __future__ import annotations

import base64
import json
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.sharding import number_slots
from reviewlake.llm.staging import without

CAPACITY = 2048
SEPARATOR = 0
#: How byte-level BPE cuts a text before merging.
PRETOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def encoder(ranks: bytes, description: str) -> Callable[[str], np.ndarray]:
    """The vocabulary's encoding, which lives as long as the worker process."""
    import tiktoken

    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    special = {token["content"]: token["id"] for token in json.loads(description)["added_tokens"]}
    fast = tiktoken.Encoding("corpus", pat_str=PRETOKENS, mergeable_ranks=merges, special_tokens=special)

    def encode(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            # Its pattern matching gives up on white space of a million characters.
            return np.array(thorough_encoder(description).encode(text, add_special_tokens=False).ids, np.uint32)

    return encode


@lru_cache(maxsize=1)
def thorough_encoder(description: str):
    """The same encoding, several times slower, for texts of any kind."""
    from tokenizers import Tokenizer

    return Tokenizer.from_str(description)


def tokenize(
    docs: DataFrame, ranks_file: str, tokenizer_file: str, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY
) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: ``key``, ``piece``, ``start``,
    ``length`` and ``ids`` (unsigned 32-bit, little-endian).

    Every document is its text's tokens and a separator.  One that is longer
    than ``capacity`` is cut from its end, so only its first piece is shorter.
    A null text counts as empty and gives the separator alone; repeated rows
    give repeated pieces.  ``ranks_file`` holds the merge ranks of a byte-level
    BPE vocabulary and ``tokenizer_file`` its description in JSON; both are read
    here and sent to the workers.  Special tokens inside a text get their ids."""
    with open(ranks_file, "rb") as ranks, open(tokenizer_file, encoding="utf-8") as description:
        vocabulary = docs.sparkSession.sparkContext.broadcast((ranks.read(), description.read()))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(*vocabulary.value)
        for batch in batches:
            rows, numbers, starts, lengths, ids = [], [], [], [], []
            for row, body in enumerate(batch.column(1)):
                tokens = np.append(encode(body.as_py() or ""), np.uint32(SEPARATOR)).astype("<u4")
                n = len(tokens)
                cuts = [0, *range(n % capacity or capacity, n + 1, capacity)] if n > capacity else [0, n]
                for number, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    rows.append(row)
                    numbers.append(number)
                    starts.append(a)
                    lengths.append(b - a)
                    ids.append(tokens[a:b].tobytes())
            columns = [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(numbers, pa.int32())]
            columns += [pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(ids, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=[key, "piece", "start", "length", "ids"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(pieces, f"`{key}` {kind}, piece int, start long, length long, ids binary")


def dominant_sets(left: Counter, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Take out of ``left`` the sets that some best packing surely holds.

    A set dominates every other set with the same largest item if the other's
    remaining items fit into the place of its own.  That is so for a piece
    that fits with no other, for two pieces that fill a sequence, and for a
    piece with the largest that fits beside it where no two fit beside it."""
    fixed = []
    lengths = sorted(n for n in left if left[n])
    for length in reversed(list(lengths)):
        while left[length]:
            room = capacity - length
            at = bisect_left(lengths, room + 1) - 1
            if at >= 0 and lengths[at] == length and left[length] == 1:
                at -= 1
            if at < 0:
                members, times = (length,), left[length]
            else:
                partner = lengths[at]
                smallest = [n for n in lengths[:3] for _ in range(min(left[n] - (n == length), 2))][:2]
                if partner != room and sum(smallest) <= room and len(smallest) == 2:
                    break
                members = (length, partner)
                times = left[length] // 2 if partner == length else min(left[length], left[partner])
            fixed.append((members, times))
            for n in members:
                left[n] -= times
                if not left[n]:
                    del lengths[bisect_left(lengths, n)]
    return fixed


def best_fit(left: Counter, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit decreasing over whole lengths at a time: equal sequences are
    kept as one group, by the room they have left."""
    groups: dict[int, list[tuple[tuple, int]]] = defaultdict(list)
    rooms: list[int] = []
    full = []

    def put(room: int, members: tuple, times: int) -> None:
        if times and room == 0:
            full.append((members, times))
        elif times:
            if not groups[room]:
                insort(rooms, room)
            groups[room].append((members, times))

    for length in sorted((n for n in left if left[n]), reverse=True):
        count = left[length]
        while count:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                members, times = groups[room].pop()
                if not groups[room]:
                    del rooms[at]
            else:
                room, members, times = capacity, (), count
            each = room // length
            whole = min(times, count // each)
            some = count - whole * each if whole < times else 0
            put(room - each * length, (members, length, each), whole)
            if some:
                put(room - some * length, (members, length, some), 1)
            if members:
                put(room, members, times - whole - bool(some))
            count -= whole * each + some

    def listed(members: tuple) -> tuple[int, ...]:
        out: list[int] = []
        while members:
            members, length, each = members
            out += [length] * each
        return tuple(reversed(out))

    return full_and_open(full, groups, listed)


def full_and_open(full: list, groups: dict, listed) -> list[tuple[tuple[int, ...], int]]:
    return [(listed(m), times) for m, times in [*full, *(x for group in groups.values() for x in group)]]


def packing_plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """``(lengths, times)``: which lengths share a sequence, and in how many
    sequences; every length is used exactly as often as ``counts`` says."""
    left = Counter(counts)
    return dominant_sets(left, capacity) + best_fit(left, capacity)


def places(plan: list[tuple[tuple[int, ...], int]]) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each length: the first number of every run of its pieces, and the
    sequence and offset of that first piece; the next ones of the run have the
    same offset in the next sequences."""
    runs: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
    used: Counter = Counter()
    sequence = 0
    for lengths, times in plan:
        for length, offset in zip(lengths, accumulate(lengths, initial=0)):
            runs[length].append((used[length], sequence, offset))
            used[length] += times
        sequence += times
    return {n: tuple(np.array(column, np.int64) for column in zip(*rows)) for n, rows in runs.items()}


def pack(pieces: DataFrame, key: str = "doc_id", capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, which have a ``length``
    of 1 to ``capacity``.  It reads ``pieces`` more than once.  An empty table
    gives no sequences; repeated pieces are packed one by one.

    A piece that fills a sequence has one of its own, with a negative number.
    The others are numbered by length and find their places in the plan."""
    kept = pieces.select(*without(pieces, "sequence_id", "offset", "_number"))
    full, shorter = kept.where(F.col("length") == capacity), kept.where(F.col("length") < capacity)
    counts = {r["length"]: r["count"] for r in shorter.groupBy("length").count().collect()}
    table = pieces.sparkSession.sparkContext.broadcast(places(packing_plan(counts, capacity)))

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        out = np.empty((len(lengths), 2), np.int64)
        n, number = lengths.to_numpy(), numbers.to_numpy()
        for length in np.unique(n):
            first, sequence, offset = table.value[length]
            rows = np.flatnonzero(n == length)
            run = np.searchsorted(first, number[rows], side="right") - 1
            out[rows, 0] = sequence[run] + number[rows] - first[run]
            out[rows, 1] = offset[run]
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    numbered = number_slots(shorter, "length", key, "_number", chunks=64).withColumn("_place", place("length", "_number"))
    alone = full.select("*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return numbered.select(*without(kept), "_place.sequence_id", "_place.offset").unionByName(alone)
