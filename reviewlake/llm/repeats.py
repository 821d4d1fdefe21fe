"""Removing passages that occur earlier in the corpus, byte by byte.

Positions are ranked by the string that starts there, and ranks of short
strings are combined into ranks of longer ones, doubling the length, until a
position is unique or the threshold is reached.  Ranks are 64-bit fingerprints,
since only equality matters, so the shorter lengths need no exchange.

Two exchanges decide.  The first ranks anchors: of the short strings inside
each window of the threshold's length the one of least hash, so equal windows
have equal anchors.  Most anchors are unique, and their windows with them.  The
second ranks the windows around the anchors that remain.  Anchors that are
crowded send every window by its own rank, the others all windows together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.text_arrays import text_chunks

THRESHOLD = 100
ANCHOR = 32
#: Anchors with more occurrences than one task should have to compare at once.
CROWDED = 1_000_000
BYTE_RANKS = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
MIX = np.uint64(0x9E3779B97F4A7C15)


def combined(left: np.ndarray, right: np.ndarray, length: int) -> np.ndarray:
    """Ranks of strings from the ranks of their two parts."""
    pair = (left * (MIX + np.uint64(2 * length))) ^ right
    pair ^= pair >> np.uint64(32)
    pair *= np.uint64(0xD6E8FEB86659FD93)
    return pair ^ (pair >> np.uint64(29))


def ranks(body: np.ndarray, *lengths: int) -> list[np.ndarray]:
    """Ranks of all strings of each of the rising ``lengths``."""
    rank, length, out = BYTE_RANKS[body], 1, []
    for wanted in lengths:
        while 2 * length <= wanted:
            rank, length = combined(rank[:-length], rank[length:], length), 2 * length
        step = wanted - length
        out.append(combined(rank[:-step], rank[step:], wanted) if step else rank)
    return out


def string_rank(piece: bytes) -> int:
    return int.from_bytes(xxhash.xxh64_digest(piece), "big", signed=True)


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    step = width - span
    return np.minimum(values[:-step], values[step:]) if step else values


def anchor_runs(body: np.ndarray, ends: np.ndarray, threshold: int) -> tuple[np.ndarray, ...]:
    """Runs of windows that share an anchor: ``(text, first window, windows,
    anchor, rank of the anchor)``, positions counted in ``body``."""
    if len(body) < threshold:
        return tuple(np.empty(0, np.int64) for _ in range(4)) + (np.empty(0, np.uint64),)
    (rank,) = ranks(body, ANCHOR)
    order = (rank & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(rank), dtype=np.uint64)
    anchor = (sliding_least(order, threshold - ANCHOR + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    starts = np.arange(len(anchor))
    text = np.searchsorted(ends, starts, side="right")
    inside = starts + threshold <= ends[text]
    first = inside & np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])])
    begin = np.flatnonzero(first)
    count = np.add.reduceat(inside.astype(np.int64), begin) if len(begin) else begin
    return text[begin], begin, count, anchor[begin], rank[anchor[begin]]


def anchors(docs: DataFrame, threshold: int) -> DataFrame:
    """``(rank, id)`` of every anchor of every text."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, body, ends in text_chunks(batch.column(1)):
                text, _, _, _, rank = anchor_runs(body, ends, threshold)
                ids = batch.column(0).take(pa.array(row + text))
                yield pa.RecordBatch.from_arrays([pa.array(rank.view(np.int64)), ids], names=["rank", "id"])

    return docs.mapInArrow(find, f"rank long, id {docs.schema['id'].dataType.simpleString()}")


def windows(docs: DataFrame, threshold: int) -> DataFrame:
    """Strings that hold the windows around the anchors in ``repeated``:
    ``(route, id, start, body)``.  Windows that are equal have one route.  A
    string that its task has seen before is already known to occur earlier; such
    strings come joined, without a body, ``length`` being the bytes they cover."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[bytes, tuple] = {}
        for batch in batches:
            for row, body, ends in text_chunks(batch.column(1)):
                text, begin, count, _, rank = anchor_runs(body, ends, threshold)
                out = []
                raw = body.tobytes()
                by_text = np.searchsorted(text, np.arange(len(ends) + 1))
                for t in range(len(ends)):
                    known = batch.column(2)[row + t].values
                    if known is None or not len(known):
                        continue
                    mine = slice(by_text[t], by_text[t + 1])
                    value = known.field("rank").to_numpy().view(np.uint64)
                    order = np.argsort(value)
                    at = np.minimum(np.searchsorted(value, rank[mine], sorter=order), len(value) - 1)
                    hit = value[order[at]] == rank[mine]
                    crowded = known.field("crowded").to_numpy(zero_copy_only=False)[order[at]]
                    key, base = batch.column(0)[row + t].as_py(), int(ends[t - 1]) if t else 0
                    again: list[list[int]] = []
                    for b, n, r, c in zip(begin[mine][hit], count[mine][hit], rank[mine][hit].view(np.int64), crowded[hit]):
                        for a, m in [(b + i, 1) for i in range(n)] if c else [(b, n)]:
                            piece = raw[a : a + m + threshold - 1]
                            route = string_rank(piece) if c else int(r)
                            start = int(a) - base
                            if seen.setdefault(piece, (key, start)) == (key, start):
                                out.append((route, key, start, len(piece), piece))
                            elif again and start <= again[-1][1]:
                                again[-1][1] = start + len(piece)
                            else:
                                again.append([start, start + len(piece)])
                    route = string_rank(str(key).encode())
                    out += [(route, key, start, end - start, None) for start, end in again]
                columns = list(zip(*out)) or [()] * 5
                kinds = (pa.int64(), batch.schema.field(0).type, pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds)], names=["route", "id", "start", "length", "body"]
                )

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(cut, f"route long, id {kind}, start long, length long, body binary")


def earlier(strings: DataFrame, threshold: int) -> DataFrame:
    """``(id, start, end)`` of the bytes that windows cover which start earlier.
    The strings of one route come in order, in one task."""

    def spans(table: pa.Table) -> Iterator[pa.RecordBatch]:
        known = table.column("body").is_null().to_numpy()
        ids, starts, ends = [table.column("id").filter(pa.array(known)).combine_chunks()], [], []
        starts.append(table.column("start").to_numpy()[known])
        ends.append(starts[0] + table.column("length").to_numpy()[known])
        rest = table.filter(pa.array(~known))
        if rest.num_rows:
            body = np.frombuffer(b"".join(rest.column("body").to_pylist()), np.uint8)
            length = rest.column("length").to_numpy()
            (rank,) = ranks(body, threshold)
            first = np.cumsum(length) - length
            count = length - threshold + 1
            of = np.repeat(np.arange(len(count)), count)
            place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            route = rest.column("route").to_numpy().view(np.uint64)
            window = combined(rank[first[of] + place], route[of], threshold)
            _, original, which = np.unique(window, return_index=True, return_inverse=True)
            start = rest.column("start").to_numpy()[of] + place
            number = rest.column("id").combine_chunks().dictionary_encode()
            number = (number.combine_chunks() if isinstance(number, pa.ChunkedArray) else number).indices.to_numpy()[of]
            source = original[which]
            later = np.flatnonzero((start != start[source]) | (number != number[source]))
            # Neighbouring windows of one string cover one span.
            opens = np.ones(len(later), bool)
            opens[1:] = (np.diff(later) > 1) | (np.diff(of[later]) > 0)
            begin = later[opens]
            last = later[np.append(np.flatnonzero(opens)[1:] - 1, len(later) - 1)] if len(later) else later
            ids.append(rest.column("id").take(pa.array(of[begin])).combine_chunks())
            starts.append(start[begin])
            ends.append(start[last] + threshold)
        columns = [pa.concat_arrays([c for i in ids for c in (i.chunks if isinstance(i, pa.ChunkedArray) else [i])])]
        columns += [pa.array(np.concatenate(c)) for c in (starts, ends)]
        yield pa.RecordBatch.from_arrays(columns, names=["id", "start", "end"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            routes = batch.column(0).to_numpy()
            cut = int(np.searchsorted(routes, routes[-1])) if len(routes) else 0
            if cut or held and len(routes) and held[-1].column(0)[-1].as_py() != routes[0]:
                yield from spans(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = []
            held.append(batch.slice(cut))
        if any(b.num_rows for b in held):
            yield from spans(pa.Table.from_batches(held))

    kind = strings.schema["id"].dataType.simpleString()
    ordered = strings.repartition("route").sortWithinPartitions("route", "id", "start")
    return ordered.mapInArrow(find, f"id {kind}, start long, end long")


def cut_out(docs: DataFrame) -> DataFrame:
    """Take ``found`` (pairs of start and end) out of each text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, spans = [], []
            for text, found in zip(batch.column(1), batch.column(2)):
                text, merged = text.as_py() or b"", []
                for span in sorted((s["start"], s["end"]) for s in found.as_py() or []):
                    if merged and span[0] <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], span[1])
                    else:
                        merged.append(list(span))
                edges = [0, *(edge for span in merged for edge in span), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                spans.append(merged)
            columns = [pa.array(kept, pa.binary()), pa.array(spans, pa.list_(pa.list_(pa.int64())))]
            sizes = pa.array([len(t.as_py() or b"") for t in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, *columns], names=["id", "n_bytes", "kept", "spans"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(cut, f"id {kind}, n_bytes long, kept binary, spans array<array<long>>")


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: int = THRESHOLD) -> DataFrame:
    """``(key, n_bytes, kept, spans)`` of every row: the UTF-8 size of its text,
    what stays of it, and the spans taken out.

    A byte goes if a string of ``threshold`` bytes covers it that also starts
    earlier: in a document of smaller key, or further up in the same one.
    Strings are judged on the input, not on what is left of it, and a cut may
    part the bytes of a character.  Null, empty and shorter texts stay whole.
    Rows with one key count as one document, so repeated rows don't remove each
    other; rows without a key are left as they are."""
    # Both joins with the texts are outer ones, so they share one exchange of them.
    texts = docs.select(F.col(key).alias("id"), F.col(text).cast("binary").alias("body"))
    found = anchors(texts, threshold)
    counts = found.groupBy("rank").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    repeated = found.join(counts.select("rank", (F.col("n") > CROWDED).alias("crowded")), "rank")
    per_text = repeated.groupBy("id").agg(F.collect_list(F.struct("rank", "crowded")).alias("repeated"))
    strings = windows(texts.join(per_text, "id", "left").sortWithinPartitions("id"), threshold)
    spans = earlier(strings, threshold).groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("found"))
    return cut_out(texts.join(spans, "id", "left")).withColumnRenamed("id", key)
