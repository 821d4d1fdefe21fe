"""Phrases whose words occur together more often than apart, found level by level.

The texts become a relation of word occurrences, sorted by piece of text and
position.  A phrase of k + 1 words is two frequent phrases of k words at
neighbouring positions of one piece: because the relation is sorted, joining it
with itself on piece and position only looks at the next row, inside each task.
The joined groups are counted over all texts, and the relation is reduced to the
places where a frequent group stands before it is extended to the next length.

Most groups are rare, so they are first counted by a hash that some of them share.
A bitmap of fixed size, however many groups there are, holds the hashes that are
frequent.  This semi-join can let a rare group through, never lose a frequent
one, and the few groups that are left are then counted exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reviewlake.llm.expressions import whole_text
from reviewlake.llm.staging import stage, without

UNKNOWN = "und"
#: Ends a piece in the relation; no word has this number.
BREAK = 0
#: Capital letters A to Z in lower case, and all that ends a piece as a line feed.
PREPARED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\v\f\r", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9)
TEXTS_AT_ONCE = 500
#: Words in a row of the relation, once it is reduced.
ROW_WORDS = 1_000
#: Words that a task remembers the numbers of, and occurrences it joins at once.
REMEMBERED, JOINED = 200_000, 250_000
#: Bits of the bitmap of frequent groups and of each of its pages, and how many
#: tasks count for them.
BITS, PAGE_BITS, PAGE_TASKS = 1 << 27, 1 << 15, 64
SCORE_SCALE = 2_000_000
OCCURRENCES = "lang string, n long, words array<long>, numbers array<long>, spelled array<string>"


class WordNumbers(dict):
    """64-bit numbers of words, and which words are new since the last look."""

    def __init__(self, seed: int):
        self.seed = seed
        self.numbers, self.spelled = [], []

    def news(self) -> tuple[list[int], list[bytes]]:
        """The words met since the last call."""
        out = self.numbers, self.spelled
        self.numbers, self.spelled = [], []
        return out

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        number = self[word] = (xxhash.xxh64_intdigest(word, self.seed) or 1) - (1 << 63) or 1
        self.numbers.append(number)
        self.spelled.append(word)
        return number


def relation_rows(langs: pa.Array, sizes: list, words: list, news: list) -> pa.RecordBatch:
    longs = pa.list_(pa.int64())
    spelled = pa.array([s for _, s in news], pa.list_(pa.binary())).cast(pa.list_(pa.string()))
    columns = [langs, pa.array(sizes, pa.int64()), pa.array(words, longs), pa.array([n for n, _ in news], longs), spelled]
    return pa.RecordBatch.from_arrays(columns, names=["lang", "n", "words", "numbers", "spelled"])


def occurrences(docs: DataFrame, text: str, lang: str, seed: int) -> DataFrame:
    """One row per text: how many words it has, their numbers in order, with a
    ``BREAK`` after each piece, and the words that its task hadn't met before."""

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = WordNumbers(seed)
        for batch in batches:
            start, found, sizes, news = 0, [], [], []
            for row, body in enumerate(batch.column(1), 1):
                words: list[int] = []
                pieces = body.as_py().translate(PREPARED).split(b"\n")
                for piece in pieces:
                    words += map(numbers.__getitem__, piece.split())
                    words.append(BREAK)
                found.append(np.array(words, np.int64))
                sizes.append(len(words) - len(pieces))
                news.append(numbers.news())
                if row == len(batch) or row - start == TEXTS_AT_ONCE:
                    yield relation_rows(batch.column(0)[start:row], sizes, found, news)
                    start, found, sizes, news = row, [], [], []

    group = F.coalesce(F.col(lang).cast("string"), F.lit(UNKNOWN))
    return docs.select(group, whole_text(F.col(text)).cast("binary")).mapInArrow(numbered, OCCURRENCES)


def word_relation(docs: DataFrame, text: str, lang: str) -> tuple[DataFrame, DataFrame]:
    """The relation, and ``(number, word)`` for every word.  Where two words
    share a number, which hardly ever happens, all are numbered anew."""
    for seed in count():
        relation = stage(occurrences(docs, text, lang, seed), "phrase_occurrences")
        words = stage(relation.select(F.inline(F.arrays_zip("numbers", "spelled"))).toDF("number", "word").distinct(), "phrase_words")
        if words.groupBy("number").count().where("count > 1").isEmpty():
            return relation.select("lang", "n", "words"), words


def mixed(words: np.ndarray, length: int, lang: str) -> np.ndarray:
    """A hash of the ``length`` words from each position on, and of ``lang``."""
    positions = len(words) - length + 1
    out = np.full(positions, xxhash.xxh64_intdigest(lang), np.uint64)
    for at in range(length):
        out ^= words[at : at + positions].view(np.uint64)
        out *= np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(32)
    return out


def unbroken(words: np.ndarray, length: int) -> np.ndarray:
    """Where ``length`` words stand in a row in one piece."""
    word = words != BREAK
    positions = max(0, len(words) - length + 1)
    return np.logical_and.reduce([word[at : at + positions] for at in range(length)])


def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray]]:
    """The words of many rows of one language end to end."""
    waiting: dict[str, list[np.ndarray]] = {}
    sizes: dict[str, int] = {}
    for batch in batches:
        for lang, words in zip(batch.column("lang").to_pylist(), batch.column("words")):
            values = words.values.to_numpy()
            waiting.setdefault(lang, []).append(values)
            sizes[lang] = sizes.get(lang, 0) + len(values)
            if sizes[lang] >= JOINED:
                yield lang, np.concatenate(waiting.pop(lang))
                del sizes[lang]
        if sum(sizes.values()) >= 4 * JOINED:
            yield from ((lang, np.concatenate(waiting.pop(lang))) for lang in list(waiting))
            sizes.clear()
    yield from ((lang, np.concatenate(parts)) for lang, parts in waiting.items())


def slots(words: np.ndarray, length: int, lang: str) -> tuple[np.ndarray, np.ndarray]:
    """Where groups of ``length`` words start, and their places in the bitmap."""
    at = np.flatnonzero(unbroken(words, length))
    if not len(at):
        return at, at
    found = mixed(words, length, lang)[at]
    found %= np.uint64(BITS)
    return at, found.view(np.int64)


def binary_rows(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """``values`` as one row of bytes for each part that ends at ``ends``."""
    offsets = np.append(0, ends * values.itemsize).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def frequent_slots(relation: DataFrame, length: int, least: int) -> np.ndarray:
    """A bitmap of the slots in which ``least`` groups or more fall.  Counts
    travel by page of the bitmap, and a task has one counter per slot."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in joined(batches):
            found, counts = np.unique(slots(words, length, lang)[1], return_counts=True)
            pages, sizes = np.unique(found // PAGE_BITS, return_counts=True)
            ends = np.cumsum(sizes)
            columns = [binary_rows((found % PAGE_BITS).astype(np.uint16), ends), binary_rows(counts.astype(np.uint32), ends)]
            yield pa.RecordBatch.from_arrays([pa.array(pages), *columns], names=["page", "slots", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for page, at, counts in zip(*(column.to_pylist() for column in batch.columns)):
                if page not in total:
                    total[page] = np.zeros(PAGE_BITS, np.int64)
                total[page][np.frombuffer(at, np.uint16)] += np.frombuffer(counts, np.uint32)
        bits = [np.packbits(counted >= least, bitorder="little").tobytes() for counted in total.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int64()), pa.array(bits, pa.binary())], names=["page", "bits"])

    counted = relation.select("lang", "words").mapInArrow(partial, "page long, slots binary, counts binary")
    out = np.zeros((BITS // PAGE_BITS, PAGE_BITS // 8), np.uint8)
    for row in counted.repartition(PAGE_TASKS, "page").mapInArrow(add, "page long, bits binary").collect():
        out[row["page"]] = np.frombuffer(row["bits"], np.uint8)
    return out.ravel()


def count_groups(relation: DataFrame, length: int) -> DataFrame:
    """``(lang, phrase, a)``: how often each group of ``length`` words occurs."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in joined(batches):
            at, hashes = slots(words, length, lang)
            at = at[np.argsort(hashes)]
            # Neighbours that differ in any word are apart, so groups with one hash are too.
            new = np.ones(len(at), bool)
            new[1:] = np.logical_or.reduce([np.diff(words[at + k]) != 0 for k in range(length)])
            first = np.flatnonzero(new)
            groups = pa.FixedSizeListArray.from_arrays(pa.array(words[at[first][:, None] + np.arange(length)].ravel()), length)
            columns = [pa.repeat(lang, len(first)), groups.cast(pa.list_(pa.int64())), pa.array(np.diff(first, append=len(at)))]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "a"])

    counted = relation.mapInArrow(partial, "lang string, phrase array<long>, a long")
    return counted.groupBy("lang", "phrase").agg(F.sum("a").alias("a"))


def in_rows(words: np.ndarray) -> pa.Array:
    """Runs of words as rows of about ``ROW_WORDS``; no run is cut."""
    ends = np.flatnonzero(words == BREAK) + 1
    last = np.flatnonzero(np.diff(ends // ROW_WORDS, append=-1))
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends[last]), pa.int32()), pa.array(words))


def where_frequent(relation: DataFrame, length: int, least: int) -> DataFrame:
    """The relation reduced to runs of words in which any ``length`` neighbours
    are a group that may occur ``least`` times, each run followed by a ``BREAK``."""
    bits = relation.sparkSession.sparkContext.broadcast(frequent_slots(relation, length, least))

    def reduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in joined(batches):
            at, slot = slots(words, length, lang)
            at = at[bits.value[slot >> 3] >> (slot & 7).astype(np.uint8) & 1 > 0]
            # A run has a word for each group that starts in it, then the rest of its last one.
            ends = np.diff(at, append=-1) != 1
            place = np.arange(len(at)) + length * (np.cumsum(ends) - ends)
            out = np.full(len(at) + length * int(ends.sum()), BREAK)
            out[place] = words[at]
            for k in range(1, length):
                out[place[ends] + k] = words[at[ends] + k]
            rows = in_rows(out)
            yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(rows)), rows], names=["lang", "words"])

    return relation.select("lang", "words").mapInArrow(reduced, "lang string, words array<long>")


def frequent_groups(relation: DataFrame, longest: int, least: int) -> DataFrame:
    """``(lang, phrase, a)`` for the groups of 1 to ``longest`` words that occur
    ``least`` times or more."""
    levels = []
    for length in range(1, longest + 1):
        relation = stage(where_frequent(relation, length, least), "phrase_occurrences")
        levels.append(stage(count_groups(relation, length).where(F.col("a") >= least), "phrase_counts"))
    return reduce(DataFrame.unionByName, levels)


def lowest_cuts(candidates: DataFrame, frequent: DataFrame, longest: int) -> DataFrame:
    """Add ``l``, ``r`` and ``score`` of each candidate's lowest-scoring cut."""
    part = lambda name: frequent.select(F.col("lang"), F.col("phrase").alias(f"_{name}"), F.col("a").alias(name))
    size = F.size("phrase")
    cuts = (
        candidates.withColumn("_cut", F.explode(F.sequence(F.lit(1), size - 1)))
        .withColumns({"_l": F.slice("phrase", F.lit(1), F.col("_cut")), "_r": F.slice("phrase", F.col("_cut") + 1, size - F.col("_cut"))})
        .join(part("l"), ["lang", "_l"])
        .join(part("r"), ["lang", "_r"])
    )
    score = F.expr(f"(cast(a as decimal(20, 0)) * {SCORE_SCALE}) div (cast(l as decimal(20, 0)) + r)").alias("score")
    lowest = F.min(F.struct(score, "_cut", "l", "r")).alias("_lowest")
    found = cuts.groupBy("lang", "phrase", "a").agg(lowest)
    return found.select("lang", "phrase", "a", "_lowest.l", "_lowest.r", "_lowest.score")


def held_by_longer(candidates: DataFrame, share: int) -> DataFrame:
    """``(lang, phrase)`` of those that stand inside a longer one which occurs
    at least ``share`` percent as often."""
    size = F.size("phrase")
    parts = F.flatten(
        F.transform(
            F.sequence(F.lit(2), size - 1),
            lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda at: F.slice("phrase", at, n)),
        )
    )
    inside = candidates.where(size > 2).select("lang", F.explode(parts).alias("phrase"), F.col("a").alias("_longer"))
    longer = inside.groupBy("lang", "phrase").agg(F.max("_longer").alias("_longer"))
    often = F.col("_longer").cast("decimal(20,0)") * 100 >= F.col("a").cast("decimal(20,0)") * share
    return candidates.join(longer, ["lang", "phrase"]).where(often).select("lang", "phrase")


def top_rows(rows: DataFrame, group: str, order: list[Column], most: int) -> DataFrame:
    """The first ``most`` rows of each group, numbered by ``rank``.  Parts of a
    group are reduced before they meet, so a large one is no single task's work."""
    part = F.pmod(F.xxhash64(*rows.columns), F.lit(256))
    first = rows.withColumn("_part", part).withColumn("rank", F.row_number().over(Window.partitionBy(group, "_part").orderBy(*order)))
    first = first.where(F.col("rank") <= most).drop("_part", "rank")
    return first.withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(*order))).where(F.col("rank") <= most)


def collocations(
    docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = 4, least: int = 30, share: int = 80, most: int = 2000
) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: for each language the
    ``most`` phrases whose words stick together best.

    Letters A to Z count as lower case.  The characters ``.,;:!?`` and line
    breaks end a piece, spaces and tabs separate its words, and phrases of 2 to
    ``longest`` words count wherever they stand in a piece, overlaps included.
    Those that occur ``a >= least`` times are cut in two where
    ``a / (l + r)`` is smallest, ``l`` and ``r`` being how often the two parts
    occur; that ratio, times two million, is the score.  A phrase goes
    if a longer one around it occurs at least ``share`` percent as often.
    ``n`` is the number of words in the language.

    A null text counts as empty and a null language as ``und``; every row
    counts, repeated ones too.  Phrases of equal score are ordered by ``a``,
    then by their bytes."""
    relation, words = word_relation(docs, text, lang)
    totals = relation.groupBy("lang").agg(F.sum("n").alias("n"))
    frequent = frequent_groups(relation, longest, least)
    candidates = frequent.where(F.size("phrase") > 1)
    scored = lowest_cuts(candidates, frequent, longest).join(held_by_longer(candidates, share), ["lang", "phrase"], "left_anti")
    spelled = (
        scored.select("*", F.posexplode("phrase").alias("_at", "number"))
        .join(words, "number")
        .groupBy(*without(scored))
        .agg(F.array_sort(F.collect_list(F.struct("_at", "word"))).alias("_words"))
        .withColumn("phrase", F.array_join("_words.word", " "))
        .drop("_words")
    )
    ranked = top_rows(spelled, "lang", [F.desc("score"), F.desc("a"), F.col("phrase")], most)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
