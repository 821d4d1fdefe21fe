"""Language identification with a bit-sliced Bloom filter of letter n-grams.

The filter has one slot per hash value, and every slot one bit per language.
The slots of an n-gram, and-ed together, name all languages that hold it at
once.  A text is in the language that holds most of its n-grams, after taking
off what the filter would answer for a language by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.text_arrays import text_chunks

UNKNOWN = "und"
SLOT_BITS = 18
#: Odd multipliers, one per hash function.
HASHES = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)
MAX_LANGUAGES = 64
#: Bytes as n-grams see them: letters in lower case, all else a space.
LETTERS = np.array([ord(chr(b).lower()) if chr(b).isalpha() or b > 127 else 32 for b in range(128)] + list(range(128, 256)), np.uint32)
PADDING = (b" ", b"   ")


def grams(body: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All runs of four bytes inside one text, packed into 32 bits, and where
    each text's runs start.  Every text has at least four bytes."""
    letters = LETTERS[body]
    packed = letters[:-3] << 24 | letters[1:-2] << 16 | letters[2:-1] << 8 | letters[3:]
    inside = np.ones(len(packed), bool)
    for back in (1, 2, 3):
        inside[ends[:-1] - back] = False
    starts = np.concatenate([[0], ends[:-1]]) - 3 * np.arange(len(ends))
    return packed[inside], starts


def slots(packed: np.ndarray) -> list[np.ndarray]:
    return [packed * np.uint32(h) >> np.uint32(32 - SLOT_BITS) for h in HASHES]


@dataclass(frozen=True)
class LanguageFilter:
    languages: list[str]
    table: np.ndarray
    by_chance: np.ndarray

    @classmethod
    def build(cls, languages: list[str], packed: np.ndarray, masks: np.ndarray) -> LanguageFilter:
        """``masks`` has bit ``l`` set where language ``l`` holds the n-gram."""
        table = np.zeros(1 << SLOT_BITS, np.uint64)
        for slot in slots(packed):
            np.bitwise_or.at(table, slot, masks)
        filled = [(table >> np.uint64(bit) & np.uint64(1)).mean() for bit in range(len(languages))]
        return cls(languages, table, np.array(filled) ** len(HASHES))

    def shares(self, body: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Per text and language, the share of n-grams that the language holds."""
        packed, starts = grams(body, ends)
        first, *others = slots(packed)
        held = self.table[first]
        for slot in others:
            held &= self.table[slot]
        total = np.diff(np.append(starts, len(packed)))
        counts = [np.add.reduceat(held >> np.uint64(bit) & np.uint64(1), starts) for bit in range(len(self.languages))]
        raw = np.stack(counts, axis=1) / total[:, None]
        return np.clip((raw - self.by_chance) / (1 - self.by_chance), 0, 1)


def learn_languages(
    docs: DataFrame, text: str = "text", lang: str = "lang", per_language: int = 2000, min_share: float = 0.01, min_ratio: float = 0.2
) -> LanguageFilter:
    """Learn from about ``per_language`` different texts of each language, or
    all there are (chosen by a hash of the text; rows without text or language
    teach nothing).

    A language holds an n-gram that at least ``min_share`` of its texts have,
    if that is at least ``min_ratio`` of the share in any other language.  The
    first rule bounds the filter by the n-grams of a mean text over that share,
    however many texts there are; the second keeps foreign quotations out.
    Without labelled texts, every text is ``und``."""
    known = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    # Copies count once, or a text that occurs very often would leave no room for others.
    different = known.select("lang", F.xxhash64("text")).distinct()
    sizes = {r["lang"]: r["count"] for r in different.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()}
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(f"can tell at most {MAX_LANGUAGES} languages apart")
    if not sizes:
        return LanguageFilter.build([UNKNOWN], np.empty(0, np.uint32), np.empty(0, np.uint64))
    languages = sorted(sizes)
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    odds = F.create_map(*[F.lit(x) for name in languages for x in (name, min(1.0, per_language / sizes[name]))])
    number = F.create_map(*[F.lit(x) for i, name in enumerate(languages) for x in (name, i)])
    sample = known.where(draw < odds[F.col("lang")]).select(number[F.col("lang")].cast("int").alias("lang"), "text").distinct()

    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of = batch.column(0).to_numpy()
            for row, body, ends in text_chunks(batch.column(1), *PADDING):
                packed, starts = grams(body, ends)
                text_of = np.repeat(np.arange(len(ends)), np.diff(np.append(starts, len(packed))))
                once = np.unique(text_of.astype(np.uint64) << np.uint64(32) | packed)
                language = of[row + (once >> np.uint64(32)).astype(np.int64)].astype(np.uint64)
                keys, texts = np.unique(language << np.uint64(32) | once & np.uint64(0xFFFFFFFF), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(texts)], names=["key", "texts"])

    counted = sample.mapInArrow(seen, "key long, texts long").groupBy("key").agg(F.sum("texts").alias("texts"))
    sampled = dict(sample.groupBy("lang").count().collect())
    total = F.create_map(*[F.lit(x) for pair in sampled.items() for x in pair])
    share = F.col("texts") / total[F.shiftright("key", 32).cast("int")]
    common = counted.withColumn("share", share).where(F.col("share") >= min_share).toPandas()
    packed, at = np.unique(common["key"].to_numpy() & 0xFFFFFFFF, return_inverse=True)
    held = np.zeros((len(packed), len(languages)))
    held[at, common["key"].to_numpy() >> 32] = common["share"]
    holds = (held > 0) & (held >= min_ratio * held.max(axis=1, initial=0, keepdims=True))
    masks = (holds.astype(np.uint64) << np.arange(len(languages), dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
    return LanguageFilter.build(languages, packed.astype(np.uint32), masks)


def identify(docs: DataFrame, model: LanguageFilter, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``(key, lang_pred, score)`` of every row of ``docs``.

    ``score`` is the share of the text's n-grams that the language holds.  A
    null text, or one without letters, is ``und`` with score 0.  Of languages
    that hold equally much, the first by name is taken."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array(shared.value.languages)
        for batch in batches:
            best, score = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows)
            for row, body, ends in text_chunks(batch.column(1), *PADDING):
                shares = shared.value.shares(body, ends)
                best[row : row + len(ends)], score[row : row + len(ends)] = shares.argmax(axis=1), shares.max(axis=1)
            columns = [batch.column(0), names.take(pa.array(best)), pa.array(score), batch.column(2)]
            yield pa.RecordBatch.from_arrays(columns, names=[key, "lang_pred", "score", "_letters"])

    letters = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("_letters")
    kind = docs.schema[key].dataType.simpleString()
    scored = docs.select(key, text, letters).mapInArrow(predict, f"`{key}` {kind}, lang_pred string, score double, _letters boolean")
    return scored.select(
        key,
        F.when(F.col("_letters"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("_letters"), F.col("score")).otherwise(0.0).alias("score"),
    )
