"""Toxicity by comparing two language models, one of toxic and one of ordinary texts.

Both are Kneser-Ney models of words: what counts is not how often a word
occurs but after how many different words, so copies and fixed phrases add
nothing.  Each text shows a word after one other word at most, or a name that a
single text repeats would look like a common word of its class.  Each class's count is discounted by what chance could explain, and
the discounted part backs off to counts that both classes share.  A rare word
therefore says nothing about either class.  A text's score is the difference of
its two log-likelihoods over the square root of its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.text_arrays import text_chunks

SLOT_BITS = 20
#: Standard deviations of a count that may be put down to chance; which of
#: them suits the texts is learned.
DISCOUNTS = (4.0, 3.0, 2.5, 2.0, 1.5, 1.0, 0.5)
#: Bytes of words in lower case; 0 for those between words.
WORD_BYTES = np.array([ord(chr(b).lower()) if chr(b).isalnum() else 0 for b in range(128)] + list(range(128, 256)), np.uint64)
POWERS = np.cumprod(np.full(64, 0x9E3779B97F4A7C15, np.uint64))


def word_slots(body: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word to one of ``2 ** SLOT_BITS`` slots; also the text of
    each word.  Every text ends between words."""
    values = WORD_BYTES[body]
    inside = values > 0
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    hashed = np.add.reduceat(values[inside] * POWERS[place & 63], first)
    hashed = (hashed ^ hashed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return (hashed >> np.uint64(64 - SLOT_BITS)).astype(np.int64), np.searchsorted(ends, starts, side="right")


def count_contexts(docs: DataFrame, text: str, toxic: str) -> DataFrame:
    """Per slot: after how many different words its words come in ordinary and
    in toxic texts, where they first stand in each."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column(1).to_numpy().astype(np.int64)
            for row, body, ends in text_chunks(batch.column(0), after=b" "):
                slots, of = word_slots(body, ends)
                follows = np.flatnonzero(of[1:] == of[:-1]) + 1
                follows = follows[np.unique(of[follows] << SLOT_BITS | slots[follows], return_index=True)[1]]
                pair = (labels[row + of[follows]] << SLOT_BITS | slots[follows]) << SLOT_BITS | slots[follows - 1]
                yield pa.RecordBatch.from_arrays([pa.array(np.unique(pair))], names=["pair"])

    different = docs.select(text, toxic).mapInArrow(pairs, "pair long").distinct()
    slot = F.shiftright("pair", SLOT_BITS).bitwiseAND(F.lit((1 << SLOT_BITS) - 1))
    in_toxic = F.shiftright("pair", 2 * SLOT_BITS)
    return different.groupBy(slot.alias("slot")).agg(F.sum(1 - in_toxic).alias("ordinary"), F.sum(in_toxic).alias("toxic"))


@dataclass(frozen=True)
class ToxicityModel:
    """``weights``: log-likelihood of each slot's words in toxic less that in
    ordinary texts; ``middle`` and ``scale`` turn a text's ratio into a score."""

    weights: np.ndarray
    middle: float = 0.0
    scale: float = 1.0


def log_ratio(slots: np.ndarray, ordinary: np.ndarray, toxic: np.ndarray, discount: float) -> np.ndarray:
    """The two models' difference per slot; 0 for words that neither has seen."""
    counts = [toxic.astype(float), ordinary.astype(float)]
    totals = [max(x.sum(), 1.0) for x in counts]
    shared = sum(counts) / sum(totals)
    models = []
    for count, total in zip(counts, totals):
        expected = shared * total
        beyond = np.maximum(np.abs(count - expected) - discount * np.sqrt(expected), 0)
        models.append((expected + np.sign(count - expected) * beyond) / total + 0.25 / sum(totals))
    weights = np.zeros(1 << SLOT_BITS, np.float32)
    weights[slots] = np.log(models[0]) - np.log(models[1])
    return weights


def compare(docs: DataFrame, weights: np.ndarray, text: str, *columns: str) -> DataFrame:
    """``columns`` of every row and ``ratios``: for each row of ``weights``, the
    sum of the text's word weights over the square root of their number (0 for
    a text without words)."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.zeros((batch.num_rows, len(shared.value)))
            for row, body, ends in text_chunks(batch.column(0), after=b" "):
                slots, of = word_slots(body, ends)
                root = np.sqrt(np.maximum(np.bincount(of, minlength=len(ends)), 1))
                for at, variant in enumerate(shared.value):
                    out[row : row + len(ends), at] = np.bincount(of, variant[slots], len(ends)) / root
            starts = pa.array(np.arange(len(out) + 1, dtype=np.int32) * out.shape[1])
            ratios = pa.ListArray.from_arrays(starts, pa.array(out.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], ratios], names=[*columns, "ratios"])

    kinds = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in columns)
    return docs.select(text, *columns).mapInArrow(weigh, kinds + "ratios array<double>")


def part_classes(ratio: np.ndarray, label: np.ndarray) -> tuple[int, float]:
    """The fewest errors that a single limit between the classes makes, and
    that limit."""
    order = np.argsort(ratio, kind="stable")
    ratio, label = ratio[order], label[order]
    errors = np.cumsum(label) + (1 - label).sum() - np.cumsum(1 - label)
    # No limit parts equal ratios; the last one takes no text for toxic.
    errors = errors[np.append(ratio[1:] > ratio[:-1], True)]
    limits = np.unique(ratio)
    best = np.flatnonzero(errors == errors.min())
    at = best[len(best) // 2]
    above = limits[at + 1] if at + 1 < len(limits) else limits[at] + 1
    return int(errors[at]), float(limits[at] + above) / 2


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", toxic: str = "toxic", per_class: int = 50_000
) -> ToxicityModel:
    """Learn from all labelled texts, or from about ``per_class`` of each class
    where it has more.

    A fourth of the labelled texts is kept out of the counts; the discount and
    the value that part their two classes with the fewest errors are taken, and
    that value becomes score 0.5.  Labels
    that are null or without a document teach nothing; of several labels of one
    document the highest counts.  With labels of one class only, every text
    gets the score of a ratio of 0."""
    known = labels.where(F.col(toxic).isin(0, 1)).groupBy(key).agg(F.max(F.col(toxic).cast("int")).alias("_toxic"))
    sizes = dict(known.groupBy("_toxic").count().collect())
    draw = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1_000_000)) / 1_000_000
    odds = [min(1.0, per_class / sizes.get(value, 1)) for value in (0, 1)]
    apart = F.pmod(F.xxhash64(F.lit("apart"), F.col(key)), F.lit(4)) == 0
    drawn = draw < F.when(F.col("_toxic") == 1, odds[1]).otherwise(odds[0])
    counted = known.where(drawn & ~apart)
    # At most twice per_class ids to count and as many to compare.
    kept_out = known.where(apart & (draw < min(1.0, per_class / max([1, *sizes.values()]))))
    texts = docs.select(key, text)
    contexts = count_contexts(texts.join(F.broadcast(counted), key), text, "_toxic").toPandas()
    counts = [contexts[c].to_numpy() for c in ("slot", "ordinary", "toxic")]
    weights = np.stack([log_ratio(*counts, discount) for discount in DISCOUNTS])
    rest = compare(texts.join(F.broadcast(kept_out), key), weights, text, "_toxic").toPandas()
    if rest["_toxic"].nunique() < 2:
        return ToxicityModel(weights[0])
    ratios, label = np.stack(rest["ratios"].to_numpy()), rest["_toxic"].to_numpy()
    parted = [part_classes(ratio, label) for ratio in ratios.T]
    best = min(range(len(parted)), key=lambda at: parted[at][0])
    return ToxicityModel(weights[best], parted[best][1], float(ratios[label == 0, best].std()) or 1.0)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``(key, score, predicted)`` of every row.  ``score`` runs from 0 to 1;
    at 0.5 and above a text is taken for toxic.  Null and empty texts, and those
    without words, differ in no word and get the score of a ratio of 0."""
    compared = compare(docs, model.weights[None], text, key)
    score = 1 / (1 + F.exp(-(F.col("ratios")[0] - model.middle) / model.scale))
    return compared.select(key, score.alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
