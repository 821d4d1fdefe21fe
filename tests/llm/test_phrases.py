"""Collocations against a plain-Python count of all phrases."""

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from reviewlake.llm import phrases


def expected(rows, least, most=2000):
    counts, totals, out = defaultdict(Counter), Counter(), {}
    for text, lang in rows:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n\v\f\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    for lang, count in counts.items():
        found = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in found.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and 100 * a >= 80 * count[p[i:j]]}
        rows = []
        for p in set(found) - inside:
            score, cut = min((2_000_000 * found[p] // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -found[p], " ".join(p).encode(), count[p[:cut]], count[p[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:most], 1):
            out[lang, rank] = (phrase.decode(), -a, left, right, totals[lang], -score)
    return out


@pytest.fixture(scope="module")
def rows():
    """Invented prose of few words, so that many phrases come again."""
    rng = random.Random(6)
    words = ["Bako", "rilo", "rilo,", "été", "suno.", "dove", "a\tb", "\n", "x  y", "no break", "日本"]
    texts = [" ".join(rng.choices(words, weights=range(1, 12), k=rng.randrange(80))) for _ in range(400)]
    return [(t, rng.choice(["aa", "zz", None])) for t in texts] + [(None, "aa"), ("", "empty"), (texts[0], "aa"), (texts[0], "aa"), (" ".join(texts), "long")]


def test_collocations(spark, rows):
    docs = spark.createDataFrame([(t, lang, 1, "x") for t, lang in rows], "text string, lang string, n int, phrase string")
    found = phrases.collocations(docs.repartition(3), least=12, most=25).collect()
    assert {(r.lang, r["rank"]): (r.phrase, r.a, r.l, r.r, r.n, r.score) for r in found} == expected(rows, 12, 25)
    assert len({r.lang for r in found}) == 4


def test_rows_are_joined_by_language_in_bounded_parts(monkeypatch):
    monkeypatch.setattr(phrases, "JOINED", 10)
    rows = [(lang, [n, phrases.BREAK] * n) for n in range(1, 9) for lang in ("aa", "zz")]
    batches = [pa.table({"lang": [r[0]], "words": [r[1]]}).to_batches()[0] for r in rows]
    parts = list(phrases.joined(iter(batches)))
    assert all(len(words) <= 10 + 16 for _, words in parts)
    for lang in ("aa", "zz"):
        assert np.concatenate([w for of, w in parts if of == lang]).tolist() == [n for of, words in rows if of == lang for n in words]


def test_forgotten_words_keep_their_numbers(monkeypatch):
    monkeypatch.setattr(phrases, "REMEMBERED", 3)
    numbers, words = phrases.WordNumbers(0), [b"a", b"b", b"c", b"d", b"a", b"d"]
    assert len({(w, numbers[w]) for w in words}) == 4 and len(numbers) <= 3
    assert set(numbers.news()[1]) == set(words) and numbers.news() == ([], [])


def test_a_full_bitmap_changes_nothing(spark, rows, monkeypatch):
    monkeypatch.setattr(phrases, "frequent_slots", lambda *_: np.full(phrases.BITS // 8, 255, np.uint8))
    docs = spark.createDataFrame(rows, "text string, lang string")
    assert phrases.collocations(docs, least=12).count() == len(expected(rows, 12))


def test_words_that_share_a_number_are_numbered_anew(spark, monkeypatch):
    numbered, clashing = phrases.occurrences, "transform(numbers, n -> 7L) numbers"

    def clashing_first(docs, text, lang, seed):
        return numbered(docs, text, lang, seed).selectExpr("lang", "n", "words", "numbers" if seed else clashing, "spelled")

    monkeypatch.setattr(phrases, "occurrences", clashing_first)
    docs = spark.createDataFrame([("one two", "aa")] * 30, "text string, lang string")
    assert [r.phrase for r in phrases.collocations(docs).collect()] == ["one two"]


def test_no_texts(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_joined_words_take_little_memory():
    rows = pa.RecordBatch.from_pydict({"lang": ["en"] * 2_000, "words": [np.arange(1, 1_001)] * 2_000})
    total = 0
    tracemalloc.start()
    for lang, words in phrases.joined(iter([rows])):
        total += len(phrases.slots(words, 2, lang)[0])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert total >= 1_990_000
    assert peak < 20_000_000
