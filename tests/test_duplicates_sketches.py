"""Duplicate detection, sketches and every-n-th sampling against brute force."""

import collections
import os

import pytest

import brute
from reviewlake.operators import duplicates, sampling, sketches, words
from reviewlake.schemas import REVIEW_COLUMNS
from reviewlake.sources.lines import read_line_table


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_duplicate_review_rows(spark, data_root, sf):
    reviews = spark.read.parquet(os.path.join(data_root, sf, "stored_review.parquet"))
    rows = [tuple(r[c] for c in REVIEW_COLUMNS) for r in reviews.collect()]
    by_id = collections.defaultdict(list)
    for r in rows:
        by_id[r[0]].append(r)
    expected = {k: (len(v), len(set(v)) == 1) for k, v in by_id.items() if len(v) >= 2}
    got = {r.review_id: (r.copies, r.identical) for r in duplicates.duplicate_review_rows(reviews).collect()}
    assert got == expected


def test_duplicate_review_rows_with_nulls(spark):
    # Made-up rows: copies that differ only by where a null sits.
    schema = "review_id string, business_id string, user_id string"
    df = spark.createDataFrame(
        [("r1", "a", None), ("r1", None, "a"), ("r2", "x", "y"), ("r2", "x", "y"), ("r3", "x", "y")], schema
    )
    got = {r.review_id: (r.copies, r.identical) for r in
           duplicates.duplicate_review_rows(df, ("review_id", "business_id", "user_id")).collect()}
    assert got == {"r1": (2, False), "r2": (2, True)}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_duplicate_business_ids(spark, data_root, sf):
    business = spark.read.parquet(os.path.join(data_root, sf, "stored_business.parquet"))
    groups = collections.defaultdict(list)
    for r in business.collect():
        groups[r.business_id].append(r)
    expected = {
        k: (len(v), len({x.name for x in v}), max(x.review_count for x in v), min(x.review_count for x in v))
        for k, v in groups.items()
        if len(v) >= 2
    }
    got = {r.business_id: tuple(r)[1:] for r in duplicates.duplicate_business_ids(business).collect()}
    assert got == expected


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_approx_distinct_words_within_three_percent(spark, data_root, sf):
    lines = read_line_table(spark, os.path.join(data_root, sf, "text_lines.parquet"))
    exact = len({t for (v,) in lines.select("value").collect() for t in brute.tokens(v)})
    est = sketches.approx_distinct(words.token_rows(lines), "word").collect()[0][0]
    assert abs(est - exact) <= 0.03 * exact


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_frequent_words(spark, data_root, sf):
    lines = read_line_table(spark, os.path.join(data_root, sf, "text_lines.parquet"))
    counts = collections.Counter(t for (v,) in lines.select("value").collect() for t in brute.tokens(v))
    total = sum(counts.values())
    got = {r.word: r.n for r in sketches.frequent_items(words.token_rows(lines), "word", 0.001).collect()}
    for w, n in counts.items():
        if n >= 0.001 * total:
            assert got.get(w) == n
    for w, n in got.items():
        assert n >= 0.0005 * total and n == counts[w]


def test_frequent_items_with_one_hot_key(spark):
    # Made-up skewed keys: one key holds a third of the rows, the rest are spread thin.
    rows = [("hot",)] * 3000 + [(f"k{i % 2000}",) for i in range(6000)] + [("warm",)] * 100
    df = spark.createDataFrame(rows, "k string").repartition(7)
    got = {r.k: r.n for r in sketches.frequent_items(df, "k", 0.01).collect()}
    assert got == {"hot": 3000, "warm": 100}


@pytest.mark.parametrize("block", [3, 7, 1_000_000])
def test_numbering_within_file_by_blocks(spark, block):
    # Made-up line numbers with gaps, three files of different sizes.
    rows = [("a", n) for n in range(1, 40) if n % 5] + [("b", n) for n in range(10, 25, 2)] + [("c", 1)]
    df = spark.createDataFrame(rows, "file_name string, line_no long").repartition(4)
    got = {(r.file_name, r.line_no): r.position for r in sampling.number_within_file(df, block).collect()}
    expected = {}
    for f in ("a", "b", "c"):
        for i, n in enumerate(sorted(n for g, n in rows if g == f), start=1):
            expected[(f, n)] = i
    assert got == expected
    nth = {(r.file_name, r.position) for r in sampling.every_nth(df, 4, block).collect()}
    assert nth == {(f, p) for (f, _), p in expected.items() if p % 4 == 0}
