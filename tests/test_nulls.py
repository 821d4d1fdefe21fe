"""Made-up inputs with nulls: every operator either handles them or fails loudly."""

import pytest

from reviewlake.functions.records import BUSINESS, REVIEW, classify
from reviewlake.operators import duplicates, ranking, reconcile, sketches, words
from reviewlake.plans import pipelines


def test_null_lines_are_malformed(spark):
    lines = spark.createDataFrame([("f", 1, None), (None, None, "{}")], "file_name string, line_no long, value string")
    assert sorted(r.status for r in classify(lines, BUSINESS).collect()) == ["incomplete", "malformed"]
    assert sorted(r.status for r in classify(lines, REVIEW).collect()) == ["incomplete", "malformed"]


def test_null_texts_add_no_tokens(spark):
    df = spark.createDataFrame([(None,), ("a b",), ("",)], "value string")
    assert {r.word: r.n for r in words.word_counts(df).collect()} == {"a": 1, "b": 1}
    assert sketches.approx_distinct(words.token_rows(df), "word").collect()[0][0] == 2.0


def test_null_names_form_their_own_group(spark):
    df = spark.createDataFrame([(None, 3), ("a", 1), (None, 2)], "name string, review_count long")
    ranked = [tuple(r) for r in ranking.rank_names(df).collect()]
    assert ranked == [(None, 5), ("a", 1)]
    assert tuple(ranking.name_class_counts(ranking.positive_name_totals(df)).collect()[0]) == (0, 2)


def test_null_counts_and_ids(spark):
    business = spark.createDataFrame(
        [("b1", "x", None), ("b1", "y", 2), ("b2", None, 1)], "business_id string, name string, review_count long"
    )
    reviews = spark.createDataFrame([("b1",), ("b2",)], "business_id string")
    rows = {r.business_id: tuple(r)[1:] for r in reconcile.reconcile(business, reviews).collect()}
    assert rows == {"b1": ("y", 2, 1, True), "b2": (None, 1, 1, True)}
    dup = {r.business_id: tuple(r)[1:] for r in duplicates.duplicate_business_ids(business).collect()}
    assert dup == {"b1": (2, 2, 2, 2)}


def test_null_report_line_fails(spark):
    df = spark.createDataFrame([("r", 1, None)], "file_name string, line_no long, value string")
    with pytest.raises(Exception, match="unparseable report line"):
        pipelines.parse_report(df).collect()
