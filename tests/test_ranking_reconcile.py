"""Ranking and reconciliation on a small made-up table and on the real tables."""

import os
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from reviewlake.operators import ranking, reconcile
from reviewlake.plans import pipelines
from reviewlake.schemas import BUSINESS_SCHEMA, REVIEW_SCHEMA

# Made-up businesses: (business_id, name, review_count, review rows to create).
CASES = [
    ("b1", "Corner Cafe", 2, 2),
    ("b2", "Corner Cafe", 3, 1),
    ("b3", "24 Hour Diner", 5, 0),
    ("b4", "Empty Shop", 0, 0),
    ("b5", "Route 66", 1, 1),
    ("b6", "Old Name", 1, 0),
    ("b6", "New Name", 2, 2),
]
ORPHAN_REVIEWS = 2  # reviews of b9, which has no business row


def _tables(spark, shuffle_seed=None):
    business = [(b, n, "1 Main St", "Mesa", "AZ", 33.5, -111.75, c) for b, n, c, _ in CASES]
    reviews = []
    for b, _, _, k in CASES:
        reviews += [b] * k
    reviews += ["b9"] * ORPHAN_REVIEWS
    review_rows = [(f"r{i}", b, "u", 5, "2013-01-01", "ok", 0, 0, 0) for i, b in enumerate(reviews)]
    if shuffle_seed is not None:
        random.Random(shuffle_seed).shuffle(business)
        random.Random(shuffle_seed).shuffle(review_rows)
    return (
        spark.createDataFrame(business, BUSINESS_SCHEMA).repartition(3),
        spark.createDataFrame(review_rows, REVIEW_SCHEMA).repartition(4),
    )


def test_ranking(spark, out):
    business, _ = _tables(spark)
    result = pipelines.review_ranking(business, f"{out}/ranking")
    assert [tuple(r) for r in result.ranking.collect()] == [
        ("24 Hour Diner", 5),
        ("Corner Cafe", 5),
        ("New Name", 2),
        ("Old Name", 1),
        ("Route 66", 1),
    ]
    assert tuple(result.name_classes.collect()[0]) == (1, 4)
    assert [r.value for r in spark.read.text(f"{out}/ranking").collect()] == [
        "24 Hour Diner\t5",
        "Corner Cafe\t5",
        "New Name\t2",
        "Old Name\t1",
        "Route 66\t1",
    ]


def test_ranking_tests_the_sum_not_the_rows(spark):
    df = spark.createDataFrame(
        [("a", 3), ("a", -3), ("b", -1), ("b", 2), ("c", 0)], "name string, review_count long"
    )
    assert [tuple(r) for r in ranking.rank_names(df).collect()] == [("b", 1)]
    totals = {r.name: (r.total_reviews, r.rows) for r in ranking.name_review_totals(df).collect()}
    assert totals == {"a": (0, 2), "b": (1, 2), "c": (0, 1)}


def test_report_refuses_line_breaks(spark, out):
    df = spark.createDataFrame([("bad\nname", 3)], "name string, review_count long")
    with pytest.raises(Exception, match="line break"):
        pipelines.review_ranking(df, f"{out}/ranking")


def test_name_classes_ascii_digits_only(spark):
    df = spark.createDataFrame(
        [("9 lives",), ("٣ arabic digit",), (" 7 leading space",), ("#1",), ("Zed",)], "name string"
    )
    assert tuple(ranking.name_class_counts(df).collect()[0]) == (1, 4)


@pytest.mark.parametrize("seed", [None, 1, 2])
def test_reconciliation_any_row_order(spark, out, seed):
    business, reviews = _tables(spark, seed)
    result = pipelines.review_reconciliation(business, reviews, f"{out}/rec", files=3)
    rows = {r.business_id: tuple(r)[1:] for r in result.rows.collect()}
    assert rows == {
        "b1": ("Corner Cafe", 2, 2, True),
        "b2": ("Corner Cafe", 3, 1, True),
        "b3": ("24 Hour Diner", 5, 0, True),
        "b4": ("Empty Shop", 0, 0, True),
        "b5": ("Route 66", 1, 1, True),
        "b6": ("New Name", 2, 2, True),
        "b9": (None, None, 2, False),
    }
    assert tuple(result.audit.collect()[0]) == (7, 6, 4)
    report = [r.value for r in spark.read.text(f"{out}/rec").collect()]
    assert sorted(report) == sorted(
        [
            "Corner Cafe --- 2\t2",
            "Corner Cafe --- 3\t1",
            "24 Hour Diner --- 5\t0",
            "Empty Shop --- 0\t0",
            "Route 66 --- 1\t1",
            "New Name --- 2\t2",
            "b9 --- -1\t2",
        ]
    )
    # Each report file is sorted by business id.
    ids_by_label = {
        "Corner Cafe --- 2": "b1", "Corner Cafe --- 3": "b2", "24 Hour Diner --- 5": "b3",
        "Empty Shop --- 0": "b4", "Route 66 --- 1": "b5", "New Name --- 2": "b6", "b9 --- -1": "b9",
    }
    per_file = spark.read.text(f"{out}/rec").select("value", F.input_file_name().alias("f")).collect()
    files = {}
    for r in per_file:
        files.setdefault(r.f, []).append(ids_by_label[r.value.split("\t")[0]])
    for ids in files.values():
        assert ids == sorted(ids)


def test_side_queries(spark):
    business, reviews = _tables(spark)
    by_name = {r.name: tuple(r)[1:] for r in reconcile.name_reconciliation(reconcile.reconcile(business, reviews)).collect()}
    assert by_name == {
        "Corner Cafe": (2, 5, 3, 2),
        "24 Hour Diner": (1, 5, 0, 5),
        "Empty Shop": (1, 0, 0, 0),
        "Route 66": (1, 1, 1, 0),
        "New Name": (1, 2, 2, 0),
    }
    assert {tuple(r) for r in reconcile.orphan_reviews(business, reviews).collect()} == {("b9", 2)}
    assert {tuple(r) for r in reconcile.businesses_without_reviews(business, reviews).collect()} == {
        ("b3", "24 Hour Diner", 5),
        ("b4", "Empty Shop", 0),
    }
    assert {tuple(r) for r in reconcile.declared_count_mismatches(business, reviews).collect()} == {
        ("b2", "Corner Cafe", 3, 1, 2),
        ("b3", "24 Hour Diner", 5, 0, 5),
    }
    tagged = reconcile.tagged_union(business, reviews)
    assert tagged.count() == len(CASES) + sum(c[3] for c in CASES) + ORPHAN_REVIEWS
    assert tagged.where("is_business").where(F.col("business").isNull()).count() == 0
    assert tagged.where("not is_business").where(F.col("business").isNotNull()).count() == 0


def test_null_id_is_one_more_id(spark):
    # Made-up rows with null ids on both sides.
    business = spark.createDataFrame(
        [(None, "x", 1), ("b1", "y", 2)], "business_id string, name string, review_count long"
    )
    reviews = spark.createDataFrame([("b1",), (None,), (None,), ("b2",)], "business_id string")
    rows = sorted(reconcile.reconcile(business, reviews).collect(), key=lambda r: str(r.business_id))
    assert [tuple(r) for r in rows] == [
        (None, "x", 1, 2, True),
        ("b1", "y", 2, 1, True),
        ("b2", None, None, 1, False),
    ]


def test_guards_only_see_accepted_rows(spark):
    # Made-up lines: the bad line has no business id, and must not trip the reconciliation.
    lines = spark.createDataFrame(
        [("f", 1, '{"review_id":"r","business_id":"b1","user_id":"u","stars":1,"date":"d","text":"t",'
                  '"votes":{"funny":0,"useful":0,"cool":0}}'), ("f", 2, "not json")],
        "file_name string, line_no long, value string",
    )
    from reviewlake.functions.records import REVIEW
    from reviewlake.plans.pipelines import accepted_rows

    business = spark.createDataFrame([("b1", "y", 1)], "business_id string, name string, review_count long")
    rows = [tuple(r) for r in reconcile.reconcile(business, accepted_rows(lines, REVIEW)).collect()]
    assert rows == [("b1", "y", 1, 1, True)]


def test_line_break_check_skips_unwritten_names(spark, out):
    # A name with a line break whose total is not positive is not written, so it does not fail.
    df = spark.createDataFrame([("bad\nname", 0), ("ok", 2)], "name string, review_count long")
    result = pipelines.review_ranking(df, f"{out}/ranking")
    assert [tuple(r) for r in result.ranking.collect()] == [("ok", 2)]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_reconciliation_against_sql(spark, data_root, sf):
    folder = os.path.join(data_root, sf)
    con = duckdb.connect()
    for t in ("stored_business", "stored_review"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    business = spark.read.parquet(f"{folder}/stored_business.parquet")
    reviews = spark.read.parquet(f"{folder}/stored_review.parquet")
    rec = reconcile.reconcile(business, reviews)
    checks = [
        (rec, reconcile.RECONCILIATION_SQL),
        (reconcile.reconciliation_audit(rec), reconcile.RECONCILIATION_AUDIT_SQL),
        (reconcile.report_labels(rec), reconcile.RECONCILIATION_REPORT_SQL),
        (reconcile.orphan_reviews(business, reviews), reconcile.ORPHAN_REVIEWS_SQL),
        (reconcile.businesses_without_reviews(business, reviews), reconcile.BUSINESSES_WITHOUT_REVIEWS_SQL),
        (reconcile.declared_count_mismatches(business, reviews), reconcile.DECLARED_COUNT_MISMATCHES_SQL),
        (reconcile.dedup_businesses(business), reconcile.DEDUP_BUSINESSES_SQL),
        (ranking.rank_names(business), ranking.RANKING_SQL),
        (ranking.name_review_totals(business), ranking.NAME_REVIEW_TOTALS_SQL),
        (reconcile.name_reconciliation(rec), reconcile.NAME_RECONCILIATION_SQL),
    ]
    for df, sql in checks:
        got = sorted(tuple(r) for r in df.collect())
        want = sorted(tuple(r) for r in con.execute(sql).fetchall())
        assert got == want, sql
    ranked = [tuple(r) for r in ranking.rank_names(business).collect()]
    assert ranked == [tuple(r) for r in con.execute(ranking.RANKING_SQL).fetchall()]
    audit = reconcile.reconciliation_audit(rec).collect()[0]
    assert audit.perfect <= audit.matched <= audit.total
    assert rec.agg(F.sum("actual_reviews")).collect()[0][0] == reviews.count()


def test_reconciliation_plan_shuffles_each_side_once(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    business = spark.read.parquet(f"{folder}/stored_business.parquet")
    reviews = spark.read.parquet(f"{folder}/stored_review.parquet")
    plan = reconcile.reconcile(business, reviews)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2, plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_aggregations_combine_before_their_single_exchange(spark, data_root):
    from reviewlake.operators import words

    folder = os.path.join(data_root, "sf0.01")
    business = spark.read.parquet(f"{folder}/stored_business.parquet")
    reviews = spark.read.parquet(f"{folder}/stored_review.parquet")
    cases = [
        (ranking.positive_name_totals(business), "partial_sum"),
        (words.word_counts(reviews.select("text"), "text"), "partial_count"),
        (reconcile.review_counts(reviews), "partial_count"),
    ]
    for df, partial in cases:
        plan = _plan(df)
        assert partial in plan, plan
        assert plan.count("Exchange hashpartitioning") == 1, plan
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    assert "ReadSchema: struct<text:string>" in reviews.select("text").transform(
        lambda d: words.word_counts(d, "text"))._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def test_only_reviews_of_repeated_ids_are_compared(spark, data_root):
    from reviewlake.operators import duplicates

    reviews = spark.read.parquet(os.path.join(data_root, "sf0.01", "stored_review.parquet"))
    plan = _plan(duplicates.duplicate_review_rows(reviews))
    # Ids are counted and hashed without exchanging a text, then choose the rows that are compared.
    first = plan[plan.rindex("Exchange hashpartitioning"):]
    assert "partial_count" in first and "LeftSemi" in plan, plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
