"""Stored tables and jobs keep every row across overlapping writes, changed
layouts and stopped runs."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from reviewlake.operators.sketches import frequent_items
from reviewlake.plans import pipelines
from reviewlake.schemas import REVIEW_SCHEMA
from reviewlake.sources import tables

# Made-up raw lines.
BUSINESS = (
    '{"business_id":"b%d","name":"n","full_address":"a","city":"c","state":"s","latitude":1,"longitude":2,"review_count":3}'
)
REVIEW = (
    '{"review_id":"%s","business_id":"b","user_id":"u","stars":4,"date":"2010-01-01","text":"t",'
    '"votes":{"funny":0,"useful":0,"cool":0}}'
)
LINES = "file_name string, line_no long, value string"


def test_overlapping_partition_overwrites_keep_each_other(spark, out):
    def write(part):
        tables.overwrite_partitions(spark.createDataFrame([(part, part)], "v long, p long"), f"{out}/t", "p")

    for part in range(4):
        write(part)
    with ThreadPoolExecutor(2) as pool:
        list(pool.map(write, [0, 1] * 4))
    assert sorted(r.p for r in spark.read.parquet(f"{out}/t").collect()) == [0, 1, 2, 3]


def test_other_bucket_count_keeps_joins_whole(spark, out):
    rows = spark.createDataFrame([(f"b{i}",) for i in range(200)], "business_id string")
    for buckets in (10, 20):
        table = tables.write_clustered(rows, f"{out}/{buckets}", "layout_test", buckets=buckets, files_per_bucket=2)
        assert table.alias("a").join(table.alias("b"), "business_id").count() == 200
        assert table.groupBy("business_id").count().count() == 200


def test_ingest_keeps_only_rejects_in_the_quarantine(spark, out):
    lines = spark.createDataFrame([("f", 1, BUSINESS % 1), ("f", 2, "bad")], LINES)
    for run in (1, 2):
        result = pipelines.ingest_businesses(lines, f"{out}/t{run}", "replaced_test", f"{out}/q{run}")
        assert [r.business_id for r in spark.table("replaced_test").collect()] == ["b1"]
        assert [r.value for r in result.rejects.collect()] == ["bad"]
        assert not os.path.exists(f"{out}/q{run}/status=ok")


def test_strict_ingest_can_be_repeated_after_a_bad_line(spark, out):
    bad = spark.createDataFrame([("f", 1, REVIEW % 1), ("f", 2, "bad")], LINES)
    with pytest.raises(ValueError, match="f:2"):
        pipelines.ingest_reviews(bad, f"{out}/t", "strict_test")
    assert pipelines.ingest_reviews(bad.where("line_no = 1"), f"{out}/t", "strict_test").count() == 1


def test_append_survives_a_stopped_ledger_and_an_empty_file_name(spark, out):
    seed = spark.createDataFrame([("r0", "b", "u", 4, "d", "t", 0, 0, 0)], REVIEW_SCHEMA)
    pipelines.seed_review_table(seed, out)
    os.makedirs(f"{out}/ledger/_temporary")
    for _ in range(2):
        rows = pipelines.append_review_batches(out, spark.createDataFrame([("g", 1, REVIEW % 1), ("", 1, REVIEW % 2)], LINES))
        assert sorted(r.review_id for r in rows.collect()) == ["1", "2", "r0"]


def test_support_too_small_for_the_sketch_is_refused(spark):
    with pytest.raises(ValueError, match="support"):
        frequent_items(spark.createDataFrame([("a",)], "w string"), "w", support=1e-6)
