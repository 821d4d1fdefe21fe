"""Stored tables, exports, sequence files, per-file conversion, appends and merges."""

import glob
import os

import pytest
from pyspark.sql import functions as F

import brute
from reviewlake.functions.records import BUSINESS, REVIEW, classify
from reviewlake.plans import pipelines
from reviewlake.schemas import BUSINESS_COLUMNS, BUSINESS_SCHEMA, REVIEW_COLUMNS, REVIEW_SCHEMA
from reviewlake.sources import json_lines, sequence_files, tables
from reviewlake.sources.lines import read_line_table


def _stored(spark, data_dir, name, schema):
    return spark.read.schema(schema).parquet(os.path.join(data_dir, f"{name}.parquet"))


def test_ingest_businesses_clustered_table(spark, data_dir, out):
    lines = read_line_table(spark, os.path.join(data_dir, "business_lines.parquet"))
    result = pipelines.ingest_businesses(lines, f"{out}/table", "ingest_test_" + os.path.basename(data_dir).replace(".", "_"), f"{out}/rejects")
    raw = lines.collect()
    ok = sorted(brute.business_record(r.value) for r in raw if brute.business_status(r.value) == "ok")
    assert sorted(tuple(r) for r in result.table.collect()) == ok
    assert result.table.count() + result.rejects.count() == len(raw)
    assert {r.status for r in result.rejects.collect()} <= {"malformed", "incomplete"}
    files = glob.glob(f"{out}/table/*.parquet")
    assert len(files) == len({f.split("_")[-1].split(".")[0] for f in files}) <= 10
    for f in files:
        ids = [r.business_id for r in spark.read.parquet(f).collect()]
        assert ids == sorted(ids)
    # A bucketed read of the stored table joins on business_id without an exchange.
    t = result.table
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = t.join(t.select("business_id"), "business_id")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_ingest_reviews_fails_and_publishes_nothing(spark, data_dir, out):
    lines = read_line_table(spark, os.path.join(data_dir, "review_lines.parquet"))
    name = "strict_reviews_" + os.path.basename(data_dir).replace(".", "_")
    with pytest.raises(Exception, match=r"bad review line raw/review/.+:\d+ \((malformed|incomplete)\)"):
        pipelines.ingest_reviews(lines, f"{out}/table", name)
    assert not spark.catalog.tableExists(name)


def test_ingest_reviews_accepts_clean_lines(spark, data_dir, out):
    reviews = _stored(spark, data_dir, "stored_review", REVIEW_SCHEMA)
    folder = json_lines.write_json_lines(json_lines.review_json(reviews), f"{out}/json")
    lines = spark.read.text(folder).select(F.lit("x").alias("file_name"), F.lit(1).cast("long").alias("line_no"), "value")
    name = "clean_reviews_" + os.path.basename(data_dir).replace(".", "_")
    stored = pipelines.ingest_reviews(lines, f"{out}/table", name)
    assert sorted(tuple(r) for r in stored.collect()) == sorted(tuple(r) for r in reviews.collect())


def test_business_json_round_trip(spark, data_dir, out):
    business = _stored(spark, data_dir, "stored_business", BUSINESS_SCHEMA)
    folder = json_lines.write_json_lines(json_lines.business_json(business), f"{out}/json")
    text = spark.read.text(folder)
    assert text.count() == business.count()
    back = text.select(F.from_json("value", BUSINESS_SCHEMA).alias("r")).select("r.*")
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in business.collect())


def test_business_json_writes_nulls(spark):
    df = spark.createDataFrame([("b", None, None, None, None, None, None, None)], BUSINESS_SCHEMA)
    row = json_lines.business_json(df).collect()[0]
    assert row.json.count("null") == 7 and "\n" not in row.json


def test_sequence_file_round_trips(spark, data_dir, out):
    business = _stored(spark, data_dir, "stored_business", BUSINESS_SCHEMA)
    keyed = business.select(F.col("business_id").alias("key"), json_lines.record_json(BUSINESS_COLUMNS).alias("json"))
    sequence_files.write_sequence_file(keyed, f"{out}/keyed", key="key")
    back = sequence_files.read_sequence_file(spark, f"{out}/keyed", BUSINESS_SCHEMA)
    rows = back.collect()
    assert all(r.key == r.business_id for r in rows)
    assert sorted(tuple(r)[1:] for r in rows) == sorted(tuple(r) for r in business.collect())

    reviews = _stored(spark, data_dir, "stored_review", REVIEW_SCHEMA)
    sequence_files.write_sequence_file(reviews.select(json_lines.record_json(REVIEW_COLUMNS).alias("json")), f"{out}/null")
    back = sequence_files.read_sequence_file(spark, f"{out}/null", REVIEW_SCHEMA)
    assert all(r.key is None for r in back.select("key").collect())
    assert sorted(tuple(r) for r in back.select(*REVIEW_COLUMNS).collect()) == sorted(
        tuple(r) for r in reviews.collect()
    )


def _line_df(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no long, value string")


def _biz(i, name="N", count=1):
    # A made-up raw business line for the tests.
    return (
        f'{{"business_id":"b{i}","name":"{name}","full_address":"a","city":"c","state":"s",'
        f'"latitude":1.5,"longitude":2,"review_count":{count}}}'
    )


def test_append_once_per_file_across_reruns_and_stops(spark, out):
    # Made-up stored reviews and deliveries.
    stored = spark.createDataFrame([("r0", "b0", "u", 3, "d", "t", 0, 0, 0)], REVIEW_SCHEMA)
    pipelines.seed_review_table(stored, f"{out}/t")

    def review(i):
        return (
            f'{{"review_id":"r{i}","business_id":"b1","user_id":"u","stars":4,"date":"d","text":"x",'
            f'"votes":{{"funny":0,"useful":1,"cool":2}}}}'
        )

    day1 = _line_df(spark, [("d1", 1, review(1)), ("d1", 2, "bad"), ("d2", 1, review(2))])
    assert pipelines.append_review_batches(f"{out}/t", day1).count() == 3
    assert pipelines.append_review_batches(f"{out}/t", day1).count() == 3
    # A stop after the rows of d3 were written but before its ledger entry.
    day2 = _line_df(spark, [("d3", 1, review(3)), ("d3", 2, review(3))])
    ok = classify(day2, REVIEW).select(*REVIEW_COLUMNS, F.col("file_name").alias("delivery"))
    tables.overwrite_partitions(ok, f"{out}/t/rows", "delivery")
    both = day1.unionByName(day2)
    result = pipelines.append_review_batches(f"{out}/t", both)
    assert sorted(r.review_id for r in result.collect()) == ["r0", "r1", "r2", "r3", "r3"]
    ledger = {r.source_file: (r.ok_lines, r.rejected_lines) for r in spark.read.parquet(f"{out}/t/ledger").collect()}
    assert ledger == {"d1": (1, 1), "d2": (1, 0), "d3": (2, 0)}
    assert [r.value for r in spark.read.parquet(f"{out}/t/quarantine").collect()] == ["bad"]
    assert glob.glob(f"{out}/t/staging/*") == []


def test_upsert_is_idempotent(spark, out):
    stored = spark.createDataFrame(
        [("b1", "Old", "a", "c", "s", 1.0, 2.0, 5), ("b2", "Keep", "a", "c", "s", 1.0, 2.0, 1)], BUSINESS_SCHEMA
    )
    # Made-up deliveries: b1 re-listed with a higher and a lower count, and a new b3.
    lines = _line_df(spark, [("f", 1, _biz(1, "New", 7)), ("f", 2, _biz(1, "Low", 2)), ("f", 3, _biz(3, "Add", 0)),
                             ("f", 4, "[1]")])
    merged = pipelines.upsert_business_table(stored, lines, f"{out}/u", "upsert_test", "v1", f"{out}/q1")
    first = sorted(tuple(r) for r in merged.collect())
    assert [(r[0], r[1], r[7]) for r in first] == [("b1", "New", 7), ("b2", "Keep", 1), ("b3", "Add", 0)]
    again = pipelines.upsert_business_table(
        spark.table("upsert_test"), lines, f"{out}/u", "upsert_test", "v2", f"{out}/q2"
    )
    assert sorted(tuple(r) for r in again.collect()) == first
    assert pipelines.staged_rejects(spark, f"{out}/q1").count() == 1


def test_ingest_on_bad_option(spark, out):
    from reviewlake.functions.records import BUSINESS

    lines = _line_df(spark, [("f", 1, _biz(1)), ("f", 2, "oops")])
    skipped = pipelines.ingest_records(lines, BUSINESS, f"{out}/t1", "on_bad_skip", f"{out}/q", on_bad="skip")
    assert skipped.table.count() == 1
    assert [(r.line_no, r.status, r.value) for r in skipped.rejects.collect()] == [(2, "malformed", "oops")]
    with pytest.raises(Exception, match="bad business line f:2"):
        pipelines.ingest_records(lines, BUSINESS, f"{out}/t2", "on_bad_fail", on_bad="fail")
    with pytest.raises(ValueError):
        pipelines.ingest_records(lines, BUSINESS, f"{out}/t3", "on_bad_other", f"{out}/q3", on_bad="maybe")


def test_clustered_write_splits_a_hot_key(spark, out):
    # Made-up rows: one business id holds a third of them.
    rows = [("hot", i) for i in range(300)] + [(f"b{i % 97}", i) for i in range(600)]
    df = spark.createDataFrame(rows, "business_id string, n long").repartition(5)
    table = tables.write_clustered(df, f"{out}/t", "hot_key_test", buckets=10, files_per_bucket=4)
    per_file = (
        spark.read.parquet(f"{out}/t")
        .select(F.input_file_name().alias("f"), "business_id", F.expr("pmod(hash(business_id), 10)").alias("b"))
        .collect()
    )
    by_file = {}
    for r in per_file:
        by_file.setdefault(r.f, []).append(r)
    for part in by_file.values():
        assert [r.business_id for r in part] == sorted(r.business_id for r in part)
        assert len({r.b for r in part}) == 1
    assert sum(any(r.business_id == "hot" for r in part) for part in by_file.values()) >= 2
    assert sorted(tuple(r) for r in table.collect()) == sorted(rows)


def test_ingest_from_raw_json_folder(spark, out):
    from reviewlake.functions.records import BUSINESS
    from reviewlake.sources.lines import text_files

    # Made-up raw delivery files.
    os.makedirs(f"{out}/raw")
    with open(f"{out}/raw/business_1.json", "w", encoding="utf-8") as f:
        f.write(_biz(1) + "\n" + "\n" + _biz(2, "Two", 5) + "\n")
    lines = text_files(spark, f"{out}/raw")
    result = pipelines.ingest_records(lines, BUSINESS, f"{out}/t", "raw_folder_ingest", f"{out}/q")
    assert sorted(r.business_id for r in result.table.collect()) == ["b1", "b2"]
    assert [(r.line_no, r.status, r.value) for r in result.rejects.collect()] == [(None, "malformed", "")]
