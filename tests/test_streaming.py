"""Streaming jobs on small made-up landing files, in both trigger modes."""

import glob
import os

from reviewlake.functions.records import REVIEW
from reviewlake.schemas import BUSINESS_SCHEMA, RECONCILIATION_SCHEMA
from reviewlake.sources import tables
from reviewlake.streaming import batches, jobs
from reviewlake.streaming.batches import run_to_completion


def _review(i, business="b1"):
    # A made-up raw review line for the tests.
    return (
        f'{{"review_id":"r{i}","business_id":"{business}","user_id":"u","stars":4,"date":"d","text":"w{i} w",'
        f'"votes":{{"funny":0,"useful":1,"cool":2}}}}'
    )


def _land(spark, folder, rows, mode="errorifexists"):
    df = spark.createDataFrame(rows, "file_name string, line_no long, value string")
    df.write.mode(mode).partitionBy("file_name").parquet(folder)


def test_ingest_and_counts_available_now(spark, out):
    # Made-up deliveries: two files, one bad line, one repeated line.
    rows = [("a", 1, _review(1)), ("a", 2, "{bad"), ("b", 1, _review(2, "b2")), ("b", 2, _review(2, "b2"))]
    _land(spark, f"{out}/landing", rows)
    run_to_completion(jobs.start_ingest(spark, f"{out}/landing", f"{out}/ingest", REVIEW))
    assert sorted(r.review_id for r in jobs.ingested_rows(spark, f"{out}/ingest", REVIEW).collect()) == [
        "r1", "r2", "r2"]
    assert [(r.file_name, r.line_no, r.status) for r in jobs.quarantined_lines(spark, f"{out}/ingest").collect()] == [
        ("a", 2, "malformed")]
    run_to_completion(jobs.start_review_counts(spark, f"{out}/landing", f"{out}/counts"))
    assert {tuple(r) for r in jobs.review_counts_result(spark, f"{out}/counts").collect()} == {("b1", 1), ("b2", 2)}
    business = spark.createDataFrame([("b1", "One", "a", "c", "s", 1.0, 2.0, 3)], BUSINESS_SCHEMA)
    run_to_completion(jobs.start_reconciliation(spark, f"{out}/landing", f"{out}/rec", business))
    assert {tuple(r) for r in jobs.reconciliation_result(spark, f"{out}/rec").collect()} == {
        ("b1", "One", 3, 1, True), ("b2", None, None, 2, False)}


def test_polling_trigger_picks_up_new_files(spark, out):
    landing = f"{out}/landing"
    _land(spark, landing, [("t1", 1, "a b a")])
    query = jobs.start_word_count(spark, landing, f"{out}/wc", trigger="continuous", interval="1 second")
    try:
        query.processAllAvailable()
        assert {tuple(r) for r in jobs.word_count_result(spark, f"{out}/wc").collect()} == {("a", 2), ("b", 1)}
        _land(spark, landing, [("t2", 1, "b c")], mode="append")
        query.processAllAvailable()
        assert {tuple(r) for r in jobs.word_count_result(spark, f"{out}/wc").collect()} == {
            ("a", 2), ("b", 2), ("c", 1)}
    finally:
        query.stop()


def _batches(out):
    return len(glob.glob(f"{out}/_checkpoint/commits/[0-9]*"))


def test_small_files_share_a_batch(spark, out, monkeypatch):
    _land(spark, f"{out}/landing", [(f"t{i}", 1, f"a w{i}") for i in range(12)])
    expected = {("a", 12), *((f"w{i}", 1) for i in range(12))}
    run_to_completion(jobs.start_word_count(spark, f"{out}/landing", f"{out}/few"))
    assert {tuple(r) for r in jobs.word_count_result(spark, f"{out}/few").collect()} == expected
    assert _batches(f"{out}/few") == 1
    # Files larger than a batch come one at a time.
    monkeypatch.setattr(batches, "PARTITION_BYTES", 1)
    run_to_completion(jobs.start_word_count(spark, f"{out}/landing", f"{out}/many"))
    assert {tuple(r) for r in jobs.word_count_result(spark, f"{out}/many").collect()} == expected
    assert _batches(f"{out}/many") == 12


def test_upsert_takes_as_much_as_its_table_holds(spark, out, monkeypatch):
    monkeypatch.setattr(batches, "PARTITION_BYTES", 1)
    # Made-up raw lines and stored rows.
    line = (
        '{"business_id":"b%d","name":"n","full_address":"a","city":"c","state":"s","latitude":1,"longitude":2,"review_count":3}'
    )
    _land(spark, f"{out}/landing", [(f"f{i}", 1, line % i) for i in range(6)])
    stored = spark.range(20_000).selectExpr(
        "concat('s', id) business_id", "uuid() name", "'a' full_address", "'c' city", "'s' state", "1D latitude", "2D longitude", "3L review_count"
    )
    tables.write_clustered(stored, f"{out}/stored", "grown_test")
    run_to_completion(jobs.start_business_upsert(spark, f"{out}/landing", f"{out}/o", "grown_test"))
    assert tables.current_table(spark, "grown_test").count() == 20_006
    assert _batches(f"{out}/o") == 1


def test_small_review_files_share_a_reconciliation(spark, out):
    _land(spark, f"{out}/landing", [(f"f{i}", 1, _review(i, f"b{i % 2}")) for i in range(6)])
    business = spark.createDataFrame([("b1", "One", "a", "c", "s", 1.0, 2.0, 3)], BUSINESS_SCHEMA)
    run_to_completion(jobs.start_reconciliation(spark, f"{out}/landing", f"{out}/o", business))
    assert {tuple(r) for r in jobs.reconciliation_result(spark, f"{out}/o").collect()} == {
        ("b0", None, None, 3, False), ("b1", "One", 3, 3, True)}
    assert _batches(f"{out}/o") == 1


def test_reconciliation_takes_as_much_as_its_businesses_hold(spark, out, monkeypatch):
    monkeypatch.setattr(batches, "PARTITION_BYTES", 1)
    _land(spark, f"{out}/landing", [(f"f{i}", 1, _review(i, f"s{i}")) for i in range(6)])
    # Made-up stored rows.
    stored = spark.range(20_000).selectExpr("concat('s', id) business_id", "uuid() name", "3L review_count")
    run_to_completion(jobs.start_reconciliation(spark, f"{out}/landing", f"{out}/o", stored))
    result = jobs.reconciliation_result(spark, f"{out}/o")
    assert result.count() == 20_000 and result.where("actual_reviews = 1 and matched").count() == 6
    assert _batches(f"{out}/o") == 1


def test_reconciliation_does_not_broadcast_businesses(spark, out):
    # Files, since Spark broadcasts a small table of known size by itself.
    spark.createDataFrame([("b1", "One", 3, 0, True)] * 2, RECONCILIATION_SCHEMA).write.parquet(f"{out}/base")
    spark.createDataFrame([("b1", 4), ("b2", 1)], jobs.COUNT_SCHEMA).write.parquet(f"{out}/counts")
    rows = jobs.with_winners(spark.read.parquet(f"{out}/counts"), spark.read.parquet(f"{out}/base"))
    assert {tuple(r) for r in rows.collect()} == {("b1", "One", 3, 4, True), ("b2", None, None, 1, False)}
    assert "Broadcast" not in rows._jdf.queryExecution().executedPlan().toString()


def test_small_business_files_share_a_ranking(spark, out):
    # Made-up raw lines.
    line = (
        '{"business_id":"b%d","name":"n%d","full_address":"a","city":"c","state":"s","latitude":1,"longitude":2,"review_count":3}'
    )
    _land(spark, f"{out}/landing", [(f"f{i}", 1, line % (i, i % 5 // 4)) for i in range(6)])
    query = jobs.start_ranking(spark, f"{out}/landing", f"{out}/o", "small_files_test")
    run_to_completion(query)
    assert [tuple(r) for r in jobs.ranking_result(spark, "small_files_test").collect()] == [("n0", 15), ("n1", 3)]
    assert _batches(f"{out}/o") == 1
    # Each of the two totals is brought up to date once.
    assert [o.numRowsUpdated for p in query.recentProgress for o in p.stateOperators] == [2]


def test_small_review_files_share_a_count(spark, out):
    _land(spark, f"{out}/landing", [(f"f{i}", 1, _review(i, f"b{i % 2}")) for i in range(6)])
    run_to_completion(jobs.start_review_counts(spark, f"{out}/landing", f"{out}/o"))
    assert {tuple(r) for r in jobs.review_counts_result(spark, f"{out}/o").collect()} == {("b0", 3), ("b1", 3)}
    assert _batches(f"{out}/o") == 1


def test_files_of_some_megabytes_share_a_count(spark, out):
    # Made-up raw lines; each of the four files has more than half a megabyte.
    lines = spark.range(24_000).selectExpr(
        "id % 4 file_name", "id line_no",
        f"replace('{_review(0, 'b')}', 'w0 w', concat(uuid(), uuid(), uuid(), uuid())) value")
    lines.repartition(4, "file_name").write.partitionBy("file_name").parquet(f"{out}/landing")
    files = glob.glob(f"{out}/landing/*/*.parquet")
    assert len(files) == 4 and all(os.path.getsize(f) > 500_000 for f in files)
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        run_to_completion(jobs.start_review_counts(spark, f"{out}/landing", f"{out}/o"))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert [tuple(r) for r in jobs.review_counts_result(spark, f"{out}/o").collect()] == [("b", 24_000)]
    assert _batches(f"{out}/o") == 1


def test_raw_json_files_landing(spark, out):
    # Made-up raw delivery: a JSON Lines file with one good and one bad line.
    os.makedirs(f"{out}/raw")
    with open(f"{out}/raw/reviews_001.json", "w", encoding="utf-8") as f:
        f.write(_review(1) + "\n" + "{'single': 'quoted'}\n")
    run_to_completion(jobs.start_ingest(spark, f"{out}/raw", f"{out}/o", REVIEW, landing_format="text"))
    assert [r.review_id for r in jobs.ingested_rows(spark, f"{out}/o", REVIEW).collect()] == ["r1"]
    bad = jobs.quarantined_lines(spark, f"{out}/o").collect()
    assert [(r.file_name.endswith("reviews_001.json"), r.line_no, r.status) for r in bad] == [(True, None, "malformed")]
