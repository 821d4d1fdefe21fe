"""Reports on reviews, corrected counts, delivery changes and numbered text files."""

import os
import re
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

import brute
from reviewlake.functions.records import BUSINESS
from reviewlake.operators import reconcile, reviews, words
from reviewlake.operators.upsert import delivery_changes, merge_businesses
from reviewlake.plans import jobs, pipelines
from reviewlake.sources.lines import numbered_text_files, read_line_table


def rows(found):
    return sorted((tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in found), key=repr)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_reports_match_their_sql(spark, data_root, sf):
    folder = os.path.join(data_root, sf)
    con = duckdb.connect()
    for table in ("stored_business", "stored_review", "text_lines"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    for job, sql in [
        (jobs.business_ratings, reviews.BUSINESS_RATINGS_SQL),
        (jobs.monthly_review_trend, reviews.MONTHLY_TREND_SQL),
        (jobs.reviewer_report, reviews.REVIEWER_REPORT_SQL),
        (jobs.correct_declared_counts, reconcile.CORRECTED_COUNTS_SQL),
        (jobs.reviewer_retention, reviews.RETENTION_SQL),
        (jobs.business_keywords, reviews.KEYWORDS_SQL),
        (jobs.text_search_index, words.WORD_INDEX_SQL),
    ]:
        assert rows(job(spark, folder).collect()) == rows(con.execute(sql).fetchall()), job.__name__


def test_looking_up_a_word_skips_the_rest_of_the_index(spark, data_root):
    index = jobs.text_search_index(spark, os.path.join(data_root, "sf0.01"))
    word = index.orderBy("word").first().word
    found = index.where(F.col("word") == word)
    assert found.count() > 0 and "PushedFilters: [IsNotNull(word), EqualTo(word" in found._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_category_ratings(spark, data_root, sf):
    folder = os.path.join(data_root, sf)
    stars, businesses = defaultdict(list), defaultdict(set)
    for r in spark.read.parquet(f"{folder}/stored_review.parquet").collect():
        stars[r.business_id].append(r.stars)
    for r in spark.read.parquet(f"{folder}/business_lines.parquet").collect():
        if brute.business_status(r.value) == "ok":
            named = brute._object(r.value).get("categories")
            for category in named if isinstance(named, list) else []:
                businesses[category].add(brute.business_record(r.value)[0])
    businesses.pop(None, None)
    want = {}
    for category, ids in businesses.items():
        given = [s for i in ids for s in stars[i]]
        want[category] = (len(ids), len(given), pytest.approx(sum(given) / len(given)) if given else None)
    assert {r.category: (r.businesses, r.reviews, r.mean_stars) for r in jobs.category_ratings(spark, folder).collect()} == want


def test_corrected_counts_agree_with_the_reviews(spark, data_dir):
    stored = jobs.stored_review(spark, data_dir)
    corrected = reconcile.corrected_counts(jobs.stored_business(spark, data_dir), stored)
    audit = reconcile.reconciliation_audit(reconcile.reconcile(corrected, stored)).first()
    assert audit.matched == audit.perfect > 0


def test_delivery_changes(spark, data_dir):
    stored = jobs.stored_business(spark, data_dir)
    arriving = pipelines.accepted_rows(read_line_table(spark, f"{data_dir}/business_lines.parquet"), BUSINESS)
    merged = merge_businesses(stored, arriving)
    before, after = ({r.business_id: r for r in df.collect()} for df in (reconcile.dedup_businesses(stored), merged))
    want = []
    for key, new in after.items():
        old = before.get(key)
        if old is None:
            want.append((key, "new", None, new.name, None, new.review_count))
        elif (old.name, old.review_count) != (new.name, new.review_count):
            want.append((key, "changed", old.name, new.name, old.review_count, new.review_count))
    assert rows(delivery_changes(stored, arriving).collect()) == rows(want)
    assert delivery_changes(merged, arriving).isEmpty()


def test_calendar_month(spark):
    dates = {
        "2010-7-3": "2010-07", "2010/12/31": "2010-12", "4/04/2012": "2012-04", "2011-02-29": None, "": None,
        "2012-02-29": "2012-02", "2010-7/3": None, "13/01/2012": None, "2010-07-03\n": None, " 2010-07-03": None,
        "10-07-03": None, "2010-00-10": None, None: None,
    }
    df = spark.createDataFrame([(d,) for d in dates], "date string")
    assert {r[0]: r[1] for r in df.select("date", reviews.calendar_month(F.col("date"))).collect()} == dates


def test_numbered_text_files(spark, tmp_path):
    # Made-up files with all line ends, blank lines and a byte order mark.
    bodies = {
        "a": "\ufeffone\r\ntwo\rthree\n\n four \x0b\u2028five\ufeff",
        "b": "\n\n",
        "c": "",
        "d": "".join(f"line {i}" + ("\n", "\r\n", "\r")[i % 3] for i in range(5000)),
    }
    (tmp_path / "in").mkdir()
    for name, body in bodies.items():
        (tmp_path / "in" / name).write_bytes(body.encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = numbered_text_files(spark, str(tmp_path / "in"), str(tmp_path / "blocks")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = []
    for name, body in bodies.items():
        parts = re.split(r"\r\n|\r|\n", body.removeprefix("\ufeff"))
        want += [(name, i, value) for i, value in enumerate(parts[: len(parts) - (parts[-1] == "")], 1)]
    assert rows((os.path.basename(r.file_name), r.line_no, r.value) for r in lines) == rows(want)
