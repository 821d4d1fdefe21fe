"""End-to-end jobs against plain-Python versions over the real tables."""

import collections
import os

import pytest

import brute
from reviewlake.plans import jobs
from reviewlake.schemas import BUSINESS_COLUMNS, REVIEW_COLUMNS


def _ok(spark, folder, table, status_fn, record_fn):
    rows = spark.read.parquet(f"{folder}/{table}.parquet").collect()
    return [record_fn(r.value) for r in rows if status_fn(r.value) == "ok"]


def _rank(business):
    totals = collections.defaultdict(int)
    for b in business:
        totals[b[1]] += b[7]
    ranked = [(n, t) for n, t in totals.items() if t > 0]
    return sorted(ranked, key=lambda x: (-x[1], x[0].encode("utf-8")))


def _winners(business):
    best = {}
    for b in business:
        key = (b[7], b[1].encode("utf-8"))
        if b[0] not in best or key > best[b[0]][0]:
            best[b[0]] = (key, b)
    return {k: v[1] for k, v in best.items()}


def _reconcile(business, review_ids):
    winners = _winners(business)
    counts = collections.Counter(review_ids)
    out = set()
    for i in set(winners) | set(counts):
        w = winners.get(i)
        out.add((i, w[1] if w else None, w[7] if w else None, counts.get(i, 0), w is not None))
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_ingest_and_rank(spark, folder):
    ok = _ok(spark, folder, "business_lines", brute.business_status, brute.business_record)
    got = [tuple(r) for r in jobs.ingest_and_rank(spark, folder).collect()]
    assert got == _rank(ok)


def test_ingest_and_reconcile(spark, folder):
    biz = _ok(spark, folder, "business_lines", brute.business_status, brute.business_record)
    rev = _ok(spark, folder, "review_lines", brute.review_status, brute.review_record)
    got = {tuple(r) for r in jobs.ingest_and_reconcile(spark, folder).collect()}
    assert got == _reconcile(biz, [r[1] for r in rev])


def test_rank_after_upsert(spark, folder):
    stored = [tuple(r[c] for c in BUSINESS_COLUMNS) for r in spark.read.parquet(f"{folder}/stored_business.parquet").collect()]
    new = _ok(spark, folder, "business_lines", brute.business_status, brute.business_record)
    merged = list(_winners(stored + new).values())
    got = [tuple(r) for r in jobs.rank_after_upsert(spark, folder).collect()]
    assert got == _rank(merged)


def test_reconcile_after_append(spark, folder):
    stored_b = [tuple(r[c] for c in BUSINESS_COLUMNS) for r in spark.read.parquet(f"{folder}/stored_business.parquet").collect()]
    stored_r = [r.business_id for r in spark.read.parquet(f"{folder}/stored_review.parquet").collect()]
    new = _ok(spark, folder, "review_lines", brute.review_status, brute.review_record)
    got = {tuple(r) for r in jobs.reconcile_after_append(spark, folder).collect()}
    assert got == _reconcile(stored_b, stored_r + [r[1] for r in new])


def test_append_review_batches_law(spark, folder):
    stored = spark.read.parquet(f"{folder}/stored_review.parquet")
    new = _ok(spark, folder, "review_lines", brute.review_status, brute.review_record)
    got = jobs.append_review_batches(spark, folder)
    assert got.columns == list(REVIEW_COLUMNS)
    expected = sorted([tuple(r) for r in stored.collect()] + new, key=repr)
    assert sorted((tuple(r) for r in got.collect()), key=repr) == expected


def test_tagged_union(spark, folder):
    business = spark.read.parquet(f"{folder}/stored_business.parquet").collect()
    reviews = spark.read.parquet(f"{folder}/stored_review.parquet").collect()
    got = jobs.tagged_union(spark, folder).collect()
    expected = collections.Counter(
        [(b.business_id, True, tuple(b[c] for c in BUSINESS_COLUMNS)) for b in business]
        + [(r.business_id, False, None) for r in reviews]
    )
    assert collections.Counter(
        (r.business_id, r.is_business, tuple(r.business) if r.business is not None else None) for r in got
    ) == expected


def test_refresh_all_reports(spark, folder):
    outputs = {r.output: r.rows for r in jobs.refresh_all_reports(spark, folder).collect()}
    biz_lines = spark.read.parquet(f"{folder}/business_lines.parquet").collect()
    ok_biz = [brute.business_record(r.value) for r in biz_lines if brute.business_status(r.value) == "ok"]
    assert outputs["business_table"] == len(ok_biz)
    assert outputs["business_table"] + outputs["business_rejects"] == len(biz_lines)
    assert outputs["ranking_report"] == len(_rank(ok_biz))
    assert outputs["audit"] == 1 and outputs["name_classes"] == 1
    words = {t for r in spark.read.parquet(f"{folder}/text_lines.parquet").collect() for t in brute.tokens(r.value)}
    assert outputs["word_count_report"] == len(words)
