"""Per-file status summaries, quarantine and every-n-th sampling on the real
line tables, against plain Python."""

import collections
import os

import pytest

import brute
from reviewlake.functions.records import BUSINESS, REVIEW
from reviewlake.operators import quality, sampling
from reviewlake.plans.pipelines import accepted_lines
from reviewlake.sources.lines import read_line_table


def _sources(spark, folder):
    return {
        "business": (read_line_table(spark, f"{folder}/business_lines.parquet"), BUSINESS),
        "review": (read_line_table(spark, f"{folder}/review_lines.parquet"), REVIEW),
    }


def _expected_statuses(spark, folder):
    out = []
    for source, table, fn in (
        ("business", "business_lines", brute.business_status),
        ("review", "review_lines", brute.review_status),
    ):
        for r in read_line_table(spark, f"{folder}/{table}.parquet").collect():
            out.append((source, r.file_name, r.line_no, fn(r.value), r.value))
    return out


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1", "odd"])
def test_summary_and_quarantine(spark, data_root, sf):
    folder = os.path.join(data_root, sf)
    expected = _expected_statuses(spark, folder)
    summary = collections.Counter((s, f, st) for s, f, _, st, _ in expected)
    got = {(r.source, r.file_name, r.status): r.lines for r in quality.status_summary(_sources(spark, folder)).collect()}
    assert got == dict(summary)
    bad = sorted((s, f, n, st, v) for s, f, n, st, v in expected if st != "ok")
    got_bad = sorted(tuple(r) for r in quality.quarantine(_sources(spark, folder)).collect())
    assert got_bad == bad


@pytest.mark.parametrize("sf", ["sf0.1", "odd"])
def test_every_hundredth_ok_line(spark, data_root, sf):
    lines = read_line_table(spark, os.path.join(data_root, sf, "business_lines.parquet"))
    by_file = collections.defaultdict(list)
    for r in lines.collect():
        if brute.business_status(r.value) == "ok":
            by_file[r.file_name].append((r.line_no, brute.business_record(r.value)))
    expected = set()
    for f, rows in by_file.items():
        for pos, (_, rec) in enumerate(sorted(rows), start=1):
            if pos % 100 == 0:
                expected.add((f, pos, rec[0], rec[1], rec[7]))
    got = {
        (r.file_name, r.position, r.business_id, r.name, r.review_count)
        for r in sampling.every_nth(accepted_lines(lines, BUSINESS), 100, block_lines=37).collect()
    }
    assert got == expected
    if sf == "sf0.1":
        assert expected
