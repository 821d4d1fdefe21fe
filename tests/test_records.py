"""JSON line validation: hand-written edge cases and every line of the real tables."""

import os

import pytest
from pyspark.sql import functions as F

import brute
from reviewlake.functions.records import BUSINESS, REVIEW, classify
from reviewlake.schemas import BUSINESS_COLUMNS, REVIEW_COLUMNS
from reviewlake.sources.lines import read_line_table

# Seven made-up business lines; line 4 is blank.
BUSINESS_LINES = [
    '{"business_id":"b1","name":"Corner Cafe","full_address":"1 Elm St\\nUnit 2","city":"Mesa","state":"AZ",'
    '"latitude":33.5,"longitude":-111.75,"review_count":2,"open":true}',
    '{"business_id":"b2","name":"Whole Degrees","full_address":"2 Elm St","city":"Mesa","state":"AZ",'
    '"latitude":33,"longitude":-112,"review_count":0}',
    '{"business_id":"b3","name":"Cut Off',
    "",
    '{"business_id":"b4","full_address":"4 Elm St","city":"Mesa","state":"AZ","latitude":33.5,'
    '"longitude":-111.75,"review_count":1}',
    '{"business_id":"b5","name":"Text Count","full_address":"5 Elm St","city":"Mesa","state":"AZ",'
    '"latitude":33.5,"longitude":-111.75,"review_count":"3"}',
    "[1,2]",
]
BUSINESS_EXPECTED = ["ok", "ok", "malformed", "malformed", "incomplete", "malformed", "malformed"]

# Four made-up review lines.
REVIEW_LINES = [
    '{"review_id":"r1","business_id":"b1","user_id":"u1","stars":5,"date":"2013-04-01",'
    '"text":"Très bon.\\nAgain!","votes":{"funny":1,"useful":2,"cool":3},"type":"review"}',
    '{"review_id":"r2","business_id":"b1","user_id":"u2","stars":4.0,"date":"2013-04-02","text":"ok",'
    '"votes":{"funny":0,"useful":0,"cool":0}}',
    '{"review_id":"r3","business_id":"b2","user_id":"u1","stars":3,"date":"2013-04-03","text":"ok",'
    '"votes":{"funny":0,"useful":0}}',
    '{"review_id":"r4","business_id":"b2","user_id":"u3","stars":1,"date":"2013-04-04","text":"ok"}',
]
REVIEW_EXPECTED = ["ok", "malformed", "incomplete", "incomplete"]

# Made-up numbers in string fields, which stay as they are written.
WRITTEN = ["7.50", "1e5", "1E+2", "-0", "0.0", "12", "123456789012345678901234567890", "1.0E-7"]

# More made-up edge cases: (line, expected business status).
EXTRA_BUSINESS = [
    ('  {"business_id":"a","name":"x","full_address":"f","city":"c","state":"s","latitude":1,'
     '"longitude":2,"review_count":3} trailing text', "ok"),
    ("{'business_id':'a','name':'x','full_address':'f','city':'c','state':'s','latitude':1,"
     "'longitude':2,'review_count':3}", "malformed"),
    ('{"business_id":"a","name":"x","full_address":"f","city":"c","state":"s","latitude":1,'
     '"longitude":2,"review_count":3,}', "malformed"),
    ('{"business_id":7,"name":"x","full_address":"f","city":"c","state":"s","latitude":1,'
     '"longitude":2,"review_count":3}', "ok"),
    ('{"business_id":"a","name":null,"full_address":"f","city":"c","state":"s","latitude":1,'
     '"longitude":2,"review_count":3}', "incomplete"),
    ('{"business_id":"a","name":"x","full_address":"f","city":"c","state":"s","latitude":"1",'
     '"longitude":2,"review_count":3}', "malformed"),
    ('{"business_id":"a","name":"x","full_address":"f","city":"c","state":"s","latitude":NaN,'
     '"longitude":2,"review_count":3}', "malformed"),
    ('{"business_id":"a","name":"x","full_address":"f","city":"c","state":"s","latitude":1,'
     '"longitude":2,"review_count":99999999999999999999}', "malformed"),
    ('{"business_id":"a","name":"x","full_address":"f","city":"c","state":"s","latitude":1,'
     '"longitude":2,"review_count":2.0}', "malformed"),
    ("   ", "malformed"),
    ('[{"business_id":"a","name":"x","full_address":"f","city":"c","state":"s","latitude":1,'
     '"longitude":2,"review_count":3}]', "malformed"),
    ("{}", "incomplete"),
    ('{"business_id":true,"name":"x","full_address":"f","city":"c","state":"s","latitude":1,'
     '"longitude":2,"review_count":3}', "malformed"),
    ('{"business_id":"a","name":{"n":1},"full_address":"f","city":"c","state":"s","latitude":1,'
     '"longitude":2,"review_count":3}', "malformed"),
    ('{"business_id":"a","name":["x"],"full_address":"f","city":"c","state":"s","latitude":1,'
     '"longitude":2,"review_count":3}', "malformed"),
    ('{"business_id":"a","name":"true","full_address":"{not json","city":"[c]","state":"s","latitude":1,'
     '"longitude":2,"review_count":3}', "ok"),
    ('{"business_id":"a","name":null,"full_address":"f","city":"c","state":false,"latitude":1,'
     '"longitude":2,"review_count":3}', "malformed"),
]


def _lines(spark, values):
    return spark.createDataFrame(
        [("f.json", i + 1, v) for i, v in enumerate(values)], "file_name string, line_no long, value string"
    )


def _statuses(spark, values, kind):
    rows = classify(_lines(spark, values), kind).orderBy("line_no").collect()
    return [r.status for r in rows]


def test_business_fixture(spark):
    assert _statuses(spark, BUSINESS_LINES, BUSINESS) == BUSINESS_EXPECTED
    assert [brute.business_status(v) for v in BUSINESS_LINES] == BUSINESS_EXPECTED


def test_whole_number_coordinates_stay_doubles(spark):
    rows = classify(_lines(spark, BUSINESS_LINES[:2]), BUSINESS).orderBy("line_no").collect()
    assert rows[0].latitude == 33.5 and rows[0].full_address == "1 Elm St\nUnit 2"
    assert rows[1].latitude == 33.0 and rows[1].longitude == -112.0


def test_review_fixture(spark):
    assert _statuses(spark, REVIEW_LINES, REVIEW) == REVIEW_EXPECTED
    assert [brute.review_status(v) for v in REVIEW_LINES] == REVIEW_EXPECTED
    first = classify(_lines(spark, REVIEW_LINES[:1]), REVIEW).collect()[0]
    assert (first.funny_votes, first.useful_votes, first.cool_votes) == (1, 2, 3)
    assert first.text == "Très bon.\nAgain!"


def test_extra_edge_cases(spark):
    values = [v for v, _ in EXTRA_BUSINESS]
    expected = [e for _, e in EXTRA_BUSINESS]
    assert _statuses(spark, values, BUSINESS) == expected
    assert [brute.business_status(v) for v in values] == expected


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1", "odd"])
@pytest.mark.parametrize("table,kind", [("business_lines", BUSINESS), ("review_lines", REVIEW)])
def test_every_real_line_matches_brute_force(spark, data_root, sf, table, kind):
    lines = read_line_table(spark, os.path.join(data_root, sf, f"{table}.parquet"))
    cols = list(BUSINESS_COLUMNS if kind is BUSINESS else REVIEW_COLUMNS)
    rows = classify(lines, kind).select("value", "status", *cols).collect()
    status_fn = brute.business_status if kind is BUSINESS else brute.review_status
    record_fn = brute.business_record if kind is BUSINESS else brute.review_record
    assert rows
    for r in rows:
        assert r.status == status_fn(r.value), r.value
        if r.status == "ok":
            assert tuple(r[c] for c in cols) == record_fn(r.value), r.value


def test_one_parse_per_line(spark):
    df = classify(_lines(spark, BUSINESS_LINES), BUSINESS).where(F.col("status") == "ok")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("StructField(_corrupt_record") == 1
    assert "*(2) Filter" in plan or "*(3) Filter" in plan


def test_numbers_in_string_fields_keep_their_text(spark):
    line = '{"name":%s,"business_id":"7.5","full_address":"\\"name\\":1.50","city":"1e5","state" : 1.50 ,"latitude":1,"longitude":2,"review_count":3}'
    lines = spark.createDataFrame([(line % n,) for n in WRITTEN], "value string")
    found = classify(lines, BUSINESS).select("status", "name", "business_id", "full_address", "city", "state").collect()
    assert [tuple(r) for r in found] == [("ok", n, "7.5", '"name":1.50', "1e5", "1.50") for n in WRITTEN]
