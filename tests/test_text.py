"""Tokenizing, word counts and report-line parsing."""

import collections
import os

import pytest

import brute
from reviewlake.operators import words
from reviewlake.plans import pipelines
from reviewlake.sources.lines import read_line_table

TOKEN_CASES = [
    ("This is for testing", {"This": 1, "is": 1, "for": 1, "testing": 1}),
    ("a A a, a", {"a": 2, "A": 1, "a,": 1}),
    ("  x\t\ty\fx\r\nz ", {"x": 2, "y": 1, "z": 1}),
    ("p\x0bq r\xa0s t　u", {"p\x0bq": 1, "r\xa0s": 1, "t　u": 1}),
    ("", {}),
]


@pytest.mark.parametrize("text,expected", TOKEN_CASES)
def test_token_counts(spark, text, expected):
    df = spark.createDataFrame([(text,)], "value string")
    got = {r.word: r.n for r in words.word_counts(df).collect()}
    assert got == expected
    assert collections.Counter(brute.tokens(text)) == expected


def test_word_count_matches_brute_force(spark, data_dir):
    lines = read_line_table(spark, os.path.join(data_dir, "text_lines.parquet"))
    expected = collections.Counter()
    for (v,) in lines.select("value").collect():
        expected.update(brute.tokens(v))
    got = {r.word: r.n for r in words.word_counts(lines).collect()}
    assert got == dict(expected)


def test_byte_order_marks_stay_in_words_and_names(spark, out):
    # Made-up lines and businesses whose first key begins with U+FEFF.
    lines = spark.createDataFrame([("\ufeffCafe \ufeffCafe",)], "value string")
    assert [tuple(r) for r in pipelines.word_count(lines, f"{out}/words").collect()] == [("\ufeffCafe", 2)]
    business = spark.createDataFrame([("\ufeffCafe", 3)], "name string, review_count long")
    assert [tuple(r) for r in pipelines.review_ranking(business, f"{out}/names").ranking.collect()] == [("\ufeffCafe", 3)]


def test_word_count_report_is_sorted_and_never_overwritten(spark, out):
    # Made-up lines for the test.
    df = spark.createDataFrame(
        [("f", 1, "b a c a"), ("f", 2, "é B a")], "file_name string, line_no long, value string"
    )
    folder = f"{out}/report"
    pipelines.word_count(df, folder)
    lines = [r.value for r in spark.read.text(folder).collect()]
    assert lines == ["B\t1", "a\t3", "b\t1", "c\t1", "é\t1"]
    with pytest.raises(Exception):
        pipelines.word_count(df, folder)


REPORT_CASES = [
    ("Route 66\t12", ("Route 66", 12)),
    ("a b 7", ("a b", 7)),
    ("x\t-3", ("x", -3)),
    ("5", ("", 5)),
    ("x\t12 ", ("x", 12)),
    ("x\t\t12", ("x\t", 12)),
    ("x\t\f+4\t", ("x\t", 4)),
    ("\t9", ("", 9)),
    ("big\t9223372036854775807", ("big", 9223372036854775807)),
]


@pytest.mark.parametrize("line,expected", REPORT_CASES)
def test_parse_report_line(spark, line, expected):
    df = spark.createDataFrame([("r", 1, line)], "file_name string, line_no long, value string")
    row = pipelines.parse_report(df).collect()[0]
    assert (row.name, row.total) == expected == brute.parse_count_line(line)


@pytest.mark.parametrize("line", ["abc12", "x\ty", "", "n\t9223372036854775808"])
def test_unparseable_report_line_fails(spark, line):
    df = spark.createDataFrame([("r", 1, line)], "file_name string, line_no long, value string")
    with pytest.raises(Exception, match="unparseable report line"):
        pipelines.parse_report(df).collect()
    with pytest.raises(ValueError):
        brute.parse_count_line(line)


def test_unparseable_line_fails_even_when_totals_are_unused(spark):
    df = spark.createDataFrame([("r", 1, "abc")], "file_name string, line_no long, value string")
    with pytest.raises(Exception, match="unparseable report line"):
        pipelines.parse_report(df).select("name").collect()


def test_real_report_lines(spark, data_dir):
    lines = read_line_table(spark, os.path.join(data_dir, "report_lines.parquet"))
    got = {(r.file_name, r.line_no): (r.name, r.total) for r in pipelines.parse_report(lines).collect()}
    expected = {(r.file_name, r.line_no): brute.parse_count_line(r.value) for r in lines.collect()}
    assert got == expected


def test_resume_ranking_keeps_repeated_names(spark, out):
    # Made-up intermediate report lines.
    df = spark.createDataFrame(
        [("r", 1, "b\t5"), ("r", 2, "a\t5"), ("r", 3, "b\t7"), ("r", 4, "9 lives\t1")],
        "file_name string, line_no long, value string",
    )
    result = pipelines.resume_ranking_from_report(df, f"{out}/report")
    assert [tuple(r) for r in result.ranking.collect()] == [("b", 7), ("a", 5), ("b", 5), ("9 lives", 1)]
    assert tuple(result.name_classes.collect()[0]) == (1, 3)
    assert [r.value for r in spark.read.text(f"{out}/report").collect()] == ["b\t7", "a\t5", "b\t5", "9 lives\t1"]


def test_text_folder_reader(spark, out):
    # Made-up files with LF, CR and CRLF line ends and blank lines.
    os.makedirs(f"{out}/texts")
    with open(f"{out}/texts/a.txt", "wb") as f:
        f.write(b"one two\r\nthree\rfour  five\n\nsix")
    with open(f"{out}/texts/b.txt", "wb") as f:
        f.write("caf\u00e9 one\n".encode())
    from reviewlake.sources.lines import text_files

    lines = text_files(spark, f"{out}/texts")
    values = sorted(r.value for r in lines.collect())
    assert values == sorted(["one two", "three", "four  five", "", "six", "caf\u00e9 one"])
    got = {r.word: r.n for r in words.word_counts(lines).collect()}
    assert got == {"one": 2, "two": 1, "three": 1, "four": 1, "five": 1, "six": 1, "caf\u00e9": 1}


def test_report_modes(spark, out):
    from pyspark.sql import functions as F

    from reviewlake.sources import reports

    df = spark.createDataFrame([("b", 2), ("a", 1)], "k string, v long")
    folder = f"{out}/r"
    reports.write_ordered_report(df, "k", "v", folder, [F.col("k")])
    with pytest.raises(Exception):
        reports.write_ordered_report(df, "k", "v", folder, [F.col("k")])
    reports.write_ordered_report(df.where("k = 'a'"), "k", "v", folder, [F.col("k")], mode="overwrite")
    assert [r.value for r in spark.read.text(folder).collect()] == ["a\t1"]
