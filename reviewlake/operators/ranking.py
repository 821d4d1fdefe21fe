"""Ranking of business names by their declared review counts.

The sum runs as a partial (map-side) aggregation followed by one hash exchange
on ``name``, so a chain name that covers a large share of the rows is reduced
inside each task before the shuffle.  The final order is a parallel
range-partitioned sort.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def name_review_totals(business: DataFrame) -> DataFrame:
    """One row per exact name: summed ``review_count`` and number of rows,
    keeping zero and negative totals."""
    return business.groupBy("name").agg(
        F.sum("review_count").alias("total_reviews"),
        F.count(F.lit(1)).alias("rows"),
    )


def positive_name_totals(business: DataFrame) -> DataFrame:
    """Summed declared counts per exact name, keeping names whose sum is above
    zero (the sum is tested, as in SQL ``HAVING``)."""
    return (
        business.groupBy("name")
        .agg(F.sum("review_count").alias("total_reviews"))
        .where(F.col("total_reviews") > 0)
    )


def order_ranking(totals: DataFrame) -> DataFrame:
    """Largest total first; ties by name ascending in binary order."""
    return totals.orderBy(F.col("total_reviews").desc(), F.col("name").asc())


def rank_names(business: DataFrame) -> DataFrame:
    """``(name, total_reviews)`` ranking of business names, largest first."""
    return order_ranking(positive_name_totals(business))


def starts_with_digit(name):
    first = F.substring(name, 1, 1)
    return (first >= F.lit("0")) & (first <= F.lit("9"))


def name_class_counts(ranked: DataFrame) -> DataFrame:
    """One row: how many ranked names start with an ASCII digit, and how many
    start with anything else (letters, punctuation, white space, ...)."""
    digit = F.coalesce(starts_with_digit(F.col("name")), F.lit(False))
    return ranked.agg(
        F.count_if(digit).alias("start_with_digit"),
        F.count_if(~digit).alias("start_with_letter"),
    )


# The expected results as SQL (DuckDB, tables as views under their own names).
RANKING_SQL = """
SELECT name, CAST(sum(review_count) AS BIGINT) AS total_reviews
FROM stored_business
GROUP BY name
HAVING sum(review_count) > 0
ORDER BY total_reviews DESC, name
"""

NAME_CLASS_COUNTS_SQL = """
WITH ranking AS (
  SELECT name FROM stored_business GROUP BY name HAVING sum(review_count) > 0
)
SELECT count(*) FILTER (WHERE regexp_matches(name, '^[0-9]')) AS start_with_digit,
       count(*) FILTER (WHERE NOT regexp_matches(name, '^[0-9]')) AS start_with_letter
FROM ranking
"""

NAME_REVIEW_TOTALS_SQL = """
SELECT name, CAST(sum(review_count) AS BIGINT) AS total_reviews, count(*) AS rows
FROM stored_business
GROUP BY name
"""

# Report lines as name, one separator, signed integer, trailing blanks.
PARSE_COUNT_REPORT_SQL = r"""
SELECT file_name, line_no,
       regexp_extract(value, '(?s)^(?:(.*)[ \t\f])?([+-]?[0-9]+)[ \t\f]*$', 1) AS name,
       CAST(regexp_extract(value, '(?s)^(?:(.*)[ \t\f])?([+-]?[0-9]+)[ \t\f]*$', 2) AS BIGINT) AS total
FROM report_lines
"""

RESUME_RANKING_SQL = r"""
SELECT regexp_extract(value, '(?s)^(?:(.*)[ \t\f])?([+-]?[0-9]+)[ \t\f]*$', 1) AS name,
       CAST(regexp_extract(value, '(?s)^(?:(.*)[ \t\f])?([+-]?[0-9]+)[ \t\f]*$', 2) AS BIGINT) AS total_reviews
FROM report_lines
ORDER BY total_reviews DESC, name
"""
