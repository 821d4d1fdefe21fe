"""What the reviews say about businesses, states and reviewers.

Reviews are counted and summed per business or reviewer before they meet
another table, so a business that holds a large share of all reviews sends a
few rows per task to the join, not its reviews.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reviewlake.functions.records import BUSINESS, JSON_OPTIONS, OK, classify
from reviewlake.functions.text import tokens
from reviewlake.operators.reconcile import winning_businesses


def business_ratings(business: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per stored business id: the winning record's ``name``, its
    ``reviews``, their different ``reviewers``, ``mean_stars`` and
    ``useful_votes``.  Without reviews the counts are 0 and the mean is null."""
    rated = reviews.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.countDistinct("user_id").alias("reviewers"),
        F.avg("stars").alias("mean_stars"),
        F.sum("useful_votes").alias("useful_votes"),
    )
    none = F.lit(0).cast("long")
    return winning_businesses(business).join(rated, "business_id", "left").select(
        "business_id",
        "name",
        F.coalesce("reviews", none).alias("reviews"),
        F.coalesce("reviewers", none).alias("reviewers"),
        "mean_stars",
        F.coalesce("useful_votes", none).alias("useful_votes"),
    )


def calendar_month(date: Column) -> Column:
    """``YYYY-MM`` of a date written year-month-day, year/month/day or
    month/day/year; null for other texts and days that are in no calendar."""

    def iso(pattern: str, year: int, month: int, day: int) -> Column:
        part = [F.regexp_extract(date, pattern, group) for group in (year, month, day)]
        return F.when(date.rlike(pattern), F.concat_ws("-", part[0], F.lpad(part[1], 2, "0"), F.lpad(part[2], 2, "0")))

    day = F.coalesce(
        iso(r"^([0-9]{4})([-/])([0-9]{1,2})\2([0-9]{1,2})\z", 1, 3, 4),
        iso(r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z", 3, 1, 2),
    )
    return F.when(day.try_cast("date").isNotNull(), F.substring(day, 1, 7))


def monthly_trend(business: DataFrame, reviews: DataFrame) -> DataFrame:
    """``reviews``, reviewed ``businesses`` and ``mean_stars`` per ``state`` and
    ``month``.  Reviews of unknown businesses have a null state, unreadable
    dates a null month."""
    states = (
        business.groupBy("business_id")
        .agg(F.max(F.struct("review_count", "name", "state")).alias("w"))
        .select("business_id", F.col("w.state").alias("state"))
    )
    monthly = reviews.groupBy("business_id", calendar_month(F.col("date")).alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("stars").alias("stars"), F.count("stars").alias("rated")
    )
    # A business has one row per month here, so counting rows counts businesses.
    return monthly.join(states, "business_id", "left").groupBy("state", "month").agg(
        F.sum("n").alias("reviews"),
        F.count("business_id").alias("businesses"),
        F.try_divide(F.sum("stars"), F.sum("rated")).alias("mean_stars"),
    )


def reviewer_report(reviews: DataFrame) -> DataFrame:
    """Per ``user_id``: ``reviews``, the ``businesses`` reviewed, ``mean_stars``
    and ``expected_stars``, what the same businesses get from everybody (once
    per review).  A mean below the expected one marks a harsh reviewer."""
    pairs = reviews.groupBy("user_id", "business_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("stars").alias("stars"), F.count("stars").alias("rated")
    )
    overall = pairs.groupBy("business_id").agg(F.try_divide(F.sum("stars"), F.sum("rated")).alias("overall"))
    return pairs.join(overall, "business_id", "left").groupBy("user_id").agg(
        F.sum("n").alias("reviews"),
        F.count("business_id").alias("businesses"),
        F.try_divide(F.sum("stars"), F.sum("rated")).alias("mean_stars"),
        F.try_divide(F.sum(F.col("n") * F.col("overall")), F.sum("n")).alias("expected_stars"),
    )


def reviewer_retention(reviews: DataFrame) -> DataFrame:
    """``(first_year, year, reviewers)``: of the users whose first review is of
    ``first_year``, how many wrote one in ``year``.  Unreadable dates don't
    count.  A user is one row with their few years, however much they write."""
    year = F.substring(calendar_month(F.col("date")), 1, 4).cast("long").alias("year")
    active = reviews.select("user_id", year).where("year IS NOT NULL")
    years = active.groupBy("user_id").agg(F.min("year").alias("first_year"), F.collect_set("year").alias("years"))
    return years.select("first_year", F.explode("years").alias("year")).groupBy("first_year", "year").agg(F.count(F.lit(1)).alias("reviewers"))


def category_ratings(lines: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per ``category`` that ok raw business lines name: its ``businesses``,
    their ``reviews`` and ``mean_stars``.  A business counts fully in each of
    its categories, once however many lines name it."""
    names = F.from_json("value", "categories array<string>", JSON_OPTIONS)["categories"]
    ok = classify(lines.select("value"), BUSINESS).where(F.col("status") == OK)
    named = ok.select("business_id", F.explode(names).alias("category")).where("category IS NOT NULL").distinct()
    rated = reviews.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("stars").alias("stars"), F.count("stars").alias("rated")
    )
    return named.join(rated, "business_id", "left").groupBy("category").agg(
        F.count(F.lit(1)).alias("businesses"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("reviews"),
        F.try_divide(F.sum("stars"), F.sum("rated")).alias("mean_stars"),
    )


def business_keywords(reviews: DataFrame, most: int = 10) -> DataFrame:
    """For each ``business_id`` the ``most`` words that set its reviews apart:
    ``(business_id, word, position, n, score)``.

    A word's score is how often the business's reviews hold it, ``n``, times the
    logarithm of all businesses over those whose reviews hold it; words that all
    have score 0 and are left out.  Equal scores are in the order of the words."""
    businesses = reviews.agg(F.countDistinct("business_id")).first()[0]
    held = reviews.select("business_id", F.explode(tokens(F.col("text"))).alias("word")).groupBy("business_id", "word").agg(F.count(F.lit(1)).alias("n"))
    spread = held.groupBy("word").agg(F.count(F.lit(1)).alias("d")).where(F.col("d") < businesses)
    score = F.round(F.col("n") * F.ln(F.lit(float(businesses)) / F.col("d")), 6)
    position = F.row_number().over(Window.partitionBy("business_id").orderBy(F.desc("score"), "word"))
    return (
        held.join(spread, "word")
        .withColumn("score", score)
        .where("score > 0")
        .withColumn("position", position)
        .where(F.col("position") <= most)
        .select("business_id", "word", F.col("position").cast("long"), "n", "score")
    )


# The expected results as SQL (DuckDB, tables as views under their own names).
BUSINESS_RATINGS_SQL = """
WITH winners AS (
  SELECT business_id, name FROM stored_business
  QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY review_count DESC, name DESC) = 1
)
SELECT w.business_id, w.name, count(r.review_id) AS reviews, count(DISTINCT r.user_id) AS reviewers,
       avg(r.stars) AS mean_stars, coalesce(sum(r.useful_votes), 0)::BIGINT AS useful_votes
FROM winners w LEFT JOIN stored_review r ON r.business_id = w.business_id
GROUP BY w.business_id, w.name
"""

MONTHLY_TREND_SQL = """
WITH states AS (
  SELECT business_id, state FROM stored_business
  QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY review_count DESC, name DESC, state DESC) = 1
),
dated AS (
  SELECT business_id, stars, CASE
    WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(date, '%Y-%m-%d')
    WHEN regexp_full_match(date, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(date, '%Y/%m/%d')
    WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(date, '%m/%d/%Y')
  END AS day FROM stored_review
)
SELECT s.state, strftime(d.day, '%Y-%m') AS month, count(*) AS reviews,
       count(DISTINCT d.business_id) AS businesses, avg(d.stars) AS mean_stars
FROM dated d LEFT JOIN states s ON s.business_id = d.business_id
GROUP BY ALL
"""

REVIEWER_REPORT_SQL = """
WITH compared AS (
  SELECT user_id, business_id, stars, avg(stars) OVER (PARTITION BY business_id) AS overall FROM stored_review
)
SELECT user_id, count(*) AS reviews, count(DISTINCT business_id) AS businesses,
       avg(stars) AS mean_stars, avg(overall) AS expected_stars
FROM compared GROUP BY user_id
"""

RETENTION_SQL = """
WITH dated AS (
  SELECT user_id, year(CASE
    WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(date, '%Y-%m-%d')
    WHEN regexp_full_match(date, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(date, '%Y/%m/%d')
    WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(date, '%m/%d/%Y')
  END) AS year FROM stored_review
),
firsts AS (SELECT user_id, min(year) AS first_year FROM dated GROUP BY user_id)
SELECT first_year, year, count(DISTINCT user_id) AS reviewers
FROM dated JOIN firsts USING (user_id) WHERE year IS NOT NULL GROUP BY ALL
"""

KEYWORDS_SQL = r"""
WITH held AS (
  SELECT business_id, word, count(*) AS n
  FROM (SELECT business_id, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM stored_review)
  GROUP BY ALL
),
scored AS (
  SELECT *, round(n * ln((SELECT count(DISTINCT business_id) FROM stored_review) / count(*) OVER (PARTITION BY word)), 6) AS score
  FROM held
)
SELECT business_id, word, row_number() OVER (PARTITION BY business_id ORDER BY score DESC, word) AS position, n, score
FROM scored WHERE score > 0 QUALIFY position <= 10
"""
