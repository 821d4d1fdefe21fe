"""Reconciliation of declared review counts with the reviews actually stored.

Plan shape: the review side is reduced to one row per business id with a
partial count before any exchange, so the hot id that holds a large share of
the reviews costs one row per task, not one row per review.  The business side
is reduced to its winning row per id with ``max(struct(review_count, name))``,
which is also partially aggregated.  The two one-row-per-id sides then meet in
a single full outer equi-join on ``business_id``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.schemas import BUSINESS_COLUMNS


def review_counts(reviews: DataFrame) -> DataFrame:
    """``(business_id, actual_reviews)``: review rows per id, repeats included."""
    return reviews.groupBy("business_id").agg(F.count(F.lit(1)).alias("actual_reviews"))


def winning_businesses(business: DataFrame) -> DataFrame:
    """``(business_id, name, declared_reviews)`` from the winning row of each id:
    greatest ``review_count``, ties to the greatest name in binary order."""
    return (
        business.groupBy("business_id")
        .agg(F.max(F.struct("review_count", "name")).alias("w"))
        .select(
            "business_id",
            F.col("w.name").alias("name"),
            F.col("w.review_count").alias("declared_reviews"),
        )
    )


def dedup_businesses(business: DataFrame) -> DataFrame:
    """One full business record per id by the same winner rule.  The remaining
    columns break exact ties, so the result is deterministic."""
    order = ["review_count", "name"] + [c for c in BUSINESS_COLUMNS if c not in ("business_id", "review_count", "name")]
    return (
        business.groupBy("business_id")
        .agg(F.max(F.struct(*order)).alias("w"))
        .select("business_id", *[F.col(f"w.{c}").alias(c) for c in BUSINESS_COLUMNS if c != "business_id"])
        .select(*BUSINESS_COLUMNS)
    )


def reconcile(business: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per business id found in either input:
    ``business_id, name, declared_reviews, actual_reviews, matched``.

    ``name``/``declared_reviews`` are null and ``matched`` false for ids that
    only reviews name; ``actual_reviews`` is 0 for businesses without reviews.
    The result does not depend on the row order of either input.  A null id,
    which stored tables never hold, is treated as one more id: both sides are
    grouped and joined on ``(coalesce(id, ''), id IS NULL)``, which keeps the
    join an equi-join on the aggregation keys, so it reuses their partitioning.
    """
    keys = [F.coalesce(F.col("business_id"), F.lit("")).alias("_k"), F.col("business_id").isNull().alias("_null")]
    b = (
        business.groupBy(*keys)
        .agg(F.max(F.struct("review_count", "name")).alias("w"))
        .select(
            "_k",
            "_null",
            F.col("w.name").alias("name"),
            F.col("w.review_count").alias("declared_reviews"),
            F.lit(True).alias("_has_business"),
        )
    )
    r = reviews.groupBy(*keys).agg(F.count(F.lit(1)).alias("actual_reviews"))
    joined = b.join(r, ["_k", "_null"], "full_outer")
    return joined.select(
        F.when(~F.col("_null"), F.col("_k")).alias("business_id"),
        "name",
        "declared_reviews",
        F.coalesce(F.col("actual_reviews"), F.lit(0).cast("bigint")).alias("actual_reviews"),
        F.coalesce(F.col("_has_business"), F.lit(False)).alias("matched"),
    )


def reconciliation_audit(reconciliation: DataFrame) -> DataFrame:
    """One row of counters: ids seen, ids with a business record, and ids whose
    declared and actual counts agree."""
    return reconciliation.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("matched")).alias("matched"),
        F.count_if(F.coalesce(F.col("declared_reviews") == F.col("actual_reviews"), F.lit(False))).alias("perfect"),
    )


def report_labels(reconciliation: DataFrame) -> DataFrame:
    """``(business_id, label, actual_reviews)``: ``name --- declared`` for known
    businesses, ``business_id --- -1`` for reviews of unknown ones."""
    label = F.when(
        F.col("matched"),
        F.concat(F.col("name"), F.lit(" --- "), F.col("declared_reviews").cast("string")),
    ).otherwise(F.concat(F.col("business_id"), F.lit(" --- -1")))
    return reconciliation.select("business_id", label.alias("label"), "actual_reviews")


def name_reconciliation(reconciliation: DataFrame) -> DataFrame:
    """Declared against actual reviews summed per exact business name (over the
    winning record of each id): ``name, businesses, declared_reviews,
    actual_reviews, gap``.  Shows which names, chains in particular, declare
    more or fewer reviews than are stored for them."""
    return (
        reconciliation.where(F.col("matched"))
        .groupBy("name")
        .agg(
            F.count(F.lit(1)).alias("businesses"),
            F.sum("declared_reviews").alias("declared_reviews"),
            F.sum("actual_reviews").alias("actual_reviews"),
        )
        .withColumn("gap", F.col("declared_reviews") - F.col("actual_reviews"))
    )


def orphan_reviews(business: DataFrame, reviews: DataFrame) -> DataFrame:
    """Ids that reviews name but no business row holds, with their review counts."""
    return review_counts(reviews.select("business_id")).join(
        business.select("business_id"), "business_id", "left_anti"
    )


def businesses_without_reviews(business: DataFrame, reviews: DataFrame) -> DataFrame:
    """Winning business rows whose id no review names."""
    reviewed = review_counts(reviews.select("business_id")).select("business_id")
    return winning_businesses(business.select("business_id", "name", "review_count")).join(
        reviewed, "business_id", "left_anti"
    )


def declared_count_mismatches(business: DataFrame, reviews: DataFrame) -> DataFrame:
    """Businesses whose declared count differs from their stored reviews, with
    ``gap = declared_reviews - actual_reviews``."""
    b = winning_businesses(business.select("business_id", "name", "review_count"))
    r = review_counts(reviews.select("business_id"))
    actual = F.coalesce(F.col("actual_reviews"), F.lit(0).cast("bigint"))
    return (
        b.join(r, "business_id", "left")
        .select("business_id", "name", "declared_reviews", actual.alias("actual_reviews"))
        .where(F.col("declared_reviews") != F.col("actual_reviews"))
        .withColumn("gap", F.col("declared_reviews") - F.col("actual_reviews"))
    )


def corrected_counts(business: DataFrame, reviews: DataFrame) -> DataFrame:
    """Every business row, repeated ones included, with ``review_count`` set to
    the number of reviews stored for its id."""
    actual = F.coalesce(F.col("actual_reviews"), F.lit(0).cast("bigint")).alias("review_count")
    counted = business.drop("review_count").join(review_counts(reviews), "business_id", "left")
    return counted.select(*[actual if c == "review_count" else c for c in BUSINESS_COLUMNS])


def tagged_union(business: DataFrame, reviews: DataFrame) -> DataFrame:
    """Business and review rows as one keyed DataFrame: ``business_id``,
    ``is_business`` and the business record (null on review rows)."""
    record = F.struct(*[F.col(c) for c in BUSINESS_COLUMNS])
    b = business.select("business_id", F.lit(True).alias("is_business"), record.alias("business"))
    r = reviews.select(
        "business_id",
        F.lit(False).alias("is_business"),
        F.lit(None).cast(b.schema["business"].dataType).alias("business"),
    )
    return b.unionByName(r)


# The expected results as SQL (DuckDB, tables as views under their own names).
_WINNERS = """
winners AS (
  SELECT business_id, name, review_count FROM stored_business
  QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY review_count DESC, name DESC) = 1
),
counts AS (SELECT business_id, count(*) AS n FROM stored_review GROUP BY business_id)
"""

RECONCILIATION_SQL = f"""
WITH {_WINNERS}
SELECT coalesce(b.business_id, r.business_id) AS business_id,
       b.name,
       b.review_count AS declared_reviews,
       coalesce(r.n, 0) AS actual_reviews,
       b.business_id IS NOT NULL AS matched
FROM winners b FULL JOIN counts r ON b.business_id = r.business_id
"""

RECONCILIATION_AUDIT_SQL = f"""
WITH c AS ({RECONCILIATION_SQL})
SELECT count(*) AS total,
       count(*) FILTER (WHERE matched) AS matched,
       count(*) FILTER (WHERE declared_reviews = actual_reviews) AS perfect
FROM c
"""

RECONCILIATION_REPORT_SQL = f"""
WITH c AS ({RECONCILIATION_SQL})
SELECT business_id,
       CASE WHEN matched THEN name || ' --- ' || CAST(declared_reviews AS VARCHAR)
            ELSE business_id || ' --- -1' END AS label,
       actual_reviews
FROM c
"""

ORPHAN_REVIEWS_SQL = """
SELECT business_id, count(*) AS actual_reviews
FROM stored_review
WHERE business_id NOT IN (SELECT business_id FROM stored_business)
GROUP BY business_id
"""

BUSINESSES_WITHOUT_REVIEWS_SQL = f"""
WITH {_WINNERS}
SELECT business_id, name, review_count AS declared_reviews
FROM winners
WHERE business_id NOT IN (SELECT business_id FROM stored_review)
"""

DECLARED_COUNT_MISMATCHES_SQL = f"""
WITH {_WINNERS}
SELECT b.business_id, b.name, b.review_count AS declared_reviews,
       coalesce(r.n, 0) AS actual_reviews,
       b.review_count - coalesce(r.n, 0) AS gap
FROM winners b LEFT JOIN counts r ON b.business_id = r.business_id
WHERE b.review_count <> coalesce(r.n, 0)
"""

REVIEW_COUNTS_SQL = """
SELECT business_id, count(*) AS actual_reviews FROM stored_review GROUP BY business_id
"""

DEDUP_BUSINESSES_SQL = """
SELECT business_id, name, full_address, city, state, latitude, longitude, review_count
FROM stored_business
QUALIFY row_number() OVER (
  PARTITION BY business_id
  ORDER BY review_count DESC, name DESC, full_address DESC, city DESC, state DESC,
           latitude DESC, longitude DESC) = 1
"""

NAME_RECONCILIATION_SQL = f"""
WITH {_WINNERS}
SELECT b.name, count(*) AS businesses,
       CAST(sum(b.review_count) AS BIGINT) AS declared_reviews,
       CAST(sum(coalesce(r.n, 0)) AS BIGINT) AS actual_reviews,
       CAST(sum(b.review_count) - sum(coalesce(r.n, 0)) AS BIGINT) AS gap
FROM winners b LEFT JOIN counts r ON b.business_id = r.business_id
GROUP BY b.name
"""

# Ids holding at least 1% of all stored reviews, counted exactly.
BUSIEST_BUSINESSES_SQL = """
SELECT business_id, CAST(count(*) AS DOUBLE) AS reviews_est
FROM stored_review
GROUP BY business_id
HAVING count(*) >= ceil(0.01 * (SELECT count(*) FROM stored_review))
"""

CORRECTED_COUNTS_SQL = """
SELECT b.business_id, b.name, b.full_address, b.city, b.state, b.latitude, b.longitude,
       coalesce(r.n, 0) AS review_count
FROM stored_business b
LEFT JOIN (SELECT business_id, count(*) AS n FROM stored_review GROUP BY business_id) r
  ON r.business_id = b.business_id
"""
