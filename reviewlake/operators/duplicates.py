"""Detection of repeated business ids and repeated review ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.schemas import REVIEW_COLUMNS


def duplicate_business_ids(business: DataFrame) -> DataFrame:
    """Ids held by two or more rows: ``records`` (exact repeats included),
    ``distinct_names`` (exact comparison) and the largest and smallest count.

    The distinct count is planned by Spark as a two-level aggregation (first by
    ``(business_id, name)``, then by id), so no group is collected into memory.
    """
    return (
        business.groupBy("business_id")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.countDistinct("name").alias("distinct_names"),
            F.max("review_count").alias("max_count"),
            F.min("review_count").alias("min_count"),
        )
        .where(F.col("records") >= 2)
    )


def row_fingerprint(cols: list[str], seed: int):
    """A 64-bit content hash of ``cols`` that also encodes which columns are null
    (Spark's hash skips nulls, which would otherwise let nulls shift)."""
    null_mask = F.concat(*[F.when(F.col(c).isNull(), F.lit("1")).otherwise(F.lit("0")) for c in cols])
    return F.xxhash64(F.lit(seed), null_mask, *[F.col(c) for c in cols])


def duplicate_review_rows(reviews: DataFrame, columns: tuple[str, ...] = REVIEW_COLUMNS) -> DataFrame:
    """Review ids held by two or more rows: ``copies`` and whether all copies are
    identical in every column.

    A content hash per row finds the repeated ids and most copies that differ.
    Copies with equal hashes are then compared in full: they are identical
    exactly if the smallest row of an id equals the largest, which each task
    reduces to two rows per id before the exchange.
    """
    cols = list(columns)
    repeated = (
        reviews.select("review_id", row_fingerprint(cols, 1).alias("h"))
        .groupBy("review_id")
        .agg(F.count(F.lit(1)).alias("copies"), (F.min("h") == F.max("h")).alias("alike"))
        .where(F.col("copies") >= 2)
    )
    row = F.struct(*cols)
    compared = (
        reviews.join(repeated.where("alike").select("review_id"), "review_id", "left_semi")
        .groupBy("review_id")
        .agg(F.min(row).eqNullSafe(F.max(row)).alias("equal"))
    )
    return repeated.join(compared, "review_id", "left").select(
        "review_id", "copies", F.coalesce("equal", F.lit(False)).alias("identical")
    )


# The expected results as SQL (DuckDB, tables as views under their own names).
DUPLICATE_BUSINESS_IDS_SQL = """
SELECT business_id, count(*) AS records, count(DISTINCT name) AS distinct_names,
       max(review_count) AS max_count, min(review_count) AS min_count
FROM stored_business
GROUP BY business_id
HAVING count(*) >= 2
"""

DUPLICATE_REVIEW_ROWS_SQL = """
WITH copies AS (
  SELECT review_id, count(*) AS copies FROM stored_review GROUP BY review_id HAVING count(*) >= 2
),
variants AS (
  SELECT review_id, count(*) AS variants FROM (SELECT DISTINCT * FROM stored_review) GROUP BY review_id
)
SELECT c.review_id, c.copies, v.variants = 1 AS identical
FROM copies c JOIN variants v ON c.review_id = v.review_id
"""
