"""Merging newly delivered business records into the stored table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.operators.reconcile import dedup_businesses
from reviewlake.schemas import BUSINESS_COLUMNS


def merge_businesses(stored: DataFrame, candidates: DataFrame) -> DataFrame:
    """One record per business id among the stored rows and the new candidates,
    by the winner rule of :func:`dedup_businesses`.  Idempotent: merging the
    same candidates again changes nothing, and arrival order does not matter."""
    cols = list(BUSINESS_COLUMNS)
    return dedup_businesses(stored.select(*cols).unionByName(candidates.select(*cols)))


def delivery_changes(stored: DataFrame, candidates: DataFrame) -> DataFrame:
    """What merging ``candidates`` would change: one row per business id that is
    ``new`` or whose winning name or review count is ``changed``, with the
    values before and after.  Both sides meet in one aggregation."""
    record = F.struct("review_count", "name")
    before = stored.select("business_id", record.alias("old"), record.alias("new"))
    arriving = candidates.select("business_id", F.lit(None).cast(before.schema["old"].dataType).alias("old"), record.alias("new"))
    winners = before.unionByName(arriving).groupBy("business_id").agg(F.max("old").alias("old"), F.max("new").alias("new"))
    return winners.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        "business_id",
        F.when(F.col("old").isNull(), "new").otherwise("changed").alias("change"),
        F.col("old.name").alias("old_name"),
        F.col("new.name").alias("new_name"),
        F.col("old.review_count").alias("old_review_count"),
        F.col("new.review_count").alias("new_review_count"),
    )
