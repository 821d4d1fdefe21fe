"""Stored tables.

``write_clustered`` is the stored layout of the business and review tables:
hash buckets on ``business_id``, each file sorted by ``business_id``.  Before
the write, rows are partitioned so that every write task holds the rows of a
single bucket and so writes one file.  Each bucket's rows are spread over
``files_per_bucket`` tasks by a hash of the whole row, so a business id that
holds a large share of all rows is written by many tasks instead of one.

Writes go to a new folder and the catalog entry is switched to it only after
the write has succeeded, so a failed run never leaves a half-written table
behind the name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.sources.workspace import folder_bytes, run_stamp, table_name


def write_clustered(
    df: DataFrame,
    path: str,
    table: str,
    key: str = "business_id",
    buckets: int = 10,
    files_per_bucket: int | None = None,
) -> DataFrame:
    """Write ``df`` at ``path`` as a bucketed, sorted Parquet table registered as
    ``table``; returns the table.  ``files_per_bucket`` defaults to what uses
    all of the session's shuffle partitions."""
    spark = df.sparkSession
    if files_per_bucket is None:
        files_per_bucket = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) // buckets)
    staged = table_name(f"_staging_{table}", run_stamp())
    (
        clustered_partitions(df, key, buckets, files_per_bucket)
        .write.mode("errorifexists")
        .format("parquet")
        .option("path", path)
        .bucketBy(buckets, key)
        .sortBy(key)
        .saveAsTable(staged)
    )
    publish(spark, table, staged, path)
    return spark.table(table)


def replace_table(df: DataFrame, path: str, table: str) -> DataFrame:
    """Write ``df`` at ``path`` as a plain Parquet table and register it as
    ``table`` in place of an earlier one; returns the table."""
    spark = df.sparkSession
    staged = table_name(f"_staging_{table}", run_stamp())
    df.write.mode("errorifexists").format("parquet").option("path", path).saveAsTable(staged)
    publish(spark, table, staged, path)
    return spark.table(table)


def current_table(spark: SparkSession, table: str) -> DataFrame:
    """``table`` as it is now, also if another session has replaced it."""
    spark.catalog.refreshTable(table)
    return spark.table(table)


def table_bytes(spark: SparkSession, table: str) -> int:
    """The size of the files of ``table``."""
    described = spark.sql(f"DESCRIBE TABLE EXTENDED `{table}`")
    return folder_bytes(spark, described.where(F.col("col_name") == "Location").first()["data_type"])


def clustered_partitions(df: DataFrame, key: str, buckets: int, files_per_bucket: int) -> DataFrame:
    """Partition ``df`` for a bucketed write on ``key``: partition
    ``bucket * files_per_bucket + spread`` gets the rows of one bucket, where
    ``bucket`` is Spark's bucket id (``pmod(murmur3(key), buckets)``) and
    ``spread`` a hash of the whole row."""
    bucket = F.pmod(F.hash(F.col(key)), F.lit(buckets))
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(files_per_bucket))
    part = (bucket * F.lit(files_per_bucket) + spread).cast("int")
    return df.repartitionById(buckets * files_per_bucket, part)


def bucketing(spark: SparkSession, table: str) -> list[tuple]:
    """The catalog's bucket definition of ``table``."""
    described = spark.sql(f"DESCRIBE TABLE EXTENDED `{table}`")
    return sorted(described.where(F.col("col_name").isin("Num Buckets", "Bucket Columns", "Sort Columns")).collect())


def publish(spark: SparkSession, table: str, staged: str, path: str) -> None:
    """Point ``table`` at the freshly written ``staged`` table in one catalog
    step.  If the two are bucketed differently, the catalog entry is replaced:
    reading new files by the old definition would hide rows from joins.  Both
    entries are external, so dropping one keeps its files."""
    if spark.catalog.tableExists(table):
        if bucketing(spark, table) == bucketing(spark, staged):
            spark.sql(f"ALTER TABLE `{table}` SET LOCATION '{path}'")
            spark.sql(f"DROP TABLE `{staged}`")
            return
        spark.sql(f"DROP TABLE `{table}`")
    spark.sql(f"ALTER TABLE `{staged}` RENAME TO `{table}`")


def write_sorted(df: DataFrame, path: str, key: str) -> DataFrame:
    """Write ``df`` as Parquet in ranges of ``key``, each file sorted by it, and
    return the table.  A filter on ``key`` then reads the few row groups whose
    smallest and largest keys allow it, and their Bloom filters rule out the rest."""
    ranges = df.repartitionByRange(key).sortWithinPartitions(key)
    ranges.write.mode("errorifexists").option(f"parquet.bloom.filter.enabled#{key}", "true").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_parquet(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet to a new folder; fails if the folder exists."""
    df.write.mode("errorifexists").parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Replace, in one commit, exactly the partitions of ``path`` present in
    ``df``; other partitions stay.  Rewriting the same partition with the same
    rows is a no-op, which makes per-file appends safe to repeat."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )
