"""Line tables: one row per line of a source file, ``(file_name, line_no, value)``.

This is the form in which raw JSON Lines and text files are handed to the
ingest and text jobs.  ``text_files`` builds the same shape (without line
numbers) from a folder of plain text files.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlake.schemas import LINE_SCHEMA


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet line table with its fixed schema."""
    return spark.read.schema(LINE_SCHEMA).parquet(path)


def read_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a Parquet table with an explicit schema (no inference)."""
    return spark.read.schema(schema).parquet(path)


def text_files(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every text or JSON Lines file under ``path``, in the
    line-table shape ``(file_name, line_no, value)`` so it can feed the same
    jobs.  Lines split on LF, CR and CRLF; blank lines are kept.  The plain
    text reader does not know line numbers, so ``line_no`` is null."""
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.lit(None).cast("long").alias("line_no"), "value"
    )


def numbered_text_files(spark: SparkSession, path: str, scratch: str, named: bool = False) -> DataFrame:
    """``text_files`` with line numbers counting from 1 in each file.

    Large files are read in blocks by many tasks.  The lines are written to
    ``scratch`` once, with their place inside their block; a line's number is
    that place plus the lines of the file's earlier blocks.  ``named`` is for
    files that lie in folders ``file_name=<name>``: they get that name instead
    of their path."""
    schema = "value string, file_name string" if named else "value string"
    name = F.col("file_name") if named else F.col("_metadata.file_path")
    spark.read.schema(schema).text(path).select(
        name.alias("file_name"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        "value",
    ).write.mode("errorifexists").parquet(scratch)
    lines = spark.read.schema("file_name string, path string, block long, place long, value string").parquet(scratch)
    blocks = lines.groupBy("path", "block").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select("path", "block", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    number = F.col("before") + F.col("place") - F.col("first") + 1
    return lines.join(before, ["path", "block"]).select("file_name", number.alias("line_no"), "value")
