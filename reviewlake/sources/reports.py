"""Text reports: lines of key, one tab, value, with no header and no quoting.

Reports are written with the text writer (the CSV writer would trim and quote
names).  A key holding a line break would split a report line, so the write
fails instead.  By default a report goes to a new folder (``errorifexists``),
so an earlier report is never replaced; ``mode="overwrite"`` replaces the
folder instead (Spark deletes the old files before writing, so a failed
overwrite leaves no report behind).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.text import has_line_break, report_line


def report_lines(df: DataFrame, key: str | Column, value: str | Column) -> DataFrame:
    """One ``value`` column of ``key<TAB>value`` lines; fails on a key with a
    line break.  The check is part of the written column itself, so it runs on
    exactly the rows that are written and cannot be optimized away."""
    k = F.col(key) if isinstance(key, str) else key
    v = F.col(value) if isinstance(value, str) else value
    line = F.when(
        F.coalesce(has_line_break(k), F.lit(False)),
        F.raise_error(F.concat(F.lit("report key holds a line break: "), k)).cast("string"),
    ).otherwise(report_line(k, v))
    return df.select(line.alias("value"))


def write_ordered_report(
    df: DataFrame, key: str, value: str, folder: str, order: list[Column], mode: str = "errorifexists"
) -> str:
    """Write a globally ordered report: a range-partitioned sort, so part files
    follow one another in ``order`` and each is sorted."""
    report_lines(df.orderBy(*order), key, value).write.mode(mode).text(folder)
    return folder


def publish_report(df: DataFrame, key: str, value: str, folder: str, order: list[Column]) -> DataFrame:
    """Write ``df`` once as Parquet beside the report (``<folder>_rows``), then
    the ordered report from these rows, and return them: reading the text back
    would lose a byte order mark that a key starts with."""
    df.select(key, value).write.mode("errorifexists").parquet(f"{folder}_rows")
    rows = df.sparkSession.read.schema(df.select(key, value).schema).parquet(f"{folder}_rows")
    write_ordered_report(rows, key, value, folder, order)
    return rows


def write_clustered_report(
    df: DataFrame, key: str, value: str, folder: str, cluster_by: str, files: int, mode: str = "errorifexists"
) -> str:
    """Write a report hash-partitioned into ``files`` files on ``cluster_by``,
    each file sorted by ``cluster_by``."""
    lines = report_lines(
        df.repartition(files, cluster_by).sortWithinPartitions(cluster_by), key, value
    )
    lines.write.mode(mode).text(folder)
    return folder
