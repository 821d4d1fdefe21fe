"""Raw-input quality: per-line status, quarantine of rejected lines and
per-file status summaries for the two JSON inputs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.records import OK, RecordKind, classify


def line_status(lines: DataFrame, kind: RecordKind) -> DataFrame:
    """``(file_name, line_no, status)`` for every raw line."""
    return classify(lines.select("file_name", "line_no", "value"), kind).select("file_name", "line_no", "status")


def _tagged_status(sources: dict[str, tuple[DataFrame, RecordKind]], keep_value: bool) -> DataFrame:
    parts = []
    for source, (lines, kind) in sources.items():
        cols = ["file_name", "line_no", "status"] + (["value"] if keep_value else [])
        parts.append(
            classify(lines.select("file_name", "line_no", "value"), kind).select(
                F.lit(source).alias("source"), *cols
            )
        )
    return reduce(DataFrame.unionByName, parts)


def quarantine(sources: dict[str, tuple[DataFrame, RecordKind]]) -> DataFrame:
    """Every rejected line of the given sources:
    ``(source, file_name, line_no, status, value)`` with the raw text copied."""
    return _tagged_status(sources, keep_value=True).where(F.col("status") != OK)


def status_summary(sources: dict[str, tuple[DataFrame, RecordKind]]) -> DataFrame:
    """``(source, file_name, status, lines)`` for every status that occurs in a file."""
    return (
        _tagged_status(sources, keep_value=False)
        .groupBy("source", "file_name", "status")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
