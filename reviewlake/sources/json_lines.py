"""JSON Lines export.

Every field is written, nulls as JSON ``null`` (Spark's JSON writer drops null
fields unless told otherwise); strings keep all characters with line breaks
escaped, so each record is one line.  Review records get their three vote
counts nested again under ``votes``, the raw delivery shape.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.schemas import BUSINESS_COLUMNS, VOTE_KEYS

JSON_WRITE_OPTIONS = {"ignoreNullFields": "false"}


def business_json(business: DataFrame) -> DataFrame:
    """``(json)``: one JSON object per business row."""
    return business.select(_json(F.struct(*[F.col(c) for c in BUSINESS_COLUMNS])).alias("json"))


def review_json(reviews: DataFrame) -> DataFrame:
    """``(json)``: one raw-style JSON object per review row, votes nested."""
    record = F.struct(
        "review_id",
        "business_id",
        "user_id",
        "stars",
        "date",
        "text",
        F.struct(*[F.col(f"{k}_votes").alias(k) for k in VOTE_KEYS]).alias("votes"),
    )
    return reviews.select(_json(record).alias("json"))


def record_json(columns) -> Column:
    """JSON object of the given flat columns, nulls written."""
    return _json(F.struct(*[F.col(c) for c in columns]))


def _json(record: Column) -> Column:
    return F.to_json(record, JSON_WRITE_OPTIONS)


def write_json_lines(json_rows: DataFrame, folder: str) -> str:
    """Write the ``json`` column as text files, one object per line."""
    json_rows.select(F.col("json").alias("value")).write.mode("errorifexists").text(folder)
    return folder
