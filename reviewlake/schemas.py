"""Record schemas. They are fixed: nothing is inferred and unlisted JSON keys are ignored."""

from pyspark.sql import types as T

LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

BUSINESS_COLUMNS = (
    "business_id",
    "name",
    "full_address",
    "city",
    "state",
    "latitude",
    "longitude",
    "review_count",
)

BUSINESS_SCHEMA = T.StructType(
    [
        T.StructField("business_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("full_address", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("review_count", T.LongType()),
    ]
)

VOTE_KEYS = ("funny", "useful", "cool")

REVIEW_COLUMNS = (
    "review_id",
    "business_id",
    "user_id",
    "stars",
    "date",
    "text",
    "funny_votes",
    "useful_votes",
    "cool_votes",
)

REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.StringType()),
        T.StructField("business_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("stars", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("funny_votes", T.LongType()),
        T.StructField("useful_votes", T.LongType()),
        T.StructField("cool_votes", T.LongType()),
    ]
)

# The raw review object as delivered: votes nested under one key.
RAW_REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.StringType()),
        T.StructField("business_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("stars", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField(
            "votes",
            T.StructType([T.StructField(k, T.LongType()) for k in VOTE_KEYS]),
        ),
    ]
)

WORD_COUNT_SCHEMA = T.StructType(
    [T.StructField("word", T.StringType()), T.StructField("n", T.LongType())]
)

RECONCILIATION_SCHEMA = T.StructType(
    [
        T.StructField("business_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("declared_reviews", T.LongType()),
        T.StructField("actual_reviews", T.LongType()),
        T.StructField("matched", T.BooleanType()),
    ]
)
