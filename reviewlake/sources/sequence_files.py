"""Hadoop sequence files of JSON records.

Two layouts exist: records keyed by ``business_id`` as text (the keyed layout)
and records with a null key (the clustered layout).  Values are the record as
one JSON text.  Spark has no DataFrame source for sequence files, so this is
the one place that goes through an RDD: only ``(key, json)`` string pairs
cross into Python, and parsing back is done by ``from_json`` on the JVM side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TEXT = "org.apache.hadoop.io.Text"
NULL = "org.apache.hadoop.io.NullWritable"


#: Hadoop's zlib codec, which every reader of sequence files has.
CODEC = "org.apache.hadoop.io.compress.DefaultCodec"


def write_sequence_file(json_rows: DataFrame, folder: str, key: str | None = None) -> str:
    """Write ``json_rows`` (a ``json`` column, plus ``key`` if given) as a
    compressed sequence file with text keys, or null keys when ``key`` is None."""
    if key is None:
        pairs = json_rows.select("json").rdd.map(lambda r: (None, r[0]))
    else:
        pairs = json_rows.select(key, "json").rdd.map(lambda r: (r[0], r[1]))
    pairs.saveAsSequenceFile(folder, CODEC)
    return folder


def read_sequence_file(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Read a sequence file of JSON values back as ``key`` plus the record columns."""
    df = spark.createDataFrame(spark.sparkContext.sequenceFile(folder), "key string, json string", verifySchema=False)
    return df.select("key", F.from_json("json", schema, {"mode": "FAILFAST"}).alias("r")).select("key", "r.*")
