"""Source and sink helpers shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reviewlake.schemas import LINE_SCHEMA
from reviewlake.sources.tables import overwrite_partitions
from reviewlake.sources.workspace import path_exists, remove_run_folder, run_stamp, saved

BATCH = "batch"
#: Bytes of files that a batch takes for each shuffle partition.
PARTITION_BYTES = 4 << 20


def line_stream(
    spark: SparkSession, landing: str, files_per_batch: int | None = None, landing_format: str = "lines", least_bytes: int = 0
) -> DataFrame:
    """Stream of ``(file_name, line_no, value)`` lines of files arriving in ``landing``.

    Every batch runs a task for each shuffle partition, however little it reads,
    and each task of running totals reports on all partitions to Spark's driver.
    So it takes ``PARTITION_BYTES`` of files for each of them, ``least_bytes`` if
    that is more, and always one file at least; many small files make few
    batches.  ``files_per_batch`` sets a number of files instead.

    ``landing_format="lines"`` reads Parquet line files (one row per raw line,
    with its line number); ``"text"`` reads raw text or JSON Lines files as
    they are delivered, split on LF, CR and CRLF, with the file path as
    ``file_name`` and no line number (a text stream does not know it)."""
    if files_per_batch is None:
        size = max(least_bytes, PARTITION_BYTES * int(spark.conf.get("spark.sql.shuffle.partitions")))
        reader = spark.readStream.option("maxBytesPerTrigger", size)
    else:
        reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    if landing_format == "lines":
        return reader.schema(LINE_SCHEMA).parquet(landing)
    if landing_format == "text":
        return (
            reader.text(landing)
            .select(
                F.col("_metadata.file_path").alias("file_name"),
                F.lit(None).cast("long").alias("line_no"),
                "value",
            )
        )
    raise ValueError(f"landing_format must be 'lines' or 'text', not {landing_format!r}")


@contextmanager
def saved_batch(batch: DataFrame, out: str) -> Iterator[DataFrame]:
    """The rows of a micro-batch of running totals, read back from a scratch folder.

    Spark updates the state again each time that such a batch is read, and tasks
    of any later step on it still send the metrics of all state partitions to the
    driver.  Steps on the saved rows do neither."""
    path = f"{out}/_saved/{run_stamp()}"
    try:
        yield saved(batch, path)
    finally:
        remove_run_folder(batch.sparkSession, path)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as the ``batch=<id>`` partition of ``path``,
    replacing that partition if a replay wrote it before."""
    overwrite_partitions(df.withColumn(BATCH, F.lit(batch_id).cast("long")), path, BATCH)


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows written by :func:`write_batch`, with their ``batch`` column."""
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH, T.LongType())])
    if not path_exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path)


def latest_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The row of each key from its latest batch (a partial-aggregating
    ``max_by``, so hot keys are reduced inside each task)."""
    values = [c for c in rows.columns if c not in keys and c != BATCH]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input; re-raise its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {query.name} failed: {error}")

