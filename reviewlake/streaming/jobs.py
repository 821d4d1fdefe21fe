"""The streaming jobs.  Each ``start_*`` function starts a query over a landing
folder and returns the :class:`StreamingQuery`; each ``*_result`` function
reads what the query has published so far.  ``landing_format`` says whether
the folder receives Parquet line files (``"lines"``) or the raw text files
themselves (``"text"``).

A batch takes files by their size (see :func:`batches.line_stream`), or
``files_per_batch`` of them.

``trigger="available_now"`` drains the files present and stops (scheduled
runs); ``trigger="continuous"`` keeps polling every ``interval``.
Restarting with the same ``out`` folder resumes from the saved progress in
``out/_checkpoint``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reviewlake.functions.records import BUSINESS, OK, REVIEW, RecordKind, classify, record_columns
from reviewlake.operators import ranking
from reviewlake.operators.reconcile import winning_businesses
from reviewlake.operators.upsert import merge_businesses
from reviewlake.operators.words import token_rows
from reviewlake.schemas import BUSINESS_SCHEMA, RECONCILIATION_SCHEMA, REVIEW_SCHEMA
from reviewlake.sources import tables
from reviewlake.sources.workspace import folder_bytes, path_exists, remove_run_folder, run_stamp
from reviewlake.streaming.batches import latest_per_key, line_stream, read_batches, saved_batch, write_batch

REJECT_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)


def _start(stream: DataFrame, out: str, name: str, handler, mode: str, trigger: str, interval: str) -> StreamingQuery:
    writer = (
        stream.writeStream.queryName(name)
        .outputMode(mode)
        .option("checkpointLocation", f"{out}/_checkpoint")
        .foreachBatch(handler)
    )
    if trigger == "available_now":
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


class Versions:
    """Folders for the versions of a table that a stream replaces after each
    batch.  The current version and the one before it, which others may still
    read, stay; older ones that this run wrote are removed."""

    def __init__(self, root: str):
        self.root = root
        self.written: list[str] = []

    def next(self, spark: SparkSession) -> str:
        if len(self.written) == 2:
            remove_run_folder(spark, self.written.pop(0))
        self.written.append(f"{self.root}/{run_stamp()}")
        return self.written[-1]


# --- ingest -------------------------------------------------------------------


def start_ingest(
    spark: SparkSession,
    landing: str,
    out: str,
    kind: RecordKind,
    files_per_batch: int | None = None,
    trigger: str = "available_now",
    interval: str = "1 minute",
    landing_format: str = "lines",
) -> StreamingQuery:
    """Append the ok lines of each arriving file to ``out/rows`` and the other
    lines to ``out/quarantine`` (with file name, line number, status, text)."""
    cols = record_columns(kind)

    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = classify(batch, kind).persist()
        try:
            write_batch(classified.where(F.col("status") == OK).select(*cols), f"{out}/rows", batch_id)
            write_batch(
                classified.where(F.col("status") != OK).select(*REJECT_SCHEMA.fieldNames()),
                f"{out}/quarantine",
                batch_id,
            )
        finally:
            classified.unpersist()

    return _start(
        line_stream(spark, landing, files_per_batch, landing_format),
        out,
        f"ingest_{kind.name}",
        handle,
        "append",
        trigger,
        interval,
    )


def ingested_rows(spark: SparkSession, out: str, kind: RecordKind) -> DataFrame:
    schema = BUSINESS_SCHEMA if kind is BUSINESS else REVIEW_SCHEMA
    return read_batches(spark, f"{out}/rows", schema).select(*record_columns(kind))


def quarantined_lines(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/quarantine", REJECT_SCHEMA).drop("batch")


# --- running counts -----------------------------------------------------------


def _start_updates(counted: DataFrame, out: str, name: str, trigger: str, interval: str) -> StreamingQuery:
    """Publish the rows each batch changed as that batch's partition of ``out/updates``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out}/updates", batch_id)

    return _start(counted, out, name, handle, "update", trigger, interval)


def start_word_count(
    spark: SparkSession, landing: str, out: str, files_per_batch: int | None = None,
    trigger: str = "available_now", interval: str = "1 minute", landing_format: str = "lines",
) -> StreamingQuery:
    """Running ``(word, n)`` over the lines of arriving text files."""
    counts = token_rows(line_stream(spark, landing, files_per_batch, landing_format)).groupBy("word").agg(
        F.count(F.lit(1)).alias("n")
    )
    return _start_updates(counts, out, "word_count", trigger, interval)


def word_count_result(spark: SparkSession, out: str) -> DataFrame:
    schema = T.StructType([T.StructField("word", T.StringType()), T.StructField("n", T.LongType())])
    return latest_per_key(read_batches(spark, f"{out}/updates", schema), ["word"])


def _ok_records(spark, landing, kind, files_per_batch, landing_format, least_bytes=0) -> DataFrame:
    return classify(line_stream(spark, landing, files_per_batch, landing_format, least_bytes), kind).where(
        F.col("status") == OK
    )


def start_review_counts(
    spark: SparkSession, landing: str, out: str, files_per_batch: int | None = None,
    trigger: str = "available_now", interval: str = "1 minute", landing_format: str = "lines",
) -> StreamingQuery:
    """Running ``(business_id, actual_reviews)`` over the ok lines of arriving
    review files.  The state store aggregates partially per task, so a hot id
    adds one state update per task and batch."""
    counts = _ok_records(spark, landing, REVIEW, files_per_batch, landing_format).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("actual_reviews")
    )
    return _start_updates(counts, out, "review_counts", trigger, interval)


COUNT_SCHEMA = T.StructType(
    [T.StructField("business_id", T.StringType()), T.StructField("actual_reviews", T.LongType())]
)


def review_counts_result(spark: SparkSession, out: str) -> DataFrame:
    return latest_per_key(read_batches(spark, f"{out}/updates", COUNT_SCHEMA), ["business_id"])


def start_ranking(
    spark: SparkSession, landing: str, out: str, table: str, files_per_batch: int | None = None,
    trigger: str = "available_now", interval: str = "1 minute", landing_format: str = "lines",
) -> StreamingQuery:
    """Keep the ranking of business names over arriving business files.  Each
    batch replaces ``table`` by the ranking after it, in order."""
    totals = _ok_records(spark, landing, BUSINESS, files_per_batch, landing_format).groupBy("name").agg(
        F.sum("review_count").alias("total_reviews")
    )
    versions = Versions(f"{out}/ranking")

    def handle(batch: DataFrame, batch_id: int) -> None:
        # A sort reads its input twice, first to find the ranges.
        with saved_batch(batch.where(F.col("total_reviews") > 0), out) as positive:
            tables.replace_table(ranking.order_ranking(positive), versions.next(batch.sparkSession), table)

    return _start(totals, out, "ranking", handle, "complete", trigger, interval)


def ranking_result(spark: SparkSession, table: str) -> DataFrame:
    """The current ranking: names with a positive total, largest first."""
    return ranking.order_ranking(tables.current_table(spark, table))


# --- merge into the stored business table -----------------------------------


def start_business_upsert(
    spark: SparkSession, landing: str, out: str, table: str, files_per_batch: int | None = None,
    trigger: str = "available_now", interval: str = "1 minute", landing_format: str = "lines",
) -> StreamingQuery:
    """Merge arriving business files into the stored ``table``.

    Each batch replaces the table by one with the winner per business id among
    its rows and the batch's ok lines (greatest ``review_count``, then greatest
    name, then the other columns), and writes its rejected lines to
    ``out/quarantine``.  Picking the greatest row does not depend on order, and
    merging a batch again after a stop changes nothing.

    A merge writes the whole table, so a batch takes at least as many bytes of
    files as the table has, if they are there."""
    versions = Versions(f"{out}/table")

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        classified = classify(batch, BUSINESS).persist()
        try:
            write_batch(
                classified.where(F.col("status") != OK).select(*REJECT_SCHEMA.fieldNames()),
                f"{out}/quarantine",
                batch_id,
            )
            merged = merge_businesses(tables.current_table(session, table), classified.where(F.col("status") == OK))
            tables.write_clustered(merged, versions.next(session), table)
        finally:
            classified.unpersist()

    return _start(
        line_stream(spark, landing, files_per_batch, landing_format, tables.table_bytes(spark, table)),
        out,
        "business_upsert",
        handle,
        "append",
        trigger,
        interval,
    )


# --- reconciliation against the stored business table ------------------------


def with_winners(counts: DataFrame, base: DataFrame) -> DataFrame:
    """Reconciliation rows of ``counts``, with the winning business row of each id
    from ``base``.  Both sides are sorted and merged: a broadcast would send the
    businesses through Spark's driver once for each batch."""
    known = winning_businesses(base.select("business_id", "name", F.col("declared_reviews").alias("review_count")))
    return counts.join(known.withColumn("_has_business", F.lit(True)).hint("merge"), "business_id", "left").select(
        "business_id",
        "name",
        "declared_reviews",
        "actual_reviews",
        F.coalesce(F.col("_has_business"), F.lit(False)).alias("matched"),
    )


def start_reconciliation(
    spark: SparkSession, landing: str, out: str, business: DataFrame, files_per_batch: int | None = None,
    trigger: str = "available_now", interval: str = "1 minute", landing_format: str = "lines",
) -> StreamingQuery:
    """Maintain the reconciliation of ``business`` (read once) against the ok
    lines of arriving review files.  The first run publishes every business
    with 0 reviews; each batch then publishes the rows of the ids whose review
    count it changed, joined with their winning business row.

    Each batch reads all businesses, so it takes at least as many bytes of files
    as they have, if they are there."""
    winners = winning_businesses(business.select("business_id", "name", "review_count"))
    base = f"{out}/base"
    # A base that an earlier run left half-written gets all rows again; repeated ones count once.
    if not path_exists(spark, f"{base}/_SUCCESS"):
        winners.select(
            "business_id", "name", "declared_reviews",
            F.lit(0).cast("long").alias("actual_reviews"), F.lit(True).alias("matched"),
        ).write.mode("append").parquet(base)
    reviews = _ok_records(spark, landing, REVIEW, files_per_batch, landing_format, folder_bytes(spark, base))
    counts = reviews.groupBy("business_id").agg(F.count(F.lit(1)).alias("actual_reviews"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        # The winners were written once as the base; join against that table
        # instead of aggregating the stored business table again in every batch.
        businesses = batch.sparkSession.read.schema(RECONCILIATION_SCHEMA).parquet(base)
        with saved_batch(batch, out) as changed:
            write_batch(with_winners(changed, businesses), f"{out}/updates", batch_id)

    return _start(counts, out, "reconciliation", handle, "update", trigger, interval)


def reconciliation_result(spark: SparkSession, out: str) -> DataFrame:
    base = spark.read.schema(RECONCILIATION_SCHEMA).parquet(f"{out}/base").withColumn(
        "batch", F.lit(-1).cast("long")
    )
    updates = read_batches(spark, f"{out}/updates", RECONCILIATION_SCHEMA)
    return latest_per_key(base.unionByName(updates), ["business_id"])
