"""Exact duplicates by a stateful stream.

Every text is reduced to a digest of its characters other than white space.
A stream of these narrow records keeps one row of state per digest in an
on-disk store that never expires: the document that stays, the file that holds
its text, and how many documents share the digest.  Each batch only adds to the
state, so documents that arrive later are matched against all earlier ones.
Texts that share a digest are then compared in full.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reviewlake.llm.expressions import SPACES, whole_text
from reviewlake.llm.staging import stage
from reviewlake.sources.workspace import run_folder
from reviewlake.streaming.batches import latest_per_key, read_batches, run_to_completion, write_batch

STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Without this, each of many small stores takes some megabytes of disk in advance.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # Batches are few and large, so a store need not stay in memory between them.
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}
#: Settings of the caller's session that the stream's own session takes over.
INHERITED = ("spark.sql.shuffle.partitions", "spark.sql.session.timeZone")


def normalised(text: Column) -> Column:
    """What must be equal for two texts to be copies: all but white space."""
    return F.regexp_replace(whole_text(text), SPACES, "")


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def fingerprints(
    docs: DataFrame, key: str, text: str, locator: Column | None, digest: Callable[[Column], Column], *more: Column
) -> DataFrame:
    """One narrow row per document: its digest, what ranks it among its copies
    and where its text can be found."""
    return docs.select(
        digest(normalised(F.col(text))).alias("digest"),
        (-F.length(whole_text(F.col(text)))).alias("rank"),
        F.col(key).alias("id"),
        (F.lit("") if locator is None else locator).alias("file"),
        *more,
    )


def start_grouping(spark: SparkSession, landing: str, schema: T.StructType, out: str, files_per_batch: int = 1000) -> StreamingQuery:
    """Group the fingerprints that arrive in ``landing`` until all are read.
    Progress and state stay in ``out``: a restart, or a later run over new
    files, goes on from there."""
    session = spark.newSession()
    for name, value in (STATE_STORE | {name: spark.conf.get(name) for name in INHERITED}).items():
        session.conf.set(name, value)
    arriving = session.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    groups = arriving.groupBy("digest").agg(
        F.min(F.struct("rank", "id", "file")).alias("stays"), F.count(F.lit(1)).alias("group_size")
    )
    return (
        groups.writeStream.outputMode("update")
        .option("checkpointLocation", f"{out}/state")
        .foreachBatch(lambda batch, number: write_batch(batch, f"{out}/groups", number))
        .trigger(availableNow=True)
        .start()
    )


def current_groups(spark: SparkSession, out: str, schema: T.StructType) -> DataFrame:
    """``(digest, stays, group_size)`` after the last batch."""
    stays = T.StructType([schema["rank"], schema["id"], schema["file"]])
    fields = [schema["digest"], T.StructField("stays", stays), T.StructField("group_size", T.LongType())]
    return latest_per_key(read_batches(spark, f"{out}/groups", T.StructType(fields)), ["digest"])


def differing_digests(docs: DataFrame, prints: DataFrame, groups: DataFrame, key: str, text: str) -> DataFrame:
    """Digests whose texts are not all equal.  All texts of a digest are equal
    exactly if the smallest equals the largest, which each task can reduce to
    two texts per digest before anything is exchanged."""
    shared = prints.join(groups.where("group_size > 1").select("digest"), "digest").select("id", "digest").distinct()
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("_text")).join(shared, "id")
    bytes_ = normalised(F.col("_text"))
    return texts.groupBy("digest").agg(F.min(bytes_).alias("a"), F.max(bytes_).alias("b")).where("a <> b").select("digest")


def find_copies(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    locator: Column | None = None,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """One row per row of ``docs``: its ``key``, the ``keep_id`` of the document
    that stays of its copies, ``group_size``, ``kept``, ``digest`` and
    ``keep_file``, the kept document's ``locator``: where its text can be found,
    such as ``input_file_name()`` (empty if not given).

    Of equal texts the one with the most characters stays, then the smallest
    key.  A null text equals the empty one.  Repeated rows with one key count
    one by one and are all ``kept`` if that key stays; a null key is a key of
    its own, smaller than any other."""
    spark = docs.sparkSession
    out = run_folder(spark, "corpus/exact_copies")
    wide = fingerprints(docs, key, text, locator, digest)
    wide.write.mode("errorifexists").parquet(f"{out}/fingerprints")
    prints = spark.read.schema(wide.schema).parquet(f"{out}/fingerprints")
    run_to_completion(start_grouping(spark, f"{out}/fingerprints", wide.schema, out))
    groups = stage(current_groups(spark, out, wide.schema), "exact_groups")

    differing = stage(differing_digests(docs, prints, groups, key, text), "exact_differing")
    result = decided(prints, groups, ["digest"])
    if differing.isEmpty():
        return result.toDF(key, *result.columns[1:])
    # Different texts met in one digest: group those by their full text.
    whole = normalised(F.col(text)).alias("_text")
    full = fingerprints(docs, key, text, locator, digest, whole).join(differing, "digest")
    by_text = full.groupBy("digest", "_text").agg(
        F.min(F.struct("rank", "id", "file")).alias("stays"), F.count(F.lit(1)).alias("group_size")
    )
    result = result.join(differing, "digest", "left_anti").unionByName(decided(full, by_text, ["digest", "_text"]))
    return result.select("id", "keep_id", "group_size", "kept", "digest", "keep_file").withColumnRenamed("id", key)


def decided(prints: DataFrame, groups: DataFrame, on: list[str]) -> DataFrame:
    return prints.join(groups, on).select(
        "id",
        F.col("stays.id").alias("keep_id"),
        "group_size",
        F.col("id").eqNullSafe(F.col("stays.id")).alias("kept"),
        "digest",
        F.col("stays.file").alias("keep_file"),
    )
