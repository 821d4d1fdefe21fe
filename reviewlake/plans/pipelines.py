"""End-to-end pipelines over DataFrames, writing to folders given by the caller.

Each pipeline is one lazy Spark plan per output; nothing is collected to the
driver except the one-row counters that a caller asks for.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlake.functions.records import BUSINESS, OK, REVIEW, RecordKind, classify, record_columns
from reviewlake.functions.text import parsed_count_line, require
from reviewlake.operators import ranking, reconcile, words
from reviewlake.operators.upsert import merge_businesses
from reviewlake.schemas import (
    BUSINESS_SCHEMA,
    RECONCILIATION_SCHEMA,
    REVIEW_COLUMNS,
    REVIEW_SCHEMA,
)
from reviewlake.sources import reports, tables
from reviewlake.sources.lines import read_table
from reviewlake.sources.workspace import path_exists, remove_run_folder, run_stamp

REJECT_COLUMNS = ("file_name", "line_no", "status", "value")


SEEDED = "<stored before the first delivery>"


@dataclass
class IngestResult:
    table: DataFrame
    rejects: DataFrame


@dataclass
class RankingResult:
    ranking: DataFrame
    name_classes: DataFrame
    report: str | None


@dataclass
class ReconciliationResult:
    rows: DataFrame
    audit: DataFrame
    report: str | None


def accepted_rows(lines: DataFrame, kind: RecordKind) -> DataFrame:
    """The typed records of the ok lines; bad lines are skipped."""
    return classify(lines, kind).where(F.col("status") == OK).select(*record_columns(kind))


def accepted_lines(lines: DataFrame, kind: RecordKind) -> DataFrame:
    """Ok lines with their position (``file_name``, ``line_no``) and typed fields."""
    return (
        classify(lines.select("file_name", "line_no", "value"), kind)
        .where(F.col("status") == OK)
        .select("file_name", "line_no", *record_columns(kind))
    )


def stage_lines(lines: DataFrame, kind: RecordKind, folder: str) -> str:
    """Parse every raw line once and write the result to ``folder``, partitioned
    by ``status``: ok lines keep their typed fields, the other lines keep their
    raw text.  The non-ok partitions are the quarantine; the ok partition feeds
    the stored table.  Writing this table cuts the lineage, so nothing
    downstream parses the raw input again, and a lost executor costs a re-read
    of this table rather than a re-parse."""
    classified = classify(lines.select("file_name", "line_no", "value"), kind)
    ok = F.col("status") == OK
    staged = classified.select(
        "file_name",
        "line_no",
        F.when(~ok, F.col("value")).alias("value"),
        *[F.when(ok, F.col(c)).alias(c) for c in record_columns(kind)],
        "status",
    )
    staged.write.mode("errorifexists").partitionBy("status").parquet(folder)
    return folder


def staged_schema(kind: RecordKind) -> T.StructType:
    record = BUSINESS_SCHEMA if kind is BUSINESS else REVIEW_SCHEMA
    return T.StructType(
        [
            T.StructField("file_name", T.StringType()),
            T.StructField("line_no", T.LongType()),
            T.StructField("value", T.StringType()),
            *record.fields,
            T.StructField("status", T.StringType()),
        ]
    )


def read_staged(spark, folder: str, kind: RecordKind) -> DataFrame:
    return spark.read.schema(staged_schema(kind)).parquet(folder)


def staged_rows(spark, folder: str, kind: RecordKind) -> DataFrame:
    return read_staged(spark, folder, kind).where(F.col("status") == OK).select(*record_columns(kind))


def staged_rejects(spark, folder: str, kind: RecordKind = BUSINESS) -> DataFrame:
    return read_staged(spark, folder, kind).where(F.col("status") != OK).select(*REJECT_COLUMNS)


def drop_staged_rows(spark, folder: str) -> None:
    """Remove the accepted rows that this run staged in ``folder``, once they are
    in the stored table; the rejected lines stay as the quarantine."""
    remove_run_folder(spark, f"{folder}/status={OK}")


def ingest_records(
    lines: DataFrame,
    kind: RecordKind,
    table_path: str,
    table: str,
    quarantine: str | None = None,
    on_bad: str = "skip",
    buckets: int = 10,
) -> IngestResult:
    """Raw JSON lines of one record kind -> stored table clustered into
    ``buckets`` buckets by ``business_id``.

    Every line is parsed once and staged in ``quarantine`` (partitioned by
    status; for ``on_bad="fail"`` it defaults to a folder next to the table).
    ``on_bad="skip"`` keeps going past bad lines and returns them as rejects.
    ``on_bad="fail"`` is all or nothing: if the staged lines hold any bad
    line, an error names one (file and line number) and the table is not
    written, so nothing is published.
    """
    spark = lines.sparkSession
    if on_bad not in ("skip", "fail"):
        raise ValueError(f"on_bad must be 'skip' or 'fail', not {on_bad!r}")
    if quarantine is None:
        if on_bad == "skip":
            raise ValueError("on_bad='skip' needs a quarantine folder")
        quarantine = f"{table_path.rstrip('/')}_lines_{run_stamp()}"
    stage_lines(lines, kind, quarantine)
    if on_bad == "fail":
        bad = (
            read_staged(spark, quarantine, kind)
            .where(F.col("status") != OK)
            .select("file_name", "line_no", "status")
            .limit(1)
            .collect()
        )
        if bad:
            b = bad[0]
            raise ValueError(f"bad {kind.name} line {b.file_name}:{b.line_no} ({b.status}); nothing was published")
    stored = tables.write_clustered(staged_rows(spark, quarantine, kind), table_path, table, buckets=buckets)
    drop_staged_rows(spark, quarantine)
    return IngestResult(stored, staged_rejects(spark, quarantine, kind))


def ingest_businesses(
    lines: DataFrame, table_path: str, table: str, quarantine: str, buckets: int = 10
) -> IngestResult:
    """Raw business lines -> stored business table (10 buckets by id, sorted by
    id); bad lines are skipped and returned as rejects
    ``(file_name, line_no, status, value)``."""
    return ingest_records(lines, BUSINESS, table_path, table, quarantine, "skip", buckets)


def ingest_reviews_skipping(
    lines: DataFrame, table_path: str, table: str, quarantine: str, buckets: int = 10
) -> IngestResult:
    """Raw review lines -> stored review table with votes flattened; bad lines
    go to the quarantine instead of failing the job."""
    return ingest_records(lines, REVIEW, table_path, table, quarantine, "skip", buckets)


def ingest_reviews(lines: DataFrame, table_path: str, table: str, buckets: int = 10) -> DataFrame:
    """Raw review lines -> stored review table, all or nothing (see
    :func:`ingest_records` with ``on_bad="fail"``)."""
    return ingest_records(lines, REVIEW, table_path, table, on_bad="fail", buckets=buckets).table


def word_count(lines: DataFrame, report_folder: str | None, text_col: str = "value") -> DataFrame:
    """Word counts of every line.  With a ``report_folder`` the ``word<TAB>n``
    report is written there, ordered by word (binary order)."""
    counts = words.word_counts(lines, text_col)
    if report_folder is None:
        return counts
    return reports.publish_report(counts, "word", "n", report_folder, [F.col("word").asc()])


def review_ranking(business: DataFrame, report_folder: str | None) -> RankingResult:
    """Names ranked by summed declared counts, the ``name<TAB>total`` report in
    ranking order, and the name class counts of the ranked names."""
    order = [F.col("total_reviews").desc(), F.col("name").asc()]
    totals = ranking.positive_name_totals(business)
    if report_folder is not None:
        totals = reports.publish_report(totals, "name", "total_reviews", report_folder, order)
    return RankingResult(totals.orderBy(*order), ranking.name_class_counts(totals), report_folder)


def review_reconciliation(
    business: DataFrame,
    reviews: DataFrame,
    report_folder: str | None,
    files: int | None = None,
    rows_folder: str | None = None,
) -> ReconciliationResult:
    """Declared against actual review counts per business id, the
    ``label<TAB>actual`` report (sorted by id within each of ``files`` files, by
    default as many as the session has shuffle partitions)
    and the three audit counters.

    With ``rows_folder`` the reconciliation rows are written there once and
    the report, the audit and the returned rows all read that table, so the
    review table is scanned a single time."""
    rows = reconcile.reconcile(business, reviews)
    if rows_folder is not None:
        rows.write.mode("errorifexists").parquet(rows_folder)
        rows = business.sparkSession.read.schema(RECONCILIATION_SCHEMA).parquet(rows_folder)
    if report_folder is not None:
        files = files or int(business.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        reports.write_clustered_report(
            reconcile.report_labels(rows), "label", "actual_reviews", report_folder, "business_id", files
        )
    return ReconciliationResult(rows, reconcile.reconciliation_audit(rows), report_folder)


def parse_report(report: DataFrame) -> DataFrame:
    """``(file_name, line_no, name, total)`` for every report line; a line that
    does not fit the grammar or overflows 64 bits fails the job."""
    parsed = report.select("file_name", "line_no", "value", parsed_count_line(F.col("value")).alias("p"))
    return parsed.where(
        require(
            F.col("p.fits"),
            F.concat(
                F.lit("unparseable report line "),
                F.col("file_name"),
                F.lit(":"),
                F.col("line_no").cast("string"),
            ),
        )
    ).select("file_name", "line_no", F.col("p.name").alias("name"), F.col("p.total").alias("total"))


def resume_ranking_from_report(report: DataFrame, report_folder: str | None) -> RankingResult:
    """Second ranking stage from an intermediate ``name<TAB>total`` report:
    every line is one row (no re-aggregation), sorted by total descending then
    name; writes the sorted report and counts the name classes."""
    rows = parse_report(report).select("name", F.col("total").alias("total_reviews"))
    order = [F.col("total_reviews").desc(), F.col("name").asc()]
    if report_folder is not None:
        rows = reports.publish_report(rows, "name", "total_reviews", report_folder, order)
    return RankingResult(rows.orderBy(*order), ranking.name_class_counts(rows), report_folder)


def append_review_batches(table_root: str, lines: DataFrame) -> DataFrame:
    """Append the ok lines of newly delivered review files to an appendable
    review table at ``table_root``, once per source file.

    Layout under ``table_root``: ``rows/`` (Parquet partitioned by
    ``delivery``, the source file; seeded rows have the delivery ``SEEDED``, which is no file name),
    ``quarantine/`` (rejected lines, same partitioning) and ``ledger/`` (one
    row per appended file).  Files already in the ledger are skipped.  A file
    whose rows were written but whose ledger entry was not (a stop part-way)
    is written again with partition overwrite, which replaces rather than
    duplicates its rows.  Returns the whole table after the run.
    """
    spark = lines.sparkSession
    ledger_path = f"{table_root}/ledger"
    new_lines = lines.select("file_name", "line_no", "value")
    if path_exists(spark, ledger_path):
        # With a schema, a ledger whose first write was stopped reads as empty.
        done = spark.read.schema("source_file string").parquet(ledger_path).select(F.col("source_file").alias("file_name"))
        new_lines = new_lines.join(done, "file_name", "left_anti")
    stage = stage_lines(new_lines, REVIEW, f"{table_root}/staging/{run_stamp()}")
    staged = read_staged(spark, stage, REVIEW)
    ok = F.col("status") == OK
    tables.overwrite_partitions(
        staged.where(ok).select(*REVIEW_COLUMNS, F.col("file_name").alias("delivery")), f"{table_root}/rows", "delivery"
    )
    tables.overwrite_partitions(
        staged.where(~ok).select(*REJECT_COLUMNS, F.col("file_name").alias("delivery")),
        f"{table_root}/quarantine",
        "delivery",
    )
    staged.groupBy(F.col("file_name").alias("source_file")).agg(
        F.count_if(ok).alias("ok_lines"),
        F.count_if(~ok).alias("rejected_lines"),
    ).withColumn("appended_at", F.current_timestamp()).write.mode("append").parquet(ledger_path)
    remove_run_folder(spark, stage)
    return appendable_review_rows(spark, table_root)


def seed_review_table(reviews: DataFrame, table_root: str) -> None:
    """Start an appendable review table from existing stored review rows."""
    reviews.select(*REVIEW_COLUMNS, F.lit(SEEDED).alias("delivery")).write.mode(
        "errorifexists"
    ).partitionBy("delivery").parquet(f"{table_root}/rows")


def appendable_review_rows(spark, table_root: str) -> DataFrame:
    schema = T.StructType(REVIEW_SCHEMA.fields + [T.StructField("delivery", T.StringType())])
    return read_table(spark, f"{table_root}/rows", schema).select(*REVIEW_COLUMNS)


def upsert_business_table(
    stored: DataFrame, lines: DataFrame, table_root: str, table: str, version: str, quarantine: str
) -> DataFrame:
    """Merge the ok business lines into the stored rows (one record per id,
    winner rule of the reconciliation) and replace ``table`` in one catalog
    step.  ``quarantine`` receives the classified lines partitioned by status;
    its non-ok partitions are the rejected lines."""
    spark = lines.sparkSession
    stage_lines(lines, BUSINESS, quarantine)
    merged = merge_businesses(stored, staged_rows(spark, quarantine, BUSINESS))
    stored = tables.write_clustered(merged, f"{table_root.rstrip('/')}/v={version}", table)
    drop_staged_rows(spark, quarantine)
    return stored


def refresh_all_reports(
    spark, business_lines: DataFrame, review_lines: DataFrame, text_lines: DataFrame, out: str
) -> DataFrame:
    """Nightly refresh: ingest both raw inputs (bad lines quarantined), then the
    ranking report with its name classes, the reconciliation report with its
    audit, and the word-count report, each under its own folder of ``out``.
    Returns ``(output, rows)`` for every published output."""
    business = ingest_businesses(
        business_lines, f"{out}/business", "business", f"{out}/business_lines"
    )
    reviews = ingest_reviews_skipping(
        review_lines, f"{out}/review", "review", f"{out}/review_lines"
    )
    ranked = review_ranking(business.table, f"{out}/ranking")
    ranked.name_classes.write.mode("errorifexists").parquet(f"{out}/name_classes")
    rec = review_reconciliation(
        business.table, reviews.table, f"{out}/reconciliation", rows_folder=f"{out}/reconciliation_rows"
    )
    rec.audit.write.mode("errorifexists").parquet(f"{out}/audit")
    word_count(text_lines, f"{out}/word_count")
    outputs = [
        ("business_table", business.table),
        ("business_rejects", business.rejects),
        ("review_table", reviews.table),
        ("review_rejects", reviews.rejects),
        ("ranking_report", spark.read.text(f"{out}/ranking")),
        ("name_classes", spark.read.parquet(f"{out}/name_classes")),
        ("reconciliation_report", spark.read.text(f"{out}/reconciliation")),
        ("audit", spark.read.parquet(f"{out}/audit")),
        ("word_count_report", spark.read.text(f"{out}/word_count")),
    ]
    result = None
    for name, df in outputs:
        part = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("output"), "rows")
        result = part if result is None else result.unionByName(part)
    return result
