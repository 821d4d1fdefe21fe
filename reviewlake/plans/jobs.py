"""Jobs over a data folder holding the standard tables as Parquet:
``business_lines``, ``review_lines``, ``text_lines``, ``report_lines``
(line tables) and ``stored_business``, ``stored_review`` (typed tables).

Every job takes ``(spark, data_dir)``, writes its side outputs (stored tables,
reports, quarantines) under a new run folder in the shared folder named by
``spark.checkpoint.dir``, and returns its main result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.functions.records import BUSINESS, REVIEW
from reviewlake.operators import duplicates, nearby, quality, ranking, ratings, reconcile, reviews, sampling, sketches, upsert, words
from reviewlake.plans import pipelines
from reviewlake.schemas import BUSINESS_COLUMNS, BUSINESS_SCHEMA, REVIEW_COLUMNS, REVIEW_SCHEMA
from reviewlake.sources import json_lines, per_file, sequence_files, tables
from reviewlake.sources.lines import numbered_text_files, read_line_table, read_table, text_files
from reviewlake.sources.workspace import checkpointable, remove_run_folder, run_folder, run_stamp

#: The stored tables that ingests and merges replace.
BUSINESS_TABLE = "business"
REVIEW_TABLE = "review"
LINE_TABLE = "text_line"


def _lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_line_table(spark, f"{data_dir}/{name}.parquet")


def stored_business(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, f"{data_dir}/stored_business.parquet", BUSINESS_SCHEMA)


def stored_review(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, f"{data_dir}/stored_review.parquet", REVIEW_SCHEMA)


# --- text -------------------------------------------------------------------


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts over every text line, published as a ``word<TAB>n`` report."""
    out = run_folder(spark, "word_count")
    return pipelines.word_count(_lines(spark, data_dir, "text_lines"), f"{out}/report")


def file_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts over every plain text file under ``folder``, published as a report."""
    return pipelines.word_count(text_files(spark, folder), f"{run_folder(spark, 'file_word_count')}/report")


def ingest_text_files(spark: SparkSession, folder: str, named: bool = False) -> DataFrame:
    """The plain text files under ``folder`` into the stored table of numbered lines."""
    out = run_folder(spark, "ingest_text_files")
    lines = numbered_text_files(spark, folder, f"{out}/blocks", named)
    stored = tables.replace_table(lines, f"{out}/table", LINE_TABLE)
    remove_run_folder(spark, f"{out}/blocks")
    return stored


def text_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every word of the text lines stands, stored in the order of the
    words: ``where("word = ...")`` on the result reads a small part of it."""
    index = words.word_index(_lines(spark, data_dir, "text_lines"))
    return tables.write_sorted(index, f"{run_folder(spark, 'text_search_index')}/index", "word")


def review_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts over the text of every stored review."""
    return words.word_counts(stored_review(spark, data_dir), "text")


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct tokens of the text lines (HyperLogLog)."""
    tokens = words.token_rows(_lines(spark, data_dir, "text_lines"))
    return sketches.approx_distinct(tokens, "word").select(F.col("estimate").alias("distinct_words"))


def frequent_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words making up at least 0.1% of all tokens, with their counts."""
    tokens = words.token_rows(_lines(spark, data_dir, "text_lines"))
    return sketches.frequent_items(tokens, "word", support=0.001).select(
        "word", F.col("n").cast("double").alias("n_est")
    )


# --- ranking ----------------------------------------------------------------


def with_classes(result: pipelines.RankingResult, out: str) -> DataFrame:
    """The ranking; its name class counts are written beside the report."""
    result.name_classes.write.mode("errorifexists").parquet(f"{out}/name_classes")
    return result.ranking


def review_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business names ranked by summed declared counts; writes the report."""
    out = run_folder(spark, "review_ranking")
    return with_classes(pipelines.review_ranking(stored_business(spark, data_dir), f"{out}/report"), out)


def name_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked names starting with an ASCII digit, and all others."""
    return ranking.name_class_counts(ranking.positive_name_totals(stored_business(spark, data_dir)))


def name_review_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed declared counts and row counts per exact name, every name kept."""
    return ranking.name_review_totals(stored_business(spark, data_dir))


def resume_ranking_from_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted ranking from an intermediate name-tab-total report; writes the report."""
    out = run_folder(spark, "resume_ranking")
    return with_classes(pipelines.resume_ranking_from_report(_lines(spark, data_dir, "report_lines"), f"{out}/report"), out)


def parse_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ``(name, total)`` for every report line, with its position."""
    return pipelines.parse_report(_lines(spark, data_dir, "report_lines"))


# --- reconciliation ---------------------------------------------------------


def review_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared against actual review counts per id; writes the report and the audit."""
    out = run_folder(spark, "review_reconciliation")
    result = pipelines.review_reconciliation(
        stored_business(spark, data_dir), stored_review(spark, data_dir), f"{out}/report", rows_folder=f"{out}/rows"
    )
    result.audit.write.mode("errorifexists").parquet(f"{out}/audit")
    return result.rows


def reconciliation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.reconciliation_audit(
        reconcile.reconcile(stored_business(spark, data_dir), stored_review(spark, data_dir))
    )


def reconciliation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.report_labels(
        reconcile.reconcile(stored_business(spark, data_dir), stored_review(spark, data_dir))
    )


def name_review_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared against actual reviews summed per business name."""
    return reconcile.name_reconciliation(
        reconcile.reconcile(stored_business(spark, data_dir), stored_review(spark, data_dir))
    )


def orphan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.orphan_reviews(stored_business(spark, data_dir), stored_review(spark, data_dir))


def businesses_without_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.businesses_without_reviews(stored_business(spark, data_dir), stored_review(spark, data_dir))


def declared_count_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.declared_count_mismatches(stored_business(spark, data_dir), stored_review(spark, data_dir))


def review_counts_by_business(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.review_counts(stored_review(spark, data_dir).select("business_id"))


def dedup_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.dedup_businesses(stored_business(spark, data_dir))


def tagged_union(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.tagged_union(stored_business(spark, data_dir), stored_review(spark, data_dir))


def approx_review_counts_by_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids holding at least 1% of all stored reviews, with their review counts."""
    return sketches.frequent_items(
        stored_review(spark, data_dir).select("business_id"), "business_id", support=0.01
    ).select("business_id", F.col("n").cast("double").alias("reviews_est"))


# --- what reviews say -------------------------------------------------------


def business_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.business_ratings(stored_business(spark, data_dir), stored_review(spark, data_dir))


def monthly_review_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.monthly_trend(stored_business(spark, data_dir), stored_review(spark, data_dir))


def reviewer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.reviewer_report(stored_review(spark, data_dir))


def reviewer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.reviewer_retention(stored_review(spark, data_dir))


def category_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.category_ratings(_lines(spark, data_dir, "business_lines"), stored_review(spark, data_dir))


def business_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.business_keywords(stored_review(spark, data_dir))


def adjusted_business_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stars per business that allow for harsh and kind reviewers."""
    return ratings.adjusted_ratings(stored_review(spark, data_dir), run_folder(spark, "adjusted_business_ratings"))


def nearest_competitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other businesses of each business, and their stars."""
    out = run_folder(spark, "nearest_competitors")
    return nearby.nearest_competitors(stored_business(spark, data_dir), stored_review(spark, data_dir), out)


# --- duplicates -------------------------------------------------------------


def duplicate_business_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicates.duplicate_business_ids(stored_business(spark, data_dir))


def duplicate_review_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicates.duplicate_review_rows(stored_review(spark, data_dir))


# --- raw input quality ------------------------------------------------------


def business_line_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.line_status(_lines(spark, data_dir, "business_lines"), BUSINESS)


def review_line_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.line_status(_lines(spark, data_dir, "review_lines"), REVIEW)


def _both_sources(spark: SparkSession, data_dir: str):
    return {
        "business": (_lines(spark, data_dir, "business_lines"), BUSINESS),
        "review": (_lines(spark, data_dir, "review_lines"), REVIEW),
    }


def line_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.status_summary(_both_sources(spark, data_dir))


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quarantine(_both_sources(spark, data_dir))


def sample_every_nth_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hundredth ok line of each raw business file."""
    # Numbering reads its input twice; checkpoint the narrow accepted lines to
    # the shared checkpoint folder so the raw JSON is parsed only once.
    ok = pipelines.accepted_lines(_lines(spark, data_dir, "business_lines"), BUSINESS).select(
        "file_name", "line_no", "business_id", "name", "review_count"
    )
    checkpointable(spark)
    return sampling.every_nth(ok.checkpoint(), 100).select(
        F.col("file_name").alias("source_file"), "position", "business_id", "name", "review_count"
    )


# --- ingest -----------------------------------------------------------------


def ingest_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw business lines into the stored business table; bad lines quarantined."""
    out = run_folder(spark, "ingest_businesses")
    return pipelines.ingest_businesses(
        _lines(spark, data_dir, "business_lines"),
        f"{out}/table",
        BUSINESS_TABLE,
        f"{out}/rejects",
    ).table


def ingest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw review lines into the stored review table; any bad line fails the job."""
    out = run_folder(spark, "ingest_reviews")
    return pipelines.ingest_reviews(
        _lines(spark, data_dir, "review_lines"), f"{out}/table", REVIEW_TABLE
    )


def ingest_reviews_skipping(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_folder(spark, "ingest_reviews_skipping")
    return pipelines.ingest_reviews_skipping(
        _lines(spark, data_dir, "review_lines"),
        f"{out}/table",
        REVIEW_TABLE,
        f"{out}/quarantine",
    ).table


def ingest_and_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw business lines -> stored table -> ranking report."""
    out = run_folder(spark, "ingest_and_rank")
    ingested = pipelines.ingest_businesses(
        _lines(spark, data_dir, "business_lines"), f"{out}/table", BUSINESS_TABLE, f"{out}/rejects"
    )
    return pipelines.review_ranking(ingested.table, f"{out}/report").ranking


def ingest_and_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both raw inputs -> stored tables -> reconciliation report and audit."""
    out = run_folder(spark, "ingest_and_reconcile")
    b = pipelines.ingest_businesses(
        _lines(spark, data_dir, "business_lines"),
        f"{out}/business",
        BUSINESS_TABLE,
        f"{out}/business_rejects",
    )
    r = pipelines.ingest_reviews_skipping(
        _lines(spark, data_dir, "review_lines"),
        f"{out}/review",
        REVIEW_TABLE,
        f"{out}/review_rejects",
    )
    result = pipelines.review_reconciliation(b.table, r.table, f"{out}/report", rows_folder=f"{out}/rows")
    result.audit.write.mode("errorifexists").parquet(f"{out}/audit")
    return result.rows


def refresh_all_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nightly refresh: ingest both raw inputs, then the ranking, the
    reconciliation with its audit and the word count, each to its own output.
    Returns one row per published output: ``(output, rows)``."""
    return pipelines.refresh_all_reports(
        spark,
        business_lines=_lines(spark, data_dir, "business_lines"),
        review_lines=_lines(spark, data_dir, "review_lines"),
        text_lines=_lines(spark, data_dir, "text_lines"),
        out=run_folder(spark, "refresh_all_reports"),
    )


def convert_business_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw business file to its own stored partition; any bad line fails."""
    out = run_folder(spark, "convert_business_files")
    return per_file.convert_business_files(_lines(spark, data_dir, "business_lines"), f"{out}/files")


# --- appends and merges -----------------------------------------------------


def upsert_business_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored businesses merged with the ok raw business lines, one row per id."""
    stamp = run_stamp()
    out = run_folder(spark, "upsert_business_table")
    return pipelines.upsert_business_table(
        stored_business(spark, data_dir),
        _lines(spark, data_dir, "business_lines"),
        f"{out}/table",
        BUSINESS_TABLE,
        stamp,
        f"{out}/quarantine",
    )


def business_delivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the raw business lines would add or change in the stored table."""
    arriving = pipelines.accepted_rows(_lines(spark, data_dir, "business_lines"), BUSINESS)
    return upsert.delivery_changes(stored_business(spark, data_dir), arriving)


def correct_declared_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored business table, replaced by one that declares the reviews
    actually stored."""
    corrected = reconcile.corrected_counts(stored_business(spark, data_dir), stored_review(spark, data_dir))
    return tables.write_clustered(corrected, f"{run_folder(spark, 'correct_declared_counts')}/table", BUSINESS_TABLE)


def rank_after_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranking over the merged business table."""
    return ranking.rank_names(upsert_business_table(spark, data_dir))


def append_review_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored reviews plus the ok lines of every delivered file, once per file."""
    root = run_folder(spark, "append_review_batches")
    pipelines.seed_review_table(stored_review(spark, data_dir), root)
    return pipelines.append_review_batches(root, _lines(spark, data_dir, "review_lines"))


def reconcile_after_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconciliation of the stored businesses against the appended reviews."""
    return reconcile.reconcile(stored_business(spark, data_dir), append_review_batches(spark, data_dir))


# --- exports ----------------------------------------------------------------


def export_business_json(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_folder(spark, "export_business_json")
    folder = json_lines.write_json_lines(json_lines.business_json(stored_business(spark, data_dir)), out)
    return spark.read.text(folder).select(F.col("value").alias("json"))


def export_review_json(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_folder(spark, "export_review_json")
    folder = json_lines.write_json_lines(json_lines.review_json(stored_review(spark, data_dir)), out)
    return spark.read.text(folder).select(F.col("value").alias("json"))


def export_business_sequence_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business records as sequence files keyed by id, read back."""
    out = run_folder(spark, "export_business_sequence_files")
    business = stored_business(spark, data_dir)
    keyed = business.select(
        F.col("business_id").alias("key"), json_lines.record_json(BUSINESS_COLUMNS).alias("json")
    )
    sequence_files.write_sequence_file(keyed, out, key="key")
    return sequence_files.read_sequence_file(spark, out, BUSINESS_SCHEMA).select("key", *BUSINESS_COLUMNS)


def review_sequence_file_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review records as null-keyed sequence files, read back."""
    out = run_folder(spark, "review_sequence_file_roundtrip")
    sequence_files.write_sequence_file(stored_review(spark, data_dir).select(json_lines.record_json(REVIEW_COLUMNS).alias("json")), out)
    return sequence_files.read_sequence_file(spark, out, REVIEW_SCHEMA).select(*REVIEW_COLUMNS)
