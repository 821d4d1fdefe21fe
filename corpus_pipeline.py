"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order; each takes ``(spark, docs, data_dir)`` and
returns the documents that go on to the next one, the last one the places of
their token pieces in the sequences.  Steps decide on rows, not on ids: of
documents that share a ``doc_id`` each is judged by its own text, and rows that
repeat are copies of each other.  All columns come through as they are,
whatever their names.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm import exact_copies, languages, mixing, near_copies
from reviewlake.llm.expressions import word_count
from reviewlake.llm.jobs import pack_documents
from reviewlake.llm.staging import read_documents, stage

#: A text of which no language holds this share of its n-grams is in none.
MIN_LANGUAGE_SCORE = 0.3


def with_row_keys(docs: DataFrame) -> DataFrame:
    """Add ``_row``, which no other row has and every reading of ``docs`` gives
    again: the id, then the row's file and place in it.  Rows that don't come
    straight from Parquet files are written to some first."""
    place = F.struct("doc_id", F.xxhash64("_metadata.file_path").alias("file"), "_metadata.row_index")
    try:
        return docs.select("*", place.alias("_row"))
    except AnalysisException:
        return stage(docs, "pipeline_rows").select("*", place.alias("_row"))


def without_rows(docs: DataFrame, dropped: DataFrame, job: str) -> DataFrame:
    return docs.join(stage(dropped.select("_row"), job), "_row", "left_anti").drop("_row")


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without letters, and those in none of the languages that the
    labelled documents are in, go."""
    docs = with_row_keys(docs)
    found = languages.identify(docs, languages.learn_languages(docs), key="_row")
    unknown = found.where((F.col("lang_pred") == languages.UNKNOWN) | (F.col("score") < MIN_LANGUAGE_SCORE))
    return without_rows(docs, unknown, "pipeline_languages")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that is equal but for white space stays."""
    docs = with_row_keys(docs)
    return without_rows(docs, exact_copies.find_copies(docs, key="_row").where("not kept"), "pipeline_copies")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies stays."""
    docs = with_row_keys(docs)
    found = near_copies.near_copies(docs, shingle=3, distance=2, key="_row")
    return without_rows(docs, found.where("_row <> component_id"), "pipeline_near_copies")


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the mix of the sources takes it."""
    keyed = with_row_keys(docs)
    whole = F.struct(*[keyed[f"`{c}`"] for c in docs.columns]).alias("document")
    sized = keyed.select("_row", "source", word_count(F.col("text")).alias("size"), whole)
    mixed = mixing.mix_sources(sized, mixing.repeating_weights(docs), key="_row")
    return mixing.realise_mix(mixed, ["document"], key="_row").select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return pack_documents(docs)


STAGES = [
    ("language id", keep_known_languages),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    docs = read_documents(spark, data_dir)
    for name, step in STAGES:
        docs = stage(step(spark, docs, data_dir), f"pipeline/{name.replace(' ', '_')}")
    return docs
