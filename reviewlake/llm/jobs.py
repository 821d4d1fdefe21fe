"""One job per operator over a data folder: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm import (
    exact_copies,
    languages,
    mixing,
    near_copies,
    neighbours,
    packing,
    phrases,
    pseudonyms,
    quality,
    repeats,
    sharding,
    toxicity,
    whitening,
)
from reviewlake.llm.expressions import utf8_bytes, whole_text, word_count
from reviewlake.llm.staging import read_documents, stage

SHARDS = 24
#: One vocabulary: its merge ranks, and its description with the special tokens.
RANKS_FILE, TOKENIZER_FILE = "byte_bpe_50k.tiktoken", "byte_bpe_50k.json"


def fold(parts: int) -> Column:
    """The part of ``parts`` that a document falls into, by its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = read_documents(spark, data_dir)
    model = languages.learn_languages(docs.where(fold(3) != 1))
    return languages.identify(docs, model).withColumn("held_out", fold(3) == 1)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic every document is, learned from four fifths of the labels."""
    docs = read_documents(spark, data_dir)
    labels = read_documents(spark, data_dir, "labels").where(fold(5) != 0)
    model = toxicity.learn_toxicity(docs, labels)
    return toxicity.score_toxicity(docs, model).withColumn("held_out", fold(5) == 0)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that are equal but for white space, and which stays."""
    found = exact_copies.find_copies(read_documents(spark, data_dir), locator=F.input_file_name())
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"), "keep_file")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without the passages that occur earlier."""
    cleaned = repeats.remove_repeats(read_documents(spark, data_dir))
    return cleaned.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and the verdict on it and its host."""
    docs = read_documents(spark, data_dir).select("doc_id", "source", "text")
    return quality.judge_documents(docs)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprints and the groups that they form."""
    found = near_copies.near_copies(read_documents(spark, data_dir), shingle=3, distance=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data and secrets replaced.  The secret
    comes from ``PSEUDONYM_KEY``, or is fixed, which suits trials only."""
    secret = os.environ.get("PSEUDONYM_KEY", "trial").encode()
    return pseudonyms.pseudonymise(read_documents(spark, data_dir).select("doc_id", "text"), secret)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document goes among 24 equal shards, and among 25."""
    docs = read_documents(spark, data_dir).select(
        "doc_id",
        (utf8_bytes(F.col("text")) + 8).alias("size"),
        F.crc32(whole_text(F.col("text")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    grown = sharding.rendezvous_shard(F.col("doc_id"), [1.0] * (SHARDS + 1))
    return sharding.shard_records(docs, [1.0] * SHARDS).withColumn("grown_shard", grown)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a weighted mix of the sources takes from every document."""
    docs = read_documents(spark, data_dir).select("doc_id", "source", word_count(F.col("text")).alias("size"))
    sized = stage(docs, "mix_sizes")
    return mixing.mix_sources(sized, mixing.repeating_weights(sized)).drop("source")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every tokenized document lies in the sequences."""
    return pack_documents(read_documents(spark, data_dir))


def pack_documents(docs: DataFrame) -> DataFrame:
    folder = os.environ["TOKENIZER_DIR"]
    pieces = packing.tokenize(docs, os.path.join(folder, RANKS_FILE), os.path.join(folder, TOKENIZER_FILE))
    checked = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(stage(checked, "pieces"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    rows = read_documents(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(rows, rows.where("vec_id % 20 = 0"), k=20)


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words stick together best."""
    return phrases.collocations(read_documents(spark, data_dir))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first eight whitened components of every embedding, one per row."""
    rows = whitening.whiten(read_documents(spark, data_dir, "embeddings"), components=8)
    return rows.select("*", F.posexplode("whitened").alias("at", "value")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        "n",
        F.col("deviation").cast("long"),
        F.col("value").alias("whitened"),
        F.col("explained")[F.col("at")].alias("explained"),
        "identity_error",
    )
