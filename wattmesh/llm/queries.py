"""Each operator applied to a folder's whole ``documents`` table, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmesh.llm import (bpe, fingerprints, language_model, lexical_search, near_duplicates, packing, passages, personal_data,
                          quality, repeated_bytes, sharding, token_counts)
from wattmesh.llm.common import documents


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    ranks = bpe.read_ranks(_tokenizer_file("byte_bpe_50k.tiktoken"))
    encoded = bpe.encode_documents(documents(spark, tables_dir), ranks)
    return bpe.decode_documents(encoded, ranks).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pieces of every document in training sequences of at most 2048 tokens."""
    with open(_tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as f:
        pieces = packing.pack_documents(documents(spark, tables_dir), f.read())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document, for 8 shards of near-equal bytes."""
    return sharding.assign_shards(documents(spark, tables_dir), n_shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The measures and the verdict of the quality rules for every document."""
    return quality.quality_report(documents(spark, tables_dir)).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_stop_words")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and its likeness to an edited copy and to the next document."""
    return fingerprints.fingerprint_with_edits(documents(spark, tables_dir)).select(
        "doc_id", "n_chars", _sha256(F.col("edited")).alias("edited_sha256"),
        fingerprints.packed(F.col("own")).alias("fingerprint"),
        fingerprints.packed(F.col("edited_own")).alias("edited_fingerprint"), "near_edited", "near_next")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats passages of earlier ones, and a digest of the rest."""
    return passages.remove_repeated_passages(documents(spark, tables_dir)).select(
        "doc_id", "n_words", "n_removed", _sha256(F.col("kept")).alias("kept_sha256"))


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many bytes of every document are in strings found elsewhere, and a digest of the rest."""
    return repeated_bytes.remove_repeated_bytes(documents(spark, tables_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicates_of_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shingle count and the smallest document of its near-duplicate group."""
    return near_duplicates.near_duplicate_groups(documents(spark, tables_dir))


def personal_data_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The personal data of every document: counts and a digest of the strict matches, and all spans."""
    docs = documents(spark, tables_dir)
    found = personal_data.find_personal_data(docs, personal_data.fit(docs))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", _sha256(F.col("base")).alias("base_sha256"), "spans")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log10 probability; a fifth of the documents is held out of training."""
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5))
    return language_model.score_documents(documents(spark, tables_dir), fold == 1)


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best by its terms."""
    return lexical_search.rank_documents(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def documents_over_token_limit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's bytes and tokens, and whether it has more than 4096 tokens."""
    with open(_tokenizer_file("piece_bpe_32k.model"), "rb") as f:
        return token_counts.count_tokens(documents(spark, tables_dir), f.read(), limit=4096)
