"""From raw documents to training sequences, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is written and
read again before the next. All but the last return the columns of ``docs``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmesh.llm import near_duplicates, packing, passages, personal_data, quality
from wattmesh.llm.common import documents, staged


def _measured(docs: DataFrame) -> DataFrame:
    """``n_chars`` brought in line with a changed text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that break a quality rule."""
    return quality.keep_good(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate group."""
    return near_duplicates.without_near_duplicates(docs)


def distinct_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts passages out of all documents but the first that holds them."""
    return _measured(passages.without_repeated_passages(docs))


def private_data_masked(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces personal data by its kind."""
    return _measured(personal_data.mask_personal_data(docs, personal_data.fit(docs)))


def training_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs the documents' tokens into training sequences."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return packing.pack_documents(docs, f.read())


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("repeated passages", distinct_passages),
    ("personal data", private_data_masked),
    ("packing", training_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over a folder's documents."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
