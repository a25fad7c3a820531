"""Helpers shared by the text operators: word rules, written intermediate tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmesh.session import fresh_store_root

#: Characters that separate words: space and the ASCII controls tab to carriage return.
SPACES = " \t\n\x0b\x0c\r"
SPACES_PATTERN = r"[\x20\x09-\x0D]+"
#: Frees the shuffle files of a finished write at once instead of at the next JVM collection.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def words(text: Column) -> Column:
    """The words of a text, unchanged and in order; null and blank texts have none."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.array_remove(F.split(trimmed, SPACES_PATTERN), "")


@contextmanager
def _shuffles_freed(spark: SparkSession) -> Iterator[None]:
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEANUP, before)


def computed_once(df: DataFrame) -> DataFrame:
    """``df`` behind a generator, so that a filter on its columns reads their values. The
    optimizer would otherwise repeat long expressions in every condition it pushes down."""
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))


def staged(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet under the shared folder and read back. It cuts the
    lineage: a lost executor costs a re-read, and every later use sees the same rows."""
    spark = df.sparkSession
    path = fresh_store_root(spark, label)
    with _shuffles_freed(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The texts of an Arrow batch, null read as empty."""
    return [t or "" for t in batch.column(column).to_pylist()]


def bounded(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut so that the values of ``column`` in one take about ``size`` bytes.
    A longer single value makes a batch of its own."""
    for batch in batches:
        pieces = max(1, batch.column(column).nbytes // size)
        rows = max(1, -(-batch.num_rows // pieces))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
