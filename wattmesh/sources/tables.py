"""Reading the register tables kept as Parquet, one folder or file per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..specs import CONNECTION_POINTS, SOLAR, STORAGE


def table_path(base_dir: str, name: str) -> str:
    """Path of a table in a tables folder."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A table of a tables folder."""
    return spark.read.parquet(table_path(base_dir, name))


def table_glob(base_dir: str, name: str) -> str:
    """A glob matching exactly the table's file or folder. The file stream source takes
    a folder or a glob, not a single file."""
    return f"{base_dir.rstrip('/')}/{{{name}.parquet}}"


def read_table_stream(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None):
    """The table as an append-only stream of its files (schema from the files now)."""
    reader = spark.readStream.schema(read_table(spark, base_dir, name).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_glob(base_dir, name))


def table_scan(points: DataFrame, solar: DataFrame, storage: DataFrame) -> DataFrame:
    """The columns the summary reads from the three current tables, values unchanged."""
    null = F.lit(None).cast("string")
    p = points.select(
        F.lit(CONNECTION_POINTS.name).alias("dataset"),
        F.col(CONNECTION_POINTS.key).alias("key"),
        "lokation_mastr_nummer",
        "melo",
        null.alias("bruttoleistung_raw"),
        null.alias("namestromerzeugungseinheit"),
    )

    def units(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            F.lit(name).alias("dataset"),
            F.col(SOLAR.key).alias("key"),
            "lokation_mastr_nummer",
            null.alias("melo"),
            "bruttoleistung_raw",
            "namestromerzeugungseinheit",
        )

    return p.unionByName(units(solar, SOLAR.name)).unionByName(units(storage, STORAGE.name))
