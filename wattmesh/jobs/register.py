"""Jobs over the landed export records (``register_records``)."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import normalize as N
from ..operators.upsert import duplicate_keys
from ..operators.upsert import latest_per_key as _latest
from ..plans.refresh import RegisterState, landed_rows, stage_export
from ..session import fresh_store_root
from ..specs import CONNECTION_POINTS, LOCATIONS, SOLAR, STORAGE
from .common import tables

LOG = logging.getLogger(__name__)


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables(spark, tables_dir, "register_records")[0]


def map_connection_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed connection-point record mapped to point, location and meter, with lineage and fingerprint."""
    return N.map_dataset(_records(spark, tables_dir), CONNECTION_POINTS)


def map_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed location record mapped to its number and its raw unit and point lists, with lineage and fingerprint."""
    return N.map_dataset(_records(spark, tables_dir), LOCATIONS)


def map_solar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed solar unit record mapped to its eleven register fields, with lineage and fingerprint."""
    return N.map_dataset(_records(spark, tables_dir), SOLAR)


def map_storage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed storage unit record mapped to its eleven register fields, with lineage and fingerprint."""
    return N.map_dataset(_records(spark, tables_dir), STORAGE)


def record_hash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every landed record of the four datasets."""
    return N.keyed_records(_records(spark, tables_dir)).select("record_id", "dataset", "record_hash")


def require_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed records that have a key for their dataset, with that key."""
    return N.require_key(N.keyed_records(_records(spark, tables_dir))).select("record_id", "dataset", "key")


def load_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows kept for the stage and rows skipped for a missing key, per export, dataset and file."""
    return N.load_stats(N.keyed_records(_records(spark, tables_dir)))


def pick_alias(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every landed record and register column, the chosen value and the tag spelling that supplied it."""
    return N.alias_choices(_records(spark, tables_dir))


def fold_repeated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tags repeated within a landed record, with their pipe-joined value."""
    return N.fold_repeated(_records(spark, tables_dir))


def tag_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset, export and tag spelling: records carrying it, occurrences and empty occurrences."""
    return N.tag_census(_records(spark, tables_dir))


def _stage_all(records: DataFrame, export_date: str | None, run_id: str | None) -> DataFrame:
    keyed = N.keyed_records(records if export_date is None else records.filter(F.col("export_date") == export_date))
    return N.require_key(keyed).select(
        "record_id", "dataset", "key", "source_file", "export_date",
        F.lit(run_id).cast("string").alias("run_id"), "record_hash",
    )


def _greatest_export(records: DataFrame) -> str:
    return records.agg(F.max("export_date")).first()[0]


def stage_load(spark: SparkSession, tables_dir: str, *, export_date: str | None = None,
               run_id: str | None = None) -> DataFrame:
    """Fills a new, empty stage with one export's keyed rows (default: the greatest export) of all
    four datasets and returns them. Loaded and skipped-for-missing-key counts are logged."""
    records = _records(spark, tables_dir)
    e = export_date or _greatest_export(records)
    run_id = run_id or f"stage_{e}"
    state = RegisterState(spark, fresh_store_root(spark, "stage_load"))
    path, schema, counts = stage_export(state, landed_rows(records, e), e, run_id)
    for dataset, (loaded, skipped) in counts.items():
        LOG.info("%s: %d rows staged, %d skipped without a key", dataset, loaded, skipped)
    return spark.read.schema(schema).parquet(path).select(
        "record_id", "dataset", "key", "source_file", "export_date", "run_id", "record_hash")


def latest_per_key(spark: SparkSession, tables_dir: str, *, export_date: str | None = None) -> DataFrame:
    """One export's surviving staged row per dataset and key: greatest file name, then fingerprint."""
    records = _records(spark, tables_dir)
    e = export_date or _greatest_export(records)
    stage = _stage_all(records, e, None)
    return _latest(stage, ("dataset", "key")).select("dataset", "key", "source_file", "record_hash", "record_id")


def duplicate_stage_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys staged more than once within an export, with their files and the surviving copy."""
    return duplicate_keys(_stage_all(_records(spark, tables_dir), None, None))


def export_record_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export and dataset: rows, files, keyless rows, distinct keys, repeated keys.

    One chain, so each record is parsed once: rows are counted per file and key, each
    key's total over its files comes from a window, and one aggregation rolls up."""
    keyed = N.keyed_records(_records(spark, tables_dir))
    per_file_key = keyed.groupBy("export_date", "dataset", "source_file", "key").agg(F.count("*").alias("n"))
    by_key = Window.partitionBy("export_date", "dataset", "key")
    ranked = per_file_key.withColumn("_key_total", F.sum("n").over(by_key)).withColumn(
        "_key_rn", F.row_number().over(by_key.orderBy("source_file"))
    )
    first_of_key = (F.col("_key_rn") == 1) & F.col("key").isNotNull()
    return ranked.groupBy("export_date", "dataset").agg(
        F.sum("n").cast("long").alias("rows"),
        F.count_distinct("source_file").alias("files"),
        F.coalesce(F.sum(F.when(F.col("key").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("keyless_rows"),
        F.count_if(first_of_key).alias("distinct_keys"),
        F.count_if(first_of_key & (F.col("_key_total") >= 2)).alias("repeated_keys"),
    )


def approx_distinct_keys(spark: SparkSession, tables_dir: str, *, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct keys and locations per export and dataset,
    from one pass over the records. The location is the key of a location record and
    the first register value after the key of every other record."""
    mapped = N.mapped_records(_records(spark, tables_dir))
    location = F.when(F.col("dataset") == F.lit(LOCATIONS.name), F.col("key")).otherwise(F.col("values")[0])
    return mapped.groupBy("export_date", "dataset").agg(
        F.approx_count_distinct("key", relative_error).cast("double").alias("approx_keys"),
        F.approx_count_distinct(location, relative_error).cast("double").alias("approx_locations"),
    )


def late_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that landed after a newer export had started landing. Per export the
    first landing time is one row, so the comparison joins a small per-export table."""
    records = _records(spark, tables_dir)
    files = records.groupBy("export_date", "source_file").agg(
        F.min("landed_at").alias("landed_at"), F.count("*").alias("rows")
    )
    starts = files.groupBy("export_date").agg(F.min("landed_at").alias("start"))
    # Per export, the earliest start among greater exports (ties: the smallest such
    # export): a running minimum over the per-export table, one row per export.
    later = Window.orderBy(F.col("export_date").desc()).rowsBetween(Window.unboundedPreceding, -1)
    firsts = starts.withColumn("_f", F.min(F.struct(F.col("start").alias("first_newer"),
                                                   F.col("export_date").alias("newer_export"))).over(later)) \
        .filter(F.col("_f").isNotNull()).select("export_date", "_f")
    return files.join(firsts, "export_date").filter(F.col("landed_at") > F.col("_f.first_newer")).select(
        "export_date", "source_file", "landed_at",
        F.col("_f.newer_export").alias("newer_export"), F.col("_f.first_newer").alias("first_newer"), "rows",
    )
