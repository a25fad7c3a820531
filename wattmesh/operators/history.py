"""What register entries were over time: every version of an entry, and entries that exports
no longer deliver. Merges overwrite old values and delete nothing, so neither shows in the
current tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import compact_date
from ..functions.hashing import hash_differs
from ..specs import DATASETS
from .upsert import latest_per_key


def _named_values() -> Column:
    """The register values of a row as a map from column to value, by its dataset."""
    named = None
    for spec in DATASETS:
        own = F.map_from_arrays(F.array(*[F.lit(c) for c in spec.value_columns]), F.col("values"))
        named = F.when(F.col("dataset") == spec.name, own) if named is None else named.when(F.col("dataset") == spec.name, own)
    return named


def register_versions(current: DataFrame, mapped: DataFrame) -> DataFrame:
    """Every version of each key: dataset, key, version_no from 1, record_hash, the export dates
    ``valid_from`` and ``valid_to`` (NULL for the last) and the register values by column.

    ``current`` is the starting state (dataset, key, export_date, record_hash, values), ``mapped``
    the rows of all exports (``mapped_records``). Exports apply in order of their date, however
    they landed. A version begins where the fingerprint differs from the one before, so values
    that return to an earlier state make a new version."""
    columns = ["dataset", "key", "export_date", "record_hash", "values"]
    staged = latest_per_key(mapped.filter(F.col("key").isNotNull()), ("dataset", "key", "export_date"))
    states = current.select(*columns, F.lit(0).alias("later")).unionByName(staged.select(*columns, F.lit(1).alias("later")))
    in_order = Window.partitionBy("dataset", "key").orderBy("later", "export_date")
    begins = F.lag("later").over(in_order).isNull() | hash_differs(F.col("record_hash"), F.lag("record_hash").over(in_order))
    versions = states.withColumn("_begins", begins).filter("_begins")
    return versions.select(
        "dataset", "key", F.row_number().over(in_order).alias("version_no"), "record_hash",
        F.col("export_date").alias("valid_from"), F.lead("export_date").over(in_order).alias("valid_to"),
        _named_values().alias("values"))


def stale_rows(current: DataFrame, keyed: DataFrame, latest_export: Column, months: int) -> DataFrame:
    """Current rows (dataset, key, export_date) that no export dated after the cut-off delivered,
    with the newest date that did. ``keyed`` holds dataset, key and export_date of all delivered
    rows; a current row's own export counts as well. The cut-off lies ``months`` calendar months
    before ``latest_export``; without one there is none, and no row is stale. Text that names no
    date delivers nothing."""
    dated = keyed.select("dataset", "key", compact_date(F.col("export_date")).alias("on")).filter(F.col("on").isNotNull())
    delivered = dated.groupBy("dataset", "key").agg(F.max("on").alias("on"))
    last = F.greatest("on", compact_date(F.col("export_date")))
    cut_off = F.add_months(compact_date(latest_export), -months)
    return current.join(delivered, ["dataset", "key"], "left").withColumn("last", last).filter(
        cut_off.isNotNull() & F.coalesce(F.col("last") <= cut_off, F.lit(True))).select(
        "dataset", "key", F.date_format("last", "yyyyMMdd").alias("last_delivered"))
