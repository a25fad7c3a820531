"""Schema evolution of stored tables: create what is missing, add missing columns.

Names are compared case-insensitively; existing columns are never dropped, renamed or
retyped, and extra columns are kept. A table that gains columns is written as its next
state with the new columns NULL."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..specs import DatasetSpec
from .store import TableStore

REPORT_SCHEMA = "table_name string, column_name string, data_type string, action string"


def stage_schema(spec: DatasetSpec) -> T.StructType:
    """Columns of a dataset's stage table."""
    cols = ["run_id", "export_date", "source_file", "record_hash", *spec.columns]
    return T.StructType([T.StructField(c, T.StringType()) for c in cols])


def column_actions(name: str, existing: T.StructType | None, target: T.StructType) -> list[tuple]:
    """What evolving a table (None: missing) to the target's columns does to each column."""
    if existing is None:
        return [(name, f.name, f.dataType.simpleString(), "created") for f in target.fields]
    have = {f.name.lower() for f in existing.fields}
    return ([(name, f.name, f.dataType.simpleString(), "kept") for f in existing.fields]
            + [(name, f.name, f.dataType.simpleString(), "added") for f in target.fields if f.name.lower() not in have])


def evolve(store: TableStore, name: str, target: T.StructType, existing: DataFrame | None = None) -> DataFrame:
    """Evolves the table ``name`` in the store (or the ``existing`` state it starts
    from) to include every column of ``target``; returns what was done per column."""
    spark = store.spark
    if existing is None and store.exists(name):
        existing = store.read(name)
    rows = column_actions(name, existing.schema if existing is not None else None, target)
    if existing is None:
        store.write(name, spark.createDataFrame([], target))
    elif added := [F.lit(None).cast(kind).alias(column) for _, column, kind, action in rows if action == "added"]:
        store.write(name, existing.select(*existing.columns, *added))
    return spark.createDataFrame(rows, REPORT_SCHEMA)
