"""Shared parameter defaults of the jobs."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.ledger import last_successful_run
from ..plans.refresh import utc_now
from ..sources.tables import read_table
from ..specs import CONNECTION_POINTS, DATASETS, SOLAR, STORAGE


def tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    """The named tables of a tables folder."""
    return [read_table(spark, tables_dir, n) for n in names]


def current_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The four current tables, by table name."""
    return {s.current_table: read_table(spark, tables_dir, s.current_table) for s in DATASETS}


def summary_inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The connection-point, solar and storage current tables."""
    points, solar, storage = tables(
        spark, tables_dir, CONNECTION_POINTS.current_table, SOLAR.current_table, STORAGE.current_table
    )
    return points, solar, storage


def summary_stamp(spark: SparkSession, tables_dir: str, export_date: str | None,
                  built_at: dt.datetime | None) -> tuple[str | None, dt.datetime | None]:
    """Defaults of a summary build: the export date of the last successful load, and
    that load's fetch time as build time, so a rebuild of the same state is repeatable."""
    if export_date is not None and built_at is not None:
        return export_date, built_at
    (runs,) = tables(spark, tables_dir, "export_runs")
    last = last_successful_run(runs).first()
    return (
        export_date if export_date is not None else (last["export_date"] if last else None),
        built_at if built_at is not None else (last["fetch_ts_utc"] if last else dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)),
    )


def export_defaults(records: DataFrame, export_date: str | None, run_id: str | None,
                    run_time: dt.datetime | None) -> tuple[str, str, dt.datetime]:
    """Defaults of a load: the greatest export date; as run time the moment its last
    file landed; a run id from that time and the export date. Repeatable for the same
    tables."""
    landed = None
    if export_date is None and run_time is None:
        # One pass: the greatest (export_date, landed_at) is the newest export's last landing.
        newest = records.agg(F.max(F.struct("export_date", "landed_at")).alias("n")).first()["n"]
        export_date, landed = newest["export_date"], newest["landed_at"]
    elif export_date is None:
        export_date = records.agg(F.max("export_date")).first()[0]
    elif run_time is None:
        landed = records.filter(F.col("export_date") == export_date).agg(F.max("landed_at")).first()[0]
    if run_time is None:  # an export without landed rows has no last landing
        run_time = landed.astimezone(dt.timezone.utc).replace(microsecond=0) if landed else utc_now()
    if run_id is None:
        run_id = f"{run_time:%Y%m%d_%H%M%S}_{hashlib.sha256(export_date.encode()).hexdigest()[:6]}"
    return export_date, run_id, run_time

