"""Jobs over the run ledger (``export_runs``)."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.links import EXPORT_DATE_PATTERN
from ..plans import ledger as L
from ..plans.refresh import RegisterState
from ..session import fresh_store_root
from ..specs import DATASETS
from .common import current_tables, tables
from .downloads import page_of


def last_successful_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recent successful load (greatest fetch time, then run id): the default date of a summary rebuild."""
    return L.last_successful_run(tables(spark, tables_dir, "export_runs")[0])


def unfinished_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs still marked STARTED, each with the earliest later successful run of the same export, if any."""
    return L.unfinished_runs(tables(spark, tables_dir, "export_runs")[0])


def run_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export date: attempts, outcomes, first and last fetch, and the latest status."""
    return L.run_history(tables(spark, tables_dir, "export_runs")[0])


def rows_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current rows per dataset and run id, checked against the ledger's status."""
    (runs,) = tables(spark, tables_dir, "export_runs")
    cur = current_tables(spark, tables_dir)
    out = None
    for spec in DATASETS:
        part = cur[spec.current_table].groupBy("run_id").agg(
            F.count("*").alias("rows"), F.array_sort(F.collect_set("export_date")).alias("export_dates")
        ).select(F.lit(spec.name).alias("dataset"), "run_id", "rows", "export_dates")
        out = part if out is None else out.unionByName(part)
    status = runs.select("run_id", F.col("status").alias("ledger_status"))
    return out.join(status, "run_id", "left").select("dataset", "run_id", "rows", "export_dates", "ledger_status")


def run_ledger(spark: SparkSession, tables_dir: str, *, run: L.RunInfo | None = None,
               error: str | None = None) -> DataFrame:
    """Records one load: a STARTED row with its provenance, then SUCCESS, or FAILED
    with the error text capped at 8000 characters. The default run describes the
    newest archive file: its page, link, file name, size, checksum and export date."""
    (runs, archives, pages) = tables(spark, tables_dir, "export_runs", "export_archives", "export_pages")
    if run is None:
        newest = archives.agg(F.max(F.struct("fetched_at", "archive_id")).alias("n")).first()["n"]
        a = archives.filter(F.col("archive_id") == F.lit(newest["archive_id"])).select(
            "fetched_at", "download_url", "local_filename",
            F.length("content").cast("long").alias("size_bytes"), F.sha2("content", 256).alias("sha256"),
        )
        best = a.first()
        m = re.search(EXPORT_DATE_PATTERN.replace("(?U)", ""), best["download_url"])
        ts = best["fetched_at"].astimezone(dt.timezone.utc).replace(microsecond=0) + dt.timedelta(hours=1)
        run = L.RunInfo(run_id=f"{ts:%Y%m%d_%H%M%S}_{best['sha256'][:6]}", fetch_ts_utc=ts,
                        download_page_url=page_of(pages, best["download_url"]),
                        download_url=best["download_url"], local_filename=best["local_filename"],
                        file_size_bytes=best["size_bytes"], sha256=best["sha256"],
                        export_date=m.group(1) if m else "unknown_date")
    state = RegisterState(spark, fresh_store_root(spark, "run_ledger"), None, runs)
    state.ledger.start(run)
    if error is None:
        state.ledger.succeed(run)
    else:
        state.ledger.fail(run, error)
    return state.ledger.table()
