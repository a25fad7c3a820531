"""The run ledger: one row per load, with the archive's provenance and its outcome.

Events are appended (a STARTED row before loading, a SUCCESS or FAILED row at the end) and
numbered for each run id, so a run that is tried again has the outcome of its last attempt.
The ledger is the given history plus, per run id, its latest event. Appends never rewrite
earlier files, so a run that stops leaves its STARTED row.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..specs import RUN_LEDGER_SCHEMA
from .store import TableStore

ERROR_TEXT_LIMIT = 8000
EVENT_SCHEMA = T.StructType([*RUN_LEDGER_SCHEMA.fields, T.StructField("event_seq", T.IntegerType())])


@dataclass
class RunInfo:
    run_id: str
    fetch_ts_utc: dt.datetime
    download_page_url: str | None = None
    download_url: str | None = None
    local_filename: str | None = None
    file_size_bytes: int | None = None
    sha256: str | None = None
    export_date: str | None = None


class RunLedger:
    def __init__(self, spark: SparkSession, store: TableStore, history: DataFrame | None = None):
        self.spark = spark
        self.store = store
        self.events_dir = store.path("ledger_events")
        self.history = history

    def _next_event(self, run_id: str) -> int:
        if not self.store.path_exists(self.events_dir):
            return 0
        events = self.spark.read.schema(EVENT_SCHEMA).parquet(self.events_dir).filter(F.col("run_id") == F.lit(run_id))
        last = events.agg(F.max("event_seq")).first()[0]
        return 0 if last is None else last + 1

    def _append(self, info: RunInfo, status: str, error: str | None = None) -> None:
        row = (
            info.run_id, info.fetch_ts_utc, info.download_page_url, info.download_url,
            info.local_filename, info.file_size_bytes, info.sha256, info.export_date,
            status, None if error is None else error[:ERROR_TEXT_LIMIT], self._next_event(info.run_id),
        )
        self.spark.createDataFrame([row], EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(self.events_dir)

    def start(self, info: RunInfo) -> None:
        self._append(info, "STARTED")

    def succeed(self, info: RunInfo) -> None:
        self._append(info, "SUCCESS")

    def fail(self, info: RunInfo, error: str) -> None:
        self._append(info, "FAILED", error)

    def table(self) -> DataFrame:
        cols = [f.name for f in RUN_LEDGER_SCHEMA.fields]
        parts = []
        if self.history is not None:
            parts.append(self.history.select(*cols).withColumn("event_seq", F.lit(-1)))
        if self.store.path_exists(self.events_dir):
            parts.append(self.spark.read.schema(EVENT_SCHEMA).parquet(self.events_dir))
        if not parts:
            return self.spark.createDataFrame([], RUN_LEDGER_SCHEMA)
        allev = parts[0]
        for p in parts[1:]:
            allev = allev.unionByName(p)
        w = Window.partitionBy("run_id").orderBy(F.col("event_seq").desc())
        return allev.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").select(*cols)


def last_successful_run(ledger: DataFrame) -> DataFrame:
    """The SUCCESS row with the greatest fetch time (ties: greatest run id); no row when
    there is none. A global max of a struct, aggregated partially on every task."""
    best = F.max(F.struct(F.col("fetch_ts_utc"), F.col("run_id"), F.col("export_date")))
    return (
        ledger.filter(F.col("status") == "SUCCESS")
        .agg(best.alias("_b"))
        .filter(F.col("_b").isNotNull())
        .select(F.col("_b.run_id").alias("run_id"), F.col("_b.export_date").alias("export_date"),
                F.col("_b.fetch_ts_utc").alias("fetch_ts_utc"))
    )


def unfinished_runs(ledger: DataFrame) -> DataFrame:
    """STARTED rows, each with the earliest later SUCCESS run of the same export."""
    started = ledger.filter(F.col("status") == "STARTED").select("run_id", "export_date", "fetch_ts_utc")
    ok = ledger.filter(F.col("status") == "SUCCESS").select(
        F.col("run_id").alias("_ok_run"), F.col("export_date").alias("_ok_date"), F.col("fetch_ts_utc").alias("_ok_ts")
    )
    j = started.join(ok, (F.col("export_date") == F.col("_ok_date")) & (F.col("_ok_ts") > F.col("fetch_ts_utc")), "left")
    first = F.min(F.struct(F.col("_ok_ts"), F.col("_ok_run")))
    return j.groupBy("run_id", "export_date", "fetch_ts_utc").agg(first.alias("_f")).select(
        "run_id", "export_date", "fetch_ts_utc", F.col("_f._ok_run").alias("superseded_by")
    )


def run_history(ledger: DataFrame) -> DataFrame:
    """Per export date: attempts, outcomes, first and last fetch, latest status."""
    last = F.max(F.struct(F.col("fetch_ts_utc"), F.col("run_id"), F.col("status")))
    return ledger.groupBy("export_date").agg(
        F.count("*").alias("attempts"),
        F.count_if(F.col("status") == "SUCCESS").alias("successes"),
        F.count_if(F.col("status") == "FAILED").alias("failures"),
        F.count_if(F.col("status") == "STARTED").alias("unfinished"),
        F.min("fetch_ts_utc").alias("first_fetch"),
        F.max("fetch_ts_utc").alias("last_fetch"),
        last.alias("_l"),
    ).select(
        "export_date", "attempts", "successes", "failures", "unfinished", "first_fetch", "last_fetch",
        F.col("_l.status").alias("last_status"),
    )
