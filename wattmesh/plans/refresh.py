"""Loading an export: stage, merge into the current tables, rebuild the summary, and
record the run.

An export's rows come from landed records or from an archive (``run_load``); either way they
are parsed and mapped once and written to the run's own stage folder (rows with a key;
skipped rows are counted while writing). Missing tables and columns are added first. The
merge of each dataset reads the stage, keeps the surviving row per key and rewrites the
buckets of the current table that change. Each write cuts the lineage, so a lost executor
costs a re-read of Parquet, never a re-parse of the whole export. The summary and the two
views are rebuilt from the new current tables at the end, unless skipped.
"""

from __future__ import annotations

import datetime as dt
import secrets
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import matching, summary
from ..operators.normalize import mapped_records, unpack
from ..operators.upsert import latest_per_key, merge_counts, upsert, with_spec_columns
from ..session import checkpointed
from ..specs import CONNECTION_POINTS, DATASETS, REFRESH_RESULT_COLUMNS, SOLAR, STORAGE, DatasetSpec
from .buckets import BUCKET_ROWS, BucketedTable
from .catalog import publish_views, register_version
from .ledger import RunInfo, RunLedger
from .schema import REPORT_SCHEMA, column_actions
from .store import TableStore

SUMMARY_TABLE = "mastr_melo_summary"
CUSTOMER_MATCH_VIEW = "vw_customer_mastr_match"
UNMETERED_VIEW = "vw_mastr_sel_without_melo"


def new_run_id(run_time: dt.datetime) -> str:
    """A run id from the run time and a random suffix."""
    return f"{run_time:%Y%m%d_%H%M%S}_{secrets.token_hex(3)}"


def utc_now() -> dt.datetime:
    """The current UTC time, to the second."""
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


@dataclass
class RefreshOptions:
    touch_unchanged: bool = False
    keep_stage: bool = False
    skip_summary: bool = False
    build_views: bool = True
    update_summary: bool = False  # summarise only the meters that the load touches
    max_files_per_dataset: int = 0
    power_scale: int = 0
    count_units_once: bool = False
    # Publish the summary, the live connection points and the views to this catalog
    # database (persistent objects) instead of temporary views; customers then come
    # from ``customer_table``.
    catalog_database: str | None = None
    customer_table: str | None = None


#: What a merge counts: keys staged, and what became of them and of the table's other keys.
MERGE_COUNTS = ("distinct_keys", "inserted", "updated", "unchanged", "untouched")


@dataclass
class DatasetReport:
    dataset: str
    staged_rows: int = 0
    skipped_missing_key: int = 0
    distinct_keys: int = 0
    inserted: int = 0
    updated: int = 0
    unchanged: int = 0
    untouched: int = 0


@dataclass
class RefreshResult:
    run_id: str
    export_date: str
    datasets: list[DatasetReport] = field(default_factory=list)
    stage_path: str | None = None  # where the stage was kept


class RegisterState:
    """The current tables, the summary, the stage and the ledger of one deployment.

    ``initial`` supplies a current table's state until the first write of it here
    (for example the tables of an existing load). ``datasets`` are those that loads take,
    in load order: declare a further one as a ``DatasetSpec`` and name it here."""

    def __init__(self, spark: SparkSession, root: str, initial: dict[str, DataFrame] | None = None,
                 ledger_history: DataFrame | None = None, bucket_rows: int = BUCKET_ROWS,
                 datasets: Sequence[DatasetSpec] = DATASETS):
        self.spark = spark
        self.store = TableStore(spark, root)
        self.initial = dict(initial or {})
        self.ledger = RunLedger(spark, self.store, ledger_history)
        self.datasets = tuple(datasets)
        self.tables = {s.current_table: BucketedTable(self.store, s.current_table, s.key, bucket_rows) for s in self.datasets}

    def table(self, spec: DatasetSpec) -> BucketedTable:
        """Where the dataset's current table is stored."""
        return self.tables[spec.current_table]

    def current(self, spec: DatasetSpec, only: Collection[int] | None = None) -> DataFrame:
        """The dataset's current table with every column of its spec, or some of its buckets."""
        if self.table(spec).exists():
            return with_spec_columns(self.table(spec).read(only), spec)
        if spec.current_table in self.initial:
            return with_spec_columns(self.initial[spec.current_table], spec)
        raise FileNotFoundError(f"current table {spec.current_table} is missing")

    def prepare(self) -> DataFrame:
        """Creates the current tables that are missing, empty, and tells what each table holds,
        lacks and so gains: one row per table and column, ``action`` kept, added or created.
        Names compare without regard to case. Columns that a table lacks are read as NULL from
        now on and stored with the next merge."""
        rows = []
        for spec in self.datasets:
            table, wanted = self.table(spec), spec.current_schema()
            if not table.exists() and spec.current_table not in self.initial:
                table.write(self.spark.createDataFrame([], wanted), 0)
                rows += column_actions(spec.current_table, None, wanted)
            else:
                stored = table.read() if table.exists() else self.initial[spec.current_table]
                rows += column_actions(spec.current_table, stored.schema, wanted)
        return self.spark.createDataFrame(rows, REPORT_SCHEMA)

    def summary(self) -> DataFrame:
        return self.store.read(SUMMARY_TABLE)

    def summary_inputs(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """The connection points, solar and storage units as they are now."""
        return self.current(CONNECTION_POINTS), self.current(SOLAR), self.current(STORAGE)

    def current_rows(self, tables: dict[str, DataFrame] | None = None) -> DataFrame:
        """One row per dataset and key of the current tables, with lineage; ``tables``
        replaces some of them, by dataset."""
        out = None
        for spec in self.datasets:
            part = (tables or {}).get(spec.name, self.current(spec)).select(
                F.lit(spec.name).alias("dataset"), F.col(spec.key).alias("key"), *REFRESH_RESULT_COLUMNS[2:]
            )
            out = part if out is None else out.unionByName(part)
        return out


@dataclass
class Before:
    """The summary's inputs before a load, and the load's run id."""

    tables: tuple[DataFrame, DataFrame, DataFrame]
    run_id: str


def default_export_date(records: DataFrame) -> str:
    """The greatest export date among the records."""
    return records.agg(F.max("export_date")).first()[0]


def first_files(records: DataFrame, n: int, datasets: Sequence[DatasetSpec] = DATASETS) -> DataFrame:
    """Rows of the first ``n`` files per dataset (file names in text order); all rows
    when ``n`` <= 0. Ranks distinct file names only, a small set."""
    if n <= 0:
        return records
    from ..operators.normalize import dataset_of

    files = records.select("source_file").distinct().withColumn("_ds", dataset_of(F.col("source_file"), datasets))
    ranked = files.withColumn("_rank", F.row_number().over(Window.partitionBy("_ds").orderBy("source_file")))
    keep = ranked.filter(F.col("_rank") <= n).select("source_file")
    return records.join(keep, "source_file", "left_semi")


def landed_rows(records: DataFrame, export_date: str, max_files: int = 0, datasets: Sequence[DatasetSpec] = DATASETS) -> DataFrame:
    """The mapped rows of one landed export, or of its first files per dataset."""
    own = records.filter(F.col("export_date") == F.lit(export_date))
    return mapped_records(first_files(own, max_files, datasets), datasets=datasets)


def stage_export(state: RegisterState, rows: DataFrame, export_date: str,
                 run_id: str) -> tuple[str, T.StructType, dict]:
    """Writes an export's keyed rows of all datasets (as ``mapped_records`` gives them)
    to the run's stage folder in one pass, one partition folder per dataset; returns the
    folder, its schema and the loaded and skipped-for-missing-key counts per dataset,
    observed during the write."""
    metrics = []
    for spec in state.datasets:
        mine = F.col("dataset") == F.lit(spec.name)
        metrics += [F.count_if(mine & F.col("key").isNotNull()).alias(f"{spec.name}_loaded"),
                    F.count_if(mine & F.col("key").isNull()).alias(f"{spec.name}_skipped")]
    obs = Observation(f"stage_{run_id}_{secrets.token_hex(4)}")
    rows = rows.observe(obs, *metrics)
    path = state.store.path("stage", f"{run_id}-{secrets.token_hex(4)}")  # each attempt has an empty stage
    staged = rows.filter(F.col("key").isNotNull()).select(
        "record_id", "key", "source_file", F.lit(export_date).alias("export_date"),
        F.lit(run_id).alias("run_id"), "record_hash", "values", "dataset",
    )
    staged.write.mode("errorifexists").partitionBy("dataset").parquet(path)
    m = obs.get
    return path, staged.schema, {s.name: (int(m[f"{s.name}_loaded"]), int(m[f"{s.name}_skipped"])) for s in state.datasets}


def read_stage(state: RegisterState, path: str, schema: T.StructType, spec: DatasetSpec) -> DataFrame:
    """One dataset's staged rows (partition pruned) with its register values as columns.
    The schema is given, so a dataset without rows reads as empty."""
    stage = state.spark.read.schema(schema).parquet(path).filter(F.col("dataset") == F.lit(spec.name))
    return unpack(stage, spec, ["record_id", "key", "source_file", "export_date", "run_id", "record_hash"])


def publish(state: RegisterState, export_date: str | None, built_at: dt.datetime, customers: DataFrame | None,
            *, build_views: bool = True, power_scale: int = 0, count_units_once: bool = False,
            catalog_database: str | None = None, customer_table: str | None = None,
            changed_since: Before | None = None) -> list[tuple[str, str]]:
    """Replaces the summary table as a whole and, unless switched off, the customer
    match and unmetered-points views over the stored summary and the live points. With
    ``changed_since`` only the meters that the load since then touched are summarised anew."""
    tables = points, _, _ = state.summary_inputs()
    how = {"power_scale": power_scale, "count_units_once": count_units_once}
    if changed_since is None:
        s = summary.meter_summary(*tables, export_date, built_at, **how)
    else:
        meters = checkpointed(summary.touched_meters(changed_since.tables, tables, F.col("run_id") == F.lit(changed_since.run_id)))
        s = summary.updated_summary(state.summary(), meters, tables, export_date, built_at, **how)
    summary_path = state.store.write(SUMMARY_TABLE, s)
    published = [("summary", "table")]
    if catalog_database is not None:
        # Persistent objects: the new summary version and the live connection points as
        # external tables, and views over them (over ``customer_table`` for customers).
        summary_table = f"{catalog_database}.{SUMMARY_TABLE}"
        points_table = f"{catalog_database}.{CONNECTION_POINTS.current_table}"
        register_version(state.spark, summary_table, summary_path)
        # One folder for the catalog: the current table's buckets lie in several.
        register_version(state.spark, points_table, state.store.write(f"published_{CONNECTION_POINTS.current_table}", points))
        if build_views:
            publish_views(state.spark, catalog_database, summary_table, points_table, customer_table)
            if customer_table is not None:
                published.append(("customer_match", "catalog view"))
            published.append(("unmetered_points", "catalog view"))
        return published
    if build_views:
        stored = state.summary()
        if customers is not None:
            matching.customer_match(customers, stored, matching.meter_presence(points)) \
                .createOrReplaceTempView(CUSTOMER_MATCH_VIEW)
            published.append(("customer_match", "view"))
        matching.unmetered_points(points).createOrReplaceTempView(UNMETERED_VIEW)
        published.append(("unmetered_points", "view"))
    return published


def refresh(
    state: RegisterState,
    records: DataFrame,
    *,
    export_date: str | None = None,
    run_id: str | None = None,
    run_time: dt.datetime | None = None,
    customers: DataFrame | None = None,
    options: RefreshOptions | None = None,
    provenance: RunInfo | None = None,
) -> RefreshResult:
    """Loads one export into the current tables and records the run.

    The ledger row is written as STARTED before anything is loaded and ends as SUCCESS,
    or FAILED with the error text (capped) before the error is raised again. Datasets
    are merged one by one; a rerun with the same export is idempotent."""
    opts = options or RefreshOptions()
    export_date = export_date or default_export_date(records)
    return run_load(state, lambda: landed_rows(records, export_date, opts.max_files_per_dataset, state.datasets), export_date,
                    run_id=run_id, run_time=run_time, customers=customers, options=opts, provenance=provenance)


def run_load(
    state: RegisterState,
    rows: Callable[[], DataFrame],
    export_date: str,
    *,
    run_id: str | None = None,
    run_time: dt.datetime | None = None,
    customers: DataFrame | None = None,
    options: RefreshOptions | None = None,
    provenance: RunInfo | None = None,
) -> RefreshResult:
    """Loads the rows of one export, wherever they come from. ``rows`` is called after the run
    is recorded as started, so whatever it raises fails the run. See ``refresh``."""
    opts = options or RefreshOptions()
    run_time = run_time or utc_now()
    run_id = run_id or new_run_id(run_time)
    info = provenance or RunInfo(run_id=run_id, fetch_ts_utc=run_time)
    info.run_id, info.export_date = run_id, export_date
    state.ledger.start(info)
    try:
        before = None
        if opts.update_summary and state.store.exists(SUMMARY_TABLE):
            state.prepare()
            before = Before(state.summary_inputs(), run_id)
        result = load_export(state, rows(), export_date, run_id, run_time, opts)
        if not opts.skip_summary:
            publish(state, export_date, run_time, customers, build_views=opts.build_views,
                    power_scale=opts.power_scale, count_units_once=opts.count_units_once,
                    catalog_database=opts.catalog_database, customer_table=opts.customer_table, changed_since=before)
    except Exception as e:
        state.ledger.fail(info, f"{type(e).__name__}: {e}")
        raise
    state.ledger.succeed(info)
    return result


def load_export(state: RegisterState, rows: DataFrame, export_date: str, run_id: str,
                run_time: dt.datetime, opts: RefreshOptions | None = None) -> RefreshResult:
    """Stages the export's mapped rows in one pass and merges them into each current table,
    dataset by dataset in load order. Missing tables are created first."""
    opts = opts or RefreshOptions()
    state.prepare()
    result = RefreshResult(run_id=run_id, export_date=export_date)
    stage_path, stage_schema, counts_by_dataset = stage_export(state, rows, export_date, run_id)
    for spec in state.datasets:
        loaded, skipped = counts_by_dataset[spec.name]
        winners = latest_per_key(read_stage(state, stage_path, stage_schema, spec))
        counts = merge(state, spec, winners, export_date, run_id, run_time, opts.touch_unchanged)
        result.datasets.append(DatasetReport(spec.name, loaded, skipped, **counts))
    if opts.keep_stage:
        result.stage_path = stage_path
    else:
        state.store.remove_own(stage_path)
    return result


def merge(state: RegisterState, spec: DatasetSpec, winners: DataFrame, export_date: str, run_id: str,
          run_time: dt.datetime, touch_unchanged: bool = False) -> dict[str, int]:
    """Merges the surviving staged rows into the dataset's current table and returns the merge
    counts. Of a table in several buckets only those that change are read in full and
    rewritten: keys and fingerprints alone tell which. The first merge into a given table, and
    one into a table that has outgrown its buckets, write it as a whole."""
    table = state.table(spec)
    buckets = table.buckets
    if buckets > 1:
        place = table.bucket_of(F.col("key"), buckets)
        found = merge_counts(state.current(spec).select(F.col(spec.key).alias("key"), "record_hash"), winners, place).collect()
        counts = {name: sum(r[name] for r in found) for name in MERGE_COUNTS}
        changed = [r["bucket"] for r in found if r["inserted"] + r["updated"] + touch_unchanged * r["unchanged"]]
        if counts["distinct_keys"] + counts["untouched"] <= 2 * buckets * table.bucket_rows:
            if changed:
                own = winners.filter(place.isin(changed))
                table.rewrite(upsert(state.current(spec, changed), own, spec, export_date, run_id, run_time,
                                     touch_unchanged=touch_unchanged), changed)
            return counts
    observed = Observation(f"merge_{spec.name}_{run_id}_{secrets.token_hex(4)}")
    current = state.current(spec)
    table.write(upsert(current, winners, spec, export_date, run_id, run_time, touch_unchanged=touch_unchanged,
                       observation=observed), current.count())
    return {name: int(observed.get[name]) for name in MERGE_COUNTS}


def resume_export(ledger: DataFrame) -> str | None:
    """Export of the newest STARTED run that no later SUCCESS of the same export
    replaced; None when every run finished."""
    from .ledger import unfinished_runs

    r = unfinished_runs(ledger).filter(F.col("superseded_by").isNull()).agg(
        F.max(F.struct("fetch_ts_utc", "run_id", "export_date")).alias("_b")
    ).first()["_b"]
    return None if r is None else r["export_date"]
