"""Jobs that load exports into the current tables, and what a load would change.

Jobs that write keep their state under a fresh folder of the shared checkpoint folder;
the given current tables and ledger are the starting state and are never modified."""

from __future__ import annotations

import datetime as dt
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import compact_date
from ..operators import history as H
from ..operators import links as L
from ..operators import matching as M
from ..operators import summary as S
from ..operators.normalize import keyed_records, mapped_records
from ..operators.upsert import change_classification as _classify
from ..operators.upsert import changed_fields as _changed_fields
from ..operators.upsert import current_keys
from ..plans import schema as SC
from ..plans.refresh import (CUSTOMER_MATCH_VIEW, UNMETERED_VIEW, RefreshOptions, RegisterState, landed_rows, load_export,
                             publish, refresh, resume_export)
from ..session import checkpointed, fresh_store_root
from ..specs import CONNECTION_POINTS, DATASETS, LOCATIONS, SOLAR, STORAGE, WIND
from .common import current_tables, export_defaults, summary_stamp, tables


def _state(spark: SparkSession, tables_dir: str, label: str) -> RegisterState:
    (runs,) = tables(spark, tables_dir, "export_runs")
    return RegisterState(spark, fresh_store_root(spark, label), current_tables(spark, tables_dir), runs)


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables(spark, tables_dir, "register_records")[0]


def _customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables(spark, tables_dir, "customer_register")[0]


def _run(spark, tables_dir, label, export_date, run_id, run_time, **opts) -> RegisterState:
    records = _records(spark, tables_dir)
    e, r, t = export_defaults(records, export_date, run_id, run_time)
    state = _state(spark, tables_dir, label)
    refresh(state, records, export_date=e, run_id=r, run_time=t, customers=_customers(spark, tables_dir),
            options=RefreshOptions(**opts))
    return state


def full_refresh(spark: SparkSession, tables_dir: str, *, export_date: str | None = None,
                 run_id: str | None = None, run_time: dt.datetime | None = None) -> DataFrame:
    """Loads the newest export, rebuilds summary and views, records the run; returns
    the merged current tables' keys and lineage."""
    return _run(spark, tables_dir, "full_refresh", export_date, run_id, run_time).current_rows()


def full_refresh_touch(spark: SparkSession, tables_dir: str, *, export_date: str | None = None,
                       run_id: str | None = None, run_time: dt.datetime | None = None) -> DataFrame:
    """A full refresh in which every staged key takes the new lineage, changed or not."""
    return _run(spark, tables_dir, "full_refresh_touch", export_date, run_id, run_time,
                touch_unchanged=True).current_rows()


def trial_refresh(spark: SparkSession, tables_dir: str, *, max_files: int = 2, export_date: str | None = None,
                  run_id: str | None = None, run_time: dt.datetime | None = None) -> DataFrame:
    """A refresh from only the first ``max_files`` files of each dataset."""
    return _run(spark, tables_dir, "trial_refresh", export_date, run_id, run_time,
                max_files_per_dataset=max_files).current_rows()


def refresh_skip_summary(spark: SparkSession, tables_dir: str, *, export_date: str | None = None,
                         run_id: str | None = None, run_time: dt.datetime | None = None) -> DataFrame:
    """Loads and merges without rebuilding the summary; per-dataset load counts."""
    records = _records(spark, tables_dir)
    e, r, t = export_defaults(records, export_date, run_id, run_time)
    state = _state(spark, tables_dir, "refresh_skip_summary")
    result = refresh(state, records, export_date=e, run_id=r, run_time=t,
                     options=RefreshOptions(skip_summary=True))
    rows = [asdict(d) for d in result.datasets]
    schema = T.StructType([T.StructField("dataset", T.StringType())] + [
        T.StructField(c, T.LongType()) for c in
        ("staged_rows", "skipped_missing_key", "distinct_keys", "inserted", "updated", "unchanged", "untouched")
    ])
    return spark.createDataFrame([tuple(r_[f.name] for f in schema.fields) for r_ in rows], schema)


def upsert_changed(spark: SparkSession, tables_dir: str, *, export_date: str | None = None,
                   run_id: str | None = None, run_time: dt.datetime | None = None,
                   touch_unchanged: bool = False) -> DataFrame:
    """Stages one export and merges it into each current table (no ledger, no summary)."""
    records = _records(spark, tables_dir)
    e, r, t = export_defaults(records, export_date, run_id, run_time)
    state = _state(spark, tables_dir, "upsert")
    load_export(state, landed_rows(records, e), e, r, t, RefreshOptions(touch_unchanged=touch_unchanged))
    return state.current_rows()


def upsert_touch(spark: SparkSession, tables_dir: str, *, export_date: str | None = None,
                 run_id: str | None = None, run_time: dt.datetime | None = None) -> DataFrame:
    """Merges one export into each current table, rewriting every matched key with the new lineage."""
    return upsert_changed(spark, tables_dir, export_date=export_date, run_id=run_id, run_time=run_time,
                          touch_unchanged=True)


def _staged_all(records: DataFrame, export_date: str) -> DataFrame:
    """The export's keyed rows of all four datasets, from one pass over its records."""
    return mapped_records(records.filter(F.col("export_date") == F.lit(export_date))).filter(F.col("key").isNotNull())


def _current_by_dataset(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    cur = current_tables(spark, tables_dir)
    return {spec.name: cur[spec.current_table] for spec in DATASETS}


def change_classification(spark: SparkSession, tables_dir: str, *, export_date: str | None = None) -> DataFrame:
    """Every key of the current tables and of the export: NEW, ABSENT, CHANGED or
    UNCHANGED, before merging."""
    records = _records(spark, tables_dir)
    e, _, _ = export_defaults(records, export_date, "-", dt.datetime(1970, 1, 1))
    return _classify(current_keys(_current_by_dataset(spark, tables_dir)), _staged_all(records, e))


def changed_fields(spark: SparkSession, tables_dir: str, *, export_date: str | None = None) -> DataFrame:
    """The register columns that change for every key whose fingerprint changes."""
    records = _records(spark, tables_dir)
    e, _, _ = export_defaults(records, export_date, "-", dt.datetime(1970, 1, 1))
    return _changed_fields(current_keys(_current_by_dataset(spark, tables_dir), with_values=True),
                           _staged_all(records, e))


def rebuild_summary(spark: SparkSession, tables_dir: str, *, export_date: str | None = None,
                    built_at: dt.datetime | None = None, build_views: bool = True,
                    catalog_database: str | None = None, customer_table: str | None = None) -> DataFrame:
    """Rebuilds the summary table and views from the current tables; loads nothing.
    With ``catalog_database`` the summary, the connection points and the views are
    published there as persistent objects."""
    e, t = summary_stamp(spark, tables_dir, export_date, built_at)
    state = _state(spark, tables_dir, "rebuild_summary")
    for spec in DATASETS:
        state.current(spec)  # fails when a current table is missing
    publish(state, e, t, _customers(spark, tables_dir), build_views=build_views,
            catalog_database=catalog_database, customer_table=customer_table)
    return state.summary()


def publish_outputs(spark: SparkSession, tables_dir: str, *, export_date: str | None = None,
                    built_at: dt.datetime | None = None, build_views: bool = True,
                    catalog_database: str | None = None, customer_table: str | None = None) -> DataFrame:
    """Publishes summary and views; one row per published object with its row count.
    With ``catalog_database`` they are persistent catalog objects, else temporary views."""
    e, t = summary_stamp(spark, tables_dir, export_date, built_at)
    state = _state(spark, tables_dir, "publish")
    published = publish(state, e, t, _customers(spark, tables_dir), build_views=build_views,
                        catalog_database=catalog_database, customer_table=customer_table)
    if catalog_database is None:
        names = {"summary": None, "customer_match": CUSTOMER_MATCH_VIEW, "unmetered_points": UNMETERED_VIEW}
    else:
        names = {"summary": None, "customer_match": f"{catalog_database}.vw_customer_mastr_match",
                 "unmetered_points": f"{catalog_database}.vw_mastr_sel_without_melo"}
    rows = []
    for obj, kind in published:
        df = state.summary() if names[obj] is None else spark.table(names[obj])
        rows.append((obj, kind, df.count()))
    return spark.createDataFrame(rows, "object string, kind string, row_count bigint")


def _summary_of(state: RegisterState, e, t) -> DataFrame:
    return S.meter_summary(state.current(CONNECTION_POINTS), state.current(SOLAR), state.current(STORAGE), e, t)


def customer_match_after_skip_summary(spark: SparkSession, tables_dir: str, *, export_date: str | None = None,
                                      run_id: str | None = None, run_time: dt.datetime | None = None) -> DataFrame:
    """The customer match as read after a refresh that skipped the summary: the summary
    stored before the load, presence flags of the loaded connection points."""
    records = _records(spark, tables_dir)
    e, r, t = export_defaults(records, export_date, run_id, run_time)
    se, st = summary_stamp(spark, tables_dir, None, None)
    state = _state(spark, tables_dir, "skip_summary_match")
    publish(state, se, st, None, build_views=False)
    refresh(state, records, export_date=e, run_id=r, run_time=t, options=RefreshOptions(skip_summary=True))
    return M.customer_match(_customers(spark, tables_dir), state.summary(),
                            M.meter_presence(state.current(CONNECTION_POINTS)))


def _before_after(spark: SparkSession, tables_dir: str, label: str, export_date, run_id, run_time):
    records = _records(spark, tables_dir)
    e, r, t = export_defaults(records, export_date, run_id, run_time)
    se, st = summary_stamp(spark, tables_dir, None, None)
    state = _state(spark, tables_dir, label)
    before = checkpointed(_summary_of(state, se, st))
    refresh(state, records, export_date=e, run_id=r, run_time=t, customers=_customers(spark, tables_dir))
    return state, before, state.summary()


def customer_status_changes(spark: SparkSession, tables_dir: str, *, export_date: str | None = None,
                            run_id: str | None = None, run_time: dt.datetime | None = None) -> DataFrame:
    """Customers whose match status the refresh changes, told from the current tables before
    and after it; no summary is built for either."""
    records = _records(spark, tables_dir)
    e, r, t = export_defaults(records, export_date, run_id, run_time)
    state = _state(spark, tables_dir, "status_changes")
    before = [state.current(s) for s in (CONNECTION_POINTS, SOLAR, STORAGE)]
    refresh(state, records, export_date=e, run_id=r, run_time=t, options=RefreshOptions(skip_summary=True))
    after = [state.current(s) for s in (CONNECTION_POINTS, SOLAR, STORAGE)]
    customers = _customers(spark, tables_dir).filter(F.col("meteringcode").isNotNull())
    both = M.with_status(M.with_status(customers, *before, "status_before"), *after, "status_after")
    return both.filter(F.col("status_before") != F.col("status_after")).select(
        "crm_customer_id", "meteringcode", "status_before", "status_after"
    )


def summary_delta(spark: SparkSession, tables_dir: str, *, export_date: str | None = None,
                  run_id: str | None = None, run_time: dt.datetime | None = None) -> DataFrame:
    """Meters the refresh adds, removes, or changes in lists, counts or totals."""
    _, before, after = _before_after(spark, tables_dir, "summary_delta", export_date, run_id, run_time)
    cmp_cols = ("sel_list", "san_list", "solar_units", "total_solar_kwp", "storage_units", "total_storage_kw",
                "raw_solar_list", "raw_storage_list")
    b = before.select("melo", *[F.col(c).alias(f"b_{c}") for c in cmp_cols], F.lit(True).alias("_b"))
    a = after.select("melo", *[F.col(c).alias(f"a_{c}") for c in cmp_cols], F.lit(True).alias("_a"))
    j = b.join(a, "melo", "full_outer")
    differs = None
    for c in cmp_cols:
        d = ~F.col(f"b_{c}").eqNullSafe(F.col(f"a_{c}"))
        differs = d if differs is None else differs | d
    change = (F.when(F.col("_b").isNull(), "ADDED").when(F.col("_a").isNull(), "REMOVED")
              .when(differs, "CHANGED"))
    return j.select("melo", change.alias("change"), *[
        F.col(f"{side}_{c}").alias(f"{c}_{'before' if side == 'b' else 'after'}")
        for c in ("solar_units", "total_solar_kwp", "storage_units", "total_storage_kw") for side in ("b", "a")
    ]).filter(F.col("change").isNotNull())


def replay_exports(spark: SparkSession, tables_dir: str, *, run_ids: list[str] | None = None,
                   run_times: list[dt.datetime] | None = None) -> DataFrame:
    """Applies every export oldest first, one recorded run each; the final state."""
    state = _state(spark, tables_dir, "replay")
    _replay(state, _records(spark, tables_dir), run_ids, run_times)
    return state.current_rows()


def added_dataset_refresh(spark: SparkSession, tables_dir: str, *, run_ids: list[str] | None = None,
                          run_times: list[dt.datetime] | None = None) -> DataFrame:
    """Applies every export oldest first to a state that loads wind units as well, beside the
    four datasets; the wind units' current table, which the first run creates."""
    current, (runs,) = current_tables(spark, tables_dir), tables(spark, tables_dir, "export_runs")
    state = RegisterState(spark, fresh_store_root(spark, "added_dataset"), current, runs, datasets=(*DATASETS, WIND))
    _replay(state, _records(spark, tables_dir), run_ids, run_times)
    return state.current(WIND).select(*WIND.columns, "record_hash", "export_date", "source_file")


def _replay(state: RegisterState, records: DataFrame, run_ids: list[str] | None, run_times: list[dt.datetime] | None) -> None:
    """Loads every export among the records, oldest first, with run times that increase."""
    exports = [r[0] for r in records.select("export_date").distinct().orderBy("export_date").collect()]
    previous = None
    for i, e in enumerate(exports):
        t = run_times[i] if run_times else None
        if t is None:
            # The export's last landing, moved past the previous run so times increase.
            _, _, t = export_defaults(records, e, "-", None)
            if previous is not None and t <= previous:
                t = previous + dt.timedelta(seconds=1)
        _, r, t = export_defaults(records, e, run_ids[i] if run_ids else None, t)
        previous = t
        refresh(state, records, export_date=e, run_id=r, run_time=t, options=RefreshOptions(skip_summary=True))


def refresh_resume(spark: SparkSession, tables_dir: str, *, run_id: str | None = None,
                   run_time: dt.datetime | None = None) -> DataFrame:
    """Loads again the export whose last run never finished; nothing when none."""
    (runs,) = tables(spark, tables_dir, "export_runs")
    e = resume_export(runs)
    if e is None:
        return _state(spark, tables_dir, "resume").current_rows()
    return _run(spark, tables_dir, "resume", e, run_id, run_time).current_rows()


def evolve_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brings the stage and current tables to their spec's columns: creates missing
    tables, adds missing columns (names compared case-insensitively), never drops or
    retypes; one row per table and column with the action taken."""
    state = _state(spark, tables_dir, "evolve_schema")
    out = state.prepare()
    for spec in DATASETS:
        out = out.unionByName(SC.evolve(state.store, f"stg_{spec.name}", SC.stage_schema(spec)))
    return out


def unit_location_moves(spark: SparkSession, tables_dir: str, *, export_date: str | None = None) -> DataFrame:
    """Solar and storage units whose location changes in an export (before merging),
    with the number of meters at the old and the new location: units that move between
    meters, and so possibly between customers. Meter counts come from one aggregation
    per location of the bridge, so a location shared by many meters stays one row."""
    fields = changed_fields(spark, tables_dir, export_date=export_date)
    moves = fields.filter(
        (F.col("column_name") == "lokation_mastr_nummer") & F.col("dataset").isin(SOLAR.name, STORAGE.name)
    )
    (points,) = tables(spark, tables_dir, CONNECTION_POINTS.current_table)
    meters = S.meter_bridge(points).filter(F.col("sel") != "").groupBy("sel").agg(
        F.count_distinct("melo").alias("meters")
    )
    old = meters.select(F.col("sel").alias("_old"), F.col("meters").alias("old_meters"))
    new = meters.select(F.col("sel").alias("_new"), F.col("meters").alias("new_meters"))
    j = moves.join(old, F.col("old_value") == F.col("_old"), "left").join(new, F.col("new_value") == F.col("_new"), "left")
    return j.select(
        "dataset", F.col("key").alias("einheit_mastr_nummer"),
        F.col("old_value").alias("old_location"), F.col("new_value").alias("new_location"),
        F.coalesce("old_meters", F.lit(0)).cast("long").alias("old_meters"),
        F.coalesce("new_meters", F.lit(0)).cast("long").alias("new_meters"),
    )


REGISTER_HISTORY = "register_history"


def register_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each register entry and the exports between which it held. The history
    table is stored with each version's register values."""
    state = _state(spark, tables_dir, REGISTER_HISTORY)
    current = current_keys(_current_by_dataset(spark, tables_dir), with_values=True)
    state.store.write(REGISTER_HISTORY, H.register_versions(current, mapped_records(_records(spark, tables_dir))))
    return state.store.read(REGISTER_HISTORY).drop("values")


def stale_current_rows(spark: SparkSession, tables_dir: str, *, months: int = 2) -> DataFrame:
    """Current rows whose key no export of the last ``months`` months delivered: entries that
    the register may have dropped, which merges never delete."""
    records = _records(spark, tables_dir)
    dates = records.select("export_date").distinct().filter(compact_date(F.col("export_date")).isNotNull())
    latest = dates.agg(F.max("export_date")).first()[0]
    return H.stale_rows(current_keys(_current_by_dataset(spark, tables_dir)), keyed_records(records).filter(F.col("key").isNotNull()),
                        F.lit(latest).cast("string"), months)


def location_link_audit(spark: SparkSession, tables_dir: str, *, export_date: str | None = None,
                        run_id: str | None = None, run_time: dt.datetime | None = None) -> DataFrame:
    """After a refresh, links between locations and their units and connection points that only
    one side states, with the reason."""
    state = _run(spark, tables_dir, "location_link_audit", export_date, run_id, run_time)
    return L.location_link_audit(*[state.current(s) for s in (LOCATIONS, CONNECTION_POINTS, SOLAR, STORAGE)])


def customer_unit_changes(spark: SparkSession, tables_dir: str, *, export_date: str | None = None,
                          run_id: str | None = None, run_time: dt.datetime | None = None) -> DataFrame:
    """Units that a refresh adds to, removes from or changes in power for each customer."""
    specs = (CONNECTION_POINTS, SOLAR, STORAGE)
    given = current_tables(spark, tables_dir)
    state = _run(spark, tables_dir, "customer_unit_changes", export_date, run_id, run_time)
    return L.customer_unit_changes(_customers(spark, tables_dir), tuple(given[s.current_table] for s in specs),
                                   tuple(state.current(s) for s in specs))


def incremental_summary(spark: SparkSession, tables_dir: str, *, export_date: str | None = None,
                        run_id: str | None = None, run_time: dt.datetime | None = None) -> DataFrame:
    """The stored summary after a refresh that summarises only the meters it touches. Rows that
    did not change keep their export date and build time, so readers can fetch what is new."""
    records = _records(spark, tables_dir)
    e, r, t = export_defaults(records, export_date, run_id, run_time)
    state = _state(spark, tables_dir, "incremental_summary")
    publish(state, *summary_stamp(spark, tables_dir, None, None), None, build_views=False)
    refresh(state, records, export_date=e, run_id=r, run_time=t, customers=_customers(spark, tables_dir),
            options=RefreshOptions(update_summary=True))
    return state.summary()
