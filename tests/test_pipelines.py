"""Refresh pipelines: published objects, ledger outcomes, trial and resumed loads, the
customer match after a load that skipped the summary, and the summary delta."""

import datetime as dt
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from wattmesh.jobs import ledger, loads, matching, register, summary
from wattmesh.jobs.common import export_defaults
from wattmesh.plans.ledger import ERROR_TEXT_LIMIT, RunInfo
from wattmesh.plans.refresh import CUSTOMER_MATCH_VIEW, UNMETERED_VIEW, RefreshOptions, RegisterState, refresh
from wattmesh.operators import summary as S
from wattmesh.operators.matching import with_status
from wattmesh.session import fresh_store_root
from wattmesh.specs import CONNECTION_POINTS, SOLAR, STORAGE

from rows import diff, spark_rows

T1 = dt.datetime(2030, 1, 1, 12, 0, 0, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module", params=("sf0.001", "odd"))
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_rebuild_and_publish_match_the_summary(spark, folder):
    want = spark_rows(summary.meter_summary(spark, folder))
    got = spark_rows(loads.rebuild_summary(spark, folder))
    assert got == want, diff(got, want)
    counts = {r.object: (r.kind, r.row_count) for r in loads.publish_outputs(spark, folder).collect()}
    assert counts == {
        "summary": ("table", sum(want.values())),
        "customer_match": ("view", matching.customer_match(spark, folder).count()),
        "unmetered_points": ("view", matching.unmetered_points(spark, folder).count()),
    }
    only = loads.publish_outputs(spark, folder, build_views=False).collect()
    assert [r.object for r in only] == ["summary"]


def _records(spark, folder):
    return spark.read.parquet(f"{folder}/register_records.parquet")


def _state(spark, folder):
    cur = {t: spark.read.parquet(f"{folder}/{t}.parquet") for t in
           ("cur_netzanschlusspunkte", "cur_lokationen", "cur_einheiten_solar", "cur_einheiten_stromspeicher")}
    return RegisterState(spark, fresh_store_root(spark, "test-pipeline"), cur,
                         spark.read.parquet(f"{folder}/export_runs.parquet"))


def test_ledger_records_success_and_capped_failure(spark, folder):
    state = _state(spark, folder)
    before = state.ledger.table().count()
    refresh(state, _records(spark, folder), run_id="OK1", run_time=T1, options=RefreshOptions(skip_summary=True))
    # A made-up record that is not well-formed XML makes the load fail.
    broken = _records(spark, folder).limit(1).withColumn("record_xml", F.lit("<Point><X>" + "y" * 9000))
    broken = broken.withColumn("source_file", F.lit("Netzanschlusspunkte_1.xml"))
    with pytest.raises(Exception):
        refresh(state, broken, export_date=broken.first().export_date, run_id="BAD1", run_time=T1)
    rows = {r.run_id: r for r in state.ledger.table().collect()}
    assert len(rows) == before + 2
    assert rows["OK1"].status == "SUCCESS" and rows["OK1"].error_message is None
    assert rows["BAD1"].status == "FAILED" and 0 < len(rows["BAD1"].error_message) <= ERROR_TEXT_LIMIT


def test_a_run_has_the_outcome_of_its_last_attempt(spark):
    state = RegisterState(spark, fresh_store_root(spark, "test-attempts"))
    info = RunInfo(run_id="R1", fetch_ts_utc=T1, export_date="20250607")
    seen = []
    for step in (state.ledger.start, state.ledger.succeed, state.ledger.start, lambda i: state.ledger.fail(i, "no"), state.ledger.start):
        step(info)
        seen += [r.status for r in state.ledger.table().collect()]
    assert seen == ["STARTED", "SUCCESS", "STARTED", "FAILED", "STARTED"]


def test_jobs_store_and_publish_what_they_return(spark, folder):
    stage = register.stage_load(spark, folder, run_id="S1")
    summary_rows = summary.meter_summary(spark, folder)
    assert all(df.inputFiles() and "wattmesh" in df.inputFiles()[0] for df in (stage, summary_rows))
    for job, view in ((matching.customer_match, CUSTOMER_MATCH_VIEW), (matching.unmetered_points, UNMETERED_VIEW)):
        spark.catalog.dropTempView(view)
        assert spark_rows(job(spark, folder)) == spark_rows(spark.table(view))


def test_resuming_an_export_without_landed_rows_is_recorded(spark, folder):
    e, run_id, run_time = export_defaults(_records(spark, folder), "20010101", None, None)
    assert e == "20010101" and run_id and run_time.year >= 2025


def test_run_ledger_adds_one_row(spark, folder):
    runs = pd.read_parquet(f"{folder}/export_runs.parquet")
    info = RunInfo(run_id="20300101_120000_abcdef", fetch_ts_utc=T1, download_url="https://x/y.zip",
                   export_date="20300101", file_size_bytes=10, sha256="0" * 64)
    out = {r.run_id: r for r in ledger.run_ledger(spark, folder, run=info, error="e" * 9000).collect()}
    assert set(out) == set(runs.run_id) | {info.run_id}
    assert out[info.run_id].status == "FAILED" and len(out[info.run_id].error_message) == ERROR_TEXT_LIMIT
    for r in runs.itertuples():
        assert out[r.run_id].status == r.status


def test_trial_refresh_loads_only_the_first_files(spark, folder):
    recs = pd.read_parquet(f"{folder}/register_records.parquet", columns=["export_date", "source_file"])
    e = recs.export_date.max()
    files = sorted(set(recs[recs.export_date == e].source_file))
    keep = []
    for prefix in ("Netzanschlusspunkte_", "Lokationen_", "EinheitenSolar_", "EinheitenStromSpeicher_"):
        keep += [f for f in files if f.startswith(prefix) and f.lower().endswith(".xml")][:2]
    trial = spark_rows(loads.trial_refresh(spark, folder, max_files=2, run_id="R1", run_time=T1))
    assert {r[4] for r in trial if r[5] == "R1"} <= set(keep)
    full = spark_rows(loads.trial_refresh(spark, folder, max_files=0, run_id="R1", run_time=T1))
    assert full == spark_rows(loads.full_refresh(spark, folder, run_id="R1", run_time=T1))


def test_resume_loads_the_unfinished_export(spark, folder):
    runs = pd.read_parquet(f"{folder}/export_runs.parquet")
    started = runs[runs.status == "STARTED"]
    ok = runs[runs.status == "SUCCESS"]
    open_runs = [r for r in started.itertuples()
                 if not ((ok.export_date == r.export_date) & (ok.fetch_ts_utc > r.fetch_ts_utc)).any()]
    got = spark_rows(loads.refresh_resume(spark, folder, run_id="R1", run_time=T1))
    if not open_runs:
        assert got == spark_rows(_state(spark, folder).current_rows())
    else:
        e = max(open_runs, key=lambda r: r.fetch_ts_utc).export_date
        want = spark_rows(loads.full_refresh(spark, folder, export_date=e, run_id="R1", run_time=T1))
        assert got == want, diff(got, want)


def test_match_after_skipped_summary_reads_stale_summary(spark, folder):
    rows = loads.customer_match_after_skip_summary(spark, folder, run_id="R1", run_time=T1).collect()
    assert len(rows) == pd.read_parquet(f"{folder}/customer_register.parquet").shape[0]
    stale = {r.melo for r in summary.meter_summary(spark, folder).select("melo").collect()}
    for r in rows:
        if r.melo is not None:
            assert r.melo in stale
        if r.meteringcode is not None and r.melo is None and r.melo_present_in_mastr == 1 and r.has_sel_in_mastr == 1:
            assert r.match_status == "MISSING_UNITS"


def test_summary_delta_and_status_changes(spark, folder):
    before = {r.melo: r for r in summary.meter_summary(spark, folder).collect()}
    st = _state(spark, folder)
    e = _records(spark, folder).agg(F.max("export_date")).first()[0]
    refresh(st, _records(spark, folder), export_date=e, run_id="R1", run_time=T1)
    after = {r.melo: r for r in st.summary().collect()}
    cols = ("sel_list", "san_list", "solar_units", "total_solar_kwp", "storage_units", "total_storage_kw",
            "raw_solar_list", "raw_storage_list")
    want = {}
    for m in set(before) | set(after):
        if m not in before:
            want[m] = "ADDED"
        elif m not in after:
            want[m] = "REMOVED"
        elif any(before[m][c] != after[m][c] for c in cols):
            want[m] = "CHANGED"
    delta = {r.melo: r for r in loads.summary_delta(spark, folder, export_date=e, run_id="R1", run_time=T1).collect()}
    assert {m: r.change for m, r in delta.items()} == want
    for m, r in delta.items():
        for c in ("solar_units", "total_solar_kwp", "storage_units", "total_storage_kw"):
            assert r[f"{c}_before"] == (before[m][c] if m in before else None)
            assert r[f"{c}_after"] == (after[m][c] if m in after else None)
    customers = spark.read.parquet(f"{folder}/customer_register.parquet")
    old = {(r.crm_customer_id, r.meteringcode): r.match_status for r in matching.match_status(spark, folder).collect()}
    new = {(r.crm_customer_id, r.meteringcode): r.match_status for r in with_status(customers, *[
        st.current(s) for s in (CONNECTION_POINTS, SOLAR, STORAGE)]).collect()}
    changes = loads.customer_status_changes(spark, folder, export_date=e, run_id="R1", run_time=T1).collect()
    want = {(*k, old[k], new[k]) for k in old if k[1] is not None and old[k] != new[k]}
    assert want and {tuple(r) for r in changes} == want


def test_power_quantiles_within_one_percent_of_rank(spark, folder):
    got = {r.dataset: r for r in summary.power_quantiles(spark, folder).collect()}
    for name, table in (("einheiten_solar", "cur_einheiten_solar"), ("einheiten_stromspeicher", "cur_einheiten_stromspeicher")):
        raw = pd.read_parquet(f"{folder}/{table}.parquet").bruttoleistung_raw.dropna()
        vals = sorted(float(v) for v in raw[raw.str.fullmatch(r"[0-9]+(\.[0-9]+)?")])
        n = len(vals)
        assert got[name].n == n
        for q, v in ((0.5, got[name].p50), (0.9, got[name].p90), (0.99, got[name].p99)):
            lo = vals[min(max(math.ceil((q - 0.01) * n), 1), n) - 1]
            hi = vals[min(max(math.ceil((q + 0.01) * n), 1), n) - 1]
            assert lo <= v <= hi


def test_unit_location_moves(spark, folder):
    fields = loads.changed_fields(spark, folder).collect()
    pts = pd.read_parquet(f"{folder}/cur_netzanschlusspunkte.parquet")
    pts = pts[pts.melo.notna() & (pts.melo.str.strip(" ") != "") & pts.lokation_mastr_nummer.notna()]
    meters = pts.groupby("lokation_mastr_nummer").melo.nunique().to_dict()
    want = {(f.dataset, f.key, f.old_value, f.new_value, meters.get(f.old_value, 0), meters.get(f.new_value, 0))
            for f in fields if f.column_name == "lokation_mastr_nummer" and f.dataset.startswith("einheiten")}
    got = {tuple(r) for r in loads.unit_location_moves(spark, folder).collect()}
    assert got == want


def test_updating_the_summary_restamps_changed_meters_only(spark, folder):
    shown = [c for c in S.SUMMARY_COLUMNS if c not in ("export_date", "built_at_utc")]
    before = {r.melo: r for r in summary.meter_summary(spark, folder).collect()}
    got = {r.melo: r for r in loads.incremental_summary(spark, folder, run_id="R1", run_time=T1).collect()}
    st = _state(spark, folder)
    e = _records(spark, folder).agg(F.max("export_date")).first()[0]
    refresh(st, _records(spark, folder), export_date=e, run_id="R1", run_time=T1)
    want = {r.melo: r for r in st.summary().collect()}
    assert got.keys() == want.keys()
    for m, r in got.items():
        old = before.get(m)
        changed = old is None or any(want[m][c] != old[c] for c in shown)
        assert all(r[c] == want[m][c] for c in shown)
        assert (r.export_date, r.built_at_utc) == ((e, want[m].built_at_utc) if changed else (old.export_date, old.built_at_utc))
    stamps = {r.export_date for r in got.values()}
    assert len(stamps) == 2
    # Loading the same export again later changes no row.
    stored = spark_rows(st.summary())
    refresh(st, _records(spark, folder), export_date=e, run_id="R2", run_time=T1 + dt.timedelta(days=1), options=RefreshOptions(update_summary=True))
    assert spark_rows(st.summary()) == stored
