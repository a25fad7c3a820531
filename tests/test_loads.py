"""Loads and merges equal a row-by-row statement of the upsert rules, and merging is
idempotent."""

import datetime as dt
import time
from collections import Counter

import pandas as pd
import pytest

from wattmesh.jobs import loads

import brute
from rows import diff, plain, spark_rows

T1 = dt.datetime(2030, 1, 1, 12, 0, 0, tzinfo=dt.timezone.utc)
FOLDERS = ("sf0.001", "odd")


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def current(folder):
    out = {}
    for name, table in brute.CURRENT_TABLES.items():
        df = pd.read_parquet(f"{folder}/{table}.parquet")
        key = brute.key_column(name)
        out[name] = {r[key]: {c: (None if pd.isna(v) else v) for c, v in r.items() if c != key}
                     for r in df.to_dict("records")}
    return out


def staged(folder, export_date=None, landed_at=None):
    df = pd.read_parquet(f"{folder}/register_records.parquet")
    if export_date is not None:
        df = df[df.export_date == export_date]
    if landed_at is not None:
        df = df[df.landed_at == landed_at]
    out = {name: [] for name in brute.DATASETS}
    for r in df.itertuples():
        name = brute.dataset(r.source_file)
        if name is None:
            continue
        m = brute.mapped(r.record_xml, name)
        k = m[brute.key_column(name)]
        if k is not None:
            out[name].append({**m, "key": k, "source_file": r.source_file, "export_date": r.export_date})
    return out


def as_rows(state: dict) -> Counter:
    return Counter(
        (name, k, r["record_hash"], r["export_date"], r["source_file"], r["run_id"],
         plain(pd.Timestamp(r["created_at_utc"]).to_pydatetime()), plain(pd.Timestamp(r["updated_at_utc"]).to_pydatetime()))
        for name, rows in state.items() for k, r in rows.items()
    )


def newest(folder):
    return pd.read_parquet(f"{folder}/register_records.parquet", columns=["export_date"]).export_date.max()


@pytest.mark.parametrize("touch", [False, True])
def test_upsert_equals_row_by_row_merge(spark, folder, touch):
    e = newest(folder)
    cur, stg = current(folder), staged(folder, e)
    want = as_rows({n: brute.merge(cur[n], brute.staged_winners(stg[n]), n, e, "R1", T1, touch) for n in cur})
    job = loads.upsert_touch if touch else loads.upsert_changed
    got = spark_rows(job(spark, folder, export_date=e, run_id="R1", run_time=T1))
    assert got == want, diff(got, want)


def test_full_refresh_is_upsert_and_rerun_changes_nothing(spark, folder):
    a = spark_rows(loads.full_refresh(spark, folder, run_id="R1", run_time=T1))
    b = spark_rows(loads.upsert_changed(spark, folder, run_id="R1", run_time=T1))
    assert a == b, diff(a, b)


def test_skip_summary_counts(spark, folder):
    e = newest(folder)
    cur, stg = current(folder), staged(folder, e)
    df = pd.read_parquet(f"{folder}/register_records.parquet")
    df = df[df.export_date == e]
    got = {r.dataset: r for r in loads.refresh_skip_summary(spark, folder, run_id="R1", run_time=T1).collect()}
    assert set(got) == set(brute.DATASETS)
    for n in brute.DATASETS:
        w = brute.staged_winners(stg[n])
        rows_of = sum(brute.dataset(f) == n for f in df.source_file)
        g = got[n]
        assert g.staged_rows == len(stg[n])
        assert g.skipped_missing_key == rows_of - len(stg[n])
        assert g.distinct_keys == len(w)
        assert g.inserted == sum(k not in cur[n] for k in w)
        assert g.updated == sum(k in cur[n] and (cur[n][k]["record_hash"] or "") != w[k]["record_hash"] for k in w)
        assert g.unchanged == sum(k in cur[n] and (cur[n][k]["record_hash"] or "") == w[k]["record_hash"] for k in w)
        assert g.untouched == sum(k not in w for k in cur[n])
        assert g.inserted + g.updated + g.unchanged == g.distinct_keys


def test_change_classification_and_changed_fields(spark, folder):
    e = newest(folder)
    cur, stg = current(folder), staged(folder, e)
    want, fields = Counter(), Counter()
    for n in brute.DATASETS:
        w = brute.staged_winners(stg[n])
        counts = Counter(r["key"] for r in stg[n])
        for k in set(cur[n]) | set(w):
            c, s = cur[n].get(k), w.get(k)
            ch = c["record_hash"] if c else None
            sh = s["record_hash"] if s else None
            status = "NEW" if c is None else "ABSENT" if s is None else (
                "CHANGED" if (ch or "") != (sh or "") else "UNCHANGED")
            want[(n, k, status, ch, sh, counts.get(k, 0))] += 1
            if status == "CHANGED":
                for col, _ in brute.DATASETS[n][1][1:]:
                    if (c[col] or "") != (s[col] or ""):
                        fields[(n, k, col, c[col], s[col])] += 1
    got = spark_rows(loads.change_classification(spark, folder, export_date=e))
    assert got == want, diff(got, want)
    got = spark_rows(loads.changed_fields(spark, folder, export_date=e))
    assert got == fields, diff(got, fields)


def test_replay_applies_exports_oldest_first(spark, folder):
    exports = sorted(pd.read_parquet(f"{folder}/register_records.parquet", columns=["export_date"]).export_date.unique())
    times = [T1 + dt.timedelta(hours=i) for i in range(len(exports))]
    runs = [f"R{i}" for i in range(len(exports))]
    state = current(folder)
    for e, r, t in zip(exports, runs, times):
        stg = staged(folder, e)
        state = {n: brute.merge(state[n], brute.staged_winners(stg[n]), n, e, r, t) for n in state}
    got = spark_rows(loads.replay_exports(spark, folder, run_ids=runs, run_times=times))
    want = as_rows(state)
    assert got == want, diff(got, want)


def test_full_refresh_touch_is_the_touch_merge(spark, folder):
    a = spark_rows(loads.full_refresh_touch(spark, folder, run_id="R1", run_time=T1))
    b = spark_rows(loads.upsert_touch(spark, folder, run_id="R1", run_time=T1))
    assert a == b, diff(a, b)
