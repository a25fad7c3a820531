"""Quarantined loads and restored rows against plain Python statements over the same tables."""

import datetime as dt
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from wattmesh.jobs import loads
from wattmesh.jobs.common import current_tables, tables
from wattmesh.plans.refresh import RefreshOptions, RegisterState
from wattmesh.plans.repairs import QUARANTINE_TABLE, load_with_quarantine, restore_newest
from wattmesh.session import fresh_store_root
from wattmesh.specs import SOLAR

import brute
from rows import diff, spark_rows
from test_loads import current, newest

T1 = dt.datetime(2030, 1, 1, 12, 0, 0, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module", params=("sf0.001", "odd"))
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_every_record_of_a_damaged_export_has_its_outcome(spark, folder):
    e = newest(folder)
    (records,) = tables(spark, folder, "register_records")
    # Some records are cut short for the test.
    damaged = records.withColumn("record_xml", F.when(F.col("record_id") % 7 == 0, F.expr("left(record_xml, length(record_xml) - 3)"))
                                 .otherwise(F.col("record_xml")))
    state = RegisterState(spark, fresh_store_root(spark, "test-quarantine"), current_tables(spark, folder))
    got = spark_rows(load_with_quarantine(state, damaged, export_date=e, run_id="R1", run_time=T1))

    df = pd.read_parquet(f"{folder}/register_records.parquet")
    before, want, keyed = current(folder), Counter(), defaultdict(list)
    aside = Counter()
    for r in df[df.export_date == e].itertuples():
        name = brute.dataset(r.source_file)
        if name is None:
            continue
        row = None if r.record_id % 7 == 0 else brute.mapped(r.record_xml, name)
        key = row and row[brute.key_column(name)]
        if key is None:
            reason = "DAMAGED" if row is None else "MISSING_KEY"
            want[r.record_id, name, None, reason] += 1
            aside[r.record_id, reason, r.record_xml[:-3] if row is None else r.record_xml] += 1
        else:
            keyed[name, key].append((r.source_file, row["record_hash"], -r.record_id))
    kept = {}
    for (name, key), own in keyed.items():
        for found in own:
            old = before[name].get(key)
            outcome = ("SUPERSEDED" if found != max(own) else "INSERTED" if old is None
                       else "UNCHANGED" if (old["record_hash"] or "") == found[1] else "UPDATED")
            want[-found[2], name, key, outcome] += 1
        kept[name, key] = max(own)[1]
    assert got == want, diff(got, want)
    assert {o for _, _, _, o in got} >= {"DAMAGED", "UPDATED", "UNCHANGED"}
    assert spark_rows(state.store.read(QUARANTINE_TABLE).select("record_id", "reason", "record_xml")) == aside
    after = {(r.dataset, r.key): r.record_hash for r in state.current_rows().collect()}
    assert after == {(n, k): r["record_hash"] for n, rows in before.items() for k, r in rows.items()} | kept
    assert [r.status for r in state.ledger.table().filter("run_id = 'R1'").collect()] == ["SUCCESS"]
    assert state.summary().count() > 0


def test_without_damage_a_quarantined_load_is_a_plain_refresh(spark, folder):
    (records,) = tables(spark, folder, "register_records")
    state = RegisterState(spark, fresh_store_root(spark, "test-quarantine"), current_tables(spark, folder))
    load_with_quarantine(state, records, export_date=newest(folder), run_id="R1", run_time=T1, options=RefreshOptions(skip_summary=True))
    assert spark_rows(state.current_rows()) == spark_rows(loads.upsert_changed(spark, folder, run_id="R1", run_time=T1))


@pytest.mark.parametrize("bucket_rows", [1, 1000])
def test_a_repair_changes_damaged_rows_alone_and_only_once(spark, bucket_rows):
    # Units made up for the test: U1 and U2 hold an older export's values, U2's newest equals them.
    def xml(unit, town):
        return f"<EinheitSolar><EinheitMastrNummer>{unit}</EinheitMastrNummer><Ort>{town}</Ort></EinheitSolar>"

    rows = [(1, "20250101", "EinheitenSolar_1.xml", xml("U1", "old")), (2, "20250201", "EinheitenSolar_1.xml", xml("U1", "new")),
            (3, "20250101", "EinheitenSolar_1.xml", xml("U2", "same")), (4, "20250201", "EinheitenSolar_1.xml", xml("U2", "same")),
            (5, "20250201", "EinheitenSolar_1.xml", xml("U3", "untouched"))]
    records = spark.createDataFrame(rows, "record_id long, export_date string, source_file string, record_xml string")
    state = RegisterState(spark, fresh_store_root(spark, "test-repair"), bucket_rows=bucket_rows)
    for e in ("20250201", "20250101"):  # the older export comes last
        load_with_quarantine(state, records, export_date=e, run_id=e, run_time=T1, options=RefreshOptions(skip_summary=True))
    before = {r[SOLAR.key]: r for r in state.current(SOLAR).collect()}
    assert before["U1"].ort == "old"
    later = T1 + dt.timedelta(days=1)
    found = restore_newest(state, records, run_id="repair", run_time=later).collect()
    assert [(r.dataset, r.key, r.found_export_date, r.restored_export_date) for r in found] == [(SOLAR.name, "U1", "20250101", "20250201")]
    after = {r[SOLAR.key]: r for r in state.current(SOLAR).collect()}
    assert (after["U1"].ort, after["U1"].run_id, after["U1"].export_date) == ("new", "repair", "20250201")
    assert after["U1"].created_at_utc == before["U1"].created_at_utc < after["U1"].updated_at_utc
    assert {k: after[k] for k in ("U2", "U3")} == {k: before[k] for k in ("U2", "U3")}
    assert restore_newest(state, records).count() == 0
