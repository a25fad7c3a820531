"""Current tables in key buckets: a merge rewrites only what changes and gives the same table."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wattmesh.jobs.common import current_tables
from wattmesh.plans import buckets
from wattmesh.plans.refresh import RefreshOptions, RegisterState, refresh
from wattmesh.plans.store import TableStore
from wattmesh.session import fresh_store_root
from wattmesh.specs import DATASETS, SOLAR

from rows import diff, spark_rows

T1 = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def _load(state, records, number, **options):
    return refresh(state, records, run_id=f"R{number}", run_time=T1 + dt.timedelta(days=number), options=RefreshOptions(skip_summary=True, **options))


def _folders(state):
    return {s.name: state.table(s).folders() for s in DATASETS}


def test_merges_rewrite_changed_buckets_only(spark, folder):
    records = spark.read.parquet(f"{folder}/register_records.parquet")
    first, second = (records.filter(F.col("export_date") == e) for e in ("20250503", "20250607"))
    states = [RegisterState(spark, fresh_store_root(spark, "test-buckets"), current_tables(spark, folder), bucket_rows=n) for n in (20, 1_000_000)]
    for state in states:
        _load(state, first, 1)
    assert [state.table(SOLAR).buckets > 3 for state in states] == [True, False]
    counts = [_load(state, second, 2).datasets for state in states]
    assert counts[0] == counts[1]
    got, want = (spark_rows(state.current_rows()) for state in states)
    assert got == want, diff(got, want)

    before = _folders(states[0])
    again = _load(states[0], second, 3)
    assert _folders(states[0]) == before and all(d.inserted + d.updated == 0 for d in again.datasets)

    # One made-up record for a known unit: one bucket of one table changes.
    unit = states[0].current(SOLAR).first()[SOLAR.key]
    one = second.limit(1).withColumns({"source_file": F.lit("EinheitenSolar_1.xml"), "record_xml": F.lit(
        f"<EinheitSolar><EinheitMastrNummer>{unit}</EinheitMastrNummer><Ort>Neu</Ort></EinheitSolar>")})
    _load(states[0], one, 4)
    after = _folders(states[0])
    changed = {(name, b) for name in after for b in after[name] if after[name][b] != before[name].get(b)}
    assert len(changed) == 1 and {name for name, _ in changed} == {SOLAR.name}
    rows = states[0].current(SOLAR).filter(F.col(SOLAR.key) == unit).collect()
    assert [r["ort"] for r in rows] == ["Neu"]
    assert states[0].current(SOLAR).count() == states[1].current(SOLAR).count()

    # Touching a matched key rewrites its bucket although nothing else changes.
    _load(states[0], one, 5, touch_unchanged=True)
    touched = states[0].current(SOLAR).filter(F.col("run_id") == "R5").collect()
    assert [r[SOLAR.key] for r in touched] == [unit]


def test_no_task_writes_a_whole_bucket(spark, monkeypatch):
    monkeypatch.setattr(buckets, "FILE_ROWS", 100, raising=False)
    table = buckets.BucketedTable(TableStore(spark, fresh_store_root(spark, "test-parts")), "t", "id", bucket_rows=1000)
    table.write(spark.range(2000).select(F.col("id").cast("string"), F.lit("x").alias("value")), 2000)
    assert table.buckets == 2 and table.read().distinct().count() == 2000
    for bucket, folder in table.folders().items():
        rows = spark.read.parquet(folder)
        assert rows.filter(table.bucket_of(F.col("id"), 2) != bucket).count() == 0
        assert rows.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0] < 200
