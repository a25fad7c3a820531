"""Small hand-worked cases, built in the test, for the summary, the five statuses,
record mapping, merges and archives. All rows are made up for the test."""

import datetime as dt
import hashlib
import io
import tracemalloc
import warnings
import zipfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from wattmesh.operators import matching as M
from wattmesh.operators import summary as S
from wattmesh.operators.normalize import map_dataset
from wattmesh.operators.upsert import latest_per_key, stage_rows, upsert
from wattmesh.specs import CONNECTION_POINTS, CUSTOMER_COLUMNS, SOLAR

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
T1 = dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)
T2 = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)

POINTS = [("SAN1", "SEL1", "M1"), ("SAN2", "SEL1", "M1"), ("SAN3", "SEL2", "M2"), ("SAN4", None, "M3"),
          ("SAN5", "SEL3", None), ("SAN6", "SEL4", "M4"), ("SAN7", "SEL4", "M5"), ("SAN8", "SEL1", None)]
SOLAR_UNITS = [("U1", "SEL1", "9.5", "Roof"), ("U2", "SEL1", "0.4", None), ("U3", "SEL4", "1,5", "Barn"),
               ("U4", "SEL3", "5", "Shed")]
STORAGE_UNITS = [("B1", "SEL1", "2.5", "Cellar")]
UNIT_SCHEMA = "einheit_mastr_nummer string, lokation_mastr_nummer string, bruttoleistung_raw string, namestromerzeugungseinheit string"


@pytest.fixture(scope="module")
def register(spark):
    points = spark.createDataFrame(POINTS, "netzanschlusspunkt_mastr_nummer string, lokation_mastr_nummer string, melo string")
    solar = spark.createDataFrame(SOLAR_UNITS, UNIT_SCHEMA)
    storage = spark.createDataFrame(STORAGE_UNITS, UNIT_SCHEMA)
    return points, solar, storage


def test_summary_counts_power_per_connection_point(register):
    rows = {r.melo: r for r in S.meter_summary(*register, "20250101", T0).collect()}
    assert set(rows) == {"M1", "M2", "M3", "M4", "M5"}
    m1 = rows["M1"]
    assert (m1.sel_list, m1.san_list) == (["SEL1"], ["SAN1", "SAN2"])
    assert (m1.solar_units, m1.total_solar_kwp, m1.storage_units, m1.total_storage_kw) == (2, 20, 1, 6)
    assert (m1.solar_names, m1.raw_solar_list, m1.storage_names, m1.raw_storage_list) == (
        ["Roof"], ["U1", "U2"], ["Cellar"], ["B1"])
    assert (rows["M2"].solar_units, rows["M2"].total_solar_kwp, rows["M2"].solar_names) == (0, 0, [])
    assert (rows["M3"].sel, rows["M3"].sel_list) == ("", [""])
    for m in ("M4", "M5"):
        assert (rows[m].solar_units, rows[m].total_solar_kwp, rows[m].raw_solar_list) == (1, 0, ["U3"])


def test_exact_power_counts_each_unit_once(register):
    rows = {r.melo: r for r in S.meter_summary(*register, "20250101", T0, power_scale=3, count_units_once=True).collect()}
    assert rows["M1"].total_solar_kwp == Decimal("9.900")
    assert rows["M1"].total_storage_kw == Decimal("2.500")


def test_unmetered_points_is_a_row_filter(register):
    points, _, _ = register
    assert {tuple(r) for r in M.unmetered_points(points).collect()} == {("SEL3", "SAN5"), ("SEL1", "SAN8")}


def test_five_statuses(spark, register):
    codes = ["M1", "M1", "M4", "M2", "M3", "M9", "m1", "", " M1", None]
    customers = spark.createDataFrame(
        [(c, f"C{i}", "A", None, None, None, None, None, None) for i, c in enumerate(codes)],
        ", ".join(f"{c} string" for c in CUSTOMER_COLUMNS),
    )
    points = register[0]
    matched = M.customer_match(customers, S.meter_summary(*register, "20250101", T0), M.meter_presence(points))
    got = {r.crm_customer_id: (r.match_status, r.melo_present_in_mastr, r.has_sel_in_mastr, r.has_san_in_mastr)
           for r in matched.collect()}
    assert len(got) == len(codes)
    want = ["MATCH", "MATCH", "MATCH", "MISSING_UNITS", "INCOMPLETE_MASTR_MAPPING", "NO_MATCH", "NO_MATCH",
            "NO_MATCH", "NO_MATCH", "CUSTOMER_NO_MELO"]
    assert [got[f"C{i}"][0] for i in range(len(codes))] == want
    assert got["C4"][1:] == (1, 0, 1)
    assert got["C5"][1:] == (0, 0, 0)
    near = {(r.crm_customer_id, r.matched_melo) for r in M.near_miss_codes(matched, M.meter_presence(points)).collect()}
    assert near == {("C6", "M1"), ("C8", "M1")}


POINTS_XML = [
    '<Point xmlns="urn:example"><NetzanschlusspunktMastrNummer> SAN1 </NetzanschlusspunktMastrNummer>'
    '<LokationMaStRNummer>SEL1</LokationMaStRNummer><Unwanted>x</Unwanted></Point>',
    '<Point xmlns="urn:example"><NetzanschlusspunktMaStRNummer>SAN2</NetzanschlusspunktMaStRNummer>'
    '<Messlokation/><MeteringCode>M2</MeteringCode></Point>',
    '<p:Point xmlns:p="urn:example"><p:NetzanschlusspunktMastrNummer>SAN3</p:NetzanschlusspunktMastrNummer>'
    '<p:Messlokation/><p:Messlokation>A</p:Messlokation><p:Messlokation/><p:Messlokation>B</p:Messlokation></p:Point>',
    '<Point><Messlokation>M4</Messlokation></Point>',
    '<Point><NetzanschlusspunktMastrNummer> \t</NetzanschlusspunktMastrNummer><MELO><![CDATA[M&5]]></MELO></Point>',
]


def records(spark, xmls, source_file="Netzanschlusspunkte_1.xml", export_date="20250101"):
    return spark.createDataFrame(
        [(i, export_date, source_file, i + 1, T0, x) for i, x in enumerate(xmls)],
        "record_id long, export_date string, source_file string, record_no long, landed_at timestamp, record_xml string",
    )


def test_point_records_map_fold_and_hash(spark):
    rows = {r.record_id: r for r in map_dataset(records(spark, POINTS_XML), CONNECTION_POINTS).collect()}
    got = {i: (r.netzanschlusspunkt_mastr_nummer, r.lokation_mastr_nummer, r.melo) for i, r in rows.items()}
    assert got == {0: ("SAN1", "SEL1", None), 1: ("SAN2", None, "M2"), 2: ("SAN3", None, "|A|B"),
                   3: (None, None, "M4"), 4: (None, None, "M&5")}
    assert rows[0].record_hash == hashlib.sha256("SAN1\u001fSEL1\u001f".encode()).hexdigest()
    assert rows[0].record_hash == "3d1e59a7649c2007c126afbb652995fe4c00c29bd53075df2a131f066a2419bd"


def test_malformed_record_fails_the_job(spark):
    with pytest.raises(Exception):
        map_dataset(records(spark, ["<Point><Messlokation>M1</Point>"]), CONNECTION_POINTS).collect()


def test_files_outside_the_datasets_are_ignored(spark):
    for name in ("netzanschlusspunkte_1.xml", "Netzanschlusspunkte_1.csv", "EinheitenWind_1.xml"):
        assert map_dataset(records(spark, POINTS_XML[:1], source_file=name), CONNECTION_POINTS).count() == 0
    assert map_dataset(records(spark, POINTS_XML[:1], source_file="Netzanschlusspunkte_1.XML"), CONNECTION_POINTS).count() == 1


def unit_xml(key, value):
    inner = "" if value is None else f"<Ort>{value}</Ort>"
    return f"<EinheitSolar><EinheitMastrNummer>{key}</EinheitMastrNummer>{inner}</EinheitSolar>"


def solar_export(spark, rows, export_date):
    df = spark.createDataFrame(
        [(i, export_date, f, i + 1, T0, unit_xml(k, v)) for i, (f, k, v) in enumerate(rows)],
        "record_id long, export_date string, source_file string, record_no long, landed_at timestamp, record_xml string",
    )
    return df


def test_two_exports_upsert_and_touch(spark):
    empty = spark.createDataFrame([], SOLAR.current_schema())
    first = solar_export(spark, [("EinheitenSolar_1.xml", k, "a") for k in ("K1", "K2", "K3", "K4")], "20250101")
    w1 = latest_per_key(stage_rows(first, SOLAR, "20250101", "r1").filter(F.col("key").isNotNull()))
    state = upsert(empty, w1, SOLAR, "20250101", "r1", T1).checkpoint()
    second = solar_export(spark, [
        ("EinheitenSolar_1.xml", "K1", "a"), ("EinheitenSolar_9.xml", "K2", "b"), ("EinheitenSolar_10.xml", "K2", "c"),
        ("EinheitenSolar_1.xml", "K4", None), ("EinheitenSolar_1.xml", "K5", "d"), ("EinheitenSolar_1.xml", " ", "e"),
    ], "20250201")
    w2 = latest_per_key(stage_rows(second, SOLAR, "20250201", "r2").filter(F.col("key").isNotNull()))

    def read(df):
        return {r.einheit_mastr_nummer: (r.ort, r.run_id, r.created_at_utc, r.updated_at_utc) for r in df.collect()}

    t1, t2 = T1.replace(tzinfo=None), T2.replace(tzinfo=None)
    changed = read(upsert(state, w2, SOLAR, "20250201", "r2", T2))
    assert changed == {"K1": ("a", "r1", t1, t1), "K2": ("b", "r2", t1, t2), "K3": ("a", "r1", t1, t1),
                       "K4": (None, "r2", t1, t2), "K5": ("d", "r2", t2, t2)}
    touched = read(upsert(state, w2, SOLAR, "20250201", "r2", T2, touch_unchanged=True))
    assert touched == {**changed, "K1": ("a", "r2", t1, t2)}
    again = upsert(upsert(state, w2, SOLAR, "20250201", "r2", T2).checkpoint(), w2, SOLAR, "20250201", "r2", T2)
    assert read(again) == changed


def zip_bytes(members: dict) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, data in members.items():
            z.writestr(name, data)
    return buf.getvalue()


SOLAR_MEMBER = ('<?xml version="1.0" encoding="utf-8"?><EinheitenSolar><EinheitSolar>'
                '<EinheitMastrNummer>SEE1</EinheitMastrNummer><Ort>Au</Ort></EinheitSolar>'
                '<EinheitSolar><EinheitMastrNummer>SEE2</EinheitMastrNummer></EinheitSolar></EinheitenSolar>')


def corrupt_crc(data: bytes) -> bytes:
    """Flips one byte of the first member's compressed data."""
    offset = 30 + int.from_bytes(data[26:28], "little") + int.from_bytes(data[28:30], "little")
    return data[:offset] + bytes([data[offset] ^ 0xFF]) + data[offset + 1:]


def test_schema_evolution_adds_missing_columns_case_insensitively(spark):
    from wattmesh.plans.schema import evolve
    from wattmesh.plans.store import TableStore
    from wattmesh.session import fresh_store_root

    store = TableStore(spark, fresh_store_root(spark, "test-evolve"))
    target = SOLAR.current_schema()
    created = {r.column_name: r.action for r in evolve(store, "cur_einheiten_solar", target).collect()}
    assert set(created.values()) == {"created"} and len(created) == len(target.fields)
    # An older layout: one column spelled in upper case, one missing, one extra.
    old = spark.createDataFrame([("SEE1", "x", "keep")], "EINHEIT_MASTR_NUMMER string, ort string, extra string")
    report = {(r.column_name, r.action) for r in evolve(store, "legacy", target, old).collect()}
    assert ("EINHEIT_MASTR_NUMMER", "kept") in report and ("extra", "kept") in report
    assert ("einheit_mastr_nummer", "added") not in report and ("postleitzahl", "added") in report
    evolved = store.read("legacy")
    assert evolved.columns[:3] == ["EINHEIT_MASTR_NUMMER", "ort", "extra"]
    assert evolved.first()["extra"] == "keep" and evolved.first()["postleitzahl"] is None


def test_summary_rebuild_fails_without_current_tables(spark):
    from wattmesh.plans.refresh import RegisterState, publish
    from wattmesh.session import fresh_store_root

    with pytest.raises(FileNotFoundError):
        publish(RegisterState(spark, fresh_store_root(spark, "test-missing")), "20250101", T0, None)


def test_clusters_of_a_long_chain(spark):
    from wattmesh.operators.diagnostics import meter_location_clusters

    # Made-up meters: a chain M00-M39 where location Li joins Mi and Mi+1, a lone meter
    # without a location, and a pair sharing one location.
    rows = []
    for i in range(40):
        rows.append((f"SANa{i}", f"L{i:02d}", f"M{i:02d}"))
        if i < 39:
            rows.append((f"SANb{i}", f"L{i:02d}", f"M{i + 1:02d}"))
    rows += [("SANx", None, "X1"), ("SANy", "LY", "Y1"), ("SANz", "LY", "Y2")]
    points = spark.createDataFrame(rows, "netzanschlusspunkt_mastr_nummer string, lokation_mastr_nummer string, melo string")
    got = {r.melo: (r.cluster_id, r.cluster_meters, r.cluster_locations) for r in meter_location_clusters(points).collect()}
    assert all(got[f"M{i:02d}"] == ("M00", 40, 40) for i in range(40))
    assert got["X1"] == ("X1", 1, 0)
    assert got["Y1"] == got["Y2"] == ("Y1", 2, 1)


def test_load_with_one_dataset_reports_all_four(spark):
    from wattmesh.plans.refresh import RefreshOptions, RegisterState, refresh
    from wattmesh.session import fresh_store_root
    from wattmesh.specs import DATASETS

    initial = {s.current_table: spark.createDataFrame([], s.current_schema()) for s in DATASETS}
    state = RegisterState(spark, fresh_store_root(spark, "test-one-dataset"), initial)
    result = refresh(state, records(spark, POINTS_XML), export_date="20250101", run_id="R1", run_time=T1,
                     options=RefreshOptions(skip_summary=True))
    reports = {d.dataset: d for d in result.datasets}
    assert list(reports) == [s.name for s in DATASETS]
    points = reports["netzanschlusspunkte"]
    assert (points.staged_rows, points.skipped_missing_key, points.inserted) == (3, 2, 3)
    for name in ("lokationen", "einheiten_solar", "einheiten_stromspeicher"):
        assert (reports[name].staged_rows, reports[name].inserted, reports[name].untouched) == (0, 0, 0)
    assert state.current(DATASETS[0]).count() == 3 and state.current(DATASETS[2]).count() == 0
    assert {r.status for r in state.ledger.table().collect()} == {"SUCCESS"}


def test_merge_keeps_extra_columns_and_adds_missing_ones(spark):
    from pyspark.sql import functions as F

    from wattmesh.operators.upsert import upsert
    from wattmesh.specs import SOLAR

    row = {f.name: F.lit(None).cast(f.dataType).alias(f.name) for f in SOLAR.current_schema()} | {
        SOLAR.key: F.lit("SEE1").alias(SOLAR.key), "record_hash": F.lit("old").alias("record_hash")}
    missing = SOLAR.value_columns[-1]
    current = spark.range(1).select(*[c for n, c in row.items() if n != missing], F.lit("kept").alias("note"))
    staged = spark.range(2).select(
        F.concat(F.lit("SEE"), (F.col("id") + 1).cast("string")).alias("key"), F.lit("new").alias("record_hash"),
        F.lit("f.xml").alias("source_file"), *[F.lit(c).alias(c) for c in SOLAR.value_columns])
    got = {r[SOLAR.key]: r for r in upsert(current, staged, SOLAR, "20250101", "r", F.current_timestamp()).collect()}
    assert got["SEE1"]["note"] == "kept" and got["SEE2"]["note"] is None
    assert got["SEE1"][missing] == got["SEE2"][missing] == missing
