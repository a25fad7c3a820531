"""A dataset beyond the four, loaded by its declaration alone."""

import datetime as dt
import hashlib

import pandas as pd
import pytest

from wattmesh.jobs import loads
from wattmesh.plans.refresh import RefreshOptions, RegisterState, refresh
from wattmesh.session import fresh_store_root
from wattmesh.specs import DATASETS, SOLAR, WIND

import brute
from rows import diff, spark_rows

TAGS = [("EinheitMastrNummer", "EinheitMaStRNummer"), ("LokationMaStRNummer", "LokationMastrNummer"), ("Nabenhoehe",), ("Bruttoleistung",)]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_wind_units_equal_a_row_by_row_replay(spark, data_root, name):
    df = pd.read_parquet(f"{data_root}/{name}/register_records.parquet")
    wind = df[df.source_file.str.startswith("EinheitenWind_") & df.source_file.str.lower().str.endswith(".xml")]
    state = {}
    for e in sorted(wind.export_date.unique()):
        best = {}
        for r in wind[wind.export_date == e].itertuples():
            kids = brute.children(r.record_xml)
            values = tuple(brute.pick(kids, tags)[0] for tags in TAGS)
            own = (r.source_file, hashlib.sha256("\x1f".join(v or "" for v in values).encode()).hexdigest(), values)
            if values[0] is not None:
                best[values[0]] = max(own, best.get(values[0], own), key=lambda x: x[:2])
        for key, (file, digest, values) in best.items():
            if key not in state or state[key][4] != digest:
                state[key] = (*values, digest, e, file)
    got = spark_rows(loads.added_dataset_refresh(spark, f"{data_root}/{name}"))
    assert set(got) == set(state.values()) and sum(got.values()) == len(state), diff(got, got)


def test_a_key_in_two_datasets_belongs_to_each_alone(spark):
    # Made-up units: U1 is a wind unit and a solar unit at once.
    xml = "<E><EinheitMastrNummer>U1</EinheitMastrNummer><Nabenhoehe>{}</Nabenhoehe><Ort>here</Ort></E>"
    rows = [(1, "20250101", "EinheitenWind_1.xml", xml.format(90)), (2, "20250101", "EinheitenSolar_1.xml", xml.format(1)),
            (3, "20250101", "EinheitenWind_1.xml", "<E><Nabenhoehe>5</Nabenhoehe></E>")]
    records = spark.createDataFrame(rows, "record_id long, export_date string, source_file string, record_xml string")
    state = RegisterState(spark, fresh_store_root(spark, "test-wind"), datasets=(*DATASETS, WIND))
    result = refresh(state, records, run_id="R1", run_time=dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc),
                     options=RefreshOptions(skip_summary=True))
    assert [(d.dataset, d.staged_rows, d.skipped_missing_key) for d in result.datasets if d.staged_rows] == [(SOLAR.name, 1, 0), (WIND.name, 1, 1)]
    (wind,), (solar,) = state.current(WIND).collect(), state.current(SOLAR).collect()
    assert (wind.nabenhoehe, wind.lokation_mastr_nummer, solar.ort) == ("90", None, "here")
    assert [r.status for r in state.ledger.table().collect()] == ["SUCCESS"]
