"""Version history, stale rows, link audit and unit changes against plain Python statements over
the same tables, and hand-worked cases whose rows are made up for the test."""

import calendar
import datetime as dt
import re
from collections import Counter, defaultdict

import pandas as pd
import pytest

from wattmesh.jobs import loads
from wattmesh.operators import history, links
from wattmesh.specs import SOLAR

import brute
from rows import diff, spark_rows
from test_loads import current, newest, staged

T1 = dt.datetime(2030, 1, 1, 12, 0, 0, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module", params=("sf0.001", "odd"))
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def exports(folder):
    return sorted(pd.read_parquet(f"{folder}/register_records.parquet", columns=["export_date"]).export_date.unique())


def refreshed(folder):
    """The current tables before and after loading the newest export."""
    e = newest(folder)
    before, stg = current(folder), staged(folder, e)
    return before, {n: brute.merge(before[n], brute.staged_winners(stg[n]), n, e, "R1", T1) for n in before}


def test_history_holds_every_version(spark, folder):
    versions = {(n, k): [(r["record_hash"], r["export_date"])] for n, rows in current(folder).items() for k, r in rows.items()}
    for e in exports(folder):
        for n, rows in staged(folder, e).items():
            for k, r in brute.staged_winners(rows).items():
                own = versions.setdefault((n, k), [])
                if not own or (own[-1][0] or "") != r["record_hash"]:
                    own.append((r["record_hash"], e))
    want = Counter((n, k, i + 1, h, e, own[i + 1][1] if i + 1 < len(own) else None)
                   for (n, k), own in versions.items() for i, (h, e) in enumerate(own))
    got = spark_rows(loads.register_history(spark, folder))
    assert got == want, diff(got, want)
    last = Counter((n, k, h, since) for n, k, _, h, since, until in got if until is None)
    assert last == Counter(r[:4] for r in spark_rows(loads.replay_exports(spark, folder)))


def test_a_return_to_earlier_values_is_a_new_version(spark):
    current_rows = spark.createDataFrame([("einheiten_solar", "U1", "a", "20240101", ["x"] * 10)],
                                         "dataset string, key string, record_hash string, export_date string, values array<string>")
    rows = [(e, h, f) for e, h, f in (("20240401", "a", "1"), ("20240201", "b", "1"), ("20240301", "b", "1"), ("20240201", "c", "0"))]
    mapped = spark.createDataFrame([(i, "einheiten_solar", "U1", e, f, h, [h] * 10) for i, (e, h, f) in enumerate(rows)],
                                   "record_id long, dataset string, key string, export_date string, source_file string, record_hash string, values array<string>")
    found = history.register_versions(current_rows, mapped).orderBy("version_no").collect()
    assert [(r.record_hash, r.valid_from, r.valid_to, r["values"]["ort"]) for r in found] == [
        ("a", "20240101", "20240201", "x"), ("b", "20240201", "20240401", "b"), ("a", "20240401", None, "a")]


def is_date(text):
    try:
        return bool(re.fullmatch(r"[0-9]{8}", text)) and bool(dt.datetime.strptime(text, "%Y%m%d"))
    except ValueError:
        return False


def test_stale_rows_grow_fewer_with_more_months(spark, folder):
    delivered = defaultdict(set)
    for e in filter(is_date, exports(folder)):
        for n, rows in staged(folder, e).items():
            for r in rows:
                delivered[n, r["key"]].add(e)
    latest = max(filter(is_date, exports(folder)))
    previous = None
    for months in (0, 2, 30):
        y, m = divmod(int(latest[:4]) * 12 + int(latest[4:6]) - 1 - months, 12)
        cut_off = f"{y:04d}{m + 1:02d}{min(int(latest[6:]), calendar.monthrange(y, m + 1)[1]):02d}"
        want = Counter()
        for n, rows in current(folder).items():
            for k, r in rows.items():
                last = max(delivered[n, k] | ({r["export_date"]} if is_date(r["export_date"]) else set()), default=None)
                if last is None or last <= cut_off:
                    want[n, k, last] += 1
        got = spark_rows(loads.stale_current_rows(spark, folder, months=months))
        assert got == want, diff(got, want)
        assert previous is None or got <= previous
        previous = got


def test_cut_off_is_the_last_day_of_a_shorter_month(spark):
    from pyspark.sql import functions as F

    rows = [("d", "old", "20240229"), ("d", "new", "20240301"), ("d", "never", "unknown_date"), ("d", "no_day", "20240230")]
    table = spark.createDataFrame(rows, "dataset string, key string, export_date string")
    found = history.stale_rows(table, table.limit(0), F.lit("20240331"), 1).collect()
    assert {(r.key, r.last_delivered) for r in found} == {("old", "20240229"), ("never", None), ("no_day", None)}


def test_link_audit(spark, folder):
    _, after = refreshed(folder)
    kinds = {"unit": ("einheiten_solar", "einheiten_stromspeicher"), "point": ("netzanschlusspunkte",)}
    lists = {"unit": "verknuepfte_einheiten_mastr_nummern", "point": "netzanschlusspunkte_mastr_nummern"}
    want = Counter()
    for kind, names in kinds.items():
        listed = {(k, x.strip()) for k, r in after["lokationen"].items() for x in re.split("[,|]", r[lists[kind]] or "") if x.strip()}
        named = {(r["lokation_mastr_nummer"], k) for n in names for k, r in after[n].items() if r["lokation_mastr_nummer"]}
        ids = {k for n in names for k in after[n]}
        for loc, x in listed - named:
            want[loc, kind, x, "OTHER_LOCATION" if x in ids else "UNKNOWN_ID"] += 1
        for loc, x in named - listed:
            want[loc, kind, x, "NOT_LISTED" if loc in after["lokationen"] else "UNKNOWN_LOCATION"] += 1
    got = spark_rows(loads.location_link_audit(spark, folder, run_id="R1", run_time=T1))
    assert got == want, diff(got, want)


def test_all_four_findings(spark):
    unit = "einheit_mastr_nummer string, lokation_mastr_nummer string"
    locations = spark.createDataFrame([("L1", " U1 ,U2|U9,,U1", "P1"), ("L2", None, "")],
                                      "lokation_mastr_nummer string, verknuepfte_einheiten_mastr_nummern string, netzanschlusspunkte_mastr_nummern string")
    points = spark.createDataFrame([("P1", "L1"), ("P2", "L2"), ("P3", "")], "netzanschlusspunkt_mastr_nummer string, lokation_mastr_nummer string")
    solar = spark.createDataFrame([("U1", "L1"), ("U2", None)], unit)
    storage = spark.createDataFrame([("B1", "L7")], unit)
    assert {tuple(r) for r in links.location_link_audit(locations, points, solar, storage).collect()} == {
        ("L1", "unit", "U9", "UNKNOWN_ID"), ("L1", "unit", "U2", "OTHER_LOCATION"),
        ("L7", "unit", "B1", "UNKNOWN_LOCATION"), ("L2", "point", "P2", "NOT_LISTED")}


def owned(customers, state):
    """(customer, code, dataset, unit) to the unit's power."""
    at = defaultdict(list)
    for n in ("einheiten_solar", "einheiten_stromspeicher"):
        for k, r in state[n].items():
            at[r["lokation_mastr_nummer"]].append((n, k, r["bruttoleistung_raw"]))
    places = defaultdict(set)
    for r in state["netzanschlusspunkte"].values():
        if (r["melo"] or "").strip(" ") and r["lokation_mastr_nummer"]:
            places[r["melo"]].add(r["lokation_mastr_nummer"])
    return {(c, m, n, k): power for c, m in customers for place in places.get(m, ()) for n, k, power in at[place]}


def test_unit_changes(spark, folder):
    df = pd.read_parquet(f"{folder}/customer_register.parquet")
    customers = {(r.crm_customer_id, r.meteringcode) for r in df.itertuples() if isinstance(r.meteringcode, str)}
    old, new = (owned(customers, state) for state in refreshed(folder))
    want = Counter()
    for k in old.keys() | new.keys():
        change = "ADDED" if k not in old else "REMOVED" if k not in new else "POWER" if (old[k] or "") != (new[k] or "") else None
        if change:
            want[(*k, change, old.get(k), new.get(k))] += 1
    got = spark_rows(loads.customer_unit_changes(spark, folder, run_id="R1", run_time=T1))
    assert got == want, diff(got, want)


def test_a_meter_that_moves_takes_other_units(spark):
    customers = spark.createDataFrame([("C1", "M1"), ("C1", "M1"), ("C2", "M2"), ("C3", None)], "crm_customer_id string, meteringcode string")
    point = "netzanschlusspunkt_mastr_nummer string, lokation_mastr_nummer string, melo string"
    before = spark.createDataFrame([("P1", "L1", "M1"), ("P2", "L1", "M1"), ("P3", "L2", "M2")], point)
    after = spark.createDataFrame([("P1", "L2", "M1"), ("P2", "L2", "M1"), ("P3", "L2", "M2")], point)
    unit = f"{SOLAR.key} string, lokation_mastr_nummer string, bruttoleistung_raw string"
    solar = spark.createDataFrame([("U1", "L1", "5"), ("U2", "L2", "7")], unit)
    grown = spark.createDataFrame([("U1", "L1", "5"), ("U2", "L2", "8")], unit)
    none = solar.limit(0)
    found = {tuple(r) for r in links.customer_unit_changes(customers, (before, solar, none), (after, grown, none)).collect()}
    assert found == {("C1", "M1", "einheiten_solar", "U1", "REMOVED", "5", None), ("C1", "M1", "einheiten_solar", "U2", "ADDED", None, "8"),
                     ("C2", "M2", "einheiten_solar", "U2", "POWER", "7", "8")}
