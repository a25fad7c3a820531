"""Properties of the merge and the match on generated small tables (made up for the
test): replaying a merge changes nothing, keys stay unique and never vanish, the match
keeps one row per customer row, and partitioning does not change results."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from wattmesh.operators import matching as M
from wattmesh.operators import summary as S
from wattmesh.operators.upsert import latest_per_key, upsert
from wattmesh.specs import CUSTOMER_COLUMNS, LOCATIONS

T1 = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)
T2 = dt.datetime(2030, 2, 1, tzinfo=dt.timezone.utc)
KEYS = st.sampled_from([f"SEL{i}" for i in range(8)])
VALUES = st.one_of(st.none(), st.sampled_from(["a", "b", "c"]))
FILES = st.sampled_from(["Lokationen_1.xml", "Lokationen_9.xml", "Lokationen_10.xml"])
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def current_df(spark, rows):
    data = [(k, f"h{v}", "20250101", "Lokationen_1.xml", "r0", T1, T1, v, None) for k, v in rows.items()]
    return spark.createDataFrame(data, LOCATIONS.current_schema())


def stage_df(spark, rows):
    data = [(i, k, f, f"h{v}", v, None) for i, (k, f, v) in enumerate(rows)]
    return spark.createDataFrame(
        data, "record_id long, key string, source_file string, record_hash string, "
              "verknuepfte_einheiten_mastr_nummern string, netzanschlusspunkte_mastr_nummern string")


def as_set(df):
    return {tuple(r) for r in df.collect()}


@SETTINGS
@given(cur=st.dictionaries(KEYS, VALUES, max_size=6), staged=st.lists(st.tuples(KEYS, FILES, VALUES), max_size=10),
       touch=st.booleans(), parts=st.integers(1, 5))
def test_merge_properties(spark, cur, staged, touch, parts):
    current = current_df(spark, cur)
    winners = latest_per_key(stage_df(spark, staged).repartition(parts))
    once = upsert(current, winners, LOCATIONS, "20250201", "r1", T2, touch_unchanged=touch)
    rows = once.collect()
    keys = [r.lokation_mastr_nummer for r in rows]
    assert len(keys) == len(set(keys))
    assert set(keys) == set(cur) | {k for k, _, _ in staged}
    twice = upsert(once, winners, LOCATIONS, "20250201", "r1", T2, touch_unchanged=touch)
    assert as_set(twice) == as_set(once)
    other = upsert(current.repartition(3), latest_per_key(stage_df(spark, list(reversed(staged)))), LOCATIONS,
                   "20250201", "r1", T2, touch_unchanged=touch)
    assert as_set(other) == as_set(once)


CODES = st.one_of(st.none(), st.sampled_from(["M1", "M2", "M3", "m1", "", " M1"]))


@SETTINGS
@given(codes=st.lists(CODES, max_size=12), parts=st.integers(1, 4))
def test_match_keeps_every_customer_row(spark, codes, parts):
    points = spark.createDataFrame([("SAN1", "SEL1", "M1"), ("SAN2", None, "M2"), ("SAN3", "SEL3", "M3")],
                                   "netzanschlusspunkt_mastr_nummer string, lokation_mastr_nummer string, melo string")
    units = spark.createDataFrame([("U1", "SEL1", "5", "A")],
                                  "einheit_mastr_nummer string, lokation_mastr_nummer string, bruttoleistung_raw string, "
                                  "namestromerzeugungseinheit string")
    customers = spark.createDataFrame(
        [(c, f"C{i}", None, None, None, None, None, None, None) for i, c in enumerate(codes)],
        ", ".join(f"{c} string" for c in CUSTOMER_COLUMNS),
    ).repartition(parts)
    summary = S.meter_summary(points, units, units.limit(0), "20250101", T1)
    matched = M.customer_match(customers, summary, M.meter_presence(points)).collect()
    assert sorted(r.crm_customer_id for r in matched) == sorted(f"C{i}" for i in range(len(codes)))
    status = {r.crm_customer_id: r.match_status for r in matched}
    for i, c in enumerate(codes):
        want = {None: "CUSTOMER_NO_MELO", "M1": "MATCH", "M2": "INCOMPLETE_MASTR_MAPPING",
                "M3": "MISSING_UNITS"}.get(c, "NO_MATCH")
        assert status[f"C{i}"] == want
