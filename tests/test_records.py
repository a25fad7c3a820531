"""The record jobs over register_records equal a row-by-row Python statement of the
rules, on the smallest scale and on the table copy with odd rows."""

from collections import Counter, defaultdict

import pandas as pd
import pytest

from wattmesh.jobs import register

import brute
from rows import diff, spark_rows

FOLDERS = ("sf0.001", "odd")


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def records(folder):
    df = pd.read_parquet(f"{folder}/register_records.parquet")
    df["dataset"] = [brute.dataset(f) for f in df.source_file]
    return df[df.dataset.notna()]


@pytest.mark.parametrize("name,job", [
    ("netzanschlusspunkte", register.map_connection_points),
    ("lokationen", register.map_locations),
    ("einheiten_solar", register.map_solar),
    ("einheiten_stromspeicher", register.map_storage),
])
def test_map_dataset(spark, folder, name, job):
    cols = [c for c, _ in brute.DATASETS[name][1]]
    want = Counter()
    for r in records(folder).itertuples():
        if r.dataset == name:
            m = brute.mapped(r.record_xml, name)
            want[(r.record_id, r.export_date, r.source_file, *[m[c] for c in cols], m["record_hash"])] += 1
    got = spark_rows(job(spark, folder))
    assert got == want, diff(got, want)


def test_record_hash_and_require_key(spark, folder):
    hashes, keys = Counter(), Counter()
    for r in records(folder).itertuples():
        m = brute.mapped(r.record_xml, r.dataset)
        hashes[(r.record_id, r.dataset, m["record_hash"])] += 1
        k = m[brute.key_column(r.dataset)]
        if k is not None:
            keys[(r.record_id, r.dataset, k)] += 1
    got = spark_rows(register.record_hash(spark, folder))
    assert got == hashes, diff(got, hashes)
    got = spark_rows(register.require_key(spark, folder))
    assert got == keys, diff(got, keys)


def test_fold_repeated_and_tag_census(spark, folder):
    repeated = Counter()
    census = defaultdict(lambda: [0, 0, 0])
    for r in records(folder).itertuples():
        kids = brute.children(r.record_xml)
        names = list(dict.fromkeys(n for n, _ in kids))
        for n in names:
            texts = [t for m, t in kids if m == n]
            if len(texts) >= 2:
                repeated[(r.record_id, r.dataset, n, len(texts), brute.fold(texts))] += 1
            c = census[(r.dataset, r.export_date, n)]
            c[0] += 1
            c[1] += len(texts)
            c[2] += sum(t == "" for t in texts)
    got = spark_rows(register.fold_repeated(spark, folder))
    assert got == repeated, diff(got, repeated)
    want = Counter({(*k, *v): 1 for k, v in census.items()})
    got = spark_rows(register.tag_census(spark, folder))
    assert got == want, diff(got, want)


def test_pick_alias(spark, folder):
    want = Counter()
    for r in records(folder).itertuples():
        kids = brute.children(r.record_xml)
        for col, tags in brute.DATASETS[r.dataset][1]:
            v, t = brute.pick(kids, tags)
            want[(r.record_id, r.dataset, col, v, t)] += 1
    got = spark_rows(register.pick_alias(spark, folder))
    assert got == want, diff(got, want)


def _staged(folder):
    out = []
    for r in records(folder).itertuples():
        m = brute.mapped(r.record_xml, r.dataset)
        out.append((r.record_id, r.dataset, m[brute.key_column(r.dataset)], r.source_file, r.export_date,
                    m["record_hash"]))
    return out


def test_load_stats_and_export_counts(spark, folder):
    stats = defaultdict(lambda: [0, 0])
    per_key = defaultdict(int)
    per_export = defaultdict(lambda: [0, set(), 0])
    for rid, ds, key, f, e, h in _staged(folder):
        stats[(e, ds, f)][0 if key is not None else 1] += 1
        pe = per_export[(e, ds)]
        pe[0] += 1
        pe[1].add(f)
        pe[2] += key is None
        if key is not None:
            per_key[(e, ds, key)] += 1
    want = Counter({(*k, *v): 1 for k, v in stats.items()})
    got = spark_rows(register.load_stats(spark, folder))
    assert got == want, diff(got, want)
    want = Counter()
    for (e, ds), (n, files, keyless) in per_export.items():
        ks = [c for (e2, d2, _), c in per_key.items() if (e2, d2) == (e, ds)]
        want[(e, ds, n, len(files), keyless, len(ks), sum(c >= 2 for c in ks))] += 1
    got = spark_rows(register.export_record_counts(spark, folder))
    assert got == want, diff(got, want)


def test_stage_latest_and_duplicates(spark, folder):
    staged = [s for s in _staged(folder) if s[2] is not None]
    newest = max(s[4] for s in staged)
    want = Counter((rid, ds, k, f, e, "R1", h) for rid, ds, k, f, e, h in staged if e == newest)
    got = spark_rows(register.stage_load(spark, folder, run_id="R1"))
    assert got == want, diff(got, want)

    groups = defaultdict(list)
    for rid, ds, k, f, e, h in staged:
        groups[(e, ds, k)].append((f, h, rid))
    latest = Counter()
    dups = Counter()
    for (e, ds, k), rows in groups.items():
        f, h, _ = max(rows)
        if e == newest:
            latest[(ds, k, f, h)] += 1
        if len(rows) >= 2:
            dups[(e, ds, k, len(rows), tuple(sorted({r[0] for r in rows})), len({r[1] for r in rows}), f, h)] += 1
    got = Counter({r[:4]: 1 for r in register.latest_per_key(spark, folder).collect()})
    assert got == latest, diff(got, latest)
    got = spark_rows(register.duplicate_stage_keys(spark, folder))
    assert got == dups, diff(got, dups)


def test_approx_distinct_keys_within_five_percent(spark, folder):
    exact = defaultdict(lambda: (set(), set()))
    for r in records(folder).itertuples():
        m = brute.mapped(r.record_xml, r.dataset)
        keys, locs = exact[(r.export_date, r.dataset)]
        if m[brute.key_column(r.dataset)] is not None:
            keys.add(m[brute.key_column(r.dataset)])
        if m.get("lokation_mastr_nummer") is not None:
            locs.add(m["lokation_mastr_nummer"])
    got = {(r.export_date, r.dataset): r for r in register.approx_distinct_keys(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, (keys, locs) in exact.items():
        assert abs(got[k].approx_keys - len(keys)) <= 0.05 * len(keys)
        assert abs(got[k].approx_locations - len(locs)) <= 0.05 * len(locs)
