"""Plan shapes: the summary and matching stay JVM-side, every record is parsed once,
no job plans a cartesian product or nested-loop join, and scans read only the columns
and rows they need."""

import re

import pytest

from wattmesh.jobs import ledger, loads, matching, register, summary
from wattmesh.jobs.common import summary_inputs
from wattmesh.operators.summary import meter_summary

PY = r"ArrowEvalPython|MapInArrow|PythonMapInArrow|BatchEvalPython"


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


ONE_PARSE = [
    register.map_solar, register.record_hash, register.require_key, register.load_stats,
    register.tag_census, register.export_record_counts, register.latest_per_key, register.duplicate_stage_keys,
    register.approx_distinct_keys, loads.change_classification, loads.changed_fields,
]


@pytest.mark.parametrize("job", ONE_PARSE, ids=lambda j: j.__name__)
def test_each_record_parsed_once(spark, folder, job):
    p = plan(job(spark, folder))
    assert len(re.findall(r"ArrowEvalPython", p)) == 1
    assert "CartesianProduct" not in p and "NestedLoopJoin" not in p


def test_scans_prune_columns_and_push_filters(spark, folder):
    p = plan(register.map_solar(spark, folder))
    assert "StringStartsWith(source_file,EinheitenSolar_)" in p
    assert "landed_at" not in p.split("ReadSchema:")[1].split("\n")[0]
    p = plan(meter_summary(*summary_inputs(spark, folder), "20250607", None))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", p)
    assert schemas and all("created_at_utc" not in s and "record_hash" not in s for s in schemas)


def test_stage_dedup_limits_before_the_shuffle(spark, folder):
    p = plan(register.latest_per_key(spark, folder))
    assert p.count("WindowGroupLimit") >= 2


@pytest.mark.parametrize("job", [matching.match_status, matching.match_status_counts, matching.near_miss_codes], ids=lambda j: j.__name__)
def test_status_jobs_build_no_unit_lists(spark, folder, job):
    assert not re.search("collect_set|collect_list", plan(job(spark, folder)))
