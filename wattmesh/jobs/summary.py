"""Jobs over the current tables: bridge, unit joins, rollups, summary, diagnostics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..operators import diagnostics as D
from ..operators import summary as S
from ..plans.refresh import RegisterState, publish
from ..session import fresh_store_root
from ..sources.tables import table_scan as _scan
from .common import current_tables, summary_inputs, summary_stamp


def table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The columns the summary reads from the connection-point and unit tables, values unchanged."""
    return _scan(*summary_inputs(spark, tables_dir))


def meter_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (location, meter, point) triples of connection points that have a meter."""
    points, _, _ = summary_inputs(spark, tables_dir)
    return S.meter_bridge(points)


def meter_solar_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bridge row with each solar unit at its location, or once without a unit."""
    points, solar, _ = summary_inputs(spark, tables_dir)
    return S.meter_unit_join(points, solar)


def meter_storage_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bridge row with each storage unit at its location, or once without a unit."""
    points, _, storage = summary_inputs(spark, tables_dir)
    return S.meter_unit_join(points, storage)


def solar_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter: solar unit count, total gross power, sorted names and unit ids."""
    points, solar, _ = summary_inputs(spark, tables_dir)
    return S.unit_rollup(points, solar, "solar")


def storage_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter: storage unit count, total gross power, sorted names and unit ids."""
    points, _, storage = summary_inputs(spark, tables_dir)
    return S.unit_rollup(points, storage, "storage")


def meter_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter: the smallest location and point, and the sorted lists of both."""
    points, _, _ = summary_inputs(spark, tables_dir)
    return S.meter_identifiers(points)


def meter_summary(spark: SparkSession, tables_dir: str, *, export_date: str | None = None,
                  built_at: dt.datetime | None = None) -> DataFrame:
    """Replaces the stored summary of the given current tables and returns it (export date and
    build time default to the last successful load's)."""
    e, t = summary_stamp(spark, tables_dir, export_date, built_at)
    state = RegisterState(spark, fresh_store_root(spark, "meter_summary"), current_tables(spark, tables_dir))
    publish(state, e, t, None, build_views=False)
    return state.summary()


def meter_summary_exact_power(spark: SparkSession, tables_dir: str, *, export_date: str | None = None,
                              built_at: dt.datetime | None = None) -> DataFrame:
    """The summary with each unit's power counted once per (meter, location) and kept to
    three decimals."""
    e, t = summary_stamp(spark, tables_dir, export_date, built_at)
    return S.meter_summary(*summary_inputs(spark, tables_dir), e, t, power_scale=3, count_units_once=True)


def overcounted_meters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meter-location pairs reached through several connection points, where power is multiplied."""
    return D.overcounted_meters(*summary_inputs(spark, tables_dir))


def shared_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locations serving several meters, whose units count in full for each of them."""
    return D.shared_locations(*summary_inputs(spark, tables_dir))


def orphan_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units no meter reaches, with the reason."""
    return D.orphan_units(*summary_inputs(spark, tables_dir))


def power_parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit power values that are present but not numbers, which the totals leave out."""
    _, solar, storage = summary_inputs(spark, tables_dir)
    return D.power_parse_failures(solar, storage)


def power_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of numeric gross power per unit table."""
    _, solar, storage = summary_inputs(spark, tables_dir)
    return D.power_quantiles(solar, storage)


def meter_location_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected components of meters tied together by shared locations."""
    points, _, _ = summary_inputs(spark, tables_dir)
    return D.meter_location_clusters(points)


def capacity_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Solar and storage capacity per postcode region and year of commissioning, with running totals."""
    _, solar, storage = summary_inputs(spark, tables_dir)
    return D.capacity_growth(solar, storage)
