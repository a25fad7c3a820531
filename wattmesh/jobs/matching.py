"""Jobs matching the customer register against the current tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import matching as M
from ..operators import summary as S
from ..plans.refresh import CUSTOMER_MATCH_VIEW, UNMETERED_VIEW
from ..specs import CONNECTION_POINTS
from .common import summary_inputs, summary_stamp, tables


def _published(df: DataFrame, view: str) -> DataFrame:
    df.createOrReplaceTempView(view)
    return df.sparkSession.table(view)


def _matched(spark: SparkSession, tables_dir: str) -> DataFrame:
    points, solar, storage = summary_inputs(spark, tables_dir)
    (customers,) = tables(spark, tables_dir, "customer_register")
    e, t = summary_stamp(spark, tables_dir, None, None)
    return M.customer_match(customers, S.meter_summary(points, solar, storage, e, t), M.meter_presence(points))


def _with_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    (customers,) = tables(spark, tables_dir, "customer_register")
    return M.with_status(customers, *summary_inputs(spark, tables_dir))


def meter_presence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter of the connection points: whether any of its points has a location and a point number."""
    points, _, _ = summary_inputs(spark, tables_dir)
    return M.meter_presence(points).select("melo", "has_sel_in_mastr", "has_san_in_mastr", "melo_present_in_mastr")


def customer_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer row with the summary row and presence flags of its exact metering code, and
    its status; published as a view."""
    return _published(_matched(spark, tables_dir), CUSTOMER_MATCH_VIEW)


def match_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The match status of every customer row."""
    return _with_status(spark, tables_dir).select("meteringcode", "crm_customer_id", "match_status")


def match_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer rows and distinct metering codes per match status."""
    return M.match_status_counts(_with_status(spark, tables_dir))


def unmetered_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location and number of every connection point without a meter; published as a view."""
    points, _, _ = summary_inputs(spark, tables_dir)
    return _published(M.unmetered_points(points), UNMETERED_VIEW)


def near_miss_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unmatched customers whose code matches a meter once stripped of white space and upper-cased."""
    points, customers = tables(spark, tables_dir, CONNECTION_POINTS.current_table, "customer_register")
    return M.near_miss_codes(customers, M.meter_presence(points))


def customer_power_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer account: customer rows, distinct matched meters and their solar and
    storage power, each meter counted once per account."""
    return M.account_power_totals(_matched(spark, tables_dir))
