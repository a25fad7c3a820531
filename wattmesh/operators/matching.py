"""Matching a customer register against the meter summary."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import has_text, is_space_blank, ustrip
from ..specs import CUSTOMER_COLUMNS
from .summary import bridge_pairs, metered_points

#: What a match takes from the summary of a customer's meter.
SUMMARY_COLUMNS = (
    "melo", "sel", "san",
    "solar_units", "total_solar_kwp", "storage_units", "total_storage_kw",
    "solar_names", "storage_names", "raw_solar_list", "raw_storage_list",
)
#: 0/1 flags of a meter over its connection points. Like the rules below they are SQL, which
#: both the jobs and the catalog's persistent views evaluate.
PRESENCE_SQL = {
    "melo_present_in_mastr": "1",
    "has_sel_in_mastr": "int(max(coalesce(trim(lokation_mastr_nummer), '') <> ''))",
    "has_san_in_mastr": "int(max(coalesce(trim(netzanschlusspunkt_mastr_nummer), '') <> ''))",
}
UNITS_SQL = "coalesce(solar_units, 0) + coalesce(storage_units, 0)"
#: A customer's status is the first whose condition holds; ``units`` counts the meter's units.
STATUS_RULES = {
    "CUSTOMER_NO_MELO": "meteringcode IS NULL",
    "NO_MATCH": "melo_present_in_mastr = 0",
    "INCOMPLETE_MASTR_MAPPING": "has_sel_in_mastr = 0 OR has_san_in_mastr = 0",
    "MISSING_UNITS": "units = 0",
    "MATCH": "units > 0",
}
STATUS_SQL = f"CASE {' '.join(f'WHEN {rule} THEN {status!r}' for status, rule in STATUS_RULES.items())} END"
MATCH_COLUMNS = (*CUSTOMER_COLUMNS, *SUMMARY_COLUMNS, *PRESENCE_SQL, "match_status")


def meter_presence(points: DataFrame) -> DataFrame:
    """Per meter of the live connection points: 0/1 flags for any location and any
    connection point number, and a constant 1 for presence."""
    return metered_points(points).groupBy("melo").agg(*[F.expr(sql).alias(flag) for flag, sql in PRESENCE_SQL.items()])


def customer_match(customers: DataFrame, summary: DataFrame, presence: DataFrame) -> DataFrame:
    """Every customer row (repeats kept) with the summary row of its metering code, the
    presence flags of that code and its match status. Codes compare exactly; NULL codes
    match nothing. The summary and the flags are separate inputs: after a refresh that
    skipped the summary the flags are live while the summary is stale."""
    flags = presence.select(F.col("melo").alias("_melo"), *PRESENCE_SQL)
    joined = _with_code(customers.select(*CUSTOMER_COLUMNS), [(summary.select(*SUMMARY_COLUMNS), "melo"), (flags, "_melo")])
    return joined.withColumn("units", F.expr(UNITS_SQL)).withColumn("match_status", F.expr(STATUS_SQL)).select(*MATCH_COLUMNS)


def _with_code(customers: DataFrame, sides: list[tuple[DataFrame, str]]) -> DataFrame:
    """Left-joins tables of meters to the customers' codes; missing presence flags become 0.
    NULL and blank codes can equal no meter, so they skip the join instead of all landing on
    one join partition."""
    matchable = F.coalesce(has_text(F.col("meteringcode")), F.lit(False))
    joined = customers.filter(matchable)
    for side, meter in sides:
        joined = joined.join(side, F.col("meteringcode") == F.col(meter), "left")
    joined = joined.unionByName(customers.filter(~matchable), allowMissingColumns=True)
    return joined.withColumns({flag: F.coalesce(F.col(flag), F.lit(0)) for flag in PRESENCE_SQL})


def meters_with_units(points: DataFrame, *units: DataFrame) -> DataFrame:
    """Meters with a unit at one of their locations. Units are reduced to distinct locations
    before the join, so a location with very many of them is one row."""
    sel = F.col("lokation_mastr_nummer")
    located = [u.filter(sel.isNotNull() & (sel != "") & F.col("einheit_mastr_nummer").isNotNull()).select(sel.alias("sel")) for u in units]
    return bridge_pairs(points).join(reduce(DataFrame.union, located).distinct(), "sel", "left_semi").select("melo").distinct()


def with_status(customers: DataFrame, points: DataFrame, solar: DataFrame, storage: DataFrame,
                name: str = "match_status") -> DataFrame:
    """``customers`` with the status of their codes as a further column. Needs no summary:
    the status asks whether a meter has units, not which."""
    with_units = meters_with_units(points, solar, storage).withColumn("_units", F.lit(1))
    flags = meter_presence(points).join(with_units, "melo", "left").withColumnRenamed("melo", "_melo")
    joined = _with_code(customers, [(flags, "_melo")]).withColumn("units", F.coalesce("_units", F.lit(0)))
    return joined.select(*customers.columns, F.expr(STATUS_SQL).alias(name))


def match_status_counts(matched: DataFrame) -> DataFrame:
    """Customer rows and distinct codes per match status of a matched table."""
    return matched.groupBy("match_status").agg(
        F.count("*").alias("customers"),
        F.count_distinct("meteringcode").alias("distinct_codes"),
    )


def unmetered_points(points: DataFrame) -> DataFrame:
    """Distinct (sel, san) of connection points without a meter. A row filter, not an
    anti join: a location is listed even when another of its points has a meter."""
    return points.filter(is_space_blank(F.col("melo"))).select(
        F.col("lokation_mastr_nummer").alias("sel"),
        F.col("netzanschlusspunkt_mastr_nummer").alias("san"),
    ).distinct()


def near_miss_codes(customers: DataFrame, presence: DataFrame) -> DataFrame:
    """Unmatched customers whose code, stripped of surrounding Unicode white space and
    upper-cased, equals a known meter exactly."""
    norm = F.upper(ustrip(F.col("meteringcode")))
    meters = presence.select(F.col("melo").alias("matched_melo"))
    unmatched = customers.join(meters, F.col("meteringcode") == F.col("matched_melo"), "left_anti")
    candidates = unmatched.select("crm_customer_id", "meteringcode", norm.alias("_norm")).filter(F.col("_norm") != F.lit(""))
    return candidates.join(meters, F.col("_norm") == F.col("matched_melo"), "inner").select(
        "crm_customer_id", "meteringcode", "matched_melo"
    )


def account_power_totals(matched: DataFrame) -> DataFrame:
    """Per customer account: customer rows, distinct matched meters and the solar and
    storage power of those meters, each meter counted once per account however many of
    the account's customers name it. Reduced to distinct (account, meter) pairs first,
    so an account with a large share of all customers aggregates partially on every task."""
    per_meter = matched.groupBy("crm_account_id", "melo").agg(
        F.count("*").alias("rows"), F.first("total_solar_kwp").alias("kwp"), F.first("total_storage_kw").alias("kw"),
    )

    def total(power: str) -> Column:
        matched_only = F.when(F.col("melo").isNotNull(), F.col(power))
        return F.coalesce(F.sum(matched_only), F.lit(0)).cast("decimal(38,0)")

    return per_meter.groupBy("crm_account_id").agg(
        F.sum("rows").alias("customers"), F.count("melo").alias("matched_meters"),
        total("kwp").alias("total_solar_kwp"), total("kw").alias("total_storage_kw"),
    )
