"""Per-meter summary: connection points bridge meters to locations, locations carry
solar and storage units.

The plan avoids joining units to bridge rows one by one. Units are first reduced per
location (partial aggregation before the shuffle, so a location holding a large share
of all units shrinks to one row per map task), then joined to the bridge rows: the
metered connection points, which are already the distinct (location, meter, point)
triples because the connection-point table is keyed by point. A unit's power counts
once per bridge row of its location, so each row adds its location's total. One
aggregation per meter then yields counts, totals and sorted lists. The exact-power
variant joins the distinct (meter, location) pairs instead, counting each unit once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.power import parse_power
from ..functions.text import has_text

UNIT_KINDS = ("solar", "storage")
_TOTAL_NAME = {"solar": "total_solar_kwp", "storage": "total_storage_kw"}
_NAMES = {"solar": "solar_names", "storage": "storage_names"}
_IDS = {"solar": "raw_solar_list", "storage": "raw_storage_list"}
_COUNT = {"solar": "solar_units", "storage": "storage_units"}

SUMMARY_COLUMNS = (
    "melo", "sel", "san", "sel_list", "san_list",
    "solar_units", "total_solar_kwp", "storage_units", "total_storage_kw",
    "solar_names", "storage_names", "raw_solar_list", "raw_storage_list",
    "export_date", "built_at_utc",
)


def metered_points(points: DataFrame) -> DataFrame:
    """Connection points whose meter is not NULL and not blank after trimming spaces."""
    return points.filter(has_text(F.col("melo")))


def meter_bridge(points: DataFrame) -> DataFrame:
    """Distinct (sel, melo, san) of metered points; a missing id becomes ''."""
    return metered_points(points).select(
        F.coalesce(F.col("lokation_mastr_nummer"), F.lit("")).alias("sel"),
        F.col("melo"),
        F.coalesce(F.col("netzanschlusspunkt_mastr_nummer"), F.lit("")).alias("san"),
    ).distinct()


def bridge_rows(points: DataFrame) -> DataFrame:
    """The bridge as (sel, melo, san) rows of a table keyed by connection point: its
    metered rows, a missing location as ''. Equal to ``meter_bridge`` without the
    shuffle its ``distinct`` needs, since a keyed table cannot repeat a triple."""
    return metered_points(points).select(
        F.coalesce(F.col("lokation_mastr_nummer"), F.lit("")).alias("sel"),
        F.col("melo"),
        F.coalesce(F.col("netzanschlusspunkt_mastr_nummer"), F.lit("")).alias("san"),
    )


def bridge_pairs(points: DataFrame) -> DataFrame:
    """Distinct (melo, sel) pairs of the bridge."""
    return bridge_rows(points).select("melo", "sel").distinct()


def units_by_location(units: DataFrame, kind: str, power_scale: int = 0) -> DataFrame:
    """Per location: summed parsed power (NULL when none parses), distinct names and
    distinct unit ids. Units without a location reach no meter and are left out."""
    loc = F.col("lokation_mastr_nummer")
    return (
        units.filter(loc.isNotNull() & (loc != F.lit("")))
        .groupBy(loc.alias("sel"))
        .agg(
            F.sum(parse_power(F.col("bruttoleistung_raw"), power_scale)).alias(f"{kind}_power"),
            F.collect_set("namestromerzeugungseinheit").alias(f"{kind}_names_at"),
            F.collect_set("einheit_mastr_nummer").alias(f"{kind}_ids_at"),
        )
    )


def _attach_units(rows: DataFrame, per_location: list[DataFrame], *, one_list_per_pair: bool = True) -> DataFrame:
    """Left-joins per-location unit aggregates to bridge rows on sel. Rows with sel ''
    (points without a location) can match no unit and skip the join, so the many meters
    without a location do not pile up on one join key.

    Every row keeps its location's power total (power counts once per bridge row), but
    with ``one_list_per_pair`` only one row per (sel, melo) keeps the unit lists: the
    meter's lists are distinct unions, so the copies on its other points at the same
    location would only repeat large arrays. The window runs on the join's partitioning
    by sel, without another shuffle."""
    located = rows.filter(F.col("sel") != F.lit(""))
    unlocated = rows.filter(F.col("sel") == F.lit(""))
    for agg in per_location:
        located = located.join(agg, "sel", "left")
    if one_list_per_pair:
        lists = [c for agg in per_location for c in agg.columns if c.endswith(("_names_at", "_ids_at"))]
        first = F.row_number().over(Window.partitionBy("sel", "melo").orderBy("san")) == 1
        located = located.select(*[F.when(first, F.col(c)).alias(c) if c in lists else F.col(c) for c in located.columns])
    return located.unionByName(unlocated, allowMissingColumns=True)


def _sorted_union(arrays: Column) -> Column:
    return F.array_sort(F.array_distinct(F.flatten(F.collect_list(arrays))))


def _unit_measures(kind: str, power_scale: int) -> list[Column]:
    """Per meter over joined rows: distinct units, summed power of the rows (each row
    adds its location's total), sorted names and ids."""
    ids = _sorted_union(F.col(f"{kind}_ids_at"))
    return [
        F.size(ids).cast("long").alias(_COUNT[kind]),
        F.sum(F.col(f"{kind}_power")).cast(f"decimal(38,{power_scale})").alias(_TOTAL_NAME[kind]),
        _sorted_union(F.col(f"{kind}_names_at")).alias(_NAMES[kind]),
        ids.alias(_IDS[kind]),
    ]


def unit_rollup(points: DataFrame, units: DataFrame, kind: str, power_scale: int = 0) -> DataFrame:
    """Per meter of the bridge: distinct unit count, total power (each unit once per
    bridge row of its location, NULL when nothing parses), sorted names and ids."""
    joined = _attach_units(bridge_rows(points), [units_by_location(units, kind, power_scale)])
    out = joined.groupBy("melo").agg(*_unit_measures(kind, power_scale))
    return out.select(
        "melo", _COUNT[kind], _TOTAL_NAME[kind], _NAMES[kind], _IDS[kind]
    )


def meter_identifiers(points: DataFrame) -> DataFrame:
    """Per meter: sorted distinct sel and san lists ('' kept, sorting first) and the
    smallest of each as representative."""
    out = bridge_rows(points).groupBy("melo").agg(
        F.array_sort(F.collect_set("sel")).alias("sel_list"),
        F.array_sort(F.collect_set("san")).alias("san_list"),
    )
    return out.select(
        "melo",
        F.element_at("sel_list", 1).alias("sel"),
        F.element_at("san_list", 1).alias("san"),
        "sel_list",
        "san_list",
    )


def meter_summary(
    points: DataFrame,
    solar: DataFrame,
    storage: DataFrame,
    export_date: str | None,
    built_at: dt.datetime | Column,
    *,
    power_scale: int = 0,
    count_units_once: bool = False,
) -> DataFrame:
    """One row per meter: identifiers, solar and storage counts, totals and lists,
    stamped with the export date and build time. Missing counts and totals are 0,
    missing lists empty, every list sorted. ``count_units_once`` counts a unit once per
    (meter, location) instead of once per connection point there; ``power_scale`` keeps
    that many decimals of each unit's power before summing."""
    rows = bridge_rows(points)
    base = rows.select("melo", "sel").distinct() if count_units_once else rows
    joined = _attach_units(
        base,
        [
            units_by_location(solar, "solar", power_scale),
            units_by_location(storage, "storage", power_scale),
        ],
        one_list_per_pair=not count_units_once,
    )
    if count_units_once:
        units = joined.groupBy("melo").agg(
            *_unit_measures("solar", power_scale),
            *_unit_measures("storage", power_scale),
        )
        # The pairs lost the connection points; the identifiers come from the rows.
        agg = meter_identifiers(points).drop("sel", "san").join(units, "melo")
    else:
        agg = joined.groupBy("melo").agg(
            F.array_sort(F.collect_set("sel")).alias("sel_list"),
            F.array_sort(F.collect_set("san")).alias("san_list"),
            *_unit_measures("solar", power_scale),
            *_unit_measures("storage", power_scale),
        )
    zero = F.lit(0).cast(f"decimal(38,{power_scale})")
    built = built_at if isinstance(built_at, Column) else F.lit(built_at)
    return agg.select(
        "melo",
        F.element_at("sel_list", 1).alias("sel"),
        F.element_at("san_list", 1).alias("san"),
        "sel_list",
        "san_list",
        "solar_units",
        F.coalesce("total_solar_kwp", zero).alias("total_solar_kwp"),
        "storage_units",
        F.coalesce("total_storage_kw", zero).alias("total_storage_kw"),
        "solar_names",
        "storage_names",
        "raw_solar_list",
        "raw_storage_list",
        F.lit(export_date).cast("string").alias("export_date"),
        built.cast("timestamp").alias("built_at_utc"),
    )


def meter_unit_join(points: DataFrame, units: DataFrame) -> DataFrame:
    """Every bridge row with each unit at its location, or once with NULL unit columns.

    Written as an inner join plus the unmatched bridge rows (an anti join against the
    distinct unit locations) rather than a left outer join: the inner join lets adaptive
    execution split a location holding a large share of all units across tasks, which a
    left join cannot do for its right side."""
    bridge = bridge_rows(points)
    loc = F.col("lokation_mastr_nummer")
    located = units.filter(loc.isNotNull() & (loc != F.lit(""))).select(
        loc.alias("sel"), "einheit_mastr_nummer", "bruttoleistung_raw", "namestromerzeugungseinheit"
    )
    matched = bridge.join(located, "sel", "inner")
    unit_sels = located.select("sel").distinct()
    unmatched = bridge.join(unit_sels, "sel", "left_anti")
    cols = ["melo", "sel", "san", "einheit_mastr_nummer", "bruttoleistung_raw", "namestromerzeugungseinheit"]
    return matched.select(*cols).unionByName(unmatched, allowMissingColumns=True).select(*cols)


def touched_meters(before: tuple[DataFrame, DataFrame, DataFrame], after: tuple[DataFrame, DataFrame, DataFrame],
                   written: Column) -> DataFrame:
    """(melo) of every meter whose summary a load can have changed. ``before`` and ``after`` are
    the connection points, solar and storage units; ``written`` picks the rows of ``after`` that
    the load wrote. A point changes its own meter and the one it had; a unit changes all meters
    at its location and at the one it had."""
    def values(old: DataFrame, new: DataFrame, column: str) -> DataFrame:
        key = new.columns[0]
        both = new.filter(written).select(key, column).join(old.select(key, F.col(column).alias("_old")), key, "left")
        return both.select(F.explode(F.array(column, "_old")).alias(column)).filter(F.col(column).isNotNull()).distinct()

    (old_points, *old_units), (points, *units) = before, after
    located = [values(old, new, "lokation_mastr_nummer") for old, new in zip(old_units, units)]
    at_units = metered_points(points).join(located[0].union(located[1]), "lokation_mastr_nummer", "left_semi").select("melo")
    return at_units.union(metered_points(values(old_points, points, "melo"))).distinct()


def updated_summary(stored: DataFrame, meters: DataFrame, after: tuple[DataFrame, DataFrame, DataFrame],
                    export_date: str | None, built_at: dt.datetime, **options: bool | int) -> DataFrame:
    """The ``stored`` summary with the given meters summarised anew. Rows that come out as they
    were keep their export date and build time; meters without a connection point are gone."""
    points, *units = after
    own = points.join(meters, "melo", "left_semi")
    places = own.select("lokation_mastr_nummer").distinct()
    anew = meter_summary(own, *[u.join(places, "lokation_mastr_nummer", "left_semi") for u in units], export_date, built_at, **options)
    stamps = SUMMARY_COLUMNS[-2:]
    shown = F.struct(*SUMMARY_COLUMNS[1:-2])
    known = stored.select("melo", shown.alias("_shown"), *[F.col(c).alias(f"_{c}") for c in stamps])
    same = F.coalesce(shown == F.col("_shown"), F.lit(False))
    judged = anew.join(known, "melo", "left").withColumn("_same", same)
    restamped = judged.select(*SUMMARY_COLUMNS[:-2], *[F.when(F.col("_same"), F.col(f"_{c}")).otherwise(F.col(c)).alias(c) for c in stamps])
    return stored.join(meters, "melo", "left_anti").select(*SUMMARY_COLUMNS).unionByName(restamped)
