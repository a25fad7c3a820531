"""Diagnostics over the current tables: where the summary multiplies or shares power,
units no meter reaches, unreadable power values, power distribution and growth, and clusters
of meters tied together by shared locations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import iso_date
from ..functions.power import is_number, parse_power, power_as_double
from ..specs import SOLAR, STORAGE
from ..session import checkpointed
from .summary import bridge_rows

POWER_COLUMNS = ("bruttoleistung_raw", "nettonennleistung_raw", "zugeordnetewirkleistungwechselrichter_raw")


def _unit_counts(solar: DataFrame, storage: DataFrame) -> DataFrame:
    """Distinct units per location for both unit tables, one row per location."""
    def per(df: DataFrame, name: str) -> DataFrame:
        loc = F.col("lokation_mastr_nummer")
        return df.filter(loc.isNotNull()).groupBy(loc.alias("sel")).agg(
            F.count_distinct("einheit_mastr_nummer").alias(name)
        )
    return per(solar, "solar_units").join(per(storage, "storage_units"), "sel", "full_outer")


def _with_units(df: DataFrame, solar: DataFrame, storage: DataFrame) -> DataFrame:
    return df.join(_unit_counts(solar, storage), "sel", "left").withColumn(
        "solar_units", F.coalesce("solar_units", F.lit(0)).cast("long")
    ).withColumn("storage_units", F.coalesce("storage_units", F.lit(0)).cast("long"))


def overcounted_meters(points: DataFrame, solar: DataFrame, storage: DataFrame) -> DataFrame:
    """(melo, sel) pairs reached through two or more connection points."""
    pairs = bridge_rows(points).filter(F.col("sel") != "").groupBy("melo", "sel").agg(
        F.count_distinct("san").alias("san_count")
    ).filter(F.col("san_count") >= 2)
    return _with_units(pairs, solar, storage).select("melo", "sel", "san_count", "solar_units", "storage_units")


def shared_locations(points: DataFrame, solar: DataFrame, storage: DataFrame) -> DataFrame:
    """Locations serving two or more meters."""
    locs = bridge_rows(points).filter(F.col("sel") != "").groupBy("sel").agg(
        F.array_sort(F.collect_set("melo")).alias("melos")
    ).withColumn("meter_count", F.size("melos").cast("long")).filter(F.col("meter_count") >= 2)
    return _with_units(locs, solar, storage).select("sel", "meter_count", "melos", "solar_units", "storage_units")


def orphan_units(points: DataFrame, solar: DataFrame, storage: DataFrame) -> DataFrame:
    """Units whose location is NULL or reached by no meter, with the reason. Units
    without a location are NO_LOCATION outright and skip the joins, so they do not all
    land on the NULL join key."""
    bridged = bridge_rows(points).select("sel").distinct()
    known = points.select(F.col("lokation_mastr_nummer").alias("sel")).filter(F.col("sel").isNotNull()).distinct() \
        .withColumn("_known", F.lit(True))
    units = solar.select(F.lit(SOLAR.name).alias("dataset"), "einheit_mastr_nummer", "lokation_mastr_nummer") \
        .unionByName(storage.select(F.lit(STORAGE.name).alias("dataset"), "einheit_mastr_nummer", "lokation_mastr_nummer"))
    loc = F.col("lokation_mastr_nummer")
    located = units.filter(loc.isNotNull())
    unreached = located.join(bridged, located["lokation_mastr_nummer"] == bridged["sel"], "left_anti")
    j = unreached.join(known, unreached["lokation_mastr_nummer"] == known["sel"], "left")
    reason = F.when(F.col("_known").isNotNull(), "LOCATION_WITHOUT_METER").otherwise("UNKNOWN_LOCATION")
    return j.select("dataset", "einheit_mastr_nummer", "lokation_mastr_nummer", reason.alias("reason")).unionByName(
        units.filter(loc.isNull()).withColumn("reason", F.lit("NO_LOCATION"))
    )


def _units_long(solar: DataFrame, storage: DataFrame) -> DataFrame:
    def melt(df: DataFrame, name: str) -> DataFrame:
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in POWER_COLUMNS])
        return df.select(F.lit(name).alias("dataset"), "einheit_mastr_nummer", F.inline(cells))
    return melt(solar, SOLAR.name).unionByName(melt(storage, STORAGE.name))


def power_parse_failures(solar: DataFrame, storage: DataFrame) -> DataFrame:
    """Power values present but not numbers (digits, optionally '.' and digits)."""
    return _units_long(solar, storage).filter(F.col("raw_value").isNotNull() & ~is_number(F.col("raw_value")))


def power_quantiles(solar: DataFrame, storage: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of numeric gross power per unit
    table (rank error about 1/accuracy of n), with the exact count."""
    def per(df: DataFrame, name: str) -> DataFrame:
        v = power_as_double(F.col("bruttoleistung_raw"))
        q = F.percentile_approx(v, [0.5, 0.9, 0.99], accuracy)
        return df.agg(F.count(v).alias("n"), q.alias("_q")).select(
            F.lit(name).alias("dataset"), "n",
            F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
        )
    return per(solar, SOLAR.name).unionByName(per(storage, STORAGE.name))


def capacity_growth(solar: DataFrame, storage: DataFrame) -> DataFrame:
    """Units and their gross power per unit table, postcode region (its first two digits) and
    year of commissioning, with running totals over the region's years. Units without a readable
    region or year count under NULL, and a NULL year comes first. The running totals need only
    the grouped rows, a few for each region."""
    def units(table: DataFrame, name: str) -> DataFrame:
        region = F.when(F.col("postleitzahl").rlike(r"^[0-9]{5}\z"), F.substring("postleitzahl", 1, 2))
        return table.select(F.lit(name).alias("dataset"), region.alias("region"), F.year(iso_date(F.col("inbetriebnahmedatum"))).alias("year"),
                            F.coalesce(parse_power(F.col("bruttoleistung_raw"), 3), F.lit(0)).alias("power"))

    def total(column: str) -> Column:
        return F.sum(column).over(Window.partitionBy("dataset", "region").orderBy(F.col("year").asc_nulls_first()))

    grouped = units(solar, SOLAR.name).unionByName(units(storage, STORAGE.name)).groupBy("dataset", "region", "year").agg(
        F.count("*").alias("units"), F.sum("power").cast("decimal(38,3)").alias("power"))
    return grouped.select("*", total("units").alias("units_total"), total("power").cast("decimal(38,3)").alias("power_total"))


def meter_location_clusters(points: DataFrame) -> DataFrame:
    """Connected components of the graph joining each meter to its non-empty locations.

    Min-label propagation over the edges: each location takes the smallest label of its
    meters, each meter the smallest label of its locations, then each meter the label of
    its label (pointer jumping), until nothing changes. Every round is three joins and
    two aggregations; the per-meter label table is checkpointed every round to cut the
    lineage. Labels only decrease, so the loop ends; with the jumps the number of rounds
    grows with the logarithm of a component's diameter rather than the diameter.
    Labels are meter ids, so a component's label is its smallest meter."""
    bridge = bridge_rows(points)
    edges = checkpointed(bridge.filter(F.col("sel") != "").select("melo", "sel").distinct())
    labels = checkpointed(bridge.select("melo").distinct().select("melo", F.col("melo").alias("label")))
    while True:
        loc_label = edges.join(labels, "melo").groupBy("sel").agg(F.min("label").alias("label"))
        via = edges.join(loc_label, "sel").groupBy("melo").agg(F.min("label").alias("_new"))
        stepped = labels.join(via, "melo", "left").select(
            "melo", F.least(F.col("label"), F.coalesce(F.col("_new"), F.col("label"))).alias("label")
        )
        # Pointer jumping: a label is a meter of the same component, so taking the label
        # of one's label is safe and halves the remaining distance each round.
        jump = stepped.select(F.col("melo").alias("_l"), F.col("label").alias("_ll"))
        nxt = checkpointed(stepped.join(jump, F.col("label") == F.col("_l"), "left").select(
            "melo", F.least(F.col("label"), F.coalesce(F.col("_ll"), F.col("label"))).alias("label")
        ))
        changed = nxt.join(labels.withColumnRenamed("label", "_old"), "melo") \
            .filter(F.col("label") != F.col("_old")).limit(1).count()
        labels = nxt
        if changed == 0:
            break
    loc_of = edges.join(labels, "melo").select("sel", "label").distinct()
    sizes = labels.groupBy("label").agg(F.count("*").alias("cluster_meters")).join(
        loc_of.groupBy("label").agg(F.count("*").alias("cluster_locations")), "label", "left"
    )
    return labels.join(sizes, "label").select(
        "melo", F.col("label").alias("cluster_id"), F.col("cluster_meters").cast("long"),
        F.coalesce("cluster_locations", F.lit(0)).cast("long").alias("cluster_locations"),
    )
