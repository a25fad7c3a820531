"""Links between customers, locations, connection points and units: which a load breaks or
changes, and which are stated on one side only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import ustrip
from ..specs import CONNECTION_POINTS, LOCATIONS, SOLAR, STORAGE
from .summary import metered_points

UNIT, POINT = "unit", "point"


def listed_ids(text: Column) -> Column:
    """The distinct ids in a list whose entries are separated by ',' or '|'."""
    return F.array_distinct(F.filter(F.transform(F.split(text, "[,|]"), ustrip), lambda x: x != ""))


def location_link_audit(locations: DataFrame, points: DataFrame, solar: DataFrame, storage: DataFrame) -> DataFrame:
    """Links between a location and a unit or connection point that only one side states.

    A location lists the ids of its units and points; each of those names its location. One row
    per location, kind and id: UNKNOWN_ID (listed, but no such unit or point), OTHER_LOCATION
    (listed, but it names another location or none), UNKNOWN_LOCATION (named, but no such
    location) or NOT_LISTED. Both sides meet on location and id together, so a location with a
    large share of all units spreads over all tasks."""
    location = F.col(LOCATIONS.key)
    listed = None
    for kind, column in ((UNIT, "verknuepfte_einheiten_mastr_nummern"), (POINT, "netzanschlusspunkte_mastr_nummern")):
        part = locations.select(location, F.lit(kind).alias("kind"), F.explode(listed_ids(F.col(column))).alias("linked_id"))
        listed = part if listed is None else listed.unionByName(part)
    naming = None
    for kind, spec, table in ((UNIT, SOLAR, solar), (UNIT, STORAGE, storage), (POINT, CONNECTION_POINTS, points)):
        part = table.select(F.lit(kind).alias("kind"), F.col(spec.key).alias("linked_id"), "lokation_mastr_nummer")
        naming = part if naming is None else naming.unionByName(part)
    named = naming.filter(location != "").distinct().withColumn("_named", F.lit(True))
    one_sided = listed.distinct().withColumn("_listed", F.lit(True)).join(
        named, [LOCATIONS.key, "kind", "linked_id"], "full_outer").filter(F.col("_listed").isNull() | F.col("_named").isNull())

    known_ids = naming.select("kind", "linked_id").distinct().withColumn("_known", F.lit(True))
    only_listed = one_sided.filter("_listed").join(known_ids, ["kind", "linked_id"], "left").withColumn(
        "finding", F.when(F.col("_known"), "OTHER_LOCATION").otherwise("UNKNOWN_ID"))
    known_locations = locations.select(location).distinct().withColumn("_known", F.lit(True))
    only_named = one_sided.filter("_named").join(known_locations, LOCATIONS.key, "left").withColumn(
        "finding", F.when(F.col("_known"), "NOT_LISTED").otherwise("UNKNOWN_LOCATION"))
    return only_listed.unionByName(only_named).select(LOCATIONS.key, "kind", "linked_id", "finding")


def _meter_units(codes: DataFrame, points: DataFrame, solar: DataFrame, storage: DataFrame) -> DataFrame:
    """(meteringcode, dataset, unit, power) of every unit at a location of these meters."""
    bridge = metered_points(points).filter(F.col("lokation_mastr_nummer") != "").select(
        F.col("melo").alias("meteringcode"), "lokation_mastr_nummer").distinct().join(codes, "meteringcode", "left_semi")
    units = None
    for spec, table in ((SOLAR, solar), (STORAGE, storage)):
        part = table.select(F.lit(spec.name).alias("dataset"), spec.key, "lokation_mastr_nummer", F.col("bruttoleistung_raw").alias("power"))
        units = part if units is None else units.unionByName(part)
    return bridge.join(units, "lokation_mastr_nummer").select("meteringcode", "dataset", SOLAR.key, "power")


def customer_unit_changes(customers: DataFrame, before: tuple[DataFrame, DataFrame, DataFrame],
                          after: tuple[DataFrame, DataFrame, DataFrame]) -> DataFrame:
    """Units that a customer gains (ADDED), loses (REMOVED) or has with another power (POWER)
    between two states of the connection points, solar and storage units.

    States are compared per meter, for meters that some customer has; customers join the changes
    only, so a meter of many customers is compared once."""
    coded = customers.filter(F.col("meteringcode").isNotNull()).select("crm_customer_id", "meteringcode").distinct()
    codes = coded.select("meteringcode").distinct()
    old = _meter_units(codes, *before).withColumnRenamed("power", "power_before").withColumn("_old", F.lit(True))
    new = _meter_units(codes, *after).withColumnRenamed("power", "power_after").withColumn("_new", F.lit(True))
    power = [F.coalesce(F.col(c), F.lit("")) for c in ("power_before", "power_after")]
    change = F.when(F.col("_old").isNull(), "ADDED").when(F.col("_new").isNull(), "REMOVED").when(power[0] != power[1], "POWER")
    changes = old.join(new, ["meteringcode", "dataset", SOLAR.key], "full_outer").withColumn("change", change).filter(
        F.col("change").isNotNull())
    return changes.join(coded, "meteringcode").select(
        "crm_customer_id", "meteringcode", "dataset", SOLAR.key, "change", "power_before", "power_after")
