"""Publishing to a metastore catalog: table versions as external tables, persistent
views over them, and schema evolution with ``ALTER TABLE``.

Each committed version of a table (see ``TableStore``) is registered as an external
Parquet table, re-pointed with ``ALTER TABLE ... SET LOCATION`` when a new version is
written, so readers of the catalog table and of views over it always see the latest
committed state. Persistent views may refer only to catalog objects, so the customer
match and unmetered-points views are SQL over the catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..operators.matching import MATCH_COLUMNS, PRESENCE_SQL, STATUS_SQL, SUMMARY_COLUMNS, UNITS_SQL
from ..specs import CUSTOMER_COLUMNS

REPORT_SCHEMA = "table_name string, column_name string, data_type string, action string"


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def register_version(spark: SparkSession, table: str, path: str) -> None:
    """Points the external table ``table`` (``db.name``) at a committed version folder,
    creating it on first use."""
    location = path.replace("'", "\\'")
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {_quote(table)} SET LOCATION '{location}'")
        spark.sql(f"REFRESH TABLE {_quote(table)}")
    else:
        spark.sql(f"CREATE TABLE {_quote(table)} USING parquet LOCATION '{location}'")


def customer_match_view_sql(summary_table: str, points_table: str, customer_table: str) -> str:
    """The customer match as SQL over catalog tables: every customer row with the stored
    summary row of its exact code, the live presence flags and the match status."""
    flags = ", ".join(f"{sql} AS {flag}" for flag, sql in PRESENCE_SQL.items())
    columns = [f"c.{c}" for c in CUSTOMER_COLUMNS] + [f"s.{c}" for c in SUMMARY_COLUMNS]
    columns += [f"coalesce(p.{flag}, 0) AS {flag}" for flag in PRESENCE_SQL] + [f"{UNITS_SQL} AS units"]
    return f"""
WITH presence AS (SELECT melo, {flags} FROM {_quote(points_table)} WHERE trim(melo) <> '' GROUP BY melo),
matched AS (
  SELECT {", ".join(columns)}
  FROM {_quote(customer_table)} c
  LEFT JOIN {_quote(summary_table)} s ON c.meteringcode = s.melo
  LEFT JOIN presence p ON c.meteringcode = p.melo
)
SELECT {", ".join(MATCH_COLUMNS[:-1])}, {STATUS_SQL} AS {MATCH_COLUMNS[-1]} FROM matched
"""


def unmetered_view_sql(points_table: str) -> str:
    """Distinct (location, point) of connection points without a meter, over a catalog table."""
    return f"""
SELECT DISTINCT lokation_mastr_nummer AS sel, netzanschlusspunkt_mastr_nummer AS san
FROM {_quote(points_table)}
WHERE melo IS NULL OR trim(melo) = ''
"""


def publish_views(spark: SparkSession, database: str, summary_table: str, points_table: str,
                  customer_table: str | None) -> list[str]:
    """Creates or replaces the persistent views; returns their names."""
    views = []
    if customer_table is not None:
        name = f"{database}.vw_customer_mastr_match"
        spark.sql(f"CREATE OR REPLACE VIEW {_quote(name)} AS {customer_match_view_sql(summary_table, points_table, customer_table)}")
        views.append(name)
    name = f"{database}.vw_mastr_sel_without_melo"
    spark.sql(f"CREATE OR REPLACE VIEW {_quote(name)} AS {unmetered_view_sql(points_table)}")
    views.append(name)
    return views


def evolve_catalog_table(spark: SparkSession, table: str, target: T.StructType, location: str | None = None) -> DataFrame:
    """Creates ``table`` with the target schema when it is missing (external at
    ``location`` when given), or adds the target columns it lacks with ``ALTER TABLE
    ... ADD COLUMNS``, comparing names case-insensitively. Existing columns are never
    dropped, renamed or retyped. Returns what was done per column."""
    if not spark.catalog.tableExists(table):
        writer = spark.createDataFrame([], target).write.format("parquet")
        if location is not None:
            writer = writer.option("path", location)
        writer.saveAsTable(table)
        rows = [(table, f.name, f.dataType.simpleString(), "created") for f in target.fields]
        return spark.createDataFrame(rows, REPORT_SCHEMA)
    existing = spark.table(table).schema
    have = {f.name.lower() for f in existing.fields}
    missing = [f for f in target.fields if f.name.lower() not in have]
    if missing:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in missing)
        spark.sql(f"ALTER TABLE {_quote(table)} ADD COLUMNS ({cols})")
    rows = [(table, f.name, f.dataType.simpleString(), "kept") for f in existing.fields]
    rows += [(table, f.name, f.dataType.simpleString(), "added") for f in missing]
    return spark.createDataFrame(rows, REPORT_SCHEMA)
