"""wattmesh: load energy-unit register exports with Spark, keep current-state tables,
roll solar and storage units up to metering points, and match a customer register
against them.

Every operator is a DataFrame-to-DataFrame function; the composite jobs in
``wattmesh.plans`` add the writes (stage, current tables, summary, views, ledger).
"""

__all__ = ["specs"]
