"""Loads and repairs for exports that arrive damaged or too late.

``load_with_quarantine`` loads what can be read of an export and keeps the rest aside, with the
reason. ``restore_newest`` undoes what a late file of an older export did to current rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.normalize import mapped_records, require_key, sorted_out_records
from ..operators.upsert import overwritten_rows, record_outcomes, with_restored
from ..session import checkpointed
from .refresh import RefreshOptions, RegisterState, first_files, new_run_id, run_load, utc_now

#: Records set aside by all runs: record_id, dataset, export_date, source_file, reason,
#: record_xml and the run_id.
QUARANTINE_TABLE = "quarantine"


def _set_aside(state: RegisterState, rows: DataFrame, run_id: str) -> None:
    """Adds a run's unreadable rows to the quarantine table; a run repeated replaces its own."""
    aside = rows.filter(F.col("reason").isNotNull()).select(
        "record_id", "dataset", "export_date", "source_file", "reason", "record_xml", F.lit(run_id).alias("run_id"))
    if state.store.exists(QUARANTINE_TABLE):
        aside = aside.unionByName(state.store.read(QUARANTINE_TABLE).filter(F.col("run_id") != F.lit(run_id)))
    state.store.write(QUARANTINE_TABLE, aside)


def load_with_quarantine(state: RegisterState, records: DataFrame, *, export_date: str, run_id: str | None = None,
                         run_time: dt.datetime | None = None, customers: DataFrame | None = None,
                         options: RefreshOptions | None = None) -> DataFrame:
    """``refresh`` for an export with damaged records: they and those without a key go to the
    quarantine table, the others are merged. A key whose records are all damaged keeps its
    current row. Returns every record of the export with its outcome (``record_outcomes``)."""
    run_time = run_time or utc_now()
    run_id = run_id or new_run_id(run_time)
    options = options or RefreshOptions()
    seen: list[DataFrame] = []

    def readable() -> DataFrame:
        own = first_files(records.filter(F.col("export_date") == F.lit(export_date)), options.max_files_per_dataset, state.datasets)
        rows = checkpointed(sorted_out_records(own, state.datasets))  # parsed once for the merge, the quarantine and the outcomes
        state.prepare()
        _set_aside(state, rows, run_id)
        seen.extend([rows, state.current_rows()])  # versions are never overwritten, so this stays the state before the load
        return rows.filter(F.col("reason").isNull()).drop("reason", "record_xml")

    run_load(state, readable, export_date, run_id=run_id, run_time=run_time, customers=customers, options=options)
    return record_outcomes(*seen)


def restore_newest(state: RegisterState, records: DataFrame, *, run_id: str | None = None,
                   run_time: dt.datetime | None = None, delivered: DataFrame | None = None) -> DataFrame:
    """Finds the current rows that a late file of an older export has overwritten, writes their
    newest delivery back, and returns them (``overwritten_rows`` without the values). Of a table
    in several buckets only those with such rows are rewritten. A second repair finds nothing.
    ``delivered`` are the records' keyed rows, when they have been parsed before."""
    run_time = run_time or utc_now()
    run_id = run_id or new_run_id(run_time)
    if delivered is None:
        delivered = require_key(mapped_records(records, datasets=state.datasets))
    found = checkpointed(overwritten_rows(state.current_rows(), delivered))
    for spec in state.datasets:
        table, buckets = state.table(spec), state.table(spec).buckets
        if buckets > 1:
            place = table.bucket_of(F.col("key"), buckets)
            touched = [r[0] for r in found.filter(F.col("dataset") == F.lit(spec.name)).select(place).distinct().collect()]
            if touched:
                table.rewrite(with_restored(state.current(spec, touched), found, spec, run_id, run_time), touched)
        else:
            current = state.current(spec)
            table.write(with_restored(current, found, spec, run_id, run_time), current.count())
    return found.drop("values")
