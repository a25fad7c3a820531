"""Staging one export and merging it into a current table (SCD type 1).

The current table has one row per key. A merge is a full outer join of the current
table with the surviving staged row per key; each output column is picked from one
side by a change predicate, and the result is written as a new table state. Nothing is
ever deleted.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from ..functions.hashing import hash_differs
from ..specs import DATASETS, DatasetSpec
from .normalize import map_dataset


def stage_rows(records: DataFrame, spec: DatasetSpec, export_date: str, run_id: str | None) -> DataFrame:
    """The export's mapped rows of one dataset, keyless rows included (``key`` NULL),
    stamped with the run id: record_id, dataset, key, source_file, export_date, run_id,
    record_hash and the register values."""
    mapped = map_dataset(records.filter(F.col("export_date") == F.lit(export_date)), spec)
    return mapped.select(
        "record_id",
        F.lit(spec.name).alias("dataset"),
        F.col(spec.key).alias("key"),
        "source_file",
        F.lit(export_date).alias("export_date"),
        F.lit(run_id).cast("string").alias("run_id"),
        "record_hash",
        *spec.value_columns,
    )


def survivor_order() -> list[Column]:
    """Which staged row of a key survives: greatest file name, then fingerprint, then id."""
    return [F.col("source_file").desc(), F.col("record_hash").desc(), F.col("record_id").desc()]


def latest_per_key(stage: DataFrame, by: str | Sequence[str] = "key") -> DataFrame:
    """One staged row per key (or per ``by`` columns): greatest source_file in text
    order (so '_9.xml' beats '_10.xml'), then greatest record_hash, then greatest
    record_id. Planned as a top-1 per key, limited on each map task before the shuffle."""
    cols = [by] if isinstance(by, str) else list(by)
    w = Window.partitionBy(*cols).orderBy(*survivor_order())
    return stage.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def with_spec_columns(table: DataFrame, spec: DatasetSpec) -> DataFrame:
    """A current table with every column of its spec, missing ones NULL, followed by any
    others it holds. Names are compared without regard to case."""
    have = {c.lower() for c in table.columns}
    wanted = spec.current_schema().fields
    known = {f.name.lower() for f in wanted}
    return table.select(
        *[(F.col(f.name) if f.name.lower() in have else F.lit(None).cast(f.dataType)).alias(f.name) for f in wanted],
        *[F.col(f"`{c}`") for c in table.columns if c.lower() not in known],
    )


def upsert(
    current: DataFrame,
    winners: DataFrame,
    spec: DatasetSpec,
    export_date: str,
    run_id: str,
    run_time: dt.datetime | Column,
    *,
    touch_unchanged: bool = False,
    observation: Observation | None = None,
) -> DataFrame:
    """Merges the surviving staged rows (``key`` plus the register values, record_hash
    and source_file) into the current table. New keys are inserted with both
    timestamps; a key whose hash differs (NULL as '') takes every staged value, the new
    lineage and the update time; with ``touch_unchanged`` every matched key does.
    Unstaged keys and unchanged keys keep their row. Returns the table in its schema;
    columns that the spec lacks stay as they are, those that the table lacks are added.

    With an ``observation``, the write of the result also yields the merge counts
    (distinct_keys, inserted, updated, unchanged, untouched), with no extra pass."""
    key = spec.key
    t = run_time if isinstance(run_time, Column) else F.lit(run_time)
    current = with_spec_columns(current, spec)
    others = [F.col(f"`{c}`") for c in current.columns[len(spec.current_columns):]]
    cur = current.withColumn("_in_cur", F.lit(True))
    stg = winners.select(
        F.col("key").alias(key),
        F.col("record_hash").alias("_s_record_hash"),
        F.col("source_file").alias("_s_source_file"),
        *[F.col(c).alias(f"_s_{c}") for c in spec.value_columns],
        F.lit(True).alias("_in_stg"),
    )
    j = cur.join(stg, key, "full_outer")
    in_cur = F.col("_in_cur").isNotNull()
    in_stg = F.col("_in_stg").isNotNull()
    changed = F.lit(True) if touch_unchanged else hash_differs(F.col("record_hash"), F.col("_s_record_hash"))
    take = in_stg & (~in_cur | changed)
    if observation is not None:
        differs = hash_differs(F.col("record_hash"), F.col("_s_record_hash"))
        j = j.observe(
            observation,
            F.count_if(in_stg).alias("distinct_keys"),
            F.count_if(in_stg & ~in_cur).alias("inserted"),
            F.count_if(in_stg & in_cur & differs).alias("updated"),
            F.count_if(in_stg & in_cur & ~differs).alias("unchanged"),
            F.count_if(~in_stg).alias("untouched"),
        )

    def pick(c: str, staged: Column) -> Column:
        return F.when(take, staged).otherwise(F.col(c)).alias(c)

    out = {
        key: F.col(key),
        "record_hash": pick("record_hash", F.col("_s_record_hash")),
        "export_date": pick("export_date", F.lit(export_date)),
        "source_file": pick("source_file", F.col("_s_source_file")),
        "run_id": pick("run_id", F.lit(run_id)),
        "created_at_utc": F.when(in_cur, F.col("created_at_utc")).otherwise(t).cast("timestamp").alias("created_at_utc"),
        "updated_at_utc": pick("updated_at_utc", t).cast("timestamp").alias("updated_at_utc"),
    }
    for c in spec.value_columns:
        out[c] = pick(c, F.col(f"_s_{c}"))
    return j.select(*[out[c] for c in spec.current_columns], *others)


def merge_counts(current: DataFrame, winners: DataFrame, bucket: Column) -> DataFrame:
    """What merging the surviving staged rows will do in each ``bucket`` (an expression over
    ``key``): distinct_keys, inserted, updated, unchanged and untouched. ``current`` needs key
    and record_hash only."""
    staged = winners.select("key", F.col("record_hash").alias("_staged_hash"), F.lit(True).alias("_staged"))
    both = current.withColumn("_stored", F.lit(True)).join(staged, "key", "full_outer")
    stored, arrived = F.col("_stored").isNotNull(), F.col("_staged").isNotNull()
    differs = hash_differs(F.col("record_hash"), F.col("_staged_hash"))
    return both.groupBy(bucket.alias("bucket")).agg(
        F.count_if(arrived).alias("distinct_keys"),
        F.count_if(arrived & ~stored).alias("inserted"),
        F.count_if(arrived & stored & differs).alias("updated"),
        F.count_if(arrived & stored & ~differs).alias("unchanged"),
        F.count_if(~arrived).alias("untouched"),
    )


def current_keys(current: dict[str, DataFrame], with_values: bool = False) -> DataFrame:
    """The current tables of the given datasets (name to table) as one table of dataset,
    key, record_hash and export_date, plus ``values`` (register values after the key, in column
    order) when asked."""
    out = None
    for spec in DATASETS:
        if spec.name not in current:
            continue
        cols = [F.lit(spec.name).alias("dataset"), F.col(spec.key).alias("key"), "record_hash", "export_date"]
        if with_values:
            cols.append(F.array(*[F.col(c) for c in spec.value_columns]).alias("values"))
        part = current[spec.name].select(*cols)
        out = part if out is None else out.unionByName(part)
    return out


def change_classification(current: DataFrame, stage: DataFrame) -> DataFrame:
    """Every (dataset, key) of the current tables (``current_keys``) or the stage: NEW,
    ABSENT, CHANGED or UNCHANGED, with both hashes and the number of staged rows of the
    key. The surviving staged hash and the row count come from one partial aggregate."""
    cur = current.select("dataset", "key", F.col("record_hash").alias("current_hash"), F.lit(True).alias("_c"))
    survivor = F.max(F.struct("source_file", "record_hash"))
    stg = (
        stage.groupBy("dataset", "key").agg(F.count("*").alias("staged_rows"), survivor.alias("_kept"))
        .select("dataset", "key", F.col("_kept.record_hash").alias("staged_hash"), "staged_rows", F.lit(True).alias("_s"))
    )
    j = cur.join(stg, ["dataset", "key"], "full_outer")
    status = (
        F.when(F.col("_c").isNull(), "NEW")
        .when(F.col("_s").isNull(), "ABSENT")
        .when(hash_differs(F.col("current_hash"), F.col("staged_hash")), "CHANGED")
        .otherwise("UNCHANGED")
    )
    return j.select(
        "dataset", "key", status.alias("status"), "current_hash", "staged_hash",
        F.coalesce(F.col("staged_rows"), F.lit(0)).cast("long").alias("staged_rows"),
    )


def changed_fields(current: DataFrame, stage: DataFrame) -> DataFrame:
    """For keys whose surviving staged row changes the fingerprint, one row per register
    column whose value differs (NULL and '' equal, otherwise exact). ``current`` is
    ``current_keys(..., with_values=True)``; ``stage`` has dataset, key, source_file,
    record_hash, record_id and values."""
    w = Window.partitionBy("dataset", "key").orderBy(*survivor_order())
    winners = stage.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).select(
        "dataset", "key", F.col("record_hash").alias("_s_hash"), F.col("values").alias("_s_values")
    )
    names = None
    for spec in DATASETS:
        cond = F.col("dataset") == F.lit(spec.name)
        arr = F.array(*[F.lit(c) for c in spec.value_columns])
        names = F.when(cond, arr) if names is None else names.when(cond, arr)
    j = current.join(winners, ["dataset", "key"], "inner").filter(hash_differs(F.col("record_hash"), F.col("_s_hash")))
    cells = F.arrays_zip(names.alias("column_name"), F.col("values").alias("old_value"), F.col("_s_values").alias("new_value"))
    return (
        j.select("dataset", "key", F.inline(cells))
        .filter(F.coalesce(F.col("old_value"), F.lit("")) != F.coalesce(F.col("new_value"), F.lit("")))
        .select("dataset", "key", "column_name", "old_value", "new_value")
    )


def record_outcomes(rows: DataFrame, before: DataFrame) -> DataFrame:
    """What a load does with each record: one row per row of ``rows`` (record_id, dataset, key,
    source_file, record_hash, ``reason`` it was set aside or NULL), given dataset, key and
    record_hash ``before`` the load.

    A record set aside has its reason as outcome. Of a key's others the surviving one says what
    became of the key (INSERTED, UPDATED or UNCHANGED), the rest are SUPERSEDED; of equal
    records the one with the smallest record_id survives."""
    aside = rows.filter(F.col("reason").isNotNull()).select(
        "record_id", "dataset", F.lit(None).cast("string").alias("key"), F.col("reason").alias("outcome"))
    first = Window.partitionBy("dataset", "key").orderBy(*survivor_order()[:2], "record_id")
    ranked = rows.filter(F.col("reason").isNull()).select(
        "record_id", "dataset", "key", F.col("record_hash").alias("_new"), (F.row_number().over(first) == 1).alias("_survives"))
    stored = before.select("dataset", "key", "record_hash", F.lit(True).alias("_stored"))
    outcome = (F.when(~F.col("_survives"), "SUPERSEDED").when(F.col("_stored").isNull(), "INSERTED")
               .when(hash_differs(F.col("record_hash"), F.col("_new")), "UPDATED").otherwise("UNCHANGED"))
    merged = ranked.join(stored, ["dataset", "key"], "left").select("record_id", "dataset", "key", outcome.alias("outcome"))
    return merged.unionByName(aside)


def overwritten_rows(current: DataFrame, delivered: DataFrame) -> DataFrame:
    """Current rows (``current_keys`` with source_file) that an older export has overwritten:
    one row per dataset and key whose newest delivery is of a later export and differs.

    ``delivered`` holds every delivery (dataset, key, export_date, source_file, record_hash,
    values). A key's newest delivery is the surviving row of its greatest export date, found by
    a partial aggregate, so a key delivered very often is one row a task before the shuffle."""
    newest = delivered.groupBy("dataset", "key").agg(
        F.max(F.struct("export_date", "source_file", "record_hash", "values")).alias("newest"))
    both = current.join(newest, ["dataset", "key"])
    return both.filter((F.col("export_date") < F.col("newest.export_date"))
                       & hash_differs(F.col("record_hash"), F.col("newest.record_hash"))).select(
        "dataset", "key", F.col("record_hash").alias("found_hash"), F.col("export_date").alias("found_export_date"),
        F.col("source_file").alias("found_file"), F.col("newest.record_hash").alias("restored_hash"),
        F.col("newest.export_date").alias("restored_export_date"), F.col("newest.source_file").alias("restored_file"),
        F.col("newest.values").alias("values"))


def with_restored(current: DataFrame, overwritten: DataFrame, spec: DatasetSpec, run_id: str, run_time: dt.datetime) -> DataFrame:
    """A current table in which the dataset's ``overwritten_rows`` hold their newest delivery
    again, stamped with the repair's run id and time. Creation times and all other rows stay."""
    newest = overwritten.filter(F.col("dataset") == F.lit(spec.name)).select(
        F.col("key").alias(spec.key), F.lit(True).alias("_restored"), "restored_hash", "restored_export_date", "restored_file",
        F.col("values").alias("_values"))
    fresh = {"record_hash": F.col("restored_hash"), "export_date": F.col("restored_export_date"), "source_file": F.col("restored_file"),
             "run_id": F.lit(run_id), "updated_at_utc": F.lit(run_time).cast("timestamp")}
    fresh |= {c: F.col("_values")[i] for i, c in enumerate(spec.value_columns)}
    both = current.join(newest, spec.key, "left")
    return both.select(*[F.when(F.col("_restored"), fresh[c]).otherwise(F.col(c)).alias(c) if c in fresh else F.col(f"`{c}`")
                         for c in current.columns])


def duplicate_keys(stage: DataFrame) -> DataFrame:
    """Keys staged two or more times per export and dataset: row count, files, distinct
    hashes and the copy ``latest_per_key`` keeps."""
    win = F.max(F.struct("source_file", "record_hash"))
    return (
        stage.groupBy("export_date", "dataset", "key")
        .agg(
            F.count("*").alias("rows"),
            F.array_sort(F.collect_set("source_file")).alias("files"),
            F.count_distinct("record_hash").alias("distinct_hashes"),
            win.alias("_w"),
        )
        .filter(F.col("rows") >= 2)
        .select(
            "export_date", "dataset", "key", "rows", "files", "distinct_hashes",
            F.col("_w.source_file").alias("winning_file"), F.col("_w.record_hash").alias("winning_hash"),
        )
    )


def apply_in_order(
    current: DataFrame,
    staged: DataFrame,
    spec: DatasetSpec,
    order_col: str,
    run_id: Column,
    run_time: Column,
) -> DataFrame:
    """Applies several staged groups in ``order_col`` order in one pass, with the
    result of merging them one after another per ``upsert``.

    ``staged`` holds the surviving row per key and group (``key``, ``order_col``,
    export_date, source_file, record_hash, register values); ``run_id`` and
    ``run_time`` are expressions over the group. A group's row changes the state only
    when its hash differs from the state before it, which is the previous group's hash
    for the key (or the current one). So per key the final row comes from the last
    group whose hash differs from its predecessor's; the creation time is the current
    one, or the time of the key's first group."""
    key = spec.key
    current = with_spec_columns(current, spec)
    others = current.columns[len(spec.current_columns):]
    base = current.select(
        F.col(key).alias("key"), F.lit(None).cast(staged.schema[order_col].dataType).alias(order_col),
        F.lit(0).alias("_origin"), "record_hash", "export_date", "source_file", "run_id",
        "created_at_utc", "updated_at_utc", *spec.value_columns, *[F.col(f"`{c}`") for c in others],
    )
    grp = staged.select(
        "key", order_col, F.lit(1).alias("_origin"), "record_hash", "export_date", "source_file",
        run_id.alias("run_id"), run_time.cast("timestamp").alias("created_at_utc"),
        run_time.cast("timestamp").alias("updated_at_utc"), *spec.value_columns,
    )
    seq = base.unionByName(grp, allowMissingColumns=True)
    w = Window.partitionBy("key").orderBy(F.col("_origin"), F.col(order_col))
    prev = F.lag("record_hash").over(w)
    seq = seq.withColumn(
        "_changes", (F.col("_origin") == 0) | F.lag("_origin").over(w).isNull() | hash_differs(F.col("record_hash"), prev)
    )
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    seq = seq.withColumns({"_first_created": F.first("created_at_utc").over(whole)}
                          | {c: F.first(f"`{c}`").over(whole) for c in others})
    last_change = Window.partitionBy("key").orderBy(F.col("_origin").desc(), F.col(order_col).desc())
    picked = (
        seq.filter("_changes")
        .withColumn("_rn", F.row_number().over(last_change))
        .filter(F.col("_rn") == 1)
    )
    return picked.select(
        F.col("key").alias(key), "record_hash", "export_date", "source_file", "run_id",
        F.col("_first_created").alias("created_at_utc"), "updated_at_utc", *spec.value_columns,
        *[F.col(f"`{c}`") for c in others],
    ).select(*spec.current_columns, *[F.col(f"`{c}`") for c in others])
