"""Routing landed records to datasets and mapping them to register columns.

A landed record is one row of XML text with its export date and source file. Its
dataset follows from the file name; its register values from the record's direct
children: a repeated tag folds into one pipe-joined value, and a column takes the first
of its tag spellings whose folded value is non-empty. The fingerprint hashes the chosen
values in column order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.hashing import UNIT_SEPARATOR, record_hash
from ..functions.xml import xml_children
from ..specs import DATASETS, DatasetSpec, tags_of

# ---------------------------------------------------------------- routing


def dataset_of(file_name: Column, datasets: Sequence[DatasetSpec] = DATASETS) -> Column:
    """Dataset of a file base name: '.xml' in any case, prefix in exact case; else NULL."""
    is_xml = F.lower(file_name).endswith(".xml")
    expr = None
    for spec in datasets:
        cond = is_xml & file_name.startswith(spec.file_prefix)
        expr = F.when(cond, F.lit(spec.name)) if expr is None else expr.when(cond, F.lit(spec.name))
    return expr


def route(records: DataFrame, datasets: Sequence[DatasetSpec] = DATASETS) -> DataFrame:
    """Landed records of the given datasets, with a ``dataset`` column.

    The prefix test is a plain ``startswith`` on ``source_file`` so it reaches the
    Parquet scan as a pushed filter."""
    prefix_filter = None
    for spec in datasets:
        cond = F.col("source_file").startswith(spec.file_prefix)
        prefix_filter = cond if prefix_filter is None else prefix_filter | cond
    return records.filter(prefix_filter).withColumn(
        "dataset", dataset_of(F.col("source_file"), datasets)
    ).filter(F.col("dataset").isNotNull())


# ---------------------------------------------------------------- children


def tag_texts(children: Column, tag: str) -> Column:
    """Texts of every child with this local name, in document order."""
    return F.transform(F.filter(children, lambda c: c["tag"] == F.lit(tag)), lambda c: c["text"])


def fold(texts: Column) -> Column:
    """Join with '|': the first text always, a later one only when non-empty."""
    return F.array_join(F.filter(texts, lambda x, i: (i == 0) | (x != F.lit(""))), "|")


def folded(children: Column, tag: str) -> Column:
    """The folded value of a tag; '' when the tag is absent."""
    return fold(tag_texts(children, tag))


def pick(children: Column, tags: Sequence[str]) -> Column:
    """First non-empty folded value among the spellings, else NULL."""
    return F.coalesce(*[F.nullif(folded(children, t), F.lit("")) for t in tags])


def picked_tag(children: Column, tags: Sequence[str]) -> Column:
    """The spelling that ``pick`` takes its value from, NULL when none has one."""
    return F.coalesce(*[F.when(folded(children, t) != F.lit(""), F.lit(t)) for t in tags])


def with_children(records: DataFrame, wanted: frozenset[str] | None = None, damaged_as_null: bool = False) -> DataFrame:
    """Adds ``children``: the parsed direct children of ``record_xml``, or those of the
    ``wanted`` tags only."""
    return records.withColumn("children", xml_children(F.col("record_xml"), wanted, damaged_as_null))


# ---------------------------------------------------------------- mapping


def map_children(parsed: DataFrame, spec: DatasetSpec, keep: Sequence[str]) -> DataFrame:
    """Register columns and record_hash of one dataset's rows from their parsed
    ``children``; ``keep`` lists the input columns carried along."""
    values = [pick(F.col("children"), f.tags).alias(f.column) for f in spec.fields]
    mapped = parsed.select(*keep, *values)
    return mapped.withColumn("record_hash", record_hash([F.col(c) for c in spec.columns]))


def map_dataset(records: DataFrame, spec: DatasetSpec, extra: Sequence[str] = ()) -> DataFrame:
    """One row per landed record of the dataset, keyless ones included: record_id,
    export_date, source_file, the ``extra`` input columns, the register columns and
    record_hash."""
    keep = ["record_id", "export_date", "source_file", *extra]
    parsed = with_children(route(records, [spec]).select(*keep, "record_xml"), tags_of(spec))
    return map_children(parsed, spec, keep)


def _per_dataset(exprs: dict[str, Column]) -> Column:
    out = None
    for name, e in exprs.items():
        cond = F.col("dataset") == F.lit(name)
        out = F.when(cond, e) if out is None else out.when(cond, e)
    return out


def key_values_hash(parsed: DataFrame, keep: Sequence[str], datasets: Sequence[DatasetSpec] = DATASETS) -> DataFrame:
    """``key``, ``values`` (register values after the key, in column order) and
    ``record_hash`` of parsed rows of any of the datasets (by their ``dataset``
    column), carrying the ``keep`` columns."""
    ch = F.col("children")
    key = _per_dataset({s.name: pick(ch, s.fields[0].tags) for s in datasets})
    values = _per_dataset({s.name: F.array(*[pick(ch, f.tags) for f in s.fields[1:]]) for s in datasets})
    picked = parsed.select(*keep, key.alias("key"), values.alias("values"))
    every = F.concat(F.array(F.col("key")), F.col("values"))
    return picked.withColumn(
        "record_hash", F.sha2(F.concat_ws(UNIT_SEPARATOR, F.transform(every, lambda v: F.coalesce(v, F.lit("")))), 256)
    )


def mapped_records(records: DataFrame, extra: Sequence[str] = (), datasets: Sequence[DatasetSpec] = DATASETS) -> DataFrame:
    """All datasets in one pass over the records, each record parsed once:
    record_id, export_date, source_file, dataset, the ``extra`` input columns, key,
    ``values`` and record_hash. ``unpack`` turns one dataset's rows back into its
    columns."""
    keep = ["record_id", "export_date", "source_file", "dataset", *extra]
    return key_values_hash(with_children(route(records, datasets).select(*keep, "record_xml"), tags_of(*datasets)), keep, datasets)


def sorted_out_records(records: DataFrame, datasets: Sequence[DatasetSpec] = DATASETS) -> DataFrame:
    """``mapped_records`` that lets damaged records pass, with two more columns: ``reason`` why
    a record can't be loaded (DAMAGED when it is not well-formed XML, MISSING_KEY) and, for
    these alone, its text as ``record_xml``."""
    keep = ["record_id", "export_date", "source_file", "dataset", "record_xml"]
    parsed = with_children(route(records, datasets).select(*keep), tags_of(*datasets), damaged_as_null=True)
    parsed = parsed.withColumn("damaged", F.col("children").isNull())
    mapped = key_values_hash(parsed, [*keep, "damaged"], datasets)
    reason = F.when(F.col("damaged"), "DAMAGED").when(F.col("key").isNull(), "MISSING_KEY")
    return mapped.withColumn("reason", reason).withColumn(
        "record_xml", F.when(F.col("reason").isNotNull(), F.col("record_xml"))).drop("damaged")


def keyed_records(records: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """``mapped_records`` without the register values: record_id, export_date,
    source_file, dataset, the ``extra`` columns, key and record_hash."""
    return mapped_records(records, extra).drop("values")


def unpack(mapped: DataFrame, spec: DatasetSpec, keep: Sequence[str]) -> DataFrame:
    """One dataset's rows of ``mapped_records`` with its register values as columns."""
    return mapped.filter(F.col("dataset") == F.lit(spec.name)).select(
        *keep, *[F.col("values")[i].alias(c) for i, c in enumerate(spec.value_columns)]
    )


def require_key(keyed: DataFrame) -> DataFrame:
    """Drops rows whose key is missing (NULL; blank keys are NULL after stripping)."""
    return keyed.filter(F.col("key").isNotNull())


def load_stats(keyed: DataFrame) -> DataFrame:
    """Kept and skipped-for-missing-key rows per export, dataset and file."""
    return keyed.groupBy("export_date", "dataset", "source_file").agg(
        F.count("key").alias("kept_rows"),
        F.count_if(F.col("key").isNull()).alias("skipped_missing_key"),
    )


def alias_choices(records: DataFrame) -> DataFrame:
    """One row per landed record and register column: the chosen value and the tag
    spelling that supplied it."""
    parsed = with_children(route(records).select("record_id", "dataset", "record_xml"), tags_of(*DATASETS))
    ch = F.col("children")
    per = _per_dataset(
        {
            s.name: F.array(
                *[
                    F.struct(
                        F.lit(f.column).alias("column_name"),
                        pick(ch, f.tags).alias("value"),
                        picked_tag(ch, f.tags).alias("source_tag"),
                    )
                    for f in s.fields
                ]
            )
            for s in DATASETS
        }
    )
    return parsed.select("record_id", "dataset", F.inline(per))


def grouped_children(ch: Column) -> Column:
    """Per distinct tag (first-seen order): tag, occurrence count, folded value and
    number of empty occurrences."""
    tags = F.array_distinct(F.transform(ch, lambda c: c["tag"]))
    return F.transform(
        tags,
        lambda t: F.struct(
            t.alias("tag"),
            F.size(F.filter(ch, lambda c: c["tag"] == t)).alias("occurrences"),
            fold(F.transform(F.filter(ch, lambda c: c["tag"] == t), lambda c: c["text"])).alias("folded"),
            F.size(F.filter(ch, lambda c: (c["tag"] == t) & (c["text"] == F.lit("")))).alias("empty_occurrences"),
        ),
    )


def tag_groups(records: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """One row per landed record of the four datasets and distinct child tag."""
    parsed = with_children(route(records).select("record_id", "dataset", *extra, "record_xml"))
    return parsed.select("record_id", "dataset", *extra, F.inline(grouped_children(F.col("children"))))


def fold_repeated(records: DataFrame) -> DataFrame:
    """Tags occurring two or more times in a record, with their folded value."""
    return (
        tag_groups(records)
        .filter(F.col("occurrences") >= 2)
        .select("record_id", "dataset", "tag", F.col("occurrences").cast("int"), "folded")
    )


def tag_census(records: DataFrame) -> DataFrame:
    """Per dataset, export and tag spelling: records carrying it, occurrences, and
    occurrences whose stripped text is empty."""
    return tag_groups(records, extra=["export_date"]).groupBy("dataset", "export_date", "tag").agg(
        F.count("*").alias("records"),
        F.sum("occurrences").cast("bigint").alias("occurrences"),
        F.sum("empty_occurrences").cast("bigint").alias("empty_occurrences"),
    )
