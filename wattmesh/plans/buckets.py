"""Tables kept in buckets by their key, so that a merge rewrites only what changes.

A version of the table is a short list: which folder holds each bucket. A merge writes the
buckets that change to new folders and names the old ones for the rest; committing the list
makes the new state visible as a whole. Readers of an earlier version are not disturbed."""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .store import TableStore

#: Rows that a bucket is meant to hold. A table with fewer has one bucket.
BUCKET_ROWS = 1_000_000
#: Rows of a bucket that one task is meant to write, as a file of their own.
FILE_ROWS = 100_000
LIST_SCHEMA = "bucket int, buckets int, folder string, columns string"


class BucketedTable:
    """One table of a store, in buckets by the hash of its ``key`` column."""

    def __init__(self, store: TableStore, name: str, key: str, bucket_rows: int = BUCKET_ROWS) -> None:
        self.store, self.name, self.key, self.bucket_rows = store, name, key, bucket_rows
        self._versions: list[set[str]] = []

    def exists(self) -> bool:
        return self.store.exists(self.name)

    def _list(self) -> list:
        """The committed version's buckets: one row each, at least one for an empty table."""
        return self.store.read(self.name).collect() if self.exists() else []

    @property
    def buckets(self) -> int:
        """How many buckets the table is split into; 0 before it is first written."""
        listed = self._list()
        return listed[0]["buckets"] if listed else 0

    def folders(self) -> dict[int, str]:
        return {r["bucket"]: r["folder"] for r in self._list() if r["folder"] is not None}

    def bucket_of(self, key: Column, buckets: int) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")

    def read(self, only: Collection[int] | None = None) -> DataFrame:
        """The table's rows, or those of some buckets."""
        listed = self._list()
        schema = T.StructType.fromJson(json.loads(listed[0]["columns"]))
        paths = [r["folder"] for r in listed if r["folder"] is not None and (only is None or r["bucket"] in only)]
        spark = self.store.spark
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)

    def write(self, rows: DataFrame, expected_rows: int) -> None:
        """Replaces the whole table, split anew for the rows expected."""
        self._write(rows, max(1, -(-expected_rows // self.bucket_rows)), {})

    def rewrite(self, rows: DataFrame, only: Collection[int]) -> None:
        """Replaces some buckets by ``rows``, which must belong to them; the others stay."""
        self._write(rows, self.buckets, {b: f for b, f in self.folders().items() if b not in only})

    def _write(self, rows: DataFrame, buckets: int, kept: dict[int, str]) -> None:
        target = self.store.path(f"{self.name}-rows", uuid.uuid4().hex[:12])
        placed = rows.withColumn("key_bucket", self.bucket_of(F.col(self.key), buckets))
        if buckets > 1:
            parts = buckets * -(-self.bucket_rows // FILE_ROWS)  # a multiple, so that no part spans two buckets
            placed = placed.repartitionById(parts, self.bucket_of(F.col(self.key), parts))
        placed.write.partitionBy("key_bucket").parquet(target)
        written = {int(name.split("=")[1]): f"{target}/{name}" for name in self.store.folders_in(target) if "=" in name}
        folders = {**kept, **written} or {0: None}
        columns = rows.schema.json()
        listed = [(bucket, buckets, folder, columns) for bucket, folder in sorted(folders.items())]
        self.store.write(self.name, self.store.spark.createDataFrame(listed, LIST_SCHEMA).coalesce(1))
        self._versions.append(set(folders.values()))

    def retire(self, keep: int) -> None:
        """Removes what this object wrote and none of the newest ``keep`` versions refers to."""
        self.store.retire(self.name, keep)
        old, self._versions = self._versions[:-keep], self._versions[-keep:]
        own = self.store.path(f"{self.name}-rows") + "/"
        for folder in set().union(*old) - set().union(*self._versions):
            if folder is not None and folder.startswith(own):
                self.store.remove_own(folder)
