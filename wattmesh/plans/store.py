"""Table states on plain Parquet.

Parquet has no MERGE or in-place overwrite of a table being read, so every write of a
table goes to a new version folder ``<root>/<table>/v000001``; Spark's ``_SUCCESS``
marker commits it, and readers take the newest committed version. A job that dies
mid-write leaves an uncommitted folder that readers ignore, so a rerun starts from the
last good state. One writer per table is assumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: dict[str, list[str]] = {}
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _versions(self, name: str) -> list[int]:
        p = self._Path(self.table_dir(name))
        if not self._fs.exists(p):
            return []
        out = []
        for st in self._fs.listStatus(p):
            n = st.getPath().getName()
            if st.isDirectory() and n.startswith("v") and n[1:].isdigit():
                out.append(int(n[1:]))
        return sorted(out)

    def latest_version(self, name: str) -> int | None:
        committed = [
            v for v in self._versions(name)
            if self._fs.exists(self._Path(f"{self.table_dir(name)}/v{v:06d}/_SUCCESS"))
        ]
        return committed[-1] if committed else None

    def latest_path(self, name: str) -> str | None:
        """Folder of the newest committed version, None when there is none."""
        v = self.latest_version(name)
        return None if v is None else f"{self.table_dir(name)}/v{v:06d}"

    def exists(self, name: str) -> bool:
        return self.latest_version(name) is not None

    def read(self, name: str) -> DataFrame:
        v = self.latest_version(name)
        if v is None:
            raise FileNotFoundError(f"table {name} has no committed state under {self.root}")
        return self.spark.read.parquet(f"{self.table_dir(name)}/v{v:06d}")

    def write(self, name: str, df: DataFrame) -> str:
        """Writes ``df`` as the table's next version and returns its folder."""
        versions = self._versions(name)
        path = f"{self.table_dir(name)}/v{(versions[-1] + 1 if versions else 1):06d}"
        df.write.mode("errorifexists").parquet(path)
        self._written.setdefault(name, []).append(path)
        return path

    def retire(self, name: str, keep: int) -> None:
        """Removes the versions of a table that this object wrote, but for the newest
        ``keep``. A reader of a version is safe until ``keep`` later ones are written."""
        own = self._written.get(name, [])
        while len(own) > keep:
            self._fs.delete(self._Path(own.pop(0)), True)

    def folders_in(self, path: str) -> list[str]:
        """Names of the folders directly under ``path``."""
        return [st.getPath().getName() for st in self._fs.listStatus(self._Path(path)) if st.isDirectory()]

    def path_exists(self, path: str) -> bool:
        return self._fs.exists(self._Path(path))

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def remove_own(self, path: str) -> None:
        """Removes a folder this job wrote in the same run (a stage it did not keep)."""
        if not path.startswith(self.root + "/"):
            raise ValueError("only folders under the store root are removed")
        self._fs.delete(self._Path(path), True)
