"""Stored tables as versioned Parquet folders.

A table is a folder of numbered versions (``v000001``, ...). A save writes
the next version in full and becomes visible only when Spark's commit has
written ``_SUCCESS``, so readers never see a half-written table and a save
never overwrites the folder it is reading from. Appends add files to the
current version through the same commit protocol. Changes to rows of a version
can be kept beside it (``v000001-changes``) until they are merged into the next
one. Old versions are kept; removing them is left to the owner of the storage.
"""

from __future__ import annotations

import re
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.functions.names import col

_VERSION = re.compile(r"^v(\d{6})$")


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- file-system access through the Hadoop client Spark already uses
    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _list(self, path: str) -> list[str]:
        fs, p = self._fs(path)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p)]

    def _exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return bool(fs.exists(p))

    def table_names(self) -> list[str]:
        return sorted(n for n in self._list(self.root) if self.current_version(n) is not None)

    def versions(self, name: str) -> list[int]:
        out = []
        for entry in self._list(f"{self.root}/{name}"):
            m = _VERSION.match(entry)
            if m and self._exists(f"{self.root}/{name}/{entry}/_SUCCESS"):
                out.append(int(m.group(1)))
        return sorted(out)

    def current_version(self, name: str) -> int | None:
        v = self.versions(name)
        return v[-1] if v else None

    def exists(self, name: str) -> bool:
        return self.current_version(name) is not None

    def path(self, name: str, version: int | None = None) -> str:
        version = self.current_version(name) if version is None else version
        if version is None:
            raise KeyError(f"no stored table {name}")
        return f"{self.root}/{name}/v{version:06d}"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def _next_path(self, name: str) -> str:
        nxt = (self.current_version(name) or 0) + 1
        used = set(self._list(f"{self.root}/{name}"))
        while f"v{nxt:06d}" in used:
            nxt += 1
        return f"{self.root}/{name}/v{nxt:06d}"

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next version, schema included, then read it back."""
        target = self._next_path(name)
        df.write.mode("errorifexists").parquet(target)
        return self.spark.read.parquet(target)

    def save_each(self, df: DataFrame, by: str) -> None:
        """Write the next version of the table that ``by`` names in each row, for all tables in one job.

        The rows are first written together to a folder of this call, from where
        each table's files move to their place. ``by`` itself is not stored.
        """
        staged = f"{self.root}/staged-{uuid.uuid4().hex}"
        df.write.partitionBy(by).parquet(staged)
        fs, folder = self._fs(staged)
        for entry in self._list(staged):
            if "=" not in entry:
                continue
            target = self._next_path(unquote(entry.split("=", 1)[1]))
            place = self._fs(target)[1]
            fs.mkdirs(place.getParent())
            if not fs.rename(self._fs(f"{staged}/{entry}")[1], place):
                raise OSError(f"could not move {entry} to {target}")
            fs.create(self._fs(f"{target}/_SUCCESS")[1]).close()
        fs.delete(folder, True)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Create the table if absent, else append rows by column position.

        Spaces in new column names become underscores; appended columns are
        cast to the stored types.
        """
        clean = df.toDF(*[c.replace(" ", "_") for c in df.columns])
        if not self.exists(name):
            return self.save(name, clean)
        stored = self.read(name)
        if len(stored.columns) != len(clean.columns):
            raise ValueError(f"{name} has {len(stored.columns)} columns, the batch {len(clean.columns)}")
        aligned = clean.select(*[col(c).cast(f.dataType).alias(f.name)
                                 for c, f in zip(clean.columns, stored.schema.fields)])
        aligned.write.mode("append").parquet(self.path(name))
        return self.read(name)

    def add_changes(self, name: str, df: DataFrame) -> None:
        """Keep rows beside the current version, in its columns and types; :meth:`read` does not see them."""
        rows = df.select(*[col(f.name).cast(f.dataType).alias(f.name) for f in self.read(name).schema])
        rows.write.mode("append").parquet(f"{self.path(name)}-changes")

    def changes(self, name: str) -> DataFrame | None:
        """All rows kept beside the current version; None if there are none."""
        path = f"{self.path(name)}-changes"
        return self.spark.read.schema(self.read(name).schema).parquet(path) if self._exists(f"{path}/_SUCCESS") else None

    def changes_share(self, name: str) -> float:
        """Bytes of the changes kept beside the current version, divided by its own."""
        def size(path: str) -> int:
            fs, p = self._fs(path)
            return fs.getContentSummary(p).getLength() if fs.exists(p) else 0

        return size(f"{self.path(name)}-changes") / max(size(self.path(name)), 1)

    def save_if_absent(self, name: str, df: DataFrame) -> bool:
        """Save only when no version exists; True when written."""
        if self.exists(name):
            return False
        self.save(name, df)
        return True


def counted(df: DataFrame) -> int:
    return df.agg(F.count(F.lit(1))).collect()[0][0]
