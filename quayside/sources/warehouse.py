"""The warehouse: named tables as folders of Parquet writes.

Each write goes to its own new sub-folder, ``<seq>-add-<id>`` for an append
or ``<seq>-snap-<id>`` for a full replacement, and becomes visible only once
Spark's committer has written ``_SUCCESS`` into it. A write that stopped
part-way therefore never shows. A table reads as its latest complete snapshot
(or the seed table, when it has none) plus every complete append after it.

A warehouse may start from a seed folder holding ``<name>.parquet`` tables
(for example, the state earlier runs left). The seed is only read, never
changed, so a working warehouse can start from production tables without
copying them. Nothing is ever deleted. One writer at a time is assumed.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quayside.sources.tables import table_path


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, seed: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed = seed.rstrip("/") if seed else None
        jvm = spark.sparkContext._jvm
        self._hadoop_path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.root).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration())

    # ---- layout -------------------------------------------------------
    def _exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._hadoop_path(path)))

    def _committed_parts(self, name: str) -> list[tuple[str, str]]:
        folder = f"{self.root}/{name}"
        if not self._exists(folder):
            return []
        parts = []
        for status in self._fs.listStatus(self._hadoop_path(folder)):
            if not status.isDirectory():
                continue
            base = status.getPath().getName()
            pieces = base.split("-")
            if len(pieces) < 3 or pieces[1] not in ("add", "snap"):
                continue
            full = f"{folder}/{base}"
            if self._exists(f"{full}/_SUCCESS"):
                parts.append((base, pieces[1]))
        parts.sort()
        return [(f"{folder}/{base}", kind) for base, kind in parts]

    @staticmethod
    def _tag_of(path: str) -> str:
        return path.rsplit("/", 1)[-1].split("-", 2)[2]

    def paths(self, name: str, before_tag: str | None = None) -> list[str]:
        """Folders making up a table; with ``before_tag``, as if no write whose
        tag starts with it had happened."""
        parts = self._committed_parts(name)
        if before_tag is not None:
            parts = [(p, k) for p, k in parts if not self._tag_of(p).startswith(before_tag)]
        last_snap = max((i for i, (_, kind) in enumerate(parts) if kind == "snap"), default=-1)
        if last_snap >= 0:
            return [p for p, _ in parts[last_snap:]]
        seeded = []
        if self.seed and self._exists(table_path(self.seed, name)):
            seeded.append(table_path(self.seed, name))
        return seeded + [p for p, _ in parts]

    def has(self, name: str) -> bool:
        return bool(self.paths(name))

    # ---- reads and writes ---------------------------------------------
    def table(self, name: str, schema: T.StructType | None = None,
              before_tag: str | None = None) -> DataFrame:
        """The current contents of a table; empty with ``schema`` when it has none.

        ``before_tag`` reads the table as it was before the writes tagged
        with that prefix, so a restarted step sees the state its first
        attempt saw.
        """
        paths = self.paths(name, before_tag)
        if not paths:
            if schema is None:
                raise FileNotFoundError(f"table {name} does not exist in {self.root}")
            return self.spark.createDataFrame([], schema)
        # Files are found at any depth, so partitioned and plain writes of a table go together.
        reader = self.spark.read.option("recursiveFileLookup", "true")
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(*paths)
        if schema is not None:
            df = df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
        return df

    def tagged_paths(self, name: str, tag_prefix: str) -> list[str]:
        """Committed writes of a table whose tag starts with ``tag_prefix``."""
        out = []
        for path, _ in self._committed_parts(name):
            if self._tag_of(path).startswith(tag_prefix):
                out.append(path)
        return out

    def _write(self, name: str, df: DataFrame, kind: str, tag: str | None, partition_by: tuple[str, ...] = ()) -> str:
        if tag is not None:
            if "/" in tag:
                raise ValueError("a write tag cannot contain '/'")
            done = [p for p in self.tagged_paths(name, tag) if p.endswith(f"-{kind}-{tag}")]
            if done:
                return done[0]
        label = tag if tag is not None else uuid.uuid4().hex[:8]
        path = f"{self.root}/{name}/{time.time_ns():020d}-{kind}-{label}"
        df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
        return path

    def append(self, name: str, df: DataFrame, tag: str | None = None) -> str:
        """Add rows; they appear together once the write commits.

        With a ``tag``, the write happens at most once: if a committed write
        with that tag exists, nothing is written and its path is returned.
        """
        return self._write(name, df, "add", tag)

    def replace(self, name: str, df: DataFrame, tag: str | None = None, partition_by: tuple[str, ...] = ()) -> str:
        """Make ``df`` the whole table from now on (earlier writes are kept on disk)."""
        return self._write(name, df, "snap", tag, partition_by)
