"""Where jobs write their tables, and how readers find a complete one.

Tables are Parquet directories.  A table is never overwritten in place:
each write goes to a new version directory, and readers take the newest
version whose ``_SUCCESS`` marker exists.  A reader therefore never sees a
half-written table, and a failed write leaves the previous version in
charge.  Paths go through Hadoop's file system API, so the same code works
on a local disk, HDFS or an object store.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Files that a task keeps open at a time when it writes rows of many drops.
OPEN_FILES = 100

def default_root(spark: SparkSession) -> str:
    """A fresh folder for one run's tables, on storage the cluster shares.

    It lives under ``spark.checkpoint.dir``; a local folder would not do, so
    there is no other default.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a folder the whole cluster shares, or name a root")
    return f"{base.rstrip('/')}/tarmac-{time.strftime('%Y%m%d-%H%M%S')}-{uuid.uuid4().hex[:8]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, which ``DataFrame.checkpoint`` uses."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a folder the whole cluster shares")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir()


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Within it, tasks write partitioned tables with one open file per partition value.

    Otherwise Spark sorts the rows of each task by partition first, and a sort holds all of them in memory.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def _new_version(through: date | None = None, without: date | None = None) -> str:
    named = (f"_without_{without}" if without else "") + (f"_through_{through}" if through else "")
    return f"v={int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}{named}"


class TableStore:
    """Versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or default_root(spark)).rstrip("/")
        jvm = spark._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())

    # paths
    def table_dir(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _complete(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(f"{path}/_SUCCESS")))

    def _children(self, path: str) -> list[str]:
        p = self._Path(path)
        if not self._fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in self._fs.listStatus(p) if s.isDirectory())

    def versions(self, table: str) -> list[str]:
        """Complete versions of a table, oldest first."""
        base = self.table_dir(table)
        return [v for v in self._children(base) if v.startswith("v=") and self._complete(f"{base}/{v}")]

    def exists(self, table: str) -> bool:
        return bool(self.versions(table))

    # reading and writing
    def new_version(self, table: str, through: date | None = None, without: date | None = None) -> str:
        """The folder that the next version of ``table`` goes to."""
        return f"{self.table_dir(table)}/{_new_version(through, without)}"

    def read(self, table: str) -> DataFrame:
        """The newest complete version of ``table``."""
        vs = self.versions(table)
        if not vs:
            raise FileNotFoundError(f"no complete version of table {table} under {self.root}")
        return self.spark.read.parquet(f"{self.table_dir(table)}/{vs[-1]}")

    def read_loads(self, table: str, schema: str) -> DataFrame:
        """Rows of all complete versions of a table to which each write adds; none if there is no version.

        A version written ``without`` a drop hides what older versions hold of it.
        """
        none = self.spark.createDataFrame([], schema)
        reader = self.spark.read.option("basePath", self.table_dir(table)).schema(schema)

        def rows(versions: list[str]) -> DataFrame:
            cut = max((i for i, v in enumerate(versions) if "_without_" in v), default=0)
            newest = reader.parquet(*[f"{self.table_dir(table)}/{v}" for v in versions[cut:]]).select(*none.columns)
            if cut == 0:
                return newest
            hidden = date.fromisoformat(versions[cut].split("_without_")[1].split("_")[0])
            return rows(versions[:cut]).where(F.col("drop") != F.lit(hidden)).unionByName(newest)

        versions = self.versions(table)
        return rows(versions) if versions else none

    def loaded_through(self, table: str) -> date | None:
        """The last drop named by any complete load of ``table``."""
        named = [v.split("_through_")[1] for v in self.versions(table) if "_through_" in v]
        return max(map(date.fromisoformat, named), default=None)

    def write(self, df: DataFrame, table: str, partition_by: list[str] | None = None, through: date | None = None,
              without: date | None = None) -> DataFrame:
        """Write ``df`` as a new version of ``table`` and return it as stored.

        With ``partition_by``, rows are first rebalanced by those columns, so that the number of
        files follows the size of the data and not the number of tasks.  ``through`` names the last drop
        that the table holds with this load, in the version's name, so that it counts exactly when the load does.
        ``without`` names a drop that this load takes out of all loads before it.
        """
        path = self.new_version(table, through, without)
        if partition_by:
            df.hint("rebalance", *partition_by).write.partitionBy(*partition_by).parquet(path)
        else:
            df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)  # without rows there may be no file to tell the schema

    # tables kept per drop, for jobs that carry a state from day to day
    def completed_drops(self, table: str) -> list[date]:
        base = self.table_dir(table)
        out = []
        for name in self._children(base):
            if name.startswith("drop=") and self.versions(f"{table}/{name}"):
                out.append(date.fromisoformat(name[len("drop="):]))
        return sorted(out)

    def write_drop(self, df: DataFrame, table: str, drop: date) -> DataFrame:
        """Write the state after ``drop``; after a rerun of the same drop, its newest version counts."""
        return self.write(df, f"{table}/drop={drop.isoformat()}")

    def read_drop(self, table: str, drop: date) -> DataFrame:
        return self.read(f"{table}/drop={drop.isoformat()}")
