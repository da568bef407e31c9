"""Bronze landing: keep every delivered file once, exactly as delivered.

Rows land as text, partitioned by drop date, one folder per feed.  A landing
log records each landed file with the run that landed it; the log is
written after the rows, so it is the commit marker.  A file already in the
log is never landed again, even if offered with other content, and readers
only see rows of logged runs, so rows left by a crashed run stay invisible
and a rerun lands the file cleanly.  Files taken back are listed in a second
log; they count as never landed, so corrected ones can land under their names.
"""

from __future__ import annotations

import time
import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.plans.storage import ensure_checkpoint_dir, unsorted_writes
from tarmac.sources.feeds import Feed

LOG = "_landed"
TAKEN_BACK = "_taken_back"
LOG_SCHEMA = "file_name string, feed string, drop_date date, row_count bigint, run_id string"


class Bronze:
    """A bronze store rooted at ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())

    def _exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def ensure_log(self) -> None:
        """Create the (empty) landing log folder, so that a stream can watch it."""
        path = self._Path(f"{self.root}/{LOG}")
        if not self._fs.exists(path):
            self._fs.mkdirs(path)

    def log(self) -> DataFrame:
        """Every landed file: ``file_name, feed, drop_date, row_count, run_id``."""
        path = f"{self.root}/{LOG}"
        if not self._exists(f"{path}/_SUCCESS"):
            return self.spark.createDataFrame([], LOG_SCHEMA)
        landed = self.spark.read.schema(LOG_SCHEMA).parquet(path)
        back = f"{self.root}/{TAKEN_BACK}"
        if not self._exists(f"{back}/_SUCCESS"):
            return landed
        return landed.join(self.spark.read.schema(LOG_SCHEMA).parquet(back), ["file_name", "run_id"], "left_anti").select(*landed.columns)

    def take_back(self, drop: date) -> None:
        """Take all files of ``drop`` out; doing so again changes nothing."""
        self.log().where(F.col("drop_date") == F.lit(drop)).checkpoint().write.mode("append").parquet(f"{self.root}/{TAKEN_BACK}")

    def rows(self, feed: Feed) -> DataFrame:
        """Landed rows of one feed, from committed runs only."""
        path = f"{self.root}/{feed.file_base}"
        if not self._exists(path):
            schema = ", ".join(["file_name string", *[f"`{c}` string" for c in feed.columns],
                                "run_id string", "drop_date date"])
            return self.spark.createDataFrame([], schema).select("drop_date", "file_name", *feed.columns)
        landed = self.spark.read.parquet(path)
        committed = self.log().select("file_name", "run_id")
        return landed.join(committed, ["file_name", "run_id"], "left_semi").select(
            "drop_date", "file_name", *feed.columns
        )

    def file_rows(self, feed: Feed, files: list[tuple]) -> DataFrame:
        """Rows of the given landed files, each ``(drop_date, file_name, run_id)``.

        Reads only the drop folders concerned; no join with the log is needed
        because the caller names committed runs.
        """
        drops = sorted({d for d, _, _ in files})
        paths = [f"{self.root}/{feed.file_base}/drop_date={d.isoformat()}" for d in drops]
        wanted = None
        for d, name, run in files:
            c = (F.col("drop_date") == F.lit(d)) & (F.col("file_name") == F.lit(name)) & (F.col("run_id") == F.lit(run))
            wanted = c if wanted is None else wanted | c
        df = self.spark.read.option("basePath", f"{self.root}/{feed.file_base}").parquet(*paths)
        return df.filter(wanted).select("drop_date", "file_name", *feed.columns)

    def land(self, incoming: dict[Feed, DataFrame]) -> DataFrame:
        """Land the files of ``incoming`` that the log does not hold yet.

        ``incoming`` maps each feed to its delivered rows (``drop_date``,
        ``file_name`` and the feed's text columns).  Returns one row per file
        landed by this run: ``file_name, feed, drop_date, row_count``.
        """
        ensure_checkpoint_dir(self.spark)
        run_id = f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
        landed_names = self.log().select("file_name")
        entries = []
        for feed, rows in incoming.items():
            files = rows.groupBy("file_name", "drop_date").agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
            # Materialised now, before this run appends to the log it is read against.
            fresh = files.join(landed_names, "file_name", "left_anti").select(
                "file_name", F.lit(feed.file_base).alias("feed"), "drop_date", "row_count", F.lit(run_id).alias("run_id")
            ).checkpoint()
            # One short row for each file: the delivered rows stay where they are read.
            new_rows = rows.join(F.broadcast(fresh.select("file_name")), "file_name", "left_semi")
            with unsorted_writes(self.spark):
                (
                    new_rows.select("file_name", *feed.columns, F.lit(run_id).alias("run_id"), "drop_date")
                    .write.mode("append")
                    .partitionBy("drop_date")
                    .parquet(f"{self.root}/{feed.file_base}")
                )
            entries.append(fresh)
        log = entries[0]
        for e in entries[1:]:
            log = log.unionByName(e)
        log.write.mode("append").parquet(f"{self.root}/{LOG}")
        return self.log().filter(F.col("run_id") == run_id).select("file_name", "feed", "drop_date", "row_count")
