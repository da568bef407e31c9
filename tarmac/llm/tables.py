"""Tables that a job writes on the way, and the input tables it reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.plans.storage import TableStore


def read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the cluster's shared checkpoint folder and read from there.

    It cuts the lineage, survives lost executors, and lets Spark plan what
    follows by the table's real size.
    """
    return TableStore(df.sparkSession).write(df, name)


def in_blocks(asked: DataFrame, there: DataFrame, key: str, size: int, by: str = "query_id", block: str = "block") -> tuple[DataFrame, DataFrame]:
    """Both tables with a ``block``, so that ``key`` and ``block`` together have about ``size`` rows of ``asked``.

    The rows asked of a ``key`` are dealt to its blocks by the id ``by``, and each block gets its own copy of what is ``there``.
    """
    blocks = stored(asked.groupBy(key).agg(F.ceil(F.count("*") / size).cast("int").alias("blocks")), "asked_blocks")
    dealt = asked.join(blocks, key).withColumn(block, F.pmod(F.xxhash64(by), "blocks").cast("int")).drop("blocks")
    copies = there.join(blocks, key).withColumn(block, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks")
    return dealt, copies
