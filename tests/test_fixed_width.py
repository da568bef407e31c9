"""Fixed-width files bring every value back, and broken ones are refused."""

from __future__ import annotations

from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tarmac.plans.exchange import schedule_file_exchange
from tarmac.plans.storage import TableStore
from tarmac.sources.fixed_width import read_fixed_width, write_fixed_width

# made-up values that files often damage
ODD = ["  a ", "|", "x|  ", "NA", "null", "007", 'say "hi", ok', "two\nlines\r\n", "é ü", "😀", "\t", "", None, "long " * 300]


def test_odd_texts_survive(spark, scratch_dir):
    rows = [(date(2025, 9, 1 + k % 3), text, ODD[-k]) for k, text in enumerate(ODD)]
    df = spark.createDataFrame(rows, "day date, first string, `second one` string")
    write_fixed_width(df, f"{scratch_dir}/out", "day")
    assert Counter(map(tuple, read_fixed_width(spark, f"{scratch_dir}/out").collect())) == Counter((d, a or None, b or None) for d, a, b in rows)
    files = [f for f in Path(f"{scratch_dir}/out").rglob("*.txt") if "layout" not in str(f)]
    assert len(files) == 3
    texts = [f.read_bytes().decode() for f in files]
    record = sum(len(t) for t in texts) // len(rows)
    assert all(len(t) % record == 0 for t in texts)


def test_a_record_of_another_length_fails(spark, scratch_dir):
    df = spark.createDataFrame([("a", "b"), ("a", "c")], "day string, text string")
    write_fixed_width(df, f"{scratch_dir}/out", "day")
    file = next(Path(f"{scratch_dir}/out/file=a").glob("*.txt"))
    Path(f"{scratch_dir}/out/file=a/longer.txt").write_text(file.read_text()[:-2] + " \n\n")
    with pytest.raises(PySparkException, match="does not have"):
        read_fixed_width(spark, f"{scratch_dir}/out").collect()


def test_a_failed_write_leaves_no_delivery(spark, sf001, scratch_dir):
    store = TableStore(spark, f"file:{scratch_dir}")
    before = schedule_file_exchange(spark, sf001, store.root).count()
    broken = spark.range(9).select(F.lit("x").alias("day"), F.when(F.rand() < 2, F.raise_error(F.lit("lost"))).cast("string").alias("text"))
    with pytest.raises(PySparkException):
        write_fixed_width(broken, store.new_version("schedule_files"), "day")
    assert len(store.versions("schedule_files")) == 1
    assert schedule_file_exchange(spark, sf001, store.root).count() == before


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_schedule_comes_back(spark, request, tables):
    source = request.getfixturevalue(tables)
    given = spark.read.parquet(f"{source}/flight_feed.parquet")
    got = schedule_file_exchange(spark, source)
    assert got.dtypes == given.dtypes
    assert Counter(map(tuple, got.collect())) == Counter(tuple(v or None for v in r) for r in given.collect())
