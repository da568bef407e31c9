"""CSV files read in pieces give every value unchanged, wherever a piece ends."""

from __future__ import annotations

import csv

import pytest

from tarmac.sources.csv_files import read_csv_files


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_a_file_is_shared_by_many_tasks(spark, scratch_dir, line_end):
    # values made up for the test, to look like ends of records and of fields
    values = ["plain", ' two\nlines, "quoted"\n', "", "NA", '"', "\n\n", "é\r\n,", "007", '""\n"']
    rows = [(f"k{i}", values[i % len(values)], values[(i * 5 + 1) % len(values)]) for i in range(60)]
    with open(f"{scratch_dir}/a b.csv", "w", newline="") as out:
        csv.writer(out, lineterminator=line_end).writerows([("key", "first", "second"), *rows])
    for piece_bytes in (41, 1 << 20):
        read = read_csv_files(spark, scratch_dir, "*.csv", ("second", "key", "first"), piece_bytes)
        assert sorted((r["key"], r["first"], r["second"]) for r in read.collect()) == sorted(rows)
        assert (read.rdd.getNumPartitions() > 1) == (piece_bytes < 1000)


def test_a_missing_column_fails(spark, scratch_dir):
    with open(f"{scratch_dir}/x.csv", "w") as out:
        out.write("key,first\n1,2\n")
    with pytest.raises(Exception, match="second"):
        read_csv_files(spark, scratch_dir, "*.csv", ("key", "second")).collect()
