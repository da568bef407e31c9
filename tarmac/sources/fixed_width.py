"""Fixed-width text files that bring any text back unchanged, for partners who exchange such files.

All records of a delivery have the same number of characters, and each field starts at the same place.  A value is
followed by an end mark and then by spaces, so its own spaces survive; a field of spaces alone is null.  The layout
comes along as a file of its own, one JSON line per field, in the same commit: a failed write leaves nothing visible.
"""

from __future__ import annotations

import io
import json
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

END = "|"
LAYOUT = "layout"
#: Records decoded at a time.
CHUNK = 5000


def write_fixed_width(df: DataFrame, path: str, file_by: str) -> None:
    """Write ``df`` to the new folder ``path``, one file for each value of ``file_by``; an empty text becomes null.

    Fields are as wide as their longest value needs, so the rows are read once for the widths and once to be written.
    """
    text = {c: F.col(c).cast("string") for c in df.columns}
    longest = df.agg(*[F.coalesce(F.max(F.length(t)), F.lit(0)).alias(c) for c, t in text.items()]).first()
    fields, start = [], 0
    for (name, kind), length in zip(df.dtypes, longest):
        fields.append({"name": name, "type": kind, "start": start, "width": length + len(END)})
        start += length + len(END)
    padded = [F.rpad(F.when(text[f["name"]] != "", F.concat(text[f["name"]], F.lit(END))).otherwise(""), f["width"], " ") for f in fields]
    records = df.select(F.col(file_by).cast("string").alias("file"), F.concat(*padded).alias("value"))
    layout = df.sparkSession.createDataFrame([(LAYOUT, json.dumps(f)) for f in fields], records.schema)
    records.unionByName(layout).repartition("file").write.partitionBy("file").text(path)


class FixedWidthReader(DataSourceReader):
    """One task per file; a file is decoded in pieces, however long it is."""

    def __init__(self, folder: str, files: list[str], fields: list[dict]):
        self.folder, self.files, self.fields = folder, files, fields

    def partitions(self) -> list[InputPartition]:
        return [InputPartition(f) for f in self.files]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        length = self.fields[-1]["start"] + self.fields[-1]["width"] + 1
        path = partition.value
        with io.TextIOWrapper(_open(self.folder)[0].open_input_stream(path), encoding="utf-8", newline="") as lines:
            while piece := lines.read(length * CHUNK):
                if len(piece) % length or set(piece[length - 1 :: length]) != {"\n"}:
                    raise ValueError(f"{path}: a record does not have {length - 1} characters")
                at = range(0, len(piece), length)
                yield pa.RecordBatch.from_pydict({
                    f["name"]: pa.array([piece[k + f["start"] : k + f["start"] + f["width"]].rstrip(" ")[: -len(END)] or None for k in at], pa.string())
                    for f in self.fields
                })


class FixedWidthFiles(DataSource):
    """``spark.read.format("fixed_width").load(folder)``: every field as text, in the order of the layout."""

    @classmethod
    def name(cls) -> str:
        return "fixed_width"

    def _files(self) -> tuple[list[str], list[str]]:
        store, path = _open(self.options["path"])
        found = [f.path for f in store.get_file_info(fs.FileSelector(path, recursive=True)) if f.path.endswith(".txt")]
        about = [f for f in found if f"/file={LAYOUT}/" in f]
        return about, [f for f in found if f not in about]

    def fields(self) -> list[dict]:
        store, _ = _open(self.options["path"])
        lines = [line for f in self._files()[0] for line in store.open_input_stream(f).read().decode().splitlines()]
        return sorted(map(json.loads, lines), key=lambda f: f["start"])

    def schema(self) -> str:
        return ", ".join(f"`{f['name']}` string" for f in self.fields())

    def reader(self, schema) -> FixedWidthReader:
        return FixedWidthReader(self.options["path"], self._files()[1], self.fields())


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    return fs.FileSystem.from_uri(path) if ":" in path.partition("/")[0] else (fs.LocalFileSystem(), path)


def read_fixed_width(spark: SparkSession, path: str) -> DataFrame:
    """What ``write_fixed_width`` wrote to ``path``, with the types that the layout names."""
    spark.dataSource.register(FixedWidthFiles)
    types = {f["name"]: f["type"] for f in FixedWidthFiles({"path": path}).fields()}
    rows = spark.read.format(FixedWidthFiles.name()).load(path)
    return rows.select(*[F.col(f"`{c}`").cast(kind).alias(c) for c, kind in types.items()])
