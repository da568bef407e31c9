"""CSV files read in pieces, so that many tasks share a large one, line breaks inside of values included.

Whether a line break ends a record depends on the quotes before it.  So the quotes of every piece are counted first, and
each piece is then read from its first whole record to the end of its last, which may lie in the next piece.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import csv
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.plans.storage import ensure_checkpoint_dir
from tarmac.sources.fixed_width import _open

PIECE_BYTES = 16 << 20
READ_BYTES = 1 << 16


def _file(path: str) -> pa.NativeFile:
    store, name = _open(quote(path, safe="/:"))
    return store.open_input_file(name)


def _record_end(file: pa.NativeFile, at: int, quoted: bool) -> int:
    """Where the record ends that ``at`` is in; ``quoted`` tells whether ``at`` is inside of quotes."""
    file.seek(at)
    while block := file.read(READ_BYTES):
        start = 0
        while (end := block.find(b"\n", start)) >= 0:
            quoted ^= block.count(b'"', start, end) % 2 == 1
            if not quoted:
                return at + end + 1
            start = end + 1
        quoted ^= block.count(b'"', start) % 2 == 1
        at += len(block)
    return at


def _next_record(file: pa.NativeFile, at: int, quotes_before: int) -> int:
    """Where the first record begins that begins at ``at`` or later."""
    if at == 0:
        return 0
    file.seek(at - 1)  # the byte before may end a record
    return _record_end(file, at - 1, (quotes_before - (file.read(1) == b'"')) % 2 == 1)


def read_csv_files(spark: SparkSession, folder: str, names: str, columns: tuple[str, ...], piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """``path`` and the text ``columns`` of all files below ``folder`` whose name matches the pattern ``names``.

    Columns are picked by each file's header, and a missing one fails, as does a record with too few or too many fields.
    """

    ensure_checkpoint_dir(spark)

    def count_quotes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in (p for b in batches for p in b.to_pylist()):
            with _file(piece["path"]) as file:
                file.seek(piece["start"])
                yield pa.RecordBatch.from_pylist([{**piece, "quotes": file.read(piece_bytes).count(b'"')}])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in (p for b in batches for p in b.to_pylist()):
            with _file(piece["path"]) as file:
                first = _next_record(file, piece["start"], piece["through"] - piece["quotes"])
                last = _next_record(file, piece["start"] + piece_bytes, piece["through"]) if piece["start"] + piece_bytes < file.size() else file.size()
                header = _record_end(file, 0, False) if first else 0
                file.seek(0)
                data = file.read(header)
                file.seek(first)
                data += file.read(last - first)
            table = csv.read_csv(
                pa.BufferReader(data), csv.ReadOptions(use_threads=False, block_size=len(data) + 1), csv.ParseOptions(newlines_in_values=True),
                csv.ConvertOptions(column_types={c: pa.string() for c in columns}, include_columns=columns, strings_can_be_null=False))
            for batch in table.to_batches(max_chunksize=10_000):
                yield pa.RecordBatch.from_arrays([pa.array([piece["path"]] * len(batch), pa.string()), *batch.columns], ["path", *columns])

    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", names).load(folder)
    starts = F.expr(f"explode(sequence(0L, length - 1, {piece_bytes}L))")
    pieces = files.select("path", "length").filter("length > 0").select("path", starts.alias("start")).checkpoint()
    tasks = max(1, pieces.count())
    counted = pieces.repartition(tasks).mapInArrow(count_quotes, "path string, start long, quotes long")
    through = F.sum("quotes").over(Window.partitionBy("path").orderBy("start"))
    known = counted.withColumn("through", through).checkpoint()  # the quotes are counted once, however often the rows are read
    return known.repartition(tasks).mapInArrow(parse, ", ".join(["path string", *[f"`{c}` string" for c in columns]]))
