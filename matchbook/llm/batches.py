"""Run numpy code over Arrow batches of a DataFrame, in pieces of bounded text size."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from matchbook.shipping import ship_package
from matchbook.sources.tables import shared_dir

#: Text bytes that one call of a batch function gets at most, unless one row alone has more.
PIECE_BYTES = 1 << 20


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its row offsets (rows + 1); null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[ends[0]:ends[-1]], ends - ends[0]


def pieces(batch: pa.RecordBatch, column: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with at most ``limit`` bytes (or list elements) of a column each, one row at least."""
    values = batch.column(column)
    sizes = pc.list_value_length(values) if pa.types.is_list(values.type) else pc.binary_length(values)
    ends = np.r_[0, np.cumsum(sizes.fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)]
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(ends, ends[at] + limit, "right")) - 1)
        yield batch.slice(at, end - at)
        at = end


def add_columns(df: DataFrame, column: str, fields: str, compute: Callable[..., list[pa.Array]],
                keep: bool = True, also: tuple[str, ...] = ()) -> DataFrame:
    """``df`` with the columns that ``compute`` makes of each piece of one column.

    ``fields`` declares the new columns as DDL.  Existing columns of the same
    names are replaced; all others pass through, ``column`` itself only with
    ``keep``.  ``compute`` also gets the columns named in ``also``, which end
    here.
    """
    ship_package(df.sparkSession)
    new = StructType.fromDDL(fields)
    taken = {f.name.lower() for f in new}
    source = df.select(*[c for c in df.columns if c.lower() not in taken or c in (column, *also)])
    ended = {*also} if keep else {*also, column}
    passed = [f for f in source.schema if f.name.lower() not in taken and f.name not in ended]
    kept, out = [f.name for f in passed], StructType(passed + list(new))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, column):
                yield pa.RecordBatch.from_arrays(
                    [piece.column(c) for c in kept] + compute(*map(piece.column, (column, *also))), names=out.names)

    return source.mapInArrow(run, out)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as a compressed table below the shared checkpoint folder and read back, which cuts its lineage.

    Tables of many short rows take a fraction of a checkpoint's disk, and
    later steps read only the columns they need.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark).rstrip('/')}/step-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, base: str) -> str:
    """A column name that ``df`` does not use."""
    used = {c.lower() for c in df.columns}
    while base.lower() in used:
        base += "_"
    return base
