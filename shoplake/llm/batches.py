"""Adding columns that are computed from texts or vectors batch by batch inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructField, StructType

# Bytes or list elements of one column that are worked on at a time; a longer single value stands
# alone.
SLICE_BYTES = 2 << 20


def extended(df: DataFrame, *columns: tuple[str, DataType]) -> StructType:
    """The schema of ``df`` followed by ``columns``."""
    return StructType([*df.schema.fields, *(StructField(name, kind) for name, kind in columns)])


def unused(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows whose ``column`` holds about ``most`` bytes or elements."""
    values = batch.column(column)
    length = pc.list_value_length(values) if pa.types.is_list(values.type) else pc.binary_length(values)
    size = pc.fill_null(length, 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(size, dtype=np.int64) // most
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1), len(size)]
    for start, end in zip(edges, edges[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def add_columns(df: DataFrame, source: str, columns: dict[str, DataType],
                convert: Callable[[list], list[pa.Array]], drop: tuple[str, ...] = ()) -> DataFrame:
    """``df`` with ``columns``, which ``convert`` computes from the values of the text or binary
    column ``source``. Columns of the same names are replaced; those in ``drop`` are left out."""
    kept = df.drop(*(c for c in columns if c != source))
    fields = [f for f in kept.schema.fields if f.name not in drop]
    names = [f.name for f in fields] + list(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, source):
                made = convert(part.column(source).to_pylist())
                yield pa.RecordBatch.from_arrays([*(part.column(f.name) for f in fields), *made], names=names)

    return kept.mapInArrow(run, StructType(fields + [StructField(c, t) for c, t in columns.items()]))


def ragged_take(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``values[start:start + length]``, one after the other."""
    ends = np.cumsum(lengths)
    if not len(ends):
        return values[:0]
    return values[np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1])]


def run_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``values``; an empty run sums to 0."""
    total = np.concatenate([[0], np.cumsum(values)])
    ends = np.cumsum(lengths)
    return total[ends] - total[ends - lengths]
