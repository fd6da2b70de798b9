"""Running Python code over the values of a DataFrame, about two megabytes at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

#: Bytes of text handled at once; a longer text is handled alone.
BATCH_BYTES = 2 << 20
#: Bytes of text that one token id counts for.
TOKEN_BYTES = 8


def small(batches: Iterator[pa.RecordBatch], at: int) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts, or lists of token ids, in column ``at`` take about BATCH_BYTES together."""
    for batch in batches:
        column = batch.column(at)
        lengths = (pc.multiply(pc.list_value_length(column), TOKEN_BYTES) if pa.types.is_list(column.type)
                   else pc.binary_length(column))
        sizes = np.cumsum(pc.fill_null(lengths, 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(batch):
            done = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, done + BATCH_BYTES, "right")))
            yield batch.slice(start, end - start)
            start = end
    pa.default_memory_pool().release_unused()  # the worker lives on for other tasks


def with_text_columns(df: DataFrame, text_col: str, fields: list[StructField],
                      compute: Callable[[list[str]], list], keep_text: bool = True) -> DataFrame:
    """Add columns that ``compute`` makes from whole texts (null as ``""``): one array or list for each field.

    Existing columns with the new names are replaced; everything else stays,
    the text only with ``keep_text``, so that it need not travel back.
    """
    rest = df.drop(*[f.name for f in fields if f.name != text_col])
    at = rest.columns.index(text_col)
    kept = [k for k in range(len(rest.columns)) if keep_text or k != at]
    kinds = [{"string": pa.string(), "binary": pa.binary(), "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(),
              "boolean": pa.bool_(), "array<bigint>": pa.list_(pa.int64()), "array<int>": pa.list_(pa.int32())}
             [f.dataType.simpleString()] for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches, at):
            made = [x if isinstance(x, pa.Array) else pa.array(x, kind)
                    for x, kind in zip(compute([t or "" for t in batch.column(at).to_pylist()]), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([*[batch.column(k) for k in kept], *made], schema.names)

    schema = StructType([*[rest.schema[k] for k in kept], *fields])
    return rest.mapInArrow(run, schema)
