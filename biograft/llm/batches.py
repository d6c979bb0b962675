"""Utilities for processing Arrow batches of text in Python with bounded memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Spark sends rows to Python in batches. Memory-intensive steps process each batch in smaller slices.
BATCH_BYTES = 8 * 1024 * 1024
SLICE_BYTES = 1024 * 1024

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ROW_BYTES = 256


def iter_slices(values: pa.Array, target_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of about ``target_size`` text bytes or list elements, without splitting a value."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    sizes = pc.list_value_length(values) if is_list else pc.binary_length(values)
    return slice_by_size(sizes.fill_null(0).to_numpy(), target_size)


def slice_by_size(
    sizes: Sequence[int] | np.ndarray, target_size: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of ``sizes`` that each sum to about ``target_size``."""
    bounds = [
        *np.flatnonzero(
            np.diff(lengths_to_offsets(sizes)[:-1] // target_size, prepend=-1)
        ).tolist(),
        len(sizes),
    ]
    return (slice(start, stop) for start, stop in pairwise(bounds))


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema. Must be called on the driver."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Set the session's Arrow batch limit to ``BATCH_BYTES`` unless already configured, and return ``df``.

    Spark's default is eight times as large, and each task holds several off-heap copies of a batch.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)
    return df


def with_arrow_columns(
    df: DataFrame,
    func: Callable[..., Sequence],
    input_cols: Sequence[Column | str],
    output_schema: str,
) -> DataFrame:
    """Add the columns in ``output_schema`` using an Arrow UDF, replacing existing columns of the same name.

    ``func`` receives one Arrow array per input column, sliced by the size of the first, and returns one array
    or list per output column. Each row is evaluated once, regardless of downstream projections or filters.
    """
    fields = list(ddl_to_arrow_schema(output_schema))

    @F.arrow_udf(output_schema)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for row_slice in iter_slices(columns[0]):
                results = func(*(column[row_slice] for column in columns))
                yield pa.StructArray.from_arrays(
                    list(map(_to_arrow_array, results, fields)), fields=fields
                )

    base_df = limit_arrow_batch_size(df).drop(*(field.name for field in fields))
    return base_df.select(
        "*", F.inline(F.array(compute_columns(F.struct(*input_cols))))
    )


def build_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from one array or list per column."""
    return pa.record_batch(list(map(_to_arrow_array, columns, schema)), schema=schema)


def iter_record_batches(
    rows: Iterable[tuple], schema: pa.Schema, payload_col: str
) -> Iterator[pa.RecordBatch]:
    """Group rows into record batches of about ``SLICE_BYTES``, estimated from the size of ``payload_col``."""
    buffer = []
    buffered_bytes = 0
    payload_index = schema.get_field_index(payload_col)
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row[payload_index]) + _ROW_BYTES
        if buffered_bytes >= SLICE_BYTES:
            yield build_record_batch(list(zip(*buffer)), schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield build_record_batch(list(zip(*buffer)), schema)


def _to_arrow_array(values: Sequence, field: pa.Field) -> pa.Array:
    return (
        values.cast(field.type)
        if isinstance(values, pa.Array)
        else pa.array(values, field.type)
    )
