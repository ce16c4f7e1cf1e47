"""Helpers for vectorized text processing in chunks whose size is independent of the input."""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

TEXT_BATCH_BYTES = 1 << 20
# Added to each row's text size, which also caps the number of rows per chunk.
_ROW_OVERHEAD_BYTES = 256


def to_utf8_bytes(col_name: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, replacing null with empty bytes."""
    return F.coalesce(F.col(col_name).cast("string").cast("binary"), F.lit(b""))


def flatten_bytes(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and value offsets of a binary array without nulls."""
    values = values.cast(pa.large_binary())
    if not len(values):
        return b"", np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


def build_binary_array(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of ``flatten_bytes``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``sizes``: each segment's start offset, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    indexes = np.repeat(starts - offsets[:-1], sizes)
    indexes += np.arange(offsets[-1])
    return indexes


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_run_start[1:])
    return is_run_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order; faster than ``np.unique`` on wide integers."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def build_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def cut(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive items totalling at most ``max_size``. An oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def _estimate_row_bytes(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy() + _ROW_OVERHEAD_BYTES


def rebatch(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about ``target_bytes`` bytes of ``text``, without splitting any row."""
    remainder = None
    for batch in batches:
        if batch.num_rows:
            batch = (
                batch if remainder is None else pa.concat_batches([remainder, batch])
            )
            *full_slices, last_slice = cut(
                _estimate_row_bytes(batch["text"]), target_bytes
            )
            yield from (batch[row_slice] for row_slice in full_slices)
            remainder = batch[last_slice]
    if remainder is not None:
        yield remainder


def with_text_columns(
    df: DataFrame,
    compute_fn: Callable[..., Mapping[str, object]],
    schema: str,
    *extra_cols: Column,
    piece_bytes: int = TEXT_BATCH_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute_fn`` to chunks of about ``piece_bytes`` bytes of text.

    ``compute_fn`` receives the texts as a binary array without nulls, then one array per extra column. All
    other columns stay in the JVM, and filtering on the new columns does not evaluate the UDF twice.
    """
    result_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in cut(_estimate_row_bytes(batch.field(0)), piece_bytes):
                columns = compute_fn(*batch[row_slice].flatten())
                arrays = [pa.array(columns[field.name], field.type) for field in fields]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    input_struct = F.struct(
        *(
            column.alias(f"input_{i}")
            for i, column in enumerate([to_utf8_bytes(), *extra_cols])
        )
    )
    result_df = df.withColumn(
        "_llm_result",
        F.arrow_udf(process_batches, result_schema).asNondeterministic()(input_struct),
    )
    return result_df.withColumns(
        {name: F.col("_llm_result")[name] for name in result_schema.names}
    ).drop("_llm_result")
