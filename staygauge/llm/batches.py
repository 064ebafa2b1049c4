"""Helpers for applying Python functions to text in size-bounded Arrow batches."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SLICE_BYTES = 1 << 20


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Group items into contiguous slices of about ``target_size``, without splitting any item."""
    batch_ids = (np.cumsum(sizes) - sizes) // target_size
    starts = np.flatnonzero(np.diff(batch_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def slice_texts(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Group texts into contiguous slices of about ``target_bytes``, without splitting any text."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), target_bytes)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def release_memory() -> None:
    """Release unused memory from Arrow's memory pool to the operating system.

    Python workers are reused across tasks and would otherwise retain peak memory in later stages.
    """
    pa.default_memory_pool().release_unused()


def make_text_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Build an Arrow UDF that applies ``func`` to each row's texts, with invalid UTF-8 replaced."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        results = [pa.array([], arrow_type)]
        for batch_slice in slice_texts(columns[0]):
            values = map(func, *(column[batch_slice].to_pylist() for column in columns))
            results.append(pa.array(list(values), arrow_type))
        release_memory()
        return pa.concat_arrays(results)

    return lambda *text_cols: F.arrow_udf(apply, spark_type)(
        *map(F.make_valid_utf8, text_cols)
    )
