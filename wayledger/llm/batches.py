"""Run NumPy code over Arrow batches in chunks of bounded size.

Spark limits batches by row count, a poor proxy for text size. Splitting them further by bytes keeps
a task's working memory proportional to the chunk size or its longest text, whichever is larger.
That memory is released after each batch, since Spark reuses Python workers for later tasks.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from wayledger.llm.arrays import run_offsets

Columns = Mapping[str, np.ndarray | pa.Array | list]

# Small enough that the arrays derived from one chunk of text fit in the CPU cache.
SLICE_BYTES = 2**19


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of non-null strings, along with their offsets."""
    _, offset_buffer, data_buffer = (texts := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slice_by_bytes(texts: pa.Array, chunk_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split an array into slices of about `chunk_bytes` bytes, keeping each string intact."""
    starts = utf8_bytes(texts)[1][:-1]
    return (
        slice(*bounds)
        for bounds in pairwise(run_offsets(starts // chunk_bytes).tolist())
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from equal-length arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def as_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length numeric lists to a float64 matrix with one row per list."""
    flat = (
        pa.chunked_array(lists)
        .combine_chunks()
        .flatten()
        .to_numpy(zero_copy_only=False)
    )
    return flat.astype(np.float64).reshape(len(lists), len(flat) // max(len(lists), 1))


def release_working_memory() -> None:
    """Release the memory of freed Arrow and NumPy arrays to the operating system.

    Each library's allocator retains memory that the other can't reuse. Without this, a worker would
    stay at the sum of both peaks, which counts against the executor's memory limit.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def map_batches(
    df: DataFrame, function: Callable[[pa.RecordBatch], Iterator[Columns]], schema: str
) -> DataFrame:
    """Apply `function` to each Arrow batch and build a DataFrame from the columns it yields."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in function(batch):
                yield from _to_arrow_table(columns, arrow_schema).to_batches()
            release_working_memory()

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame,
    function: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `function` to row chunks with about `chunk_bytes` bytes of non-null `text` each."""
    return map_batches(
        df,
        lambda batch: (
            function(batch[chunk])
            for chunk in slice_by_bytes(batch["text"], chunk_bytes)
        ),
        schema,
    )


def map_groups(
    groups: GroupedData, function: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply `function` to each group as a single batch. The caller must bound the group size."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_group(group: pa.Table) -> pa.Table:
        result = _to_arrow_table(
            function(pa.concat_batches(group.to_batches())), arrow_schema
        )
        # Skip small groups: there can be thousands, and each reuses the previous one's memory.
        if group.get_total_buffer_size() >= SLICE_BYTES:
            release_working_memory()
        return result

    return groups.applyInArrow(process_group, schema)


def make_text_udf(
    function: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF from a function that maps non-null strings to one value each."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_texts(texts: pa.Array) -> pa.Array:
        results = [
            function(texts[chunk]).cast(arrow_type)
            for chunk in slice_by_bytes(texts, chunk_bytes)
        ]
        release_working_memory()
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return arrow_udf(process_texts, return_type)


def _to_arrow_table(columns: Columns, schema: pa.Schema) -> pa.Table:
    return pa.table({name: columns[name] for name in schema.names}).cast(schema)
