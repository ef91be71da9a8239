"""Helpers for applying vectorised functions to Arrow batches and groups in Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from partsflow.llm.arrays import lengths_to_offsets, run_start_mask

# Intermediate arrays are tens of times larger than the input text, so keep batches small.
MAX_BATCH_SIZE = 2**20


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with the given schema from Arrow arrays, NumPy arrays or lists."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def columns_to_numpy(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Convert the named columns to NumPy arrays. The columns must not contain nulls."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the list offsets."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().to_numpy()
    )


def binary_array(offsets: np.ndarray, data: bytes) -> pa.LargeBinaryArray:
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and their byte offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = MAX_BATCH_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split batches so each has fewer than ``size`` bytes or elements in ``column``, excluding its last row."""
    for batch in batches:
        length_func = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        row_offsets = lengths_to_offsets(length_func(batch[column]).to_numpy())[:-1]
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(row_offsets // size)), len(batch)]
        ):
            yield batch[start:end]


def map_bounded_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    ddl: str,
    column: str = "text",
    size: int = MAX_BATCH_SIZE,
) -> DataFrame:
    """Apply ``func`` to size-bounded Arrow batches. It must return columns matching the ``ddl`` schema."""
    schema = arrow_schema(ddl)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, column, size):
            yield record_batch(func(batch), schema)

    return df.mapInArrow(process_partition, ddl)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Sequence],
    ddl: str,
) -> DataFrame:
    """Group by ``keys`` and apply ``func`` to each group as a single batch. The caller must bound the group size."""
    schema = arrow_schema(ddl)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [record_batch(func(pa.concat_batches(group.to_batches())), schema)]
        )

    return df.groupBy(*keys).applyInArrow(process_group, ddl)
