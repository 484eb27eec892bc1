"""Helpers for running vectorised code on bounded-size Arrow batches inside Spark tasks."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hallscope.llm.arrays import run_offsets

Batches = Iterable[pa.RecordBatch]
# Maps each column name to an Arrow array, a NumPy array or a list.
BatchColumns = dict[str, object]


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[BatchColumns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to the batches of each partition. Columns missing from a result are filled with nulls."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema.toNullable())

    def to_arrow_array(values, field: pa.Field, n_rows: int) -> pa.Array:
        if values is None:
            return pa.nulls(n_rows, field.type)
        return (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for result in func(batches):
            if n_rows := len(next(iter(result.values()))):
                columns = [
                    to_arrow_array(result.get(field.name), field, n_rows)
                    for field in arrow_schema
                ]
                yield pa.RecordBatch.from_arrays(columns, schema=arrow_schema)

    return df.mapInArrow(process_partition, schema.toNullable())


def flatten_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a binary column's concatenated bytes, and the offsets of its values."""
    offset_dtype = np.int64 if pa.types.is_large_binary(values.type) else np.int32
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offset_buffer, offset_dtype, values.offset + len(values) + 1
    )[values.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap the buffer of ``data`` as a binary column, split at the given element offsets."""
    offset_buffer = pa.py_buffer(np.asarray(offsets, np.int64) * data.itemsize)
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, offset_buffer, pa.py_buffer(data)]
    )


def split_batches_by_bytes(
    batches: Batches, max_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most ``max_bytes`` of binary ``text``, or a single oversized row."""
    for batch in batches:
        offsets = flatten_binary(batch["text"])[1]
        start = 0
        while start < batch.num_rows:
            stop = max(
                start + 1,
                np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1,
            )
            yield batch.slice(start, stop - start)
            start = stop


def limit_duplicates(
    batches: Batches, max_copies: int, *extra_key_cols: str
) -> Iterator[pa.RecordBatch]:
    """Within each batch, keep the first ``max_copies`` rows per document ``key`` and ``extra_key_cols``."""
    for batch in batches:
        counts, keep_mask = Counter(), []
        for key in zip(
            *(
                column.to_pylist()
                for column in (
                    *batch["key"].flatten(),
                    *map(batch.column, extra_key_cols),
                )
            )
        ):
            counts[key] += 1
            keep_mask.append(counts[key] <= max_copies)
        yield batch if all(keep_mask) else batch.filter(keep_mask)


def rebatch_by_group(
    batches: Batches, key: str, min_bytes: int = 0
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by an integer ``key``, ending each batch at the first group boundary after ``min_bytes``."""
    buffered, buffered_bytes, last_key = [], 0, None
    for batch in batches:
        keys = batch[key].to_numpy()
        group_starts = run_offsets(keys)[:-1]
        group_starts = group_starts[keys[group_starts] != last_key]
        row_offsets = _row_byte_offsets(batch)
        group_offsets = row_offsets[group_starts]
        start = 0
        while (
            index := np.searchsorted(
                group_offsets, row_offsets[start] + max(min_bytes, 1) - buffered_bytes
            )
        ) < len(group_starts):
            yield pa.concat_batches(
                [*buffered, batch.slice(start, group_starts[index] - start)]
            )
            buffered = []
            buffered_bytes = 0
            start = group_starts[index]
        if start < batch.num_rows:
            buffered.append(batch.slice(start))
            buffered_bytes = buffered_bytes + row_offsets[-1] - row_offsets[start]
            last_key = keys[-1]
    if buffered:
        yield pa.concat_batches(buffered)


def _row_byte_offsets(batch: pa.RecordBatch) -> np.ndarray:
    row_indices = np.arange(batch.num_rows + 1)
    offsets = row_indices.copy()
    for column in batch.columns:
        is_binary = pa.types.is_binary(column.type) or pa.types.is_large_binary(
            column.type
        )
        offsets += (
            flatten_binary(column)[1]
            if is_binary
            else row_indices * column.nbytes // max(batch.num_rows, 1)
        )
    return offsets
