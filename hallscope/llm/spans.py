"""Remove byte ranges from documents."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, struct
from pyspark.sql.types import StructType

from hallscope.llm.arrays import lengths_to_offsets, merge_intervals, sum_by_group
from hallscope.llm.tasks import (
    Batches,
    BatchColumns,
    to_binary_array,
    flatten_binary,
    map_batches,
    split_batches_by_bytes,
)

_CUT_RESULT_SCHEMA = "n_bytes BIGINT, n_removed BIGINT, spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, kept BINARY"


def _remove_spans_from_batches(batches: Batches) -> Iterator[BatchColumns]:
    for batch in split_batches_by_bytes(batches):
        data, offsets = flatten_binary(batch["text"])
        input_spans = batch["spans"].flatten()
        # Pad each text by one position so that spans from adjacent texts are not merged.
        padded_offsets = offsets + np.arange(len(offsets))
        shifts = np.repeat(
            padded_offsets[:-1], batch["spans"].value_lengths().fill_null(0).to_numpy()
        )
        starts, ends = merge_intervals(
            *(input_spans.field(name).to_numpy() + shifts for name in ("start", "end"))
        )
        span_offsets = np.searchsorted(starts, padded_offsets)
        rows = np.repeat(np.arange(batch.num_rows), np.diff(span_offsets))
        lengths = np.diff(
            np.column_stack((starts - rows, ends - rows)).ravel(),
            prepend=0,
            append=len(data),
        )
        keep_mask = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
        n_removed = sum_by_group(rows, ends - starts, batch.num_rows)
        merged = pa.StructArray.from_arrays(
            [starts - padded_offsets[rows], ends - padded_offsets[rows]],
            ["start", "end"],
        )
        yield dict(zip(batch.column_names, batch.columns)) | {
            "n_bytes": np.diff(offsets),
            "n_removed": n_removed,
            "spans": pa.ListArray.from_arrays(span_offsets.astype(np.int32), merged),
            "kept": to_binary_array(
                data[keep_mask], lengths_to_offsets(np.diff(offsets) - n_removed)
            ),
        }


def with_text_join_hint(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join to avoid sorting the texts. Per-text results grow with the corpus, so never broadcast them."""
    return df.hint("shuffle_hash")


def remove_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove ``spans`` (``key``, ``start``, ``end``) from the binary ``text`` with the same key. Spans may overlap.

    The ``text`` column is replaced by ``n_bytes``, ``n_removed``, the merged ``spans`` and the ``kept`` bytes.
    """
    spans_by_key = spans.groupBy("key").agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    schema = StructType(
        [*texts.drop("text").schema, *StructType.fromDDL(_CUT_RESULT_SCHEMA)]
    )
    return map_batches(
        texts.join(with_text_join_hint(spans_by_key), "key", "left"),
        _remove_spans_from_batches,
        schema,
    )
