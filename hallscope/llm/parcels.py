"""Message passing between shards, varint-encoded so a shuffle moves a few bytes per record instead of a row.

A task sorts its integer records by destination shard and sends each shard one message: a row whose
payload holds the records as varints. Shards read their messages in sender order, so a response that
preserves the request order needs no join keys. Encoding is fully vectorized. With a very large number
of shards, a message holds a single record and costs as much as a plain row.
"""

from collections.abc import Callable, Iterable
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get

from hallscope.llm.arrays import lengths_to_offsets, run_offsets
from hallscope.llm.steps import Step
from hallscope.llm.tasks import (
    BatchColumns,
    to_binary_array,
    flatten_binary,
    map_batches,
    rebatch_by_group,
)

MESSAGE_SCHEMA = (
    "kind STRING, to BIGINT, sender BIGINT, payload BINARY, figures ARRAY<BIGINT>"
)

_CHUNK_SIZE = 1 << 16


def encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode 64-bit integers as LEB128 (seven data bits plus a continuation bit), returning the bytes and each value's size."""
    chunks = [np.empty(0, np.uint8)]
    sizes = np.ones(len(values), np.uint8)
    for start in range(0, len(values), _CHUNK_SIZE):
        remaining = values[start : start + _CHUNK_SIZE].astype(np.uint64)
        lengths = sizes[start : start + _CHUNK_SIZE]
        for shift in range(7, int(remaining.max()).bit_length(), 7):
            lengths += remaining >= 1 << shift
        positions = lengths_to_offsets(lengths)
        data = np.empty(positions[-1], np.uint8)
        positions = positions[:-1]
        while len(positions):
            has_more = remaining > 127
            data[positions] = remaining.astype(np.uint8) | (
                has_more.view(np.uint8) << 7
            )
            active = np.flatnonzero(has_more)
            remaining = remaining[active] >> np.uint64(7)
            positions = positions[active] + 1
        chunks.append(data)
    return np.concatenate(chunks), sizes


def decode_varints(data: np.ndarray) -> np.ndarray:
    """Decode bytes produced by :func:`encode_varints` into signed integers."""
    values = np.flatnonzero(data < 128)
    for start in range(0, len(values), _CHUNK_SIZE):
        chunk = values[start : start + _CHUNK_SIZE]
        active = np.arange(len(chunk))
        positions = chunk.copy()
        chunk[:] = data[positions]
        while len(unfinished := np.flatnonzero(data[positions - 1] > 127)):
            active = active[unfinished]
            positions = positions[unfinished] - 1
            chunk[active] = (chunk[active] << 7) | (data[positions] & 127)
    return values


class ShardMailbox:
    """Reads one shard's incoming messages and builds its outgoing ones."""

    def __init__(self, address: int, received: pa.RecordBatch | None = None):
        self.address, self._received = address, received

    def _of_kind(self, kind: str) -> pa.RecordBatch:
        return self._received.filter(pc.equal(self._received["kind"], kind))

    def read(self, kind: str, n_columns: int) -> np.ndarray:
        """Decode all received records of the given kind and return their columns."""
        return (
            decode_varints(flatten_binary(self._of_kind(kind)["payload"])[0])
            .reshape(-1, n_columns)
            .T
        )

    def senders(self, kind: str, n_columns: int) -> np.ndarray:
        """Return the sender of each record returned by :meth:`read`."""
        messages = self._of_kind(kind)
        data, offsets = flatten_binary(messages["payload"])
        n_values = np.add.reduceat(data < 128, offsets[:-1], dtype=np.int32)
        return np.repeat(messages["sender"].to_numpy(), n_values // n_columns)

    def send(
        self, kind: str, dest_shards: np.ndarray, *columns: np.ndarray
    ) -> BatchColumns:
        """Build one message per destination shard. Records must already be sorted by ``dest_shards``."""
        data, sizes = encode_varints(
            np.stack(columns, axis=1, dtype=np.int64, casting="unsafe").ravel()
        )
        starts = run_offsets(dest_shards)[:-1]
        return {
            "to": dest_shards[starts],
            "kind": pa.repeat(kind, len(starts)),
            "sender": np.full(len(starts), self.address),
            "payload": to_binary_array(
                data,
                lengths_to_offsets(
                    np.add.reduceat(sizes, starts * len(columns), dtype=np.int32)
                ),
            ),
        }

    def keep(self, kind: str, *columns: np.ndarray) -> BatchColumns:
        """Build a message addressed to this shard, to carry state to a later step."""
        return self.send(kind, np.broadcast_to(self.address, len(columns[0])), *columns)

    @staticmethod
    def report(*counters: int) -> BatchColumns:
        """Build a row of this shard's counters, which :meth:`MessageStore.figures` sums across shards."""
        return {
            "kind": ["figures"],
            "figures": [[int(counter) for counter in counters]],
        }


class MessageStore:
    """The materialized messages of one step, partitioned by kind."""

    def __init__(self, messages: DataFrame):
        self._step = Step(messages, partition_by="kind")

    def of(self, *kinds: str) -> DataFrame:
        """Return the messages of the given kinds."""
        return self._step.rows.filter(col("kind").isin(*kinds)).select(
            "kind", "to", "sender", "payload"
        )

    def figures(self, n_counters: int) -> list[int]:
        """Return the sum of each reported counter across all shards."""
        reports = self._step.rows.filter(col("kind") == "figures")
        return [
            total or 0
            for total in reports.agg(
                *(F.sum(get("figures", i)) for i in range(n_counters))
            ).first()
        ]

    def drop(self, *kinds: str) -> None:
        """Release the stored messages of the given kinds."""
        self._step.drop_partitions(*kinds)


def deliver(
    handler: Callable[[ShardMailbox], Iterable[BatchColumns]],
    *message_dfs: DataFrame,
    schema: str = MESSAGE_SCHEMA,
) -> DataFrame:
    """Shuffle messages to their destination shards, and call ``handler`` once for each shard that receives any."""

    def process_partition(batches):
        for received in rebatch_by_group(batches, "to"):
            yield from handler(ShardMailbox(received["to"][0].as_py(), received))

    shuffled = (
        reduce(DataFrame.union, message_dfs)
        .repartition("to")
        .sortWithinPartitions("to", "sender")
    )
    return map_batches(shuffled, process_partition, schema)
