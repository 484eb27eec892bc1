"""Pack documents into full training sequences with balanced compute cost.

With attention masked at document boundaries, a piece of n tokens costs ``n + n * n / attention_parity``,
so equal token counts do not imply equal work. Pieces are placed longest first, each into the lowest-cost
sequence with enough free space, as in Graham's longest-processing-time (LPT) scheduling rule.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from heapq import heapify, heappop, heappush

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from hallscope.llm.arrays import lengths_to_offsets, concat_ranges
from hallscope.llm.corpus import get_corpus_size, doc_id, text_bytes
from hallscope.llm.tasks import (
    Batches,
    BatchColumns,
    to_binary_array,
    flatten_binary,
    map_batches,
    split_batches_by_bytes,
    rebatch_by_group,
)
from hallscope.llm.tokenizing import (
    TOKEN_ID_DTYPE,
    Vocabulary,
    library_encoder,
    append_end_id,
)

_PIECES_SCHEMA = "doc_id BIGINT, content BIGINT, repeat BIGINT, start BIGINT, doc_tokens BIGINT, ids BINARY"
_PLACED_PIECES_SCHEMA = (
    "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, sequence_id BIGINT, offset BIGINT,"
    " cost DOUBLE, ids BINARY"
)


@dataclass(frozen=True)
class PackingConfig:
    """Sequence capacity and cost model for packing.

    ``attention_parity`` is the length at which attention costs as much as all other layers, about
    six times the model's width. Pieces are never split to fill a gap smaller than ``min_gap`` tokens.
    """

    capacity: int = 2048
    attention_parity: float = 6144.0
    min_gap: int = 8

    def __post_init__(self):
        if min(self.capacity, self.attention_parity, self.min_gap) <= 0:
            raise ValueError("capacity, attention_parity and min_gap must be positive")

    def cost(self, length):
        """Return the compute cost of a piece, in units of one token's non-attention cost."""
        return length + length * length / self.attention_parity

    def place(self, lengths: list[int]) -> list[tuple[int, int, int, int, int]]:
        """Pack items of up to ``capacity`` tokens, returning (item, start in item, length, sequence, offset) tuples.

        Packing starts with the minimum number of sequences that can hold all tokens. An item that fits in none
        fills the largest gap, and its remainder is requeued. Ties are broken by lowest item and sequence index.
        """
        queue = [(-length, item, 0) for item, length in enumerate(lengths)]
        heapify(queue)
        n_sequences = -(-sum(lengths) // self.capacity)
        # Lengths are non-increasing, so a sequence that fits one item fits all later ones until it is next used.
        cost_heap = [(0.0, sequence, self.capacity) for sequence in range(n_sequences)]
        space_heap, placements = [], []
        while queue:
            neg_length, item, n_placed = heappop(queue)
            n_remaining = -neg_length
            while space_heap and -space_heap[0][0] >= (
                n_remaining if cost_heap else min(n_remaining, self.min_gap)
            ):
                free_space, cost, sequence = heappop(space_heap)
                heappush(cost_heap, (cost, sequence, -free_space))
            if not cost_heap:
                cost_heap.append((0.0, n_sequences, self.capacity))
                n_sequences += 1
            cost, sequence, free_space = heappop(cost_heap)
            length = min(n_remaining, free_space)
            placements.append(
                (item, n_placed, length, sequence, self.capacity - free_space)
            )
            heappush(
                space_heap, (length - free_space, cost + self.cost(length), sequence)
            )
            if length < n_remaining:
                heappush(queue, (length - n_remaining, item, n_placed + length))
        return placements


def _tokenize_and_split(
    vocabulary: Vocabulary, end_id: int, capacity: int, batches: Batches
) -> Iterator[BatchColumns]:
    """Tokenize documents and split them into pieces of at most ``capacity`` tokens.

    ``repeat`` numbers identical rows within a task, acting as a salt that spreads them across pools.
    """
    content_counts = Counter()
    for batch in split_batches_by_bytes(batches, 2 << 20):
        token_ids, offsets = append_end_id(
            vocabulary.load(library_encoder).encode(batch["text"]), end_id
        )
        repeat_indices = np.zeros(batch.num_rows, np.int64)
        for row, content_hash in enumerate(batch["content"].to_pylist()):
            repeat_indices[row] = content_counts[content_hash]
            content_counts[content_hash] += 1
        lengths = np.diff(offsets)
        n_pieces = -(-lengths // capacity)
        rows = np.repeat(np.arange(batch.num_rows), n_pieces)
        starts = concat_ranges(0, n_pieces) * capacity
        yield {
            "doc_id": batch["doc_id"].take(rows),
            "content": batch["content"].take(rows),
            "repeat": repeat_indices[rows],
            "start": starts,
            "doc_tokens": lengths[rows],
            "ids": to_binary_array(
                token_ids, np.append(offsets[rows] + starts, len(token_ids))
            ),
        }


def _pack_pools(
    packing: PackingConfig, n_pools: int, batches: Batches
) -> Iterator[BatchColumns]:
    for pool in rebatch_by_group(batches, "pool"):
        data, byte_offsets = flatten_binary(pool["ids"])
        placements = packing.place(
            (np.diff(byte_offsets) // TOKEN_ID_DTYPE.itemsize).tolist()
        )
        items, item_starts, lengths, sequences, offsets = np.array(sorted(placements)).T
        yield {
            "doc_id": pool["doc_id"].take(items),
            "start": pool["start"].to_numpy()[items] + item_starts,
            "length": lengths,
            "doc_tokens": pool["doc_tokens"].take(items),
            "sequence_id": sequences * n_pools + pool["pool"][0].as_py(),
            "offset": offsets,
            "cost": packing.cost(lengths),
            "ids": to_binary_array(
                data.view(TOKEN_ID_DTYPE), lengths_to_offsets(lengths)
            ),
        }


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    packing: PackingConfig = PackingConfig(),
    pool_pieces: int = 4096,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id`` and assign every token to exactly one piece of one sequence.

    Each output row is a piece: ``doc_id``, ``start`` in the document, ``length``, ``doc_tokens``, ``sequence_id``,
    ``offset`` in the sequence, ``cost`` and binary ``ids``. Pieces are hash-partitioned into independently packed
    pools of at most roughly ``pool_pieces``, regardless of source, row order or input partitioning.

    Null or empty text produces only the end id. A text longer than ``capacity`` fills whole sequences, and
    its remainder is packed like any other document. Every row is packed, even if its id is null or duplicated.
    Empty input produces empty output. Other columns are ignored.
    """
    n_rows, n_bytes = get_corpus_size(documents)
    n_pools = (n_rows + n_bytes // packing.capacity) // pool_pieces + 1
    tokenize_fn = partial(
        _tokenize_and_split,
        Vocabulary(documents.sparkSession, tokenizer_path),
        end_id,
        packing.capacity,
    )
    texts = documents.select(doc_id(), text_bytes()).withColumn(
        "content", xxhash64("doc_id", "text")
    )
    pools = (
        map_batches(texts, tokenize_fn, _PIECES_SCHEMA)
        .withColumn("pool", pmod(xxhash64("content", "repeat", "start"), lit(n_pools)))
        .repartition("pool")
        .sortWithinPartitions("pool", "doc_id", "content", "start")
    )
    return map_batches(
        pools, partial(_pack_pools, packing, n_pools), _PLACED_PIECES_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with binary ``ids`` padded to ``capacity``, ``doc_ids``, ``lengths`` and total ``cost``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), F.sum("cost").alias("cost"))
        .select(
            "sequence_id",
            rpad(concatenated_ids, capacity * TOKEN_ID_DTYPE.itemsize, padding).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
            "cost",
        )
    )
