"""Document scoring with a hierarchical Pitman-Yor language model trained on the whole corpus.

The model uses the Chinese restaurant franchise representation: every context has a restaurant, and each
of its tables is a customer in the parent restaurant, whose context omits the oldest word. All contexts
back off to one root with a uniform base distribution over the vocabulary (Teh, "A Hierarchical Bayesian
Language Model based on Pitman-Yor Processes", 2006). A cell is a (context, word) pair.

The model is never collected or broadcast. Work is partitioned into three kinds of bounded-size units:

* document blocks, which pre-aggregate n-gram counts before the shuffle and sum the final scores;
* franchise shards, which hold the cells, hash-partitioned by their last two words so that the
  restaurant of a frequent context is spread across all shards;
* aggregator shards, which hold the restaurant totals and the root's cells, hash-partitioned by key.

A Gibbs sweep resamples all franchise shards in parallel using the totals from the previous sweep, as in
Newman et al., "Distributed Algorithms for Topic Models" (2009), and then resamples the root.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from hallscope.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    run_offsets,
    splitmix64,
    sum_by_group,
)
from hallscope.llm.corpus import get_corpus_size, doc_id, text_bytes
from hallscope.llm.parcels import MESSAGE_SCHEMA, MessageStore, ShardMailbox, deliver
from hallscope.llm.restaurants import PitmanYor, Seating
from hallscope.llm.tasks import (
    Batches,
    BatchColumns,
    map_batches,
    split_batches_by_bytes,
)
from hallscope.llm.words import WordBatch

_SCORES_SCHEMA = "doc_id BIGINT, held_out BOOLEAN, n_tokens BIGINT, n_known BIGINT, base_score DOUBLE, score DOUBLE"
_UNKNOWN, _START, _FIRST_WORD = 0, 1, 2
_MIN_SHARDS = 8
# Log probabilities are quantized to integer multiples of this for the shuffle, which also makes sums order-independent.
_LOG_PROB_QUANTUM = -(2.0**-24)


@dataclass(frozen=True)
class LanguageModel:
    """Model and sampler settings. ``levels`` holds the parameters for each context length, starting at the root."""

    levels: Sequence[PitmanYor] = (PitmanYor(0.7), PitmanYor(0.85))
    burn_in: int = 3
    n_samples: int = 3
    seed: int = 0

    def __post_init__(self):
        if len(self.levels) < 2 or self.n_samples < 1 or self.burn_in < 0:
            raise ValueError(
                "need two levels or more, one sample or more and no negative burn-in"
            )

    @property
    def order(self) -> int:
        """The number of words in an n-gram."""
        return len(self.levels)


@dataclass(frozen=True)
class _SweepState:
    """Settings and global counts shared by all tasks in a step."""

    model: LanguageModel
    n_shards: int
    train_tokens: int = 0
    n_types: int = 0
    number: int = 0
    root_customers: int = 0
    root_tables: int = 0

    def rng(self, post: ShardMailbox, stream_id: int) -> np.random.Generator:
        """Return a deterministically seeded generator, so a retried task draws the same numbers."""
        return np.random.default_rng(
            [self.model.seed, self.number, post.address, stream_id]
        )

    def route(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hash-partition ``keys``, returning the sorted shard ids and the permutation that sorts the keys by shard."""
        shards = (splitmix64(keys) % np.uint64(self.n_shards)).astype(
            np.min_scalar_type(self.n_shards)
        )
        order = np.argsort(shards, kind="stable")
        return shards[order].astype(np.int64), order


def _invert_permutation(order: np.ndarray) -> np.ndarray:
    inverse = np.empty_like(order)
    inverse[order] = np.arange(len(order))
    return inverse


def _distinct_rows(
    columns: Sequence[np.ndarray],
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the sorted distinct rows of the id columns, and each input row's index into them."""
    row_ids = columns[0]
    for column in columns[1:]:
        radix = int(column.max()) + 1
        if (int(row_ids.max()) + 1) * radix >= 2**63:
            row_ids = np.unique(row_ids, return_inverse=True)[1]
        row_ids = row_ids * radix + column
    distinct, row_ids = np.unique(row_ids, return_inverse=True)
    representatives = np.empty(len(distinct), np.int64)
    representatives[row_ids] = np.arange(len(row_ids))
    return [column[representatives] for column in columns], row_ids


def _extract_ngrams(
    sweep: _SweepState, tokens: np.ndarray, n_tokens: np.ndarray
) -> tuple[np.ndarray, list, np.ndarray]:
    """Return the destination shards, the block's distinct n-grams (newest word first) and each token's n-gram index."""
    columns = [tokens]
    for _ in range(sweep.model.order - 1):
        columns.append(np.roll(columns[-1], 1))
        columns[-1][lengths_to_offsets(n_tokens)[:-1]] = _START
    ngrams, inverse = _distinct_rows(columns)
    dest_shards, order = sweep.route(splitmix64(ngrams[0]).view(np.int64) ^ ngrams[1])
    return (
        dest_shards,
        [column[order] for column in ngrams],
        _invert_permutation(order)[inverse],
    )


def _tokenize_blocks(
    sweep: _SweepState, block_bytes: int, batches: Batches
) -> Iterator[BatchColumns]:
    """Dictionary-encode each block's tokens as ``codes``, and request global ids and counts for its distinct words."""
    for block_index, batch in enumerate(split_batches_by_bytes(batches, block_bytes)):
        post = ShardMailbox((TaskContext.get().partitionId() << 32) + block_index)
        words = WordBatch(batch["text"])
        hashes, codes = words.dictionary()
        # Words are never empty, so the empty string can serve as the end-of-text token.
        codes = np.insert(codes, words.bounds[1:], len(hashes))
        hashes = np.append(hashes, np.uint64(xxhash.xxh3_64_intdigest(b"")))
        held_out = np.asarray(batch["held_out"])
        n_tokens = words.counts + 1
        counts = np.bincount(
            codes[np.repeat(~held_out, n_tokens)], minlength=len(hashes)
        )
        dest_shards, order = sweep.route(hashes)
        doc_ids = batch["doc_id"]
        yield post.keep(
            "documents",
            doc_ids.fill_null(0).to_numpy(),
            np.asarray(doc_ids.is_null()),
            held_out,
            n_tokens,
        )
        yield post.keep("codes", codes)
        yield post.keep("asked", order)
        yield post.send("words", dest_shards, hashes[order], counts[order])


def _assign_word_ids(sweep: _SweepState, post: ShardMailbox) -> Iterator[BatchColumns]:
    """Assign ids by frequency, so common words encode as short varints. Words unseen in training get ``_UNKNOWN``."""
    hashes, counts = post.read("words", 2)
    distinct, inverse = np.unique(hashes, return_inverse=True)
    counts = sum_by_group(inverse, counts, len(distinct))
    ranks = _invert_permutation(np.argsort(-counts, kind="stable"))
    word_ids = np.where(
        counts > 0, _FIRST_WORD + ranks * sweep.n_shards + post.address, _UNKNOWN
    )
    yield post.send("ids", post.senders("words", 2), word_ids[inverse], counts[inverse])
    yield post.report(counts.sum(), np.count_nonzero(counts))


def _count_ngrams(sweep: _SweepState, post: ShardMailbox) -> Iterator[BatchColumns]:
    """Compute a block's unigram scores from the global word counts, and send its n-gram training counts to the franchises."""
    _, _, held_out, n_tokens = post.read("documents", 4)
    word_ids, counts = post.read("ids", 2)[
        :, _invert_permutation(post.read("asked", 1)[0])
    ]
    codes = post.read("codes", 1)[0]
    doc_starts = lengths_to_offsets(n_tokens)[:-1]
    base_scores = np.add.reduceat(
        np.log10((counts + 1) / (sweep.train_tokens + sweep.n_types + 1))[codes],
        doc_starts,
    )
    yield post.keep(
        "base",
        np.add.reduceat((counts > 0)[codes], doc_starts, dtype=np.int64),
        base_scores.view(np.int64),
    )
    yield post.keep("tokens", tokens := word_ids[codes])
    dest_shards, ngrams, ngram_indices = _extract_ngrams(sweep, tokens, n_tokens)
    yield post.send(
        "ngrams",
        dest_shards,
        *ngrams,
        np.bincount(
            ngram_indices[np.repeat(held_out == 0, n_tokens)],
            minlength=len(dest_shards),
        ),
    )


class _Franchise:
    """One shard's cells at every level. Level 0 holds the dishes (words), whose seating is stored by the aggregators.

    ``ngrams`` are sorted with the newest word first, so a cell's children are contiguous in the next level.
    """

    def __init__(
        self, sweep: _SweepState, ngrams: Sequence[np.ndarray], counts: np.ndarray
    ):
        self.counts, self.parents = counts, [None]
        is_new_cell = run_start_mask(ngrams[0])
        context_keys = 0
        keys_by_level = []
        self.dishes = ngrams[0][is_new_cell]
        for level, words in enumerate(ngrams[1:]):
            parent_indices = np.cumsum(is_new_cell) - 1
            is_new_cell = is_new_cell | run_start_mask(words)
            context_keys = (
                splitmix64(context_keys, level).view(np.int64) ^ words
                if level
                else words
            )
            self.parents.append(parent_indices[is_new_cell])
            keys_by_level.append(context_keys[is_new_cell])
        keys, inverse = np.unique(np.concatenate(keys_by_level), return_inverse=True)
        self.context_ledgers, order = sweep.route(keys)
        self.contexts = keys[order]
        self.restaurants = [
            None,
            *np.split(
                _invert_permutation(order)[inverse],
                np.cumsum([len(c) for c in keys_by_level])[:-1],
            ),
        ]
        self.dish_ledgers, self.dish_order = sweep.route(self.dishes)

    def customers_above(self, level: int, tables: np.ndarray) -> np.ndarray:
        """Return the customer count of each parent cell, which is the sum of its children's tables at ``level``."""
        return np.add.reduceat(tables, run_offsets(self.parents[level])[:-1])

    def predictions(
        self, sweep: _SweepState, post: ShardMailbox
    ) -> tuple[list[Seating], list[np.ndarray]]:
        """Return the cells' seating and predictive probabilities at each level after the given sweep."""
        totals = post.read(f"totals{sweep.number}", 2)
        level_ends = np.cumsum([len(parents) for parents in self.parents[1:]])
        tables_by_level = [
            None,
            *np.split(post.read(f"tables{sweep.number}", 1)[0], level_ends[:-1]),
        ]
        seatings, customers = [], self.counts
        for level in range(sweep.model.order - 1, 0, -1):
            seatings.insert(
                0,
                Seating(
                    customers,
                    tables_by_level[level],
                    *(t[self.restaurants[level]] for t in totals),
                ),
            )
            customers = self.customers_above(level, tables_by_level[level])
        root_counts = post.read(f"root{sweep.number}", 2)[
            :, _invert_permutation(self.dish_order)
        ]
        seatings.insert(
            0, Seating(*root_counts, sweep.root_customers, sweep.root_tables)
        )
        probs = [sweep.model.levels[0].predict(seatings[0], 1 / (sweep.n_types + 1))]
        for process, seating, parents in zip(
            sweep.model.levels[1:], seatings[1:], self.parents[1:]
        ):
            probs.append(process.predict(seating, probs[-1][parents]))
        return seatings, probs

    def seat(
        self,
        post: ShardMailbox,
        sweep_number: int,
        choose_tables: Callable[[int, np.ndarray], np.ndarray],
    ) -> Iterator[BatchColumns]:
        """Apply ``choose_tables(level, customers)``, longest contexts first, and send the counts to the aggregators."""
        customers, tables_by_level, totals = (
            self.counts,
            [],
            np.zeros((2, len(self.contexts)), np.int64),
        )
        for level in range(len(self.parents) - 1, 0, -1):
            tables_by_level.insert(0, tables := choose_tables(level, customers))
            totals += [
                sum_by_group(self.restaurants[level], counts, len(self.contexts))
                for counts in (customers, tables)
            ]
            customers = self.customers_above(level, tables)
        yield post.keep(f"tables{sweep_number}", np.concatenate(tables_by_level))
        yield post.send("contexts", self.context_ledgers, self.contexts, *totals)
        yield post.send(
            "dishes",
            self.dish_ledgers,
            self.dishes[self.dish_order],
            customers[self.dish_order],
        )


def _init_franchise(sweep: _SweepState, post: ShardMailbox) -> Iterator[BatchColumns]:
    """Build and seat a shard's cells, storing each block's requests as delta-encoded cell indices.

    N-grams that only occur in held-out text become cells without customers.
    """
    *ngrams, counts = post.read("ngrams", sweep.model.order + 1)
    ngrams, cell_indices = _distinct_rows(ngrams)
    counts = sum_by_group(cell_indices, counts, len(ngrams[0]))
    senders = post.senders("ngrams", sweep.model.order + 1)
    yield post.keep(
        "askers", senders[run_start_mask(senders)], np.diff(run_offsets(senders))
    )
    yield post.keep("steps", np.diff(cell_indices, prepend=0) % len(counts))
    yield post.keep("cells", *ngrams, counts)

    def estimate_initial_tables(level: int, customers: np.ndarray) -> np.ndarray:
        return np.rint(customers ** sweep.model.levels[level].discount).astype(np.int64)

    yield from _Franchise(sweep, ngrams, counts).seat(post, 0, estimate_initial_tables)


def _read_franchise(sweep: _SweepState, post: ShardMailbox) -> _Franchise:
    *ngrams, counts = np.ascontiguousarray(post.read("cells", sweep.model.order + 1))
    return _Franchise(sweep, ngrams, counts)


def _resample_franchise(
    sweep: _SweepState, post: ShardMailbox
) -> Iterator[BatchColumns]:
    """Sample each dish's parent probability, then resample the table counts of cells with more than one customer."""
    franchise = _read_franchise(sweep, post)
    rng = sweep.rng(post, 0)
    seatings, probs = franchise.predictions(sweep, post)

    def sample_tables(level: int, customers: np.ndarray) -> np.ndarray:
        tables = np.minimum(customers, 1)
        free_cells = np.flatnonzero(customers > 1)
        concentration = (
            sweep.model.levels[level - 1].strength + seatings[level - 1].all_customers
        )
        parent_probs = (
            rng.standard_gamma(probs[level - 1] * concentration) / concentration
        )[franchise.parents[level][free_cells]]
        total_tables = seatings[level].all_tables[free_cells]
        tables[free_cells] = sweep.model.levels[level].reseat(
            rng, customers[free_cells], total_tables, parent_probs
        )
        return tables

    yield from franchise.seat(post, sweep.number + 1, sample_tables)


def _aggregate_restaurant_totals(
    sweep: _SweepState, post: ShardMailbox
) -> Iterator[BatchColumns]:
    """Sum the partial counts for each restaurant, resample the root, and send the totals back to the franchises."""
    keys, *partial_counts = post.read("contexts", 3)
    distinct, inverse = np.unique(keys, return_inverse=True)
    totals = (
        sum_by_group(inverse, counts, len(distinct))[inverse]
        for counts in partial_counts
    )
    yield post.send(f"totals{sweep.number}", post.senders("contexts", 3), *totals)
    keys, customers = post.read("dishes", 2)
    distinct, inverse = np.unique(keys, return_inverse=True)
    customers = sum_by_group(inverse, customers, len(distinct))
    tables = sweep.model.levels[0].reseat(
        sweep.rng(post, 1), customers, sweep.root_tables, 1 / (sweep.n_types + 1)
    )
    yield post.send(
        f"root{sweep.number}",
        post.senders("dishes", 2),
        customers[inverse],
        tables[inverse],
    )
    yield post.report(customers.sum(), tables.sum())


def _average_samples(
    samples: list[_SweepState], post: ShardMailbox
) -> Iterator[BatchColumns]:
    franchise = _read_franchise(samples[0], post)
    mean_probs = sum(
        franchise.predictions(sample, post)[1][-1] for sample in samples
    ) / len(samples)
    yield post.keep("surprises", np.rint(np.log10(mean_probs) / _LOG_PROB_QUANTUM))


def _send_log_probs(post: ShardMailbox) -> Iterator[BatchColumns]:
    """Send each block the log probabilities of its n-grams, in request order."""
    quantized_log_probs = post.read("surprises", 1)[0]
    index_deltas = post.read("steps", 1)[0]
    yield post.send(
        "answers",
        np.repeat(*post.read("askers", 2)),
        quantized_log_probs[np.cumsum(index_deltas) % len(quantized_log_probs)],
    )


def _sum_document_scores(
    sweep: _SweepState, post: ShardMailbox
) -> Iterator[BatchColumns]:
    (doc_ids, is_null_id, held_out, n_tokens), (n_known, base_scores) = post.read(
        "documents", 4
    ), post.read("base", 2)
    ngram_indices = _extract_ngrams(sweep, post.read("tokens", 1)[0], n_tokens)[2]
    yield {
        "doc_id": pa.array(doc_ids, mask=is_null_id == 1),
        "held_out": held_out == 1,
        "n_tokens": n_tokens,
        "n_known": n_known,
        "base_score": base_scores.view(float),
        "score": np.add.reduceat(
            post.read("answers", 1)[0][ngram_indices], lengths_to_offsets(n_tokens)[:-1]
        )
        * _LOG_PROB_QUANTUM,
    }


class _ChainState(NamedTuple):
    """The Markov chain state after one sweep: the franchises' table counts and the aggregators' totals."""

    sweep: _SweepState
    seated: MessageStore
    ledgers: MessageStore

    def parcels(self) -> DataFrame:
        """Return this state as messages addressed to the franchise shards."""
        sweep_number = self.sweep.number
        return self.seated.of(f"tables{sweep_number}").union(
            self.ledgers.of(f"totals{sweep_number}", f"root{sweep_number}")
        )

    def drop(self) -> None:
        """Release the stored messages for this sweep."""
        sweep_number = self.sweep.number
        self.seated.drop(f"tables{sweep_number}")
        self.ledgers.drop(f"totals{sweep_number}", f"root{sweep_number}")


def _finalize_sweep(sweep: _SweepState, seated: MessageStore) -> _ChainState:
    aggregated = MessageStore(
        deliver(
            partial(_aggregate_restaurant_totals, sweep),
            seated.of("contexts", "dishes"),
        )
    )
    seated.drop("contexts", "dishes")
    root_customers, root_tables = aggregated.figures(2)
    return _ChainState(
        replace(sweep, root_customers=root_customers, root_tables=root_tables),
        seated,
        aggregated,
    )


def _run_gibbs_sampler(sweep: _SweepState, franchises: MessageStore) -> MessageStore:
    """Run the sampler and return the log of each cell's mean predictive probability over the post-burn-in samples."""
    samples = [_finalize_sweep(sweep, franchises)]
    for iteration in range(sweep.model.burn_in + sweep.model.n_samples):
        latest = samples[-1]
        seated = MessageStore(
            deliver(
                partial(_resample_franchise, latest.sweep),
                franchises.of("cells"),
                latest.parcels(),
            )
        )
        if iteration <= sweep.model.burn_in:
            samples.pop().drop()
        samples.append(
            _finalize_sweep(replace(latest.sweep, number=iteration + 1), seated)
        )
    average_fn = partial(_average_samples, [sample.sweep for sample in samples])
    averaged = MessageStore(
        deliver(
            average_fn,
            franchises.of("cells"),
            *(sample.parcels() for sample in samples),
        )
    )
    for sample in samples:
        sample.drop()
    franchises.drop("cells")
    return averaged


def score_documents(
    documents: DataFrame,
    held_out: Column,
    model: LanguageModel = LanguageModel(),
    unit_bytes: int = 8 << 20,
) -> DataFrame:
    """Train the model on all rows where ``held_out`` is not true, and score every row with it.

    Tokens are ASCII-lowercased words plus one end-of-text token per document. Each output row has
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, the log10
    probabilities ``base_score`` (add-one unigrams) and ``score`` (the model), and the model's ``perplexity``.
    Words are identified by a 64-bit hash. ``unit_bytes`` is the amount of text per block and per shard.

    Null or empty text has only the end-of-text token, and long texts are not truncated. Each row is counted
    and scored separately, even if its id is null or duplicated. Without training rows, every token maps to
    the unknown token, which has probability 1. Empty input produces empty output. Other columns are ignored.
    """
    n_rows, n_bytes = get_corpus_size(documents)
    sweep = _SweepState(model, max(_MIN_SHARDS, (n_rows + n_bytes) // unit_bytes))
    texts = documents.select(
        doc_id(), text_bytes(), coalesce(held_out, lit(False)).alias("held_out")
    )
    blocks = MessageStore(
        map_batches(texts, partial(_tokenize_blocks, sweep, unit_bytes), MESSAGE_SCHEMA)
    )
    vocabulary = MessageStore(
        deliver(partial(_assign_word_ids, sweep), blocks.of("words"))
    )
    blocks.drop("words")
    train_tokens, n_types = vocabulary.figures(2)
    sweep = replace(
        sweep, train_tokens=train_tokens, n_types=n_types, root_tables=n_types
    )
    encoded_blocks = blocks.of("documents", "codes", "asked")
    ngram_counts = MessageStore(
        deliver(partial(_count_ngrams, sweep), encoded_blocks, vocabulary.of("ids"))
    )
    blocks.drop("codes", "asked")
    vocabulary.drop("ids")
    franchises = MessageStore(
        deliver(partial(_init_franchise, sweep), ngram_counts.of("ngrams"))
    )
    ngram_counts.drop("ngrams")
    log_probs = deliver(
        _send_log_probs,
        _run_gibbs_sampler(sweep, franchises).of("surprises"),
        franchises.of("askers", "steps"),
    )
    message_dfs = (
        blocks.of("documents"),
        ngram_counts.of("base", "tokens"),
        log_probs.drop("figures"),
    )
    return deliver(
        partial(_sum_document_scores, sweep), *message_dfs, schema=_SCORES_SCHEMA
    ).select(
        *(
            "doc_id",
            "held_out",
            "n_tokens",
            "n_known",
            lit(train_tokens).cast("bigint").alias("train_tokens"),
        ),
        *(
            "base_score",
            "score",
            F.pow(10.0, -col("score") / col("n_tokens")).alias("perplexity"),
        ),
    )
