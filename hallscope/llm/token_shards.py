"""Store a tokenised corpus as compressed wavelet-matrix shards that support reads, counts and search.

Shards are written to ``<folder>/shards/*.wm``, and ``<folder>/manifest.parquet`` records each shard's
offset in the corpus. A shard file has a header (magic bytes, then document, token and bit-plane
counts) followed by one checksummed Zstandard frame containing the document table and the bit planes.
Rank directories are rebuilt from the planes on load.
"""

import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring, xxhash64

from hallscope.llm.arrays import lengths_to_offsets, run_offsets
from hallscope.llm.corpus import doc_id, text_bytes
from hallscope.llm.steps import Step
from hallscope.llm.tasks import (
    Batches,
    BatchColumns,
    to_binary_array,
    map_batches,
    split_batches_by_bytes,
)
from hallscope.llm.tokenizing import (
    TOKEN_ID_DTYPE,
    Vocabulary,
    library_encoder,
    append_end_id,
)
from hallscope.llm.wavelet import WaveletMatrix
from hallscope.session import get_shuffle_partitions
from hallscope.sinks.named_files import SharedFolder
from hallscope.storage import exists, make_folder

_MAGIC = b"TOKWM001"
_HEADER_FORMAT = "<8sQQB"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
_IDS_PER_BATCH = 1 << 20
_TASK_DIGITS = 8


class Shard:
    """A contiguous range of documents and the wavelet matrix of their token ids."""

    def __init__(self, documents: np.ndarray, matrix: WaveletMatrix):
        self.documents, self.matrix = documents, matrix
        self.bounds = lengths_to_offsets(documents["n_tokens"])

    def to_bytes(self) -> bytes:
        """Serialise the shard to its file format."""
        planes = self.matrix.packed_planes
        body = zstandard.ZstdCompressor(1, write_checksum=True).compress(
            self.documents.tobytes() + planes.tobytes()
        )
        return (
            struct.pack(
                _HEADER_FORMAT,
                _MAGIC,
                len(self.documents),
                self.matrix.length,
                len(planes),
            )
            + body
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> "Shard":
        """Deserialise a shard, raising an error if the file is corrupt."""
        magic, n_documents, n_tokens, n_planes = struct.unpack_from(
            _HEADER_FORMAT, content
        )
        if magic != _MAGIC:
            raise ValueError("not a token shard")
        body = zstandard.decompress(
            memoryview(content)[struct.calcsize(_HEADER_FORMAT) :]
        )
        documents = np.frombuffer(body, _DOCUMENT_DTYPE, n_documents)
        planes = np.frombuffer(body, np.uint8, offset=documents.nbytes).reshape(
            n_planes, -1
        )
        return cls(documents, WaveletMatrix(planes, n_tokens))

    def doc_ids(self, indices: np.ndarray | slice) -> pa.Array:
        """Return the ids of the documents at the given indices."""
        selected = self.documents[indices]
        return pa.array(selected["doc_id"].copy(), mask=~selected["has_id"])

    def locate(self, positions: np.ndarray) -> BatchColumns:
        """Map shard-local positions to a ``doc_id`` and an ``offset`` within that document."""
        doc_indices = np.searchsorted(self.bounds, positions, "right") - 1
        return {
            "doc_id": self.doc_ids(doc_indices),
            "offset": positions - self.bounds[doc_indices],
        }


def _build_shards(
    vocabulary: Vocabulary, end_id: int, shard_tokens: int, batches: Batches
) -> Iterator[Shard]:
    doc_tables, id_buffer = [], []
    for batch in split_batches_by_bytes(batches, min(2 << 20, shard_tokens)):
        ids, offsets = append_end_id(
            vocabulary.load(library_encoder).encode(batch["text"]), end_id
        )
        has_id = batch["doc_id"].is_valid().to_numpy(zero_copy_only=False)
        doc_tables.append(
            np.rec.fromarrays(
                [batch["doc_id"].fill_null(0), has_id, np.diff(offsets)],
                dtype=_DOCUMENT_DTYPE,
            )
        )
        id_buffer.append(ids.astype(np.min_scalar_type(ids.max())))
        if sum(map(len, id_buffer)) >= shard_tokens:
            yield Shard(
                np.concatenate(doc_tables),
                WaveletMatrix.build(np.concatenate(id_buffer)),
            )
            doc_tables, id_buffer = [], []
    if id_buffer:
        yield Shard(
            np.concatenate(doc_tables), WaveletMatrix.build(np.concatenate(id_buffer))
        )


def _write_files(
    folder_uri: str, fill: Callable[[Batches], Iterable[Shard]], batches: Batches
) -> Iterator[BatchColumns]:
    for shard_index, shard in enumerate(fill(batches)):
        content = shard.to_bytes()
        partition_id = TaskContext.get().partitionId()
        file_name = f"{partition_id:0{_TASK_DIGITS}d}-{shard_index:06d}-{xxhash.xxh3_64_hexdigest(content)}.wm"
        SharedFolder(folder_uri).write(file_name, content)
        sizes = {
            "n_documents": len(shard.documents),
            "n_tokens": shard.matrix.length,
            "n_bytes": len(content),
        }
        yield {
            "file": [file_name],
            **{column: [size] for column, size in sizes.items()},
        }


def with_start_offsets(files_df: DataFrame) -> DataFrame:
    """Add each file's ``start`` offset using a two-level prefix sum, within and across buckets of 1,000 tasks."""

    def preceding_tokens(window: WindowSpec) -> Column:
        return F.sum("n_tokens").over(window) - col("n_tokens")

    files_df = files_df.withColumn("thousand", substring("file", 1, _TASK_DIGITS - 3))
    bucket_totals = files_df.groupBy("thousand").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    bucket_offsets = bucket_totals.select(
        "thousand", preceding_tokens(Window.orderBy("thousand")).alias("start")
    )
    start = col("start") + preceding_tokens(
        Window.partitionBy("thousand").orderBy("file")
    )
    return (
        files_df.join(bucket_offsets, "thousand")
        .withColumn("start", start)
        .drop("thousand")
    )


def _map_shard_files(
    folder_uri: str,
    visit: Callable[[Shard, int], Iterable[BatchColumns]],
    batches: Batches,
) -> Iterator[BatchColumns]:
    for batch in batches:
        for file_name, start in zip(
            batch["file"].to_pylist(), batch["start"].to_pylist()
        ):
            if (content := SharedFolder(folder_uri).read(file_name)) is None:
                raise FileNotFoundError(f"{folder_uri}/{file_name}")
            yield from visit(Shard.from_bytes(content), start)


def _read_shard_documents(shard: Shard, start: int) -> Iterator[BatchColumns]:
    ids = shard.matrix.to_array()
    batch_offsets = run_offsets(shard.bounds[:-1] // _IDS_PER_BATCH)
    for doc_start, doc_stop in zip(batch_offsets, batch_offsets[1:]):
        offsets = shard.bounds[doc_start : doc_stop + 1]
        yield {
            "doc_id": shard.doc_ids(slice(doc_start, doc_stop)),
            "start": start + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": to_binary_array(
                ids[offsets[0] : offsets[-1]].astype(TOKEN_ID_DTYPE),
                offsets - offsets[0],
            ),
        }


def _count_tokens(tokens: list[int], shard: Shard, _: int) -> Iterator[BatchColumns]:
    yield {"token": tokens, "n": [shard.matrix.count(token) for token in tokens]}


def _find_occurrences(token: int, shard: Shard, start: int) -> Iterator[BatchColumns]:
    for batch_start in range(0, shard.matrix.length, _IDS_PER_BATCH):
        positions = shard.matrix.occurrences(
            token, batch_start, batch_start + _IDS_PER_BATCH
        )
        yield {"position": start + positions, **shard.locate(positions)}


def _read_token_range(
    low: int, high: int, shard: Shard, start: int
) -> Iterator[BatchColumns]:
    stop = min(high - start, shard.matrix.length)
    batch_size = _IDS_PER_BATCH // 16
    for batch_start in range(max(low - start, 0), stop, batch_size):
        positions = np.arange(batch_start, min(batch_start + batch_size, stop))
        yield {
            "position": start + positions,
            **shard.locate(positions),
            "token": shard.matrix.access(positions),
        }


class TokenShards:
    """Reader for the output of :func:`write_token_shards`. Every query runs as Spark tasks over the shard files."""

    def __init__(self, spark: SparkSession, folder: str):
        self.manifest = spark.read.parquet(f"{folder}/manifest.parquet")
        self._uri = make_folder(spark, f"{folder}/shards")

    def _visit(
        self,
        files_df: DataFrame,
        visit: Callable[[Shard, int], Iterable[BatchColumns]],
        schema: str,
    ) -> DataFrame:
        partitioned_df = files_df.repartitionByRange(
            get_shuffle_partitions(files_df.sparkSession), "file"
        )
        return map_batches(
            partitioned_df, partial(_map_shard_files, self._uri, visit), schema
        )

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` offset in the corpus, ``n_tokens`` and binary ``ids``."""
        return self._visit(
            self.manifest,
            _read_shard_documents,
            "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY",
        )

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Return ``n_occurrences`` for each ``token``, using only rank queries."""
        file_counts = self._visit(
            self.manifest,
            partial(_count_tokens, sorted(set(tokens))),
            "token BIGINT, n BIGINT",
        )
        return file_counts.groupBy("token").agg(F.sum("n").alias("n_occurrences"))

    def occurrences(self, token: int) -> DataFrame:
        """Find every corpus ``position`` of a token, with its ``doc_id`` and document ``offset``, using select queries."""
        return self._visit(
            self.manifest,
            partial(_find_occurrences, token),
            "position BIGINT, doc_id BIGINT, offset BIGINT",
        )

    def between(self, start: int, stop: int) -> DataFrame:
        """Return the ``token`` at each ``position`` in ``[start, stop)``, reading only the overlapping shards."""
        files_df = self.manifest.filter(
            (col("start") < stop) & (col("start") + col("n_tokens") > start)
        )
        schema = "position BIGINT, doc_id BIGINT, offset BIGINT, token BIGINT"
        return self._visit(files_df, partial(_read_token_range, start, stop), schema)


def write_token_shards(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = 1 << 23,
) -> TokenShards:
    """Tokenise each ``text``, append ``end_id`` and write the token ids in ascending ``doc_id`` order.

    A shard is flushed once it reaches ``shard_tokens`` tokens, and documents are never split across
    shards. A null or empty text produces only the end id. Every row is written: duplicate document ids
    are ordered by a hash of their text, and null ids sort last. Empty input produces an empty
    manifest. Other columns are ignored.

    Shards are written atomically under content-addressed names. The manifest is written last and
    lists only the output of successful tasks, so task failures and retries are safe. Raises
    ``FileExistsError`` if the folder already has a manifest.
    """
    spark = documents.sparkSession
    if exists(spark, f"{folder}/manifest.parquet"):
        raise FileExistsError(f"{folder} holds a corpus already")
    sort_keys = [col("doc_id").asc_nulls_last(), xxhash64("text")]
    sorted_df = (
        documents.select(doc_id(), text_bytes())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    build_shards = partial(
        _build_shards, Vocabulary(spark, tokenizer_path), end_id, shard_tokens
    )
    write_shards = partial(
        _write_files, make_folder(spark, f"{folder}/shards"), build_shards
    )
    write_step = Step(
        map_batches(
            sorted_df,
            write_shards,
            "file STRING, n_documents BIGINT, n_tokens BIGINT, n_bytes BIGINT",
        )
    )
    with_start_offsets(write_step.rows).write.parquet(f"{folder}/manifest.parquet")
    write_step.drop()
    return TokenShards(spark, folder)
