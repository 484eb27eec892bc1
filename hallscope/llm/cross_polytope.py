"""Near-duplicate detection for embeddings using multiprobe cross-polytope LSH.

Based on Andoni et al., "Practical and Optimal LSH for Angular Distance" (2015). Each hash is the axis
nearest to a vector after a pseudo-random rotation, and several hashes form a bucket key. In each table
a vector is indexed in its best (home) bucket and also probes the next best ones. Probing vectors
("visitors") are compared with indexed vectors ("residents") in tiles of bounded size, which emit
neighbour counts and a spanning forest instead of pairs.

By the triangle inequality, vectors within half the threshold angle of a common centre all match each
other. Dense buckets are searched for such cliques first. Clique members are counted rather than
compared pairwise, and tiles only compare them with vectors outside the clique, so a large cluster of
near-duplicates has linear rather than quadratic cost.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    bitwise_not,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    exists,
    explode,
    floor,
    forall,
    greatest,
    isnotnull,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from hallscope.llm.arrays import run_offsets, splitmix64
from hallscope.llm.components import compute_spanning_stars, with_component_ids
from hallscope.llm.steps import Step
from hallscope.llm.tasks import Batches, BatchColumns, map_batches, rebatch_by_group

_MEMBERS_SCHEMA = "node BIGINT, clique BIGINT"
_MIN_AXES = 64
_VALUES_PER_BATCH = 1 << 15
# Cosine margin that keeps a clique's radius below half the threshold angle. Far larger than any rounding error.
_COSINE_EPSILON = 1e-9


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column in O(d log d). Length d must be a power of two."""
    n_axes, n_columns = columns.shape
    for level in range(n_axes.bit_length() - 1):
        halves = columns.reshape(1 << level, 2, -1)
        columns = np.empty_like(halves)
        np.add(halves[:, 0], halves[:, 1], out=columns[:, 0])
        np.subtract(halves[:, 0], halves[:, 1], out=columns[:, 1])
    return columns.reshape(n_axes, n_columns) / n_axes**0.5


@dataclass(frozen=True)
class CrossPolytopeIndex:
    """LSH index with ``n_tables`` tables of ``n_hashes`` hashes each. A vector probes ``n_probes`` buckets per table."""

    n_tables: int = 8
    n_hashes: int = 3
    n_probes: int = 4
    seed: int = 0

    def __post_init__(self):
        if (
            min(self.n_tables, self.n_hashes, self.n_probes) < 1
            or self.n_probes > _MIN_AXES
        ):
            raise ValueError(
                f"need at least one table, hash and probe, and at most {_MIN_AXES} probes"
            )

    def buckets(self, units: np.ndarray) -> np.ndarray:
        """Hash unit vectors of equal dimension to buckets indexed by (vector, table, probe). Probe 0 is the home bucket."""
        n_vectors, dim = units.shape
        padded = np.zeros(
            (max(_MIN_AXES, 1 << (dim - 1).bit_length()), n_vectors), np.float32
        )
        padded[:dim] = units.T
        shape = (self.n_tables, self.n_hashes, 3, len(padded), 1)
        all_signs = (splitmix64(np.arange(np.prod(shape)), self.seed) % 2).astype(
            np.float32
        ).reshape(shape) * 2 - 1
        table_codes = []
        for table, table_signs in enumerate(all_signs):
            codes = splitmix64(np.full((n_vectors, 1), dim), table)
            costs = np.zeros((n_vectors, 1))
            for rotation in table_signs:
                rotated = padded
                for signs in rotation:
                    rotated = hadamard_transform(rotated * signs)
                codes, costs = self._extend(
                    codes, costs, np.ascontiguousarray(rotated.T)
                )
            table_codes.append(codes)
        return np.stack(table_codes, axis=1).view(np.int64)

    def _extend(
        self, codes: np.ndarray, costs: np.ndarray, rotated: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend the lowest-cost probes by one hash. An axis's cost is its squared gap to the largest magnitude."""
        axes = np.argsort(-np.abs(rotated), axis=1)[:, : self.n_probes]
        values = np.take_along_axis(rotated, axes, axis=1)
        vertices = (2 * axes + (values < 0)).astype(np.uint64)
        gaps = np.abs(values[:, :1]) - np.abs(values)
        codes = (splitmix64(codes)[:, :, None] + vertices[:, None, :]).reshape(
            len(codes), -1
        )
        costs = (costs[:, :, None] + gaps[:, None, :] ** 2).reshape(len(codes), -1)
        best = np.argsort(costs, axis=1, kind="stable")[:, : self.n_probes]
        return np.take_along_axis(codes, best, axis=1), np.take_along_axis(
            costs, best, axis=1
        )


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """Convert vectors of equal dimension to L2-normalized rows in double precision."""
    matrix = vectors.flatten().to_numpy().astype(float).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))


def _split_by_dimension(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Split rows into small batches in which every ``embedding`` has the same dimension."""
    for batch in batches:
        dims = batch["embedding"].value_lengths().to_numpy()
        for dim in np.unique(dims):
            row_idx = np.flatnonzero(dims == dim)
            batch_size = max(_VALUES_PER_BATCH // max(dim, _MIN_AXES), 16)
            for start in range(0, len(row_idx), batch_size):
                yield batch.take(row_idx[start : start + batch_size])


def _hash_embeddings(
    index: CrossPolytopeIndex, batches: Batches
) -> Iterator[BatchColumns]:
    for batch in _split_by_dimension(batches):
        buckets = index.buckets(_normalize_vectors(batch["embedding"]))
        bucket_lists = pa.FixedSizeListArray.from_arrays(
            buckets.ravel(), index.n_tables * index.n_probes
        )
        yield dict(zip(batch.column_names, batch.columns)) | {"buckets": bucket_lists}


def _build_bucket_entries(
    points: DataFrame, index: CrossPolytopeIndex, *extra_cols: str
) -> DataFrame:
    """Explode to one row per ``node`` and probed ``bucket``, with its ``table`` and an ``is_home`` flag."""
    return points.select(
        "node", "label", *extra_cols, posexplode("buckets").alias("place", "code")
    ).select(
        *("node", *extra_cols, xxhash64("label", "code").alias("bucket")),
        floor(col("place") / index.n_probes).cast("int").alias("table"),
        (col("place") % index.n_probes == 0).alias("is_home"),
    )


def _cosine_to_centre(batch: pa.RecordBatch) -> np.ndarray:
    return (
        _normalize_vectors(batch["embedding"]) * _normalize_vectors(batch["centre"])
    ).sum(axis=1)


def _sum_neighbour_vectors(
    threshold: float, batches: Batches
) -> Iterator[BatchColumns]:
    """Emit each batch's ``total``, by ``clique`` and ``axis``, of the unit vectors that match their ``centre``."""
    for batch in _split_by_dimension(batches):
        units, (cliques, inverse) = _normalize_vectors(batch["embedding"]), np.unique(
            batch["clique"], return_inverse=True
        )
        totals = np.zeros((len(cliques), units.shape[1]))
        np.add.at(
            totals, inverse, units * (_cosine_to_centre(batch) >= threshold)[:, None]
        )
        rows, axes = np.indices(totals.shape).reshape(2, -1)
        yield {"clique": cliques[rows], "axis": axes, "total": totals.ravel()}


def _select_clique_members(
    threshold: float, batches: Batches
) -> Iterator[BatchColumns]:
    for batch in _split_by_dimension(batches):
        members = batch.filter(
            _cosine_to_centre(batch) >= ((1 + threshold) / 2) ** 0.5 + _COSINE_EPSILON
        )
        yield {"node": members["node"], "clique": members["clique"]}


def _with_cliques(
    points: DataFrame, index: CrossPolytopeIndex, threshold: float, crowd_size: int
) -> DataFrame:
    """Add a nullable ``clique`` column. A clique takes its pivot's id and is centred on the mean of the pivot's neighbours.

    The same hash selects each bucket's pivot and each point's clique, so near-duplicates are assigned
    to the same clique even when they fall into different buckets.
    """

    def pick_by_min_hash(id_col: str) -> Column:
        return min_by(id_col, xxhash64(id_col)).alias("clique")

    home_entries = _build_bucket_entries(points, index).filter("is_home")
    bucket_sizes = home_entries.groupBy("bucket").agg(
        count("*").alias("n_residents"), pick_by_min_hash("node")
    )
    dense_buckets = Step(bucket_sizes.filter(col("n_residents") >= crowd_size)).rows
    if dense_buckets.isEmpty():
        return points.withColumn("clique", lit(None).cast("bigint"))
    vectors = points.select("node", "embedding")
    candidates = Step(
        home_entries.join(dense_buckets, "bucket")
        .select("node", "clique")
        .distinct()
        .join(vectors, "node")
    )
    pivots = candidates.rows.filter("node = clique").select(
        "clique", col("embedding").alias("centre")
    )
    sum_neighbours = partial(_sum_neighbour_vectors, threshold)
    schema = "clique BIGINT, axis BIGINT, total DOUBLE"
    centres = Step(
        map_batches(candidates.rows.join(pivots, "clique"), sum_neighbours, schema)
        .groupBy("clique", "axis")
        .agg(F.sum("total").alias("total"))
        .groupBy("clique")
        .agg(sort_array(collect_list(struct("axis", "total")))["total"].alias("centre"))
        .filter(exists("centre", lambda total: total != 0))
    )
    members = map_batches(
        candidates.rows.join(centres.rows, "clique"),
        partial(_select_clique_members, threshold),
        _MEMBERS_SCHEMA,
    )
    assigned = Step(
        points.join(
            members.groupBy("node").agg(pick_by_min_hash("clique")), "node", "left"
        )
    )
    candidates.drop()
    centres.drop()
    return assigned.rows


def _compute_bucket_sizes(entries: DataFrame) -> DataFrame:
    """Count probing and indexed vectors per bucket with pairs to compare, overall (``all``) and in its largest clique."""
    sizes = struct(count("*").alias("visitors"), count_if("is_home").alias("residents"))
    clique_sizes = (
        entries.filter("clique IS NOT NULL")
        .groupBy("bucket", "clique")
        .agg(sizes.alias("core"))
    )
    largest_cliques = clique_sizes.groupBy("bucket").agg(
        F.max(struct("core", col("clique").alias("core_id"))).alias("largest")
    )
    return (
        entries.groupBy("bucket")
        .agg(sizes.alias("all"))
        .filter("all.visitors > 1 AND all.residents > 0")
        .join(largest_cliques.select("bucket", "largest.*"), "bucket", "left")
        .filter(col("all.visitors") > zeroifnull("core.visitors"))
    )


def _tiles(points: DataFrame, index: CrossPolytopeIndex, tile_size: int) -> DataFrame:
    """Assign each ``node`` to every ``tile`` that it probes (``visits``) or is indexed in (``resides``).

    A bucket larger than one tile is split into a grid of probing by indexed vectors. Its largest clique
    occupies the last rows and columns, and the tiles where those intersect are skipped.
    """
    is_oversized = col("all.visitors") > tile_size
    in_core = is_oversized & (col("clique") == col("core_id"))

    def assign_blocks(count_field: str) -> tuple[Column, Column]:
        """Return a node's block index along one grid axis, and the blocks on that axis it must be compared with."""
        n_core = zeroifnull(when(is_oversized, col("core")[count_field]))
        n_core_blocks = ceil(n_core / tile_size)
        n_other_blocks = ceil((col("all")[count_field] - n_core) / tile_size)
        block = pmod(
            xxhash64("node"),
            greatest(when(in_core, n_core_blocks).otherwise(n_other_blocks), lit(1)),
        )
        n_targets = when(in_core, n_other_blocks).otherwise(
            n_other_blocks + n_core_blocks
        )
        return block + when(in_core, n_other_blocks).otherwise(0), array_remove(
            sequence(lit(0), n_targets), n_targets
        )

    def make_cell(row: Column, column: Column) -> Column:
        return struct(row.alias("row"), column.alias("column"))

    (own_row, rows), (own_column, columns) = assign_blocks("visitors"), assign_blocks(
        "residents"
    )
    row_cells = transform(columns, lambda column: make_cell(col("own_row"), column))
    column_cells = transform(
        array_remove(rows, col("own_row")),
        lambda row: make_cell(row, col("own_column")),
    )
    cells = when(col("is_home"), concat(row_cells, column_cells)).otherwise(row_cells)
    entries = _build_bucket_entries(points, index, "clique")
    return (
        entries.join(Step(_compute_bucket_sizes(entries)).rows, "bucket")
        .withColumns({"own_row": own_row, "own_column": own_column})
        .withColumn("cell", explode(cells))
        .select(
            *("node", "table", xxhash64("bucket", "cell").alias("tile")),
            (col("cell.row") == col("own_row")).alias("visits"),
            (col("is_home") & (col("cell.column") == col("own_column"))).alias(
                "resides"
            ),
        )
    )


def _deduplicate_pairs(
    buckets: np.ndarray, table: int, nodes: np.ndarray, pairs: np.ndarray
) -> np.ndarray:
    """Drop (probing, indexed) pairs that collide in an earlier table, and keep each remaining pair in one direction."""

    def collides(
        probing: np.ndarray, indexed: np.ndarray, table_idx: int
    ) -> np.ndarray:
        home_buckets = buckets[:, table_idx, 0][indexed]
        return np.logical_or.reduce(
            [probe[probing] == home_buckets for probe in buckets[:, table_idx].T]
        )

    for earlier_table in range(table):
        for direction in (1, -1):
            if pairs.size:
                pairs = pairs.compress(
                    ~collides(*pairs[::direction], earlier_table), axis=1
                )
    return pairs.compress(
        (nodes[pairs[0]] < nodes[pairs[1]]) | ~collides(*pairs[::-1], table), axis=1
    )


def _verify_candidate_pairs(
    index: CrossPolytopeIndex, threshold: float, batches: Batches
) -> Iterator[BatchColumns]:
    """Compare vectors per tile, emitting either a ``node``'s partial ``n_links`` outside its clique or an edge to a ``parent``."""
    for batch in rebatch_by_group(batches, "tile", 8 << 20):
        column_names = ("node", "clique", "copies", "table", "visits", "resides")
        nodes, cliques, copies, tables, is_probing, is_indexed = (
            np.asarray(batch[name]) for name in column_names
        )
        buckets = (
            batch["buckets"]
            .flatten()
            .to_numpy()
            .reshape(-1, index.n_tables, index.n_probes)
        )
        n_links = np.zeros(batch.num_rows, np.int64)
        forest = [np.empty((2, 0), np.int64)]
        for start, stop in pairwise(run_offsets(batch["tile"].to_numpy())):
            units = _normalize_vectors(batch["embedding"][start:stop])
            probing = np.flatnonzero(is_probing[start:stop])
            indexed = np.flatnonzero(is_indexed[start:stop])
            is_cross_clique = cliques[start + probing, None] != cliques[start + indexed]
            is_match = (
                units[probing] @ units[indexed].T >= threshold
            ) & is_cross_clique
            if is_match.any():
                rows, columns = np.nonzero(is_match)
                pairs = np.stack((probing[rows], indexed[columns]))
                pairs = start + _deduplicate_pairs(
                    buckets[start:stop], tables[start], nodes[start:stop], pairs
                )
                np.add.at(n_links, pairs.ravel(), copies[pairs[::-1].ravel()])
                is_sparse = pairs.shape[1] < stop - start
                forest.append(
                    nodes[pairs]
                    if is_sparse
                    else np.stack(compute_spanning_stars(*nodes[pairs]))
                )
        yield {"node": nodes[n_links > 0], "n_links": n_links[n_links > 0]}
        yield dict(zip(("node", "parent"), compute_spanning_stars(*np.hstack(forest))))


def _is_comparable() -> Column:
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        is_finite
        & exists("embedding", lambda value: value != 0)
        & isnotnull("label")
        & isnotnull("vec_id")
    )
    return coalesce(is_valid, lit(False))


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.98,
    index: CrossPolytopeIndex = CrossPolytopeIndex(),
    tile_size: int = 1024,
    crowd_size: int = 64,
) -> DataFrame:
    """Cluster vectors that share a ``label`` and have a double-precision cosine similarity of at least ``threshold``.

    Returns one row per input row with ``vec_id``, ``n_links`` (the number of other rows it matches directly),
    ``component_id`` (the smallest id in its connected component) and ``kept`` (whether the row has that id).
    Pairs below the threshold never match, and bucket sizes are not capped. Identical vectors are deduplicated
    before the search and always match. Each tile compares about ``tile_size`` by ``tile_size`` vectors, and
    buckets with at least ``crowd_size`` vectors are searched for a clique.

    A row has no matches if its id, label or ``embedding`` is null, or if the vector is empty, all zeros or
    contains a null or non-finite value. Vectors of different dimensions are not compared. Duplicate ids and
    duplicate rows count as separate rows. Empty input produces empty output. Other columns are ignored.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be a cosine")
    input_df = embeddings.select(
        col("vec_id").cast("bigint").alias("vec_id"), "label", "embedding"
    )
    distinct_vectors = (
        input_df.filter(_is_comparable())
        .groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("first_id"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    schema = StructType(
        [*distinct_vectors.schema, *StructType.fromDDL("buckets ARRAY<BIGINT>")]
    )
    hashed = Step(
        map_batches(distinct_vectors, partial(_hash_embeddings, index), schema)
    ).rows
    assigned = _with_cliques(hashed, index, threshold, crowd_size)
    by_clique = assigned.dropna(subset="clique").groupBy("clique")
    cliques = Step(
        by_clique.agg(F.sum("copies").alias("members"), F.min("node").alias("leader"))
    ).rows
    # Each unassigned point becomes a singleton clique, with an id that cannot collide with any pivot's.
    points = assigned.withColumn("clique", coalesce("clique", bitwise_not("node")))
    tiles = _tiles(assigned, index, tile_size).join(
        points.drop("label", "first_id"), "node"
    )
    verify = partial(_verify_candidate_pairs, index, threshold)
    schema = "node BIGINT, n_links BIGINT, parent BIGINT"
    matches = Step(
        map_batches(
            tiles.repartition("tile").sortWithinPartitions("tile"), verify, schema
        )
    ).rows
    link_counts = (
        matches.dropna(subset="n_links")
        .groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
    )
    n_links = zeroifnull("n_links") + coalesce("members", "copies") - 1
    edges = matches.select("node", "parent").union(
        assigned.join(cliques, "clique").select("node", "leader")
    )
    results = Step(
        with_component_ids(points, edges)
        .join(link_counts, "node", "left")
        .join(cliques, "clique", "left")
        .select("label", "embedding", n_links.alias("n_links"), "component_id")
    )
    valid_df = input_df.filter(_is_comparable()).join(
        results.rows, ["label", "embedding"]
    )
    invalid_df = input_df.filter(~_is_comparable()).select("vec_id", lit(0), "vec_id")
    output_df = valid_df.select("vec_id", "n_links", "component_id").union(invalid_df)
    return output_df.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))
