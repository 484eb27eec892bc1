"""Connected components of an edge table.

Iterations alternate between the two operations of Kiveris et al., "Connected Components in MapReduce
and Beyond" (2014): a join repoints every edge to its grandparent, and each task contracts its local
edges. Edges are only grouped by their larger endpoint, so the root of a giant component never becomes
a hot key, and a node is shuffled to its task at most once per batch of the previous iteration.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from hallscope.llm.steps import Step
from hallscope.llm.tasks import Batches, BatchColumns, map_batches, rebatch_by_group

_POINTERS_SCHEMA = "node BIGINT, parent BIGINT, is_own BOOLEAN"
_MERGE_BYTES = 16 << 20


def compute_spanning_stars(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges to one per non-root node, pointing to the smallest node in its component."""
    nodes, inverse = np.unique(np.concatenate((left, right)), return_inverse=True)
    left, right = np.split(inverse, 2)
    roots = np.arange(len(nodes))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    is_leaf = nodes[roots] != nodes
    return nodes[is_leaf], nodes[roots[is_leaf]]


def _contract_edges(batches: Batches) -> Iterator[BatchColumns]:
    for batch in batches:
        nodes, parents = compute_spanning_stars(
            batch["node"].to_numpy(), batch["parent"].to_numpy()
        )
        yield {"node": nodes, "parent": parents}


def _merge_pointers(batches: Batches) -> Iterator[BatchColumns]:
    """Contract each batch. ``is_own`` flags the one pointer per node emitted by the batch holding all its edges."""
    for batch in rebatch_by_group(batches, "node", _MERGE_BYTES):
        batch_nodes = batch["node"].to_numpy()
        nodes, parents = compute_spanning_stars(batch_nodes, batch["parent"].to_numpy())
        yield {"node": nodes, "parent": parents, "is_own": np.isin(nodes, batch_nodes)}


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``component_id``, the smallest id in its component.

    ``edges`` has two integer columns. Direction, duplicates, self-loops and edges with a null endpoint are ignored.
    """
    # Which edges survive contraction depends on row order. Materialize them so task retries cannot change the result.
    previous_step = Step(
        map_batches(
            edges.toDF("node", "parent").dropna(),
            _contract_edges,
            "node BIGINT, parent BIGINT",
        )
    )
    pointers = previous_step.rows
    while True:
        merged = Step(
            map_batches(
                pointers.repartition("node").sortWithinPartitions("node"),
                _merge_pointers,
                _POINTERS_SCHEMA,
            )
        )
        previous_step.drop()
        grandparents = merged.rows.filter("is_own").select(
            col("node").alias("parent"), col("parent").alias("grandparent")
        )
        joined = merged.rows.join(grandparents, "parent", "left")
        if joined.filter(~col("is_own") | col("grandparent").isNotNull()).isEmpty():
            return merged.rows.select("node", col("parent").alias("component_id"))
        pointers = joined.select(
            "node", coalesce("grandparent", "parent").alias("parent")
        )
        previous_step = merged


def with_component_ids(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each materialized ``node``'s component ``root``, and the component's minimum ``first_id`` as ``component_id``."""
    roots = connected_components(edges).withColumnRenamed("component_id", "root")
    members = vertices.select("node", "first_id").join(
        roots.union(roots.select("root", "root").distinct()), "node"
    )
    component_ids = Step(
        members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    ).rows
    return (
        vertices.join(roots, "node", "left")
        .withColumn("root", coalesce("root", "node"))
        .join(component_ids, "root", "left")
        .withColumn("component_id", coalesce("component_id", "first_id"))
    )
