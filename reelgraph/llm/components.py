"""Connected components for clustering near-duplicates."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelgraph.operators.structure import contract_to_stars
from reelgraph.scratch import materialize, materialize_counted

LINKS_PER_PASS = 500_000

_COMPONENT_SCHEMA = "node bigint, component bigint"


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``component``, the lowest node id reachable from it.

    ``edges`` has two bigint columns. Each partition is first contracted locally in bounded chunks.
    If all edges fit in one chunk, that result is final; otherwise Spark joins merge the partial results.
    """
    stored_edges, edge_count = materialize_counted(edges.toDF("node", "component"))
    if edge_count <= LINKS_PER_PASS:
        return materialize(
            stored_edges.coalesce(1).mapInArrow(_contract_partition, _COMPONENT_SCHEMA)
        )
    star_edges = (
        stored_edges.mapInArrow(_contract_partition, _COMPONENT_SCHEMA)
        .toDF("high", "low")
        .distinct()
    )
    return contract_to_stars(star_edges).toDF("node", "component")


def find_component_roots(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """For each node in ``range(n_nodes)``, find the lowest node reachable over the undirected ``src``-``dst`` edges."""
    parents = np.arange(n_nodes)
    while len(src):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        is_unmerged = parents[src] != parents[dst]
        src = parents[src[is_unmerged]]
        dst = parents[dst[is_unmerged]]
    return parents


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, edge_count = [], 0
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        if (edge_count := edge_count + len(batch)) > LINKS_PER_PASS:
            yield _build_star_edges(np.hstack(buffer))
            buffer, edge_count = [], 0
    if buffer:
        yield _build_star_edges(np.hstack(buffer))


def _build_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    roots = nodes[find_component_roots(*endpoints.reshape(2, -1), len(nodes))]
    return pa.record_batch(
        {"node": nodes[nodes != roots], "component": roots[nodes != roots]}
    )
