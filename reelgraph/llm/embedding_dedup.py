"""Near-duplicate detection for embeddings, using spherical k-means cells as an inverted file (IVF) index.

Each vector is indexed in its nearest cell and also probes the next few, to catch pairs that cross
a cell boundary. A cell's query vectors are compared with its indexed vectors in bounded-size tiles.
A tile emits only a count and one edge per vector, so even a huge cluster never expands to all pairs.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelgraph.llm.components import find_connected_components, find_component_roots
from reelgraph.llm.corpus import list_array, workspace
from reelgraph.llm.samples import bounded_sample
from reelgraph.scratch import Scratch, materialize

TILE_SIDE = 2048

_MAX_CELLS = 1 << 16
_SAMPLE_PER_CELL = 24
_ITERATIONS = 6
_MAX_SCORES_PER_BATCH = 4_000_000
_LINK_SCHEMA = "node bigint, n_links bigint, reached bigint"


def embedding_components(
    vectors: DataFrame,
    threshold: float = 0.95,
    probes: int = 4,
    max_sample_values: int = 32_000_000,
    seed: int = 0,
) -> DataFrame:
    """Link rows (``vec_id``, ``embedding``) whose double-precision cosine similarity is at least ``threshold``.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the lowest id in the connected component) and
    ``kept`` for each row. There are no false positives; a pair is missed only if neither vector has the
    other's cell among its ``probes`` nearest. Centroids are fitted on a sample of at most
    ``max_sample_values`` vector elements, then all rows are assigned to cells.

    Null, empty and zero vectors, and those with a null or non-finite element, are never linked.
    Neither are vectors of different dimensions. Each row is a separate vector regardless of its id;
    ``component_id`` is null only if every id in the component is null.
    """
    spark = vectors.sparkSession
    rows = vectors.select(
        F.col("vec_id").cast("bigint"), "embedding", _fingerprint().alias("fingerprint")
    )
    with workspace(spark) as output_scratch:
        deduplicated = rows.where("fingerprint IS NOT NULL").groupBy(
            "fingerprint", "embedding"
        )
        deduplicated = deduplicated.agg(
            F.count("*").alias("weight"), F.min("vec_id").alias("first_id")
        )
        nodes, metrics = Scratch(spark).measured_table(
            deduplicated.withColumn("node", F.monotonically_increasing_id()),
            F.count("*").alias("count"),
            F.percentile_approx(F.size("embedding"), 0.5).alias("width"),
        )
        centroids = _fit_centroids(
            nodes,
            metrics["count"],
            metrics["width"] or 1,
            probes,
            max_sample_values,
            seed,
        )
        links = materialize(
            _find_links_by_tile(
                materialize(_with_cells(nodes, centroids, probes)), threshold
            )
        )

        link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        components = find_connected_components(
            links.select("node", "reached").where("node != reached")
        )
        nodes = nodes.join(link_counts, "node", "left").join(components, "node", "left")
        nodes = output_scratch.table(
            nodes.selectExpr(
                "fingerprint",
                "first_id",
                "coalesce(n_links, 0) + weight - 1 AS n_links",
                "coalesce(component, node) AS component",
            )
        )
        component_ids = output_scratch.table(
            nodes.groupBy("component").agg(F.min("first_id").alias("component_id"))
        )

    result = rows.join(nodes.join(component_ids, "component"), "fingerprint", "left")
    result = result.selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) component_id",
    )
    return result.withColumn("kept", F.expr("vec_id <=> component_id"))


def spherical_kmeans(
    points: np.ndarray, n_cells: int, iterations: int = _ITERATIONS
) -> np.ndarray:
    """Cluster shuffled unit vectors by cosine similarity, using the first ``n_cells`` as initial centroids."""
    centroids = points[:n_cells]
    for _ in range(iterations):
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest_cells(points, centroids, 1)[:, 0], points)
        centroids = np.where(
            sums.any(axis=1, keepdims=True), _normalize_rows(sums), centroids
        )
    return centroids


def nearest_cells(points: np.ndarray, centroids: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each point's ``k`` nearest centroids, nearest first."""
    nearest = np.empty((len(points), min(k, len(centroids))), np.int32)
    batch_size = max(1, _MAX_SCORES_PER_BATCH // len(centroids))
    for start in range(0, len(points), batch_size):
        scores = points[start : start + batch_size] @ centroids.T
        for rank in range(nearest.shape[1]):
            best = nearest[start : start + batch_size, rank] = scores.argmax(axis=1)
            scores[np.arange(len(scores)), best] = -np.inf
    return nearest


def _fingerprint() -> Column:
    """Return a 128-bit hash of the embedding if it is finite and nonzero, otherwise null."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = is_finite & F.exists("embedding", lambda value: value != 0)
    hashes = F.struct(
        F.xxhash64("embedding").alias("low"),
        F.xxhash64(F.lit(1), "embedding").alias("high"),
    )
    return F.when(is_valid, hashes)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    max_abs = np.abs(matrix).max(axis=1, keepdims=True)
    scaled = matrix / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def _to_unit_vectors(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Return float64 unit vectors, truncated or padded to ``dim``. Resizing is only used for cell assignment."""
    values = (
        pc.list_slice(vectors, 0, dim, return_fixed_size_list=True)
        .flatten()
        .fill_null(0)
    )
    return _normalize_rows(values.to_numpy().reshape(-1, dim).astype(np.float64))


def _fit_centroids(
    nodes: DataFrame, n_nodes: int, dim: int, probes: int, max_values: int, seed: int
) -> np.ndarray:
    """Fit on the order of ``sqrt(n_nodes * probes)`` centroids, which balances assignment and comparison costs."""
    if not n_nodes:
        return np.zeros((1, dim), np.float32)
    n_cells = min(_MAX_CELLS, math.isqrt(n_nodes * probes) // 2 + 1)
    max_rows = max(1, min(n_cells * _SAMPLE_PER_CELL, max_values // dim))
    sample = bounded_sample(
        nodes, max_rows, F.xxhash64(F.lit(seed), "fingerprint"), n_nodes
    )
    points = (
        sample.select(F.slice("embedding", 1, dim)).toArrow().column(0).combine_chunks()
    )
    points = (
        _to_unit_vectors(points, dim).astype(np.float32)
        if len(points)
        else np.zeros((1, dim), np.float32)
    )
    return spherical_kmeans(points, n_cells)


def _with_cells(nodes: DataFrame, centroids: np.ndarray, probes: int) -> DataFrame:
    broadcast_centroids = nodes.sparkSession.sparkContext.broadcast(centroids)

    @F.arrow_udf("array<int>")
    def assign_cells(vectors: pa.Array) -> pa.Array:
        points = _to_unit_vectors(vectors, broadcast_centroids.value.shape[1]).astype(
            np.float32
        )
        nearest = nearest_cells(points, broadcast_centroids.value, probes)
        return list_array(nearest.ravel(), [nearest.shape[1]] * len(nearest))

    return nodes.select(
        "node", "weight", "embedding", assign_cells("embedding").alias("cells")
    )


def _find_links_by_tile(assigned_nodes: DataFrame, threshold: float) -> DataFrame:
    """Split each cell into tiles of query vectors by indexed vectors, and compare the vectors within each tile."""
    cell_probes = assigned_nodes.select(
        "*", F.posexplode("cells").alias("rank", "cell")
    )
    grids = cell_probes.groupBy("cell").agg(
        F.ceil(F.count("*") / TILE_SIDE).alias("rows"),
        F.ceil(F.count_if(F.col("rank") == 0) / TILE_SIDE).alias("cols"),
    )
    cell_probes = cell_probes.join(
        F.broadcast(grids.where("cols > 0")), "cell"
    ).withColumns(
        {
            "own_row": F.expr("pmod(xxhash64(node), rows)"),
            "own_col": F.expr("pmod(xxhash64(node, 1), cols)"),
        }
    )
    query_tiles = "transform(sequence(0, cols - 1), col -> named_struct('row', own_row, 'col', col))"
    index_tiles = "transform(sequence(0, rows - 1), row -> named_struct('row', row, 'col', own_col))"
    tiles = F.expr(
        f"if(rank = 0, array_union({query_tiles}, {index_tiles}), {query_tiles})"
    )
    members = cell_probes.withColumn("tile", F.explode(tiles)).selectExpr(
        "cell",
        "tile",
        "size(embedding) AS width",
        "tile.row = own_row AS is_visitor",
        "rank = 0 AND tile.col = own_col AS is_resident",
        *assigned_nodes.columns,
    )
    return members.groupBy("cell", "tile", "width").applyInArrow(
        lambda tile: _compare_tile_vectors(tile, threshold), _LINK_SCHEMA
    )


def _compare_tile_vectors(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each linked vector's link count and connected component root within one tile."""
    nodes = tile["node"].to_numpy()
    weights = tile["weight"].to_numpy()
    unit_vectors = _to_unit_vectors(
        tile["embedding"].combine_chunks(), tile["width"][0].as_py()
    )
    cells = tile["cells"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    queries, indexed = (
        np.flatnonzero(tile[role].to_numpy()) for role in ("is_visitor", "is_resident")
    )

    counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for batch in np.array_split(queries, len(queries) // 256 + 1):
        rows, cols = np.nonzero(
            (unit_vectors[batch] @ unit_vectors[indexed].T >= threshold)
            & (batch[:, None] != indexed)
        )
        query, neighbor = batch[rows], indexed[cols]
        # Avoid double counting: a neighbor that probes the query's nearest cell counts the link there.
        is_one_way = (cells[neighbor] != cells[query, :1]).all(axis=1)
        np.add.at(counts, query, weights[neighbor])
        np.add.at(counts, neighbor[is_one_way], weights[query[is_one_way]])
        roots = find_component_roots(roots[query], roots[neighbor], len(tile))[roots]
    is_linked = (counts > 0) | (nodes[roots] != nodes)
    return pa.table(
        {
            "node": nodes[is_linked],
            "n_links": counts[is_linked],
            "reached": nodes[roots[is_linked]],
        }
    )
