"""Tests for embedding deduplication against brute-force pairwise cosine similarity."""

import numpy as np
import pytest

from reelgraph.llm import jobs
from reelgraph.llm.embedding_dedup import embedding_components
from reelgraph.sources.tables import create_report_table
from tests.llm.test_jaccard_join import find_components
from tests.llm.texts import read_sample_rows
from tests.support import assert_tables_equal, rows

SCHEMA = "vec_id bigint, embedding array<float>"


def rotate_to_cosine(vectors: np.ndarray, cosine: float, seed: int) -> np.ndarray:
    """Return randomly rotated unit vectors with the given cosine similarity to the originals."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = np.random.default_rng(seed).normal(size=vectors.shape)
    orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    return cosine * unit_vectors + np.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)


def brute_force_dedup(vectors: np.ndarray) -> list[tuple]:
    stored_vectors = vectors.astype(np.float32).astype(np.float64)
    unit_vectors = stored_vectors / np.linalg.norm(
        stored_vectors, axis=1, keepdims=True
    )
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    components = find_components(
        len(unit_vectors), np.argwhere(np.triu(adjacency)).tolist()
    )
    return [
        (n, int(adjacency[n].sum()), min(component), n == min(component))
        for n, component in enumerate(components)
    ]


def test_clusters_chains_and_edge_cases_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr("reelgraph.llm.embedding_dedup.TILE_SIDE", 16)
    base_vectors = np.random.default_rng(0).normal(size=(60, 32))
    chain = [base_vectors[1:2]]
    for seed in range(6):
        chain.append(rotate_to_cosine(chain[-1], 0.96, seed + 10))
    cluster = rotate_to_cosine(np.repeat(base_vectors[:1], 50, axis=0), 0.975, 1)
    variants = [
        rotate_to_cosine(base_vectors[2:9], 0.9501, 2),
        rotate_to_cosine(base_vectors[9:16], 0.9499, 3),
        base_vectors[[20] * 5],
        1e30 * base_vectors[21:22],
    ]
    vectors = np.vstack([base_vectors, *chain[1:], cluster, cluster[:4], *variants])
    invalid_vectors = [
        None,
        [],
        [0.0] * 32,
        [0.0] * 32,
        *(
            [invalid_value, *base_vectors[0, 1:]]
            for invalid_value in (None, np.nan, np.inf, np.inf)
        ),
    ]
    edge_case_rows = [
        *enumerate(invalid_vectors, 900),
        (950, [1.0, 0.0]),
        (951, [1.0, 0.1]),
        (952, [1.0, 0.0, 0.0]),
        (None, [2.0, 0.0]),
    ]

    embeddings_df = create_report_table(
        spark, [*enumerate(vectors.tolist()), *edge_case_rows], SCHEMA
    ).selectExpr("*", "1 AS node", "2 AS kept")
    expected = [
        *brute_force_dedup(vectors),
        *((n, 0, n, True) for n in [*range(900, 908), 952]),
    ]
    expected += [(950, 2, 950, True), (951, 2, 950, False), (None, 2, 950, False)]
    assert_tables_equal(embedding_components(embeddings_df, probes=12), expected)


@pytest.mark.parametrize(("cosine", "recall"), [(0.951, 0.9), (0.985, 0.99)])
def test_recall_among_unclustered_vectors(spark, cosine, recall):
    base_vectors = np.random.default_rng(4).normal(size=(3000, 64))
    embeddings_df = create_report_table(
        spark,
        enumerate(
            np.vstack(
                [base_vectors, rotate_to_cosine(base_vectors, cosine, 5)]
            ).tolist()
        ),
        SCHEMA,
    )
    actual = rows(embedding_components(embeddings_df))
    assert all(
        n_links <= 1 and component_id == (vec_id % 3000 if n_links else vec_id)
        for vec_id, n_links, component_id, _ in actual
    )
    assert np.mean([n_links for _, n_links, *_ in actual]) >= recall


def test_handles_tables_without_valid_vectors(spark):
    assert embedding_components(create_report_table(spark, [], SCHEMA)).isEmpty()
    assert rows(
        embedding_components(create_report_table(spark, [(1, None)], SCHEMA))
    ) == [(1, 0, 1, True)]


def test_job_matches_brute_force(spark, sample_dir):
    vectors = np.array(
        [
            vector
            for _, vector in sorted(
                read_sample_rows(sample_dir, "embeddings", "vec_id", "embedding")
            )
        ]
    )
    assert_tables_equal(
        jobs.near_duplicate_embeddings(spark, sample_dir), brute_force_dedup(vectors)
    )
