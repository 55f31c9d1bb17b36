"""Tests for the Jaccard join against a brute-force pairwise comparison of unhashed shingle sets."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelgraph.llm import jaccard_join, jobs, jobs_sql
from reelgraph.llm.components import find_connected_components, find_component_roots
from reelgraph.llm.jaccard_join import (
    JaccardJoin,
    choose_size_boundary,
    symmetric_difference_lower_bound,
    parity_bitmaps,
)
from reelgraph.llm.shingles import shingle_set
from reelgraph.scratch import materialize
from tests.llm.texts import (
    make_documents_df,
    preserves_other_columns,
    query_documents,
    random_text,
    random_words,
)
from tests.support import assert_tables_equal, rows


def real_shingles(text: str | None) -> set[tuple]:
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + 5]) for start in range(max(1, len(tokens) - 4))
    } - {()}


def find_components(n_nodes: int, edges) -> list[set[int]]:
    components = [{node} for node in range(n_nodes)]
    for src, dst in edges:
        for node in (merged := components[src] | components[dst]):
            components[node] = merged
    return components


def brute_force_dedup(corpus: list[tuple]) -> list[tuple]:
    sets = [real_shingles(text) for _, text in corpus]
    pairs = combinations(range(len(sets)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if sets[a] and 9 * len(sets[a] & sets[b]) >= 4 * (len(sets[a]) + len(sets[b]))
    ]
    min_doc_ids = [
        min({corpus[n][0] for n in component} - {None}, default=None)
        for component in find_components(len(sets), edges)
    ]
    return [
        (doc_id, len(shingles), min_doc_id)
        for (doc_id, _), shingles, min_doc_id in zip(corpus, sets, min_doc_ids)
    ]


def make_edge_case_corpus() -> list[tuple]:
    rng = random.Random(1)
    texts = [
        None,
        "",
        " \t\n",
        "",
        "One",
        "one",
        "a b c d",
        "A\x0bB\nC  D",
        "É x",
        "é x",
    ]
    # Small shingle sets of various sizes, paired at, just above and just below the similarity threshold.
    for size in (1, 3, 4, 5, 8, 9, 12, 16, 20, 40, 41):
        base = random_words(size, 80)
        texts += [" ".join(base[: size + 4]), " ".join(base[: size + 4 + size // 4])]
        texts += [" ".join(base[-size - 4 :]), " ".join(base[-size - 5 - size // 4 :])]
    # A transitive chain of near-duplicates whose first and last texts share no shingles.
    chain = random_words("chain", 130)
    texts += [" ".join(chain[start : start + 54]) for start in range(0, 70, 5)]
    # A large cluster in which only some pairs match, and texts that only share a long passage.
    for i in range(70):
        variant = random_words("crowd", 70)
        for edit in range(rng.randint(1, 3)):
            variant[rng.randrange(70)] = f"edit{i}-{edit}"
        texts.append(" ".join(variant))
    texts += [
        f"{random_text('passage', 44)} {random_text(-i, 3 + i % 9)}"
        for i in range(1, 50)
    ]
    texts += [random_text("copy", 30)] * 20 + ["again and " * 300, "again and " * 7]
    texts += [random_text("long", 20_000), random_text("long", 19_000)]
    ids = rng.sample(range(-50, 5000), len(texts))
    id_edge_cases = [
        (None, texts[40]),
        (None, random_text("alone", 9)),
        (ids[20], texts[20]),
        (ids[21], random_text("namesake", 9)),
    ]
    return [*zip(ids, texts), *id_edge_cases, *[(-99, random_text("twice", 9))] * 2]


CORPUS = make_edge_case_corpus()


@pytest.mark.parametrize(
    "boundary", [0, 15, 100], ids=["all large", "mixed", "nearly all small"]
)
def test_components_match_brute_force_for_any_size_boundary(
    spark, monkeypatch, boundary
):
    monkeypatch.setattr("reelgraph.llm.jaccard_join.LIST_BLOCK", 4)
    monkeypatch.setattr(
        "reelgraph.llm.jaccard_join.CROWDED_LIST", 16 if boundary == 15 else 1000
    )
    assert_tables_equal(
        JaccardJoin(boundary=boundary).components(make_documents_df(spark, CORPUS)),
        brute_force_dedup(CORPUS),
    )


def test_only_long_posting_lists_carry_over_to_next_leader_round(spark, monkeypatch):
    cluster_texts = [
        f"{random_text('crowd', 100)} {suffix}"
        for suffix in random_words("endings", 40)
    ]
    pair_texts = [
        f"{random_text(pair_id, 100)} {suffix}"
        for pair_id in range(30)
        for suffix in ("one", "other")
    ]
    corpus = list(enumerate(cluster_texts + pair_texts))
    node_counts = []

    def spy_materialize(df, **options):
        materialized_df = materialize(df, **options)
        if set(materialized_df.columns) == {"node", "size", "shingle", "reach"}:
            node_counts.append(materialized_df.select("node").distinct().count())
        return materialized_df

    monkeypatch.setattr("reelgraph.llm.jaccard_join.materialize", spy_materialize)
    assert_tables_equal(
        JaccardJoin().components(make_documents_df(spark, corpus)),
        brute_force_dedup(corpus),
    )
    assert node_counts == [len(corpus), 0]


def test_cluster_labels_are_joined_per_node_not_per_posting(spark, monkeypatch):
    cluster_texts = [
        f"{random_text('crowd', 100)} {suffix}"
        for suffix in random_words("endings", 40)
    ]
    pair_texts = [
        f"{random_text(pair_id, 100)} {suffix}"
        for pair_id in range(30)
        for suffix in ("one", "other")
    ]
    corpus = list(enumerate(cluster_texts + pair_texts))
    original_labelled = jaccard_join._labelled
    joined_row_counts = []

    def spy_labelled(nodes, labels):
        joined_row_counts.append(0 if labels is None else nodes.count())
        return original_labelled(nodes, labels)

    monkeypatch.setattr(jaccard_join, "_labelled", spy_labelled)
    assert_tables_equal(
        JaccardJoin().components(make_documents_df(spark, corpus)),
        brute_force_dedup(corpus),
    )
    assert joined_row_counts == [len(corpus), len(corpus)]


def test_posting_list_length_counts_each_component_once(spark):
    posting_lists = {
        10: [1, 2, 3],
        11: [2, 3, 7],
        12: [1, 2, 4, 5, 7, 8],
        13: [1],
        14: [7, 8],
        15: [3, 4],
    }
    postings = [
        (node, shingle) for shingle, nodes in posting_lists.items() for node in nodes
    ]
    prefixes_df = spark.createDataFrame(postings, "node bigint, shingle bigint")
    components_df = spark.createDataFrame(
        [(2, 1), (3, 1), (5, 4)], "node bigint, component bigint"
    )
    assert dict(
        rows(jaccard_join.count_posting_list_lengths(prefixes_df, components_df))
    ) == {10: 1, 11: 2, 12: 4, 13: 1, 14: 2, 15: 2}
    assert rows(jaccard_join.count_posting_list_lengths(prefixes_df, None)) == [
        (shingle, len(nodes)) for shingle, nodes in posting_lists.items()
    ]


def test_keeps_one_row_per_duplicate_group(spark):
    base_text = random_text(1, 60)
    corpus = [
        (5, base_text),
        (3, f"{base_text} more"),
        (None, base_text),
        (7, "same"),
        (7, "same"),
        (8, None),
        (8, None),
        (9, ""),
    ]
    deduplicated_df = JaccardJoin().keep_one_per_group(
        make_documents_df(spark, [*corpus, (None, "nameless")])
    )
    assert_tables_equal(
        deduplicated_df.select("doc_id", "text"),
        [corpus[1], *corpus[4:], (None, "nameless")],
    )
    assert preserves_other_columns(deduplicated_df)


def test_empty_input_has_no_components(spark):
    assert JaccardJoin().components(make_documents_df(spark, [])).isEmpty()


def test_job_matches_reference_sql(spark, sample_dir):
    expected = query_documents(sample_dir, jobs_sql.NEAR_DUPLICATE_GROUPS)
    assert_tables_equal(jobs.near_duplicate_groups(spark, sample_dir), expected)


def test_subsets_are_enumerated_only_when_cheaper_than_scanning(spark):
    def get_boundary(list_length: int) -> int:
        sizes_df = spark.createDataFrame([(10,), (50,), (1000,)], "size bigint")
        prefix_expr = "explode(sequence(1, size DIV 5 + 1))"
        return choose_size_boundary(
            sizes_df.selectExpr(
                "size AS node", "size", prefix_expr, f"{list_length} AS length"
            )
        )

    assert [get_boundary(length) for length in (2, 30, 200, 5000)] == [0, 10, 50, 1000]


def test_bitmap_lower_bound_holds_and_is_tight_for_small_differences(spark):
    shingles = shingle_set(random_text("bitmap", 4004).encode(), 5).tolist()
    shifts = [0, 1, 10, 25, 2000]
    windows = [(shift, shingles[shift : shift + 2000]) for shift in shifts]
    bitmaps_df = parity_bitmaps(
        spark.createDataFrame(windows, "node bigint, shingles array<bigint>")
    )
    pairs_df = bitmaps_df.withColumn(
        "first", bitmaps_df.where("node = 0").select("parity").scalar()
    )
    bounds = dict(
        pairs_df.select(
            "node",
            symmetric_difference_lower_bound(pairs_df["parity"], pairs_df["first"]),
        ).collect()
    )
    assert all(bounds[shift] <= 2 * shift for shift in shifts)
    assert all(bounds[shift] >= 1.5 * shift for shift in shifts[:-1])


@settings(deadline=None, database=None)
@given(*[st.text("aAbé \n\x0b\xa0", max_size=40)] * 2)
def test_shingle_hashing_preserves_set_size_and_overlap(left, right):
    hashed = [set(shingle_set(text.encode(), 5)) for text in (left, right)]
    unhashed = list(map(real_shingles, (left, right)))
    assert (len(hashed[0]), len(hashed[0] & hashed[1])) == (
        len(unhashed[0]),
        len(unhashed[0] & unhashed[1]),
    )


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 24), st.integers(0, 24)), max_size=30))
def test_component_root_is_lowest_reachable_node(edges):
    src, dst = np.array(edges, int).reshape(-1, 2).T
    assert find_component_roots(src, dst, 25).tolist() == list(
        map(min, find_components(25, edges))
    )


def test_components_match_brute_force_when_edges_exceed_task_limit(spark, monkeypatch):
    monkeypatch.setattr("reelgraph.llm.components.LINKS_PER_PASS", 5)
    edges = [tuple(random.Random(seed).sample(range(60), 2)) for seed in range(45)]
    expected = [
        (node, min(component))
        for node, component in enumerate(find_components(60, edges))
        if node != min(component)
    ]
    assert (
        rows(
            find_connected_components(
                spark.createDataFrame(edges, "a bigint, b bigint")
            )
        )
        == expected
    )


@pytest.mark.parametrize("wrong", [{"percent": 50}, {"percent": 101}, {"width": 0}])
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        JaccardJoin(**wrong)
