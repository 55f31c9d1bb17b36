"""Tests for training on logged triples, checked against a dense NumPy model and finite differences."""

import numpy as np
import pytest

from reelgraph.operators.blocks import VectorBlocks
from reelgraph.operators.grid import Grid
from reelgraph.plans.logged_training import (
    adam_step,
    loss_gradient,
    replay_training_steps,
    resume_training,
)
from reelgraph.plans.logged_training_sql import FIRST_ADAM_UPDATE
from reelgraph.scratch import Scratch
from reelgraph.sources.tables import read_stored_vectors, read_table
from tests import brute_force, tiny_data
from tests.brute_force import DenseModel, collect_vectors_by_node
from tests.support import assert_tables_equal, query_duckdb, get_file_mtimes

TABLES = tiny_data.make_edge_case_tables()
STORED = brute_force.stored_vectors(TABLES)
PAIRS = brute_force.complete_pairs(TABLES["ratings"])
MODEL = DenseModel(STORED, PAIRS)

# Every triple in step 1 is missing an embedding, so that step makes no update.
STEPS = (2, 3, 10)
BATCHES = [
    MODEL.places(row[2:] for row in TABLES["train_triples"] if row[1] == step)
    for step in STEPS
]
ADAM_HISTORY = MODEL.adam(MODEL.matrix(STORED), BATCHES)


def test_loss_gradient_matches_finite_differences(spark, tiny_dir):
    gradient = MODEL.matrix(
        collect_vectors_by_node(loss_gradient(spark, tiny_dir), "gradient")
    )
    weights = MODEL.matrix(STORED)
    indices = np.hstack(BATCHES)
    for direction in np.random.default_rng(1).normal(size=(5, *weights.shape)):
        loss_delta = MODEL.loss(weights + 1e-5 * direction, indices) - MODEL.loss(
            weights - 1e-5 * direction, indices
        )
        assert (gradient * direction).sum() == pytest.approx(
            loss_delta / 2e-5, rel=1e-6
        )


def test_replayed_loss_curve_matches_reference_adam(spark, tiny_dir):
    expected = [
        (
            step,
            indices.shape[1],
            MODEL.loss(before, indices),
            MODEL.loss(after, indices),
        )
        for step, indices, before, after in zip(
            STEPS, BATCHES, ADAM_HISTORY, ADAM_HISTORY[1:]
        )
    ]
    assert_tables_equal(replay_training_steps(spark, tiny_dir), expected)


def test_resumed_training_matches_uninterrupted_run(spark, tiny_dir, tmp_path):
    # Simulate a partial checkpoint left by a run that crashed mid-write.
    (tmp_path / "state/after=3").mkdir(parents=True)
    (tmp_path / "state/after=3/part-0.parquet").write_bytes(b"cut off")

    resumed = collect_vectors_by_node(
        resume_training(spark, tiny_dir, str(tmp_path)), "embedding"
    )
    np.testing.assert_allclose(MODEL.matrix(resumed), ADAM_HISTORY[-1], atol=1e-9)
    assert {folder.name for folder in (tmp_path / "state").iterdir()} == {
        "after=3",
        "after=10",
    }

    mtimes_before = get_file_mtimes(tmp_path)
    rerun = collect_vectors_by_node(
        resume_training(spark, tiny_dir, str(tmp_path)), "embedding"
    )
    assert np.array_equal(MODEL.matrix(rerun), MODEL.matrix(resumed))
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_training_without_triples_leaves_embeddings_unchanged(spark, tmp_path):
    data_dir = tiny_data.write(tmp_path, **TABLES | {"train_triples": []})
    assert replay_training_steps(spark, data_dir).isEmpty()
    assert np.array_equal(
        MODEL.matrix(
            collect_vectors_by_node(resume_training(spark, data_dir), "embedding")
        ),
        ADAM_HISTORY[0],
    )


@pytest.mark.parametrize(
    "triples",
    [
        [(None, 1, 2, 5), (-4, 1, 5, 2), (-4, 1, 5, 2), (-4, None, 5, 2), (0, 1, 2, 5)],
        [(1, 4, 5, 2), (2, 1, None, 2), (3, 1, 5, 6), (4, 1, 5, 2), (5, 1, 2, 5)],
        [(1, 4, 5, 2), (None, 1, 5, 2)],
    ],
    ids=["nulls and repeats", "early steps unusable", "no step usable"],
)
def test_adam_step_uses_earliest_step_with_valid_triples(spark, tmp_path, triples):
    # User 4 and item 6 have no embedding.
    data_dir = tiny_data.write(
        tmp_path,
        **TABLES
        | {"train_triples": [(row_id, *row) for row_id, row in enumerate(triples)]}
    )
    assert_tables_equal(
        adam_step(spark, data_dir), query_duckdb(data_dir, FIRST_ADAM_UPDATE)
    )


def test_adam_step_returns_optimizer_state_without_materializing_it(
    spark, tiny_dir, monkeypatch
):
    stored_roles = set()
    original_table = Scratch.table

    def table_spy(scratch, df, **options):
        stored_df = original_table(scratch, df, **options)
        if "role" in stored_df.columns:
            stored_roles.update(row.role for row in stored_df.select("role").collect())
        return stored_df

    monkeypatch.setattr(Scratch, "table", table_spy)
    assert_tables_equal(
        adam_step(spark, tiny_dir), query_duckdb(tiny_dir, FIRST_ADAM_UPDATE)
    )
    assert "embedding" in stored_roles and "first_moment" not in stored_roles


def test_blocks_are_mapped_and_unpacked_in_the_same_task(spark, tiny_dir, capsys):
    stored = VectorBlocks.pack(read_stored_vectors(spark, tiny_dir), Grid(2, 2)).saved()
    doubled = stored.mapped(lambda roles: {"embedding": roles["embedding"].times(2)})
    doubled.unpack().explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    for blocks in (doubled, doubled.saved()):
        assert_tables_equal(
            blocks.unpack("embedding", "absent"),
            stored.scaled(2).unpack("embedding", "absent"),
        )
