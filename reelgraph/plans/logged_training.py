"""Jobs that score and train the stored embeddings on logged triples, for reproducible results."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgraph.concurrency import run_concurrently
from reelgraph.operators.blocks import VectorBlocks
from reelgraph.operators.graph import distinct_edges
from reelgraph.operators.grid import Grid
from reelgraph.operators.nodes import EMBEDDING, NODE_KEY
from reelgraph.operators.propagation import layer_mean
from reelgraph.operators.tiled_graph import TiledGraph
from reelgraph.scratch import Scratch, resolve_output_folder
from reelgraph.sources.tables import (
    read_stored_vectors,
    read_table,
    create_report_table,
)
from reelgraph.training.adam import AdamState
from reelgraph.training.batches import Batches, with_known_ids
from reelgraph.training.learner import Learner
from reelgraph.training.loss import loss_and_gradient, step_losses, triple_scores
from reelgraph.training.resuming import StateFolder, train_on_logged
from reelgraph.training.settings import TrainingSettings


def score_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each triple's positive and negative scores and loss terms from the stored embeddings."""
    scored = triple_scores(
        read_table(spark, data_dir, "train_triples"),
        read_stored_vectors(spark, data_dir),
    )
    return scored.select(
        "triple_id", "pos_score", "neg_score", "pair_loss", "half_sq_norm"
    )


def ranking_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the forward pass and return the ranking, regularisation and total loss for each logged batch."""
    graph, embeddings, batches = _load_model_and_batches(spark, data_dir)
    return step_losses(batches, embeddings, layer_mean(graph, embeddings))


def loss_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backpropagate the loss over all logged triples and return the gradient for each stored embedding."""
    graph, embeddings, batches = _load_model_and_batches(
        spark, data_dir, lambda df: df.withColumn("step_no", F.lit(0))
    )
    _, gradient = loss_and_gradient(
        graph, batches, embeddings, layer_mean(graph, embeddings)
    )
    return (
        (embeddings.scaled(0) + gradient)
        .unpack()
        .withColumnRenamed(EMBEDDING, "gradient")
    )


def adam_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one Adam step on the first logged batch and return the updated weights and both moment estimates."""
    graph, embeddings, batches = _load_model_and_batches(
        spark, data_dir, first_only=True
    )
    learner = Learner(graph, AdamState(embeddings), TrainingSettings())
    for step_no in batches.step_numbers():
        learner.step(batches.step(step_no), save=False)
    return learner.state.rows()


def replay_training_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the logged batches in order and return each batch's loss before and after its update."""
    loss_history = []
    with Scratch(spark):
        graph, embeddings, batches = _load_model_and_batches(spark, data_dir)
        learner = Learner(graph, AdamState(embeddings), TrainingSettings())
        for step_no in batches.step_numbers():
            loss_before = learner.step(batches.step(step_no))
            loss_after = learner.forward(batches.step(step_no)).loss
            loss_history.append(
                (step_no, loss_before.triples, loss_before.total, loss_after.total)
            )
    return create_report_table(
        spark,
        loss_history,
        "step_no int, triples bigint, loss_before double, loss_after double",
    )


def resume_training(
    spark: SparkSession, data_dir: str, output: str | None = None, stop_after: int = 2
) -> DataFrame:
    """Train on the logged batches, interrupt the run, and resume using only the saved checkpoint.

    Returns the layer 0 embeddings after the last batch, which match those of an uninterrupted run.
    """
    graph, embeddings, batches = _load_model_and_batches(spark, data_dir)
    checkpoints = StateFolder(spark, f"{resolve_output_folder(spark, output)}/state")
    train_on_logged(
        graph, embeddings, batches, checkpoints, TrainingSettings(), stop_after
    )
    train_on_logged(graph, embeddings, batches, checkpoints, TrainingSettings())
    latest_checkpoint = checkpoints.latest()
    return (
        latest_checkpoint.rows.select(*NODE_KEY, EMBEDDING)
        if latest_checkpoint
        else embeddings.unpack()
    )


def _filter_first_step(triples: DataFrame) -> DataFrame:
    (first_step_no,) = triples.agg(F.min("step_no")).first()
    return triples.where(F.col("step_no") == F.lit(first_step_no))


def _load_first_batch(triples: DataFrame, vectors: DataFrame, grid: Grid) -> Batches:
    """Load the earliest step with valid triples. Later steps are checked only if the first step has none."""
    batch = Batches.of_logged(
        with_known_ids(_filter_first_step(triples), vectors), grid
    )
    return (
        batch
        if batch.logged
        else Batches.of_logged(
            _filter_first_step(with_known_ids(triples, vectors)), grid
        )
    )


def _load_model_and_batches(
    spark: SparkSession,
    data_dir: str,
    choose: Callable[[DataFrame], DataFrame] = lambda df: df,
    first_only: bool = False,
) -> tuple[TiledGraph, VectorBlocks, Batches]:
    """Load the rating graph, stored embeddings and training batches, partitioned on the same grid.

    ``choose`` transforms the valid triples. With ``first_only``, it is ignored and only the first batch is loaded.
    """
    vectors = read_stored_vectors(spark, data_dir)
    ratings = read_table(spark, data_dir, "ratings")
    grid = Grid.covering(vectors, ratings)

    def build_batches(triples: DataFrame) -> Batches:
        if first_only:
            return _load_first_batch(triples, vectors, grid)
        return Batches.of_logged(choose(with_known_ids(triples, vectors)), grid)

    return run_concurrently(
        spark,
        lambda: TiledGraph.of_pairs(distinct_edges(ratings), grid, vectors),
        lambda: VectorBlocks.pack(vectors, grid).saved(),
        lambda: build_batches(read_table(spark, data_dir, "train_triples")),
    )
