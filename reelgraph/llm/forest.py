"""A random forest trained with Spark ML and compiled to SQL expressions for inference."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from reelgraph.scratch import Scratch


@dataclass(frozen=True)
class Forest:
    """Each tree is a SQL expression over the feature columns that returns the probability of label 1."""

    trees: tuple[str, ...]

    def probability(self) -> Column:
        return F.expr(f"({' + '.join(self.trees)}) / {len(self.trees)}")


def fit_forest(
    sample: DataFrame, features: Sequence[str], n_trees: int, max_depth: int, seed: int
) -> Forest:
    """Train on a bounded ``sample`` with numeric ``features`` and both ``label`` classes.

    The sample is sorted in a single partition, so a given seed produces the same forest on any cluster.
    """
    spark = sample.sparkSession
    columns = ["label", *features]
    sorted_sample = sample.select(columns).coalesce(1).sortWithinPartitions(columns)
    assembled = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(sorted_sample)
    assembled = assembled.withMetadata(
        "label", {"ml_attr": {"type": "nominal", "num_vals": 2}}
    )
    model = RandomForestClassifier(
        numTrees=n_trees, maxDepth=max_depth, minInstancesPerNode=2, seed=seed
    ).fit(assembled)
    with Scratch(spark) as scratch:
        model.save(f"{scratch.path}/forest")
        node_rows = (
            spark.read.parquet(f"{scratch.path}/forest/data")
            .select("treeID", "nodeData.*")
            .collect()
        )
    nodes = {(node.treeID, node.id): node for node in node_rows}
    return Forest(
        tuple(_tree_to_sql(nodes, tree_id, 0, features) for tree_id in range(n_trees))
    )


def _tree_to_sql(
    nodes: dict[tuple[int, int], Row],
    tree_id: int,
    node_id: int,
    features: Sequence[str],
) -> str:
    node = nodes[tree_id, node_id]
    if node.leftChild < 0:
        return f"{node.impurityStats[1] / sum(node.impurityStats):.4f}D"
    left, right = (
        _tree_to_sql(nodes, tree_id, child_id, features)
        for child_id in (node.leftChild, node.rightChild)
    )
    return f"if({features[node.split.featureIndex]} <= {node.split.leftCategoriesOrThreshold[0]!r}D, {left}, {right})"
