"""Reference implementation of the model in dense NumPy and plain loops, used to verify the distributed jobs."""

import math
from collections import Counter, defaultdict

import numpy as np

PENALTY, RATE = 0.0001, 0.005


def collect_vectors_by_node(df, column: str) -> dict[tuple[str, int], np.ndarray]:
    """Collect a DataFrame's vectors into a dict keyed by ``(kind, id)``."""
    return {(row.kind, row.id): np.array(row[column]) for row in df.collect()}


def stored_vectors(tables: dict) -> dict[tuple[str, int], np.ndarray]:
    return {
        (kind, node_id): np.array(vector, np.float32).astype(float)
        for kind in ("user", "item")
        for node_id, vector in tables[f"{kind}_vectors"]
    }


def complete_pairs(ratings: list[tuple]) -> list[tuple[int, int]]:
    return [
        (user, item)
        for _, user, item, *_ in ratings
        if user is not None and item is not None
    ]


def split_every_fifth(ratings: list[tuple]) -> tuple[list, list]:
    """Return the train and test pairs, holding out rows whose line number is divisible by five."""
    return tuple(
        complete_pairs([row for row in ratings if (row[0] % 5 == 0) == is_test])
        for is_test in (False, True)
    )


class DenseModel:
    """Represents the mean of the propagation layers as a single dense matrix over ``nodes``."""

    def __init__(self, nodes, pairs, layers: int = 3):
        self.place = {node: index for index, node in enumerate(nodes)}
        adjacency = np.zeros((len(self.place), len(self.place)))
        for user, item in pairs:
            if ("user", user) in self.place and ("item", item) in self.place:
                endpoints = self.place["user", user], self.place["item", item]
                adjacency[endpoints] = adjacency[endpoints[::-1]] = 1
        inv_sqrt_degrees = (adjacency.sum(axis=1) + 1e-9) ** -0.5
        normalised = adjacency * np.outer(inv_sqrt_degrees, inv_sqrt_degrees)
        self.mean = sum(
            np.linalg.matrix_power(normalised, layer) for layer in range(layers + 1)
        ) / (layers + 1)

    def matrix(self, vectors: dict) -> np.ndarray:
        return np.array([vectors[node] for node in self.place])

    def places(self, triples) -> np.ndarray:
        """Return the node indices of the triples as a 3 x N array, skipping triples with an unknown id."""
        node_triples = [
            (("user", user), ("item", pos_item), ("item", neg_item))
            for user, pos_item, neg_item in triples
        ]
        return np.array(
            [
                [self.place[node] for node in triple]
                for triple in node_triples
                if set(triple) <= set(self.place)
            ]
        ).T

    def loss(self, weights: np.ndarray, indices: np.ndarray) -> float:
        user, pos_item, neg_item = (self.mean @ weights)[indices]
        bpr_loss = np.log1p(np.exp((user * (neg_item - pos_item)).sum(axis=1))).mean()
        return bpr_loss + PENALTY / 2 * (weights[indices] ** 2).sum() / indices.shape[1]

    def gradient(self, weights: np.ndarray, indices: np.ndarray) -> np.ndarray:
        user, pos_item, neg_item = (self.mean @ weights)[indices]
        grad_scale = 1 / (
            1 + np.exp((user * (pos_item - neg_item)).sum(axis=1, keepdims=True))
        )
        output_grad, l2_grad = np.zeros((2, *weights.shape))
        np.add.at(
            output_grad,
            indices,
            [grad_scale * (neg_item - pos_item), -grad_scale * user, grad_scale * user],
        )
        np.add.at(l2_grad, indices, PENALTY * weights[indices])
        return (self.mean.T @ output_grad + l2_grad) / indices.shape[1]

    def adam(self, weights: np.ndarray, batches: list[np.ndarray]) -> list[np.ndarray]:
        """Run Adam and return the initial weights followed by the weights after each batch."""
        first_moment = 0
        second_moment = 0
        history = [weights]
        for step, indices in enumerate(batches, 1):
            gradient = self.gradient(history[-1], indices)
            first_moment = 0.9 * first_moment + 0.1 * gradient
            second_moment = 0.999 * second_moment + 0.001 * gradient**2
            history.append(
                history[-1]
                - RATE
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
            )
        return history


def top_lists(vectors: dict, seen_pairs, k: int = 10) -> dict[int, list[int]]:
    seen = set(seen_pairs)
    items = sorted(node_id for kind, node_id in vectors if kind == "item")
    item_matrix = np.array([vectors["item", item] for item in items])
    recommendations = {}
    for (kind, user), vector in vectors.items():
        if kind == "user":
            ranked = sorted(
                zip(
                    [(user, item) in seen for item in items],
                    -(item_matrix * vector).sum(axis=1),
                    items,
                )
            )
            recommendations[user] = [item for *_, item in ranked[:k]]
    return recommendations


def user_metrics(
    recommendations: dict[int, list[int]], test_pairs, items: set[int], k: int = 10
) -> np.ndarray:
    """Return recall, precision, NDCG and average precision, one row per test user with recommendations."""
    held_out = defaultdict(list)
    for user, item in test_pairs:
        if user in recommendations and item in items:
            held_out[user].append(item)
    metrics = []
    for user, relevant in held_out.items():
        hit_ranks = [
            rank
            for rank, item in enumerate(recommendations[user], 1)
            if item in relevant
        ]
        idcg = sum(
            1 / math.log(1 + rank) for rank in range(1, min(len(relevant), k) + 1)
        )
        dcg = sum(1 / math.log(1 + rank) for rank in hit_ranks)
        precision_sum = sum(hits / rank for hits, rank in enumerate(hit_ranks, 1))
        metrics.append(
            [
                len(hit_ranks) / len(relevant),
                len(hit_ranks) / k,
                dcg / idcg,
                precision_sum / len(relevant),
            ]
        )
    return np.array(metrics)


def mean_metrics(vectors: dict, train_pairs, test_pairs) -> dict[str, float]:
    items = {node_id for kind, node_id in vectors if kind == "item"}
    means = user_metrics(top_lists(vectors, train_pairs), test_pairs, items).mean(
        axis=0
    )
    return dict(zip(["recall", "precision", "ndcg", "mean_ap"], means))


def popularity_vectors(train_pairs) -> dict[tuple[str, int], np.ndarray]:
    """Return baseline vectors that rank items by their number of distinct users."""
    user_counts = Counter(item for _, item in set(train_pairs))
    user_vectors = {("user", user): np.ones(1) for user, _ in train_pairs}
    return user_vectors | {
        ("item", item): np.array([float(count)]) for item, count in user_counts.items()
    }


def expected_loss(vectors: dict, pairs) -> float:
    """Return the expected BPR loss when uniformly sampling a user, one of their ratings and an unrated item."""
    items_by_user = defaultdict(list)
    items = {item for _, item in pairs}
    for user, item in pairs:
        items_by_user[user].append(item)
    losses = []
    for user, pos_items in items_by_user.items():
        if neg_items := items - set(pos_items):
            pos_scores, neg_scores = (
                [vectors["item", item] for item in item_ids] @ vectors["user", user]
                for item_ids in (pos_items, neg_items)
            )
            losses.append(np.log1p(np.exp(neg_scores[:, None] - pos_scores)).mean())
    return np.mean(losses)
