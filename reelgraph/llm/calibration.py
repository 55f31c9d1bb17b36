"""Platt scaling: a logistic model that maps raw scores to label probabilities."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_STEPS = 200
_MAX_LOGIT = 40.0


@dataclass(frozen=True)
class Calibration:
    intercept: float
    slopes: tuple[float, ...]

    def probability(self, scores: Sequence[Column]) -> Column:
        logit = sum(
            (slope * score for slope, score in zip(self.slopes, scores, strict=True)),
            F.lit(self.intercept),
        )
        return 1 / (1 + F.exp(-F.greatest(logit, F.lit(-_MAX_LOGIT))))

    def fitted(
        self, sample: DataFrame, scores: Sequence[Column], firmness: float = 0.1
    ) -> "Calibration":
        """Fit a calibration on a bounded ``sample`` with ``label`` and ``weight``, using this one as the prior.

        ``firmness`` is the prior's precision (L2 regularization strength). It keeps the coefficients
        finite when the labels are separable, and leaves them unchanged when the sample is empty.
        """
        score_cols = (
            score.cast("double").alias(f"measure_{index}")
            for index, score in enumerate(scores)
        )
        table = sample.select("label", "weight", *score_cols).toArrow()
        table = table.sort_by([(name, "ascending") for name in table.column_names])
        labels, weights, *values = (column.to_numpy() for column in table.columns)
        inputs = np.column_stack([np.ones(len(table)), *values])
        prior = np.array([self.intercept, *self.slopes])

        def loss(coefs: np.ndarray) -> float:
            logits = inputs @ coefs
            return (
                weights @ (np.logaddexp(0, logits) - labels * logits)
                + firmness * np.sum((coefs - prior) ** 2) / 2
            )

        coefs = prior
        for _ in range(_MAX_STEPS):
            probs = np.exp(-np.logaddexp(0, -inputs @ coefs))
            gradient = inputs.T @ (weights * (probs - labels)) + firmness * (
                coefs - prior
            )
            hessian = (
                inputs.T * weights * probs * (1 - probs)
            ) @ inputs + firmness * np.eye(len(coefs))
            step = np.linalg.solve(hessian, gradient)
            while loss(coefs - step) > loss(coefs):
                step /= 2
            coefs = coefs - step
            if np.abs(step).max() < 1e-9:
                break
        return Calibration(float(coefs[0]), tuple(coefs[1:].tolist()))
