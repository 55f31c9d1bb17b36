"""Arithmetic on array columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def norm(vector: Column | str) -> Column:
    """Compute the L2 norm in double precision, even for float vectors."""
    return F.sqrt(
        F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )


def softplus(x: Column) -> Column:
    """Compute ``ln(1 + exp(x))`` in a numerically stable form that cannot overflow."""
    return F.greatest(x, F.lit(0.0)) + F.log1p(F.exp(-F.abs(x)))
