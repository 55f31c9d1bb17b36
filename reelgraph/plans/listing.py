"""Registry of built-in jobs, keyed by name."""

from collections.abc import Callable
from functools import cache
from inspect import getmembers, isfunction, signature

from pyspark.sql import DataFrame

from reelgraph.plans import (
    embeddings,
    evaluation,
    graph,
    indexing,
    loading,
    logged_training,
    profiling,
    sampling,
    splitting,
    streams,
    suggestions,
    training,
)

_MODULES = (
    loading,
    profiling,
    splitting,
    indexing,
    graph,
    embeddings,
    sampling,
    logged_training,
    training,
    suggestions,
    evaluation,
    streams,
)


@cache
def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover the public functions whose only required parameters are ``spark`` and ``data_dir``."""
    return {
        name: func
        for module in _MODULES
        for name, func in getmembers(module, isfunction)
        if func.__module__ == module.__name__
        and not name.startswith("_")
        and _is_job(func)
    }


def _is_job(func: Callable) -> bool:
    required = [
        name
        for name, param in signature(func).parameters.items()
        if param.default is param.empty
    ]
    return required == ["spark", "data_dir"]
