"""Memoization of column expressions for reuse across query plans."""

from collections.abc import Callable, Hashable
from functools import lru_cache, wraps
from typing import ParamSpec, TypeVar

Arguments = ParamSpec("Arguments")
Built = TypeVar("Built")


def memoized(func: Callable[Arguments, Built]) -> Callable[Arguments, Built]:
    """Cache an expression builder's results when all of its arguments are hashable.

    Every ``Column`` operation makes several JVM calls, adding up to about a second for the feature
    table, and a stream would repeat them in each micro-batch. Expressions are immutable, so plans
    can share them. Calls that pass a ``Column`` or a list bypass the cache.
    """
    cached_func = lru_cache(maxsize=512)(func)

    @wraps(func)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Built:
        is_hashable = all(
            isinstance(value, Hashable) for value in (*args, *kwargs.values())
        )
        return (cached_func if is_hashable else func)(*args, **kwargs)

    return wrapper
