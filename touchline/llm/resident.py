"""Per-worker cache for Python objects that are reused across tasks."""

from collections.abc import Callable, Hashable
from functools import lru_cache


@lru_cache(maxsize=1)
def resident[Source: Hashable, Helper](
    build: Callable[[Source], Helper], source: Source
) -> Helper:
    """Build a large helper, such as a tokenizer, and cache it until the worker requests a different one.

    All operators share a single cache entry, because workers outlive job stages and would otherwise retain a helper
    for every stage.
    """
    return build(source)
