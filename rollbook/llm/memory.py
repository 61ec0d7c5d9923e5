"""Release unused memory between tasks to limit the footprint of Python workers.

Spark reuses its Python workers. Arrow allocates from one pool, NumPy and the tokenizer from another, and
each pool retains freed memory. Over a chain of operators, a worker would otherwise grow to the sum of both peaks.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from functools import wraps

import pyarrow as pa


def release_unused_memory() -> None:
    """Release unused pool memory to the operating system."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def releases_memory(work: Callable) -> Callable:
    """Decorate a function or generator to release memory before it starts and after its locals are freed.

    Released pages must be remapped, so use this per task or batch rather than per small group.
    """

    def function_wrapper(*args):
        release_unused_memory()
        result = work(*args)
        release_unused_memory()
        return result

    def generator_wrapper(*args):
        release_unused_memory()
        yield from work(*args)
        release_unused_memory()

    return wraps(work)(
        generator_wrapper if inspect.isgeneratorfunction(work) else function_wrapper
    )
