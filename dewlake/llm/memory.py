"""Reduce Python worker memory usage. Spark reuses workers, so retained memory affects every later stage."""

import ctypes
import sys

import pyarrow as pa


def release_memory() -> None:
    """Return unused memory to the OS from Arrow's memory pool and, on Linux, the C allocator."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
