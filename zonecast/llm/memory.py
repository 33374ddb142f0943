"""Giving memory back between batches: Python workers live on between stages, and with them all they keep reserved."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import pyarrow as pa


def _release() -> None:
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # GNU C library only
    if trim is not None:
        trim(0)


def thrifty(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same batches; what a worker has reserved but no longer uses goes back to the system before each and at the end."""
    _release()
    for batch in batches:
        yield batch
        del batch
        _release()
