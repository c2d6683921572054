"""Texts of an Arrow batch as UTF-8 bytes, in blocks of bounded size."""

from __future__ import annotations

import ctypes
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CUT = re.compile("[ \n]")
BLOCK_BYTES = 1 << 20


def release_memory() -> None:
    """Give freed memory back to the system: Python workers outlive their tasks and share a host with others."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def utf8_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(data, offsets)``: row ``i`` is ``data[offsets[i]:offsets[i + 1]]``; null is empty."""
    texts = pc.fill_null(column, "").cast(pa.large_string())
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64)[texts.offset: texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    everything = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return everything[offsets[0]: offsets[-1]], offsets - offsets[0]


def text_blocks(batches: Iterable[pa.RecordBatch], column: str = "text",
                size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``size`` text bytes (one row at least); memory is released after the last."""
    for batch in batches:
        _, offsets = utf8_bytes(batch.column(column))
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
            last = min(max(last, first + 1), batch.num_rows)
            yield batch.slice(first, last - first)
            first = last
    release_memory()


def text_slices(text: str, size: int = 1 << 20, before: re.Pattern[str] = _CUT) -> Iterator[str]:
    """``text`` in slices of about ``size`` characters, cut only ``before`` matches (spaces and line feeds)."""
    first = 0
    while len(text) - first > size:
        cut = before.search(text, first + size)
        if cut is None:
            break
        yield text[first: cut.start()]
        first = cut.start()
    yield text[first:]
