"""Packing documents into training sequences in the order of a space-filling curve.

Each document is a vector of hashed letter trigrams, projected to three
dimensions; the Hilbert position of that point orders the corpus, so that
documents of one language and topic share a sequence.  Each range of the
curve is packed on its own, in one pass and without padding.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docweave.llm.buffers import text_blocks, utf8_bytes
from docweave.llm.curve import hilbert_index
from docweave.llm.tokens import END_ID, WordEncoder

SEQUENCE_TOKENS = 4096
_BUCKETS, _DIMENSIONS, _BITS = 1 << 16, 3, 16
PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")


def text_positions(texts: pa.Array) -> pa.Array:
    """Curve position of each text; equal texts have equal positions, texts under three bytes share one."""
    signs = np.random.default_rng(7).choice(np.array([-1, 1], np.float32), (_BUCKETS, _DIMENSIONS))
    data, offsets = utf8_bytes(texts)
    means = np.zeros((len(offsets) - 1, _DIMENSIONS))
    for row, (first, last) in enumerate(zip(offsets[:-1], offsets[1:])):
        counts = np.zeros(_BUCKETS, np.int64)
        for at in range(first, last - 2, 1 << 20):
            part = data[at: min(last, at + (1 << 20) + 2)].astype(np.uint32)
            hashed = ((part[:-2] * 0x9E3779B1 + part[1:-1] * 0x85EBCA77 + part[2:] * 0xC2B2AE3D) >> 13) % _BUCKETS
            if last - first <= _BUCKETS:
                means[row] = signs[hashed].sum(0) / len(hashed)
            else:
                counts += np.bincount(hashed, minlength=_BUCKETS)
        if last - first > _BUCKETS:
            means[row] = counts @ signs / counts.sum()
    grid = np.clip((means + 0.5) * (1 << _BITS), 0, (1 << _BITS) - 1)
    return pa.array(hilbert_index(grid.astype(np.uint64), _BITS))


def curve_position(text: Column) -> Column:
    @F.arrow_udf("long")
    def position(texts: pa.Array) -> pa.Array:
        return text_positions(texts)

    return position(text)


def _powers(total: int) -> Iterator[int]:
    """The powers of two that add up to ``total``, largest first."""
    return (1 << bit for bit in range(total.bit_length() - 1, -1, -1) if total >> bit & 1)


def pack_stream(documents: Iterable[tuple[int, np.ndarray]], size: int = SEQUENCE_TOKENS) -> Iterator[tuple]:
    """Cut a stream of ``(doc_id, ids)`` into full sequences of ``size`` tokens.

    Yields ``(doc_id, start, ids, doc_tokens, sequence, offset)``.  What is
    left at the end fills shorter sequences whose lengths are powers of two,
    so no sequence needs padding.
    """
    sequence, used, waiting = 0, 0, []
    for doc_id, ids in documents:
        start = 0
        while start < len(ids):
            taken = ids[start: start + size - used]
            waiting.append((doc_id, start, taken, len(ids), sequence, used))
            start, used = start + len(taken), used + len(taken)
            if used == size:
                yield from waiting
                sequence, used, waiting = sequence + 1, 0, []
    lengths, room, offset = _powers(used), 0, 0
    for doc_id, start, ids, total, _, _ in waiting:
        while len(ids):
            if not room:
                room, offset, sequence = next(lengths), 0, sequence + 1
            taken = ids[:room]
            yield doc_id, start, taken, total, sequence, offset
            start, ids, room, offset = start + len(taken), ids[room:], room - len(taken), offset + len(taken)


def pack_documents(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack every document of ``docs`` (``doc_id, text``) into sequences of ``size`` tokens.

    Returns one row per piece: the document, the piece's first token in it,
    its length and ids (little-endian unsigned 32-bit), the document's
    tokens, and the piece's sequence and place there.  A document ends with
    an end token, so an empty or null text is one token; long documents run
    on into the next sequence; repeated rows are packed as often as they
    come.  An empty table gives no pieces.
    """
    order = ["_position", "doc_id", "_hash"]
    ordered = (docs.select("doc_id", "text", curve_position(F.col("text")).alias("_position"),
                           F.xxhash64("text").alias("_hash"))
               .repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text"))

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = WordEncoder.at(tokenizer), TaskContext.get().partitionId()
        end = np.array([END_ID], np.uint16)
        documents = ((doc_id, np.append(ids, end)) for block in text_blocks(batches)
                     for doc_id, ids in zip(block.column("doc_id").to_pylist(), encoder.encode_all(block.column("text").to_pylist())))
        rows, held = [], 0
        for doc_id, start, ids, total, sequence, offset in pack_stream(documents, size):
            rows.append((doc_id, start, len(ids), ids.astype("<u4").tobytes(), total, part << 33 | sequence, offset))
            held += len(ids)
            if held > 1 << 20 or len(rows) > 20_000:
                yield _pieces(rows)
                rows, held = [], 0
        if rows:
            yield _pieces(rows)

    return ordered.mapInArrow(pack, PIECES)


def _pieces(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    return pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names=names)
