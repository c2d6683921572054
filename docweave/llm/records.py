"""Token ids as length-delimited binary records, with a separate offset index.

A record is an 8-byte length, its masked CRC-32C, the data and the data's
masked CRC-32C, all little-endian: the framing TFRecord readers expect.  The
data is the document's id (8 bytes) and its token ids (2 bytes each).  The
index is a Parquet table with one row per record, so readers can shuffle or
filter the index and then fetch only those records.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.llm.buffers import text_blocks
from docweave.llm.curve import add_starts
from docweave.llm.keys import NO_ID
from docweave.llm.tokens import END_ID, WordEncoder
from docweave.plans.storage import file_system_uri

_SEGMENT = 1024
_READ_BYTES = 8 << 20
_HEAD, _TAIL = 12, 4
INDEX = "doc_id long, file string, offset long, length long, n_tokens long, _part int, _before long"
RECORDS = "doc_id long, start long, n_tokens long, ids binary"


@cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """What each byte, and a fresh state, become after 0 to _SEGMENT further zero bytes."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = (step >> 1) ^ np.where(step & 1, np.uint32(0x82F63B78), np.uint32(0))
    after, fresh = [step], [np.uint32(0xFFFFFFFF)]
    for _ in range(_SEGMENT):
        after.append(step[after[-1] & 255] ^ (after[-1] >> 8))
        fresh.append(step[fresh[-1] & 255] ^ (fresh[-1] >> 8))
    return np.array(after), np.array(fresh)


def masked_crcs(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Masked CRC-32C of consecutive, non-empty byte strings that end at ``ends``."""
    after, fresh = _tables()
    firsts = np.concatenate([[0], ends[:-1]])
    lengths = ends - firsts
    pieces = -(-lengths // _SEGMENT)
    # Segments are counted from each string's end, so only its first one is short.
    last = np.repeat(np.cumsum(pieces), pieces) - 1 - np.arange(pieces.sum())
    stops = np.repeat(ends, pieces) - last * _SEGMENT
    starts = np.maximum(stops - _SEGMENT, np.repeat(firsts, pieces))
    behind = np.repeat(stops, stops - starts) - 1 - np.arange(len(data))
    parts = np.bitwise_xor.reduceat(after[behind, data], starts)
    state = np.zeros(len(ends), np.uint32)
    first_part = np.cumsum(pieces) - pieces
    state = parts[first_part] ^ fresh[lengths - (pieces - 1) * _SEGMENT]
    for turn in range(1, int(pieces.max())):
        more = np.flatnonzero(pieces > turn)
        old = state[more]
        moved = np.zeros_like(old)
        for byte in range(4):
            moved ^= after[_SEGMENT - 1 - byte, (old >> (8 * byte)) & 255]
        state[more] = moved ^ parts[first_part[more] + turn]
    crc = ~state
    return ((crc >> 15) | (crc << 17)) + np.uint32(0xA282EAD8)


def frame(datas: list[bytes]) -> bytes:
    """The records of ``datas`` (none empty), one after the other."""
    lengths = np.array([len(d) for d in datas], "<u8")
    heads = masked_crcs(lengths.view(np.uint8), np.arange(1, len(datas) + 1) * 8).astype("<u4")
    tails = masked_crcs(np.frombuffer(b"".join(datas), np.uint8), np.cumsum(lengths.astype(np.int64))).astype("<u4")
    return b"".join(part for i, data in enumerate(datas)
                    for part in (lengths[i].tobytes(), heads[i].tobytes(), data, tails[i].tobytes()))


def unframe(block: bytes, offsets: list[int], lengths: list[int]) -> list[bytes]:
    """The data of the records at ``offsets``; an error if a length or checksum is wrong."""
    datas = [block[at + _HEAD: at + size - _TAIL] for at, size in zip(offsets, lengths)]
    if frame(datas) != b"".join(block[at: at + size] for at, size in zip(offsets, lengths)):
        raise ValueError("a record is damaged")
    return datas


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder on shared storage; ``folder`` names its scheme (see ``file_system_uri``).

    A path without one would lie on each executor's own disk, while Spark
    puts it on the cluster's default file system.
    """
    if not re.match("[A-Za-z][A-Za-z0-9+.-]*:", folder):
        raise ValueError(f"the folder {folder} needs a scheme")
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", folder))


def write_records(docs: DataFrame, tokenizer: str, folder: str) -> None:
    """Write every text of ``docs`` (``doc_id, text``) as token records in ascending ``doc_id`` order.

    Each task writes one file under ``folder``/data, named for its attempt,
    and the index under ``folder``/index names only the files of tasks that
    ended well.  Null texts are empty; each document ends with an end token.
    Null ids come first, repeated rows are all written.
    """
    place = file_system_uri(docs.sparkSession, folder)
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions(
        "doc_id", F.xxhash64("text"))

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = WordEncoder.at(tokenizer), TaskContext.get()
        storage, base = open_folder(place)
        storage.create_dir(f"{base}/data", recursive=True)
        name = f"part-{task.partitionId():05d}-{task.taskAttemptId()}.tfrecord"
        end, offset, before = np.array([END_ID], np.uint16).tobytes(), 0, 0
        with storage.open_output_stream(f"{base}/data/{name}") as out:
            for block in text_blocks(batches):
                doc_ids = block.column("doc_id").to_pylist()
                datas = [np.int64(NO_ID if i is None else i).tobytes() + ids.tobytes() + end
                         for i, ids in zip(doc_ids, encoder.encode_all(block.column("text").to_pylist()))]
                out.write(frame(datas))
                sizes = np.array([len(d) for d in datas])
                lengths, tokens = sizes + _HEAD + _TAIL, (sizes - 8) // 2
                rows = len(datas)
                yield pa.record_batch([
                    pa.array(doc_ids, pa.int64()), pa.array([name] * rows),
                    pa.array(offset + np.cumsum(lengths) - lengths), pa.array(lengths), pa.array(tokens),
                    pa.array([task.partitionId()] * rows, pa.int32()), pa.array(before + np.cumsum(tokens) - tokens)],
                    names=["doc_id", "file", "offset", "length", "n_tokens", "_part", "_before"])
                offset, before = offset + int(lengths.sum()), before + int(tokens.sum())

    ordered.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record: ``doc_id, file, offset, length, n_tokens`` and ``start``, the tokens of all documents before."""
    return add_starts(spark.read.parquet(f"{folder}/index"), "start", F.col("n_tokens"))


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Fetch the records named by ``index`` (any selection, in any order), check them and decode their ids.

    ``ids`` are little-endian unsigned 32-bit.  Neighbouring records are
    fetched with one read.
    """
    place = file_system_uri(index.sparkSession, folder)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, base = open_folder(place)
        for batch in batches:
            files, offsets, lengths, starts = (batch.column(c).to_pylist() for c in ("file", "offset", "length", "start"))
            first = 0
            while first < len(files):
                last = first + 1
                while (last < len(files) and files[last] == files[first] and offsets[last] == offsets[last - 1] + lengths[last - 1]
                       and offsets[last] + lengths[last] - offsets[first] <= _READ_BYTES):
                    last += 1
                with storage.open_input_file(f"{base}/data/{files[first]}") as source:
                    block = source.read_at(offsets[last - 1] + lengths[last - 1] - offsets[first], offsets[first])
                datas = unframe(block, [at - offsets[first] for at in offsets[first:last]], lengths[first:last])
                ids = [np.frombuffer(d, "<u2", offset=8).astype("<u4").tobytes() for d in datas]
                doc_ids = [int(np.frombuffer(d, "<i8", 1)[0]) for d in datas]
                yield pa.record_batch([
                    pa.array([None if i == NO_ID else i for i in doc_ids], pa.int64()),
                    pa.array(starts[first:last], pa.int64()), pa.array([len(i) // 4 for i in ids], pa.int64()),
                    pa.array(ids, pa.binary())], names=["doc_id", "start", "n_tokens", "ids"])
                first = last

    return index.select("file", "offset", "length", "start").mapInArrow(read, RECORDS)
