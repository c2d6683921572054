"""Exact removal of long passages that occur more than once in a corpus.

The method is that of a suffix array built by refining buckets.  A string's
bucket identifier comes from those of its two halves, so the identifiers of
short strings are reused for ones twice as long.  Sorting all suffixes is not
needed to find repeats of one length: every window of that length is first
put in the bucket of its least short string, and neighbouring windows of one
bucket form a run.  Only runs whose bucket has other members are refined, by
the identifiers of longer strings around the same place, in the end by those
of the windows themselves.

The texts are stored once with row numbers and scanned again for each step.
Steps exchange only runs; each task fetches the runs of its own rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave.llm.buffers import text_blocks, utf8_bytes
from docweave.llm.curve import number_rows
from docweave.llm.records import open_folder
from docweave.plans.storage import file_system_uri

LENGTH = 200
#: Windows of a run that are compared together, step by step.
STEPS = (16, 1)
#: Folders that hold the runs found, however many parts the texts lie in.
BUCKETS = 4096
_GRAM = 32
_SLICE = 1 << 17
_PLACE_BITS = 18
_RUN = ["part", "row", "start", "windows", "anchor"]
RUNS = "part int, row long, start int, windows int, anchor int, members long, bucket long, context long"


def refine(first: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Identifiers of strings from those of a first part and a later one."""
    mixed = first * np.uint64(0x9E3779B97F4A7C15)
    mixed += later
    mixed ^= mixed >> np.uint64(31)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(29)
    return mixed


def string_ids(data: np.ndarray, length: int, short: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Identifiers of the strings of ``short`` (a power of two) and of ``length`` bytes that start at each byte."""
    ids, size = np.random.default_rng(11).integers(0, 1 << 64, 256, np.uint64)[data], 1
    shorts = ids
    while size < length:
        step = min(size, length - size)
        ids = refine(ids[:-step], ids[step:]) if len(ids) > step else ids[:0]
        size += step
        if size == short:
            shorts = ids
    return shorts, ids


def window_runs(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of windows that share their least short string: ``(start, windows, anchor, bucket, context)``.

    ``start`` and ``anchor``, the place of that string, are places in
    ``data``; windows never cross ``offsets``.  Two runs with one context
    consist of the same windows.
    """
    wide = LENGTH - _GRAM + 1
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    for first in range(0, len(data) - LENGTH + 1, _SLICE):
        part = data[first: first + _SLICE + LENGTH - 1]
        grams, ids = string_ids(part, LENGTH, _GRAM)
        place = np.uint64((1 << _PLACE_BITS) - 1)
        least = (grams & ~place) | np.arange(len(grams), dtype=np.uint64)
        size = 1
        while size < wide:
            step = min(size, wide - size)
            least = np.minimum(least[:-step], least[step:])
            size += step
        rows = row[first: first + len(part)]
        inside = rows[:len(ids)] == rows[LENGTH - 1:]
        starts = np.flatnonzero(np.concatenate([[True], (least[1:] != least[:-1]) | (inside[1:] != inside[:-1])]))
        ends = np.append(starts[1:], len(ids)) - 1
        starts, ends = starts[inside[starts]], ends[inside[starts]]
        context = refine(refine(ids[starts], ids[ends]), (ends - starts).astype(np.uint64))
        yield (first + starts, ends - starts + 1, first + (least[starts] & place).astype(np.int64),
               least[starts] >> np.uint64(_PLACE_BITS), context)


def split_runs(data: np.ndarray, starts: np.ndarray, windows: np.ndarray, anchors: np.ndarray,
               size: int) -> tuple[np.ndarray, ...]:
    """Cut runs into pieces of at most ``size`` windows: ``(run, start, windows, bucket, context)``.

    Pieces are aligned with the anchor, so equal windows lie in equal pieces.
    A piece's bucket is the string that any window in its place contains.
    """
    lengths = windows + LENGTH - 1
    begins = np.cumsum(lengths) - lengths
    joined = data[np.repeat(starts - begins, lengths) + np.arange(lengths.sum())]
    ids, cores = string_ids(joined, LENGTH)[1], string_ids(joined, LENGTH - size + 1)[1]
    run = np.repeat(np.arange(len(starts)), windows)
    within = np.arange(len(run)) - np.repeat(np.cumsum(windows) - windows, windows)
    piece = (anchors[run] - starts[run] - within) // size
    firsts = np.flatnonzero(np.concatenate([[True], (run[1:] != run[:-1]) | (piece[1:] != piece[:-1])]))
    counts = np.diff(firsts, append=len(run))
    run, within, piece = run[firsts], within[firsts], piece[firsts]
    bucket = cores[begins[run] + anchors[run] - size * piece - starts[run]]
    at = begins[run] + within
    context = refine(refine(ids[at], ids[at + counts - 1]), (counts - 1).astype(np.uint64))
    return run, starts[run] + within, counts, bucket, context


def _batch(part: int, rows: np.ndarray, starts: np.ndarray, windows: np.ndarray, anchors: np.ndarray, members: np.ndarray,
           buckets: np.ndarray, contexts: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([
        pa.array(np.full(len(rows), part, np.int32)), pa.array(rows), *[pa.array(x.astype(np.int32)) for x in (starts, windows, anchors)],
        pa.array(members), pa.array(buckets.view(np.int64)), pa.array(contexts.view(np.int64))],
        names=[*_RUN, "members", "bucket", "context"])


def _numbered_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, pa.RecordBatch]]:
    """Blocks of neighbouring rows of one part, with its number and theirs."""
    for block in text_blocks(batches):
        parts = block.column("_part").to_numpy()
        borders = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(parts)]
        for first, last in zip(borders[:-1], borders[1:]):
            some = block.slice(first, last - first)
            yield int(parts[first]), some.column("_before").to_numpy(), some


def _store_by_part(runs: DataFrame, folder: str) -> str:
    """Store runs for :class:`_StoredRuns`, in order within each bucket of parts, and return the folder's full address."""
    bucketed = runs.withColumn("_bucket", F.col("part") % BUCKETS).repartition("_bucket")
    bucketed.sortWithinPartitions("_bucket", "part", "row", "start").write.partitionBy("_bucket").parquet(folder)
    return file_system_uri(runs.sparkSession, folder)


class _StoredRuns:
    """Reads the stored runs of one part at a time."""

    def __init__(self, folder: str, columns: list[str]):
        self.storage, self.base = open_folder(folder)
        if self.storage.get_file_info(self.base).type != fs.FileType.Directory:
            raise FileNotFoundError(f"no runs are stored in {folder}")
        self.columns, self.part, self.runs = columns, None, []

    def of(self, part: int, rows: np.ndarray) -> list[np.ndarray]:
        """``columns`` (the first is ``row``) of the runs in ``rows``."""
        if part != self.part:
            path = f"{self.base}/_bucket={part % BUCKETS}"
            there = self.storage.get_file_info(path).type == fs.FileType.Directory
            table = pq.read_table(path, columns=self.columns, filesystem=self.storage, partitioning=None,
                                  filters=[("part", "==", part)]) if there else None
            self.part, self.runs = part, [table[c].to_numpy() if there else np.zeros(0, np.int64) for c in self.columns]
        low, high = np.searchsorted(self.runs[0], rows[0]), np.searchsorted(self.runs[0], rows[-1], "right")
        return [column[low:high] for column in self.runs]


def _find_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, rows, block in _numbered_blocks(batches):
        data, offsets = utf8_bytes(block.column("text"))
        for starts, windows, anchors, buckets, contexts in window_runs(data, offsets):
            row = np.searchsorted(offsets, starts, "right") - 1
            yield _batch(part, rows[row], starts - offsets[row], windows, anchors - offsets[row], np.ones(len(row), np.int64),
                         buckets, contexts)


def _refine_runs(folder: str, size: int):
    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stored = _StoredRuns(folder, ["row", "start", "windows", "anchor", "members"])
        for part, rows, block in _numbered_blocks(batches):
            data, offsets = utf8_bytes(block.column("text"))
            found = stored.of(part, rows)
            for first in range(0, len(found[0]), 4096):
                row, starts, windows, anchors, members = (x[first: first + 4096].astype(np.int64) for x in found)
                shift = offsets[row - rows[0]]
                run, begins, counts, buckets, contexts = split_runs(data, starts + shift, windows, anchors + shift, size)
                yield _batch(part, row[run], begins - shift[run], counts, anchors[run], members[run], buckets, contexts)

    return split


def repeated_windows(texts: DataFrame, folder: str) -> DataFrame:
    """``part, row, start, windows``: runs of windows of LENGTH bytes that occur elsewhere in ``texts`` too.

    ``texts`` is a stored table with ``text, _part, _before``.  A run is
    settled as soon as another one has the same context.  Of each context
    one run goes on to the next step if its bucket has other contexts.
    """
    spark, texts = texts.sparkSession, texts.select("text", "_part", "_before")
    runs, settled = texts.mapInArrow(_find_runs, RUNS), []

    def stored(df: DataFrame, path: str) -> DataFrame:
        df.write.parquet(path)
        return spark.read.parquet(path)

    for step, size in enumerate([*STEPS, None]):
        place = f"{folder}/step{step}"
        runs = stored(runs, f"{place}/runs")
        # Joins with stored tables, not with aggregates, are those whose large buckets Spark can split.
        several = stored(runs.groupBy("bucket").agg(F.sum("members").alias("n")).where("n > 1").select("bucket"), f"{place}/several")
        runs = stored(runs.join(several, "bucket"), f"{place}/shared")
        if size is None:
            return _union([*settled, runs.select(*_RUN[:4])])
        classes = runs.groupBy("bucket", "context").agg(F.sum("members").alias("members"), F.min(F.struct(*_RUN)).alias("one"))
        classes = stored(classes, f"{place}/contexts")
        whole = classes.where("members > 1").select("bucket", "context")
        settled.append(runs.join(whole, ["bucket", "context"]).select(*_RUN[:4]))
        mixed = stored(classes.groupBy("bucket").count().where("count > 1").select("bucket"), f"{place}/mixed")
        unsettled = _store_by_part(classes.join(mixed, "bucket").select("one.*", "members"), f"{place}/open")
        runs = texts.mapInArrow(_refine_runs(unsettled, size), RUNS)


def _union(frames: list[DataFrame]) -> DataFrame:
    first, *others = frames
    for other in others:
        first = first.union(other)
    return first


def _with_rests(text: np.ndarray, gone: np.ndarray) -> np.ndarray:
    """``gone`` with the remaining bytes of every UTF-8 character that has lost one."""
    firsts = np.flatnonzero((text & 0xC0) != 0x80)
    return np.repeat(np.logical_or.reduceat(gone, firsts), np.diff(firsts, append=len(text)))


def _covered(size: int, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A flag for each of ``size`` bytes: whether it lies in any of the ranges, which come ordered by their starts."""
    change = np.zeros(size + 1, np.int8)
    if len(starts):
        reach = np.maximum.accumulate(starts + lengths)
        apart = np.flatnonzero(starts[1:] > reach[:-1])
        change[starts[np.append(0, apart + 1)]] = 1
        change[reach[np.append(apart, len(reach) - 1)]] = -1
    return np.cumsum(change[:-1], dtype=np.int8).view(bool)


def cut_repeats(docs: DataFrame, folder: str, whole_characters: bool = False) -> DataFrame:
    """Remove from each text every byte that lies in a LENGTH-byte string which starts anywhere else as well.

    Adds to ``docs`` the columns ``kept`` (the remaining UTF-8 bytes,
    joined), ``n_bytes``, ``n_removed`` and ``n_spans`` (maximal removed
    runs) and drops ``text``.  With ``whole_characters`` a character that loses
    a byte goes altogether, so ``kept`` stays valid UTF-8.  Strings are judged on the input, overlaps and
    repeats within a document count, and none crosses documents.  A null
    text stays null, of 0 bytes; texts under LENGTH bytes stay whole; all copies of a
    repeated row lose the same bytes.  Columns of ``docs`` with the names of
    the added ones are replaced.
    """
    spark = docs.sparkSession
    number_rows(docs).write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    cuts = _store_by_part(repeated_windows(texts, folder), f"{folder}/spans")
    added = (("kept", "binary"), ("n_bytes", "long"), ("n_removed", "long"), ("n_spans", "long"))
    others = [name for name in docs.columns if name not in ("text", *dict(added))]

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stored = _StoredRuns(cuts, ["row", "start", "windows"])
        for part, rows, block in _numbered_blocks(batches):
            data, offsets = utf8_bytes(block.column("text"))
            row, starts, windows = stored.of(part, rows)
            gone = _covered(len(data), offsets[row - rows[0]] + starts, windows + LENGTH - 1)
            if whole_characters and len(data):
                gone = _with_rests(data, gone)
            kept, removed, spans = [], [], []
            for i, text in enumerate(block.column("text")):
                own, lost = data[offsets[i]: offsets[i + 1]], gone[offsets[i]: offsets[i + 1]]
                kept.append(own[~lost].tobytes() if text.is_valid else None)
                removed.append(int(lost.sum()))
                spans.append(int(lost[:1].sum()) + int((lost[1:] & ~lost[:-1]).sum()))
            yield pa.record_batch([*[block.column(name) for name in others], pa.array(kept, pa.binary()),
                                   pa.array(np.diff(offsets)), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())],
                                  names=[*others, "kept", "n_bytes", "n_removed", "n_spans"])

    schema = docs.select(*others).schema
    for name, kind in added:
        schema = schema.add(name, kind)
    return texts.mapInArrow(cut, schema)
