"""Benchmark items inside training documents, by size-partitioned MinHash containment.

Short items are compared with stretches of a document of about their own
size, not with the whole document, in which their share would be too small
for MinHash.  Items are put in classes by size (powers of two); for each
class the documents are cut into stretches of twice that size which overlap
by half, so every place that can hold an item lies whole in one.  A stretch
that shares any of its minima with an item makes the pair a candidate, and
candidates are checked by exact containment of the item's shingles.  Items of
a few shingles, too small a share of any stretch, are looked up by the
shingles themselves.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave.llm.buffers import text_blocks, text_slices
from docweave.llm.keys import keyed
from docweave.llm.substrings import refine
from docweave.llm.words import word_hashes

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
#: Hash functions; an item with 0.8 of its shingles in a stretch is missed once in about 25,000 times.
HASHES = 48
#: Items of so many shingles or fewer are candidates wherever one of their shingles occurs.
FEW_SHINGLES = 4
#: Item text that is searched for in one pass over the documents.
PASS_BYTES = 32 << 20
_SIGN = re.compile(r"[^\w\s]+|_+")
#: Scripts without spaces between words: Thai to Burmese, Khmer, Tai and Balinese, Han, kana, Bopomofo, Yi and Javanese.
_UNSPACED = ("\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u1950-\u19ff\u1a20-\u1aaf\u1b00-\u1b7f\u2e80-\u2fdf\u3005-\u3007"
             "\u3040-\u312f\u31a0-\u31bf\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\ua000-\ua4cf\ua980-\ua9ff\uaa60-\uaa7f"
             "\uf900-\ufaff\uff66-\uff9f\U0001b000-\U0001b16f\U00020000-\U0003ffff")
_LETTER = re.compile(f"([{_UNSPACED}])")
_CUT = re.compile(f"[ \n{_UNSPACED}]")
_FACTORS = np.random.default_rng(5).integers(0, 1 << 63, HASHES).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_FILTER_BITS = 20
MATCHES = "_doc long, _hash long, doc_id long, item_id long, containment double"


def shingle_hashes(text: str | None, shingle: int) -> np.ndarray:
    """One hash per run of ``shingle`` words, in order.  Case and signs don't count; words of signs alone are dropped.

    Each letter of a script without spaces is a word.
    """
    found = []
    for part in text_slices(text or "", 1 << 18, _CUT):
        plain = _SIGN.sub("", part.lower())
        words = (plain if plain.isascii() else _LETTER.sub(r" \1 ", plain)).split()
        found.append(word_hashes(" ".join(words).encode("utf-8", "replace"))[0])
    ids = np.concatenate(found)
    shingles = ids
    for later in range(1, shingle):
        shingles = refine(shingles[:-1], ids[later:]) if len(shingles) > 1 else shingles[:0]
    return shingles


class Lookup:
    """Finds the items that any of given hashes belongs to."""

    def __init__(self, hashes: np.ndarray, members: np.ndarray):
        order = np.argsort(hashes)
        self.known, self.members = hashes[order], members[order]
        self.seen = np.zeros(1 << _FILTER_BITS, bool)
        self.seen[hashes >> np.uint64(64 - _FILTER_BITS)] = True

    def pairs(self, values: np.ndarray, rows: np.ndarray) -> set[tuple[int, int]]:
        """Pairs of a row and an item for ``values``, whose last axis runs along ``rows``."""
        found: set[tuple[int, int]] = set()
        at = np.nonzero(self.seen[values >> np.uint64(64 - _FILTER_BITS)])
        values, rows = values[at], rows[at[-1]]
        low, high = np.searchsorted(self.known, values), np.searchsorted(self.known, values, "right")
        for i in np.flatnonzero(high > low):
            found.update((int(rows[i]), int(m)) for m in self.members[low[i]: high[i]])
        return found


class Items:
    """The items of one pass: their distinct shingles and, by size class, their minima."""

    def __init__(self, texts: list[tuple[int, str]], shingle: int):
        items = [(i, np.unique(shingle_hashes(text, shingle))) for i, text in texts]
        self.items = [(i, s) for i, s in items if len(s)]
        few: list[int] = []
        classes: dict[int, list[int]] = {}
        for at, (_, shingles) in enumerate(self.items):
            own = few if len(shingles) <= FEW_SHINGLES else classes.setdefault(max(3, (len(shingles) - 1).bit_length()), [])
            own.append(at)
        self.few = Lookup(np.concatenate([self.items[m][1] for m in few]),
                          np.repeat(few, [len(self.items[m][1]) for m in few])) if few else None
        self.classes = {size: Lookup(np.concatenate([(self.items[m][1][:, None] * _FACTORS).min(0) for m in members]),
                                     np.repeat(members, HASHES)) for size, members in classes.items()}

    def candidates(self, shingles: np.ndarray, offsets: np.ndarray) -> set[tuple[int, int]]:
        """Pairs of a document (row of ``offsets``) and an item that share a minimum in some stretch, or one of few shingles."""
        pairs: set[tuple[int, int]] = set()
        if self.few and len(shingles):
            pairs = self.few.pairs(shingles, np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)))
        if not self.classes or not len(shingles):
            return pairs
        level, last = min(self.classes), max(self.classes)
        counts = -(-np.diff(offsets) // (1 << level))
        rows = np.repeat(np.arange(len(counts)), counts)
        place = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
        starts = offsets[rows] + (place << level)
        minima = np.stack([np.minimum.reduceat(shingles * factor, starts) for factor in _FACTORS])
        while True:
            if level in self.classes:
                stretch = minima.copy()
                together = rows[1:] == rows[:-1]
                stretch[:, :-1][:, together] = np.minimum(minima[:, :-1], minima[:, 1:])[:, together]
                pairs |= self.classes[level].pairs(stretch, rows)
            if level >= last:
                return pairs
            firsts = np.flatnonzero(place % 2 == 0)
            minima = np.minimum.reduceat(minima, firsts, axis=1)
            rows, place, level = rows[firsts], place[firsts] // 2, level + 1


def find_items(docs: DataFrame, items: DataFrame, shingle: int = SHINGLE_WORDS, least: float = CONTAINMENT) -> DataFrame:
    """``doc_id, item_id, containment``, and the document's ``_doc, _hash``: the items of which it holds ``least`` of the shingles or more.

    ``docs`` has ``doc_id, text`` and ``items`` has ``item_id, text``.  Only
    a bounded part of the items is sent to the tasks at a time, with one pass
    over the documents for each part.  Items under ``shingle`` words, and
    null or empty texts, match nothing; repeated rows match as often as they
    come.
    """
    texts = items.select(F.col("item_id").cast("long"), "text").where("text is not null")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-size // PASS_BYTES) or 1
    rows = keyed(docs.select(F.col("doc_id").cast("long"), "text"))
    found = None
    for turn in range(passes):
        part = texts.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == turn)
        matches = rows.mapInArrow(_search(Items([tuple(r) for r in part.collect()], shingle), shingle, least), MATCHES)
        found = matches if found is None else found.union(matches)
    return found


def _search(items: Items, shingle: int, least: float):
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            hashes = [shingle_hashes(text, shingle) for text in block.column("text").to_pylist()]
            offsets = np.cumsum([0, *map(len, hashes)])
            rows, own = [], {}
            for row, item in sorted(items.candidates(np.concatenate(hashes), offsets)):
                if row not in own:
                    own = {row: np.unique(hashes[row])}
                item_id, wanted = items.items[item]
                share = float(np.isin(wanted, own[row], assume_unique=True).mean())
                if share >= least:
                    rows.append((row, item_id, share))
            at = pa.array([r[0] for r in rows], pa.int64())
            yield pa.record_batch([
                *[block.column(c).take(at) for c in ("_doc", "_hash", "doc_id")],
                pa.array([r[1] for r in rows], pa.int64()), pa.array([r[2] for r in rows], pa.float64())],
                names=["_doc", "_hash", "doc_id", "item_id", "containment"])

    return search


def drop_leaks(docs: DataFrame, items: DataFrame, shingle: int = SHINGLE_WORDS, least: float = CONTAINMENT) -> DataFrame:
    """``docs`` without the documents that contain any of ``items``."""
    leaks = find_items(docs.select("doc_id", "text"), items, shingle, least).select("_doc", "_hash").distinct()
    return keyed(docs).join(leaks, ["_doc", "_hash"], "left_anti").drop("_doc", "_hash")
