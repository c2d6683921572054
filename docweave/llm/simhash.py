"""Near duplicates by SimHash fingerprints, found with a binary trie joined to itself.

The fingerprints of one group, sorted, are a binary trie: a node is a range
of rows with a common prefix.  The join walks pairs of nodes downwards
together, adds one to a pair's distance where their next bits differ, and
drops the pair once the distance exceeds the limit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docweave.llm.buffers import text_blocks
from docweave.llm.components import components
from docweave.llm.keys import keyed

SHINGLE_WORDS = 3
MAX_BITS = 2
#: Larger tries are joined through the one-bit neighbours of their members instead.
TRIE_ROWS = 16_384
_SEED = 42
_SLICE = 1 << 20
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def word_lists(text: bytes, shingle: int) -> Iterator[list[bytes]]:
    """The words of ``text`` in lists that overlap by ``shingle - 1`` words."""
    held: list[bytes] = []
    first, yielded = 0, False
    while len(text) - first > _SLICE:
        cut = text.find(b" ", first + _SLICE)
        if cut < 0:
            break
        words = held + text[first:cut].split()
        if len(words) >= shingle:
            yield words
            yielded = True
            held = words[len(words) - shingle + 1:]
        else:
            held = words
        first = cut
    words = held + text[first:].split()
    if not yielded or len(words) >= shingle:
        yield words


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """64 bits, each 1 if it is set in over half of the text's shingle hashes; 0 without words.

    Words are runs of anything but ASCII white space, with A-Z in lower
    case.  A text of fewer words than a shingle is one shingle.
    """
    ones, total = np.zeros(64, np.int64), 0
    for words in word_lists((text or "").encode().lower(), shingle):
        if not words:
            continue
        parts = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
        hashes = np.array([xxhash.xxh64_intdigest(part, _SEED) for part in parts], "<u8").view(np.uint8).reshape(-1, 8)
        ones += np.concatenate([np.bincount(hashes[:, i], minlength=256) @ _BITS_OF_BYTE for i in range(8)])
        total += len(hashes)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``_doc, _hash, doc_id, fingerprint`` (as a signed long) of every row of ``docs``."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            found = np.array([fingerprint(t, shingle) for t in block.column("text").to_pylist()], np.uint64)
            yield pa.record_batch([*[block.column(c) for c in keys], pa.array(found.view(np.int64))], names=[*keys, "fingerprint"])

    keys = ["_doc", "_hash", "doc_id"]
    return keyed(docs.select(F.col("doc_id").cast("long"), "text")).mapInArrow(
        run, "_doc long, _hash long, doc_id long, fingerprint long")


def trie_links(rows: np.ndarray, shared: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs in ``rows`` that share their first ``shared`` bits and differ in ``max_bits`` at most.

    ``rows`` are distinct, sorted unsigned 64-bit values.
    """
    borders = np.flatnonzero(np.diff(rows >> np.uint64(64 - shared), prepend=rows[:1] >> np.uint64(64 - shared)))
    first, last = np.concatenate([[0], borders]), np.concatenate([borders, [len(rows)]])
    # A pair of nodes: rows a0..a1 and b0..b1, and the bits that differ so far.
    a0, a1, b0, b1, bits = first, last, first, last, np.zeros(len(first), np.int64)
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for level in range(63 - shared, -1, -1):
        same = a0 == b0
        keep = ~(same & (a1 - a0 == 1))
        leaves = keep & ~same & (a1 - a0 == 1) & (b1 - b0 == 1)
        near = np.bitwise_count(rows[a0[leaves]] ^ rows[b0[leaves]]) <= max_bits
        found.append((a0[leaves][near], b0[leaves][near]))
        a0, a1, b0, b1, bits = (x[keep & ~leaves] for x in (a0, a1, b0, b1, bits))
        if not len(a0):
            break
        zeros = np.concatenate([[0], np.cumsum((rows >> np.uint64(level)) & np.uint64(1) == 0)])
        am, bm, same = a0 + zeros[a1] - zeros[a0], b0 + zeros[b1] - zeros[b0], a0 == b0
        children = [(a0, am, b0, bm, bits), (am, a1, bm, b1, bits), (a0, am, bm, b1, bits + 1),
                    tuple(x[~same] for x in (am, a1, b0, bm, bits + 1))]
        a0, a1, b0, b1, bits = (np.concatenate(x) for x in zip(*children))
        alive = (a1 > a0) & (b1 > b0) & (bits <= max_bits)
        a0, a1, b0, b1, bits = (x[alive] for x in (a0, a1, b0, b1, bits))
    # Pairs that reach the last bit without being split are single rows within the limit.
    left = a0 != b0
    found.append((a0[left], b0[left]))
    a, b = (np.concatenate(x) for x in zip(*found))
    return a, b


def _least_linked(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``size`` rows the first row that it reaches over the links ``a - b``."""
    label = np.arange(size)
    while len(a):
        low = np.minimum(label[a], label[b])
        new = label.copy()
        for side in (a, b):
            np.minimum.at(new, side, low)
            np.minimum.at(new, label[side], low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    return label


def _turned(value: Column, by: int) -> Column:
    """``value`` with its bits turned left by ``by`` places."""
    return value if by == 0 else F.shiftleft(value, by).bitwiseOR(F.shiftrightunsigned(value, 64 - by))


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` that join all distinct values of ``prints`` at ``max_bits`` or fewer differing bits.

    Of ``max_bits + 1`` equal parts of the bits, two such values share one
    whole, so each part in turn starts a set of tries whose roots are its
    values.  A trie returns the links to the first member of each of its
    components, not all pairs.  Tries over TRIE_ROWS rows (many near copies
    can share a part) are split instead: every value is listed under all
    values one bit away, and those under one value are linked.  That step
    serves a limit of two bits.
    """
    width = 64 // (max_bits + 1)
    value = F.col("value")
    turns = F.array(*[F.struct(F.lit(i * width).alias("turn"), _turned(value, i * width).alias("bits"))
                      for i in range(max_bits + 1)])
    rows = (prints.select(value).select(F.explode(turns).alias("t")).select("t.*")
            .withColumn("part", F.shiftrightunsigned("bits", 64 - width)))
    large = rows.groupBy("turn", "part").count().where(F.col("count") > TRIE_ROWS).select("turn", "part")
    tries = rows.join(large, ["turn", "part"], "left_anti").repartition("turn", "part").sortWithinPartitions("turn", "part")

    def join(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            block = np.stack([batch.column(c).to_numpy().astype(np.int64) for c in ("turn", "part", "bits")])
            held = block if held is None else np.concatenate([held, block], axis=1)
            # The last trie may go on in the next batch.
            whole = int(np.flatnonzero((held[:2] != held[:2, -1:]).any(0))[-1]) + 1 if (held[:2] != held[:2, -1:]).any() else 0
            if whole:
                yield from links(held[:, :whole])
                held = held[:, whole:]
        if held is not None:
            yield from links(held)

    def links(block: np.ndarray) -> Iterator[pa.RecordBatch]:
        for turn in np.unique(block[0]):
            rows = np.sort(block[2, block[0] == turn].view(np.uint64))
            least = _least_linked(len(rows), *trie_links(rows, width, max_bits))
            linked = np.flatnonzero(least != np.arange(len(rows)))
            back = [((x >> np.uint64(turn)) | (x << np.uint64((64 - turn) % 64))) if turn else x
                    for x in (rows[linked], rows[least[linked]])]
            yield pa.record_batch([pa.array(x.view(np.int64)) for x in back], names=["a", "b"])

    found = tries.select("turn", "part", "bits").mapInArrow(join, "a long, b long")
    if large.isEmpty():
        return found
    crowded = (rows.join(large, ["turn", "part"])
               .select(*[F.when(F.col("turn") == i * width, _turned(F.col("bits"), (64 - i * width) % 64)).alias(f"v{i}")
                         for i in range(max_bits + 1)])
               .select(F.coalesce(*[f"v{i}" for i in range(max_bits + 1)]).alias("value")).distinct())
    return found.union(neighbour_links(crowded, max_bits))


def neighbour_links(values: DataFrame, max_bits: int) -> DataFrame:
    """Links between ``values`` that are two bits apart or less, through a value at most one bit from both.

    At most 65 values meet in one, so no group grows with the data.
    """
    if max_bits != 2:
        raise ValueError("crowded tries are split for a limit of two bits only")
    flips = F.expr("array_append(transform(sequence(0, 63), i -> shiftleft(1L, i)), 0L)")
    near = values.select("value", F.explode(flips).alias("flip")).select(
        "value", F.col("value").bitwiseXOR(F.col("flip")).alias("meet"))
    least = near.groupBy("meet").agg(F.min("value").alias("least"), F.count("*").alias("n")).where("n > 1")
    return near.join(least, "meet").where("value <> least").select("value", "least").distinct()


def near_groups(docs: DataFrame, folder: str, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id, root`` of every row of ``docs`` (``doc_id, text``), with its ``_doc, _hash``.

    Documents are linked if their fingerprints differ in ``max_bits`` or
    fewer bits; ``component_id`` is the smallest ``doc_id`` that can be
    reached over links, the document's own included, and ``root`` the smallest
    fingerprint of the group.  Equal fingerprints are
    joined once, however many documents have them.  Texts without words
    (null, empty) have fingerprint 0.  Null ids get a component too; repeated
    rows stay.  The fingerprints are stored in ``folder``.
    """
    fingerprints(docs, shingle).write.parquet(folder)
    stored = docs.sparkSession.read.parquet(folder)
    first = stored.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    roots = components(near_links(first.select(F.col("fingerprint").alias("value")), max_bits))
    rooted = first.join(roots, first.fingerprint == roots.node, "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    groups = rooted.join(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "root")
    return stored.join(groups.select("fingerprint", "component_id", "root"), "fingerprint")


def keep_one(docs: DataFrame, folder: str, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: that of the smallest ``doc_id``, nulls last."""
    groups = near_groups(docs.select("doc_id", "text"), folder, shingle, max_bits)
    first = groups.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull().alias("none"), "_doc", "_hash")).alias("one"))
    return keyed(docs).join(first.select("one._doc", "one._hash"), ["_doc", "_hash"]).dropDuplicates(["_doc", "_hash"]).drop(
        "_doc", "_hash")
