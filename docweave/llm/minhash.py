"""Near duplicates by MinHash: an inverted join over signature coordinates.

A document is posted under each coordinate of its signature with the value
there.  Similar documents agree in most coordinates, so a pair with at least
MATCHES agreements also agrees in one of each document's rarest few: only
those postings are merged, and the common values are skipped.  Within a
posting list documents are compared with one leader at a time, never all with
all; documents linked before need no further comparison.  Links are confirmed
on the full sets of shingles.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docweave.llm.buffers import text_blocks
from docweave.llm.components import components
from docweave.llm.simhash import word_lists
from docweave.llm.substrings import refine
from docweave.llm.words import word_hashes
from docweave.plans.joins import small_side

SHINGLE_WORDS = 3
#: Least similarity of linked documents, in percent.
SIMILARITY = 85
COORDINATES = 32
#: Agreements that a pair must have; one at the least similarity has fewer about twice in a million times.
MATCHES = 17
#: Rounds of comparison with one leader a list, before the rest is compared by its rarest shingles.
ROUNDS = 2
_FACTORS = np.random.default_rng(23).integers(0, 1 << 63, COORDINATES).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: str | None, shingle: int = SHINGLE_WORDS) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes.

    Words are runs of anything but ASCII white space, with A-Z in lower case;
    fewer words than a shingle make one shingle, none an empty set.
    """
    found = [np.zeros(0, np.uint64)]
    for words in word_lists((text or "").encode("utf-8", "replace").lower(), shingle):
        if words:
            ids = word_hashes(b" ".join(words))[0]
            shingles = ids
            for later in range(1, min(shingle, len(ids))):
                shingles = refine(shingles[:-1], ids[later:])
            found.append(shingles)
    return np.unique(np.concatenate(found))


def _class_of(shingles: np.ndarray) -> int:
    return int(np.array(xxhash.xxh64_intdigest(shingles.tobytes()), np.uint64).view(np.int64))


def signatures(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, class, signature`` of every row; equal sets have one class."""
    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            sets = [shingle_set(text) for text in block.column("text").to_pylist()]
            classes = [_class_of(s) for s in sets]
            minima = [((s[:, None] * _FACTORS).min(0) >> np.uint64(32)).astype(np.int64) if len(s) else np.zeros(COORDINATES, np.int64)
                      for s in sets]
            yield pa.record_batch([block.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(classes, pa.int64()),
                                   pa.array(list(minima), pa.list_(pa.int64()))], names=["doc_id", "n_shingles", "class", "signature"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id long, n_shingles long, class long, signature array<long>")


def rare_postings(classes: DataFrame) -> DataFrame:
    """``coordinate, value, class, common``: each class under those of its rarest coordinates that other classes share.

    Of two classes with MATCHES agreements, each has one among its
    COORDINATES - MATCHES + 1 rarest coordinates, the same for both.
    ``common`` adds up how many classes share each value of the signature.
    """
    postings = classes.select("class", F.posexplode("signature").alias("coordinate", "value"))
    shared = postings.groupBy("coordinate", "value").agg(F.count("*").alias("n")).where("n > 1")
    met = postings.join(shared, ["coordinate", "value"])
    own = Window.partitionBy("class")
    place = F.row_number().over(own.orderBy("n", "coordinate", "value"))
    alone = COORDINATES - F.count("*").over(own)
    ranked = met.withColumns({"place": place + alone, "common": F.sum("n").over(own)})
    return ranked.where(F.col("place") <= COORDINATES - MATCHES + 1).select("coordinate", "value", "class", "common")


def _confirmed(pairs: DataFrame, classes: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` (``a, b``) that agree in MATCHES coordinates and are similar by their full sets."""
    sides = [classes.select(F.col("class").alias(side), F.col("signature").alias(f"s_{side}"), F.col("n_shingles").alias(f"n_{side}"))
             for side in "ab"]
    agree = F.size(F.filter(F.zip_with("s_a", "s_b", lambda x, y: x == y), lambda same: same))
    near = (F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * SIMILARITY) & (agree >= MATCHES)
    close = pairs.join(sides[0], "a").join(sides[1], "b").where(near).select("a", "b")
    full = [sets.select(F.col("class").alias(side), F.col("shingles").alias(f"s_{side}")) for side in "ab"]
    both = F.size(F.array_intersect("s_a", "s_b"))
    return close.join(full[0], "a").join(full[1], "b").where(
        100 * both >= SIMILARITY * (F.size("s_a") + F.size("s_b") - both)).select("a", "b")


def _shingle_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``class, shingles`` of the classes in ``wanted`` (``class, doc_id``)."""
    def collect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            sets = [(c, shingle_set(text)) for c, text in zip(block.column("class").to_pylist(), block.column("text").to_pylist())]
            # Another row may have the same id and a different text.
            own = [(c, s.view(np.int64)) for c, s in sets if _class_of(s) == c]
            yield pa.record_batch([pa.array([c for c, _ in own], pa.int64()), pa.array([s for _, s in own], pa.list_(pa.int64()))],
                                  names=["class", "shingles"])

    rows = docs.select(F.col("doc_id").cast("long"), "text").join(small_side(wanted), "doc_id")
    return rows.select("class", "text").mapInArrow(collect, "class long, shingles array<long>")


def _rare_shingle_pairs(sets: DataFrame, groups: DataFrame) -> DataFrame:
    """``class, other``: pairs of ``groups`` (``class, group``) not linked yet that share one of their rarest shingles.

    Similar sets share at least ``2s / (1 + s)`` of the smaller one and ``s``
    of the larger one, so they meet in the rarest shingles beyond those
    shares.  Near copies that are not similar enough mostly have that many
    shingles of their own, so they don't meet here.
    """
    shingles = sets.join(groups, "class").select("class", "group", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    shared = shingles.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    own = Window.partitionBy("class")
    place = F.row_number().over(own.orderBy("n", "shingle")) + F.col("size") - F.count("*").over(own)
    least = F.ceil(F.col("size") * SIMILARITY / 100)
    least_of_smaller = F.ceil(F.col("size") * 2 * SIMILARITY / (100 + SIMILARITY))
    rare = shingles.join(shared, "shingle").withColumn("place", place).where(F.col("place") <= F.col("size") - least + 1)
    smaller = rare.where(F.col("place") <= F.col("size") - least_of_smaller + 1).select(
        "shingle", F.struct("size", "class").alias("smaller"), F.col("group").alias("other_group"))
    pairs = rare.join(smaller, "shingle").where((F.col("smaller") < F.struct("size", "class")) & (F.col("group") != F.col("other_group")))
    return pairs.select("class", F.col("smaller.class").alias("other"))


def link_classes(postings: DataFrame, classes: DataFrame, sets: DataFrame, folder: str) -> DataFrame:
    """``node, root`` of every linked class of ``postings`` but the roots: similar classes have one root."""
    spark = postings.sparkSession
    key = ["coordinate", "value"]
    links, groups = spark.createDataFrame([], "a long, b long"), None
    for turn in range(ROUNDS + 1):
        group = F.col("class") if groups is None else F.coalesce("root", "class")
        known = postings if groups is None else postings.join(groups, postings["class"] == groups["node"], "left")
        known = known.select(*key, "class", "common", group.alias("group"))
        # The text that copies were made from shares the most values, and is nearer to each copy than they are to one another.
        order = F.struct("common", "class") if turn == 0 else F.xxhash64("class", F.lit(turn))
        # Lists whose classes are all linked need no comparison.
        open_lists = known.groupBy(*key).agg(
            F.min("group").alias("low"), F.max("group").alias("high"),
            F.max_by(F.struct("class", "group"), order).alias("leader")).where("low < high")
        rows = known.join(open_lists.select(*key, "leader"), key)
        rows.write.parquet(f"{folder}/lists{turn}")
        rows = spark.read.parquet(f"{folder}/lists{turn}")
        if rows.isEmpty():
            break
        if turn < ROUNDS:
            pairs = rows.where("group <> leader.group").select("class", F.col("leader.class").alias("other"))
            postings = rows.where("class <> leader.class").select(*key, "class", "common")
        else:
            pairs = _rare_shingle_pairs(sets, rows.select("class", "group").distinct())
        pairs = pairs.select(F.least("class", "other").alias("a"), F.greatest("class", "other").alias("b")).distinct()
        _confirmed(pairs, classes, sets).write.parquet(f"{folder}/links{turn}")
        links = links.union(spark.read.parquet(f"{folder}/links{turn}"))
        groups = components(links)
    return spark.createDataFrame([], "node long, root long") if groups is None else groups


def near_groups(docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row of ``docs`` (``doc_id, text``).

    Documents are linked if their sets of three-word shingles have a
    similarity of SIMILARITY percent or more; ``component_id`` is the smallest
    ``doc_id`` that can be reached over links, the document's own included.
    Null texts and texts without words have no shingles and no links.  Equal
    sets are compared once, however many documents have them.  Repeated rows
    stay; null ids are in a group only if others are.  Stages are stored in
    ``folder``.
    """
    spark = docs.sparkSession
    signatures(docs).write.parquet(f"{folder}/signatures")
    stored = spark.read.parquet(f"{folder}/signatures")
    firsts = stored.where("n_shingles > 0").groupBy("class").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature"))
    firsts.write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")
    rare_postings(classes.where("doc_id is not null")).write.parquet(f"{folder}/postings")
    postings = spark.read.parquet(f"{folder}/postings")
    wanted = classes.join(postings.select("class").distinct(), "class", "left_semi").select("class", "doc_id")
    _shingle_sets(docs, wanted).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    roots = link_classes(postings, classes, sets, folder)
    rooted = classes.join(roots, classes["class"] == roots["node"], "left").select(
        "class", "doc_id", F.coalesce("root", "class").alias("root"))
    groups = rooted.join(rooted.groupBy("root").agg(F.min("doc_id").alias("component_id")), "root").select("class", "component_id")
    return stored.join(groups, "class", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
