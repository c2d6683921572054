"""Suggestions for misspelt words: more common words at most two edits away.

Two words within two edits become equal when up to two letters of each are
deleted, so short words meet under what is left of them.  Long words would
have too many such rests; of three parts of a long word, one stays whole
under two edits, and the words meet under it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docweave.operators.search import best_per_key
from docweave.plans.session import ensure_checkpoint_dir

MAX_EDITS = 2
#: Pairs whose shorter word has more letters than this meet under their parts.
SHORT_LETTERS = 14


def _without_one(word: Column) -> Column:
    """The word without each of its letters in turn."""
    places = F.when(F.length(word) > 0, F.sequence(F.lit(1), F.length(word))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word))))


def rests(word: Column) -> Column:
    """The different strings left of a word after up to two deletions."""
    once = _without_one(word)
    return F.array_distinct(F.concat(F.array(word), once, F.flatten(F.transform(once, _without_one))))


def _part_bounds(length: Column, part: int) -> tuple[Column, Column]:
    """First letter (from 1) and length of one of the three parts of a word of ``length`` letters."""
    first, end = (F.floor(length * i / 3).cast("int") for i in (part, part + 1))
    return first + 1, end - first


def long_pairs(words: DataFrame) -> DataFrame:
    """``word, suggestion`` pairs of long words that share a part, at most two places apart."""
    own = words.select("word", "documents", F.length("word").alias("n"))
    index, probes = [], []
    for part in range(3):
        first, size = _part_bounds(F.col("n"), part)
        index.append(F.struct(F.lit(part).alias("part"), F.col("n").alias("length"), F.substring("word", first, size).alias("piece")))
        for change in range(-MAX_EDITS, MAX_EDITS + 1):
            first, size = _part_bounds(F.col("n") + change, part)
            probes += [F.struct(F.lit(part).alias("part"), (F.col("n") + change).alias("length"),
                                F.substring("word", F.greatest(first + shift, F.lit(1)), size).alias("piece"))
                       for shift in range(-MAX_EDITS, MAX_EDITS + 1)]
    stored = own.select(F.col("word").alias("suggestion"), F.col("documents").alias("more"), F.explode(F.array(*index)).alias("key"))
    asked = own.select("word", "documents", F.explode(F.array_distinct(F.array(*probes))).alias("key"))
    return asked.join(stored, "key").where("more > documents")


def suggest_spellings(frequencies: DataFrame, k: int = 10) -> DataFrame:
    """Per word of ``word, documents``, the ``k`` best more frequent words within two edits.

    Returns ``word, rank, suggestion, edits, documents``; fewer edits come
    first, then more documents, then the smaller word.  An edit inserts,
    deletes or replaces one code point.
    """
    ensure_checkpoint_dir(frequencies.sparkSession)
    words = frequencies.select("word", "documents").checkpoint()
    letters = F.length("word")
    keys = words.where(letters <= SHORT_LETTERS + MAX_EDITS).select("word", "documents", F.explode(rests(F.col("word"))).alias("rest"))
    others = keys.select("rest", F.col("word").alias("suggestion"), F.col("documents").alias("more"))
    columns = ["word", "suggestion", "more"]
    pairs = keys.join(others, "rest").where("more > documents").select(*columns)
    pairs = pairs.union(long_pairs(words.where(letters > SHORT_LETTERS)).select(*columns)).distinct()
    near = pairs.withColumn("edits", F.levenshtein("word", "suggestion", MAX_EDITS)).where("edits >= 0")
    # One number that falls with the edits and grows with the documents.
    scored = near.withColumn("score", F.col("more").cast("double") - F.col("edits") * F.lit(float(1 << 50)))
    return best_per_key(scored, "word", "suggestion", 0, k).select(
        "word", "rank", "suggestion", "edits", F.col("more").alias("documents"))
