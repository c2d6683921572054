"""Language identification by rank-order profiles of letter n-grams.

A language's profile is the order of its most frequent n-grams of one to
three letters.  A document gets the language whose profile is nearest to its
own by the out-of-place distance: how many places each of the document's
n-grams lies from its place in the profile, the most if it is missing there.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docweave.llm.buffers import text_blocks, text_slices
from docweave.plans.joins import small_side

PROFILE_GRAMS = 400
#: Labelled documents that a language's profile is learned from, about.
TRAINING_DOCS = 2000
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """Each code point as itself if it is a letter, else 0."""
    return np.array([i if chr(i).isalpha() else 0 for i in range(0x110000)], np.uint32)


def gram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of a whole text (as 32-bit hashes, sorted) and how often each occurs.

    Letters are lower-cased; everything between words counts as one space.
    """
    found = []
    for part in text_slices(text or ""):
        codes = _letters()[np.frombuffer(part.lower().encode("utf-32-le", "replace"), np.uint32)]
        codes = np.concatenate([[0], codes, [0]]).astype(np.uint32)
        codes = codes[(codes > 0) | np.append(codes[1:] > 0, True)]
        if not codes.any():
            continue
        pairs = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:]
        triples = pairs[:-1] * np.uint32(0x85EBCA77) + codes[2:]
        grams = np.sort(np.concatenate([codes[codes > 0], pairs ^ np.uint32(0x5BD1E995), triples]))
        firsts = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
        found.append((grams[firsts], np.diff(firsts, append=len(grams))))
    if not found:
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    if len(found) == 1:
        return found[0]
    grams, place = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
    return grams, np.bincount(place, np.concatenate([n for _, n in found])).astype(np.int64)


def ranked_grams(grams: np.ndarray, counts: np.ndarray, size: int = PROFILE_GRAMS) -> np.ndarray:
    """The ``size`` most frequent n-grams, most frequent first; ties by hash."""
    if len(counts) > size:
        least = np.partition(counts, len(counts) - size)[len(counts) - size]
        grams, counts = grams[counts >= least], counts[counts >= least]
    return grams[np.lexsort((grams, -counts))][:size]


@dataclass
class Profiles:
    """The learned languages and, for every n-gram of any profile, its rank in each."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray

    def nearest(self, text: str | None) -> tuple[str | None, float]:
        """The language of ``text`` and a score: 1 for a text in profile order, 0 if no n-gram is known.

        Without letters it is UNKNOWN; without any learned language it is null.
        """
        own = ranked_grams(*gram_counts(text))
        if not len(own):
            return UNKNOWN, 0.0
        if not self.languages:
            return None, 0.0
        place = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        missing = self.grams[place] != own
        away = np.abs(self.ranks[:, place] - np.arange(len(own)))
        away[:, missing] = PROFILE_GRAMS
        distance = np.where(self.ranks[:, place] == PROFILE_GRAMS, PROFILE_GRAMS, away).sum(1)
        best = int(distance.argmin())
        return self.languages[best], 1 - float(distance[best]) / (PROFILE_GRAMS * len(own))


def learn_profiles(labelled: DataFrame, training_docs: int = TRAINING_DOCS) -> Profiles:
    """Profiles from ``doc_id, text, lang``; rows without a language teach nothing.

    A language with more than ``training_docs`` documents is learned from
    about that many, chosen by a hash of the id.  Only the profiles reach the
    driver: PROFILE_GRAMS rows a language.
    """
    known = labelled.where("lang is not null and text is not null")
    share = known.groupBy("lang").agg((F.lit(float(training_docs)) / F.count("*")).alias("share"))
    # One row a language is sent to the texts; only the chosen ones' n-grams move.
    chosen = known.join(small_side(share), "lang").where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.col("share") * 1_000_000)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            by_lang = defaultdict(list)
            for lang, text in zip(block.column("lang").to_pylist(), block.column("text").to_pylist()):
                by_lang[lang].append(gram_counts(text))
            for lang, found in by_lang.items():
                grams, place = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
                counts = np.bincount(place, np.concatenate([n for _, n in found]), len(grams)).astype(np.int64)
                yield pa.record_batch([pa.array([lang] * len(grams), pa.string()), pa.array(grams.astype(np.int64)),
                                       pa.array(counts)], names=["lang", "gram", "n"])

    counts = chosen.select("lang", "text").mapInArrow(count, "lang string, gram long, n long")
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = (counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).withColumn("rank", F.row_number().over(order))
           .where(F.col("rank") <= PROFILE_GRAMS).select("lang", "gram", "rank").toPandas())
    languages = sorted(top["lang"].unique())
    grams = np.unique(top["gram"].to_numpy(np.uint32))
    ranks = np.full((len(languages), len(grams)), PROFILE_GRAMS, np.int64)
    ranks[np.searchsorted(languages, top["lang"]) if languages else [],
          np.searchsorted(grams, top["gram"].to_numpy(np.uint32))] = top["rank"].to_numpy() - 1
    return Profiles(languages, grams, ranks)


def language_of(text: Column, profiles: Profiles) -> Column:
    """A struct ``lang_pred, score`` for each whole text; UNKNOWN and 0 if it is null or has no letter."""
    @F.arrow_udf("lang_pred string, score double")
    def nearest(texts: pa.Array) -> pa.Array:
        found = [profiles.nearest(text.as_py()) for text in texts]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                           pa.array([f[1] for f in found], pa.float64())], ["lang_pred", "score"])

    return nearest(text)


def keep_known(docs: DataFrame) -> DataFrame:
    """``docs`` without those that have no language: null texts and texts without letters.

    The profiles come from the labels of ``docs``.  A text in a script that no
    labelled document uses stays, as does every text with letters if nothing
    is labelled.
    """
    profiles = learn_profiles(docs.select("doc_id", "text", "lang"))
    return docs.where(~language_of(F.col("text"), profiles).getField("lang_pred").eqNullSafe(UNKNOWN))
