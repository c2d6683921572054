"""Corpus-wide text pipeline: sentences, tokens, stop words, tags and lemmas.

All functions take and return DataFrames.  A document (or message) is named
by its key columns ``keys`` (``["doc_id"]`` for the document table,
``["partition", "offset"]`` for a message stream).  Per-document work never
shuffles: :func:`by_document` hash-partitions the input once on its key and
every later regrouping on (key, pos) reuses that partitioning.  Words are
looked up in the stop set and the lemma dictionary inside the arrays of their
sentence; tables too large for that are joined.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from docweave.functions import text as T
from docweave.plans.joins import inline_lookup, small_side

DOC_KEYS = ("doc_id",)


def by_document(docs: DataFrame, keys: Sequence[str] = DOC_KEYS, text_col: str = "text", pieces: int = 0) -> DataFrame:
    """Keep the key and text columns, hash-partitioned on the key.

    One shuffle of the raw texts spreads large inputs (and inputs stored as
    a single row group) over all cores; everything downstream that groups by
    the key or by (key, pos) then runs without another exchange.  Work that
    holds all words of a task in memory asks for ``pieces`` partitions per
    input split, so that a task's share stays small however large the input.
    """
    texts = docs.select(*keys, F.col(text_col).alias("text"))
    return texts.repartition(pieces * max(1, texts.rdd.getNumPartitions()), *keys) if pieces else texts.repartition(*keys)


# ---------------------------------------------------------------------------
# Sentences and tokens
# ---------------------------------------------------------------------------

def split_sentences(docs: DataFrame, keys: Sequence[str] = DOC_KEYS) -> DataFrame:
    """One row per sentence match: ``keys, pos, sentence`` (repeats kept)."""
    return docs.select(*keys, F.posexplode(T.sentences(F.col("text"))).alias("pos", "sentence"))


def distinct_sentence_rows(docs: DataFrame, keys: Sequence[str] = DOC_KEYS) -> DataFrame:
    """One row per distinct sentence of each document, at its first position."""
    return docs.select(*keys, F.posexplode(T.distinct_sentences(F.col("text"))).alias("pos", "sentence"))


def first_sentence_rows(docs: DataFrame, keys: Sequence[str] = DOC_KEYS) -> DataFrame:
    """Like :func:`distinct_sentence_rows`, but ``pos`` counts repeated sentences too."""
    return split_sentences(docs, keys).groupBy(*keys, "sentence").agg(F.min("pos").alias("pos"))


def tokenize(sentence_rows: DataFrame, keys: Sequence[str] = DOC_KEYS) -> DataFrame:
    """One row per token of each sentence: ``keys, pos, tok, token``."""
    return sentence_rows.select(*keys, "pos", F.posexplode(T.tokens(F.col("sentence"))).alias("tok", "token"))


def normalize_tokens(token_rows: DataFrame, keys: Sequence[str] = DOC_KEYS) -> DataFrame:
    """Strip every non-letter from each token and drop the tokens left empty."""
    cleaned = token_rows.select(*keys, "pos", "tok", T.letters_only(F.col("token")).alias("token"))
    return cleaned.where(F.col("token") != "")


# ---------------------------------------------------------------------------
# Lexicons
# ---------------------------------------------------------------------------

def load_stop_words(stop_lines: DataFrame, line_col: str = "line") -> DataFrame:
    """The stop set: lower-cased union of the list lines, blank lines dropped.

    Entries are not trimmed, so ``"the "`` stays an entry of its own.
    """
    line = F.col(line_col)
    blank = T.normalize_whitespace(line) == ""
    return stop_lines.where(line.isNotNull() & ~blank).select(F.lower(line).alias("word")).distinct()


def tag_lookup(lexicon: DataFrame) -> DataFrame:
    """``word -> tag``, one tag per word (the smallest when a word repeats)."""
    return lexicon.where(F.col("word").isNotNull()).groupBy("word").agg(F.min("tag").alias("tag"))


def lemma_lookup(dictionary: DataFrame) -> DataFrame:
    """``(word, tag) -> lemma``, one lemma per pair (the smallest on repeats)."""
    return (dictionary.where(F.col("word").isNotNull() & F.col("tag").isNotNull())
            .groupBy("word", "tag").agg(F.min("lemma").alias("lemma")))


def word_lemma_lookup(dictionary: DataFrame) -> DataFrame:
    """``word -> lemma`` ignoring the tag: the smallest lemma of the word."""
    return dictionary.where(F.col("word").isNotNull()).groupBy("word").agg(F.min("lemma").alias("lemma"))


def _stop_flags(stop: DataFrame) -> DataFrame:
    return small_side(stop.select("word").distinct().withColumn("is_stop", F.lit(True)))


# ---------------------------------------------------------------------------
# Stop-word removal and word sets
# ---------------------------------------------------------------------------

def _stop_lookup(stop: DataFrame):
    return inline_lookup(stop.select("word", F.lit("").alias("stop")).distinct(), "word", "stop")


def _lowered(sentence: Column) -> Column:
    return F.transform(T.tokens(sentence), lambda t: F.lower(t))


def repeated_keys(docs: DataFrame, keys: Sequence[str] = DOC_KEYS) -> DataFrame:
    """The keys that stand in more than one row of ``docs``; their texts are not read."""
    return docs.groupBy(*keys).agg(F.count("*").alias("n")).where("n > 1").select(*keys)


def _by_position(sentence_rows: DataFrame, keys: Sequence[str], repeated: DataFrame | None = None) -> DataFrame:
    """``keys, pos, copies``: the sentences of one key and position, more than one where a document is repeated.

    Grouping sorts the sentences of a task, which no longer fit in memory
    when it is large.  With the ``repeated`` keys known (see
    :func:`repeated_keys`), only the sentences of those are grouped.
    """
    def grouped(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys, "pos").agg(F.collect_list("sentence").alias("copies"))

    if repeated is None:
        return grouped(sentence_rows)
    if repeated.isEmpty():
        return sentence_rows.select(*keys, "pos", F.array("sentence").alias("copies"))
    known = small_side(repeated.toDF(*[f"_{k}" for k in keys]))
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    alone = sentence_rows.join(known, same, "left_anti").select(*keys, "pos", F.array("sentence").alias("copies"))
    return alone.unionByName(grouped(sentence_rows.join(known, same, "left_semi")))


def remove_stop_words(sentence_rows: DataFrame, stop: DataFrame, keys: Sequence[str] = DOC_KEYS,
                      repeated: DataFrame | None = None) -> DataFrame:
    """Per sentence, the lowered tokens that are not stop words, in order.

    Returns ``keys, pos, tokens``; a sentence whose tokens are all stop
    words keeps an empty array.  ``repeated`` holds the keys of documents
    that are stored more than once, if known.
    """
    is_stop = _stop_lookup(stop)
    if is_stop:
        placed = F.transform("copies", lambda s: F.transform(_lowered(s), lambda w, i: F.struct(i.alias("tok"), w.alias("word"))))
        merged = F.transform(F.array_sort(F.flatten(placed)), lambda x: x["word"])
        tokens = F.when(F.size("copies") == 1, _lowered(F.col("copies")[0])).otherwise(merged)
        rows = _by_position(sentence_rows, keys, repeated).select(*keys, "pos", tokens.alias("tokens"))
        return rows.select(*keys, "pos", F.filter("tokens", lambda w: is_stop(w).isNull()).alias("tokens"))
    lowered = tokenize(sentence_rows, keys).select(*keys, "pos", "tok", F.lower("token").alias("word"))
    flagged = lowered.join(_stop_flags(stop), "word", "left")
    kept = F.when(F.col("is_stop").isNull(), F.struct("tok", "word"))
    grouped = flagged.groupBy(*keys, "pos").agg(F.array_sort(F.collect_list(kept)).alias("kept"))
    return grouped.select(*keys, "pos", F.transform("kept", lambda x: x["word"]).alias("tokens"))


def sentence_word_sets(docs: DataFrame, stop: DataFrame, keys: Sequence[str] = DOC_KEYS) -> DataFrame:
    """One row per distinct sentence with its sorted distinct non-stop words.

    ``docs`` holds ``keys`` and ``text`` (see :func:`by_document`).  Returns
    ``keys, pos, sentence, words``; stop-word-only sentences keep ``[]``.
    """
    return word_sets(distinct_sentence_rows(docs, keys), stop, keys, repeated_keys(docs, keys))


def word_sets(sentence_rows: DataFrame, stop: DataFrame, keys: Sequence[str] = DOC_KEYS,
              repeated: DataFrame | None = None) -> DataFrame:
    """The sorted distinct non-stop words of each sentence row, named by its keys and ``pos``.

    ``repeated`` holds the keys of documents that are stored more than once,
    if known.  With a large stop list, words are looked up as rows.  Only a sentence's
    first word row carries its text, so a long sentence is not copied for
    each of its words.
    """
    is_stop = _stop_lookup(stop)
    if is_stop:
        found = F.array_distinct(F.flatten(F.transform("copies", _lowered)))
        words = _by_position(sentence_rows, keys, repeated).select(*keys, "pos", F.col("copies")[0].alias("sentence"), found.alias("words"))
        return words.withColumn("words", F.sort_array(F.filter("words", lambda w: is_stop(w).isNull())))
    words = sentence_rows.select(
        *keys, "pos", "sentence",
        F.posexplode(F.array_distinct(_lowered(F.col("sentence")))).alias("i", "word"))
    words = words.select(*keys, "pos", "word", F.when(F.col("i") == 0, F.col("sentence")).alias("sentence"))
    flagged = words.join(_stop_flags(stop), "word", "left")
    return flagged.groupBy(*keys, "pos").agg(
        F.any_value("sentence", True).alias("sentence"),
        F.array_sort(F.collect_set(F.when(F.col("is_stop").isNull(), F.col("word")))).alias("words"),
    )


def sentence_metrics(word_sets: DataFrame) -> DataFrame:
    """Add ``totalStems`` (word-set size) and ``sentenceLength`` (code points)."""
    return word_sets.withColumns({
        "totalStems": F.coalesce(F.size("words"), F.lit(0)).cast("int"),
        "sentenceLength": F.char_length("sentence").cast("int"),
    })


# ---------------------------------------------------------------------------
# Tags and lemmas
# ---------------------------------------------------------------------------

def pos_tag(word_sets: DataFrame, lexicon: DataFrame, keys: Sequence[str] = DOC_KEYS) -> DataFrame:
    """One row per word of each word set with its lexicon tag (null on a miss).

    The tag of a word does not depend on its neighbours.
    """
    words = word_sets.select(*keys, "pos", F.explode("words").alias("word"))
    return words.join(small_side(tag_lookup(lexicon)), "word", "left").select(*keys, "pos", "word", "tag")


def _lemma_lookup(lexicon: DataFrame, dictionary: DataFrame):
    known = tag_lookup(lexicon).join(lemma_lookup(dictionary), ["word", "tag"])
    return inline_lookup(known.where("lemma <> word"), "word", "lemma")


def lemmatize(word_sets: DataFrame, lexicon: DataFrame, dictionary: DataFrame,
              keys: Sequence[str] = DOC_KEYS) -> DataFrame:
    """Replace each word by its dictionary lemma for its tag; keep it on a miss.

    Returns ``keys, pos, sentence, words`` with the sorted distinct lemmas;
    lemmas are not filtered against the stop set again, and sentences with
    an empty word set keep an empty array.
    """
    lemma = _lemma_lookup(lexicon, dictionary)
    if lemma:
        found = F.transform("words", lambda w: F.coalesce(lemma(w), w))
        return word_sets.select(*keys, "pos", "sentence", F.sort_array(F.array_distinct(found)).alias("words"))
    words = word_sets.select(*keys, "pos", "sentence", F.posexplode_outer("words").alias("i", "word"))
    words = words.select(*keys, "pos", "word", F.when(F.coalesce("i", F.lit(0)) == 0, F.col("sentence")).alias("sentence"))
    tagged = words.join(small_side(tag_lookup(lexicon)), "word", "left")
    lemmas = tagged.join(small_side(lemma_lookup(dictionary)), ["word", "tag"], "left")
    return lemmas.groupBy(*keys, "pos").agg(
        F.any_value("sentence", True).alias("sentence"),
        F.array_sort(F.collect_set(F.coalesce("lemma", "word"))).alias("words"),
    )


def sentence_lemma_rows(docs: DataFrame, stop: DataFrame, lexicon: DataFrame, dictionary: DataFrame,
                        keys: Sequence[str] = DOC_KEYS) -> DataFrame:
    """One row per distinct lemma of each distinct sentence: ``keys, pos, word``.

    The same lemmas as :func:`lemmatize`.  They are made distinct inside the
    array of their sentence, so a task holds one sentence at a time, however
    large it is.  Only documents stored more than once, whose sentences
    share their positions, need their rows compared.  With lexicons too
    large for that, words are looked up and made distinct as rows.
    """
    is_stop, lemma = _stop_lookup(stop), _lemma_lookup(lexicon, dictionary)
    if is_stop and lemma:
        kept = F.filter(F.array_distinct(_lowered(F.col("sentence"))), lambda w: is_stop(w).isNull())
        lemmas = F.array_distinct(F.transform(kept, lambda w: F.coalesce(lemma(w), w)))

        def found(texts: DataFrame) -> DataFrame:
            return distinct_sentence_rows(texts, keys).select(*keys, "pos", F.explode(lemmas).alias("word"))

        repeated = small_side(repeated_keys(docs, keys).toDF(*[f"_{k}" for k in keys]))
        same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
        return found(docs.join(repeated, same, "left_anti")).unionByName(
            found(docs.join(repeated, same, "left_semi")).distinct())
    rows = distinct_sentence_rows(docs, keys)
    words = rows.select(*keys, "pos", F.explode(F.array_distinct(_lowered(F.col("sentence")))).alias("word"))
    kept = words.join(small_side(stop.select("word").distinct()), "word", "left_anti")
    tagged = kept.join(small_side(tag_lookup(lexicon)), "word", "left")
    lemmas = tagged.join(small_side(lemma_lookup(dictionary)), ["word", "tag"], "left")
    return lemmas.select(*keys, "pos", F.coalesce("lemma", "word").alias("word")).distinct()


def lemma_counts(docs: DataFrame, stop: DataFrame, lexicon: DataFrame, dictionary: DataFrame,
                 keys: Sequence[str] = DOC_KEYS) -> DataFrame:
    """How often each lemma stands in each text: ``keys, word, n``; stop words don't count.

    Sentences end at spaces and no token holds one, so the tokens are taken
    from the whole text.  Words are counted before the lookups.
    """
    found = T.tokens(T.normalize_whitespace(F.col("text")))
    words = docs.select(*keys, F.explode(found).alias("token")).select(*keys, F.lower("token").alias("word"))
    counts = words.groupBy(*keys, "word").agg(F.count("*").alias("n"))
    kept = counts.join(small_side(stop.select("word").distinct()), "word", "left_anti")
    tagged = kept.join(small_side(tag_lookup(lexicon)), "word", "left")
    lemmas = tagged.join(small_side(lemma_lookup(dictionary)), ["word", "tag"], "left")
    return lemmas.groupBy(*keys, F.coalesce("lemma", "word").alias("word")).agg(F.sum("n").alias("n"))


def annotate_documents(docs: DataFrame, dictionary: DataFrame, keys: Sequence[str] = DOC_KEYS) -> DataFrame:
    """Document to lemma per token in one pass, order and stop words kept.

    Sentences (with repeats), tokens, letter-only normalising, then a lookup
    by word alone.  ``seq`` numbers the surviving tokens of a document over
    all its sentences: each sentence's first number is the running sum of
    the surviving tokens of the sentences before it (a window over sentence
    rows, not token rows), and each token adds its place in the sentence, so
    no task ever sorts the tokens of a whole document.  Returns
    ``keys, seq, token, lemma``.
    """
    sentence_rows = split_sentences(docs, keys)
    kept = sentence_rows.select(*keys, "pos", F.filter(
        F.transform(T.tokens(F.col("sentence")), lambda t: T.letters_only(t)), lambda t: t != "").alias("toks"))
    earlier = Window.partitionBy(*keys).orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    numbered = kept.withColumn("start", F.coalesce(F.sum(F.size("toks")).over(earlier), F.lit(0)))
    tokens = numbered.select(*keys, "start", F.posexplode("toks").alias("i", "token"))
    lowered = tokens.withColumn("word", F.lower("token"))
    looked_up = lowered.join(small_side(word_lemma_lookup(dictionary)), "word", "left")
    return looked_up.select(
        *keys, (F.col("start") + F.col("i")).cast("int").alias("seq"), "token",
        F.coalesce("lemma", "word").alias("lemma"))
