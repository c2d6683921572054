"""Related words and document matches against plain Python, and both jobs against SQL."""

from __future__ import annotations

import itertools
import math

import pytest

from docweave.operators import nlp
from tests.conftest import  rows_of


def test_lemma_counts_keep_repeats(spark):
    docs = spark.createDataFrame([(1, "The cats saw Cats.\n\nA cat"), (2, None), (3, " the ")], "doc_id int, text string")
    stop = spark.createDataFrame([("the",), ("a",), (".",)], "word string")
    tags = spark.createDataFrame([("cats", "NNS")], "word string, tag string")
    lemmas = spark.createDataFrame([("cats", "NNS", "cat")], "word string, tag string, lemma string")
    assert rows_of(nlp.lemma_counts(docs, stop, tags, lemmas)) == [(1, "cat", 3), (1, "saw", 1)]
