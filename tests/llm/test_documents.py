"""Near duplicates, repeated passages, benchmark leaks and languages, against brute force on small rows."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from docweave.llm import components, decontamination, language, simhash, substrings

DOCS = "doc_id long, text string"
# Made-up words; the texts below have no meaning.
WORDS = [f"{a}{b}{c}" for a in "bdfgklm" for b in "aeiou" for c in ("n", "r", "st", "l")]


def words(count, seed):
    return " ".join(random.Random(seed).choices(WORDS, k=count))


def brute_fingerprint(text):
    parts = (text or "").lower().split() if (text or "").isascii() else None
    shingles = [" ".join(parts[i:i + 3]) for i in range(len(parts) - 2)] or ([" ".join(parts)] if parts else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \n", "One", "one TWO", "a b c", words(50, 1), "x " * 600_000,
                                  "x" * 1_100_000 + " ", "x" * 1_100_000 + " y", " " * 1_100_000 + "x y"])
def test_fingerprint_is_the_majority_of_all_shingles(text):
    assert simhash.fingerprint(text) == brute_fingerprint(text)


def test_trie_join_finds_every_close_pair():
    numbers = np.random.default_rng(1)
    base = numbers.integers(0, 1 << 63, 30, np.uint64)
    flips = np.uint64(1) << numbers.integers(0, 40, (30, 20, 2)).astype(np.uint64)
    rows = np.unique(np.concatenate([base, (base[:, None] ^ flips[:, :, 0] ^ flips[:, :, 1]).ravel()]))
    wanted = {(i, j) for i in range(len(rows)) for j in range(i + 1, len(rows))
              if rows[i] >> np.uint64(43) == rows[j] >> np.uint64(43) and int(rows[i] ^ rows[j]).bit_count() <= 2}
    a, b = simhash.trie_links(rows, 21, 2)
    assert {(min(x), max(x)) for x in zip(a.tolist(), b.tolist())} == wanted


def test_crowded_tries_give_the_same_groups(spark, monkeypatch):
    numbers = np.random.default_rng(2)
    values = np.unique(numbers.integers(0, 1 << 12, 300) << 20 | numbers.integers(0, 3, 300)).tolist()
    prints = spark.createDataFrame([(v,) for v in values], "value long")

    def groups():
        return {(r.node, r.root) for r in components.components(simhash.near_links(prints)).collect()}

    small = groups()
    monkeypatch.setattr(simhash, "TRIE_ROWS", 10)
    assert groups() == small and len(small) > 10


def test_groups_keep_one_document_each(spark, scratch):
    text = words(400, 3)
    rows = [(5, text), (3, text), (3, text), (9, text.upper()), (None, words(400, 4)), (7, words(400, 5)), (8, None), (6, "")]
    docs = spark.createDataFrame(rows, DOCS)
    found = {(r.doc_id, r.component_id) for r in simhash.near_groups(docs, f"{scratch}/a").collect()}
    assert found == {(5, 3), (3, 3), (9, 3), (None, None), (7, 7), (8, 6), (6, 6)}
    wide = docs.withColumns({"fingerprint": F.lit(1), "root": F.lit("x")})
    kept = simhash.keep_one(wide, f"{scratch}/b")
    assert kept.columns == wide.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 3, 6, 7]
    assert simhash.near_groups(docs.limit(0), f"{scratch}/c").count() == 0


def test_components_follow_long_chains(spark):
    chain = [(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7), (None, 3)]
    found = {r.node: r.root for r in components.components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 61)}, 101: 100}


def brute_cut(texts, length=substrings.LENGTH):
    seen = {}
    for text in texts:
        for i in range(len(text) - length + 1):
            seen[text[i:i + length]] = seen.get(text[i:i + length], 0) + 1
    for text in texts:
        gone = [False] * len(text)
        for i in range(len(text) - length + 1):
            if seen[text[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        yield len(text), sum(gone), spans, bytes(b for b, g in zip(text, gone) if not g)


def test_repeated_passages_equal_brute_force(spark, scratch):
    shared, long_one = words(60, 6), words(300, 7)
    texts = [words(80, 8) + shared + words(10, 9), shared + words(90, 10), "a" * 450, "a" * 199, "a" * 199 + "b", None, "",
             long_one, long_one, long_one[:700] + "x" + long_one[700:], words(40, 11) + "é" * 150 + shared[:205],
             "é" * 150, shared[:199], shared[1:200] + "z", words(20, 12) + shared[50:260] + shared[50:260]]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS).withColumn("row", F.lit(1)).repartition(3)
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept or b""))
             for r in substrings.cut_repeats(docs, f"{scratch}/a").collect()}
    wanted = dict(enumerate(brute_cut([(t or "").encode() for t in texts])))
    assert found == wanted and sum(w[1] for w in wanted.values()) > 3000
    whole = substrings.cut_repeats(docs, f"{scratch}/b", whole_characters=True)
    assert all(bytes(r.kept or b"").decode() is not None for r in whole.collect())
    assert substrings.cut_repeats(docs.limit(0), f"{scratch}/c").count() == 0


def test_leaks_equal_exact_containment(spark):
    items = [words(n, 100 + n) for n in (5, 9, 30, 70, 200)]
    changed = items[3].split()
    changed[2] = "changed"
    docs = [(1, words(500, 20) + " " + items[0].upper() + ", " + words(3000, 21)), (2, words(40, 22) + " " + " ".join(changed)),
            (3, items[4]), (4, " ".join(items[4].split()[:100])), (5, None), (6, ""), (7, words(800, 23)), (7, items[2] + " " + items[1])]
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (10, "two words")], "item_id long, text string")
    rows = spark.createDataFrame(docs, DOCS).withColumns({"item_id": F.lit(0), "containment": F.lit(None).cast("int")})
    found = {(r.doc_id, r.item_id): r.containment for r in decontamination.find_items(rows, benchmark).collect()}

    def shingles(text):
        parts = (text or "").lower().replace(",", "").split()
        return {tuple(parts[i:i + 5]) for i in range(len(parts) - 4)}

    wanted = {(d, i): len(shingles(t) & shingles(x)) / len(shingles(x)) for d, t in docs for i, x in enumerate(items)}
    assert found == pytest.approx({k: share for k, share in wanted.items() if share >= 0.8})
    assert set(found) == {(1, 0), (2, 3), (3, 4), (7, 1), (7, 2)}
    clean = decontamination.drop_leaks(rows, benchmark)
    assert clean.columns == rows.columns and sorted(r.doc_id for r in clean.collect()) == [4, 5, 6, 7]
    assert decontamination.drop_leaks(rows, benchmark.limit(0)).count() == len(docs)


def test_short_and_unspaced_items_are_found_everywhere():
    items = [(i, words(5 + i % 4, 200 + i)) for i in range(400)]
    # Random letters of Han, kana and Thai; the texts have no meaning.
    letters = [chr(c) for first in (0x4E00, 0x3042, 0x0E01) for c in range(first, first + 40)]
    items += [(i, "".join(random.Random(i).choices(letters, k=5 + i % 30))) for i in range(400, 500)]
    known = decontamination.Items(items, 5)
    texts = [f"{words(200, 1000 + i)} {text} {words(200, 2000 + i)}" if i < 400 else f"{letters[i % 9] * 50}{text}{letters[i % 7] * 50}"
             for i, text in items]
    hashes = [decontamination.shingle_hashes(text, 5) for text in texts]
    found = known.candidates(np.concatenate(hashes), np.cumsum([0, *map(len, hashes)]))
    assert {(i, i) for i in range(500)} <= found
    long_one = "".join(letters) * 20_000
    assert len(decontamination.shingle_hashes(long_one, 5)) == len(long_one) - 4


def test_languages_of_held_out_texts(spark):
    # Two invented languages with other letter habits.
    alphabets = {"aa": "aeioklmn", "bb": "uyrstzwx"}
    rows = [(i, " ".join("".join(random.Random(i * 99 + w).choices(alphabets[lang], k=5)) for w in range(60)), lang)
            for i, lang in enumerate(["aa", "bb"] * 40)]
    profiles = language.learn_profiles(spark.createDataFrame([*rows[:60], (990, None, "aa"), (991, "aeio", None)], f"{DOCS}, lang string"))
    odd = [(901, None, None), (902, "", None), (903, "12 !?", None), (904, rows[0][1] * 4000, "aa")]
    docs = spark.createDataFrame([*rows[60:], *odd], f"{DOCS}, lang string")
    found = {r.doc_id: r.l for r in docs.select("doc_id", language.language_of(F.col("text"), profiles).alias("l")).collect()}
    assert all(found[i].lang_pred == lang and 0 < found[i].score <= 1 for i, _, lang in [*rows[60:], odd[3]])
    assert [tuple(found[i]) for i in (901, 902, 903)] == [("und", 0.0)] * 3
    assert language.keep_known(docs).count() == len(rows[60:]) + 1
    assert language.keep_known(docs.limit(0)).count() == 0


def test_gram_counts_follow_whole_texts():
    grams, counts = language.gram_counts("Ab, ab")
    assert counts.sum() == 4 + 6 + 5 and len(grams) == len(np.unique(grams))
    assert hashlib.md5(grams.tobytes()).digest() == hashlib.md5(language.gram_counts("ab 1 AB!")[0].tobytes()).digest()
