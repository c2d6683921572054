"""MinHash groups against the similarity of all pairs, on made-up texts with many near copies."""

from __future__ import annotations

import random

import pytest

from docweave.llm import minhash
from tests.llm.test_documents import WORDS, words


def shingles(text):
    parts = (text or "").lower().split()
    return {tuple(parts[i:i + 3]) for i in range(len(parts) - 2)} or ({tuple(parts)} if parts else set())


def brute_groups(rows):
    sets = [shingles(t) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                root[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[find(i)] = min(doc_id, least.get(find(i), doc_id))
    return {(doc_id, len(s), least[find(i)]) for i, ((doc_id, _), s) in enumerate(zip(rows, sets))}


@pytest.mark.parametrize("rounds", [0, 4])
def test_groups_equal_all_pairs(spark, scratch, monkeypatch, rounds):
    monkeypatch.setattr(minhash, "ROUNDS", rounds)
    pick, texts = random.Random(5), []
    for seed in range(12):
        own = words(pick.choice((40, 120, 400)), 200 + seed).split()
        for _ in range(25):
            # Copies of copies drift apart, so groups hold pairs that are not similar themselves.
            own = list(own)
            for _ in range(pick.randrange(3)):
                own[pick.randrange(len(own))] = pick.choice(WORDS)
            texts.append(" ".join(own))
    texts += [None, "", " \n", "One", "one", "one two", "ONE  two", "a b c", texts[3].upper(), texts[3], words(9000, 9)]
    rows = [(1000 - i, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(*r, 1) for r in rows + rows[:3]], "doc_id long, text string, class int").repartition(5)
    found = minhash.near_groups(docs, f"{scratch}/a").collect()
    assert len(found) == len(rows) + 3 and set(map(tuple, found)) == brute_groups(rows)
    assert minhash.near_groups(docs.limit(0), f"{scratch}/b").count() == 0
