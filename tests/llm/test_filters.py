"""Filter totals of all orders against running the filters one by one."""

from __future__ import annotations

import re
from itertools import permutations

from docweave.llm import filters

# Made-up texts that fail different filters; some are copies of each other.
GOOD = " ".join(f"word{i}" for i in range(210))
TEXTS = [GOOD, GOOD, GOOD + " $", "same " * 300, "short", "short", None, "", GOOD.upper(), "AB #", GOOD, " \t\n", "é é " * 120]


def brute(rows, labels):
    def fails(doc_id, text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        found = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": any((t or "") == text and i is not None and (doc_id is None or i < doc_id) for i, t, _ in rows)}
        return {f for f, failed in found.items() if failed}

    known = [(s or "", i, fails(i, t or "")) for i, t, s in rows]
    for part in {k[0] for k in known}:
        own = [(i, f) for s, i, f in known if s == part]
        totals = {}
        for order in permutations("ABCDE"):
            left = list(own)
            for step, f in enumerate(order, 1):
                gone = [i for i, failed in left if f in failed]
                left = [x for x in left if f not in x[1]]
                totals[f] = totals.get(f, 0) + len(gone)
                yield (part, "".join(order), step, len(left), len(gone), sum(f in x[1] for x in own) - len(gone),
                       sum(x[1] == {f} for x in own), sum(labels.get(i, (0, 0))[0] == 1 for i in gone),
                       sum(labels.get(i, (0, 0))[1] == 1 for i in gone)), f, totals


def test_totals_equal_running_every_order(spark):
    rows = [(i, t, ("a", "b", None)[i % 3]) for i, t in enumerate(TEXTS)] + [(None, GOOD, "a"), (4, "short", "b"), (4, "short", "b")]
    labels = {0: (1, 0), 1: (1, 1), 4: (0, 1), 8: (1, None), 10: (1, 0)}
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, mask int").repartition(3)
    marks = spark.createDataFrame([(i, *l) for i, l in labels.items()], "doc_id long, quality int, toxic int")
    found = sorted(map(tuple, filters.audit_filters(docs, marks).collect()))
    wanted = sorted((*row, totals[f]) for row, f, totals in list(brute(rows, labels)))
    assert found == wanted and len(found) == 3 * 600
    assert filters.audit_filters(docs.limit(0), marks).count() == 0
