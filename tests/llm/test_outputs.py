"""Packing, shards, token records, nearest vectors, URL verdicts and archives on small rows."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from docweave.llm import curve, links, neighbours, packing, records, sharding, warc
from docweave.llm.tokens import END_ID, WordEncoder, tokenizer_path

DOCS = "doc_id long, text string"
TEXTS = ["Hello, world!  It's 12 o'clock", None, "", "a\x1fb \x85 c　d", "naïve Straße ÀÉ ½ 10²", "mañana 東京 \U0001f600 ok",
         "don't WE'LL they're", "x" * 3000, "the cat sat on the mat " * 900, "tab\tline\nfeed\r\n\x0b end"]


def plain_ids(text):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def documents(spark):
    rows = [*enumerate(TEXTS), (3, TEXTS[3]), (None, "no id")]
    return spark.createDataFrame(rows, DOCS).repartition(3), rows


def test_word_encoder_equals_the_tokenizer():
    encoder = WordEncoder(tokenizer_path())
    for text in TEXTS * 2:
        assert encoder.encode(text).tolist() == plain_ids(text)


def test_word_memory_is_of_fixed_size():
    encoder = WordEncoder(tokenizer_path(), memory_words=1 << 10)
    size = encoder.table.nbytes
    words = [f"w{i}x{i * i}" for i in range(20_000)]
    assert encoder.encode(" ".join(words)).tolist() == plain_ids(" ".join(words))
    # One text without spaces is cut at its signs.
    assert encoder.encode(".".join(words) * 3).tolist() == plain_ids(".".join(words) * 3)
    assert encoder.table.nbytes == size


def test_pieces_hold_every_id_once(spark):
    docs, rows = documents(spark)
    pieces = packing.pack_documents(docs.withColumn("length", F.lit("x")), tokenizer_path(), size=256).collect()
    found, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length
        found[p.doc_id].append((p.start, ids))
        sequences[p.sequence_id].append((p.offset, p.length))
    for doc_id, text in rows:
        if doc_id != 3:
            assert sum((ids for _, ids in sorted(found[doc_id])), []) == [*plain_ids(text), END_ID]
    assert sum(len(ids) for _, ids in found[3]) == 2 * (len(plain_ids(TEXTS[3])) + 1)
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256 and end & (end - 1) == 0
    assert packing.pack_documents(docs.limit(0), tokenizer_path()).count() == 0


def test_hilbert_neighbours_touch():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    index = curve.hilbert_index(grid, 3)
    assert sorted(index.tolist()) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(index)], axis=0)).sum(1) == 1).all()


def test_shards_are_even_runs(spark, scratch):
    rows = [(i % 50, f"text {i % 7}", ["en", "de", None][i % 3], None if i % 11 == 0 else i) for i in range(101)]
    docs = spark.createDataFrame(rows, f"{DOCS}, lang string, n_chars long").withColumn("other", F.lit(1))
    found = sharding.shard_documents(docs, ["lang", "n_chars"], 7, f"{scratch}/a")
    slots = defaultdict(list)
    for r in found.collect():
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(7)) and {len(s) for s in slots.values()} == {14, 15}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert rows == sorted(rows, key=rows.index) and sorted(map(repr, rows)) == sorted(
        repr((r.doc_id, r.text, r.lang, r.n_chars)) for r in found.collect())
    assert sharding.shard_documents(docs.limit(0), ["lang", "n_chars"], 7, f"{scratch}/b").count() == 0


def test_texts_that_begin_alike_take_part_in_the_curve(spark, scratch):
    start = "common beginning of all sources/"
    names = [f"{start}{i:02d}" for i in range(40)] + [f"{start}hot"] * 30 + [f"{start}é", None, None]
    docs = spark.createDataFrame([(i, "text", name, i % 2) for i, name in enumerate(names)], f"{DOCS}, source string, flag int")
    known = sorted((n for n in names if n is not None), key=str.encode)
    expected = [known[-(-len(known) * i // 16) - 1] for i in range(1, 16)]
    assert sharding.text_cuts(docs.repartition(5), "source", 16, f"{scratch}/cuts") == expected
    assert sharding.text_cuts(docs.where("source is null"), "source", 16, f"{scratch}/none") == []
    found = sharding.shard_documents(docs, ["source"], 8, f"{scratch}/shards").where("source is not null")
    ranges = found.groupBy("shard").agg(F.min("source").alias("low"), F.max("source").alias("high")).orderBy("shard").collect()
    # With one column the curve is the order of its sixteen shares, so a name lies in few shards.
    assert max(sum(r.low <= name <= r.high for r in ranges) for name in names[:40]) <= 2


def test_records_round_trip_and_damage(spark, scratch):
    docs, rows = documents(spark)
    records.write_records(docs, tokenizer_path(), scratch)
    index = records.read_index(spark, scratch)
    found = sorted(records.read_records(index.orderBy(F.rand(1)), scratch).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == [None, *sorted(i for i, _ in rows if i is not None)]
    texts, start = dict(rows), 0
    for r in found:
        assert np.frombuffer(r.ids, "<u4").tolist() == [*plain_ids(texts[r.doc_id]), END_ID]
        assert (r.start, r.n_tokens) == (start, len(r.ids) // 4)
        start += r.n_tokens
    with pytest.raises(ValueError):
        block = bytearray(records.frame([b"some data"]))
        block[14] ^= 1
        records.unframe(bytes(block), [0], [len(block)])


def test_checksums_equal_the_published_value():
    # CRC-32C of "123456789" is e3069283.
    crc = 0xE3069283
    masked = ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF
    data = np.frombuffer(b"123456789" + b"123456789", np.uint8)
    assert records.masked_crcs(data, np.array([9, 18])).tolist() == [masked, masked]


def test_nearest_vectors(spark, scratch):
    numbers = np.random.default_rng(4)
    points = numbers.normal(size=(3000, 8)) + 4 * numbers.integers(0, 2, (3000, 8))
    points[1:40] = points[0]
    odd = [(5000, None), (5001, [0.0] * 8), (5002, [1.0, None, *[0.0] * 6]), (5003, [float("nan")] * 8), (5004, [1.0])]
    rows = spark.createDataFrame([*((i, p.tolist()) for i, p in enumerate(points)), *odd], "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in neighbours.search(rows, F.col("vec_id") % 50 == 0, f"{scratch}/a").orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    hits = 0
    for query in range(0, 3000, 50):
        away = np.sqrt(((points - points[query]) ** 2).sum(1))
        order = [int(i) for i in np.lexsort((np.arange(3000), away)) if i != query][:10]
        assert [s for i, s in found[query]] == pytest.approx([away[i] for i, _ in found[query]])
        hits += len({i for i, _ in found[query]} & set(order))
    assert sorted(found) == list(range(0, 3000, 50)) and hits >= 0.9 * 10 * len(found)
    assert [i for i, _ in found[0]] == list(range(1, 11))
    again = neighbours.search(rows.union(rows.where("vec_id = 100")), F.col("vec_id") == 100, f"{scratch}/d").collect()
    assert len({r.vec_id for r in again}) == 10 == len(again)
    few = neighbours.search(rows.where("vec_id < 4 or vec_id >= 5000"), F.col("vec_id") == 0, f"{scratch}/b")
    assert [r.vec_id for r in few.orderBy("rank").collect()] == [1, 2, 3]
    assert neighbours.search(rows.where("vec_id >= 5000 and vec_id < 5004"), F.lit(True), f"{scratch}/c").count() == 0


def page(*targets):
    return "".join(f'<a href="http://{t}/x">link</a>' for t in targets)


def test_url_verdicts(spark):
    rules = [links.Rule("allow", "org/"), links.Rule("block", "bad.com/"), links.Rule("allow", "bad.com/good/")]
    rows = [(1, "http://A.org/p?q", page("near.net")), (2, "https://x.bad.com/p#f", None), (3, "http://bad.com/good/1", ""),
            (4, "http://near.net/", page("far.net")), (5, "http://friend.net/", page("x.bad.com", "far.net")), (6, None, page("a.org")),
            (7, "no url", None), (8, "http://notbad.com", None), (9, "http://far.net/a?b=://c/", None), (9, "http://far.net/a?b=://c/", None)]
    found = links.judge_urls(spark.createDataFrame(rows, "page_id int, url string, html string"), rules).collect()
    assert len(found) == len(rows)
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found} == {
        1: ("a.org", "/p", "org/", "allow"), 2: ("x.bad.com", "/p", "bad.com/", "block"),
        3: ("bad.com", "/good/1", "bad.com/good/", "allow"), 4: ("near.net", "/", None, "allow"),
        5: ("friend.net", "/", None, "block"), 6: ("", "", None, "allow"), 7: ("", "", None, "allow"),
        8: ("notbad.com", "", None, "allow"), 9: ("far.net", "/a", None, "allow")}
    trust = {r.host: r.trust for r in found}
    assert trust["near.net"] == pytest.approx(0.85 * trust["a.org"]) and trust["far.net"] > 0
    assert links.judge_urls(spark.createDataFrame([], "page_id int, url string, html string"), rules).count() == 0


def test_verdicts_are_those_of_converged_scores(spark):
    # Invented hosts, each linked to later ones, a few also back; the first are trusted (org), the last blocked (com).
    numbers = np.random.default_rng(6)
    names = [f"h{i}.{'org' if i < 3 else 'com' if i > 36 else 'net'}" for i in range(40)]
    targets = [({min(i + int(d), 39) for d in numbers.integers(1, 9, 3)} | ({i - 3} if i in (9, 19) else set())) - {i}
               for i in range(40)]
    rows = [(f"http://{name}/", page(*(names[t] for t in to))) for name, to in zip(names, targets)]
    alone = spark.range(200_000).selectExpr("concat('http://s', id, if(id % 2 = 0, '.org/', '.com/')) AS url", "'' AS html")
    rules = [links.Rule("allow", "org/"), links.Rule("block", "com/")]
    pages = spark.createDataFrame(rows, "url string, html string").union(alone)
    found = {r.host: r for r in links.judge_urls(pages, rules).where("host like 'h%'").collect()}

    def converged(matrix, seeds):
        shares = matrix / np.maximum(matrix.sum(1, keepdims=True), 1)
        start = np.isin(np.arange(40), seeds) * (1 - links.DAMPING) / (100_000 + len(seeds))
        return np.linalg.solve(np.eye(40) - links.DAMPING * shares.T, start)

    matrix = np.array([[float(t in to) for t in range(40)] for to in targets])
    trust, distrust = converged(matrix, [0, 1, 2]), converged(matrix.T, [37, 38, 39])
    wanted = {name: "block" if distrust[i] > trust[i] else "allow" for i, name in enumerate(names) if 3 <= i <= 36}
    assert {name: found[name].verdict for name in wanted} == wanted and len(set(wanted.values())) == 2
    assert [found[name].trust for name in names] == pytest.approx(trust, rel=1e-4, abs=1e-15)
    assert [found[name].distrust for name in names] == pytest.approx(distrust, rel=1e-4, abs=1e-15)


def test_archive_audit_finds_the_damaged_records(spark, scratch):
    rows = [(i, f"http://a.org/{i}", None if i % 9 == 0 else "page " * i) for i in range(80)] + [(None, None, "x"), (5, "u", "y")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    index = warc.write_archive(pages, f"{scratch}/a")
    listed = sorted(map(tuple, index.collect()))
    assert listed == sorted(map(tuple, warc.scan_archive(spark, f"{scratch}/a").collect())) and len(listed) == len(rows)
    os.makedirs(f"{scratch}/b/data")
    bad = [listed[3], listed[38]]
    for name in {r[0] for r in listed}:
        with open(f"{scratch}/a/data/{name}", "rb") as source, open(f"{scratch}/b/data/{name}", "wb") as target:
            data = bytearray(source.read())
            for file, _, offset, length, _ in bad:
                if file == name:
                    data[offset + length // 2] ^= 1
            target.write(data)
    found = warc.audit(index, f"{scratch}/a", f"{scratch}/b", f"{scratch}/w1").collect()
    assert sorted((r.file, r.ordinal) for r in found) == sorted(b[:2] for b in bad)
    assert warc.audit(index, f"{scratch}/a", f"{scratch}/a", f"{scratch}/w2").count() == 0
    missing = warc.audit(index, f"{scratch}/a", f"{scratch}/none", f"{scratch}/w3").collect()
    assert len(missing) == len(rows) and all(r.replica_hash is None for r in missing)
    # Damage in both replicas: the last file ends early, another goes on after its last record.
    names = sorted({r[0] for r in listed})
    last = max(r for r in listed if r[0] == names[0])
    for side in "ab":
        os.truncate(f"{scratch}/{side}/data/{names[0]}", last[2] + 3)
        with open(f"{scratch}/{side}/data/{names[1]}", "ab") as target:
            target.write(b"more")
    both = warc.audit(index, f"{scratch}/a", f"{scratch}/b", f"{scratch}/w5").collect()
    lost = {(r.file, r.ordinal): r.record_id for r in both if [r.file, r.ordinal] not in [list(b[:2]) for b in bad]}
    assert lost == {last[:2]: last[4], (names[1], len([r for r in listed if r[0] == names[1]])): None}
    assert warc.audit(index.limit(0), f"{scratch}/a", f"{scratch}/b", f"{scratch}/w4").count() == 0
