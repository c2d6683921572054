"""Hashed features, TF-IDF, HTML text, file scans and message round trips.

These results have no SQL statement, so they are checked against small
worked cases and against plain-Python recomputations.
"""

from __future__ import annotations

import json
import math
import os
import re
import tempfile
from collections import Counter

import pytest
from docweave.plans import files, messages, tables
from docweave.sources import files as FS
from docweave.sources.tables import read_table
from tests.conftest import data_dir

MASK = 0xFFFFFFFF


def _rotl(x: int, r: int) -> int:
    return ((x << r) | (x >> (32 - r))) & MASK


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """32-bit MurmurHash3 (x86) as a signed integer."""
    h = seed & MASK
    c1, c2 = 0xCC9E2D51, 0x1B873593
    whole = len(data) // 4 * 4
    for i in range(0, whole, 4):
        k = int.from_bytes(data[i:i + 4], "little")
        k = _rotl((k * c1) & MASK, 15) * c2 & MASK
        h = (_rotl(h ^ k, 13) * 5 + 0xE6546B64) & MASK
    k = 0
    for i, b in enumerate(data[whole:]):
        k |= b << (8 * i)
    if len(data) > whole:
        h ^= _rotl((k * c1) & MASK, 15) * c2 & MASK
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & MASK
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & MASK
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def bucket(term: str, n: int = 20) -> int:
    return murmur3_32(term.encode("utf-8")) % n


def py_tokens(text: str) -> list[str]:
    lowered = re.sub(r"[ \t\n\x0b\f\r]+\Z", "", text.lower())
    return [] if lowered == "" else re.split(r"[ \t\n\x0b\f\r]", lowered)


def test_document_features_equal_python(spark):
    d = data_dir("sf0.001")
    table = tables.document_upsert(spark, d).collect()
    n = len(table)
    per_doc = {(r.fileName, r.size): Counter(bucket(t) for t in py_tokens(r.fileContent or "")) for r in table}
    df = Counter(b for counts in per_doc.values() for b in counts)
    expected = {(k[0], k[1], b): (float(c), round(c * math.log((n + 1) / (df[b] + 1)), 6))
                for k, counts in per_doc.items() for b, c in counts.items()}
    got = {(r.fileName, r.size, r.bucket): (r.tf, round(r.weight, 6))
           for r in tables.document_tfidf_features(spark, d).collect()}
    assert got == expected


def test_published_messages_decode_back(spark):
    d = data_dir("sf0.001")
    writes = {r.write_seq: r for r in read_table(spark, d, "document_writes").collect()}
    uploads = messages.publish_uploads(spark, d).collect()
    assert len(uploads) == len(writes)
    for m in uploads:
        row = writes[m.seq]
        value = json.loads(m.value)
        assert list(value) == (["fileName", "fileContent"] if row.fileContent is not None else ["fileName"])
        assert value["fileName"] == row.fileName and value.get("fileContent") == row.fileContent
        assert m.key == row.written_at.strftime("%Y-%m-%dT%H:%M:%S.%f")
    for m in messages.sink_keyed_json(spark, d).collect():
        row = writes[m.seq]
        value = json.loads(m.value)
        assert m.key == row.fileName
        assert {k: row[k] for k in ("fileName", "size", "fileContent", "uuid") if row[k] is not None} == value


def test_wholetext_scan_equals_python(spark):
    d = data_dir("sf0.001")
    stored = {r.path: r for r in read_table(spark, d, "stored_files").collect()}
    got = files.wholetext_scan(spark, d).collect()
    assert len(got) == len(stored)
    for r in got:
        src = stored[r.path]
        assert r.fileName == src.path.rsplit("/", 1)[-1] and r.size == src.length
        assert r.fileContent == bytes(src.content).decode("utf-8", errors="replace")


def test_texts_with_names_too_long_for_a_file_are_exported(spark, scratch):
    # Made-up names: two equal up to their last letter, and one of two-byte letters.
    texts = {"a" * 300 + "b": "one", "a" * 300 + "c": "two", "é" * 126: "three", "short": None, "../out": "never"}
    docs = spark.createDataFrame(list(texts.items()), "fileName string, fileContent string")
    listing = FS.export_texts(docs, f"{scratch}/texts").localCheckpoint()
    found = {r.name: r.content for r in FS.read_exported_texts(listing, f"{scratch}/texts").collect()}
    assert found == {f"{name}.txt": text or "" for name, text in texts.items() if name != "../out"}


def test_extractor_errors_stay_with_their_file(spark):
    # Made-up file contents: one starts like a PDF, one is broken UTF-8.
    rows = [("/in/a.pdf", "a.pdf", bytearray(b"%PDF text")), ("/in/b.bin", "b.bin", bytearray(b"caf\xe9"))]
    stored = spark.createDataFrame(rows, "path string, fileName string, content binary")
    assert {r.fileName: (r.fileContent, r.error) for r in FS.extract_texts(stored).collect()} == {
        "a.pdf": ("%PDF text", None), "b.bin": ("caf\ufffd", None)}

    def picky(data: bytes) -> str:
        if data[:4] != b"%PDF":
            raise ValueError("not a PDF")
        return data.decode("latin-1")

    assert {r.fileName: (r.fileContent, r.error) for r in FS.extract_texts(stored, picky).collect()} == {
        "a.pdf": ("%PDF text", None), "b.bin": (None, "ValueError: not a PDF")}
