"""Messages and files that arrive late, over several deliveries, with compactions between."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from docweave.plans import arrivals
from docweave.sources import files as FS
from docweave.sources import messages as M
from docweave.streaming import ingest, revisions
from docweave.streaming.changelog import ChangeLog
from tests.conftest import data_dir, duck, rows_of, sql_rows

T0 = dt.datetime(2026, 2, 1, 12, 0, 0, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("hours", [[], [None], [3, 3, 3], [None, 5, 1, 2, 2, 9, 7]])
def test_deliveries_hold_every_row_once(spark, hours):
    rows = [(i, None if h is None else T0 + dt.timedelta(hours=h)) for i, h in enumerate(hours)]
    parts = [p.collect() for p in arrivals.in_order(spark.createDataFrame(rows, "id int, at timestamp"), "at", 3)]
    assert sorted(r.id for p in parts for r in p) == list(range(len(hours)))
    times = [[r["at"] for r in p if r["at"]] for p in parts]
    times = [t for t in times if t]
    assert all(max(a) < min(b) for a, b in zip(times, times[1:]))


def test_compaction_frees_storage_and_keeps_order(spark, scratch):
    schema = "name string, value string, seq bigint"
    log = ChangeLog(spark, f"{scratch}/table", ["name"], ["seq"], schema)

    def write(table, batch_id, *rows):
        table.write(spark.createDataFrame(rows, schema), batch_id)

    write(log, 0, ("a", "new", 9), ("b", "one", 1))
    log.compact()
    log.remove_superseded()
    write(log, 1, ("a", "late and old", 2), ("b", "two", 3))
    expected = [("a", "new", 9), ("b", "two", 3)]
    assert rows_of(log.read()) == expected
    for _ in range(2):
        log.compact()
        log.remove_superseded()
        assert rows_of(log.read()) == expected
    assert not [f for f in os.listdir(f"{scratch}/table/log") if f.startswith("micro_batch=")]
    assert len([f for f in os.listdir(f"{scratch}/table/base") if f.startswith("v")]) == 1

    write(log, 2, ("c", "one", 1))
    other = ChangeLog(spark, f"{scratch}/table", ["name"], ["seq"], schema)
    other.compact()
    other.remove_superseded()
    assert os.path.exists(f"{scratch}/table/log/micro_batch=2")
    assert rows_of(other.read()) == [*expected, ("c", "one", 1)]


def test_replaced_files_name_the_one_kept_in_the_end(spark, scratch):
    job = ingest.IngestJob(root=f"{scratch}/ingest")
    uploads = [("/1/x.txt", 1), ("/2/x.txt", 2), ("/3/x.txt", 3), ("/../x.txt", 4), ("/4/X.txt", 4)]
    for batch_id, (path, hour) in enumerate(uploads):
        row = (path, T0 + dt.timedelta(hours=hour), 1, bytearray(b"t"))
        job.process(spark.createDataFrame([row], FS.BINARY_FILE_SCHEMA), batch_id)
    assert rows_of(job.quarantined()) == [
        ("/../x.txt", "x.txt", "invalid path", None), ("/1/x.txt", "x.txt", "replaced", "/3/x.txt"),
        ("/2/x.txt", "x.txt", "replaced", "/3/x.txt")]
    assert sorted(r.fileName for r in job.document_rows().collect()) == ["X.txt", "x.txt"]


def _upload(name, text, hours, offset, value=None):
    """An upload message, made up for the test."""
    value = value or json.dumps({"fileName": name, "fileContent": text})
    return ("k", value, "file-upload", 0, offset, T0 + dt.timedelta(hours=hours), 0)


# Made up for the test: the second and third version lie on later days, the fourth message is broken.
VERSIONS = [_upload("a", "One. Two. Two.", 0, 1), _upload("a", "One. Three.", 30, 2), _upload("a", "Three. One.", 60, 3),
            _upload("a", "", 61, 4, "{"), _upload("a", " ", 62, 5), _upload("A", "One.", 1, 6)]
CHANGES = [("A", 0, 6, "One.", "added"), ("a", 0, 1, "One.", "added"), ("a", 0, 1, "Two.", "added"),
           ("a", 0, 2, "Three.", "added"), ("a", 0, 2, "Two.", "removed"), ("a", 0, 5, "One.", "removed"),
           ("a", 0, 5, "Three.", "removed")]


@pytest.mark.parametrize("batches", [[[0, 1, 2, 3, 4, 5]], [[4, 2], [0, 0, 5], [3], [1, 0]]])
def test_late_versions_correct_the_changes_after_them(spark, scratch, batches):
    job = revisions.RevisionJob(spark, f"{scratch}/revisions")
    for batch_id, places in enumerate(batches):
        messages = spark.createDataFrame([VERSIONS[i] for i in places], M.MESSAGE_SCHEMA)
        for _ in range(2):
            job.process(messages, batch_id)
    assert rows_of(job.read()) == CHANGES
    assert spark.read.parquet(f"{scratch}/revisions/quarantine").count() == 1


@pytest.mark.parametrize("name", ["stream_top_words_late", "upload_stats_history", "sentence_table_compaction",
                                  "ingest_quarantine", "revision_changes"])
def test_jobs_against_sql(spark, name):
    d = data_dir("sf0.001")
    assert rows_of(getattr(arrivals, name)(spark, d)) == sql_rows(duck(d), getattr(arrivals, name.upper() + "_SQL"))
