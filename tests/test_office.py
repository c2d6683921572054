"""Text of PDF and Word files and the job that ingests them.  All file contents are made up for the tests."""

from __future__ import annotations

import datetime as dt
import io
import zipfile
import zlib

import pytest

from docweave.plans import arrivals
from docweave.sources import office
from docweave.sources.files import BINARY_FILE_SCHEMA, read_exported_texts
from docweave.streaming.office import OfficeJob
from tests.conftest import data_dir, duck

MAP = b"""begincmap 1 begincodespacerange <0000> <FFFF> endcodespacerange
2 beginbfchar <0001> <FB01> <0002> <D83DDE00> endbfchar
2 beginbfrange <0010> <0012> <0061> <0020> <0021> [<0078> <0079007A>] endbfrange endcmap"""


def make_pdf(pages: list[bytes], font: bytes = b"/Subtype /Type1 /Encoding /WinAnsiEncoding", deflate: bool = True) -> bytes:
    """A PDF file whose pages are stored last to first."""
    def stream(data: bytes) -> bytes:
        body = zlib.compress(data) if deflate else data
        return b"<< /Length %d %s>>\nstream\n%s\nendstream" % (len(body), b"/Filter /FlateDecode " if deflate else b"", body)

    kids = b" ".join(b"%d 0 R" % (10 + 2 * i) for i in range(len(pages)))
    objects = {1: b"<< /Type /Catalog /Pages 2 0 R >>",
               2: b"<< /Type /Pages /Resources << /Font << /F1 3 0 R >> >> /Kids [" + kids + b"] >>",
               3: b"<< /Type /Font " + font + b" >>", 4: stream(MAP)}
    for i, page in reversed(list(enumerate(pages))):
        objects[11 + 2 * i] = stream(page)
        objects[10 + 2 * i] = b"<< /Type /Page /Parent 2 0 R /Contents %d 0 R >>" % (11 + 2 * i)
    return b"%PDF-1.4\n" + b"".join(b"%d 0 obj\n%s\nendobj\n" % o for o in objects.items()) + b"trailer << /Root 1 0 R >>\n%%EOF\n"


def make_docx(body: str, part: str = "word/document.xml", root: str = "document") -> bytes:
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("_rels/.rels", f'<Relationships><Relationship Type="x/officeDocument" Target="{part}"/></Relationships>')
        archive.writestr(part, f'<w:{root} xmlns:w="w"><w:body>{body}</w:body></w:{root}>')
    return data.getvalue()


@pytest.mark.parametrize("deflate", [True, False])
def test_pdf_pages_in_order_with_lines_and_shifts(deflate):
    first = rb"BT /F1 9 Tf 56 700 Td [(One wo) -20 (rd \(and\) caf\351)] TJ T* (next) Tj 0 -12 Td (last) Tj 30 0 Td (ing) Tj ET"
    second = b"% a comment (with text)\nBT /F1 9 Tf (page\\\ntwo (nested) endobj) Tj ET"
    found = office.office_text(make_pdf([first, second, b""], deflate=deflate))
    assert found.split("\n") == ["", "One word (and) café", "next", "lasting", "", "pagetwo (nested) endobj", ""]


def test_pdf_font_with_unicode_map():
    font = b"/Subtype /Type0 /Encoding /Identity-H /ToUnicode 4 0 R"
    found = office.office_text(make_pdf([b"BT /F1 9 Tf <0001 0010 0011> Tj [<0012> 3 <00020021>] TJ ET"], font))
    assert found == "\nﬁabc\U0001f600yz"


def test_pdf_objects_stored_in_a_stream_and_changed_later():
    whole = make_pdf([b"BT /F1 9 Tf (old) Tj ET"])
    body = b"5 0 10 14 (a string)    << /Type /Page /Parent 2 0 R /Contents 20 0 R >>"
    packed = b"8 0 obj << /Type /ObjStm /N 2 /First 10 /Length %d >> stream\n%s\nendstream endobj\n" % (len(body), body)
    text = b"20 0 obj << /Length 9 0 R >> stream\nBT /F1 9 Tf (new) Tj ET\nendstream endobj\n9 0 obj 23 endobj\n%%EOF"
    assert office.office_text(whole + packed + text) == "\nnew"


def test_word_text_without_deleted_parts():
    def run(text):
        return f'<w:r><w:rPr><w:b/></w:rPr><w:t xml:space="preserve">{text}</w:t></w:r>'

    body = ("<w:p><w:pPr><w:tabs><w:tab/></w:tabs></w:pPr>" + run("bo") + run("ld &amp; ") + "<w:del><w:r><w:delText>gone</w:delText><w:tab/></w:r></w:del>"
            + run("kept") + "<w:r><w:tab/></w:r>" + run("tab") + "</w:p><w:tbl><w:tr><w:tc><w:p>" + run("cell")
            + "</w:p></w:tc><w:tc><w:p>" + run("two") + "</w:p></w:tc></w:tr></w:tbl>")
    assert office.office_text(make_docx(body)) == "bold & kept\ntab\ncell\ntwo\n"


def test_broken_files_have_no_text():
    pdf, docx = make_pdf([b"BT /F1 9 Tf (text) Tj ET"]), make_docx("<w:p/>")
    broken = [b"", b"plain text", pdf[:-8], pdf[:200], docx[:-30], make_docx("", "xl/workbook.xml", "workbook"),
              make_pdf([b"BT /F1 9 Tf (no end"]), b"%PDF-1.4\n%%EOF"]
    for data in broken:
        with pytest.raises(Exception):
            office.office_text(data)


def test_job_keeps_the_newest_text_and_can_repeat_a_batch(spark, scratch):
    def files(*rows):
        return spark.createDataFrame([(f"file:/up/{folder}/{name}", dt.datetime(2026, 2, day), len(data), data)
                                      for folder, name, day, data in rows], BINARY_FILE_SCHEMA)

    def pdf(text):
        return make_pdf([b"BT /F1 9 Tf (%s) Tj ET" % text])

    job = OfficeJob(spark, f"{scratch}/office")
    first = files(("a", "plan.pdf", 3, pdf(b"third  day")), ("b", "plan.pdf", 2, pdf(b"second day")), ("c", "x.docx", 1, b"PK"))
    second = files(("d", "plan.pdf", 1, pdf(b"first day, late")), ("../e", "Ünï.PDF", 4, pdf(b"")))
    for batch_id, batch in [(0, first), (0, first), (1, second), (1, second)]:
        job.process(batch, batch_id)
    found = {r.path[9:]: (r.fileName, r.readable, r.size, r.fileContent) for r in job.files().collect()}
    assert found == {"a/plan.pdf": ("plan.pdf", True, 9, "third day"), "b/plan.pdf": ("plan.pdf", True, 10, "second day"),
                     "c/x.docx": ("x.docx", False, None, None), "d/plan.pdf": ("plan.pdf", True, 15, "first day, late"),
                     "../e/Ünï.PDF": ("Ünï.PDF", True, 0, "")}
    assert job.files().count() == 5
    assert [r.path for r in spark.read.parquet(job.path("quarantine")).collect()] == ["file:/up/c/x.docx"]
    assert spark.read.parquet(job.path("topics/file-upload")).count() == 4
    assert {(r.fileName, r.size) for r in job.documents.read().collect()} == {
        ("plan.pdf", 9), ("plan.pdf", 10), ("plan.pdf", 15), ("Ünï.PDF", 0)}
    with open(job.path("texts/plan.pdf.txt"), encoding="utf-8") as text:
        assert text.read() == "third day"


def test_job_takes_files_with_very_long_names(spark, scratch):
    name = "n" * 250 + ".pdf"  # with .txt behind it, too long for a file system
    data = make_pdf([b"BT /F1 9 Tf (kept) Tj ET"])
    job = OfficeJob(spark, f"{scratch}/office")
    job.process(spark.createDataFrame([(f"file:/up/{name}", dt.datetime(2026, 2, 1), len(data), data)], BINARY_FILE_SCHEMA), 0)
    exported = spark.read.parquet(job.path("exported"))
    assert [tuple(r) for r in read_exported_texts(exported, job.path("texts")).collect()] == [(f"{name}.txt", "kept")]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_every_stored_office_file_is_taken_once(spark, scale):
    rows = arrivals.ingest_office_files(spark, data_dir(scale)).collect()
    stored = duck(data_dir(scale)).execute("SELECT path, content FROM office_files").fetchall()
    assert sorted(r.path for r in rows) == sorted(path for path, _ in stored)
    for row in rows:
        assert row.readable == (row.fileContent is not None) == (row.size is not None)
        assert not row.readable or row.size == len(row.fileContent.encode())
    ends = {path: b"%%EOF" in content[-8:] for path, content in stored if content.startswith(b"%PDF")}
    assert {r.path: r.readable for r in rows if r.path in ends} == ends
