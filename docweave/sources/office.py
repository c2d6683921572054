"""Text of stored PDF and Word files, read inside the tasks.

A PDF gives the text shown on its pages, in page order, each character as the
font's Unicode map or encoding has it.  A new line ends a word; a shift along
the line does not.  A Word file gives the text of its body without what was
deleted under change tracking; paragraphs, tabs and line breaks end a word.
Encrypted files, scanned pages and fonts without a map or a known encoding
are not decoded.
"""

from __future__ import annotations

import re
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from io import BytesIO
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame

TEXT_SCHEMA = "path string, modificationTime timestamp, text string, error string"

# One token of PDF syntax after white space and comments.
_REGULAR = rb"[^\x00\t\n\f\r ()<>\[\]{}/%]"
_TOKEN = re.compile(rb"(?:[\x00\t\n\f\r ]|%[^\r\n]*(?:[\r\n]|\Z))*(<<|>>|<[^<>]*>|[\[\](){}]|/" + _REGULAR + rb"*|" + _REGULAR + rb"+)")
_NUMBER = re.compile(rb"[+-]?(?:\d+\.?\d*|\.\d+)")
_OBJECT = re.compile(rb"(\d{1,10})\s{1,9}\d{1,5}\s{1,9}obj")
_STRING_PART = re.compile(rb"\\.|[()]", re.DOTALL)
_ESCAPE = re.compile(rb"\\([0-7]{1,3}|\r\n|.)", re.DOTALL)
_CONTROL = {b"n": b"\n", b"r": b"\r", b"t": b"\t", b"b": b"\b", b"f": b"\f", b"\n": b"", b"\r": b"", b"\r\n": b""}
_ENCODINGS = {"WinAnsiEncoding": "cp1252", "MacRomanEncoding": "mac_roman"}

# Elements of a Word file without text of their own: deleted or moved away, settings, and second versions of a drawing.
_LEFT_OUT = {"del", "moveFrom", "pPr", "Fallback"}
_WORD_ENDS = {"p", "tab", "br", "cr"}


class _Reference(int):
    """The number of another object."""


def _string(data: bytes, start: int) -> tuple[bytes, int]:
    """The string in round brackets whose text begins at ``start``, and where it ends."""
    depth = 1
    for part in _STRING_PART.finditer(data, start):
        depth += {b"(": 1, b")": -1}.get(part[0], 0)
        if depth == 0:
            def plain(escape: re.Match) -> bytes:
                code = escape[1]
                return bytes([int(code, 8) & 255]) if code[:1].isdigit() and code < b"8" else _CONTROL.get(code, code)

            return _ESCAPE.sub(plain, data[start:part.start()]), part.end()
    raise ValueError("a string has no end")


def _read(data: bytes, at: int = 0) -> tuple[list, str, int]:
    """The values from ``at`` to the next keyword, that keyword ('' at the end of ``data``) and where it ends.

    Names are ``str``, strings ``bytes``, numbers ``float``.
    """
    nested: list[list] = [[]]
    while found := _TOKEN.match(data, at):
        token, at = found[1], found.end()
        values = nested[-1]
        if token in (b"<<", b"["):
            nested.append([])
        elif token in (b">>", b"]"):
            nested.pop()
            nested[-1].append(values if token == b"]" else dict(zip(values[::2], values[1::2])))
        elif token == b"(":
            text, at = _string(data, at)
            values.append(text)
        elif token[:1] == b"<":
            digits = b"".join(token[1:-1].split()).decode()
            values.append(bytes.fromhex(digits + "0" * (len(digits) % 2)))
        elif token[:1] == b"/":
            values.append(token[1:].decode("latin-1"))
        elif _NUMBER.fullmatch(token):
            values.append(float(token))
        elif token == b"R":
            values[-2:] = [_Reference(values[-2])]
        elif token in (b"true", b"false", b"null"):
            values.append(None)
        else:
            return nested[0], token.decode("latin-1"), at
    return nested[0], "", len(data)


class _Pdf:
    """The objects of a PDF file; of one changed later, the last state."""

    def __init__(self, data: bytes):
        if b"%%EOF" not in data[-1024:]:
            raise ValueError("cut short")
        if re.search(rb"/Encrypt\s+\d+\s+\d+\s+R", data):
            raise ValueError("encrypted")
        self.objects: dict[int, object] = {}
        self.streams: dict[int, bytes] = {}
        self.fonts: dict[int, Callable[[bytes], str]] = {}
        at = 0
        while head := _OBJECT.search(data, at):
            number = int(head[1])
            values, keyword, at = _read(data, head.end())
            self.objects[number] = values[0] if values else None
            if keyword == "stream":
                first = at + (2 if data[at:at + 2] == b"\r\n" else 1)
                length = values[0].get("Length")
                at = data.index(b"endstream", first + (int(length) if isinstance(length, float) else 0))
                self.streams[number] = data[first:at]
                if values[0].get("Type") == "ObjStm":
                    self._unpack(number)

    def _unpack(self, number: int) -> None:
        """Add the objects that are stored together in one stream."""
        body, first = self.stream(number), int(self.objects[number]["First"])
        places = [int(n) for n in _read(body[:first])[0]]
        ends = [first + place for place in places[3::2]] + [len(body)]
        for inner, place, end in zip(places[::2], places[1::2], ends):
            self.objects[inner] = (_read(body[first + place:end])[0] or [None])[0]

    def get(self, value):
        """``value``, or the object that it refers to."""
        return self.objects.get(value) if isinstance(value, _Reference) else value

    def stream(self, number: int) -> bytes:
        body, filters = self.streams[number], self.get(self.objects[number].get("Filter")) or []
        for name in [filters] if isinstance(filters, str) else filters:
            if name != "FlateDecode":
                raise ValueError(f"compressed by {name}")
            inflate = zlib.decompressobj()
            body = inflate.decompress(body)
            if not inflate.eof:
                raise ValueError("a stream is cut short")
        return body

    def pages(self) -> Iterator[tuple[bytes, dict]]:
        """The content and the resources of each page, in order."""
        roots = [o["Pages"] for o in self.objects.values() if isinstance(o, dict) and o.get("Type") == "Catalog"]
        if not roots:
            raise ValueError("no pages")
        open_nodes, seen = [(roots[-1], {})], set()
        while open_nodes:
            reference, resources = open_nodes.pop()
            node = self.get(reference)
            if node is None or reference in seen:
                raise ValueError("a page is missing or listed twice")
            seen.add(reference)
            resources = self.get(node.get("Resources")) or resources
            if "Kids" in node:
                open_nodes.extend((kid, resources) for kid in reversed(self.get(node["Kids"])))
                continue
            contents = node.get("Contents")
            if isinstance(self.get(contents), list):
                contents = self.get(contents)
            parts = contents if isinstance(contents, list) else [contents] if contents is not None else []
            yield b"\n".join(self.stream(part) for part in parts), resources

    def font(self, reference) -> Callable[[bytes], str]:
        """The function that turns codes of a font into text."""
        if reference not in self.fonts:
            font = self.get(reference)
            encoding = self.get(font.get("Encoding"))
            if isinstance(encoding, dict):
                encoding = encoding.get("BaseEncoding")
            known = _ENCODINGS.get(encoding, "cp1252")
            if "ToUnicode" in font:
                width, letters = _unicode_map(self.stream(font["ToUnicode"]))
            elif font.get("Subtype") == "Type0":
                raise ValueError("a font has no Unicode map")
            else:
                width, letters = 1, {}

            def text(codes: bytes) -> str:
                if not letters:
                    return codes.decode(known, "replace")
                cut = [codes[i:i + width] for i in range(0, len(codes), width)]
                return "".join(letters[c] if c in letters else c.decode(known, "replace") if width == 1 else "\ufffd" for c in cut)

            self.fonts[reference] = text
        return self.fonts[reference]

    def shown(self, content: bytes, resources: dict) -> str:
        """The text that ``content`` shows, one line for each height on the page."""
        parts, font, height, last, at = [], None, 0.0, None, 0
        while True:
            values, operator, at = _read(content, at)
            if operator == "":
                return "".join(parts)
            if operator == "Tf":
                font = self.font(self.get(resources["Font"])[values[0]])
            elif operator == "BT":
                height = 0.0
            elif operator in ("Td", "TD"):
                height += values[1]
            elif operator == "Tm":
                height = values[5]
            elif operator == "T*":
                last = None
            elif operator in ("Tj", "TJ", "'", '"'):
                if height != last or operator in "'\"":
                    parts.append("\n")
                pieces = values[-1] if operator == "TJ" else values[-1:]
                parts.extend(font(piece) for piece in pieces if isinstance(piece, bytes))
                last = height
            elif operator == "ID":
                at = re.compile(rb"\sEI(?=\s|\Z)").search(content, at).end()
            elif operator == "Do":
                reference = self.get(resources["XObject"])[values[0]]
                form = self.get(reference)
                if form.get("Subtype") == "Form":
                    parts += ["\n", self.shown(self.stream(reference), self.get(form.get("Resources")) or resources), "\n"]


def _unicode_map(program: bytes) -> tuple[int, dict[bytes, str]]:
    """The length of a font's codes and the text of each."""
    width, letters, at, keyword = 1, {}, 0, None
    while keyword != "":
        values, keyword, at = _read(program, at)
        if keyword == "endcodespacerange":
            width = len(values[0])
        elif keyword == "endbfchar":
            letters.update((code, text.decode("utf-16-be", "replace")) for code, text in zip(values[::2], values[1::2]))
        elif keyword == "endbfrange":
            for low, high, text in zip(values[::3], values[1::3], values[2::3]):
                first = int.from_bytes(low, "big")
                for step in range(int.from_bytes(high, "big") - first + 1):
                    one = text[step] if isinstance(text, list) else (
                        text[:-2] + (int.from_bytes(text[-2:], "big") + step).to_bytes(2, "big"))
                    letters[(first + step).to_bytes(len(low), "big")] = one.decode("utf-16-be", "replace")
    return width, letters


def pdf_text(data: bytes) -> str:
    """The text shown on the pages of a PDF file; an error if the file is broken."""
    pdf = _Pdf(data)
    return "\n".join(pdf.shown(content, resources) for content, resources in pdf.pages())


def word_text(data: bytes) -> str:
    """The text of the body of a Word file; an error if the file is broken or of another kind."""
    parts, hidden = [], 0
    with zipfile.ZipFile(BytesIO(data)) as archive:
        links = ElementTree.fromstring(archive.read("_rels/.rels"))
        main = next((r.get("Target") for r in links if r.get("Type", "").endswith("/officeDocument")), "")
        with archive.open(main.lstrip("/")) as body:
            for place, (event, element) in enumerate(ElementTree.iterparse(body, ("start", "end"))):
                name = element.tag.rsplit("}", 1)[-1]
                if place == 0 and name != "document":
                    raise ValueError("not a Word file")
                if name in _LEFT_OUT:
                    hidden += 1 if event == "start" else -1
                elif event == "end" and not hidden:
                    if name == "t":
                        parts.append(element.text or "")
                    elif name in _WORD_ENDS:
                        parts.append("\n")
    return "".join(parts)


def office_text(data: bytes) -> str:
    """The text of a PDF or Word file, told apart by their first bytes."""
    if data.startswith(b"%PDF-"):
        return pdf_text(data)
    if data.startswith(b"PK"):
        return word_text(data)
    raise ValueError("neither PDF nor Word" if data else "empty")


def read_texts(files: DataFrame) -> DataFrame:
    """``path, modificationTime, text, error`` of binary-file rows; a file that can't be read has an error and no text.

    Each file makes a batch of its own, so a task holds one text at a time.
    """
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                text = error = None
                try:
                    text = office_text(batch.column("content")[row].as_py() or b"")
                except Exception as failure:
                    error = f"{type(failure).__name__}: {failure}"
                own = batch.slice(row, 1)
                yield pa.record_batch([own.column("path"), own.column("modificationTime"), pa.array([text], pa.string()),
                                       pa.array([error], pa.string())], names=["path", "modificationTime", "text", "error"])

    return files.select("path", "modificationTime", "content").mapInArrow(read, TEXT_SCHEMA)
