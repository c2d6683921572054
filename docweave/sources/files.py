"""Stored files: listings in binary-file form, text decoding, validation and export.

A file listing has the columns Spark's ``binaryFile`` source gives: ``path``,
``modificationTime``, ``length`` and ``content``.  The functions here take
such a DataFrame, so they work the same on a live folder
(:func:`read_binary_files`) and on a stored listing table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.plans.joins import small_side
from docweave.plans.storage import file_system_uri

# Content types by lower-cased file extension; anything else is
# application/octet-stream.
CONTENT_TYPES = {
    "pdf": "application/pdf",
    "txt": "text/plain",
    "md": "text/markdown",
    "csv": "text/csv",
    "docx": "application/vnd.openxmlformats-officedocument.wordprocessingml.document",
}
DEFAULT_CONTENT_TYPE = "application/octet-stream"
TEXT_EXTENSIONS = ("txt", "md")
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
# The longest file name, in bytes, that common file systems take.
MAX_NAME_BYTES = 255


def read_binary_files(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """List (and lazily read) the files under ``path`` recursively."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path)


def read_binary_file_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """New files under ``path`` as a stream of binary-file rows, oldest first."""
    reader = spark.readStream.format("binaryFile").option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.load(path)


def file_name(path: Column) -> Column:
    """The part of a path after its last '/'."""
    return F.regexp_extract(path, r"[^/]*$", 0)


def extension(name: Column) -> Column:
    """The lower-cased text after the last '.' of a name ('' when there is none)."""
    return F.lower(F.regexp_extract(name, r"\.([^./]*)$", 1))


def content_type(name: Column) -> Column:
    types = F.create_map(*[F.lit(x) for kv in CONTENT_TYPES.items() for x in kv])
    return F.coalesce(types[extension(name)], F.lit(DEFAULT_CONTENT_TYPE))


def utf8_text(content: Column) -> Column:
    """Bytes decoded as UTF-8, each invalid sequence replaced by U+FFFD."""
    return F.make_valid_utf8(content.cast("string"))


def whole_text(files: DataFrame) -> DataFrame:
    """One text row per file: ``path, fileName, size, fileContent``."""
    return files.select("path", file_name(F.col("path")).alias("fileName"), F.col("length").alias("size"),
                        utf8_text(F.col("content")).alias("fileContent"))


def manifest(files: DataFrame) -> DataFrame:
    """``path, fileName, size, contentType`` of each file; the content is not read."""
    name = file_name(F.col("path"))
    return files.select("path", name.alias("fileName"), F.col("length").alias("size"),
                        content_type(name).alias("contentType"))


def validate_uploads(files: DataFrame, keep=()) -> DataFrame:
    """Accept or reject uploads: ``path, fileName, modificationTime, accepted, reason``.

    A path containing '..' is rejected as ``invalid path``.  Among accepted
    uploads with one name, the newest (then the greatest path) is kept and
    the others are ``replaced``.  The newest upload per name is one
    aggregation (partial per task, so a name uploaded very often does not
    load one task); it is joined back by broadcast when the number of names
    is proven small, else by a shuffle join that adaptive execution splits
    when skewed.  Columns named in ``keep`` are carried along.
    """
    rows = files.select("path", file_name(F.col("path")).alias("fileName"), "modificationTime", *keep)
    bad = F.col("path").contains("..")
    winners = (rows.where(~bad).groupBy("fileName")
               .agg(F.max(F.struct("modificationTime", "path")).alias("_w"))
               .select("fileName", F.col("_w.path").alias("_kept_path")))
    joined = rows.join(small_side(winners), "fileName", "left")
    accepted = ~bad & (F.col("path") == F.col("_kept_path"))
    reason = F.when(bad, F.lit("invalid path")).when(~accepted, F.lit("replaced"))
    return joined.select("path", "fileName", "modificationTime", accepted.alias("accepted"), reason.alias("reason"),
                         *keep)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files under ``path`` (LF, CR LF or CR ends a line)."""
    return spark.read.text(path).select(F.col("value").alias("line"))


def safe_export_name(name: Column) -> Column:
    """True for names that stay inside the export folder (no '/' and no '..')."""
    return name.isNotNull() & ~name.contains("/") & ~name.contains("..")


def export_path(name: str) -> str:
    """Where in the export folder the file ``name`` lies: under its own name, if file systems take it.

    A longer name is cut and ends in the hash of the whole name.  Such files
    have a folder of their own, so none can replace another document's.
    """
    data = name.encode("utf-8")
    if len(data) <= MAX_NAME_BYTES:
        return name
    return f"long-names/{data[:180].decode('utf-8', errors='ignore')}-{hashlib.sha256(data).hexdigest()}.txt"


def export_texts(docs: DataFrame, folder: str, name_col: str = "fileName", text_col: str = "fileContent") -> DataFrame:
    """Write each row's text to ``<folder>/<name>.txt``, replacing an older file (long names: :func:`export_path`).

    The bytes are the UTF-8 text with no added line break.  Each task writes
    its own rows through the Arrow filesystem layer (local disks, HDFS and
    object stores alike), so nothing passes through the driver.  Returns
    ``name, bytes`` for every written file.
    """
    root = file_system_uri(docs.sparkSession, folder)

    def write(batches):
        import pandas as pd
        from pyarrow import fs

        filesystem, base = fs.FileSystem.from_uri(root)
        filesystem.create_dir(f"{base}/long-names", recursive=True)
        for batch in batches:
            names, sizes = [], []
            for name, text in zip(batch["name"], batch["text"]):
                data = (text or "").encode("utf-8")
                with filesystem.open_output_stream(f"{base}/{export_path(name)}") as out:
                    out.write(data)
                names.append(name)
                sizes.append(len(data))
            yield pd.DataFrame({"name": names, "bytes": sizes})

    rows = docs.where(safe_export_name(F.col(name_col))).select(
        F.concat(F.col(name_col), F.lit(".txt")).alias("name"), F.col(text_col).alias("text"))
    return rows.mapInPandas(write, "name string, bytes bigint")


def read_exported_texts(listing: DataFrame, folder: str) -> DataFrame:
    """``name, content`` of the files named in ``listing``, read by name inside the tasks.

    Reading by name (not by listing the folder) also finds files whose
    names start with '.' or '_', which Spark's file sources skip.
    """
    root = file_system_uri(listing.sparkSession, folder)

    def read(batches):
        import pandas as pd
        from pyarrow import fs

        filesystem, base = fs.FileSystem.from_uri(root)
        for batch in batches:
            texts = []
            for name in batch["name"]:
                with filesystem.open_input_stream(f"{base}/{export_path(name)}") as source:
                    texts.append(source.read().decode("utf-8", errors="replace"))
            yield pd.DataFrame({"name": batch["name"], "content": texts})

    return listing.select("name").mapInPandas(read, "name string, content string")


def extract_texts(files: DataFrame, extractor: Callable[[bytes], str] | None = None) -> DataFrame:
    """``path, fileName, fileContent, error`` of each file, by ``extractor`` inside the tasks.

    Without an extractor the bytes are decoded as UTF-8 with invalid
    sequences replaced, a stand-in for a real parser (a PDF library, say),
    which must be installed on the executors.
    """
    def run(batches):
        import pandas as pd

        decode = extractor or (lambda data: data.decode("utf-8", errors="replace"))
        for batch in batches:
            texts, errors = [], []
            for content in batch["content"]:
                try:
                    texts.append(decode(bytes(content)))
                    errors.append(None)
                except Exception as failure:
                    texts.append(None)
                    errors.append(f"{type(failure).__name__}: {failure}")
            yield pd.DataFrame({"path": batch["path"], "fileName": batch["fileName"],
                                "fileContent": texts, "error": errors})

    return files.select("path", "fileName", "content").mapInPandas(
        run, "path string, fileName string, fileContent string, error string")
