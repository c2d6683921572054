"""WARC archives with a Merkle audit of their replicas.

An archive is a folder of ``.warc.gz`` files with one gzip member a record.
The audit hashes every record of two replicas, builds a tree over each
file's ordered offset ranges, compares the roots and descends only where
hashes differ, so intact files cost one comparison.
"""

from __future__ import annotations

import gzip
import hashlib
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.llm.records import open_folder
from docweave.plans.storage import file_system_uri, path_exists

#: Children of a tree node.
FANOUT = 32
_CHUNK = 1 << 20
INDEX = "file string, ordinal long, offset long, length long, record_id string"


def record_bytes(record_id: str, url: str | None, body: str | None) -> bytes:
    """One ``resource`` record as a gzip member; the same input gives the same bytes."""
    content = (body or "").encode()
    head = ["WARC/1.0", "WARC-Type: resource", f"WARC-Record-ID: <{record_id}>",
            "WARC-Target-URI: " + "".join(c for c in url or "" if c.isprintable()),
            "Content-Type: text/html", f"Content-Length: {len(content)}", "", ""]
    return gzip.compress("\r\n".join(head).encode() + content + b"\r\n\r\n", 1, mtime=0)


def write_archive(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``page_id, url, html`` as one archive file per task and return the index of its records.

    The index is stored under ``folder``/index and names only the files of
    tasks that ended well.  Null urls and pages are written empty, repeated
    rows are all written; a null id is written as ``urn:page:none``.
    """
    place = file_system_uri(pages.sparkSession, folder)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        storage, base = open_folder(place)
        storage.create_dir(f"{base}/data", recursive=True)
        name = f"part-{task.partitionId():05d}-{task.taskAttemptId()}.warc.gz"
        offset = ordinal = 0
        with storage.open_output_stream(f"{base}/data/{name}", compression=None) as out:
            for batch in batches:
                rows = []
                for row in batch.to_pylist():
                    record_id = f"urn:page:{'none' if row['page_id'] is None else row['page_id']}"
                    data = record_bytes(record_id, row["url"], row["html"])
                    out.write(data)
                    rows.append({"file": name, "ordinal": ordinal, "offset": offset, "length": len(data), "record_id": record_id})
                    offset, ordinal = offset + len(data), ordinal + 1
                yield pa.RecordBatch.from_pylist(rows, pa.schema([
                    ("file", pa.string()), ("ordinal", pa.int64()), ("offset", pa.int64()), ("length", pa.int64()),
                    ("record_id", pa.string())]))

    pages.select("page_id", "url", "html").mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


def scan_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The index of archive files that came without one, read from their gzip members."""
    files = spark.read.format("binaryFile").load(f"{folder}/data").select(F.element_at(F.split("path", "/"), -1).alias("file"))

    place = file_system_uri(spark, folder)

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, base = open_folder(place)
        for batch in batches:
            for name in batch.column("file").to_pylist():
                with storage.open_input_stream(f"{base}/data/{name}", compression=None) as source:
                    for ordinal, (offset, length, head) in enumerate(_members(source)):
                        found = head.partition(b"WARC-Record-ID: <")[2].partition(b">")[0].decode(errors="replace")
                        yield pa.record_batch([pa.array([x]) for x in (name, ordinal, offset, length, found)],
                                              names=["file", "ordinal", "offset", "length", "record_id"])

    return files.repartition("file").mapInArrow(scan, INDEX)


def _members(source) -> Iterator[tuple[int, int, bytes]]:
    """Offset, length and first bytes of each gzip member of a stream."""
    offset, read, left = 0, 0, source.read(_CHUNK)
    while left:
        member, head = zlib.decompressobj(31), b""
        while not member.eof and left:
            head = (head + member.decompress(left))[:4096]
            read += len(left) - len(member.unused_data)
            left = member.unused_data or source.read(_CHUNK)
        yield offset, read - offset, head
        offset = read


def record_hashes(index: DataFrame, folder: str) -> DataFrame:
    """``index`` with the SHA-256 of each record's stored bytes in the replica at ``folder``; null where they are missing."""
    place = file_system_uri(index.sparkSession, folder)

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, base = open_folder(place)
        name, source = None, None
        for batch in batches:
            found = []
            for file, offset, length in zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length"))):
                if file != name:
                    there = storage.get_file_info(f"{base}/data/{file}").is_file
                    name, source = file, storage.open_input_file(f"{base}/data/{file}") if there else None
                data = source.read_at(length, offset) if source and offset + length <= source.size() else None
                found.append(None if data is None else hashlib.sha256(data).hexdigest())
            yield pa.record_batch([*batch.columns, pa.array(found, pa.string())], names=[*batch.schema.names, "hash"])

    return index.mapInArrow(digest, f"{INDEX}, hash string")


def surplus(index: DataFrame, folders: list[str]) -> DataFrame:
    """``file, ordinal, offset, length, record_id`` of the bytes after each file's last record in any of ``folders``; the id is null."""
    spark = index.sparkSession
    ends = index.groupBy("file").agg((F.max("ordinal") + 1).alias("ordinal"), F.max(F.col("offset") + F.col("length")).alias("offset"))
    sizes = spark.createDataFrame([], "file string, size long")
    for folder in folders:
        if path_exists(spark, f"{folder}/data"):
            files = spark.read.format("binaryFile").load(f"{folder}/data")
            sizes = sizes.union(files.select(F.element_at(F.split("path", "/"), -1), "length"))
    longest = sizes.groupBy("file").agg(F.max("size").alias("size"))
    return ends.join(longest, "file").where("size > offset").withColumns(
        {"length": F.col("size") - F.col("offset"), "record_id": F.lit(None).cast("string")}).drop("size")


def tree_level(below: DataFrame) -> DataFrame:
    """Parents ``file, node, first, last, lost, hash`` of the nodes ``below``; each covers FANOUT neighbours and their offsets.

    ``lost`` tells that a record below is missing: replicas that both lack it have equal hashes.
    """
    parts = F.array_sort(F.collect_list(F.struct("node", F.coalesce("hash", F.lit("missing")).alias("hash"))))
    return below.groupBy("file", F.floor(F.col("node") / FANOUT).alias("node")).agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.max("lost").alias("lost"),
        F.sha2(F.concat_ws(",", parts.getField("hash")), 256).alias("hash"))


def audit(index: DataFrame, folder: str, replica: str, work: str) -> DataFrame:
    """The records of ``index`` whose bytes in ``replica`` differ from those in ``folder``, or are missing in both.

    Returns ``file, ordinal, offset, length, record_id, hash, replica_hash``;
    a hash is null where the file or range is missing.  Bytes after a file's
    last record, in either replica, are reported as one record more, without
    an id.  The trees are stored in ``work``.  Equal, whole replicas and an
    empty index give no rows.
    """
    spark = index.sparkSession
    columns = index.columns
    index.union(surplus(index, [folder, replica]).select(*columns)).write.parquet(f"{work}/index")
    index = spark.read.parquet(f"{work}/index")
    levels: list[list[DataFrame]] = []
    for side, place in enumerate((folder, replica)):
        record_hashes(index, place).write.parquet(f"{work}/{side}/0")
    top = index.agg(F.max("ordinal")).first()[0] or 0
    for side in (0, 1):
        leaves = spark.read.parquet(f"{work}/{side}/0")
        own = [leaves.select("file", F.col("ordinal").alias("node"), F.col("offset").alias("first"),
                             (F.col("offset") + F.col("length")).alias("last"),
                             (F.col("hash").isNull() | F.col("record_id").isNull()).alias("lost"), "hash")]
        while FANOUT ** (len(own) - 1) <= top:
            tree_level(own[-1]).write.parquet(f"{work}/{side}/{len(own)}")
            own.append(spark.read.parquet(f"{work}/{side}/{len(own)}"))
        levels.append(own)
    bad = None
    for mine, other in zip(*(reversed(own) for own in levels)):
        if bad is not None:
            parent = F.floor(F.col("node") / FANOUT)
            mine = mine.withColumn("parent", parent).join(bad, ["file", "parent"]).drop("parent")
        changed = mine.join(other.select("file", "node", F.col("hash").alias("replica_hash"), F.col("lost").alias("_lost")),
                            ["file", "node"]).where(~F.col("hash").eqNullSafe(F.col("replica_hash")) | F.col("lost") | F.col("_lost"))
        bad = changed.select("file", F.col("node").alias("parent"))
    return index.join(changed.select("file", F.col("node").alias("ordinal"), "hash", "replica_hash"), ["file", "ordinal"])
