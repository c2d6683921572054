"""The corpus jobs over a folder of tables, each ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.llm import (decontamination, filters, language, links, minhash, neighbours, packing, records, sharding, simhash,
                          substrings)
from docweave.llm.tokens import tokenizer_path
from docweave.plans.session import new_work_path
from docweave.sources.tables import read_table

SHARDS = 24
URL_RULES = (links.Rule("allow", "org/"), links.Rule("block", "example.org/es/"), links.Rule("block", "example.org/en/1"),
             links.Rule("allow", "com/fr/"), links.Rule("block", "com/de/"))


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document packed into sequences of 4096 tokens along the text curve, with a checksum per piece."""
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def shard_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and slot, cut from a curve over language, source and length."""
    docs = read_table(spark, data_dir, "documents")
    sharded = sharding.shard_documents(docs, ["lang", "source", "n_chars"], SHARDS, new_work_path(spark, "shards"))
    return sharded.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
                          F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("rows").alias("law"), "shard",
                          "slot", F.lit(None).cast("int").alias("grown_shard"))


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token ids, written as binary records in doc_id order and read back through the index."""
    folder = new_work_path(spark, "records")
    records.write_records(read_table(spark, data_dir, "documents"), tokenizer_path(), folder)
    found = records.read_records(records.read_index(spark, folder), folder)
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the group of near duplicates that it belongs to."""
    groups = simhash.near_groups(read_table(spark, data_dir, "documents"), new_work_path(spark, "fingerprints"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages of 200 bytes or more that occur elsewhere too."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cut = substrings.cut_repeats(docs, new_work_path(spark, "repeats"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2(F.coalesce("kept", F.lit(b"")), 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones; the rest is held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    profiles = language.learn_profiles(docs.where(~held_out & F.col("doc_id").isNotNull()))
    found = docs.select("doc_id", held_out.alias("held_out"), language.language_of(F.col("text"), profiles).alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items that documents contain, with the share of each item's shingles found."""
    found = decontamination.find_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "item_id", "containment")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding, found with the k-means tree."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.search(vectors, F.col("vec_id") % 100 == 0, new_work_path(spark, "neighbours"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's url is allowed, by rule or else by the links of its host."""
    judged = links.judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url", "html"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "trust", "distrust")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of texts that share 85% of their three-word shingles, and whether it is the one to keep."""
    groups = minhash.near_groups(read_table(spark, data_dir, "documents"), new_work_path(spark, "similar"))
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each source in each of their 120 orders."""
    return filters.audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
