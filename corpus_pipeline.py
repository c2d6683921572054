"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)``; ``run`` writes its result as
Parquet and gives it to the next one.  All stages but the last return the
columns of ``docs``; a missing text or id, repeated rows and empty tables
pass through the stages by the rules of their operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.llm import decontamination, language, packing, simhash, substrings
from docweave.llm.tokens import tokenizer_path
from docweave.plans.session import new_work_path
from docweave.sources.tables import read_table

_USED = ("doc_id", "text", "lang")


def _folded(docs: DataFrame) -> DataFrame:
    """The columns that operators use, and all others in one struct, so that their names can't clash."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in _USED]
    return docs.select(*[c for c in _USED if c in docs.columns], F.struct(F.lit(0).alias("_"), *others).alias("_others"))


def _unfolded(rows: DataFrame, docs: DataFrame) -> DataFrame:
    return rows.select(*[F.col(c) if c in _USED else F.col("_others").getField(c).alias(c) for c in docs.columns])


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a known language; those without letters, or like no language of the corpus, go."""
    return _unfolded(language.keep_known(_folded(docs)), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose fingerprints are linked."""
    return _unfolded(simhash.keep_one(_folded(docs), new_work_path(spark, "fingerprints")), docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without their passages that occur elsewhere too; one that consists of such passages goes.

    ``n_chars`` follows the text where it was cut.
    """
    cut = substrings.cut_repeats(_folded(docs), new_work_path(spark, "repeats"), whole_characters=True)
    text = F.col("kept").cast("string")
    left = cut.withColumn("text", text).where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        length = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("_others.n_chars"))
        left = left.withColumn("_others", F.col("_others").withField("n_chars", length.cast(docs.schema["n_chars"].dataType)))
    return _unfolded(left, docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no item of the ``benchmark`` table."""
    return _unfolded(decontamination.drop_leaks(_folded(docs), read_table(spark, data_dir, "benchmark")), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of all documents, with their token ids, in sequences of 4096 tokens."""
    return packing.pack_documents(docs, tokenizer_path())


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result stays in a new folder of the shared storage."""
    docs = read_table(spark, data_dir, "documents")
    folder = new_work_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
