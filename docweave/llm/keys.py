"""A key for documents whose ids may be null or repeated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NO_ID = -(1 << 63)


def keyed(docs: DataFrame) -> DataFrame:
    """Add ``_doc`` (the id, never null) and ``_hash`` (of the text); rows equal in both are copies of one row."""
    return docs.withColumns({"_doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)), "_hash": F.xxhash64("text")})
