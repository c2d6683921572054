"""Delimited text: parsing records from lines, reading and writing CSV files.

A record is split at the file's delimiter outside enclosures.  An enclosed
field may hold delimiters; a doubled enclosure inside it stands for one
enclosure character; the enclosing characters are removed.  Empty fields,
enclosed or not, are null.  A trailing CR is not part of the record.

The split is one regular expression built from each row's delimiter and
enclosure, so files with different dialects are parsed in the same pass
without leaving the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _escaped(ch: Column) -> Column:
    # A backslash before a non-alphanumeric character is always a literal in
    # Java regular expressions.
    return F.concat(F.lit("\\"), ch)


def field_pattern(delimiter: Column, enclosure: Column) -> Column:
    """``d(q[^q]*+(?:qq[^q]*+)*+q(?=d|$)|[^d]*+)`` for delimiter d and enclosure q.

    Every field follows a delimiter, the first one included, so no match is
    empty; possessive repeats keep long fields off the stack.
    """
    d, q = _escaped(delimiter), _escaped(enclosure)
    other = F.concat(F.lit("[^"), q, F.lit("]*+"))
    return F.concat(d, F.lit("("), q, other, F.lit("(?:"), q, q, other, F.lit(")*+"), q,
                    F.lit("(?="), d, F.lit("|$)|[^"), d, F.lit("]*+)"))


def parse_fields(line: Column, delimiter: Column, enclosure: Column) -> Column:
    """The fields of one record as ``array<string>`` (empty fields are null)."""
    record = F.concat(delimiter, F.regexp_replace(line, r"\r\z", ""))
    raw = F.regexp_extract_all(record, field_pattern(delimiter, enclosure), F.lit(1))

    def clean(field: Column) -> Column:
        enclosed = (F.length(field) >= 2) & field.startswith(enclosure) & field.endswith(enclosure)
        inner = F.substring(field, F.lit(2), F.length(field) - 2)
        value = F.when(enclosed, F.replace(inner, F.concat(enclosure, enclosure), enclosure)).otherwise(field)
        return F.when(value == "", F.lit(None)).otherwise(value)

    return F.transform(raw, clean)


def records(lines: DataFrame) -> DataFrame:
    """Records of delimited files held as lines.

    ``lines`` has ``file_name, line_no, line, delimiter, enclosure,
    has_header``.  Blank lines and header lines (line 1 of a file with a
    header) are dropped.  Returns ``file_name, line_no, fields``.
    """
    kept = lines.where(~F.col("line").isin("", "\r") & ~(F.col("has_header") & (F.col("line_no") == 1)))
    return kept.select("file_name", "line_no",
                       parse_fields(F.col("line"), F.col("delimiter"), F.col("enclosure")).alias("fields"))


def fixed_columns(recs: DataFrame, width: int, prefix: str = "COL") -> DataFrame:
    """Records as ``width`` string columns ``COL1..``; missing fields are null."""
    return recs.select("file_name", *[F.try_element_at(F.col("fields"), F.lit(i)).alias(f"{prefix}{i}")
                                      for i in range(1, width + 1)])


def read_delimited(spark: SparkSession, path: str, schema: str, sep: str = ",", enclosure: str = '"',
                   header: bool = False) -> DataFrame:
    """Read delimited files with a given schema (no inference)."""
    return (spark.read.schema(schema).option("sep", sep).option("quote", enclosure).option("escape", enclosure)
            .option("header", header).csv(path))


def read_delimited_inferred(spark: SparkSession, path: str, sep: str = ",", sampling_ratio: float = 1.0) -> DataFrame:
    """Read delimited files with a header row and inferred column types.

    Inference is a pass of its own over the files; on large inputs a
    ``sampling_ratio`` below 1 reads only that share of the rows for it.
    """
    return (spark.read.option("sep", sep).option("header", True).option("inferSchema", True)
            .option("samplingRatio", sampling_ratio).csv(path))


def export_csv(df: DataFrame, path: str, sep: str = ";") -> None:
    """Overwrite ``path`` with delimited files that have a header row.

    Values holding the delimiter, the quote or a line break are enclosed;
    quotes inside values are doubled; leading and trailing spaces are kept.
    """
    (df.write.mode("overwrite").option("sep", sep).option("header", True).option("quote", '"')
     .option("escape", '"').option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_exported_csv(spark: SparkSession, path: str, schema: str, sep: str = ";") -> DataFrame:
    """Read files written by :func:`export_csv`, records spanning lines included."""
    return (spark.read.schema(schema).option("sep", sep).option("header", True).option("quote", '"')
            .option("escape", '"').option("multiLine", True).csv(path))
