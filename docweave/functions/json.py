"""Strict JSON field checks, evaluated in the JVM through the VARIANT type.

``from_json`` coerces a number into a string field and ignores case
mismatches silently; decoding messages needs exact types instead.  The
value is parsed once with ``try_parse_json`` (null when it is not JSON) and
each field's JSON type is read with ``schema_of_variant``.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def parse(value: Column) -> Column:
    """The value as a VARIANT; null when it is null or not exactly one JSON value.

    The parser ignores what follows a value, so it is read as the first of
    two array elements; the second, the value's hash, must be found in place.
    """
    return checked(marked(value), value)


def marked(value: Column) -> Column:
    """``value`` and its hash as the two elements of one VARIANT array; null when that is not JSON."""
    return F.try_parse_json(F.concat(F.lit("["), value, F.lit(","), F.xxhash64(value).cast("string"), F.lit("]")))


def checked(both: Column, value: Column) -> Column:
    """The first element of :func:`marked`, if it was the whole value."""
    return F.when(F.try_variant_get(both, "$[1]", "bigint") == F.xxhash64(value), F.try_variant_get(both, "$[0]", "variant"))


@contextmanager
def repeated_fields(spark: SparkSession) -> Iterator[None]:
    """Frames made inside accept objects that repeat a field (the last one counts); the session's setting is restored."""
    name = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def is_object(doc: Column) -> Column:
    return F.coalesce(F.schema_of_variant(doc).startswith("OBJECT<"), F.lit(False))


def field_type(doc: Column, name: str) -> Column:
    """The JSON type of a top-level field (null when the field is missing)."""
    return F.schema_of_variant(F.variant_get(doc, f"$.{name}", "variant"))


def is_string(doc: Column, name: str) -> Column:
    return F.coalesce(field_type(doc, name) == "STRING", F.lit(False))


def is_integer(doc: Column, name: str) -> Column:
    return F.coalesce(field_type(doc, name).isin(*_INTEGER_TYPES), F.lit(False))


def is_string_array(doc: Column, name: str) -> Column:
    """True for a JSON array whose elements are strings or null (or that is empty)."""
    return F.coalesce(field_type(doc, name).isin("ARRAY<STRING>", "ARRAY<VOID>"), F.lit(False))


def is_null_or_missing(doc: Column, name: str) -> Column:
    return F.coalesce(field_type(doc, name) == "VOID", F.lit(True))


def get(doc: Column, name: str, type_name: str) -> Column:
    """A top-level field cast to ``type_name``; null when it does not fit."""
    return F.try_variant_get(doc, f"$.{name}", type_name)
