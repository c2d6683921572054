"""Join helpers that keep lookups cheap and safe at any input size."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Lookup tables up to this many rows and bytes are shipped to every executor;
# larger ones are joined by shuffle (sort-merge or shuffle-hash, as Catalyst picks).
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 128 << 20
# At most this many keys count as common.
COMMON_MAX_KEYS = 1 << 17
# Lookup tables up to this many rows can be part of an expression.
INLINE_MAX_ROWS = 50_000


def small_side(lookup: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``lookup`` for broadcast only when it is proven small.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even
    when the lookup turns out to be large; in that case the join falls back
    to a shuffle join and the data is never collected in one place.
    """
    width = F.lit(16 * len(lookup.columns))
    for name, kind in lookup.dtypes:
        if kind == "string":
            width = width + F.coalesce(F.octet_length(name), F.lit(0))
    rows, size = lookup.limit(max_rows + 1).agg(F.count("*"), F.sum(width.cast("bigint"))).first()
    if rows <= max_rows and (size or 0) <= BROADCAST_MAX_BYTES:
        return F.broadcast(lookup)
    return lookup


def growing_join(rows: DataFrame, others: DataFrame, on) -> DataFrame:
    """Inner join of two tables that both grow with the input; neither is ever broadcast.

    Spark guesses the size of a table from its compressed files and doesn't
    count the rows that ``explode`` adds.  A guess far too low would gather
    the whole table in the driver's memory.
    """
    return rows.join(others.hint("merge"), on)


def common_keys(counts: DataFrame, key: str, count: str) -> DataFrame:
    """The keys that stand in the most rows, at most COMMON_MAX_KEYS, from one row per key with its ``count``."""
    rows = counts.agg(F.sum(count)).first()[0] or 0
    return counts.where(F.col(count) > rows / COMMON_MAX_KEYS).select(key)


def common_join(rows: DataFrame, lookup: DataFrame, key: str, common: DataFrame) -> DataFrame:
    """Inner join of ``rows`` to a large ``lookup`` with one row per key, in which most rows stay where they are.

    The lookup rows of ``common`` keys (see :func:`common_keys`) go to every
    executor; only rows with other keys are shuffled.
    """
    near = rows.join(F.broadcast(lookup.join(F.broadcast(common), key, "left_semi")), key)
    rest = growing_join(rows.join(F.broadcast(common), key, "left_anti"), lookup, key)
    return near.unionByName(rest)


def lookup_join(rows: DataFrame, lookup: DataFrame, on, how: str = "left", max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join ``rows`` to a lookup table, broadcasting it when it is small."""
    return rows.join(small_side(lookup, max_rows), on, how)


def inline_lookup(lookup: DataFrame, key: str, value: str) -> Callable[[Column], Column] | None:
    """A function from a ``key`` to its ``value`` (null on a miss) for the elements of arrays; None for a large table.

    An array looked up this way stays in its row.  A join would need a row
    per element, and a sort of all of them to build the arrays again.  Keys
    are dealt over many small maps by their hash, as a map is searched from
    its first key to its last.
    """
    known = lookup.where(F.col(key).isNotNull() & F.col(value).isNotNull())
    rows = known.select(key, value, F.hash(key)).limit(INLINE_MAX_ROWS + 1).collect()
    if len(rows) > INLINE_MAX_ROWS:
        return None
    maps: list[dict] = [{} for _ in range(len(rows) or 1)]
    for word, found, code in rows:
        maps[code % len(maps)][word] = found
    dealt = F.from_json(F.lit(json.dumps(maps, ensure_ascii=False)), "array<map<string,string>>")
    return lambda word: F.get(dealt, F.pmod(F.hash(word), F.lit(len(maps))))[word]
