"""Column expressions for the text rules of the document pipeline.

Every rule here is a built-in Spark expression (regular expressions, array
higher-order functions), so it runs inside whole-stage code generation and
never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A run of white space: tab, LF, VT, FF, CR, NEL and every Unicode separator.
WHITESPACE_RUN = r"[\t\n\x0B\f\r\x{85}\p{Z}]+"

# One sentence: from a non-space character up to (and including) a run of
# terminal punctuation with optional closing quotes or brackets, followed by
# a space or the end of the text.  An abbreviation such as "Dr." therefore
# ends a sentence.  Each run of punctuation is consumed once, whole, whether
# it ends the sentence or not, so the time grows with the text alone.
_END = r"""[.!?]++["')\]]*+"""
SENTENCE = rf"[^ ][^.!?]*+(?:{_END}(?! |$)[^.!?]*+)*+(?:{_END})?+"

# One token: letters, marks and digits, joined by single inner apostrophes,
# dots or hyphens; every other non-space character is a token of its own.
# The parts are matched possessively, so a token of many parts needs no stack.
TOKEN = r"[\p{L}\p{M}\p{N}]+(?:['’.-][\p{L}\p{M}\p{N}]+)*+|[^ \p{L}\p{M}\p{N}]"

# Characters that are not Unicode letters (category L).
NON_LETTER = r"[^\p{L}]"

# The single characters on which the feature tokenizer splits text.
FEATURE_SEPARATOR = r"[ \t\n\x0B\f\r]"


def normalize_whitespace(text: Column) -> Column:
    """Each white-space run becomes one space; the result is trimmed."""
    return F.trim(F.regexp_replace(text, WHITESPACE_RUN, " "))


def sentences(text: Column) -> Column:
    """The sentences of a text, in order and with repeats, each trimmed.

    Null or empty text gives an empty array.
    """
    found = F.regexp_extract_all(normalize_whitespace(F.coalesce(text, F.lit(""))), F.lit(SENTENCE), F.lit(0))
    return F.transform(found, lambda s: F.trim(s))


def distinct_sentences(text: Column) -> Column:
    """The sentences of a text with repeats removed, kept at their first position."""
    return F.array_distinct(sentences(text))


def tokens(sentence: Column) -> Column:
    """The word and punctuation tokens of a sentence, in order."""
    return F.regexp_extract_all(F.coalesce(sentence, F.lit("")), F.lit(TOKEN), F.lit(0))


def letters_only(token: Column) -> Column:
    """The token with every character that is not a Unicode letter removed."""
    return F.regexp_replace(token, NON_LETTER, "")


def split_on_space(line: Column) -> Column:
    """Split a line on the single space character, Java-style.

    Leading and inner empty tokens stay as empty strings, trailing empty
    tokens are dropped, so a line of spaces (or an empty line) gives none.
    """
    kept = F.rtrim(line)
    return F.when(kept == "", F.array().cast("array<string>")).otherwise(F.split(kept, " ", -1))


def lines(text: Column) -> Column:
    """The text cut into lines at LF; a CR before the LF stays in the line."""
    return F.split(text, "\n", -1)
