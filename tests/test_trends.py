"""Words whose share rises, on small counts and against SQL."""

from __future__ import annotations

import datetime as dt
import math

from docweave.operators.trends import trending_words
from docweave.plans import streams
from tests.conftest import data_dir, duck, rows_of, sql_rows

COUNTS = "day date, word string, count bigint"


def _day(n):
    return dt.date(2026, 2, n)


def test_only_risen_shares_count(spark):
    rows = [(_day(1), None, 6), (_day(1), None, 4), (_day(1), "flat", 5), (_day(1), "down", 9),
            (_day(2), None, 10), (_day(2), "flat", 5), (_day(2), "down", 1), (_day(2), "new", 10),
            (_day(12), None, 3), (_day(12), "new", 3)]
    got = trending_words(spark.createDataFrame(rows, COUNTS)).collect()
    assert [tuple(r)[:5] for r in got] == [(_day(2), 1, "new", 10, 0)]
    assert math.isclose(got[0].score, 40 * math.log(2))


def test_ties_by_word_and_the_week_before_only(spark):
    rows = [(_day(1), None, 4), (_day(1), "b", 4), (_day(2), None, 4), (_day(9), None, 4), (_day(9), "b", 2), (_day(9), "B", 2),
            (_day(9), "é", 2)]
    got = trending_words(spark.createDataFrame(rows, COUNTS), k=2).where("day = '2026-02-09'")
    assert [tuple(r)[1:5] for r in got.orderBy("rank").collect()] == [(1, "B", 2, 0), (2, "b", 2, 0)]


def test_no_counts(spark):
    assert trending_words(spark.createDataFrame([], COUNTS)).count() == 0


def test_job_against_sql(spark):
    d = data_dir("sf0.001")
    got = rows_of(streams.trending_words(spark, d))
    assert got and got == sql_rows(duck(d), streams.TRENDING_WORDS_SQL)
