"""Keyed tables, pair operations, search, delimited records and geo queries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from docweave.operators import dedupe, geo, keyed, relational as R
from docweave.plans import delimited, tables
from docweave.plans.storage import VersionedTable
from docweave.sources import delimited as D
from tests.conftest import data_dir

T0 = dt.datetime(2026, 2, 1)


def test_document_upsert_keeps_one_row_per_name_and_size(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/docs")
    writes = spark.createDataFrame([("x.txt", "one", 1), ("x.txt", "two", 2), ("x.txt", "three", 3)],
                                   "fileName string, fileContent string, write_seq bigint")
    rows = keyed.document_rows(writes).select("fileName", "size", "fileContent", "uuid", "write_seq")
    keyed.upsert(table, rows, tables.DOCUMENT_KEY, ["write_seq"])
    first = sorted((r.size, r.fileContent) for r in table.read().collect())
    assert first == [(3, "two"), (5, "three")]
    keyed.upsert(table, rows, tables.DOCUMENT_KEY, ["write_seq"])
    assert sorted((r.size, r.fileContent) for r in table.read().collect()) == first
    assert len(table.versions()) == 2


def test_sentence_key_collisions_keep_the_later_sentence(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/sentences")
    rows = spark.createDataFrame([("d.txt", "Red fox.", ["fox", "red"], 1), ("d.txt", "Big owl.", ["big", "owl"], 2),
                                  ("n.txt", "Ab cd efg.", ["ab", "cd"], 3), ("n.txt", "Ab cd ef.", ["ab", "cd"], 4)],
                                 "fileName string, sentence string, words array<string>, seq bigint")
    changes = keyed.sentence_rows(rows).select(*tables.SENTENCE_COLUMNS, "seq")
    keyed.upsert(table, changes, list(tables.SENTENCE_KEY), ["seq"])
    got = {(r.fileName, r.totalStems, r.sentenceLength): r.sentence for r in table.read().collect()}
    assert got == {("d.txt", 2, 8): "Big owl.", ("n.txt", 2, 10): "Ab cd efg.", ("n.txt", 2, 9): "Ab cd ef."}
    hit = table.read().where((F.col("fileName") == "n.txt") & (F.col("totalStems") == 2)
                             & (F.col("sentenceLength") == 10)).collect()
    assert [r.sentence for r in hit] == ["Ab cd efg."]


def test_delete_by_key_ignores_null_and_unknown_keys(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (3, "c")], "doc_id bigint, text string")
    keys = spark.createDataFrame([(2,), (None,), (9,)], "doc_id bigint")
    assert sorted(r.doc_id for r in keyed.delete_by_key(docs, keys, "doc_id").collect()) == [1, 3]


def test_assigned_ids_follow_the_order(spark):
    rows = spark.createDataFrame([(T0 + dt.timedelta(hours=h), f"f{h}") for h in (3, 1, 2)],
                                 "posted_at timestamp, feedContent string")
    got = keyed.assign_ids(rows, 41, [F.col("posted_at").asc()], "feed_id").orderBy("feed_id").collect()
    assert [(r.feed_id, r.feedContent) for r in got] == [(42, "f1"), (43, "f2"), (44, "f3")]


def test_number_and_pair_samples(spark):
    nums = spark.createDataFrame([(i, i) for i in range(1, 6)], "id bigint, n int")
    cubes = R.cube(nums, "id", "n")
    assert [r.cube for r in cubes.orderBy("id").collect()] == [1, 8, 27, 64, 125]
    assert [r.cube for r in R.multiples_of(cubes, "cube", 3, ["cube"]).collect()] == [27]
    assert R.multiples_flat_map(nums, "id", "n").count() == 15
    pairs = spark.createDataFrame([("k", 3), ("k", None), ("n", -1), ("k", 3), (None, 9), ("m", None), ("n", -8)], "key string, value int")
    assert {r.key: r.max_value for r in R.max_by_key(pairs, "key", "value").collect()} == {"k": 3, "m": None, "n": -1}
    assert {r.key: r["values"] for r in R.group_by_key(pairs, "key", "value").collect()} == {"k": [3, 3], "m": [], "n": [-8, -1]}
    ids = spark.range(10000).withColumnRenamed("id", "n")
    first = R.take_first(ids, F.col("n") % 2 != 0, [F.col("n").asc()], 5, ["n"]).orderBy("rank").collect()
    assert [r.n for r in first] == [1, 3, 5, 7, 9]
    orders = spark.createDataFrame([(1, 70), (2, 70), (3, None), (4, 90)], "order_id int, customer int")
    customers = spark.createDataFrame([(70, "a"), (70, "b"), (None, "c"), (80, "d")], "id int, name string")
    joined = R.inner_join(orders, customers, "customer", "id").collect()
    assert sorted((r.order_id, r.name) for r in joined) == [(1, "a"), (1, "b"), (2, "a"), (2, "b")]


def test_sort_rows_orders_the_whole_table(spark):
    rows = spark.createDataFrame([(i, float(i * 7 % 13)) for i in range(200)], "p_partkey bigint, p_retailprice double")
    ranked = R.sort_rows(rows.repartition(7), [F.col("p_retailprice").desc(), F.col("p_partkey").asc()],
                         ["p_partkey", "p_retailprice"]).collect()
    expected = sorted(((r.p_retailprice, r.p_partkey) for r in rows.collect()), key=lambda t: (-t[0], t[1]))
    assert [(r.p_retailprice, r.p_partkey) for r in sorted(ranked, key=lambda r: r["rank"])] == expected
    assert sorted(r["rank"] for r in ranked) == list(range(1, 201))


def _lines(spark, files):
    rows = []
    for name, delimiter, enclosure, header, lines in files:
        rows += [(name, i + 1, line, delimiter, enclosure, header) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string, delimiter string, "
                                       "enclosure string, has_header boolean")


def test_delimited_dedupe(spark):
    for sep, q in ((",", '"'), (";", "'")):
        one = ["COL1" + sep + "COL2", "a" + sep + "1", "a" + sep + "1", f"{q}b{sep}c{q}{sep}2", "", "a" + sep + "1\r"]
        two = [f"{q}b{sep}c{q}{sep}2", "d" + sep + "3", f"{q}say {q}{q}hi{q}{q}{q}{sep}4"]
        lines = _lines(spark, [("x-a.csv", sep, q, True, one), ("x-b.csv", sep, q, False, two)])
        recs = D.records(lines)
        unique = {(r.file_name, tuple(r.fields)) for r in dedupe.dedupe_records(recs).collect()}
        assert {f for n, f in unique if n == "x-a.csv"} == {("a", "1"), (f"b{sep}c", "2")}
        assert ("say " + q + "hi" + q, "4") in {f for n, f in unique if n == "x-b.csv"}
        modes = {}
        for r in dedupe.dedupe_between(recs).collect():
            modes.setdefault(r.mode, set()).add(tuple(r.fields))
        assert modes["union"] == {("a", "1"), (f"b{sep}c", "2"), ("d", "3"), ("say " + q + "hi" + q, "4")}
        assert modes["difference"] == {("a", "1"), ("d", "3"), ("say " + q + "hi" + q, "4")}
    wide = D.fixed_columns(D.records(_lines(spark, [("w.csv", "|", '"', False, ["a||c", "x"])])), 5).collect()
    assert sorted((r.COL1, r.COL2, r.COL3, r.COL5) for r in wide) == [("a", None, "c", None), ("x", None, None, None)]


def test_geo_band(spark):
    feeds = spark.createDataFrame([(1, "0", "0"), (2, "0", "0.001"), (3, "0.5", "0"), (4, "0", "1"),
                                   (5, "N/A", "3"), (6, " 0,5", "0")],
                                  "feed_id bigint, latitude string, longitude string")
    feeds = feeds.select("feed_id", F.col("feed_id").cast("string").alias("feedContent"), F.lit("").alias("links"),
                         F.lit("c").alias("category"), "latitude", "longitude", F.lit(T0).alias("posted_at"))
    points = geo.geo_points(feeds)
    assert {r.feed_id: tuple(r.location.coordinates) for r in points.collect()} == {
        1: (0.0, 0.0), 2: (0.001, 0.0), 3: (0.0, 0.5), 4: (1.0, 0.0)}
    near = geo.geo_near(points, 0.0, 0.0, 78_660.0, 1.0).orderBy("rank").collect()
    assert [(r.feed_id, round(r.distance_m, 1)) for r in near] == [(2, 111.3), (3, 55659.4)]


def test_lookups_push_filters_to_the_scan(spark):
    d = data_dir("sf0.001")
    plan = tables.sql_source_view(spark, d)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(size), GreaterThanOrEqual(size,1000)]" in plan
    scan = tables.table_scan(spark, d)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<fileName:string,size:bigint,write_seq:bigint>" in scan
    lookup = delimited.csv_scan_schema(spark, d)._jdf.queryExecution().executedPlan().toString()
    pushed = lookup[lookup.index("PushedFilters: ["):]
    assert "Not(EqualTo(has_header,true))" in pushed[:pushed.index("ReadSchema")]


def test_empty_and_long_fields(spark):
    long_field = "x," * 50_000
    lines = _lines(spark, [("e.csv", ",", '"', False, [",a,,b,", "\r", f'"{long_field}",1', ",", '"",2'])])
    found = {r.line_no: r.fields for r in D.records(lines).collect()}
    assert list(found.values()) and sorted(found.values(), key=len) == sorted(
        [[None, "a", None, "b", None], [long_field, "1"], [None, None], [None, "2"]], key=len)
