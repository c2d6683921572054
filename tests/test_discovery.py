"""Groups, phrases, spelling and nearest points against plain computations over all pairs."""

from __future__ import annotations

import math
import random
from collections import defaultdict

from pyspark.sql import functions as F

from docweave.operators import geo, spelling


def edits(a, b):
    line = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, line[0] = line[0], i
        for j, y in enumerate(b, 1):
            last, line[j] = line[j], min(line[j] + 1, line[j - 1] + 1, last + (x != y))
    return line[-1]


def test_spelling_equals_all_pairs(spark):
    pick = random.Random(2)
    words = {"".join(pick.choices("abé", k=pick.randrange(1, 7))) for _ in range(120)}
    for length in (13, 14, 15, 16, 17, 18, 40):
        word = "".join(pick.choices("abcdef", k=length))
        for _ in range(15):
            at = pick.randrange(len(word))
            word = word[:at] + pick.choice(["", "x", "yz", word[at]]) + word[at + pick.randrange(2):]
            words.add(word)
    counts = {w: pick.randrange(1, 9) for w in sorted(words)}
    found = spelling.suggest_spellings(spark.createDataFrame(list(counts.items()), "word string, documents long"))
    wanted = set()
    for word, n in counts.items():
        near = sorted((edits(word, other), -m, other) for other, m in counts.items() if m > n and abs(len(word) - len(other)) < 3)
        wanted |= {(word, i, o, e, -m) for i, (e, m, o) in enumerate([x for x in near if x[0] < 3][:10], 1)}
    rows = found.collect()
    assert set(map(tuple, rows)) == wanted and len(rows) == len(wanted) > 300


def test_nearest_points_equal_all_pairs(spark):
    pick = random.Random(3)
    places = [(7.25, 46.5)] * 15 + [(7.25 + pick.gauss(0, 0.01), 46.5 + pick.gauss(0, 0.01)) for _ in range(80)]
    places += [(180.0, 10.0), (-180.0, 10.0), (179.99, 10.0), (0.0, 90.0), (120.0, 90.0), (-60.0, 89.99), (0.0, -90.0)]
    places += [(pick.uniform(-180, 180), pick.uniform(-90, 90)) for _ in range(60)]
    rows = [(i, ("Point", list(p))) for i, p in enumerate(places)]
    points = spark.createDataFrame(rows, "feed_id long, location struct<type:string,coordinates:array<double>>")

    def away(a, b):
        (x, p), (y, q) = ([math.radians(c) for c in place] for place in (a, b))
        h = math.sin((p - q) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((x - y) / 2) ** 2
        return round(2 * geo.EARTH_RADIUS_M * math.asin(min(1, math.sqrt(h))), 2)

    found = defaultdict(list)
    for r in geo.nearest_points(points).orderBy("feed_id", "rank").collect():
        found[r.feed_id].append((r.distance_m, r.neighbour_id))
    for i, place in enumerate(places):
        assert found[i] == sorted((away(place, other), j) for j, other in enumerate(places) if j != i)[:10]
    few = geo.nearest_points(points.where("feed_id < 3")).collect()
    assert sorted((r.feed_id, r.rank, r.neighbour_id) for r in few) == [(0, 1, 1), (0, 2, 2), (1, 1, 0), (1, 2, 2), (2, 1, 0), (2, 2, 1)]


def test_places_to_compare_stay_out_of_the_driver(spark):
    places = spark.range(50).select(F.col("id").cast("double").alias("lon"), F.lit(1.0).alias("lat"), F.array("id").alias("ids"))
    plan = geo._nearby(places.select("lon", "lat"), places, 0.1)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
