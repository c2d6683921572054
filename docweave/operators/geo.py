"""Geo points from text coordinates and distance-band queries on a sphere."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docweave.operators.keyed import last_write_wins
from docweave.plans.joins import growing_join
from docweave.plans.ranking import global_rank
from docweave.plans.session import ensure_checkpoint_dir

# Radius of the sphere used for distances, in metres.
EARTH_RADIUS_M = 6_378_100.0
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def coordinate(text: Column, low: float, high: float) -> Column:
    """A trimmed decimal number with a dot inside [low, high]; null otherwise."""
    t = F.trim(text)
    value = F.when(t.rlike(_NUMBER), t.try_cast("double"))
    return F.when((value >= low) & (value <= high), value)


def geo_points(feeds: DataFrame, record_cols=("feedContent", "links", "category", "latitude", "longitude"),
               order=("posted_at", "feed_id")) -> DataFrame:
    """GeoJSON points ``feed_id, location`` (``[lon, lat]``) of readable records.

    Identical records posted again are one record: the latest (by
    ``order``) replaces the others.  The merge is one aggregation with a
    partial ``max_by`` per task, so a record reposted very often does not
    load one task.
    """
    lat = coordinate(F.col("latitude"), -90.0, 90.0)
    lon = coordinate(F.col("longitude"), -180.0, 180.0)
    readable = feeds.withColumns({"_lat": lat, "_lon": lon}).where(F.col("_lat").isNotNull() & F.col("_lon").isNotNull())
    latest = last_write_wins(readable.select(*record_cols, *order, "_lat", "_lon"), list(record_cols), list(order))
    location = F.struct(F.lit("Point").alias("type"), F.array(F.col("_lon"), F.col("_lat")).alias("coordinates"))
    return latest.select("feed_id", location.alias("location"))


def distance_between_m(lon1: Column, lat1: Column, lon2: Column, lat2: Column, radius: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres between two points; the same in both directions."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    a = F.pow(F.sin((p1 - p2) / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin((F.radians(lon1) - F.radians(lon2)) / 2), 2)
    return F.lit(2 * radius) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def haversine_m(lon1: Column, lat1: Column, lon2: float, lat2: float, radius: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres between (lon1, lat1) and a fixed point."""
    p1, p2 = F.radians(lat1), math.radians(lat2)
    dphi = p1 - F.lit(p2)
    dlmb = F.radians(lon1) - F.lit(math.radians(lon2))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.lit(math.cos(p2)) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * radius) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def geo_near(points: DataFrame, lon: float, lat: float, max_m: float, min_m: float = 0.0,
             radius: float = EARTH_RADIUS_M) -> DataFrame:
    """Points with ``min_m <= distance <= max_m`` from (lon, lat), ranked nearest first.

    A latitude band (no point outside it can be within ``max_m``) is
    checked before the trigonometry.  The rank is distributed: the band's
    rows are range-sorted, never gathered in one task.
    """
    p_lon = F.col("location.coordinates")[0]
    p_lat = F.col("location.coordinates")[1]
    band = math.degrees(max_m / radius)
    near = points.where((p_lat >= lat - band) & (p_lat <= lat + band))
    measured = near.select("feed_id", haversine_m(p_lon, p_lat, lon, lat, radius).alias("distance_m"))
    inside = measured.where((F.col("distance_m") >= min_m) & (F.col("distance_m") <= max_m))
    ranked = global_rank(inside, [F.col("distance_m").asc(), F.col("feed_id").asc()])
    return ranked.select("rank", "feed_id", "distance_m")


def _cells(rows: DataFrame, size: float, around: bool) -> DataFrame:
    """Add ``cell``: the cube of the given size that holds a point of the unit sphere, or all cubes ``around`` it too.

    Cubes in space know neither poles nor a date line.
    """
    lon, lat = F.radians("lon"), F.radians("lat")
    axes = [F.floor(x / size) for x in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]
    if not around:
        return rows.withColumn("cell", F.struct(*[a.alias(n) for a, n in zip(axes, "xyz")]))
    near = [F.struct(*[(a + d).alias(n) for a, d, n in zip(axes, (i, j, k), "xyz")])
            for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)]
    return rows.withColumn("cell", F.explode(F.array(*near)))


def _nearby(waiting: DataFrame, places: DataFrame, size: float) -> DataFrame:
    """Each of ``waiting`` (``lon, lat``) with the ``places`` (``lon2, lat2, ids``) in the cells around it."""
    there = _cells(places, size, False).select("cell", F.col("lon").alias("lon2"), F.col("lat").alias("lat2"), "ids")
    return growing_join(_cells(waiting, size, True), there, "cell")


def nearest_points(points: DataFrame, k: int = 10, radius: float = EARTH_RADIUS_M) -> DataFrame:
    """For each of ``points`` (``feed_id, location``), the ``k`` others nearest to it: ``feed_id, rank, neighbour_id, distance_m``.

    Points at one place are searched for together.  Places are compared with
    those in the grid cells around them, first in small cells; a place with
    ``k`` neighbours nearer than a cell's width is done, the others go on to
    cells eight times as wide.  Distances are rounded to 0.01 m; ties go to
    the smaller id.
    """
    ensure_checkpoint_dir(points.sparkSession)
    rows = points.select("feed_id", F.col("location.coordinates")[0].alias("lon"), F.col("location.coordinates")[1].alias("lat")).checkpoint()
    order = Window.partitionBy("lon", "lat").orderBy("feed_id")
    # No point needs more than the k + 1 smallest ids of a place, its own among them.
    listed = rows.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= k + 1)
    places = listed.groupBy("lon", "lat").agg(F.sort_array(F.collect_list("feed_id")).alias("ids")).checkpoint()
    waiting, found, size = places.select("lon", "lat"), None, 2.0 ** -18
    while True:
        last = size >= 2
        away = F.round(distance_between_m(F.col("lon"), F.col("lat"), F.col("lon2"), F.col("lat2"), radius), 2)
        near = _nearby(waiting, places, size).select("lon", "lat", away.alias("distance_m"), F.explode("ids").alias("neighbour_id"))
        best = Window.partitionBy("lon", "lat").orderBy("distance_m", "neighbour_id")
        near = near.withColumn("_n", F.row_number().over(best)).where(F.col("_n") <= k + 1)
        lists = near.groupBy("lon", "lat").agg(F.sort_array(F.collect_list(F.struct("distance_m", "neighbour_id"))).alias("near")).checkpoint()
        sure = F.lit(True) if last else (F.size("near") > k) & (F.element_at("near", -1)["distance_m"] + 0.02 < size * radius)
        done = lists.where(sure)
        found = done if found is None else found.union(done)
        waiting = lists.where(~sure).select("lon", "lat")
        if last or waiting.isEmpty():
            break
        size = size * 8
    own = growing_join(rows, found, ["lon", "lat"]).select("feed_id", F.filter("near", lambda n: n["neighbour_id"] != F.col("feed_id")).alias("near"))
    ranked = own.select("feed_id", F.posexplode(F.slice("near", 1, k)).alias("_at", "n"))
    return ranked.select("feed_id", (F.col("_at") + 1).cast("bigint").alias("rank"), "n.neighbour_id", "n.distance_m")
