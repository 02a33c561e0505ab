"""Nearest-centroid reverse geocoding as a grid-cell equi-join.

Comparing every point with every centroid is quadratic.  Instead both sides get a
grid cell whose height and width are at least the search radius (the width grows
with 1 / cos(latitude) at the highest latitude a matching pair can reach).  Each
centroid is copied into its 3 x 3 neighbourhood of cells, points equi-join on their
own cell, and only those candidates are measured with the haversine formula.
Any centroid within the radius is guaranteed to share a candidate cell, so the
result equals the brute-force comparison.

Points are keyed by integers: coordinates rounded to ``scale`` decimals, times
10^scale.  Integer keys hash the same way in every operator, so the distinct step,
the candidate ranking and the join back to the rows share one partitioning; the
centroid side is small (a fixed lookup) and is broadcast after a size check.  The
in-range candidates of a point are bounded by the centroids within the radius,
and are ranked by one sorted list per point.  Cells do not wrap at the antimeridian
and must not reach a pole; both conditions are checked.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areametrics.operators.lookups import BROADCAST_MAX_ROWS, bounded_rows, broadcast_if_small
from areametrics.session import shared_dir

EARTH_RADIUS_MILES = 3958.8
KEY_X, KEY_Y = "_point_x", "_point_y"
#: Cells on each side of a centroid's own that may hold points within the radius.
REACH = 3


def round_coordinates(df: DataFrame, lon: str = "longitude", lat: str = "latitude", scale: int = 6) -> DataFrame:
    """Round both coordinates half-up to ``scale`` decimals, in place."""
    return df.withColumns({lon: F.round(F.col(lon), scale), lat: F.round(F.col(lat), scale)})


def with_point_key(df: DataFrame, lon: str = "longitude", lat: str = "latitude", scale: int = 6) -> DataFrame:
    """Add integer point keys: coordinates (already rounded to ``scale`` decimals) times 10^scale.

    NaN, infinite and far too large coordinates have no key, as NULL has none.
    """
    factor = float(10 ** scale)
    return df.withColumns({KEY_X: F.round(F.col(lon) * factor).try_cast("long"),
                           KEY_Y: F.round(F.col(lat) * factor).try_cast("long")})


def key_coordinates(lon: str = "longitude", lat: str = "latitude", scale: int = 6) -> list[Column]:
    """The rounded coordinates recovered from the integer point keys."""
    factor = float(10 ** scale)
    return [(F.col(KEY_X) / factor).alias(lon), (F.col(KEY_Y) / factor).alias(lat)]


def distinct_points(df: DataFrame, lon: str = "longitude", lat: str = "latitude", count: str = "count",
                    scale: int = 6) -> DataFrame:
    """One row per distinct rounded (lon, lat) pair with its row count, plus its point keys.

    Coordinates are rounded half-up to ``scale`` decimals first; NULL parts group together.
    """
    keyed = with_point_key(round_coordinates(df.select(lon, lat), lon, lat, scale), lon, lat, scale)
    return (keyed.groupBy(KEY_X, KEY_Y).agg(F.count(F.lit(1)).alias(count))
            .select(*key_coordinates(lon, lat, scale), count, KEY_X, KEY_Y))


def haversine_miles(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                    radius: float = EARTH_RADIUS_MILES) -> Column:
    """Great-circle distance in miles on a sphere."""
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = (F.pow(F.sin(dlat / 2), 2)
         + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlon / 2), 2))
    return F.lit(2 * radius) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def _grid(centroids: DataFrame, radius_miles: float, lat: str, lon: str) -> tuple[float, float]:
    """Cell height and width in degrees for ``radius_miles``, from the centroid extent."""
    ext = centroids.agg(F.max(F.abs(F.col(lat))).alias("lat"), F.max(F.abs(F.col(lon))).alias("lon")).first()
    if ext is None or ext["lat"] is None:
        return 1.0, 1.0
    ang = radius_miles / EARTH_RADIUS_MILES
    height = math.degrees(ang) * 1.000001
    lat_reach = ext["lat"] + math.degrees(ang)
    if lat_reach >= 89.0:
        raise ValueError("grid geocoding does not support extents reaching a pole")
    ratio = math.sin(ang / 2) / math.cos(math.radians(lat_reach))
    width = math.degrees(2 * math.asin(min(1.0, ratio))) * 1.000001
    if ext["lon"] + width >= 180.0:
        raise ValueError("grid geocoding does not support extents crossing the antimeridian")
    return height, width


def nearest_by_key(points: DataFrame, centroids: DataFrame, radius_miles: float = 2.0, k: int = 2,
                   scale: int = 6, c_key: str = "zip", c_lat: str = "latitude", c_lon: str = "longitude",
                   out_key: str = "zip{i}", out_dist: str | None = "dist{i}") -> DataFrame:
    """The ``k`` nearest centroids within ``radius_miles`` (inclusive) of each keyed point.

    ``points`` holds unique, non-NULL point keys (see :func:`with_point_key`).  The
    result keeps the keys, so it lines up with the rows the points came from without
    another shuffle.  Equal distances go to the smaller centroid key; missing ranks
    are NULL.
    """
    height, width = _grid(centroids, radius_miles, c_lat, c_lon)
    factor = float(10 ** scale)

    def cell(lat_c: Column, lon_c: Column):
        return F.floor(lat_c / F.lit(height)), F.floor(lon_c / F.lit(width))

    cy, cx = cell(F.col(c_lat), F.col(c_lon))
    offsets = F.explode(F.array(*[F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx"))
                                  for dy in (-1, 0, 1) for dx in (-1, 0, 1)]))
    cells = (centroids.select(F.col(c_key).alias("_ckey"), F.col(c_lat).alias("_clat"),
                              F.col(c_lon).alias("_clon"), cy.alias("_cy"), cx.alias("_cx"))
             .select("*", offsets.alias("_o"))
             .select("_ckey", "_clat", "_clon",
                     (F.col("_cy") + F.col("_o.dy")).alias("_gy"), (F.col("_cx") + F.col("_o.dx")).alias("_gx")))
    plat, plon = F.col(KEY_Y) / factor, F.col(KEY_X) / factor
    gy, gx = cell(plat, plon)
    keyed = points.select(KEY_X, KEY_Y, gy.alias("_gy"), gx.alias("_gx"))
    cand = keyed.join(broadcast_if_small(cells), ["_gy", "_gx"], "left")
    dist = haversine_miles(plat, plon, F.col("_clat"), F.col("_clon"))
    hit = F.when(dist <= F.lit(float(radius_miles)), F.struct(dist.alias("d"), F.col("_ckey").alias("z")))
    ranked = cand.groupBy(KEY_X, KEY_Y).agg(F.array_sort(F.collect_list(hit)).alias("_hits"))
    outs = []
    for i in range(1, k + 1):
        nth = F.try_element_at(F.col("_hits"), F.lit(i))
        outs.append(nth.getField("z").alias(out_key.format(i=i)))
        if out_dist:
            outs.append(nth.getField("d").alias(out_dist.format(i=i)))
    return ranked.select(KEY_X, KEY_Y, *outs)


def with_nearest(df: DataFrame, centroids: DataFrame, radius_miles: float = 2.0, k: int = 2, scale: int = 6,
                 c_key: str = "zip", out_key: str = "zip{i}") -> DataFrame:
    """``df``, which has point keys, with the ``k`` nearest centroids within ``radius_miles`` of each row.

    The centroids that can be among the nearest of any point in a small grid cell are listed once for each cell.
    These short lists are broadcast, so every row looks up its own cell and nothing is shuffled, however many rows share
    a point.  Results equal those of :func:`nearest_by_key`; rows without a location have no centroids.
    """
    height, width = (size / (REACH - 1) for size in _grid(centroids, radius_miles, "latitude", "longitude"))
    steps = F.explode(F.sequence(F.lit(-REACH), F.lit(REACH)))
    cells = centroids.select(F.col(c_key).alias("key"), "latitude", "longitude", steps.alias("_y")).select("*", steps.alias("_x")).select(
        "key", "latitude", "longitude", (F.floor(F.col("latitude") / height) + F.col("_y")).alias("_gy"),
        (F.floor(F.col("longitude") / width) + F.col("_x")).alias("_gx"))
    middle = ((F.col("_gy") + 0.5) * height, (F.col("_gx") + 0.5) * width)
    edge = F.greatest(*[haversine_miles(*middle, (F.col("_gy") + y) * height, F.col("_gx") * width) for y in (0, 1)]) * 1.001
    away = haversine_miles(*middle, F.col("latitude"), F.col("longitude"))
    cells = cells.withColumns({"least": away - edge, "most": away + edge}).where(F.col("least") <= radius_miles).groupBy(
        "_gy", "_gx").agg(F.collect_list(F.struct("key", "latitude", "longitude", "least", "most")).alias("_all"))
    kth = F.get(F.array_sort(F.transform("_all", lambda c: c["most"])), F.lit(k - 1))  # k others are no farther than this
    cells = cells.withColumn("_kth", kth).select(
        "_gy", "_gx", F.filter("_all", lambda c: F.col("_kth").isNull() | (c["least"] <= F.col("_kth"))).alias("_near"))
    is_small = bounded_rows(centroids, BROADCAST_MAX_ROWS // (2 * REACH + 1) ** 2) is not None
    latitude, longitude = F.col(KEY_Y) / float(10 ** scale), F.col(KEY_X) / float(10 ** scale)
    met = df.withColumns({"_gy": F.floor(latitude / height), "_gx": F.floor(longitude / width)}).join(
        F.broadcast(cells) if is_small else cells, ["_gy", "_gx"], "left")
    measured = F.transform("_near", lambda c: F.struct(
        haversine_miles(latitude, longitude, c["latitude"], c["longitude"]).alias("d"), c["key"].alias("key")))
    nearest = F.array_sort(F.filter(measured, lambda c: c["d"] <= float(radius_miles)))
    return met.withColumn("_near", nearest).select(
        *df.columns, *[F.get(F.col("_near"), F.lit(i))["key"].alias(out_key.format(i=i + 1)) for i in range(k)])


def nearest_within(points: DataFrame, centroids: DataFrame, radius_miles: float = 2.0, k: int = 2,
                   lon: str = "longitude", lat: str = "latitude", c_key: str = "zip",
                   c_lat: str = "latitude", c_lon: str = "longitude",
                   out_key: str = "zip{i}", out_dist: str | None = "dist{i}", scale: int = 6) -> DataFrame:
    """For each point with both coordinates, the ``k`` nearest centroids within ``radius_miles``.

    Points are rounded to ``scale`` decimals and made distinct; every such point is
    returned (``zip1..zipk`` and ``dist1..distk`` are NULL where fewer centroids are in
    range).  Equal distances go to the smaller centroid key.
    """
    located = points.where(F.col(lon).isNotNull() & F.col(lat).isNotNull())
    keys = distinct_points(located, lon, lat, "_rows", scale).select(KEY_X, KEY_Y)
    found = nearest_by_key(keys, centroids, radius_miles, k, scale, c_key, c_lat, c_lon, out_key, out_dist)
    return found.select(*key_coordinates(lon, lat, scale), *[c for c in found.columns if c not in (KEY_X, KEY_Y)])


def nearest_expanding(points: DataFrame, centroids: DataFrame, radii: Sequence[float] = (2, 4, 8, 16),
                      lon: str = "longitude", lat: str = "latitude", c_key: str = "zip",
                      checkpoint: bool = True, scale: int = 6) -> DataFrame:
    """Nearest centroid with a search radius that grows through ``radii`` until one is found.

    Each round searches only the points still unsettled, with cells sized for that
    round's radius, so dense areas are settled cheaply by the small first round.
    Output: lon, lat, ``zip``, ``radius_miles`` (int) and ``distance``; all three
    NULL when nothing lies within the last radius.  Rounds are checkpointed to the
    shared folder so later rounds do not recompute earlier ones.
    """
    if checkpoint:
        shared_dir(points.sparkSession)
    located = points.where(F.col(lon).isNotNull() & F.col(lat).isNotNull())
    pending = distinct_points(located, lon, lat, "_rows", scale).select(KEY_X, KEY_Y)
    settled = []
    for radius in radii:
        found = nearest_by_key(pending, centroids, radius, k=1, scale=scale, c_key=c_key,
                               out_key="zip", out_dist="distance")
        if checkpoint:
            found = found.checkpoint()
        settled.append(found.where(F.col("zip").isNotNull()).withColumn("radius_miles", F.lit(int(radius))))
        pending = found.where(F.col("zip").isNull()).select(KEY_X, KEY_Y)
    rest = pending.select(KEY_X, KEY_Y, F.lit(None).cast("string").alias("zip"),
                          F.lit(None).cast("double").alias("distance"),
                          F.lit(None).cast("int").alias("radius_miles"))
    out = settled[0]
    for part in settled[1:] + [rest]:
        out = out.unionByName(part)
    return out.select(*key_coordinates(lon, lat, scale), "zip", "radius_miles", "distance")
