"""Joins of rows that are close in place and time, and chains of them.

Comparing all rows with one another is quadratic.  Here every place gets a cell of a grid around the
globe, three times as wide as the reach, and every time a slot.  One side is copied to the few cells and
slots its reach touches (fewer than three cells on average), the other stays in its own, and only rows that
meet are measured.  The grid is made of bands of latitude, each cut into as many cells as fit around the globe
there; cells are counted on across the date line, and near a pole the reach touches the whole band.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areametrics.operators.geo import EARTH_RADIUS_MILES, haversine_miles
from areametrics.session import shared_dir


def is_located(latitude: str = "latitude", longitude: str = "longitude") -> Column:
    """True for coordinates on the globe; NULL and NaN are not."""
    return F.col(latitude).between(-90, 90) & F.col(longitude).between(-180, 180)


def _cells_around(band: Column, height: float) -> Column:
    """Cells in a band of latitude ``height`` degrees high; none is wider than it is high."""
    from_equator = F.greatest(band, -band - 1) * height
    return F.greatest(F.lit(1), F.ceil(F.cos(F.radians(from_equator)) * 360 / height))


def _cell(latitude: Column, longitude: Column, height: float) -> tuple[Column, Column]:
    """The band of a place and its cell in that band."""
    band = F.floor(latitude / height)
    around = _cells_around(band, height)
    return band, F.pmod(F.floor((longitude + 180) / 360 * around), around)


def patch(miles: float, latitude: str = "latitude", longitude: str = "longitude") -> Column:
    """The patch of the globe that a place lies in; all places in one patch are at most ``miles`` apart."""
    height = math.degrees(math.sqrt(2) * math.sin(min(miles / EARTH_RADIUS_MILES, math.pi) / 2)) * 0.999999
    band, cell = _cell(F.col(latitude), F.col(longitude), height)
    return F.struct(band.alias("band"), cell.alias("cell"))


def join_in_reach(left: DataFrame, right: DataFrame, miles: float, slot: int, keys: Sequence[str] = ()) -> DataFrame:
    """Pairs of rows with equal ``keys`` at most ``miles`` apart, where ``right.at`` is in ``left.since`` to ``left.until``.

    Both sides have ``latitude`` and ``longitude``; times are whole numbers.  A left row is copied to each ``slot`` of time
    that its period touches, so ``slot`` should be about as long as that period or twice as long.  Returns all columns of
    both sides but the coordinates of the right one.
    """
    reach = math.degrees(miles / EARTH_RADIUS_MILES) * 1.000001 + 1e-8
    height = 3 * reach
    latitude, longitude, around = F.col("latitude"), F.col("longitude") + 180, _cells_around(F.col("_band"), height)
    aside = F.when(F.abs(latitude) + reach < 90, F.degrees(F.asin(F.least(
        F.lit(1.0), F.lit(math.sin(math.radians(reach))) / F.cos(F.radians(latitude)))))).otherwise(180.0)
    west, east = F.floor((longitude - aside) / 360 * around), F.floor((longitude + aside) / 360 * around)
    copies = left.withColumn("_band", F.explode(F.sequence(F.floor((latitude - reach) / height), F.floor((latitude + reach) / height))))
    copies = copies.withColumn("_cell", F.explode(F.sequence(west, F.least(east, west + around - 1))))
    copies = copies.withColumn("_cell", F.pmod("_cell", around)).withColumn(
        "_slot", F.explode(F.sequence(F.floor(F.col("since") / slot), F.floor(F.col("until") / slot))))
    band, cell = _cell(F.col("latitude"), F.col("longitude"), height)
    homes = right.withColumns({"_band": band, "_cell": cell, "_slot": F.floor(F.col("at") / slot)}).withColumnsRenamed(
        {"latitude": "_latitude", "longitude": "_longitude"})
    met = copies.join(homes, [*keys, "_band", "_cell", "_slot"])
    apart = haversine_miles(F.col("latitude"), F.col("longitude"), F.col("_latitude"), F.col("_longitude"))
    return met.where(F.col("at").between(F.col("since"), F.col("until")) & (apart <= miles)).drop(
        "_band", "_cell", "_slot", "_latitude", "_longitude")


def chained(links: DataFrame) -> DataFrame:
    """``id`` and ``root``, the smallest id that chains of ``links`` (``a``, ``b``) lead to, for every linked id.

    Each round points all neighbours of an id at the smallest of them, larger ones first, then smaller ones, so chains
    shorten by a factor each time, however long.  Rounds are checkpointed to the shared folder.
    """
    shared_dir(links.sparkSession)
    tied = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("high != low").distinct().checkpoint()
    state = None
    while True:
        ways = tied.union(tied.select("low", "high")).toDF("id", "near")
        least = ways.groupBy("id").agg(F.min("near").alias("root")).withColumn("root", F.least("id", "root"))
        tied = ways.join(least, "id").where("near > id").select(F.col("near").alias("high"), F.col("root").alias("low")).distinct()
        least = tied.groupBy("high").agg(F.min("low").alias("root"))
        lower = tied.join(least, "high").where("low != root").select(F.col("low").alias("high"), F.col("root").alias("low"))
        tied = lower.union(least).distinct().checkpoint()
        reached = tied.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if reached == state:
            return tied.select(F.col("high").alias("id"), F.col("low").alias("root")).union(tied.select("low", "low").distinct())
        state = reached
