"""Which area's outline encloses a point, without comparing every point with every area.

The extent of all outlines is divided into a grid.  A cell keeps, for each area near it, only the edges
that a line from one of its points eastwards can cross.  A point looks up its own cell and counts
crossings: an odd number means that the area encloses it.  The cells are a small lookup, so the points are
not shuffled and a busy building costs no more than any other rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areametrics.operators.lookups import BROADCAST_MAX_ROWS

#: Cells along each side of the grid.
GRID = 64


def _finite(c: Column) -> Column:
    return c.isNotNull() & (F.abs(c) < float("inf"))  # NaN counts as greater than infinity


def outline_edges(boundaries: DataFrame, key: str = "zip", boundary: str = "boundary") -> DataFrame:
    """One row per edge of each outline that is not level: ``area``, ``outline``, its western end ``west`` and ``x1 y1 x2 y2``.

    An outline that is NULL or has a corner without finite coordinates has no edges; repeated
    outlines of an area count once.
    """
    corners = F.col("corners")
    whole = boundaries.select(F.col(key).alias("area"), F.col(boundary).alias("corners")).where(
        F.forall(corners, lambda c: _finite(c["longitude"]) & _finite(c["latitude"])) & (F.size(corners) > 0))
    following = F.concat(F.slice(corners, 2, F.size(corners)), F.slice(corners, 1, 1))
    edges = F.zip_with(corners, following, lambda a, b: F.struct(
        a["longitude"].alias("x1"), a["latitude"].alias("y1"), b["longitude"].alias("x2"), b["latitude"].alias("y2")))
    return (whole.select("area", F.xxhash64("corners").alias("outline"), "corners").dropDuplicates(["area", "outline"])
            .select("area", "outline", F.array_min(F.transform("corners", lambda c: c["longitude"])).alias("west"),
                    F.explode(edges).alias("e"))
            .select("area", "outline", "west", "e.*").where("y1 != y2"))


def enclosing_area(points: DataFrame, boundaries: DataFrame, name: str = "zip", lon: str = "longitude",
                   lat: str = "latitude", key: str = "zip", boundary: str = "boundary") -> DataFrame:
    """``points`` with ``name``: the smallest ``key`` whose outline encloses the point, else NULL.

    Longitude and latitude count as plane coordinates.  Points without finite coordinates lie in no area.
    """
    edges = outline_edges(boundaries, key, boundary)
    extent = edges.agg(F.min("west").alias("x"), F.max(F.greatest("x1", "x2")).alias("x_end"),
                       F.min(F.least("y1", "y2")).alias("y"), F.max(F.greatest("y1", "y2")).alias("y_end")).first()
    if extent["x"] is None:
        return points.withColumn(name, F.lit(None).cast(boundaries.schema[key].dataType))
    width = max((extent["x_end"] - extent["x"]) / GRID, 1e-9)
    height = max((extent["y_end"] - extent["y"]) / GRID, 1e-9)

    def column_of(x: Column) -> Column:
        return F.floor((x - F.lit(extent["x"])) / F.lit(width))

    def row_of(y: Column) -> Column:
        return F.floor((y - F.lit(extent["y"])) / F.lit(height))

    placed = (edges
              .withColumn("_row", F.explode(F.sequence(row_of(F.least("y1", "y2")), row_of(F.greatest("y1", "y2")))))
              .withColumn("_column", F.explode(F.sequence(column_of(F.col("west")), column_of(F.greatest("x1", "x2"))))))
    cells = (placed.groupBy("_row", "_column", "area", "outline")
             .agg(F.collect_list(F.struct("x1", "y1", "x2", "y2")).alias("edges"))
             .groupBy("_row", "_column").agg(F.array_sort(F.collect_list(F.struct("area", "outline", "edges"))).alias("_areas")))
    if placed.limit(BROADCAST_MAX_ROWS + 1).count() <= BROADCAST_MAX_ROWS:
        cells = F.broadcast(cells)
    x, y = F.col(lon), F.col(lat)

    def crossed(e: Column) -> Column:
        return ((e["y1"] > y) != (e["y2"] > y)) & (
            x < e["x1"] + (e["x2"] - e["x1"]) * (y - e["y1"]) / (e["y2"] - e["y1"]))

    around = F.filter("_areas", lambda a: F.size(F.filter(a["edges"], crossed)) % 2 == 1)
    located = points.withColumns({"_row": F.when(_finite(x) & _finite(y), row_of(y)),
                                  "_column": F.when(_finite(x) & _finite(y), column_of(x))})
    return (located.join(cells, ["_row", "_column"], "left")
            .withColumn(name, F.try_element_at(around, F.lit(1))["area"])
            .select(*[F.col(f"`{c}`") for c in points.columns if c != name], name))
