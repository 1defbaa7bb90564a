"""Nearest points between two large sets, found on ever finer grids."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Each grid has cells of an eighth of the side of the one before.
HALVINGS = 3


def _parts(points: DataFrame, name: str, bits: int) -> DataFrame:
    """The occupied cells of a grid, at most 64 for each cell of the next coarser one."""
    cell = lambda b: F.struct(F.shiftright("x", b).alias("x"), F.shiftright("y", b).alias("y"))
    return points.groupBy(cell(bits + HALVINGS).alias(name)).agg(F.collect_set(cell(bits)).alias(f"{name}_parts"))


def _closest_cells(cell: Column, others: Column, side: int) -> Column:
    """The cells that can hold the nearest point of some point in `cell`.

    Nothing in a cell is farther away than its far corner, so cells that begin beyond the closest far corner are out.
    """

    def squared(other: Column, reach) -> Column:
        x, y = (reach(F.abs(other[axis] - cell[axis]) * side) for axis in ("x", "y"))
        return x * x + y * y

    far = F.array_min(F.transform(others, lambda o: squared(o, lambda gap: gap + side - 1)))
    # The one-element array names the limit, so that it is computed once and not for every cell.
    near = lambda limit: F.filter(others, lambda o: squared(o, lambda gap: F.greatest(gap - side + 1, F.lit(0))) <= limit)
    return F.flatten(F.transform(F.array(far), near))


def nearest_points(asked: DataFrame, known: DataFrame) -> DataFrame:
    """All known points at the smallest distance of each asked point: x, y, near (array of x, y), squared (distance).

    Both sides hold distinct points with whole coordinates x and y, less than 2^30 apart. Without known points
    there is no row.

    Both sides descend together from one cell that holds everything to cells of single points. A cell of asked points
    keeps only the cells of known points that can still be nearest, so neither a crowd nor a long way to it makes
    a point meet all others. The cells' rows are joined by key, and a cell that many look at is a skewed key of
    narrow rows, which adaptive execution splits.
    """
    spark = asked.sparkSession
    corners = [f(axis) for axis in ("x", "y") for f in (F.min, F.max)]
    west, east, south, north = (v or 0 for v in asked.unionByName(known).agg(*corners).first())
    shifted = lambda points: points.select((F.col("x") - west).alias("x"), (F.col("y") - south).alias("y"))
    asked, known = shifted(asked), shifted(known)
    levels = max(1, -(-max(east - west, north - south).bit_length() // HALVINGS))
    # Cell (0, 0), from a column: with literals the first joins would lose their keys.
    everything = F.struct(F.col("id").alias("x"), F.col("id").alias("y"))

    def descend(found: DataFrame, level: int) -> DataFrame:
        bits = level * HALVINGS
        opened = found.select("cell", F.explode("others").alias("other")).join(_parts(known, "other", bits), "other")
        others = opened.groupBy("cell").agg(F.flatten(F.collect_list("other_parts")).alias("others"))
        deeper = others.join(_parts(asked, "cell", bits), "cell").select(F.explode("cell_parts").alias("cell"), "others")
        return deeper.select("cell", _closest_cells(F.col("cell"), F.col("others"), 1 << bits).alias("others"))

    found = reduce(descend, reversed(range(levels)), spark.range(1).select(everything.alias("cell"), F.array(everything).alias("others")))
    gap = lambda axis: F.col("others")[0][axis] - F.col("cell")[axis]
    return found.select(
        (F.col("cell.x") + west).alias("x"),
        (F.col("cell.y") + south).alias("y"),
        F.transform("others", lambda o: F.struct((o["x"] + west).alias("x"), (o["y"] + south).alias("y"))).alias("near"),
        (gap("x") * gap("x") + gap("y") * gap("y")).alias("squared"),
    )
