"""Snap rounding: lines noded on a fixed grid, decided in whole numbers.

Vertices move to their nearest grid point.  A grid point is hot when a vertex lies there
or two segments cross inside its cell, the square of one grid step around it without its
right and upper sides.  Every segment is bent through all hot points whose cells it meets;
the resulting edges meet only at their ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geometry import cross
from ..grid import box_pairs
from ..session import cut_lineage

ENDS = ["x0", "y0", "x1", "y1"]


def _boxed(segs: DataFrame, p: str) -> DataFrame:
    bounds = {"xmin": F.least("x0", "x1"), "ymin": F.least("y0", "y1"), "xmax": F.greatest("x0", "x1"), "ymax": F.greatest("y0", "y1")}
    return segs.select(*[F.col(c).alias(f"{p}_{c}") for c in ENDS], *[b.cast("double").alias(f"{p}_{n}") for n, b in bounds.items()])


def crossing_cells(segs: DataFrame) -> DataFrame:
    """``x, y`` of the grid points whose cells hold a point where two segments cross."""
    a, b = ([f"{p}_{c}" for c in ENDS] for p in "ab")
    apart = lambda s, t: F.signum(cross(*s, *t[:2])) * F.signum(cross(*s, *t[2:])) < 0
    pairs = box_pairs(_boxed(segs, "a"), _boxed(segs, "b")).filter((F.struct(*a) < F.struct(*b)) & apart(a, b) & apart(b, a))
    # Segment a is crossed after the fraction part / whole of its length.  The least whole keeps
    # pairs that the filter has yet to drop from dividing by zero.
    before, after = cross(*b, *a[:2]), cross(*b, *a[2:])
    pairs = pairs.withColumns({"part": F.abs(before), "whole": F.greatest(F.abs(before - after), F.lit(1))})
    nearest = "{0}0 + (t - pmod(t, 2 * whole)) div (2 * whole)"
    for c in ("x", "y"):
        pairs = (pairs.withColumn("t", F.expr(f"2 * (a_{c}1 - a_{c}0) * part + whole"))
                 .withColumn(c, F.expr(nearest.format(f"a_{c}"))))
    return pairs.select("x", "y")


def _bent(segs: DataFrame, hot: DataFrame) -> DataFrame:
    """Each segment's edges between consecutive hot points, as the segment and ``p``, ``q``."""
    points = hot.select(F.col("x").alias("b_x"), F.col("y").alias("b_y"), *[
        F.col(n[0]).cast("double").alias(f"b_{n}") for n in ("xmin", "ymin", "xmax", "ymax")])
    # Twice the coordinates, so that the corners of cells are whole numbers too.
    seg = [2 * F.col(f"a_{c}") for c in ENDS]
    left, right, low, high = 2 * F.col("b_x") - 1, 2 * F.col("b_x") + 1, 2 * F.col("b_y") - 1, 2 * F.col("b_y") + 1
    corner = cross(*seg, left, low)
    others = [cross(*seg, right, low), cross(*seg, left, high), cross(*seg, right, high)]
    beside = ((F.greatest(seg[0], seg[2]) >= left) & (F.least(seg[0], seg[2]) < right)
              & (F.greatest(seg[1], seg[3]) >= low) & (F.least(seg[1], seg[3]) < high))
    # A line that only touches a cell belongs to it at the lower left corner alone.
    met = beside & ((corner == 0) | ((F.least(corner, *others) < 0) & (F.greatest(corner, *others) > 0)))
    hits = box_pairs(_boxed(segs, "a"), points, pad=0.5).filter(met)
    along = F.signum(F.col("a_x1") - F.col("a_x0")) * F.col("b_x") + F.signum(F.col("a_y1") - F.col("a_y0")) * F.col("b_y")
    order = Window.partitionBy(*[f"a_{c}" for c in ENDS]).orderBy(along)
    here = F.struct(F.col("b_x").alias("x"), F.col("b_y").alias("y"))
    return hits.select(*[F.col(f"a_{c}").alias(c) for c in ENDS], here.alias("p"), F.lead(here).over(order).alias("q")).filter("q is not null")


def snap_round(vertices: DataFrame, line_key, grid: float) -> DataFrame:
    """``x0, y0, x1, y1, lines``: the distinct edges of the rounded lines and how many lines use each.

    ``vertices`` has the ``line_key`` columns, pos, x and y.  Equal segments are worked on once.
    """
    k = list(line_key)
    v = vertices.select(*k, "pos", *[F.floor(F.col(c) / grid + 0.5).alias(c) for c in ("x", "y")])
    order = Window.partitionBy(*k).orderBy("pos")
    here = F.struct("x", "y")
    steps = v.select(*k, here.alias("p"), F.lead(here).over(order).alias("q")).filter("p != q")
    lesser, greater = F.least("p", "q"), F.greatest("p", "q")
    used = cut_lineage(steps.select(*k, lesser["x"].alias("x0"), lesser["y"].alias("y0"), greater["x"].alias("x1"), greater["y"].alias("y1")).distinct())
    segs = used.select(*ENDS).distinct()
    hot = v.select("x", "y").unionByName(crossing_cells(segs)).distinct()
    edges = _bent(segs, hot).join(used, ENDS).select(*k, F.least("p", "q").alias("p"), F.greatest("p", "q").alias("q")).distinct()
    return edges.groupBy("p", "q").agg(F.count("*").alias("lines")).select(
        *[(F.col(c) * F.lit(float(grid))).alias(n) for c, n in zip(("p.x", "p.y", "q.x", "q.y"), ENDS)], "lines")
