"""Rectangle operators: range query, containment and intersection joins.

Rectangles are rows with normalised bounds ``xmin, ymin, xmax, ymax`` (all
closed).  The range query is four comparisons on stored columns, so when the
rectangles come from parquet with stored bounds the window reaches the scan as
pushed filters.  The joins go through :func:`tessera.grid.box_pairs`, which
turns the overlap test into an equi-join on grid cells.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..grid import box_pairs


def normalise_window(x1: float, y1: float, x2: float, y2: float) -> tuple[float, float, float, float]:
    """Window given by two opposite corners in any order, as (xmin, ymin, xmax, ymax)."""
    return min(x1, x2), min(y1, y2), max(x1, x2), max(y1, y2)


def inside_window(window, prefix: str = "") -> F.Column:
    """Closed containment of a box in a window: shared edges count as inside."""
    wx0, wy0, wx1, wy1 = normalise_window(*window)
    return ((F.col(f"{prefix}xmin") >= F.lit(wx0)) & (F.col(f"{prefix}xmax") <= F.lit(wx1))
            & (F.col(f"{prefix}ymin") >= F.lit(wy0)) & (F.col(f"{prefix}ymax") <= F.lit(wy1)))


def range_query(rects: DataFrame, window) -> DataFrame:
    """Rectangles lying wholly inside ``window`` (two corners, any order)."""
    return rects.filter(inside_window(window))


def _prefixed(df: DataFrame, prefix: str, keep) -> DataFrame:
    return df.select(*[F.col(c).alias(f"{prefix}{c}") for c in keep])


def intersecting_pairs(a: DataFrame, b: DataFrame, a_keep, b_keep, cell=None) -> DataFrame:
    """Pairs of rectangles that share at least one point (touching counts).

    ``a_keep``/``b_keep`` list the columns carried from each side; the result
    has them prefixed ``a_`` and ``b_`` together with both sides' bounds.
    """
    box = ["xmin", "ymin", "xmax", "ymax"]
    pa = _prefixed(a, "a_", list(dict.fromkeys([*a_keep, *box])))
    pb = _prefixed(b, "b_", list(dict.fromkeys([*b_keep, *box])))
    return box_pairs(pa, pb, cell=cell)


def containment_pairs(inner: DataFrame, outer: DataFrame, a_keep, b_keep, cell=None) -> DataFrame:
    """Pairs where ``outer``'s closed bounds contain ``inner``'s (prefixes a_ inner, b_ outer)."""
    pairs = intersecting_pairs(inner, outer, a_keep, b_keep, cell=cell)
    return pairs.filter(
        (F.col("a_xmin") >= F.col("b_xmin")) & (F.col("a_xmax") <= F.col("b_xmax"))
        & (F.col("a_ymin") >= F.col("b_ymin")) & (F.col("a_ymax") <= F.col("b_ymax")))


def touch_only(prefix_a: str = "a_", prefix_b: str = "b_") -> F.Column:
    """True when two meeting boxes share only boundary points."""
    a, b = prefix_a, prefix_b
    return ((F.col(f"{a}xmin") == F.col(f"{b}xmax")) | (F.col(f"{b}xmin") == F.col(f"{a}xmax"))
            | (F.col(f"{a}ymin") == F.col(f"{b}ymax")) | (F.col(f"{b}ymin") == F.col(f"{a}ymax")))


def rectangle_rings(rects: DataFrame, keep) -> DataFrame:
    """Closed five-vertex ring of each rectangle in its written corner order.

    Vertices (x1,y1), (x2,y1), (x2,y2), (x1,y2), (x1,y1) as rows with ``pos``;
    zero-area rectangles keep their repeated vertices.
    """
    ring = F.array(
        F.struct(F.col("x1").alias("x"), F.col("y1").alias("y")),
        F.struct(F.col("x2").alias("x"), F.col("y1").alias("y")),
        F.struct(F.col("x2").alias("x"), F.col("y2").alias("y")),
        F.struct(F.col("x1").alias("x"), F.col("y2").alias("y")),
        F.struct(F.col("x1").alias("x"), F.col("y1").alias("y")),
    )
    return (rects.select(*keep, F.posexplode(ring).alias("pos", "v"))
            .select(*keep, F.col("pos").cast("int").alias("pos"), F.col("v.x").alias("x"), F.col("v.y").alias("y")))


def inscribed_shapes(rects: DataFrame, key: str, steps: int = 100) -> DataFrame:
    """``key, shape, pos, x, y`` of three shapes for each rectangle of positive extent.

    ``ellipse`` is a closed ring of ``steps`` vertices, ``arc`` an open line of as many over
    its first quarter, and ``rectangle`` the outline with each side in ``steps`` / 4 parts.
    """
    turns = {"ellipse": (F.col("pos") % steps) * (2 * math.pi / steps), "arc": F.col("pos") * (math.pi / 2 / (steps - 1))}
    angle = F.when(F.col("shape") == "ellipse", turns["ellipse"]).otherwise(turns["arc"])
    width, height = F.col("xmax") - F.col("xmin"), F.col("ymax") - F.col("ymin")
    side, share = F.floor((F.col("pos") % steps) / (steps / 4)), (F.col("pos") % (steps // 4)) / (steps / 4)
    outline_x = F.when(side == 0, F.col("xmin") + width * share).when(side == 1, F.col("xmax")).when(
        side == 2, F.col("xmax") - width * share).otherwise(F.col("xmin"))
    outline_y = F.when(side == 0, F.col("ymin")).when(side == 1, F.col("ymin") + height * share).when(
        side == 2, F.col("ymax")).otherwise(F.col("ymax") - height * share)
    straight = F.col("shape") == "rectangle"
    return (rects.withColumn("shape", F.explode(F.array(*map(F.lit, ("ellipse", "arc", "rectangle")))))
            .withColumn("pos", F.explode(F.sequence(F.lit(0), F.when(F.col("shape") == "arc", steps - 1).otherwise(steps))))
            .select(key, "shape", "pos",
                    F.when(straight, outline_x).otherwise((F.col("xmin") + F.col("xmax")) / 2 + width / 2 * F.cos(angle)).alias("x"),
                    F.when(straight, outline_y).otherwise((F.col("ymin") + F.col("ymax")) / 2 + height / 2 * F.sin(angle)).alias("y")))
