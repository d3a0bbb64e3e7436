"""How rectangles relate to polygons, from the signs of orientations alone.

A pair's matrix comes from one aggregate over the polygon's edges.  Where a side of the
rectangle runs inside or outside the polygon is decided just after each point at which that
can change: the side's first corner and polygon vertices on the side.  An edge that crosses a
side between their ends leaves stretches of both kinds.  No cut is computed, so nothing is rounded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geometry import col, cross
from .intervals import interval_pairs

OUTSIDE, INSIDE, ALONG = 0, 1, 2


def _just_after(edge, x, y, upwards: bool) -> tuple[Column, Column]:
    """Aggregates over a polygon's edges: does a ray from just after a point cross an odd number, and does an edge run there?

    Just after means a little to the right of (x, y), or a little above.
    """
    x0, y0, x1, y1, x, y = map(col, (*edge, x, y))
    covers = ((y0 <= y) & (y < y1)) | ((y1 <= y) & (y < y0))
    beside = F.signum(cross(x0, y0, x1, y1, x, y)) * F.signum(y1 - y0)
    if upwards:
        counted = (beside > 0) | ((beside == 0) & ((x1 > x0) == (y1 > y0)) & (x1 != x0))
        along = covers & (x0 == x1) & (x0 == x)
    else:
        counted = beside > 0
        along = (y0 == y1) & (y0 == y) & (F.least(x0, x1) <= x) & (x < F.greatest(x0, x1))
    return F.sum((covers & counted).cast("int")) % 2 == 1, F.max(along)


def _place(odd: str, along: str) -> Column:
    return F.when(F.col(along), ALONG).when(F.col(odd), INSIDE).otherwise(OUTSIDE)


def _with_surroundings(edges: DataFrame, polygon: str) -> DataFrame:
    """Edges with their polygon's bounds and the places just right of and just above their start."""
    ranged = edges.select(polygon, "x0", "y0", "x1", "y1", F.least("y0", "y1").alias("lo"), F.greatest("y0", "y1").alias("hi"))
    starts = edges.select(polygon, "x0", "y0", F.col("y0").alias("lo"), F.col("y0").alias("hi")).distinct()
    sides = ("a_x0", "a_y0", "a_x1", "a_y1")
    right, above = (_just_after(sides, "b_x0", "b_y0", upwards) for upwards in (False, True))
    around = (interval_pairs(ranged, starts, polygon)
              .groupBy(F.col(f"b_{polygon}").alias(polygon), F.col("b_x0").alias("x0"), F.col("b_y0").alias("y0"))
              .agg(right[0].alias("odd_x"), right[1].alias("along_x"), above[0].alias("odd_y"), above[1].alias("along_y"))
              .select(polygon, "x0", "y0", _place("odd_x", "along_x").alias("right"), _place("odd_y", "along_y").alias("above")))
    whole = Window.partitionBy(polygon)
    bounds = {"xmin": F.min(F.least("x0", "x1")), "ymin": F.min("lo"), "xmax": F.max(F.greatest("x0", "x1")), "ymax": F.max("hi")}
    return ranged.withColumns({k: v.over(whole) for k, v in bounds.items()}).join(around, [polygon, "x0", "y0"]).withColumn("plane", F.lit(0))


def rectangle_relations(rects: DataFrame, edges: DataFrame, key: str, polygon: str) -> DataFrame:
    """``key, polygon, matrix``: the DE-9IM matrix of every rectangle and valid polygon that share a point.

    ``rects`` has a unique ``key`` and xmin, ymin, xmax, ymax of positive extent; ``edges``
    has the ``polygon`` id, x0, y0, x1 and y1 of all its rings.
    """
    boxes = rects.select(key, "xmin", "ymin", "xmax", "ymax", F.lit(0).alias("plane"), F.col("ymin").alias("lo"), F.col("ymax").alias("hi"))
    edge = ("a_x0", "a_y0", "a_x1", "a_y1")
    x0, y0, x1, y1 = map(F.col, edge)
    left, low, right, high = (F.col(f"b_{c}") for c in ("xmin", "ymin", "xmax", "ymax"))
    least_x, most_x, least_y, most_y = F.least(x0, x1), F.greatest(x0, x1), F.col("a_lo"), F.col("a_hi")
    # Edges to the left of a rectangle neither meet it nor a ray to the right.
    pairs = interval_pairs(_with_surroundings(edges, polygon), boxes, "plane").filter((most_x >= left) & (F.col("a_xmin") <= right))
    corners = {"ll": (left, low), "lr": (right, low), "ul": (left, high), "ur": (right, high)}
    pairs = pairs.withColumns({c: F.signum(cross(*edge, *at)) for c, at in corners.items()})
    enters = (least_x < right) & (most_x > left) & (least_y < high) & (most_y > low) & (F.least(*corners) < 0) & (F.greatest(*corners) > 0)
    meets = (least_x <= right) & (F.least(*corners) <= 0) & (F.greatest(*corners) >= 0)
    within = (least_x > left) & (most_x < right) & (least_y > low) & (most_y < high)
    shares = (((y0 == y1) & y0.isin(low, high) & (least_x < right) & (most_x > left))
              | ((x0 == x1) & x0.isin(left, right) & (least_y < high) & (most_y > low)))
    spans_y, spans_x = (lambda c: (least_y < c) & (c < most_y)), (lambda c: (least_x < c) & (c < most_x))
    crosses = ((spans_y(low) & (F.col("ll") * F.col("lr") < 0)) | (spans_y(high) & (F.col("ul") * F.col("ur") < 0))
               | (spans_x(left) & (F.col("ll") * F.col("ul") < 0)) | (spans_x(right) & (F.col("lr") * F.col("ur") < 0)))
    on_level = y0.isin(low, high) & (left <= x0) & (x0 < right)
    on_upright = x0.isin(left, right) & (low <= y0) & (y0 < high)
    runs = lambda place: F.max(crosses | (on_level & (F.col("a_right") == place)) | (on_upright & (F.col("a_above") == place)))
    first = {"bottom": (left, low, False), "left": (left, low, True), "top": (left, high, False), "right": (right, low, True)}
    starts = {side: _just_after(edge, *at) for side, at in first.items()}
    found = pairs.groupBy(F.col(f"b_{key}").alias(key), F.col(f"a_{polygon}").alias(polygon)).agg(
        F.max(enters).alias("enters"), F.max(meets & ~within).alias("touches"), F.max(shares).alias("shares"),
        runs(INSIDE).alias("inside"), runs(OUTSIDE).alias("outside"),
        F.max((F.col("a_xmin") < left) | (F.col("a_ymin") < low) | (F.col("a_xmax") > right) | (F.col("a_ymax") > high)).alias("beyond"),
        *[odd.alias(f"odd_{side}") for side, (odd, _) in starts.items()], *[along.alias(f"along_{side}") for side, (_, along) in starts.items()])
    begins = lambda place: [_place(f"odd_{side}", f"along_{side}") == place for side in first]
    any_of = lambda flags: F.greatest(*flags)
    # Just after the lower left corner lies the rectangle's own inside, which is all alike when no edge enters.
    covered = F.col("odd_bottom")
    flag = lambda on, dimension: F.when(on, dimension).otherwise("F")
    matrix = F.concat(
        flag(F.col("enters") | covered, "2"), flag(F.col("enters"), "1"), flag(F.col("enters") | ~covered, "2"),
        flag(any_of([F.col("inside"), *begins(INSIDE)]), "1"), F.when(F.col("shares"), "1").otherwise(flag(F.col("touches"), "0")),
        flag(any_of([F.col("outside"), *begins(OUTSIDE)]), "1"), flag(F.col("beyond"), "2"), flag(F.col("beyond"), "1"), F.lit("2"))
    return found.select(key, polygon, matrix.alias("matrix")).filter(~F.col("matrix").rlike("^FF.FF"))
