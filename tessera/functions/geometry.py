"""Planar geometry as Spark Column expressions.

All helpers build built-in expressions (no Python UDFs), so they run inside
whole-stage codegen.  Arguments are Columns or column names.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def no_negative_zero(c) -> Column:
    """-0.0 becomes 0.0 so that equal positions group together."""
    return col(c) + F.lit(0.0)


def cross(ax, ay, bx, by, cx, cy) -> Column:
    """Cross product (b - a) x (c - a): positive when a, b, c turn counter-clockwise."""
    ax, ay, bx, by, cx, cy = map(col, (ax, ay, bx, by, cx, cy))
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)


def dist(ax, ay, bx, by) -> Column:
    ax, ay, bx, by = map(col, (ax, ay, bx, by))
    return F.sqrt((bx - ax) * (bx - ax) + (by - ay) * (by - ay))


def segment_param(px, py, x0, y0, x1, y1) -> Column:
    """Parameter in [0, 1] of the point of segment (x0,y0)-(x1,y1) nearest (px, py).

    A zero-length segment gives 0.
    """
    px, py, x0, y0, x1, y1 = map(col, (px, py, x0, y0, x1, y1))
    dx, dy = x1 - x0, y1 - y0
    den = dx * dx + dy * dy
    t = F.try_divide((px - x0) * dx + (py - y0) * dy, den)
    return F.when(den > 0, F.least(F.lit(1.0), F.greatest(F.lit(0.0), t))).otherwise(F.lit(0.0))


def lerp(a, b, t) -> Column:
    a, b, t = map(col, (a, b, t))
    return a + (b - a) * t
