"""Convex hulls, diameters and widths of point groups.

A hull is computed in two grouped stages.  The points of a group are split
into salted sub-groups of bounded size (a group holding a third of all rows is
split as finely as a small one), each sub-group is reduced to its own hull in
an Arrow-batched ``applyInPandas``, and the union of those partial hulls is
reduced again per group.  Only hull vertices travel to the second stage, so no
task ever holds more than a sub-group's points or a group's partial hulls.

Output conventions: vertices run clockwise from the least vertex (least x, then
least y), without collinear vertices and without a closing repeat.  One
distinct point gives one vertex; collinear points give their two end points.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geometry import no_negative_zero

# Points per salted sub-group in the first hull stage.
SUBGROUP_ROWS = 50_000


def monotone_chain(xy: np.ndarray) -> np.ndarray:
    """Strict convex hull of distinct points, clockwise from the least vertex."""
    if len(xy) == 0:
        return xy.reshape(0, 2)
    order = np.lexsort((xy[:, 1], xy[:, 0]))
    p = xy[order]
    if len(p) <= 2:
        return p

    def half(points):
        out = []
        for q in points:
            while len(out) >= 2:
                o, a = out[-2], out[-1]
                if (a[0] - o[0]) * (q[1] - o[1]) - (a[1] - o[1]) * (q[0] - o[0]) >= 0:
                    out.pop()
                else:
                    break
            out.append(q)
        return out

    # With ">= 0" popping, each half keeps clockwise (right) turns only:
    # walking left to right gives the upper chain, right to left the lower one.
    upper = half(p)
    lower = half(p[::-1])
    hull = upper[:-1] + lower[:-1]
    if not hull:
        hull = [p[0]]
    return np.array(hull)


def _group_cols(group):
    return list(group) if group else []


def _salted(points: DataFrame, group) -> DataFrame:
    """Distinct positions per group with a salt that bounds sub-group size."""
    g = _group_cols(group)
    pts = points.select(*g, no_negative_zero("x").alias("x"), no_negative_zero("y").alias("y")).distinct()
    sizes = pts.groupBy(*g).agg(F.count("*").alias("_n"))
    pts = pts.join(sizes, g)
    n_salt = F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(SUBGROUP_ROWS)))
    return pts.withColumn("_salt", F.pmod(F.xxhash64("x", "y"), n_salt)).drop("_n")


def partial_hull_points(points: DataFrame, group=None) -> DataFrame:
    """First stage: the hull vertices of every salted sub-group (columns group, x, y)."""
    g = _group_cols(group)
    if g:
        pts = _salted(points, g)
    else:
        # A global hull: salt by hash alone so that sub-groups stay bounded.
        pts = (points.select(no_negative_zero("x").alias("x"), no_negative_zero("y").alias("y")).distinct())
        n = max(1, pts.count() // SUBGROUP_ROWS + 1)
        pts = pts.withColumn("_salt", F.pmod(F.xxhash64("x", "y"), F.lit(n)))
    schema = ", ".join([f"{c} {dict(points.dtypes)[c]}" for c in g] + ["x double", "y double"])

    def stage(pdf: pd.DataFrame) -> pd.DataFrame:
        xy = pdf[["x", "y"]].to_numpy(dtype=float)
        h = monotone_chain(xy)
        out = pd.DataFrame({"x": h[:, 0], "y": h[:, 1]})
        for c in g:
            out.insert(len(out.columns) - 2, c, pdf[c].iloc[0])
        return out[[*g, "x", "y"]]

    return pts.groupBy(*g, "_salt").applyInPandas(stage, schema)


def hull_vertices(points: DataFrame, group=None) -> DataFrame:
    """Per group: hull vertices with ``pos`` from 0, clockwise from the least vertex."""
    g = _group_cols(group)
    part = partial_hull_points(points, g)
    schema = ", ".join([f"{c} {dict(points.dtypes)[c]}" for c in g] + ["pos int", "x double", "y double"])

    def final(pdf: pd.DataFrame) -> pd.DataFrame:
        xy = np.unique(pdf[["x", "y"]].to_numpy(dtype=float), axis=0)
        h = monotone_chain(xy)
        out = pd.DataFrame({"pos": np.arange(len(h), dtype=np.int32), "x": h[:, 0], "y": h[:, 1]})
        for i, c in enumerate(g):
            out.insert(i, c, pdf[c].iloc[0])
        return out

    if g:
        return part.groupBy(*g).applyInPandas(final, schema)
    return part.withColumn("_all", F.lit(0)).groupBy("_all").applyInPandas(final, schema)


def _farthest_pairs(h: np.ndarray):
    """All vertex pairs of a hull at the greatest distance (squared distance, pairs)."""
    n = len(h)
    if n < 2:
        return 0.0, []
    best, pairs = -1.0, []
    step = 2048
    for s in range(0, n, step):
        blk = h[s:s + step]
        d2 = (blk[:, None, 0] - h[None, :, 0]) ** 2 + (blk[:, None, 1] - h[None, :, 1]) ** 2
        m = d2.max()
        if m > best:
            best, pairs = m, []
        if m == best:
            ii, jj = np.nonzero(d2 == m)
            pairs.extend((s + i, j) for i, j in zip(ii, jj) if s + i < j)
    return best, pairs


def farthest_position_pairs(points: DataFrame, group=None) -> DataFrame:
    """Per group: every pair of positions at the greatest distance (ax, ay, bx, by, distance).

    The farthest pairs of a point set are pairs of its hull vertices, so only
    the partial hulls reach the final per-group step.  A group with a single
    distinct position gives one pair of that position with itself.
    """
    g = _group_cols(group)
    part = partial_hull_points(points, g)
    schema = ", ".join([f"{c} {dict(points.dtypes)[c]}" for c in g]
                       + ["ax double", "ay double", "bx double", "by double", "distance double"])

    def final(pdf: pd.DataFrame) -> pd.DataFrame:
        xy = np.unique(pdf[["x", "y"]].to_numpy(dtype=float), axis=0)
        h = monotone_chain(xy)
        if len(h) == 1:
            rows = [(h[0, 0], h[0, 1], h[0, 0], h[0, 1], 0.0)]
        else:
            _, pairs = _farthest_pairs(h)
            rows = [(h[i, 0], h[i, 1], h[j, 0], h[j, 1],
                     float(np.hypot(h[i, 0] - h[j, 0], h[i, 1] - h[j, 1]))) for i, j in pairs]
        out = pd.DataFrame(rows, columns=["ax", "ay", "bx", "by", "distance"])
        for i, c in enumerate(g):
            out.insert(i, c, pdf[c].iloc[0])
        return out

    if g:
        return part.groupBy(*g).applyInPandas(final, schema)
    return part.withColumn("_all", F.lit(0)).groupBy("_all").applyInPandas(final, schema)


def _min_width(h: np.ndarray) -> float:
    n = len(h)
    if n < 3:
        return 0.0
    best = np.inf
    for i in range(n):
        a, b = h[i], h[(i + 1) % n]
        ex, ey = b[0] - a[0], b[1] - a[1]
        length = np.hypot(ex, ey)
        if length == 0:
            continue
        d = np.abs(ex * (h[:, 1] - a[1]) - ey * (h[:, 0] - a[0])) / length
        best = min(best, float(d.max()))
    return 0.0 if not np.isfinite(best) else best


def minimum_width(points: DataFrame, group=None) -> DataFrame:
    """Per group: width of the narrowest strip holding all points (0 when collinear)."""
    g = _group_cols(group)
    part = partial_hull_points(points, g)
    schema = ", ".join([f"{c} {dict(points.dtypes)[c]}" for c in g] + ["width double"])

    def final(pdf: pd.DataFrame) -> pd.DataFrame:
        xy = np.unique(pdf[["x", "y"]].to_numpy(dtype=float), axis=0)
        out = pd.DataFrame({"width": [_min_width(monotone_chain(xy))]})
        for i, c in enumerate(g):
            out.insert(i, c, pdf[c].iloc[0])
        return out

    if g:
        return part.groupBy(*g).applyInPandas(final, schema)
    return part.withColumn("_all", F.lit(0)).groupBy("_all").applyInPandas(final, schema)
