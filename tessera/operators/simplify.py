"""Douglas-Peucker simplification of lines held as vertex arrays.

Each line is gathered into one array (lines are bounded in size) and the
recursion runs in an Arrow-batched pandas UDF, one batch of lines at a time;
the kept vertices are exploded back into rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf


def _seg_dist(px, py, ax, ay, bx, by):
    dx, dy = bx - ax, by - ay
    den = dx * dx + dy * dy
    if den == 0:
        return np.hypot(px - ax, py - ay)
    t = np.clip(((px - ax) * dx + (py - ay) * dy) / den, 0.0, 1.0)
    return np.hypot(px - (ax + t * dx), py - (ay + t * dy))


def douglas_peucker(x: np.ndarray, y: np.ndarray, tol: float) -> list[int]:
    """Indices kept by Douglas-Peucker with distance to the segment, first vertex on ties."""
    n = len(x)
    if n <= 2:
        return list(range(n))
    keep = np.zeros(n, dtype=bool)
    keep[0] = keep[-1] = True
    stack = [(0, n - 1)]
    while stack:
        i, j = stack.pop()
        if j - i < 2:
            continue
        d = _seg_dist(x[i + 1:j], y[i + 1:j], x[i], y[i], x[j], y[j])
        k = int(np.argmax(d))
        if d[k] > tol:
            m = i + 1 + k
            keep[m] = True
            stack.append((i, m))
            stack.append((m, j))
    return list(np.nonzero(keep)[0])


def simplify_lines(vertices: DataFrame, keys, tol: float) -> DataFrame:
    """Kept vertices of every line: keys, pos (renumbered from 0), x, y."""
    keys = list(keys)

    @pandas_udf("array<int>")
    def kept(xs: pd.Series, ys: pd.Series) -> pd.Series:
        return pd.Series([douglas_peucker(np.asarray(a, dtype=float), np.asarray(b, dtype=float), tol)
                          for a, b in zip(xs, ys)])

    pts = F.sort_array(F.collect_list(F.struct("pos", "x", "y")))
    lines = vertices.groupBy(*keys).agg(pts.alias("p")).select(
        *keys, F.col("p.x").alias("xs"), F.col("p.y").alias("ys"))
    out = lines.withColumn("k", kept("xs", "ys"))
    return out.select(*keys, F.posexplode("k").alias("pos", "i")).join(
        out.select(*keys, "xs", "ys"), keys).select(
        *keys, F.col("pos").cast("int").alias("pos"), F.get("xs", "i").alias("x"), F.get("ys", "i").alias("y"))
