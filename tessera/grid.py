"""Multi-level uniform grid: turns "boxes that meet" into equi-joins.

Spark has no spatial join strategy; a theta join on box overlap plans as a
broadcast nested loop or a cartesian product.  Here each box is given a grid
level (the finest level where it spans at most ``FANOUT`` cells per axis) and
exploded into the cells it overlaps.  Two boxes are paired on the level
``greatest(level_a, level_b)`` and on the cell, so the join is a hash or
sort-merge equi-join whose partitions AQE can split when one cell is hot.

A pair of boxes is emitted only in the cell holding the lower-left corner of
their intersection (the reference-point method), so no ``distinct`` is needed.
Large boxes go to coarser levels instead of exploding into many fine cells, so
one box covering the whole plane costs a handful of rows, not millions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FANOUT = 8          # most cells per axis a box may span at its own level
LEVEL_RATIO = 8     # cell size ratio between consecutive levels


def _cell_size(cell: float, level) -> F.Column:
    return F.lit(float(cell)) * F.pow(F.lit(float(LEVEL_RATIO)), level.cast("double"))


def level_of(span, cell: float, fanout: int, ratio: int) -> F.Column:
    """Least level whose cells, ``ratio`` times larger each, cover a span with at most ``fanout`` of them."""
    most = (fanout - 1) * float(cell)
    return F.when(span <= most, F.lit(0)).otherwise(F.ceil(F.log(float(ratio), span / most)).cast("int"))


@dataclass(frozen=True)
class Grid:
    """Base cell size, and the range that finite coordinates lie in."""

    cell: float
    low: float
    high: float

    def level(self, xmin, ymin, xmax, ymax) -> F.Column:
        """Finest level at which the box spans at most FANOUT cells per axis."""
        x0, y0, x1, y1 = map(self.clamped, (xmin, ymin, xmax, ymax))
        return level_of(F.greatest(x1 - x0, y1 - y0), self.cell, FANOUT, LEVEL_RATIO)

    def clamped(self, c) -> F.Column:
        """A coordinate moved into the range; boxes that meet still meet, and infinite ones get finite cells."""
        return F.least(F.greatest(c, F.lit(self.low)), F.lit(self.high))

    def index(self, c, size) -> F.Column:
        """Cell that a coordinate lies in, for cells of a size."""
        return F.floor(self.clamped(c) / size)


def plan_grid(*sides, cell: float | None = None) -> Grid:
    """Grid for boxes with xmin, ymin, xmax, ymax: cells of twice the median extent.

    One aggregate per side.  Boxes of zero extent (points) do not vote, and cells are
    no smaller than 1/4096 of the stretch that holds the middle nine tenths of the
    boxes, so a few far boxes leave the cells as they are.
    """
    sizes, spans, lows, highs = [], [], [], []
    for df in sides:
        finite = [F.when(F.abs(c) < math.inf, F.col(c)) for c in ("xmin", "ymin", "xmax", "ymax")]
        ext = F.greatest(finite[2] - finite[0], finite[3] - finite[1])
        middle = F.array(F.lit(0.05), F.lit(0.95))
        row = df.agg(
            F.percentile_approx(F.when(ext > 0, ext), 0.5, 1000).alias("extent"),
            F.percentile_approx(finite[0], middle, 1000).alias("x"), F.percentile_approx(finite[1], middle, 1000).alias("y"),
            F.least(*map(F.min, finite)).alias("low"), F.greatest(*map(F.max, finite)).alias("high")).first()
        if row["low"] is not None:
            lows.append(row["low"])
            highs.append(row["high"])
        if row["extent"] is not None:
            sizes.append(row["extent"])
        spans += [q[1] - q[0] for q in (row["x"], row["y"]) if q]
    low, high = min(lows, default=0.0), max(highs, default=0.0)
    if cell is None:
        cell = max(2 * min(sizes, default=0.0), max(spans, default=0.0) / 4096)
    if not (math.isfinite(cell) and cell > 0):
        cell = 1.0
    return Grid(float(cell), float(low), float(high))


def _levels_present(df: DataFrame) -> list[int]:
    return sorted(r[0] for r in df.select("_lvl").distinct().collect())


def _explode(df: DataFrame, prefix: str, grid: Grid, other_levels: list[int]) -> DataFrame:
    """Rows per (level, cell): own level, plus the other side's coarser levels."""
    lvl = F.col("_lvl")
    higher = F.filter(F.array(*[F.lit(k) for k in other_levels]) if other_levels
                      else F.array().cast("array<int>"), lambda k: k > lvl)
    df = df.withColumn("_g", F.explode(F.array_union(F.array(lvl), higher)))
    size = _cell_size(grid.cell, F.col("_g"))
    xs = F.sequence(grid.index(F.col(f"{prefix}xmin"), size), grid.index(F.col(f"{prefix}xmax"), size))
    ys = F.sequence(grid.index(F.col(f"{prefix}ymin"), size), grid.index(F.col(f"{prefix}ymax"), size))
    df = df.withColumn("_cx", F.explode(xs)).withColumn("_cy", F.explode(ys))
    return df.withColumnRenamed("_lvl", f"{prefix}_lvl")


def box_pairs(a: DataFrame, b: DataFrame, cell: float | None = None, pad: float = 0.0, on=()) -> DataFrame:
    """All pairs (row of ``a``, row of ``b``) whose closed boxes meet.

    ``a`` must carry columns ``a_xmin, a_ymin, a_xmax, a_ymax`` and ``b`` the
    same with prefix ``b_``; other columns must not collide.  ``pad`` widens
    ``a``'s boxes on all sides (for distance joins).  ``on`` lists extra
    ``(a_column, b_column)`` equalities that become join keys, such as the id
    of the shape both boxes belong to.  The result has every column of both
    sides and no helper columns.
    """
    a_cols, b_cols = a.columns, b.columns
    if pad:
        a = a.withColumns({
            "_pxmin": F.col("a_xmin") - pad, "_pymin": F.col("a_ymin") - pad,
            "_pxmax": F.col("a_xmax") + pad, "_pymax": F.col("a_ymax") + pad,
        })
        ab = ("_pxmin", "_pymin", "_pxmax", "_pymax")
    else:
        ab = ("a_xmin", "a_ymin", "a_xmax", "a_ymax")
    grid = plan_grid(
        a.select(*[F.col(c).alias(n) for c, n in zip(ab, ("xmin", "ymin", "xmax", "ymax"))]),
        b.select(*[F.col(f"b_{n}").alias(n) for n in ("xmin", "ymin", "xmax", "ymax")]), cell=cell)
    a = a.withColumn("_lvl", grid.level(*[F.col(c) for c in ab]))
    b = b.withColumn("_lvl", grid.level(*[F.col(f"b_{n}") for n in ("xmin", "ymin", "xmax", "ymax")]))
    a_levels, b_levels = _levels_present(a), _levels_present(b)
    if pad:
        a = a.withColumns({"_qxmin": F.col(ab[0]), "_qymin": F.col(ab[1]),
                           "_qxmax": F.col(ab[2]), "_qymax": F.col(ab[3])})
        ea = _explode(a.withColumnsRenamed({"_qxmin": "q_xmin", "_qymin": "q_ymin",
                                            "_qxmax": "q_xmax", "_qymax": "q_ymax"}), "q_", grid, b_levels)
        ea = ea.withColumnRenamed("q__lvl", "a__lvl")
        axmin, aymin, axmax, aymax = "q_xmin", "q_ymin", "q_xmax", "q_ymax"
    else:
        ea = _explode(a, "a_", grid, b_levels)
        axmin, aymin, axmax, aymax = "a_xmin", "a_ymin", "a_xmax", "a_ymax"
    eb = _explode(b, "b_", grid, a_levels)
    ea = ea.withColumnsRenamed({"_g": "_ga", "_cx": "_cxa", "_cy": "_cya"})
    size = _cell_size(grid.cell, F.col("_ga"))
    cond = (
        (F.col("_ga") == F.col("_g")) & (F.col("_cxa") == F.col("_cx")) & (F.col("_cya") == F.col("_cy"))
        & (F.col("_ga") == F.greatest(F.col("a__lvl"), F.col("b__lvl")))
        & (F.col(axmin) <= F.col("b_xmax")) & (F.col("b_xmin") <= F.col(axmax))
        & (F.col(aymin) <= F.col("b_ymax")) & (F.col("b_ymin") <= F.col(aymax))
        & (grid.index(F.greatest(F.col(axmin), F.col("b_xmin")), size) == F.col("_cx"))
        & (grid.index(F.greatest(F.col(aymin), F.col("b_ymin")), size) == F.col("_cy"))
    )
    for ac, bc in on:
        cond = cond & (F.col(ac) == F.col(bc))
    return ea.join(eb, cond, "inner").select(*a_cols, *b_cols)
