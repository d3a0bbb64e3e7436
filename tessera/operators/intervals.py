"""Overlap joins of 1-D intervals on a multi-level bin grid.

Intervals ``[lo, hi]`` on the same key are paired when they overlap or touch.
Like the 2-D grid, each interval is given the finest level at which it spans
at most FANOUT bins; pairs meet on the coarser of their two levels and are
kept only in the bin holding ``greatest(lo_a, lo_b)``, so each pair appears
once and the join is an equi-join on (key, level, bin).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..grid import level_of

FANOUT = 8
RATIO = 8


def interval_pairs(a: DataFrame, b: DataFrame, key: str, size: float | None = None) -> DataFrame:
    """Pairs of rows (columns prefixed a_ and b_) on equal ``key`` whose intervals meet.

    Each side has ``key``, ``lo``, ``hi`` and any other columns, which come back
    prefixed.
    """
    if size is None:
        r = a.agg(F.percentile_approx(F.col("hi") - F.col("lo"), 0.5, 1000)).first()[0]
        size = max(float(r or 1.0), 1e-9) * 2
    level = level_of(F.col("hi") - F.col("lo"), size, FANOUT, RATIO)
    levels = sorted({x[0] for df in (a, b) for x in df.select(level).distinct().collect()})

    def explode(df, p):
        df = df.withColumn("_lvl", level)
        higher = F.filter(F.array(*[F.lit(k) for k in levels]), lambda k: k >= F.col("_lvl"))
        df = df.withColumn("_g", F.explode(higher))
        bsize = F.lit(size) * F.pow(F.lit(float(RATIO)), F.col("_g").cast("double"))
        df = df.withColumn("_bin", F.explode(F.sequence(F.floor(F.col("lo") / bsize), F.floor(F.col("hi") / bsize))))
        return df.select(*[F.col(c).alias(f"{p}{c}") for c in df.columns])

    ea, eb = explode(a, "a_"), explode(b, "b_")
    size_c = F.lit(size) * F.pow(F.lit(float(RATIO)), F.col("a__g").cast("double"))
    cond = ((F.col(f"a_{key}") == F.col(f"b_{key}")) & (F.col("a__g") == F.col("b__g"))
            & (F.col("a__bin") == F.col("b__bin"))
            & (F.col("a__g") == F.greatest("a__lvl", "b__lvl"))
            & (F.col("a_lo") <= F.col("b_hi")) & (F.col("b_lo") <= F.col("a_hi"))
            & (F.floor(F.greatest("a_lo", "b_lo") / size_c) == F.col("a__bin")))
    j = ea.join(eb, cond)
    return j.drop(*[c for c in j.columns if c.startswith("a__") or c.startswith("b__")])
