"""Closest pairs of positions, exactly, with a grid instead of all pairs.

Stage one finds an upper bound ``delta`` on the least distance: positions are
bucketed into cells sized for a few dozen points each, and within each cell
(split further by a salt, so a crowded cell is shared among tasks) every
position is compared with its next few neighbours in x order by ``lead``.
Any such distance is a real one, so the least of them bounds the answer.

Stage two is exact: on a grid of cell size ``delta`` the closest pair lies in
the same or adjacent cells, so each position is joined to the positions of the
3 x 3 cells around it (an equi-join on cell keys) and the least distance and
all pairs attaining it are kept.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geometry import no_negative_zero

POINTS_PER_CELL = 32
NEIGHBOURS = 3
SALT_ROWS = 20_000


def _upper_bound(pos: DataFrame, n: int, x0, y0, x1, y1) -> float | None:
    span = max(x1 - x0, y1 - y0, 1e-300)
    cells_per_axis = max(1, int(math.sqrt(n / POINTS_PER_CELL)))
    size = span / cells_per_axis
    while True:
        # Cells start at the least position, so a cell of twice the span holds them all.
        c = pos.withColumns({"_cx": F.floor((F.col("x") - x0) / size), "_cy": F.floor((F.col("y") - y0) / size)})
        sizes = c.groupBy("_cx", "_cy").agg(F.count("*").alias("_n"))
        c = c.join(sizes, ["_cx", "_cy"]).withColumn(
            "_salt", F.pmod(F.xxhash64("x", "y"), F.greatest(F.lit(1), F.ceil(F.col("_n") / SALT_ROWS))))
        w = Window.partitionBy("_cx", "_cy", "_salt").orderBy("x", "y")
        d = None
        for k in range(1, NEIGHBOURS + 1):
            dk = F.sqrt((F.lead("x", k).over(w) - F.col("x")) ** 2 + (F.lead("y", k).over(w) - F.col("y")) ** 2)
            d = dk if d is None else F.least(d, dk)
        best = c.select(d.alias("d")).agg(F.min("d")).first()[0]
        if best is not None:
            return float(best)
        if size >= span * 2:
            return None
        size *= 4


def closest_position_pairs(positions: DataFrame) -> DataFrame:
    """All pairs of distinct positions at the least distance.

    ``positions`` has columns x, y (duplicates allowed; -0.0 equals 0.0).
    Returns ax, ay, bx, by, distance with (ax, ay) < (bx, by) by x then y;
    empty when there are fewer than two distinct positions.
    """
    pos = positions.select(no_negative_zero("x").alias("x"), no_negative_zero("y").alias("y")).distinct()
    stats = pos.agg(F.count("*").alias("n"), F.min("x").alias("x0"), F.max("x").alias("x1"),
                    F.min("y").alias("y0"), F.max("y").alias("y1")).first()
    spark = positions.sparkSession
    empty = spark.createDataFrame([], "ax double, ay double, bx double, by double, distance double")
    if stats["n"] is None or stats["n"] < 2:
        return empty
    delta = _upper_bound(pos, stats["n"], stats["x0"], stats["y0"], stats["x1"], stats["y1"])
    if delta is None or delta <= 0:
        return empty
    cell = delta
    a = pos.select(F.col("x").alias("ax"), F.col("y").alias("ay"),
                   F.floor(F.col("x") / cell).alias("cx"), F.floor(F.col("y") / cell).alias("cy"))
    offs = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
    b = (pos.select(F.col("x").alias("bx"), F.col("y").alias("by"),
                    F.floor(F.col("x") / cell).alias("bcx"), F.floor(F.col("y") / cell).alias("bcy"))
         .withColumn("o", F.explode(offs))
         .select("bx", "by", (F.col("bcx") + F.col("o.i")).alias("cx"), (F.col("bcy") + F.col("o.j")).alias("cy")))
    cand = (a.join(b, ["cx", "cy"])
            .filter((F.col("ax") < F.col("bx")) | ((F.col("ax") == F.col("bx")) & (F.col("ay") < F.col("by"))))
            .withColumn("distance", F.sqrt((F.col("bx") - F.col("ax")) ** 2 + (F.col("by") - F.col("ay")) ** 2))
            .filter(F.col("distance") <= F.lit(delta)))
    best = cand.agg(F.min("distance").alias("m"))
    return (cand.join(best, F.col("distance") == F.col("m"))
            .select("ax", "ay", "bx", "by", "distance"))


def ids_for_position_pairs(pairs: DataFrame, points: DataFrame, id_col: str, group=None) -> DataFrame:
    """Turn position pairs into the id pair with the least id_a, then least id_b.

    ``points`` holds ``id_col``, x, y (and the ``group`` columns).  For a pair
    of positions with id sets A and B the best id pair is (least of A and B,
    least id of the other position); ties across position pairs go to the
    least id_a, then id_b.  A pair of a position with itself (distance 0) takes
    the two least ids at that position.
    """
    g = list(group or [])
    p = points.select(*g, F.col(id_col).alias("_id"), no_negative_zero("x").alias("x"), no_negative_zero("y").alias("y"))
    first = p.groupBy(*g, "x", "y").agg(F.min("_id").alias("id1"))
    second = (p.join(first, [*g, "x", "y"]).filter(F.col("_id") > F.col("id1"))
              .groupBy(*g, "x", "y").agg(F.min("_id").alias("id2")))
    ids = first.join(second, [*g, "x", "y"], "left")
    ia = ids.select(*g, F.col("x").alias("ax"), F.col("y").alias("ay"), F.col("id1").alias("a1"), F.col("id2").alias("a2"))
    ib = ids.select(*g, F.col("x").alias("bx"), F.col("y").alias("by"), F.col("id1").alias("b1"))
    j = pairs.join(ia, [*g, "ax", "ay"]).join(ib, [*g, "bx", "by"])
    same = (F.col("ax") == F.col("bx")) & (F.col("ay") == F.col("by"))
    id_a = F.when(same, F.col("a1")).otherwise(F.least("a1", "b1"))
    id_b = F.when(same, F.col("a2")).otherwise(F.greatest("a1", "b1"))
    a_first = F.col("a1") < F.col("b1")
    j = j.withColumns({
        "id_a": id_a, "id_b": id_b,
        "pax": F.when(same | a_first, F.col("ax")).otherwise(F.col("bx")),
        "pay": F.when(same | a_first, F.col("ay")).otherwise(F.col("by")),
        "pbx": F.when(same | a_first, F.col("bx")).otherwise(F.col("ax")),
        "pby": F.when(same | a_first, F.col("by")).otherwise(F.col("ay")),
    }).filter(F.col("id_b").isNotNull())
    best = F.min_by(F.struct("pax", "pay", "pbx", "pby", "distance", "id_a", "id_b"),
                    F.struct("id_a", "id_b")).alias("b")
    if g:
        r = j.groupBy(*g).agg(best)
    else:
        r = j.agg(best).filter(F.col("b").isNotNull())
    return r.select(*g, F.col("b.id_a").alias("id_a"), F.col("b.id_b").alias("id_b"),
                    F.col("b.pax").alias("ax"), F.col("b.pay").alias("ay"),
                    F.col("b.pbx").alias("bx"), F.col("b.pby").alias("by"), F.col("b.distance").alias("distance"))
