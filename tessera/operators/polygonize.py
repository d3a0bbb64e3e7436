"""Faces of a noded line network.

Every segment of the pieces (lines already split wherever they meet) becomes two
half-edges.  Linking each half-edge to the sharpest right turn at its end traces
the faces of the planar graph, each with its interior on the right.  A piece whose
two sides trace the same ring lies on no cycle; it is removed before the faces are
traced again.  Clockwise rings are bounded faces; counter-clockwise ones are the
outlines of separate networks and become holes of the face around them.

Of the removed pieces, dangles hang off the network and cut edges connect parts of
it.  The ring around a removed piece passes all that lies beyond either side of it,
so a running count along the ring tells them apart, however long the branches are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from .noding import crossings
from .rect_union import canonical_rings
from .rings import assemble_rings


def _half_edges(pieces: DataFrame) -> DataFrame:
    pts = pieces.select("pid", F.posexplode("points").alias("i", "p"))
    w = Window.partitionBy("pid").orderBy("i")
    seg = pts.select("pid", "i", F.col("p.x").alias("x0"), F.col("p.y").alias("y0"),
                     F.lead("p.x").over(w).alias("x1"), F.lead("p.y").over(w).alias("y1")).filter(F.col("x1").isNotNull())
    fwd = seg.select("pid", "x0", "y0", "x1", "y1")
    back = seg.select("pid", F.col("x1").alias("x0"), F.col("y1").alias("y0"), F.col("x0").alias("x1"),
                      F.col("y0").alias("y1"))
    # A piece that turns back on itself runs along a segment twice; it bounds faces once.
    he = (fwd.unionByName(back).groupBy("x0", "y0", "x1", "y1").agg(F.min("pid").alias("pid"))
          .withColumn("dir", F.atan2(F.col("y1") - F.col("y0"), F.col("x1") - F.col("x0"))))
    return he.withColumn("g", F.lit(0))


def _acyclic(pieces: DataFrame):
    """Pieces on no cycle: (``pid, open`` of each, and all half-edges with ``pid, lab, pos`` in their rings)."""
    he = cut_lineage(_half_edges(pieces))
    ends = ["x0", "y0", "x1", "y1"]
    rings = assemble_rings(he.drop("pid"), ["g"], split_pinches=False)
    sides = cut_lineage(he.join(rings.select(*ends, "lab", "pos"), ends).select("pid", "lab", "pos"))
    same = sides.groupBy("pid").agg((F.min("lab") == F.max("lab")).alias("same")).filter("same").select("pid")
    is_open = (F.col("points")[0] != F.element_at("points", -1)).alias("open")
    return cut_lineage(pieces.join(same, "pid", "left_semi").select("pid", is_open)), sides


def _hanging(acyclic: DataFrame, sides: DataFrame) -> DataFrame:
    """``pid`` of the open acyclic pieces that have only such pieces beyond one of their ends."""
    firm = F.coalesce(~F.col("open"), F.lit(True)).cast("long")
    walk = sides.join(acyclic, "pid", "left").withColumn("firm", firm)
    total = walk.groupBy("lab").agg(F.sum("firm").alias("total"))
    passed = F.sum("firm").over(Window.partitionBy("lab").orderBy("pos"))
    # A ring is a circle, so all of it and nothing of it are the same way.
    at = F.pmod(F.col("passed"), F.greatest("total", F.lit(1)))
    return (walk.withColumn("passed", passed).filter("firm = 0").join(total, "lab")
            .groupBy("pid").agg((F.min(at) == F.max(at)).alias("hangs")).filter("hangs").select("pid"))


def invalid_rings(faces: DataFrame) -> DataFrame:
    """``part, ring`` of the rings with an edge that crosses another edge of its ring, or without area.

    Exactly noded pieces give none; crossings rounded to doubles can bend an edge over its neighbour.
    """
    w = Window.partitionBy("part", "ring").orderBy("pos")
    segs = faces.select("part", "ring", F.col("x").alias("x0"), F.col("y").alias("y0"), F.lead("x").over(w).alias("x1"),
                        F.lead("y").over(w).alias("y1")).filter("x1 is not null")
    flat = (segs.groupBy("part", "ring").agg(F.sum(F.col("x0") * F.col("y1") - F.col("x1") * F.col("y0")).alias("area"))
            .filter("area = 0").select("part", "ring"))
    return crossings(cut_lineage(segs), ["part", "ring"]).select("part", "ring").unionByName(flat).distinct()


def polygonize(pieces: DataFrame):
    """Faces of noded pieces (columns pid, points); returns (faces, dangles, cut_edges).

    ``faces`` has part, ring, pos, x, y rows of each face (shell clockwise,
    holes counter-clockwise).
    """
    acyclic, sides = _acyclic(pieces)
    faces = canonical_rings(_half_edges(pieces.join(acyclic, "pid", "left_anti")).drop("pid"), ["g"]).drop("g")
    hanging = _hanging(acyclic, sides)
    return (faces, pieces.join(hanging, "pid", "left_semi"),
            pieces.join(acyclic, "pid", "left_semi").join(hanging, "pid", "left_anti"))
