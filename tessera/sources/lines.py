"""Road lines from LINESTRING / MULTILINESTRING text, parsed with built-in expressions.

A road is one line or several parts; ``road_vertices`` gives one row per
stored vertex ``(road_id, part, pos, x, y)`` and ``road_segments`` one row per
pair of consecutive vertices with the distance along the road ``m0, m1`` at
its ends.  Parsing is ``regexp_replace``/``split``/``posexplode`` only, so it
runs in the JVM and in parallel over any number of roads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import read_table


def line_parts_text(wkt: F.Column) -> F.Column:
    """Array of the coordinate lists of a (multi)line, one string per part."""
    body = F.regexp_replace(wkt, r"(?is)^\s*(MULTI)?LINESTRING\s*\(+", "")
    body = F.regexp_replace(body, r"\)+\s*$", "")
    return F.split(body, r"\)\s*,\s*\(")


def vertices_from_wkt(df: DataFrame, id_col: str, wkt_col: str = "wkt") -> DataFrame:
    """One row per vertex: id, part, pos, x, y (z, if any, is ignored)."""
    parts = df.select(F.col(id_col), F.posexplode(line_parts_text(F.col(wkt_col))).alias("part", "txt"))
    pts = parts.select(id_col, "part", F.posexplode(F.split(F.trim("txt"), r"\s*,\s*")).alias("pos", "p"))
    xy = F.split(F.trim("p"), r"\s+")
    return pts.select(id_col, F.col("part").cast("int").alias("part"), F.col("pos").cast("int").alias("pos"),
                      F.get(xy, 0).cast("double").alias("x"), F.get(xy, 1).cast("double").alias("y"))


def road_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vertices_from_wkt(read_table(spark, tables_dir, "roads").select("road_id", "wkt"), "road_id")


def with_measures(vertices: DataFrame, id_col: str = "road_id") -> DataFrame:
    """Add ``m``: the distance along the line from its first vertex, gaps between parts adding nothing."""
    w = Window.partitionBy(id_col).orderBy("part", "pos")
    same_part = F.lag("part").over(w) == F.col("part")
    step = F.when(same_part, F.sqrt((F.col("x") - F.lag("x").over(w)) ** 2 + (F.col("y") - F.lag("y").over(w)) ** 2))
    v = vertices.withColumn("_step", F.coalesce(step, F.lit(0.0)))
    return v.withColumn("m", F.sum("_step").over(w.rowsBetween(Window.unboundedPreceding, 0))).drop("_step")


def segments(vertices: DataFrame, id_col: str = "road_id") -> DataFrame:
    """Consecutive vertex pairs within each part: id, part, pos, x0, y0, x1, y1 (+ m0, m1 if measured)."""
    w = Window.partitionBy(id_col, "part").orderBy("pos")
    cols = [id_col, "part", "pos", F.col("x").alias("x0"), F.col("y").alias("y0"),
            F.lead("x").over(w).alias("x1"), F.lead("y").over(w).alias("y1")]
    if "m" in vertices.columns:
        cols += [F.col("m").alias("m0"), F.lead("m").over(w).alias("m1")]
    return vertices.select(*cols).filter(F.col("x1").isNotNull())


def merged_vertices(vertices: DataFrame, id_col: str = "road_id") -> DataFrame:
    """Drop a vertex equal to the one before it in the same part, renumbering pos."""
    w = Window.partitionBy(id_col, "part").orderBy("pos")
    rep = (F.lag("x").over(w) == F.col("x")) & (F.lag("y").over(w) == F.col("y"))
    kept = vertices.withColumn("_rep", F.coalesce(rep, F.lit(False))).filter(~F.col("_rep")).drop("_rep")
    return kept.withColumn("pos", (F.row_number().over(w) - 1).cast("int"))


def polygon_ring_vertices(df: DataFrame, id_col: str, wkt_col: str = "wkt") -> DataFrame:
    """One row per vertex of a POLYGON's rings: id, ring (0 = shell), pos, x, y."""
    body = F.regexp_replace(F.col(wkt_col), r"(?is)^\s*POLYGON\s*\(\s*\(", "")
    body = F.regexp_replace(body, r"\)\s*\)\s*$", "")
    rings = df.select(F.col(id_col), F.posexplode(F.split(body, r"\)\s*,\s*\(")).alias("ring", "txt"))
    pts = rings.select(id_col, "ring", F.posexplode(F.split(F.trim("txt"), r"\s*,\s*")).alias("pos", "p"))
    xy = F.split(F.trim("p"), r"\s+")
    return pts.select(id_col, F.col("ring").cast("int").alias("ring"), F.col("pos").cast("int").alias("pos"),
                      F.get(xy, 0).cast("double").alias("x"), F.get(xy, 1).cast("double").alias("y"))


def district_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boundary segments of every district ring: district_id, ring, pos, x0, y0, x1, y1."""
    d = read_table(spark, tables_dir, "districts").select("district_id", "wkt")
    v = polygon_ring_vertices(d, "district_id")
    w = Window.partitionBy("district_id", "ring").orderBy("pos")
    return (v.select("district_id", "ring", "pos", F.col("x").alias("x0"), F.col("y").alias("y0"),
                     F.lead("x").over(w).alias("x1"), F.lead("y").over(w).alias("y1"))
            .filter(F.col("x1").isNotNull()))


def district_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``district_id, district_area``: the shell's area less that of the holes."""
    turn = F.sum(F.col("x0") * F.col("y1") - F.col("x1") * F.col("y0"))
    rings = district_edges(spark, tables_dir).groupBy("district_id", "ring").agg((F.abs(turn) / 2).alias("area"))
    return rings.groupBy("district_id").agg(F.sum(F.when(F.col("ring") == 0, F.col("area")).otherwise(-F.col("area"))).alias("district_area"))
