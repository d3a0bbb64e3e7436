"""Line-network operators: end-point nodes, dissolving, components, chains.

Lines are rows ``(road_id, part)`` with vertex rows ``pos, x, y``.  Nodes are
line-end positions, found by grouping end points on their exact coordinates,
so every operator here is a group-by or an equi-join on positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .components import connected_components


def line_ends(vertices: DataFrame) -> DataFrame:
    """First and last vertex of every line: road_id, part, end (0 or 1), x, y."""
    w = Window.partitionBy("road_id", "part")
    v = vertices.withColumn("_n", F.max("pos").over(w))
    first = v.filter(F.col("pos") == 0).select("road_id", "part", F.lit(0).alias("end"), "x", "y")
    last = v.filter(F.col("pos") == F.col("_n")).select("road_id", "part", F.lit(1).alias("end"), "x", "y")
    return first.unionByName(last)


def node_degrees(ends: DataFrame) -> DataFrame:
    """Degree of each distinct end position and its mod-2 boundary flag."""
    return (ends.groupBy("x", "y").agg(F.count("*").cast("int").alias("degree"))
            .withColumn("boundary", F.col("degree") % 2 == 1))


def road_components(vertices: DataFrame) -> DataFrame:
    """Component (least road_id) of every road, roads linked through shared line ends."""
    ends = line_ends(vertices)
    star = ends.groupBy("x", "y").agg(F.min("road_id").alias("root"))
    edges = ends.join(star, ["x", "y"]).select(F.col("road_id").alias("u"), F.col("root").alias("v"))
    nodes = vertices.select(F.col("road_id").alias("node"))
    return connected_components(nodes, edges).select(F.col("node").alias("road_id"), "component")


def touching_lines(ends: DataFrame) -> DataFrame:
    """``road_id, part, touching``: lines linked through shared ends have equal ``touching`` (the least line)."""
    ends = ends.select("x", "y", F.struct("road_id", "part").alias("u"))
    edges = ends.join(ends.groupBy("x", "y").agg(F.min("u").alias("v")), ["x", "y"])
    return (connected_components(ends.select(F.col("u").alias("node")), edges)
            .select("node.road_id", "node.part", F.col("component").alias("touching")))


def line_arrays(vertices: DataFrame) -> DataFrame:
    """Each line's vertices as an ordered array of (x, y)."""
    pts = F.sort_array(F.collect_list(F.struct("pos", "x", "y")))
    return (vertices.groupBy("road_id", "part").agg(pts.alias("_p"))
            .select("road_id", "part", F.transform("_p", lambda e: F.struct(e["x"].alias("x"), e["y"].alias("y")))
                    .alias("points")))


def dissolve(lines: DataFrame) -> DataFrame:
    """Lines equal in either direction grouped: least member, copies, members."""
    key = F.least(F.col("points"), F.reverse("points"))
    member = F.struct(F.col("road_id").alias("road_id"), F.col("part").alias("part"))
    g = lines.groupBy(key.alias("_k")).agg(F.sort_array(F.collect_list(member)).alias("members"))
    return g.select(F.col("members")[0]["road_id"].alias("road_id"), F.col("members")[0]["part"].alias("part"),
                    F.size("members").cast("bigint").alias("copies"), "members")


def line_lengths(vertices: DataFrame) -> DataFrame:
    w = Window.partitionBy("road_id", "part").orderBy("pos")
    step = F.sqrt((F.col("x") - F.lag("x").over(w)) ** 2 + (F.col("y") - F.lag("y").over(w)) ** 2)
    return (vertices.withColumn("_s", F.coalesce(step, F.lit(0.0)))
            .groupBy("road_id", "part").agg(F.sum("_s").alias("length")))


def merge_chains(vertices: DataFrame) -> DataFrame:
    """Maximal chains of lines joined end to end through degree-2 nodes.

    Zero-length lines are left out before degrees are counted.  Chains are
    the connected components of lines linked at degree-2 nodes; a chain whose
    every end node has degree 2 is a closed loop.
    """
    lengths = line_lengths(vertices).filter(F.col("length") > 0)
    v = vertices.join(lengths.select("road_id", "part"), ["road_id", "part"])
    ends = line_ends(v)
    deg = node_degrees(ends)
    ends = ends.join(deg, ["x", "y"]).withColumn("line", F.struct("road_id", "part"))
    two = ends.filter(F.col("degree") == 2)
    pair = two.groupBy("x", "y").agg(F.min("line").alias("u"), F.max("line").alias("v"))
    comp = connected_components(lengths.select(F.struct("road_id", "part").alias("node")), pair)
    per_line = ends.groupBy("line").agg(F.sum(F.when(F.col("degree") != 2, 1).otherwise(0)).alias("open_ends"))
    lines = (lengths.withColumn("line", F.struct("road_id", "part"))
             .join(comp, F.col("line") == F.col("node")).join(per_line, "line"))
    g = lines.groupBy("component").agg(
        F.sort_array(F.collect_list("line")).alias("members"), F.count("*").alias("num_lines"),
        F.sum("length").alias("length"), F.sum("open_ends").alias("open_ends"))
    return g.select(F.col("component.road_id").alias("road_id"), F.col("component.part").alias("part"),
                    "members", "num_lines", "length", (F.col("open_ends") == 0).alias("closed"))
