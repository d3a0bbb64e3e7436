"""Jobs over the road network and the events measured along roads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.crossing import meeting_from_orientations, with_orientations
from ..session import cut_lineage, stored
from ..functions.segments import nearest_on_segment
from ..grid import box_pairs
from ..operators import network as N
from ..operators import routes as RT
from ..operators.intervals import interval_pairs
from ..operators.simplify import simplify_lines
from ..operators.snap_rounding import snap_round
from ..operators.trails import trails
from ..sources import lines as L
from ..sources import tables as T

POINT_KINDS = ["pothole", "sign", "crash"]
STRETCH_KINDS = ["closure", "works", "speed_zone"]


def _vertices(spark, tables_dir):
    return L.road_vertices(spark, tables_dir)


def _measured(spark, tables_dir):
    return L.with_measures(_vertices(spark, tables_dir))


def route_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance along each road at every stored vertex."""
    return _measured(spark, tables_dir).select("road_id", "part", "pos", "x", "y", "m")


def _events(spark, tables_dir, kinds=None):
    e = T.read_table(spark, tables_dir, "road_events")
    if kinds:
        e = e.filter(F.col("kind").isin(kinds))
    return e.filter(F.col("road_id").isNotNull()).dropDuplicates(["event_id"])


def points_at_measure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Point events placed on their roads from their measures."""
    m = _measured(spark, tables_dir)
    ev = _events(spark, tables_dir, POINT_KINDS).filter(F.col("measure").isNotNull()).select(
        "event_id", "road_id", "measure")
    placed = RT.place_at_measure(ev, L.segments(m), RT.route_lengths(m), "measure")
    return placed.select("event_id", "road_id", F.col("px").alias("x"), F.col("py").alias("y"))


def _observed(spark, tables_dir):
    return (_events(spark, tables_dir).filter(F.col("x").isNotNull() & F.col("y").isNotNull())
            .select("event_id", "road_id", "x", "y"))


def locate_on_route(spark: SparkSession, tables_dir: str, min_measure=None) -> DataFrame:
    """Measure of the road point nearest each observed event, and the distance to it."""
    m = _measured(spark, tables_dir)
    near = RT.nearest_on_route(_observed(spark, tables_dir), L.segments(m), min_measure=min_measure)
    return near.select("event_id", "road_id", "measure", "distance")


def pair_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance from each observed event to its own road and the nearest road point."""
    segs = L.segments(_vertices(spark, tables_dir))
    near = RT.nearest_on_route(_observed(spark, tables_dir), segs)
    return near.select("event_id", "road_id", "distance", "px", "py")


def extract_subroutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stretch of road between each stretch event's two measures, as vertex rows."""
    m = _measured(spark, tables_dir)
    segs, lengths = L.segments(m), RT.route_lengths(m)
    ev = (_events(spark, tables_dir, STRETCH_KINDS)
          .filter(F.col("measure").isNotNull() & F.col("measure_end").isNotNull())
          .select("event_id", "road_id", "measure", "measure_end"))
    start = RT.place_at_measure(ev, segs, lengths, "measure").select(
        "event_id", "road_id", F.col("resolved").alias("s"), F.col("px").alias("sx"), F.col("py").alias("sy"),
        F.col("ppart").alias("spart"))
    end = RT.place_at_measure(ev.select("event_id", "road_id", "measure_end"), segs, lengths, "measure_end").select(
        "event_id", F.col("resolved").alias("e"), F.col("px").alias("ex"), F.col("py").alias("ey"),
        F.col("ppart").alias("epart"))
    se = start.join(end, "event_id")
    last_part = m.groupBy("road_id").agg(F.max("part").alias("lastpart"))
    se = se.join(last_part, "road_id").withColumns({
        "spart": F.coalesce("spart", "lastpart"), "epart": F.coalesce("epart", "lastpart"),
        "rev": F.col("e") < F.col("s")})
    lo, hi = F.least("s", "e"), F.greatest("s", "e")
    inner = (se.join(m, "road_id").filter((F.col("m") > lo) & (F.col("m") < hi))
             .select("event_id", "rev", F.lit(1).alias("k"), F.col("part").alias("rpart"), "pos", "x", "y"))
    first = se.select("event_id", "rev", F.when(F.col("rev"), F.lit(2)).otherwise(F.lit(0)).alias("k"),
                      F.col("spart").alias("rpart"), F.lit(0).alias("pos"), F.col("sx").alias("x"),
                      F.col("sy").alias("y"))
    last = se.select("event_id", "rev", F.when(F.col("rev"), F.lit(0)).otherwise(F.lit(2)).alias("k"),
                     F.col("epart").alias("rpart"), F.lit(0).alias("pos"), F.col("ex").alias("x"),
                     F.col("ey").alias("y"))
    seq = first.unionByName(inner).unionByName(last)
    # Order along the road, then reverse the walk when the end lies before the start.
    okey = F.struct("k", "rpart", "pos")
    seq = seq.withColumn("o", okey)
    w_fwd = Window.partitionBy("event_id").orderBy("o")
    w_rev = Window.partitionBy("event_id").orderBy(F.col("o").desc())
    seq = seq.withColumn("n", F.when(F.col("rev"), F.row_number().over(w_rev)).otherwise(F.row_number().over(w_fwd)))
    wn = Window.partitionBy("event_id").orderBy("n")
    brk = F.when(F.coalesce(F.lag("rpart").over(wn) != F.col("rpart"), F.lit(False)), 1).otherwise(0)
    seq = seq.withColumn("brk", brk).withColumn(
        "part", F.sum("brk").over(wn.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    dup = (F.lag("x").over(wn) == F.col("x")) & (F.lag("y").over(wn) == F.col("y")) & (F.lag("part").over(wn) == F.col("part"))
    seq = seq.withColumn("dup", F.coalesce(dup, F.lit(False))).filter(~F.col("dup"))
    wp = Window.partitionBy("event_id", "part").orderBy("n")
    return seq.select("event_id", "part", (F.row_number().over(wp) - 1).cast("int").alias("pos"), "x", "y")


def road_restrictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of every road along which the same closures, works and speed zones apply."""
    lengths = RT.route_lengths(_measured(spark, tables_dir)).select("road_id", "L")
    ev = (_events(spark, tables_dir, STRETCH_KINDS).filter("measure is not null and measure_end is not null")
          .join(lengths, "road_id"))
    a, b = (RT.resolve_measure(F.col(c), F.col("L")) for c in ("measure", "measure_end"))
    ev = ev.select("road_id", "kind", F.least(a, b).alias("lo"), F.greatest(a, b).alias("hi"))
    found = RT.covered_stretches(ev, lengths, STRETCH_KINDS)
    return found.withColumnsRenamed({"closure": "closures", "speed_zone": "speed_zones"})


def interval_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of stretch events on one road whose closed measure ranges overlap or touch."""
    ev = (_events(spark, tables_dir, STRETCH_KINDS)
          .filter(F.col("measure").isNotNull() & F.col("measure_end").isNotNull())
          .select("event_id", "road_id", F.least("measure", "measure_end").alias("lo"),
                  F.greatest("measure", "measure_end").alias("hi")))
    pairs = interval_pairs(ev, ev, "road_id").filter(F.col("a_event_id") < F.col("b_event_id"))
    return pairs.select(F.col("a_road_id").alias("road_id"), F.col("a_event_id").alias("event_a"),
                        F.col("b_event_id").alias("event_b"),
                        (F.least("a_hi", "b_hi") - F.greatest("a_lo", "b_lo")).alias("overlap"))


def _segment_boxes(segs: DataFrame, prefix: str, keep) -> DataFrame:
    return segs.select(*[F.col(c).alias(f"{prefix}{c}") for c in keep],
                       F.least("x0", "x1").alias(f"{prefix}xmin"), F.least("y0", "y1").alias(f"{prefix}ymin"),
                       F.greatest("x0", "x1").alias(f"{prefix}xmax"), F.greatest("y0", "y1").alias(f"{prefix}ymax"))


def crossing_join(spark: SparkSession, tables_dir: str, cell=None) -> DataFrame:
    """Where segments of two different roads meet: a point or a shared stretch."""
    segs = L.segments(_vertices(spark, tables_dir))
    keep = ["road_id", "part", "pos", "x0", "y0", "x1", "y1"]
    a, b = _segment_boxes(segs, "a_", keep), _segment_boxes(segs, "b_", keep)
    pairs = box_pairs(a, b, cell=cell).filter(F.col("a_road_id") < F.col("b_road_id"))
    ends = ("a_x0", "a_y0", "a_x1", "a_y1", "b_x0", "b_y0", "b_x1", "b_y1")
    cand = cut_lineage(with_orientations(pairs, *ends))
    return (meeting_from_orientations(cand, *ends, "mt")
            .filter(F.col("mt").isNotNull())
            .select(F.col("a_road_id").alias("road_a"), F.col("a_part").alias("part_a"), F.col("a_pos").alias("seg_a"),
                    F.col("b_road_id").alias("road_b"), F.col("b_part").alias("part_b"), F.col("b_pos").alias("seg_b"),
                    "mt.x0", "mt.y0", "mt.x1", "mt.y1", "mt.proper"))


def network_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Degree of each line-end position and its mod-2 boundary flag."""
    return N.node_degrees(N.line_ends(_vertices(spark, tables_dir)))


def connected_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Component of every road (least road_id), roads linked by shared line ends."""
    return N.road_components(_vertices(spark, tables_dir))


def dissolve_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct line, equal in either direction, with its members."""
    return N.dissolve(N.line_arrays(L.merged_vertices(_vertices(spark, tables_dir))))


def component_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roads, lines, length, nodes and bounds of each connected part of the network."""
    v = _vertices(spark, tables_dir)
    comp = N.road_components(v)
    lengths = N.line_lengths(v).join(comp, "road_id")
    per = lengths.groupBy("component").agg(F.count_distinct("road_id").alias("roads"),
                                           F.count("*").alias("lines"), F.sum("length").alias("length"))
    nodes = (N.line_ends(v).join(comp, "road_id").select("component", "x", "y").distinct()
             .groupBy("component").agg(F.count("*").alias("nodes")))
    box = v.join(comp, "road_id").groupBy("component").agg(
        F.min("x").alias("xmin"), F.min("y").alias("ymin"), F.max("x").alias("xmax"), F.max("y").alias("ymax"))
    return per.join(nodes, "component").join(box, "component").select(
        "component", "roads", "lines", "length", "nodes", "xmin", "ymin", "xmax", "ymax")


def merge_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maximal chains of lines joined through degree-2 nodes."""
    return N.merge_chains(L.merged_vertices(_vertices(spark, tables_dir)))


def sequence_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each component's lines form one trail that uses every line once.

    They do when at most two nodes have an odd degree and all lines hang together through
    shared ends.  The parts of one road belong to one component even where they do not touch.
    """
    v = _vertices(spark, tables_dir)
    comp = N.road_components(v)
    ends = N.line_ends(v)
    deg = N.node_degrees(ends)
    node_comp = ends.join(comp, "road_id").select("x", "y", "component").distinct()
    odd = (node_comp.join(deg, ["x", "y"]).groupBy("component")
           .agg(F.sum(F.when(F.col("degree") % 2 == 1, 1).otherwise(0)).cast("bigint").alias("odd_nodes")))
    lines = N.touching_lines(ends).join(comp, "road_id").groupBy("component").agg(
        F.count("*").alias("lines"), F.count_distinct("touching").alias("pieces"))
    return (lines.join(odd, "component")
            .select("component", "lines", "odd_nodes", (F.col("odd_nodes").isin(0, 2) & (F.col("pieces") == 1)).alias("sequenceable")))


def road_trails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines of every sequenceable component, ordered and oriented so that one trail uses each of them once.

    ``reversed`` lines are run from their last vertex to their first.
    """
    comp = sequence_lines(spark, tables_dir).filter("sequenceable").select("component")
    v = _vertices(spark, tables_dir)
    roads = N.road_components(v).join(comp, "component")
    ends = N.line_ends(v).join(roads, "road_id").select(
        F.col("component").alias("comp"), F.struct("road_id", "part").alias("line"), "end", "x", "y")
    return trails(stored(ends)).select(F.col("comp").alias("component"), "seq", "line.road_id", "line.part", "reversed")


def simplify_roads(spark: SparkSession, tables_dir: str, tolerance: float = 5.0) -> DataFrame:
    """Douglas-Peucker simplification of every road line."""
    return simplify_lines(_vertices(spark, tables_dir), ["road_id", "part"], tolerance)


def _sighting_points(spark, tables_dir, pad):
    s = T.finite_sightings(spark, tables_dir, ["sighting_id", "x", "y"])
    return s.select(F.col("sighting_id").alias("a_sighting_id"), F.col("x").alias("a_x"), F.col("y").alias("a_y"),
                    F.col("x").alias("a_xmin"), F.col("y").alias("a_ymin"),
                    F.col("x").alias("a_xmax"), F.col("y").alias("a_ymax"))


def _near_segments(spark, tables_dir, d, measured=False, cell=None):
    v = _measured(spark, tables_dir) if measured else _vertices(spark, tables_dir)
    segs = L.segments(v)
    keep = ["road_id", "part", "pos", "x0", "y0", "x1", "y1"] + (["m0", "m1"] if measured else [])
    b = _segment_boxes(segs, "b_", keep)
    pairs = box_pairs(_sighting_points(spark, tables_dir, d), b, cell=cell, pad=d)
    t, qx, qy = nearest_on_segment("a_x", "a_y", "b_x0", "b_y0", "b_x1", "b_y1")
    pairs = pairs.withColumns({"_t": t, "_qx": qx, "_qy": qy})
    dist = F.sqrt((F.col("a_x") - F.col("_qx")) ** 2 + (F.col("a_y") - F.col("_qy")) ** 2)
    return pairs.withColumn("distance", dist).filter(F.col("distance") <= F.lit(float(d)))


def distance_join(spark: SparkSession, tables_dir: str, d: float = 15.0, cell=None) -> DataFrame:
    """Sightings paired with roads within distance d, with the least distance."""
    near = _near_segments(spark, tables_dir, d, cell=cell)
    return near.groupBy(F.col("a_sighting_id").alias("sighting_id"), F.col("b_road_id").alias("road_id")).agg(
        F.min("distance").alias("distance"))


def nearest_road_per_sighting(spark: SparkSession, tables_dir: str, r: float = 30.0, cell=None) -> DataFrame:
    """Each sighting's nearest road within r, ties to the least road_id, with the measure."""
    near = _near_segments(spark, tables_dir, r, measured=True, cell=cell)
    m = F.when(F.col("_t") <= 0, F.col("b_m0")).when(F.col("_t") >= 1, F.col("b_m1")).otherwise(
        F.col("b_m0") + (F.col("b_m1") - F.col("b_m0")) * F.col("_t"))
    best = F.min_by(F.struct(F.col("distance"), F.col("b_road_id").alias("road_id"), m.alias("measure")),
                    F.struct(F.col("distance"), F.col("b_road_id"), F.col("b_part"), F.col("b_pos")))
    return (near.groupBy(F.col("a_sighting_id").alias("sighting_id")).agg(best.alias("b"))
            .select("sighting_id", "b.road_id", "b.distance", "b.measure"))


def snap_round_roads(spark: SparkSession, tables_dir: str, grid: float = 1.0) -> DataFrame:
    """The road network noded on a grid: edges that meet only at shared grid points, with the lines using each."""
    return snap_round(_vertices(spark, tables_dir), ["road_id", "part"], grid)


def node_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Road lines split wherever they meet each other or themselves."""
    from ..operators.noding import split_lines
    return split_lines(L.merged_vertices(_vertices(spark, tables_dir)), ["road_id", "part"])


def _network_pieces(spark, tables_dir):
    """Noded road pieces, equal ones in either direction taken once, with a piece id.

    The id comes from ``monotonically_increasing_id``, so callers checkpoint the
    result before using the id in more than one branch.
    """
    pieces = node_lines(spark, tables_dir)
    key = F.least(F.col("points"), F.reverse("points"))
    return (pieces.groupBy(key.alias("points")).agg(F.min(F.struct("road_id", "part", "seq")).alias("first"))
            .select(F.monotonically_increasing_id().alias("pid"), "points"))


def polygonize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounded faces of the noded road network: least shell vertex, the next one, area and holes."""
    from ..operators.polygonize import polygonize as faces_of
    from ..session import cut_lineage
    faces, _, _ = faces_of(cut_lineage(_network_pieces(spark, tables_dir)))
    w = Window.partitionBy("part", "ring").orderBy("pos")
    seg = faces.withColumn("nx", F.lead("x").over(w)).withColumn("ny", F.lead("y").over(w))
    ring = seg.groupBy("part", "ring").agg(
        (F.abs(F.sum(F.coalesce(F.col("x") * F.col("ny") - F.col("nx") * F.col("y"), F.lit(0.0)))) / 2).alias("a"),
        F.min_by(F.struct("x", "y", "nx", "ny"), "pos").alias("start"))
    return ring.groupBy("part").agg(
        F.max(F.when(F.col("ring") == 0, F.col("start"))).alias("s"),
        F.sum(F.when(F.col("ring") == 0, F.col("a")).otherwise(-F.col("a"))).alias("area"),
        F.sum((F.col("ring") > 0).cast("int")).cast("int").alias("num_holes")
    ).select(F.col("s.x").alias("x"), F.col("s.y").alias("y"), F.col("s.nx").alias("next_x"),
             F.col("s.ny").alias("next_y"), "area", "num_holes")


def polygonize_side_tables(spark: SparkSession, tables_dir: str):
    """What polygonize sets aside: dangles and cut edges as (pid, points), invalid rings as (part, ring)."""
    from ..operators.polygonize import invalid_rings, polygonize as faces_of
    from ..session import cut_lineage
    faces, dangles, cut_edges = faces_of(cut_lineage(_network_pieces(spark, tables_dir)))
    return dangles, cut_edges, invalid_rings(cut_lineage(faces))
