"""Jobs over the imported shape layer (the ``shapes`` table).

Import parses WKT or WKB once per row on the executors; every other job works
on the typed layer with Spark's array functions, explodes into vertex and
segment tables, and aggregates back per shape or per layer.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.geometry import cross, no_negative_zero
from ..grid import box_pairs
from ..llm.batches import slices
from ..ranking import dense_index
from ..sources import layers as LY
from ..sources import tables as T

CLASS_ORDER = ["Point", "MultiPoint", "LineString", "MultiLineString", "Polygon", "MultiPolygon", "GeometryCollection"]
DIMENSION = {"Point": 0, "LineString": 1, "Polygon": 2}


def _last(arr):
    return F.try_element_at(arr, F.lit(-1))


def _layer(spark, tables_dir):
    return LY.with_summary(LY.shape_layer(spark, tables_dir))


def import_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed layer with stored bounds; rows that do not parse are left out (see ``import_rejects``)."""
    return _layer(spark, tables_dir).select(
        "shape_id", "geom_type", "srid", "is_empty", "has_z", "num_parts", "num_points",
        "xmin", "ymin", "xmax", "ymax")


def import_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows set aside by the import: shape_id, layer and a reason."""
    return LY.rejects(LY.all_shapes(spark, tables_dir))


def run_import_layer(spark, tables_dir, out_dir: str, rejects_dir: str) -> None:
    """Write the typed layer clustered by its bounds, plus the rejects table."""
    parsed = LY.all_shapes(spark, tables_dir)
    layer = LY.with_summary(LY.accepted(parsed))
    (layer.repartitionByRange("ymin", "xmin").sortWithinPartitions("ymin", "xmin")
     .write.mode("overwrite").parquet(out_dir))
    LY.rejects(parsed).write.mode("overwrite").parquet(rejects_dir)


def export_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical WKT and WKB hex of every accepted shape."""
    return LY.export(LY.shape_layer(spark, tables_dir))


def run_export_layer(spark, tables_dir, out_dir: str) -> None:
    export_layer(spark, tables_dir).write.mode("overwrite").parquet(out_dir)


def explode_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LY.vertices(LY.shape_layer(spark, tables_dir)).drop("type")


def explode_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LY.segments(LY.shape_layer(spark, tables_dir))


def _member_dim(t: F.Column) -> F.Column:
    return F.when(t == "Point", 0).when(t == "LineString", 1).otherwise(2)


def explode_parts(spark: SparkSession, tables_dir: str, dim: int | None = None) -> DataFrame:
    """One row per leaf member with kind, dimension, counts, closure and bounds."""
    # An empty point, line or polygon is its own only member; the layer stores no parts for it.
    single = F.col("geom_type").isin("Point", "LineString", "Polygon") & (F.size("parts") == 0)
    p = (LY.shape_layer(spark, tables_dir)
         .withColumn("parts", F.when(single, F.array(F.struct(F.lit(0).alias("top"), F.col("geom_type").alias("type"),
                                                              F.lit(None).alias("rings"))).cast(LY.PARTS)).otherwise(F.col("parts")))
         .select("shape_id", F.posexplode("parts").alias("part", "p"))
         .withColumn("p", F.col("p").withField("rings", F.coalesce("p.rings", F.array().cast(f"array<array<{LY.VERTEX}>>")))))
    v = F.flatten("p.rings")
    xs = F.filter(F.transform(v, lambda e: e["x"]), lambda x: ~F.isnan(x))
    ys = F.filter(F.transform(v, lambda e: e["y"]), lambda y: ~F.isnan(y))
    t = F.col("p.type")
    line = F.get(F.col("p.rings"), 0)
    closed = F.when(t != "LineString", F.lit(None).cast("boolean")).when(F.size("p.rings") == 0, F.lit(False)).otherwise(
        (F.get(line, 0)["x"] == _last(line)["x"]) & (F.get(line, 0)["y"] == _last(line)["y"]))
    out = p.select("shape_id", F.col("part").cast("int").alias("part"), t.alias("member_type"),
                   _member_dim(t).alias("dim"), (F.size(v) == 0).alias("is_empty"),
                   F.when(t == "Polygon", F.size("p.rings")).otherwise(0).cast("int").alias("num_rings"),
                   F.size(v).cast("int").alias("num_points"), closed.alias("is_closed"),
                   F.array_min(xs).alias("xmin"), F.array_min(ys).alias("ymin"),
                   F.array_max(xs).alias("xmax"), F.array_max(ys).alias("ymax"))
    return out if dim is None else out.filter(F.col("dim") == dim)


def profile_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type, dimension, counts, closure, rectangle flag and end points of each shape."""
    s = _layer(spark, tables_dir)
    gt = F.col("geom_type")
    dims = F.transform("parts", lambda p: _member_dim(p["type"]))
    base_dim = (F.when(gt.isin("Point", "MultiPoint"), 0).when(gt.isin("LineString", "MultiLineString"), 1)
                .when(gt.isin("Polygon", "MultiPolygon"), 2)
                .otherwise(F.coalesce(F.array_max(dims), F.lit(-1))))
    holes = F.aggregate(F.transform("parts", lambda p: F.when(p["type"] == "Polygon",
                                                             F.greatest(F.size(p["rings"]) - 1, F.lit(0)))
                                    .otherwise(0)), F.lit(0), lambda a, b: a + b)
    lines = F.transform("parts", lambda p: F.get(p["rings"], 0))
    all_closed = F.forall("parts", lambda p: (F.size(p["rings"]) > 0)
                          & (F.get(F.get(p["rings"], 0), 0)["x"] == _last(F.get(p["rings"], 0))["x"])
                          & (F.get(F.get(p["rings"], 0), 0)["y"] == _last(F.get(p["rings"], 0))["y"]))
    is_closed = F.when(gt.isin("LineString", "MultiLineString"), ~F.col("is_empty") & all_closed)
    shell = F.get(F.get(F.col("parts"), 0)["rings"], 0)
    corner = lambda v: (((v["x"] == F.col("xmin")) | (v["x"] == F.col("xmax")))
                        & ((v["y"] == F.col("ymin")) | (v["y"] == F.col("ymax"))))
    sides = F.arrays_zip(F.slice(shell, 1, 4), F.slice(shell, 2, 4))
    axis = F.forall(sides, lambda s: (s["0"]["x"] == s["1"]["x"]) != (s["0"]["y"] == s["1"]["y"]))
    rect = ((gt == "Polygon") & ~F.col("is_empty") & (F.size(F.get(F.col("parts"), 0)["rings"]) == 1)
            & (F.size(shell) == 5) & F.forall(shell, corner) & (F.col("xmax") > F.col("xmin"))
            & (F.col("ymax") > F.col("ymin")))
    rect = F.coalesce(rect & F.coalesce(axis, F.lit(False)), F.lit(False))
    first_line = F.get(F.get(F.col("parts"), 0)["rings"], 0)
    is_line = (gt == "LineString") & ~F.col("is_empty")
    del lines
    return s.select(
        "shape_id", "geom_type", base_dim.cast("int").alias("dimension"), "num_parts", "num_points",
        holes.cast("int").alias("num_holes"), is_closed.alias("is_closed"), rect.alias("is_rectangle"),
        F.when(is_line, F.get(first_line, 0)["x"]).alias("start_x"), F.when(is_line, F.get(first_line, 0)["y"]).alias("start_y"),
        F.when(is_line, _last(first_line)["x"]).alias("end_x"),
        F.when(is_line, _last(first_line)["y"]).alias("end_y"))


def layer_kind_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shapes per layer and type (rejects as 'Rejected'), empties, vertices and bounds."""
    parsed = LY.all_shapes(spark, tables_dir)
    ok = LY.with_summary(LY.accepted(parsed)).select("shape_id", "layer", "geom_type", "is_empty", "num_points",
                                                     "xmin", "ymin", "xmax", "ymax")
    bad = LY.rejects(parsed).select("shape_id", "layer", F.lit("Rejected").alias("geom_type"),
                                    F.lit(False).alias("is_empty"), F.lit(0).alias("num_points"),
                                    *[F.lit(None).cast("double").alias(c) for c in ("xmin", "ymin", "xmax", "ymax")])
    return ok.unionByName(bad).groupBy("layer", "geom_type").agg(
        F.count_distinct("shape_id").alias("shapes"), F.sum(F.col("is_empty").cast("int")).cast("bigint").alias("empties"),
        F.sum("num_points").cast("bigint").alias("points"), F.min("xmin").alias("xmin"), F.min("ymin").alias("ymin"),
        F.max("xmax").alias("xmax"), F.max("ymax").alias("ymax"))


def _ring_sums(layer: DataFrame) -> DataFrame:
    """Per ring: signed shoelace area, centroid moments and length."""
    seg = LY.segments(layer)
    c = F.col("x0") * F.col("y1") - F.col("x1") * F.col("y0")
    return seg.groupBy("shape_id", "part", "ring", "dim").agg(
        (F.sum(c) / 2).alias("sarea"),
        F.sum((F.col("x0") + F.col("x1")) * c).alias("mx"), F.sum((F.col("y0") + F.col("y1")) * c).alias("my"),
        F.sum(F.sqrt((F.col("x1") - F.col("x0")) ** 2 + (F.col("y1") - F.col("y0")) ** 2)).alias("length"),
        F.sum(F.sqrt((F.col("x1") - F.col("x0")) ** 2 + (F.col("y1") - F.col("y0")) ** 2)
              * (F.col("x0") + F.col("x1")) / 2).alias("lx"),
        F.sum(F.sqrt((F.col("x1") - F.col("x0")) ** 2 + (F.col("y1") - F.col("y0")) ** 2)
              * (F.col("y0") + F.col("y1")) / 2).alias("ly"))


def measure_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area (shells minus holes), length (all lines and rings) and shell winding."""
    layer = LY.with_summary(LY.shape_layer(spark, tables_dir))
    rings = _ring_sums(layer)
    poly_area = F.when(F.col("dim") == 2, F.when(F.col("ring") == 0, F.abs("sarea")).otherwise(-F.abs(F.col("sarea"))))
    per = rings.groupBy("shape_id").agg(F.sum(F.coalesce(poly_area, F.lit(0.0))).alias("area"),
                                        F.sum("length").alias("length"),
                                        F.max(F.when((F.col("part") == 0) & (F.col("ring") == 0) & (F.col("dim") == 2),
                                                     F.col("sarea"))).alias("shell"))
    out = layer.select("shape_id", "geom_type", "finite", F.exists("parts", lambda p: p["type"] == "Polygon").alias("has_area"),
                       F.exists("parts", lambda p: p["type"] != "Point").alias("has_length")).join(per, "shape_id", "left")
    polygon = (F.col("geom_type") == "Polygon") & F.col("finite")
    ccw = F.when(polygon & (F.col("shell") > 0), True).when(polygon & (F.col("shell") < 0), False)
    # Points have neither measure, so their coordinates cannot spoil one.
    value = lambda c: F.when(~F.col("finite") & F.col(f"has_{c}"), F.lit(float("nan"))).otherwise(F.coalesce(c, F.lit(0.0))).alias(c)
    return out.select("shape_id", value("area"), value("length"), ccw.alias("shell_ccw"))


def centroid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centroid weighted by the highest dimension present; null when the weight is 0."""
    layer = LY.with_summary(LY.shape_layer(spark, tables_dir)).filter(~F.col("is_empty") & F.col("finite"))
    dims = layer.select("shape_id", F.array_max(F.transform("parts", lambda p: F.when(
        F.size(p["rings"]) > 0, _member_dim(p["type"])))).alias("dim_max"))
    rings = _ring_sums(layer)
    sgn = F.when(F.col("ring") == 0, F.lit(1.0)).otherwise(F.lit(-1.0)) * F.signum("sarea")
    area = rings.filter(F.col("dim") == 2).groupBy("shape_id").agg(
        F.sum(sgn * F.col("sarea")).alias("a"), F.sum(sgn * F.col("mx")).alias("mx"), F.sum(sgn * F.col("my")).alias("my"))
    lines = rings.filter(F.col("dim") == 1).groupBy("shape_id").agg(
        F.sum("length").alias("l"), F.sum("lx").alias("lx"), F.sum("ly").alias("ly"))
    v = LY.vertices(layer).filter(F.col("type") == "Point").groupBy("shape_id").agg(
        F.count("*").alias("n"), F.sum("x").alias("sx"), F.sum("y").alias("sy"))
    j = dims.join(area, "shape_id", "left").join(lines, "shape_id", "left").join(v, "shape_id", "left")
    x = (F.when(F.col("dim_max") == 2, F.when(F.col("a") != 0, F.col("mx") / (6 * F.col("a"))))
         .when(F.col("dim_max") == 1, F.when(F.col("l") > 0, F.col("lx") / F.col("l")))
         .otherwise(F.when(F.col("n") > 0, F.col("sx") / F.col("n"))))
    y = (F.when(F.col("dim_max") == 2, F.when(F.col("a") != 0, F.col("my") / (6 * F.col("a"))))
         .when(F.col("dim_max") == 1, F.when(F.col("l") > 0, F.col("ly") / F.col("l")))
         .otherwise(F.when(F.col("n") > 0, F.col("sy") / F.col("n"))))
    return j.select("shape_id", x.alias("x"), y.alias("y"))


def distinct_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct finite vertex positions per layer, with vertex and shape counts."""
    layer = LY.shape_layer(spark, tables_dir)
    v = LY.vertices(layer).join(layer.select("shape_id", "layer"), "shape_id")
    v = v.filter(T.is_finite("x") & T.is_finite("y"))
    return (v.select("layer", "shape_id", no_negative_zero("x").alias("x"), no_negative_zero("y").alias("y"))
            .groupBy("layer", "x", "y").agg(F.count("*").alias("vertices"), F.count_distinct("shape_id").alias("shapes")))


# The affine map used by the standard run: a rotation by about 36.87 degrees and a shift.
DEFAULT_AFFINE = (0.8, -0.6, 1000.0, 0.6, 0.8, -500.0)


def affine(vertices: DataFrame, a, b, c, d, e, f) -> DataFrame:
    """x' = a*x + b*y + c, y' = d*x + e*y + f on every vertex row; z unchanged."""
    x, y = F.col("x"), F.col("y")
    return vertices.withColumns({"x": x * a + y * b + F.lit(c), "y": x * d + y * e + F.lit(f)})


def transform_layer(spark: SparkSession, tables_dir: str, coefficients=DEFAULT_AFFINE) -> DataFrame:
    return affine(explode_vertices(spark, tables_dir), *coefficients)


def map_layer(layer: DataFrame, fn, each: str = "vertex") -> DataFrame:
    """Apply ``fn``, a function of a Column, to every ``vertex``, ``ring`` or ``part`` and refresh the bounds.

    It takes and returns a vertex struct, an array of vertices, or a part struct of ``top``,
    ``type`` and ``rings``.  All other structure stays.
    """
    rings = fn if each == "ring" else lambda r: F.transform(r, fn)
    parts = fn if each == "part" else lambda p: p.withField("rings", F.transform(p["rings"], rings))
    return LY.with_summary(layer.withColumn("parts", F.transform("parts", parts)).drop(
        "num_points", "is_empty", "finite", "xmin", "ymin", "xmax", "ymax"))


def map_layer_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The standard run of ``map_layer``: the default affine map on every vertex, then new bounds."""
    a, b, c, d, e, f = DEFAULT_AFFINE
    fn = lambda v: F.struct((v["x"] * a + v["y"] * b + F.lit(c)).alias("x"),
                            (v["x"] * d + v["y"] * e + F.lit(f)).alias("y"), v["z"].alias("z"))
    out = map_layer(LY.shape_layer(spark, tables_dir), fn)
    return out.select("shape_id", "geom_type", "num_points", "xmin", "ymin", "xmax", "ymax")


def _ring_area(ring) -> F.Column:
    """Absolute shoelace area, measured from the first vertex so that far rings keep their digits."""
    first, n = F.get(ring, F.lit(0)), F.greatest(F.size(ring) - 1, F.lit(0))
    turn = lambda s: ((s["0"]["x"] - first["x"]) * (s["1"]["y"] - first["y"]) - (s["1"]["x"] - first["x"]) * (s["0"]["y"] - first["y"]))
    return F.abs(F.aggregate(F.arrays_zip(F.slice(ring, F.lit(1), n), F.slice(ring, F.lit(2), n)), F.lit(0.0), lambda total, s: total + turn(s))) / 2


def without_small_rings(layer: DataFrame, least_area: float) -> DataFrame:
    """The layer without holes and polygons below an area; members left empty go too.

    ``nesting`` is left out, since it no longer describes the parts.
    """
    def keep(part):
        large = F.filter(part["rings"], lambda r: _ring_area(r) >= least_area)
        shell = F.coalesce(_ring_area(F.get(part["rings"], F.lit(0))) >= least_area, F.lit(False))
        return part.withField("rings", F.when(part["type"] != "Polygon", part["rings"]).when(shell, large).otherwise(F.slice(part["rings"], 1, 0)))

    kept = map_layer(layer.drop("nesting"), keep, each="part")
    kept = kept.withColumn("parts", F.filter("parts", lambda p: F.size(F.flatten(p["rings"])) > 0))
    return kept.withColumn("num_parts", F.size(F.array_distinct(F.transform("parts", lambda p: p["top"]))))


def drop_small_rings(spark: SparkSession, tables_dir: str, least_area: float = 50.0) -> DataFrame:
    """Counts and bounds of every finite shape once holes and polygons below an area are gone."""
    kept = without_small_rings(_layer(spark, tables_dir).filter("finite"), least_area)
    rings = F.size(F.flatten(F.transform(F.filter("parts", lambda p: p["type"] == "Polygon"), lambda p: p["rings"])))
    return kept.select("shape_id", "is_empty", "num_parts", rings.alias("num_rings"), "num_points", "xmin", "ymin", "xmax", "ymax")


def line_boundaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boundary points of each line shape under four rules on ``n``, how many line ends lie at a point.

    ``mod2`` takes odd n, ``endpoint`` any, ``multivalent`` above one and ``monovalent`` one.
    The ends of a single open line are its boundary under every rule.
    """
    lines = (_layer(spark, tables_dir).filter(F.col("finite") & F.col("geom_type").isin("LineString", "MultiLineString"))
             .select("shape_id", "geom_type", F.explode("parts").alias("part")).select("shape_id", "geom_type", F.get("part.rings", F.lit(0)).alias("line"))
             .filter(F.size("line") > 0))
    ends = (lines.select("shape_id", "geom_type", F.explode(F.array(F.get("line", F.lit(0)), _last(F.col("line")))).alias("p"))
            .groupBy("shape_id", "geom_type", no_negative_zero("p.x").alias("x"), no_negative_zero("p.y").alias("y")).agg(F.count("*").alias("n")))
    n = F.col("n")
    always = (F.col("geom_type") == "LineString") & (n == 1)
    rules = {"mod2": n % 2 == 1, "endpoint": n > 0, "multivalent": n > 1, "monovalent": n == 1}
    held = F.array_compact(F.array(*[F.when(always | on, F.lit(rule)) for rule, on in rules.items()]))
    return ends.select("shape_id", F.explode(held).alias("rule"), "x", "y")


def reduce_precision(spark: SparkSession, tables_dir: str, scale: float = 0.1) -> DataFrame:
    """Snap to a 1/scale grid (halves up), drop repeats and collapsed lines and rings."""
    layer = LY.with_summary(LY.shape_layer(spark, tables_dir)).filter(F.col("finite"))
    v = LY.vertices(layer)
    snap = lambda c: F.floor(F.col(c) * scale + 0.5) / scale
    v = v.withColumns({"x": snap("x"), "y": snap("y")})
    w = Window.partitionBy("shape_id", "part", "ring").orderBy("pos")
    rep = (F.lag("x").over(w) == F.col("x")) & (F.lag("y").over(w) == F.col("y"))
    v = v.withColumn("_rep", F.coalesce(rep, F.lit(False))).filter(~F.col("_rep"))
    n = F.count("*").over(Window.partitionBy("shape_id", "part", "ring"))
    v = v.withColumn("_n", n)
    keep = (F.col("type") == "Point") | ((F.col("type") == "LineString") & (F.col("_n") >= 2)) | (
        (F.col("type") == "Polygon") & (F.col("_n") >= 4))
    v = v.filter(keep)
    shells = v.filter((F.col("type") == "Polygon") & (F.col("ring") == 0)).select("shape_id", "part").distinct()
    polys = v.filter(F.col("type") == "Polygon").join(shells, ["shape_id", "part"], "left_semi")
    v = v.filter(F.col("type") != "Polygon").unionByName(polys)
    return v.select("shape_id", "part", "ring", (F.row_number().over(w) - 1).cast("int").alias("pos"), "x", "y")


def bounds_join(spark: SparkSession, tables_dir: str, pad: float = 0.0, cell=None) -> DataFrame:
    """Parcels paired with shapes whose bounds meet, parcels widened by ``pad``."""
    p = T.parcel_rectangles(spark, tables_dir, positive_area=False)
    s = _layer(spark, tables_dir).filter(~F.col("is_empty") & F.col("xmin").isNotNull())
    a = p.select(F.col("parcel_id").alias("a_parcel_id"), *[F.col(c).alias(f"a_{c}") for c in ("xmin", "ymin", "xmax", "ymax")])
    b = s.select(F.col("shape_id").alias("b_shape_id"), *[F.col(c).alias(f"b_{c}") for c in ("xmin", "ymin", "xmax", "ymax")])
    return box_pairs(a, b, cell=cell, pad=pad).select(F.col("a_parcel_id").alias("parcel_id"),
                                                      F.col("b_shape_id").alias("shape_id"))


# The standard query window over the dense centre.
FILTER_WINDOW = (45000.0, 48000.0, 52000.0, 55000.0)


def window_filter(spark: SparkSession, tables_dir: str, window=FILTER_WINDOW) -> DataFrame:
    """Shapes meeting a closed window, with covers and contains flags."""
    wx0, wy0, wx1, wy1 = window
    layer = _layer(spark, tables_dir).filter(~F.col("is_empty") & F.col("finite"))
    cand = layer.filter((F.col("xmin") <= wx1) & (F.col("xmax") >= wx0) & (F.col("ymin") <= wy1) & (F.col("ymax") >= wy0))
    v = LY.vertices(cand)
    inside = (F.col("x") >= wx0) & (F.col("x") <= wx1) & (F.col("y") >= wy0) & (F.col("y") <= wy1)
    strict = (F.col("x") > wx0) & (F.col("x") < wx1) & (F.col("y") > wy0) & (F.col("y") < wy1)
    pv = v.groupBy("shape_id").agg(F.min(inside.cast("int")).alias("all_in"), F.max(inside.cast("int")).alias("any_in"),
                                   F.max((strict & (F.col("type") == "Point")).cast("int")).alias("pt_strict"))
    s = LY.segments(cand)
    corners = [(wx0, wy0), (wx1, wy0), (wx1, wy1), (wx0, wy1)]
    cs = [cross("x0", "y0", "x1", "y1", F.lit(cx), F.lit(cy)) for cx, cy in corners]
    all_pos = cs[0] > 0
    all_neg = cs[0] < 0
    for c in cs[1:]:
        all_pos, all_neg = all_pos & (c > 0), all_neg & (c < 0)
    seg_meets = ((F.least("x0", "x1") <= wx1) & (F.greatest("x0", "x1") >= wx0)
                 & (F.least("y0", "y1") <= wy1) & (F.greatest("y0", "y1") >= wy0) & ~all_pos & ~all_neg)
    on_edge = (((F.col("x0") == wx0) & (F.col("x1") == wx0)) | ((F.col("x0") == wx1) & (F.col("x1") == wx1))
               | ((F.col("y0") == wy0) & (F.col("y1") == wy0)) | ((F.col("y0") == wy1) & (F.col("y1") == wy1)))
    # Crossing parity of a ray cast left from the window's centre, per polygon member.
    cx, cy = (wx0 + wx1) / 2, (wy0 + wy1) / 2
    up = (F.col("y0") <= cy) & (cy < F.col("y1")) & (cross("x0", "y0", "x1", "y1", F.lit(cx), F.lit(cy)) < 0)
    down = (F.col("y1") <= cy) & (cy < F.col("y0")) & (cross("x0", "y0", "x1", "y1", F.lit(cx), F.lit(cy)) > 0)
    ps = s.groupBy("shape_id").agg(F.max(seg_meets.cast("int")).alias("seg_meets"),
                                   F.max((seg_meets & ~on_edge).cast("int")).alias("seg_inner"))
    # A covered polygon that is not flat reaches into the window's interior.
    turn = F.sum((F.col("x0") - wx0) * (F.col("y1") - wy0) - (F.col("x1") - wx0) * (F.col("y0") - wy0))
    full = (s.filter((F.col("dim") == 2) & (F.col("ring") == 0)).groupBy("shape_id", "part").agg(turn.alias("turn"))
            .groupBy("shape_id").agg(F.max((F.col("turn") != 0).cast("int")).alias("full")))
    parity = (s.filter(F.col("dim") == 2).groupBy("shape_id", "part")
              .agg(F.sum((up | down).cast("int")).alias("k"))
              .groupBy("shape_id").agg(F.max((F.col("k") % 2 == 1).cast("int")).alias("holds_window")))
    j = cand.select("shape_id").join(pv, "shape_id", "left").join(ps, "shape_id", "left").join(parity, "shape_id", "left").join(full, "shape_id", "left")
    meets = (F.coalesce("any_in", F.lit(0)) + F.coalesce("seg_meets", F.lit(0)) + F.coalesce("holds_window", F.lit(0))) > 0
    covers = F.col("all_in") == 1
    contains = covers & ((F.coalesce("pt_strict", F.lit(0)) == 1) | (F.coalesce("seg_inner", F.lit(0)) == 1)
                         | (F.coalesce("full", F.lit(0)) == 1))
    return j.filter(meets).select("shape_id", covers.alias("covers"), contains.alias("contains"))


def _member_key(p):
    """Sort key of one leaf member: class rank, then its vertex sequence (shell for polygons)."""
    rank = F.when(p["type"] == "Point", 0).when(p["type"] == "LineString", 2).otherwise(4)
    seq = F.transform(F.coalesce(F.get(p["rings"], 0), F.array().cast(f"array<{LY.VERTEX}>")),
                      lambda v: F.struct(v["x"].alias("x"), v["y"].alias("y")))
    return F.struct(rank.alias("c"), seq.alias("s"))


def _collection_batches(batches):
    """Members of collections in one list that compares like nested lists: each list of members ends in a mark below all classes."""
    def flat(rank, form):
        if CLASS_ORDER[rank] in ("Point", "LineString", "Polygon"):
            return [{"c": rank, "s": [{"x": x, "y": y} for x, y in form]}]
        return [{"c": rank, "s": []}, *(m for k in dict.fromkeys(form) for m in flat(*k)), {"c": -1, "s": []}]

    for b in slices(batches):
        d = b.to_pydict()
        keys = [flat(*_members(json.loads(n), iter(p), _as_stored))[1:-1] for n, p in zip(d["nesting"], d["parts"])]
        kind = pa.list_(pa.struct([("c", pa.int32()), ("s", pa.list_(pa.struct([("x", pa.float64()), ("y", pa.float64())])))]))
        yield pa.RecordBatch.from_arrays([pa.array(d["shape_id"], pa.int64()), b.column("_c"), b.column("_e"), pa.array(keys, kind)],
                                         names=["shape_id", "_c", "_e", "_k"])


def sort_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank 1..n of every shape in geometry order (class, empties first, vertices, then id)."""
    return sorted_shapes(_layer(spark, tables_dir))


def sorted_shapes(layer: DataFrame) -> DataFrame:
    cls = F.array_position(F.array(*[F.lit(c) for c in CLASS_ORDER]), F.col("geom_type"))
    members = F.array_distinct(F.array_sort(F.transform("parts", _member_key)))
    layer = layer.withColumns({"_c": cls, "_e": ~F.col("is_empty")})
    nested = F.col("geom_type") == "GeometryCollection"
    keyed = layer.filter(~nested).select("shape_id", "_c", "_e", members.alias("_k")).union(
        layer.filter(nested).select("shape_id", "_c", "_e", "nesting", "parts").mapInArrow(
            _collection_batches, "shape_id long, _c long, _e boolean, _k array<struct<c: int, s: array<struct<x: double, y: double>>>>"))
    ranked = dense_index(keyed, [], ["_c", "_e", "_k", "shape_id"], keep=["shape_id"])
    return ranked.select("shape_id", (F.col("_idx") + 1).alias("rank"))


def _ring_norm(points, clockwise):
    points = points[:-1]
    area = sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(points, points[1:] + points[:1]))
    if (area > 0) == clockwise:
        points = points[::-1]
    k = min(range(len(points)), key=points.__getitem__)
    return (*points[k:], *points[:k + 1])


def _line_norm(points):
    for a, b in zip(points, points[::-1]):
        if a != b:
            return tuple(points[::-1] if b < a else points)
    return tuple(points)


def _normal(gtype, rings):
    if gtype == "Polygon":
        return (_ring_norm(rings[0], True), *sorted(_ring_norm(r, False) for r in rings[1:]))
    return _line_norm(rings[0]) if gtype == "LineString" else tuple(rings[0])


def _as_stored(gtype, rings):
    return tuple(rings[0])


def _members(nesting, leaves, form):
    """``class, form`` of a shape with sorted members; ``leaves`` gives its points, lines and polygons in order."""
    gtype, inner = nesting
    rank = CLASS_ORDER.index(gtype)
    if gtype == "GeometryCollection":
        return rank, tuple(sorted(_members(n, leaves, form) for n in inner))
    if gtype.startswith("Multi"):
        return rank, tuple(sorted(_members([gtype[5:], 0], leaves, form) for _ in range(inner)))
    # Adding 0 makes a negative zero equal to zero.
    rings = [[(v["x"] + 0.0, v["y"] + 0.0) for v in r] for r in (next(leaves, None) or {"rings": []})["rings"] if r]
    return rank, form(gtype, rings) if rings else ()


def _normal_batches(batches):
    for b in slices(batches):
        d = b.to_pydict()
        keys = []
        for gtype, nesting, parts in zip(d["geom_type"], d["nesting"], d["parts"]):
            empty = not any(r for p in parts for r in p["rings"])
            keys.append(gtype if empty else repr(_members(json.loads(nesting), iter(parts), _normal)))
        yield pa.RecordBatch.from_arrays([pa.array(d["shape_id"], pa.int64()), pa.array(keys, pa.string())],
                                         names=["shape_id", "key"])


def distinct_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of shapes equal after normalising ring starts, windings and member order."""
    return distinct_shapes_of(LY.shape_layer(spark, tables_dir))


def distinct_shapes_of(layer: DataFrame) -> DataFrame:
    keyed = layer.select("shape_id", "geom_type", "nesting", "parts").mapInArrow(
        _normal_batches, "shape_id bigint, key string")
    return keyed.groupBy("key").agg(F.min("shape_id").alias("shape_id"), F.count("*").alias("copies"),
                                    F.sort_array(F.collect_list("shape_id")).alias("shape_ids")).drop("key")


def label_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One label point on or inside each non-empty shape with finite coordinates.

    Polygons: the middle of the longest span inside a member along the
    horizontal line at that member's mid-height (earlier members win ties).
    Lines: the vertex nearest the length-weighted centroid, inner vertices
    first.  Points: the point nearest their mean.  All steps are joins and
    aggregates over the vertex and segment tables.
    """
    layer = LY.with_summary(LY.shape_layer(spark, tables_dir)).filter(~F.col("is_empty") & F.col("finite"))
    v = LY.vertices(layer)
    seg = LY.segments(layer)
    # Polygon members: spans of the mid-height line.
    mid = (v.filter((F.col("type") == "Polygon") & (F.col("ring") == 0)).groupBy("shape_id", "part")
           .agg(((F.min("y") + F.max("y")) / 2).alias("ym")))
    s = seg.filter(F.col("dim") == 2).join(mid, ["shape_id", "part"])
    hit = (((F.col("y0") <= F.col("ym")) & (F.col("ym") < F.col("y1")))
           | ((F.col("y1") <= F.col("ym")) & (F.col("ym") < F.col("y0"))))
    xs = s.filter(hit).select("shape_id", "part", "ym", (F.col("x0") + (F.col("ym") - F.col("y0"))
                                                         * (F.col("x1") - F.col("x0")) / (F.col("y1") - F.col("y0"))).alias("x"))
    w = Window.partitionBy("shape_id", "part").orderBy("x")
    xs = xs.withColumn("rn", F.row_number().over(w)).withColumn("nx", F.lead("x").over(w))
    spans = xs.filter(F.col("rn") % 2 == 1).filter(F.col("nx").isNotNull())
    poly = spans.groupBy("shape_id").agg(F.min_by(
        F.struct(((F.col("x") + F.col("nx")) / 2).alias("x"), F.col("ym").alias("y")),
        F.struct((F.col("x") - F.col("nx")).alias("neg_len"), F.col("part"))).alias("p"))
    poly = poly.select("shape_id", F.col("p.x").alias("x"), F.col("p.y").alias("y"))
    # A flat polygon has no span; its first vertex labels it.
    flat = (v.filter(F.col("type") == "Polygon").join(poly, "shape_id", "left_anti").groupBy("shape_id")
            .agg(F.min_by(F.struct("x", "y"), F.struct("part", "ring", "pos")).alias("p")).select("shape_id", "p.x", "p.y"))
    poly = poly.unionByName(flat)
    has_poly = layer.filter(F.exists("parts", lambda p: (p["type"] == "Polygon") & (F.size(p["rings"]) > 0)))
    # Line members: vertex nearest the length-weighted centroid, inner vertices preferred.
    ln = seg.filter(F.col("dim") == 1)
    length = F.sqrt((F.col("x1") - F.col("x0")) ** 2 + (F.col("y1") - F.col("y0")) ** 2)
    cen = ln.groupBy("shape_id").agg(
        F.try_divide(F.sum(length * (F.col("x0") + F.col("x1")) / 2), F.sum(length)).alias("cx"),
        F.try_divide(F.sum(length * (F.col("y0") + F.col("y1")) / 2), F.sum(length)).alias("cy"))
    lv = v.filter(F.col("type") == "LineString")
    last = F.max("pos").over(Window.partitionBy("shape_id", "part", "ring"))
    lv = lv.withColumn("inner", (F.col("pos") > 0) & (F.col("pos") < last))
    any_inner = lv.groupBy("shape_id").agg(F.max(F.col("inner").cast("int")).alias("has_inner"))
    lv = lv.join(cen, "shape_id").join(any_inner, "shape_id").filter(F.col("inner") | (F.col("has_inner") == 0))
    # Without a centroid (all segments of zero length) every vertex is equally near.
    d2 = F.coalesce((F.col("x") - F.col("cx")) ** 2 + (F.col("y") - F.col("cy")) ** 2, F.lit(0.0))
    line = lv.groupBy("shape_id").agg(F.min_by(F.struct("x", "y"), F.struct(d2.alias("d"), "part", "pos")).alias("p"))
    line = line.select("shape_id", F.col("p.x").alias("x"), F.col("p.y").alias("y"))
    has_line = layer.filter(F.exists("parts", lambda p: (p["type"] == "LineString") & (F.size(p["rings"]) > 0)))
    # Points: nearest their mean.
    pv = v.filter(F.col("type") == "Point")
    mean = pv.groupBy("shape_id").agg(F.avg("x").alias("mx"), F.avg("y").alias("my"))
    pd2 = (F.col("x") - F.col("mx")) ** 2 + (F.col("y") - F.col("my")) ** 2
    pts = pv.join(mean, "shape_id").groupBy("shape_id").agg(
        F.min_by(F.struct("x", "y"), F.struct(pd2.alias("d"), "part", "pos")).alias("p"))
    pts = pts.select("shape_id", F.col("p.x").alias("x"), F.col("p.y").alias("y"))
    ids_poly = has_poly.select("shape_id")
    ids_line = has_line.select("shape_id").join(ids_poly, "shape_id", "left_anti")
    ids_pts = layer.select("shape_id").join(ids_poly, "shape_id", "left_anti").join(ids_line, "shape_id", "left_anti")
    return (poly.join(ids_poly, "shape_id", "left_semi")
            .unionByName(line.join(ids_line, "shape_id", "left_semi"))
            .unionByName(pts.join(ids_pts, "shape_id", "left_semi")))


def snap_to_layer(spark: SparkSession, tables_dir: str, tolerance: float = 2.0, cell=None) -> DataFrame:
    """Snap footpath lines onto road vertices closer than ``tolerance``, then insert nearby road vertices.

    Both steps are grid joins (footpath vertices against road vertices, road
    vertices against the moved segments) followed by a nearest pick per row.
    """
    from ..functions.segments import nearest_on_segment
    from ..sources import lines as RL

    layer = LY.with_summary(LY.shape_layer(spark, tables_dir)).filter(
        (F.col("layer") == "footpaths") & (F.col("geom_type") == "LineString") & ~F.col("is_empty") & F.col("finite"))
    fv = LY.vertices(layer).select("shape_id", "pos", "x", "y")
    rv = RL.road_vertices(spark, tables_dir).select("x", "y").distinct()
    t = float(tolerance)
    a = fv.select(F.col("shape_id").alias("a_shape_id"), F.col("pos").alias("a_pos"), F.col("x").alias("a_x"),
                  F.col("y").alias("a_y"), F.col("x").alias("a_xmin"), F.col("y").alias("a_ymin"),
                  F.col("x").alias("a_xmax"), F.col("y").alias("a_ymax"))
    b = rv.select(F.col("x").alias("b_x"), F.col("y").alias("b_y"), F.col("x").alias("b_xmin"),
                  F.col("y").alias("b_ymin"), F.col("x").alias("b_xmax"), F.col("y").alias("b_ymax"))
    d = F.sqrt((F.col("a_x") - F.col("b_x")) ** 2 + (F.col("a_y") - F.col("b_y")) ** 2)
    near = box_pairs(a, b, cell=cell, pad=t).filter(d < t)
    snap = near.groupBy("a_shape_id", "a_pos").agg(
        F.min_by(F.struct("b_x", "b_y"), F.struct(d.alias("d"), "b_x", "b_y")).alias("s"))
    moved = (fv.join(snap.select(F.col("a_shape_id").alias("shape_id"), F.col("a_pos").alias("pos"), "s"),
                     ["shape_id", "pos"], "left")
             .select("shape_id", "pos", F.coalesce("s.b_x", "x").alias("x"), F.coalesce("s.b_y", "y").alias("y")))
    w = Window.partitionBy("shape_id").orderBy("pos")
    segs = (moved.select("shape_id", "pos", F.col("x").alias("x0"), F.col("y").alias("y0"),
                         F.lead("x").over(w).alias("x1"), F.lead("y").over(w).alias("y1"))
            .filter(F.col("x1").isNotNull()))
    sa = rv.select(F.col("x").alias("a_x"), F.col("y").alias("a_y"), F.col("x").alias("a_xmin"),
                   F.col("y").alias("a_ymin"), F.col("x").alias("a_xmax"), F.col("y").alias("a_ymax"))
    sb = segs.select(F.col("shape_id").alias("b_shape_id"), F.col("pos").alias("b_pos"),
                     *[F.col(c).alias(f"b_{c}") for c in ("x0", "y0", "x1", "y1")],
                     F.least("x0", "x1").alias("b_xmin"), F.least("y0", "y1").alias("b_ymin"),
                     F.greatest("x0", "x1").alias("b_xmax"), F.greatest("y0", "y1").alias("b_ymax"))
    tt, qx, qy = nearest_on_segment("a_x", "a_y", "b_x0", "b_y0", "b_x1", "b_y1")
    ds = F.sqrt((F.col("a_x") - qx) ** 2 + (F.col("a_y") - qy) ** 2)
    cand = box_pairs(sa, sb, cell=cell, pad=t).withColumn("d", ds).withColumn("tt", tt).filter(F.col("d") < t)
    own = moved.select(F.col("shape_id").alias("b_shape_id"), F.col("x").alias("a_x"), F.col("y").alias("a_y"))
    cand = cand.join(own, ["b_shape_id", "a_x", "a_y"], "left_anti")
    ins = cand.groupBy("b_shape_id", "a_x", "a_y").agg(F.min_by(F.struct("b_pos", "tt"), F.struct("d", "b_pos")).alias("s"))
    inserted = ins.select(F.col("b_shape_id").alias("shape_id"), F.col("s.b_pos").alias("pos"),
                          F.col("s.tt").alias("t"), F.col("a_x").alias("x"), F.col("a_y").alias("y"))
    allv = moved.withColumn("t", F.lit(-1.0)).unionByName(inserted.select("shape_id", "pos", "t", "x", "y"))
    wo = Window.partitionBy("shape_id").orderBy("pos", "t")
    rep = (F.lag("x").over(wo) == F.col("x")) & (F.lag("y").over(wo) == F.col("y"))
    allv = allv.withColumn("_rep", F.coalesce(rep, F.lit(False))).filter(~F.col("_rep"))
    return allv.select("shape_id", (F.row_number().over(wo) - 1).cast("int").alias("pos"), "x", "y")


def _valid_polygon_segments(spark, tables_dir):
    from .quality_jobs import first_defects
    from ..session import cut_lineage
    layer = cut_lineage(LY.with_summary(LY.shape_layer(spark, tables_dir)).filter(
        F.col("geom_type").isin("Polygon", "MultiPolygon") & ~F.col("is_empty") & F.col("finite")))
    valid = layer.join(first_defects(layer).select("shape_id"), "shape_id", "left_anti")
    segs = LY.segments(valid).filter(F.col("dim") == 2)
    return segs.join(valid.select("shape_id", "layer"), "shape_id")


def union_polygons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rings of the union of each layer's valid polygons."""
    from ..operators.poly_union import union_polygon_rings
    return union_polygon_rings(_valid_polygon_segments(spark, tables_dir), ["layer"]).select(
        "layer", "part", "ring", "pos", "x", "y")


def simplify_preserving_topology(spark: SparkSession, tables_dir: str, tolerance: float = 5.0) -> DataFrame:
    """Douglas-Peucker on every line and ring, refusing results that cross.

    Each line and ring is simplified on its own (rings keep at least four
    vertices, lines two).  Simplified segments of one shape are then paired
    with the grid join; any line or ring whose simplified form crosses itself
    or another member properly is returned unsimplified.  An original that is put back
    can cross a simplified neighbour, so this is repeated until no added crossing is left.
    """
    from ..operators.noding import meetings
    from ..operators.simplify import simplify_lines
    from ..session import cut_lineage
    layer = LY.with_summary(LY.shape_layer(spark, tables_dir)).filter(~F.col("is_empty") & F.col("finite"))
    v = LY.vertices(layer).filter(F.col("type") != "Point")
    keys = ["shape_id", "part", "ring"]
    simp = cut_lineage(simplify_lines(v.select(*keys, "pos", "x", "y"), keys, tolerance))
    n = simp.groupBy(*keys).agg(F.count("*").alias("n"))
    types = v.select(*keys, "type").distinct()
    short = n.join(types, keys).filter(((F.col("type") == "Polygon") & (F.col("n") < 4)) | (F.col("n") < 2)).select(*keys)
    w = Window.partitionBy(*keys).orderBy("pos")
    revert = cut_lineage(short.distinct())
    while True:
        mixed = cut_lineage(simp.join(revert, keys, "left_anti").unionByName(
            v.select(*keys, "pos", "x", "y").join(revert, keys, "left_semi")))
        segs = (mixed.select(*keys, "pos", F.col("x").alias("x0"), F.col("y").alias("y0"),
                             F.lead("x").over(w).alias("x1"), F.lead("y").over(w).alias("y1"))
                .filter(F.col("x1").isNotNull()).withColumn("nseg", F.lit(0)))
        m = meetings(segs, keys, same_shape="shape_id").filter(F.col("mt.proper"))
        # Crossings between two originals were there before.
        crossed = cut_lineage(m.select(*[F.col(f"a_{k}").alias(k) for k in keys])
                              .unionByName(m.select(*[F.col(f"b_{k}").alias(k) for k in keys])).distinct()
                              .join(revert, keys, "left_anti"))
        if crossed.isEmpty():
            return mixed
        revert = cut_lineage(revert.unionByName(crossed))
