"""Shape layers: bulk import of WKT/WKB columns and bulk export.

``import_shapes`` parses every row on the executors with ``mapInArrow`` (one
Arrow batch at a time, see :mod:`tessera.sources.wkx`) into a typed layer:

    shape_id, layer, geom_type, srid, has_z, num_parts,
    parts: array<struct<top:int, type:string, rings:array<array<struct<x,y,z>>>>>,
    nesting: string (JSON of the types and members, which only the export reads),
    reject: string (null when the row parsed)

Everything downstream (vertex and segment tables, bounds, measures) is built
from ``parts`` with Spark's array functions and explodes.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..llm.batches import slices
from . import wkx
from .tables import read_table

VERTEX = "struct<x:double,y:double,z:double>"
PARTS = f"array<struct<top:int,type:string,rings:array<array<{VERTEX}>>>>"
LAYER_SCHEMA = (f"shape_id bigint, layer string, geom_type string, srid int, has_z boolean, "
                f"num_parts int, parts {PARTS}, nesting string, reject string")

_VERTEX_T = pa.struct([("x", pa.float64()), ("y", pa.float64()), ("z", pa.float64())])
_PARTS_T = pa.list_(pa.struct([("top", pa.int32()), ("type", pa.string()),
                               ("rings", pa.list_(pa.list_(_VERTEX_T)))]))


def _parse_batches(batches):
    for b in slices(batches):
        d = b.to_pydict()
        out = {k: [] for k in ("shape_id", "layer", "geom_type", "srid", "has_z", "num_parts", "parts", "nesting", "reject")}
        for sid, layer, srid, wkt, wkb in zip(d["shape_id"], d["layer"], d["srid"], d["wkt"], d["wkb"]):
            g, reason = None, None
            try:
                if wkt is not None:
                    g = wkx.parse_wkt(wkt)
                elif wkb is not None:
                    g = wkx.parse_wkb(wkb)
                else:
                    reason = "missing"
            except wkx.ParseError as exc:
                reason = f"unparseable: {exc}"
            out["shape_id"].append(sid)
            out["layer"].append(layer)
            out["reject"].append(reason)
            if g is None:
                for k in ("geom_type", "srid", "has_z", "num_parts", "parts", "nesting"):
                    out[k].append(None)
                continue
            gtype, esrid, has_z, nparts, parts, nesting = g
            out["geom_type"].append(gtype)
            out["srid"].append(esrid if esrid is not None else (srid if srid is not None else 0))
            out["has_z"].append(has_z)
            out["num_parts"].append(nparts)
            out["nesting"].append(json.dumps(nesting))
            out["parts"].append([{"top": t, "type": ty, "rings": [[{"x": v[0], "y": v[1], "z": v[2]} for v in r]
                                                                    for r in rings]}
                                 for t, ty, rings in parts])
        yield pa.RecordBatch.from_arrays([
            pa.array(out["shape_id"], pa.int64()), pa.array(out["layer"], pa.string()),
            pa.array(out["geom_type"], pa.string()), pa.array(out["srid"], pa.int32()),
            pa.array(out["has_z"], pa.bool_()), pa.array(out["num_parts"], pa.int32()),
            pa.array(out["parts"], _PARTS_T), pa.array(out["nesting"], pa.string()),
            pa.array(out["reject"], pa.string())],
            names=list(out))


def parse_shapes(shapes: DataFrame) -> DataFrame:
    """All rows of a shapes table parsed; rejected rows keep a reason and null geometry.

    Re-delivered copies (identical rows sharing a shape_id) are dropped first.
    """
    src = shapes.select("shape_id", "layer", F.col("srid").cast("int").alias("srid"), "wkt", "wkb")
    src = src.dropDuplicates(["shape_id"])
    return src.mapInArrow(_parse_batches, LAYER_SCHEMA)


def all_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_shapes(read_table(spark, tables_dir, "shapes"))


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reject").isNull()).drop("reject")


def rejects(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reject").isNotNull()).select("shape_id", "layer", F.col("reject").alias("reason"))


def shape_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted shapes only."""
    return accepted(all_shapes(spark, tables_dir))


_FINITE = "(v -> NOT isnan(v.x) AND NOT isnan(v.y) AND abs(v.x) < double('inf') AND abs(v.y) < double('inf'))"


def with_summary(layer: DataFrame) -> DataFrame:
    """Add is_empty, num_points, finite (all coordinates finite) and NaN-ignoring bounds."""
    verts = F.flatten(F.flatten(F.transform("parts", lambda p: p["rings"])))
    return (layer.withColumn("_v", verts)
            .withColumn("num_points", F.size("_v").cast("int"))
            .withColumn("is_empty", F.size("_v") == 0)
            .withColumn("finite", F.expr(f"forall(_v, {_FINITE})"))
            .withColumn("_xs", F.filter(F.transform("_v", lambda v: v["x"]), lambda x: ~F.isnan(x)))
            .withColumn("_ys", F.filter(F.transform("_v", lambda v: v["y"]), lambda y: ~F.isnan(y)))
            .withColumn("xmin", F.array_min("_xs")).withColumn("ymin", F.array_min("_ys"))
            .withColumn("xmax", F.array_max("_xs")).withColumn("ymax", F.array_max("_ys"))
            .drop("_v", "_xs", "_ys"))


def vertices(layer: DataFrame) -> DataFrame:
    """One row per stored vertex: shape_id, part, ring, pos, x, y, z, type."""
    p = layer.select("shape_id", F.posexplode("parts").alias("part", "p"))
    r = p.select("shape_id", "part", F.col("p.type").alias("type"), F.posexplode("p.rings").alias("ring", "r"))
    v = r.select("shape_id", "part", "type", "ring", F.posexplode("r").alias("pos", "v"))
    return v.select("shape_id", F.col("part").cast("int").alias("part"), F.col("ring").cast("int").alias("ring"),
                    F.col("pos").cast("int").alias("pos"), F.col("v.x").alias("x"), F.col("v.y").alias("y"),
                    F.col("v.z").alias("z"), "type")


def segments(layer: DataFrame) -> DataFrame:
    """One row per segment of lines and polygon rings: shape_id, part, ring, pos, dim, x0, y0, x1, y1."""
    p = layer.select("shape_id", F.posexplode("parts").alias("part", "p")).filter(F.col("p.type") != "Point")
    r = p.select("shape_id", "part", F.col("p.type").alias("type"), F.posexplode("p.rings").alias("ring", "r"))
    pairs = F.arrays_zip(F.slice("r", 1, F.greatest(F.size("r") - 1, F.lit(0))),
                         F.slice("r", 2, F.greatest(F.size("r") - 1, F.lit(0))))
    s = r.select("shape_id", "part", "type", "ring", F.posexplode(pairs).alias("pos", "s"))
    return s.select("shape_id", F.col("part").cast("int").alias("part"), F.col("ring").cast("int").alias("ring"),
                    F.col("pos").cast("int").alias("pos"),
                    F.when(F.col("type") == "Polygon", 2).otherwise(1).alias("dim"),
                    F.col("s.0.x").alias("x0"), F.col("s.0.y").alias("y0"),
                    F.col("s.1.x").alias("x1"), F.col("s.1.y").alias("y1"))


def _export_batches(batches):
    for b in slices(batches):
        d = b.to_pydict()
        wkts, hexes = [], []
        for nesting, parts in zip(map(json.loads, d["nesting"]), d["parts"]):
            leaves = [(p["top"], p["type"], [[(v["x"], v["y"], None) for v in r] for r in p["rings"]]) for p in parts]
            wkts.append(wkx.to_wkt(nesting, leaves))
            hexes.append(wkx.to_wkb(nesting, leaves).hex().upper())
        yield pa.RecordBatch.from_arrays([pa.array(d["shape_id"], pa.int64()), pa.array(wkts, pa.string()),
                                          pa.array(hexes, pa.string())], names=["shape_id", "wkt", "wkb_hex"])


def export(layer: DataFrame) -> DataFrame:
    """Canonical WKT and big-endian 2-D WKB (hex) of every shape."""
    return layer.select("shape_id", "nesting", "parts").mapInArrow(
        _export_batches, "shape_id bigint, wkt string, wkb_hex string")
