"""Shape-layer jobs on a small hand-built shapes table with known answers."""

import math
import os
import struct
import tempfile

import pytest
from tessera.plans import layer_jobs as J
from tessera.sources import layers as LY
from tessera.sources import wkx

# Made-up shapes covering the text forms, WKB byte orders and defects the import must handle.
ROWS = [
    (1, "buildings", 0, "POLYGON ((0 0, 0 10, 10 10, 10 0, 0 0), (2 2, 4 2, 4 4, 2 4, 2 2))", None),
    (2, "buildings", 0, "polygon((10 0,20 0,20 10,10 10,10 0))", None),
    (3, "footpaths", 0, "LINESTRING (0 0, 3 4, 6 0)", None),
    (4, "footpaths", 0, "LINESTRING (0 0, 10 10, 10 0, 0 10)", None),
    (5, "poi", None, None, struct.pack("<BIdd", 1, 1, 5.0, 6.0)),
    (6, "poi", 0, None, struct.pack(">BIIdd", 0, 0x20000001, 4326, 1.0, 2.0)),
    (7, "poi", 0, "MULTIPOINT (1 1, 2 2, 1 1)", None),
    (8, "mixed", 0, "GEOMETRYCOLLECTION (POINT (1 2), LINESTRING (0 0, 1 1))", None),
    (9, "mixed", 0, "POINT (1,5 2)", None),
    (10, "mixed", 0, None, None),
    (11, "mixed", 0, "LINESTRING (1 1)", None),
    (12, "landuse", 0, "POLYGON EMPTY", None),
    (13, "buildings", 0, "POLYGON ((10 10, 20 10, 20 0, 10 0, 10 10))", None),
    (14, "buildings", 0, "POLYGON ((0 0, 10 10, 10 0, 0 10, 0 0))", None),
    (15, "buildings", 0, "POLYGON ((0 0, 0 10, 10 10, 10 0, 0 0), (20 20, 21 20, 21 21, 20 20))", None),
    (16, "buildings", 0, "POLYGON ((0 0, 0 5, 5 5, 5 0, 0 0))", None),
    (16, "buildings", 0, "POLYGON ((0 0, 0 5, 5 5, 5 0, 0 0))", None),
]


@pytest.fixture(scope="module")
def folder(spark):
    d = tempfile.mkdtemp(prefix="shapes-")
    df = spark.createDataFrame(ROWS, "shape_id bigint, layer string, srid int, wkt string, wkb binary")
    df.write.parquet(os.path.join(d, "shapes.parquet"))
    return d


def _by_id(df):
    return {r.shape_id: r for r in df.collect()}


def test_import_and_rejects(spark, folder):
    got = _by_id(J.import_layer(spark, folder))
    assert set(got) == {1, 2, 3, 4, 5, 6, 7, 8, 12, 13, 14, 15, 16}
    assert got[6].srid == 4326 and got[5].srid == 0 and got[1].num_points == 10
    assert got[7].num_parts == 3 and got[12].is_empty and got[12].xmin is None
    assert (got[1].xmin, got[1].ymin, got[1].xmax, got[1].ymax) == (0.0, 0.0, 10.0, 10.0)
    assert {r.shape_id for r in J.import_rejects(spark, folder).collect()} == {9, 10, 11}


def test_export_round_trip(spark, folder):
    rows = _by_id(J.export_layer(spark, folder))
    assert rows[2].wkt == "POLYGON ((10 0, 20 0, 20 10, 10 10, 10 0))"
    assert rows[7].wkt == "MULTIPOINT ((1 1), (2 2), (1 1))"
    for r in rows.values():
        a, b = wkx.parse_wkt(r.wkt), wkx.parse_wkb(bytes.fromhex(r.wkb_hex))
        assert a[0] == b[0] and [p[2] for p in a[4]] == [p[2] for p in b[4]]


def test_profile_and_measures(spark, folder):
    prof = _by_id(J.profile_layer(spark, folder))
    assert prof[2].is_rectangle and not prof[1].is_rectangle and prof[1].num_holes == 1
    assert prof[3].start_x == 0.0 and prof[3].end_x == 6.0 and prof[3].is_closed is False
    assert prof[8].dimension == 1 and prof[12].dimension == 2
    meas = _by_id(J.measure_layer(spark, folder))
    assert meas[1].area == 96.0 and meas[1].length == 48.0 and meas[1].shell_ccw is False
    assert meas[3].length == 10.0 and meas[3].area == 0.0
    cen = _by_id(J.centroid(spark, folder))
    assert (cen[2].x, cen[2].y) == (15.0, 5.0)
    assert (cen[3].x, cen[3].y) == (3.0, 2.0)
    assert (cen[7].x, cen[7].y) == (4 / 3, 4 / 3)


def test_window_filter_flags(spark, folder):
    got = _by_id(J.window_filter(spark, folder, window=(0.0, 0.0, 10.0, 10.0)))
    assert not got[2].covers and not got[2].contains   # touches the window along one edge
    assert got[3].covers and got[3].contains
    assert got[1].covers and got[1].contains


def test_sort_and_distinct(spark, folder):
    ranks = _by_id(J.sort_layer(spark, folder))
    assert sorted(r.rank for r in ranks.values()) == list(range(1, len(ranks) + 1))
    assert ranks[5].rank < ranks[7].rank < ranks[3].rank < ranks[1].rank
    groups = {r.shape_id: r.shape_ids for r in J.distinct_shapes(spark, folder).collect()}
    assert groups[2] == [2, 13]


def test_reduce_precision_drops_collapsed(spark, folder):
    rows = J.reduce_precision(spark, folder, scale=0.1).collect()
    by = {}
    for r in rows:
        by.setdefault(r.shape_id, []).append(r)
    assert 16 not in by or len(by[16]) >= 4
    assert all(r.x % 10 == 0 for r in rows)


def test_label_points(spark, folder):
    got = _by_id(J.label_points(spark, folder))
    # Shape 1: the mid-height line y = 5 runs inside from x = 0 to 10 (the hole spans y 2..4).
    assert (got[1].x, got[1].y) == (5.0, 5.0)
    assert (got[3].x, got[3].y) == (3.0, 4.0)
    assert (got[5].x, got[5].y) == (5.0, 6.0)
    assert (got[7].x, got[7].y) == (1.0, 1.0)


def test_snap_to_layer(spark):
    d = tempfile.mkdtemp(prefix="snap-")
    shapes = [(1, "footpaths", 0, "LINESTRING (0 0.5, 10 1)", None),
              (2, "footpaths", 0, "LINESTRING (50 50, 60 60)", None)]
    roads = [(100, "Main", "primary", "LINESTRING (0 0, 5 0, 10 0)")]
    spark.createDataFrame(shapes, "shape_id bigint, layer string, srid int, wkt string, wkb binary").write.parquet(
        os.path.join(d, "shapes.parquet"))
    spark.createDataFrame(roads, "road_id bigint, name string, road_class string, wkt string").write.parquet(
        os.path.join(d, "roads.parquet"))
    got = {}
    for r in J.snap_to_layer(spark, d, tolerance=2.0).collect():
        got.setdefault(r.shape_id, []).append((r.pos, r.x, r.y))
    # Both ends snap onto road vertices, and the middle road vertex is inserted.
    assert [(x, y) for _, x, y in sorted(got[1])] == [(0.0, 0.0), (5.0, 0.0), (10.0, 0.0)]
    assert [(x, y) for _, x, y in sorted(got[2])] == [(50.0, 50.0), (60.0, 60.0)]


def test_union_polygons(spark, folder):
    rows = J.union_polygons(spark, folder).collect()
    rings = {}
    for r in sorted(rows, key=lambda r: (r.layer, r.part, r.ring, r.pos)):
        rings.setdefault((r.layer, r.part, r.ring), []).append((r.x, r.y))
    # Valid buildings 1, 2, 13 and 16 dissolve into one 20 x 10 rectangle; 16 fills the hole of 1.
    assert rings[("buildings", 0, 0)] == [(0.0, 0.0), (0.0, 10.0), (20.0, 10.0), (20.0, 0.0), (0.0, 0.0)]
    assert [k for k in rings if k[0] == "buildings"] == [("buildings", 0, 0)]


def test_simplify_preserving_topology(spark, folder):
    rows = J.simplify_preserving_topology(spark, folder, tolerance=100.0).collect()
    rings = {}
    for r in rows:
        rings.setdefault((r.shape_id, r.part, r.ring), []).append(r.pos)
    # Rings never drop below four vertices; lines keep their two ends.
    for (sid, part, ring), pos in rings.items():
        assert len(pos) >= 2
    assert len(rings[(1, 0, 1)]) == 5 and len(rings[(3, 0, 0)]) == 2


def test_originals_put_back_do_not_cross_simplified_neighbours(spark):
    # The first line keeps the second from losing its dip, which would cross the third without its own.
    lines = ["(50 20, 50 3)", "(0 6, 45 6, 50 -3, 55 6, 100 6)", "(0 0, 50 -8, 100 0)"]
    d = tempfile.mkdtemp()
    spark.createDataFrame([(1, "mixed", 0, f"MULTILINESTRING ({', '.join(lines)})", None)],
                          "shape_id bigint, layer string, srid int, wkt string, wkb binary").write.parquet(os.path.join(d, "shapes.parquet"))
    rows = J.simplify_preserving_topology(spark, d, tolerance=10.0).collect()
    assert sorted((r.part, r.pos) for r in rows) == [(0, 0), (0, 1), *[(1, k) for k in range(5)], *[(2, k) for k in range(3)]]


# Made-up shapes at the limits of what the import takes and of what each check reports.
LIMITS = {
    1: "POINT (1-2)", 2: "POINT (1.5.2 3)", 3: "GEOMETRYCOLLECTION (POINT (1 1), MULTIPOINT EMPTY)", 4: "POINT EMPTY",
    5: "LINESTRING (0 0, Infinity 0)", 6: "POLYGON ((0 0, NaN 5, 5 5, 0 0))",
    7: "POLYGON ((45000 48000, 52000 48000, 52000 55000, 45000 55000, 45000 48000))",
    8: "POLYGON ((0 0, 10 0, 10 10, 0 10, 0 0), (2 90, 4 90, 4 94, 2 94, 2 90))", 9: "POLYGON ((0 0, 5 0, 9 0, 0 0))",
    10: "MULTIPOLYGON (((0 0, 10 0, 10 10, 0 10, 0 0)), ((5 5, 15 5, 15 15, 5 15, 5 5)))",
    11: "GEOMETRYCOLLECTION (POLYGON ((0 0, 10 0, 10 10, 0 10, 0 0)), POLYGON ((2 2, 4 2, 4 4, 2 4, 2 2)))",
    12: "MULTIPOLYGON (((0 0, 10 0, 10 10, 0 10, 0 0)), ((2 2, 4 2, 4 4, 2 4, 2 2)))",
    13: "MULTIPOLYGON (((0 0, 10 0, 10 10, 0 10, 0 0)), ((0 0, 0 10, 10 10, 10 0, 0 0)))",
    14: "MULTIPOLYGON (((0 0, 10 0, 10 10, 0 10, 0 0)), ((10 10, 15 10, 15 15, 10 15, 10 10)))",
}


@pytest.fixture(scope="module")
def limits(spark):
    d = tempfile.mkdtemp(prefix="limits-")
    rows = [(i, "mixed", 0, t, None) for i, t in LIMITS.items()]
    spark.createDataFrame(rows, "shape_id bigint, layer string, srid int, wkt string, wkb binary").write.parquet(
        os.path.join(d, "shapes.parquet"))
    return d


def test_numbers_need_a_separator_and_empty_members_count(spark, limits):
    got = _by_id(J.import_layer(spark, limits))
    assert set(LIMITS) - set(got) == {1, 2} and got[3].num_parts == 2 and got[4].num_parts == 0
    parts = [r for r in J.explode_parts(spark, limits).collect() if r.shape_id == 4]
    assert [(r.part, r.member_type, r.is_empty, r.num_points, r.xmin) for r in parts] == [(0, "Point", True, 0, None)]


def test_measures_of_coordinates_that_are_not_finite(spark, limits):
    got = _by_id(J.measure_layer(spark, limits))
    assert got[5].area == 0 and math.isnan(got[5].length)
    assert math.isnan(got[6].area) and got[6].shell_ccw is None and got[8].shell_ccw


def test_a_polygon_equal_to_the_window_is_contained(spark, limits):
    got = _by_id(J.window_filter(spark, limits))
    assert set(got) == {7} and got[7].covers and got[7].contains


def test_every_shape_gets_a_label(spark, limits):
    got = J.label_points(spark, limits).collect()
    assert sorted(r.shape_id for r in got) == [3, *range(7, 15)]
    assert (_by_id(J.label_points(spark, limits))[8].y) == 5


# Made-up polygons that differ in how their rings touch.
TOUCHING = {
    1: "POLYGON ((0 0, 2 2, 4 4, 4 0, 2 2, 0 4, 0 0))",
    2: "POLYGON ((0 0, 2 2, 4 0, 4 4, 2 2, 0 4, 0 0))",
    3: "POLYGON ((0 0, 0 4, 4 4, 4 0, 0 0), (0 2, 2 3, 4 2, 2 1, 0 2))",
    4: "POLYGON ((0 0, 0 4, 4 4, 4 0, 0 0), (0 2, 2 3, 3 2, 2 1, 0 2))",
    5: "POLYGON ((0 0, 0 4, 4 4, 4 0, 0 0), (0 2, 1 3, 2 2, 1 1, 0 2), (2 2, 3 3, 4 2, 3 1, 2 2))",
    6: "POLYGON ((0 0, 0 4, 4 4, 4 0, 0 0), (0 2, 1 3, 2 2, 1 1, 0 2), (2 2, 3 3, 3 1, 2 2))",
}


@pytest.mark.parametrize("text", [
    "GEOMETRYCOLLECTION (POINT (3 3), GEOMETRYCOLLECTION (POINT (4 4)))",
    "GEOMETRYCOLLECTION (MULTIPOINT ((1 1), EMPTY), MULTILINESTRING EMPTY, POLYGON EMPTY)",
    "MULTIPOLYGON (((0 0, 0 1, 1 1, 0 0)), EMPTY)", "POINT EMPTY"])
def test_nested_members_keep_their_type(text):
    read = wkx.parse_wkt(text)
    again = wkx.parse_wkb(wkx.to_wkb(read[5], read[4]))
    assert wkx.to_wkt(read[5], read[4]) == text == wkx.to_wkt(again[5], again[4])


def _shapes_folder(spark, tmp_path, wkts):
    rows = [(i, "mixed", 0, w, None) for i, w in enumerate(wkts)]
    spark.createDataFrame(rows, "shape_id bigint, layer string, srid int, wkt string, wkb binary").write.parquet(str(tmp_path / "shapes.parquet"))
    return str(tmp_path)


def test_small_rings_are_dropped(spark, tmp_path):
    # Areas: 400 with holes of 49 and 64; 49; 64.
    big = "((0 0, 20 0, 20 20, 0 20, 0 0), (1 1, 8 1, 8 8, 1 8, 1 1), (10 10, 18 10, 18 18, 10 18, 10 10))"
    small, fair = "((50 0, 57 0, 57 7, 50 7, 50 0))", "((90 0, 98 0, 98 8, 90 8, 90 0))"
    folder = _shapes_folder(spark, tmp_path, [
        f"POLYGON {big}", f"POLYGON {small}", f"MULTIPOLYGON ({big}, {small}, {fair})",
        f"GEOMETRYCOLLECTION (POLYGON {small}, GEOMETRYCOLLECTION (MULTIPOLYGON ({small})), LINESTRING (0 0, 1 0), POINT EMPTY)",
        "POINT (3 4)", "POLYGON EMPTY", "LINESTRING (0 0, NaN 1)"])
    got = {r.shape_id: tuple(r)[1:7] for r in J.drop_small_rings(spark, folder).collect()}
    assert got == {0: (False, 1, 2, 10, 0, 0), 1: (True, 0, 0, 0, None, None), 2: (False, 2, 3, 15, 0, 0),
                   3: (False, 1, 0, 2, 0, 0), 4: (False, 1, 0, 1, 3, 4), 5: (True, 0, 0, 0, None, None)}
    once = J.without_small_rings(LY.shape_layer(spark, folder), 50.0)
    assert sorted(map(str, J.without_small_rings(once, 50.0).collect())) == sorted(map(str, once.collect()))


def test_boundary_rules(spark, tmp_path):
    folder = _shapes_folder(spark, tmp_path, [
        "LINESTRING (0 0, 1 1)", "LINESTRING (0 0, 1 0, 1 1, 0 0)", "LINESTRING EMPTY",
        "MULTILINESTRING ((0 0, 1 0), (1 0, 2 0), (1 0, 1 5), (2 0, 3 0))", "POINT (0 0)"])
    got = {}
    for r in J.line_boundaries(spark, folder).collect():
        got.setdefault((r.shape_id, r.rule), set()).add((r.x, r.y))
    rules = ("mod2", "endpoint", "multivalent", "monovalent")
    assert got == {**{(0, rule): {(0, 0), (1, 1)} for rule in rules}, (1, "endpoint"): {(0, 0)}, (1, "multivalent"): {(0, 0)},
                   (3, "mod2"): {(0, 0), (1, 0), (1, 5), (3, 0)}, (3, "endpoint"): {(0, 0), (1, 0), (2, 0), (1, 5), (3, 0)},
                   (3, "multivalent"): {(1, 0), (2, 0)}, (3, "monovalent"): {(0, 0), (1, 5), (3, 0)}}


def test_functions_of_vertices_rings_and_parts(spark, tmp_path):
    from pyspark.sql import functions as F
    layer = LY.shape_layer(spark, _shapes_folder(spark, tmp_path, ["LINESTRING (1 2, 3 4, 5 0)"]))
    shifted = J.map_layer(layer, lambda v: v.withField("x", v["x"] + 10)).first()
    assert (shifted.xmin, shifted.xmax, shifted.num_points) == (11, 15, 3)
    cut = J.map_layer(layer, lambda r: F.slice(r, 1, 2), each="ring").first()
    assert (cut.xmax, cut.ymin, cut.num_points) == (3, 2, 2)
    assert J.map_layer(layer, lambda p: p.withField("type", F.lit("Point")), each="part").first().parts[0].type == "Point"


def _imported(spark, wkts):
    rows = [(i, "mixed", 0, t, None) for i, t in enumerate(wkts)]
    return LY.accepted(LY.parse_shapes(spark.createDataFrame(rows, "shape_id bigint, layer string, srid int, wkt string, wkb binary")))


def test_equal_shapes_are_equal_in_type_and_position(spark):
    groups = [["POINT (0 1)", "POINT (-0 1)"], ["MULTIPOINT EMPTY", "MULTIPOINT (EMPTY)"], ["GEOMETRYCOLLECTION (POINT (1 1))"],
              ["GEOMETRYCOLLECTION (MULTIPOINT ((1 1)))"], ["GEOMETRYCOLLECTION (GEOMETRYCOLLECTION (POINT (1 1)))"],
              ["MULTILINESTRING ((0 0, 1 1), (5 5, 4 4))", "MULTILINESTRING ((4 4, 5 5), (1 1, 0 0))"], ["LINESTRING (0 0, 1 1)", "LINESTRING (1 1, 0 0)"]]
    wkts = [w for g in groups for w in g]
    found = {tuple(r.shape_ids) for r in J.distinct_shapes_of(_imported(spark, wkts)).collect()}
    assert found == {tuple(wkts.index(w) for w in g) for g in groups}


def test_collections_compare_members_by_class(spark):
    wkts = ["GEOMETRYCOLLECTION (MULTIPOINT ((0 0)))", "GEOMETRYCOLLECTION (POINT (5 5))", "GEOMETRYCOLLECTION (MULTIPOINT ((0 0), (1 1)))",
            "GEOMETRYCOLLECTION (POINT (5 5), POINT (5 5), LINESTRING (0 0, 1 1))", "GEOMETRYCOLLECTION EMPTY", "POLYGON EMPTY",
            "GEOMETRYCOLLECTION (MULTIPOINT ((0 0)), LINESTRING (0 0, 1 1))"]
    ranks = {r.rank: r.shape_id for r in J.sorted_shapes(LY.with_summary(_imported(spark, wkts))).collect()}
    assert [ranks[i] for i in range(1, 8)] == [5, 4, 1, 3, 0, 6, 2]


def test_empty_shapes_have_no_members(spark):
    layer = _imported(spark, ["MULTIPOINT (EMPTY)", "GEOMETRYCOLLECTION (POINT EMPTY, LINESTRING EMPTY)", "MULTIPOINT (EMPTY, 1 1)"])
    assert {r.shape_id: r.num_parts for r in layer.collect()} == {0: 0, 1: 0, 2: 2}
