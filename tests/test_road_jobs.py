"""Road jobs against brute-force SQL and small hand-built networks."""

import itertools
import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from tessera.operators import network as N
from tessera.operators.simplify import douglas_peucker
from tessera.operators.snap_rounding import snap_round
from tessera.operators.polygonize import invalid_rings
from tessera.plans import road_jobs as J
from tessera.plans import road_sql as S
from tessera.sources import lines as L

from .compare import assert_same, tables_dir

CASES = [
    (J.route_measures, S.ROUTE_MEASURES_SQL),
    (J.network_nodes, S.NETWORK_NODES_SQL),
    (J.interval_join, S.INTERVAL_JOIN_SQL),
    (J.pair_distances, S.PAIR_DISTANCES_SQL),
    (J.locate_on_route, S.LOCATE_ON_ROUTE_SQL),
    (J.points_at_measure, S.POINTS_AT_MEASURE_SQL),
    (J.distance_join, S.DISTANCE_JOIN_SQL),
    (J.nearest_road_per_sighting, S.NEAREST_ROAD_SQL),
    (J.dissolve_edges, S.DISSOLVE_EDGES_SQL),
    (J.road_restrictions, S.ROAD_RESTRICTIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_against_sql(spark, job, sql, sf):
    folder = tables_dir(sf)
    assert_same(job(spark, folder), sql, folder)


def _roads(spark, wkts):
    df = spark.createDataFrame([(i + 1, w) for i, w in enumerate(wkts)], "road_id bigint, wkt string")
    return L.vertices_from_wkt(df, "road_id")


def test_parse_multiline(spark):
    v = _roads(spark, ["MULTILINESTRING ((0 0, 1 0), (2 0, 2 1 ,2 2))", "linestring(5 5,6 6)"])
    got = sorted((r.road_id, r.part, r.pos, r.x, r.y) for r in v.collect())
    assert got == [(1, 0, 0, 0.0, 0.0), (1, 0, 1, 1.0, 0.0), (1, 1, 0, 2.0, 0.0), (1, 1, 1, 2.0, 1.0),
                   (1, 1, 2, 2.0, 2.0), (2, 0, 0, 5.0, 5.0), (2, 0, 1, 6.0, 6.0)]


def test_components_and_chains(spark):
    wkts = ["LINESTRING (0 0, 1 0)", "LINESTRING (1 0, 2 0)", "LINESTRING (2 0, 2 1)",
            "LINESTRING (5 5, 6 5)", "LINESTRING (0 0, 1 1, 0 1, 0 0)", "LINESTRING (1 0, 1 -1)",
            "LINESTRING (9 9, 9 8)"]
    v = _roads(spark, wkts)
    comp = {r.road_id: r.component for r in N.road_components(v).collect()}
    assert comp == {1: 1, 2: 1, 3: 1, 4: 4, 5: 1, 6: 1, 7: 7}
    chains = {(r.road_id, r.part): (r.num_lines, r.closed) for r in N.merge_chains(v).collect()}
    # Node (1, 0) has degree 3 and (0, 0) degree 3, so 2 and 3 merge through (2, 0).
    assert chains[(2, 0)] == (2, False)
    assert chains[(4, 0)] == (1, False)


def test_douglas_peucker():
    import numpy as np
    x = np.array([0, 1, 2, 3, 4], dtype=float)
    y = np.array([0, 0.1, -0.1, 5, 0], dtype=float)
    assert douglas_peucker(x, y, 1.0) == [0, 2, 3, 4]
    assert douglas_peucker(x, np.zeros(5), 0.0) == [0, 4]


def _snapped_by_hand(lines):
    """Snap rounding on a grid of 1 in exact fractions, every segment against every hot point."""
    cell = lambda v: math.floor(v + Fraction(1, 2))
    rounded = {i: [(cell(Fraction(x)), cell(Fraction(y))) for x, y in pts] for i, pts in lines.items()}
    segs = {i: [(p, q) for p, q in zip(pts, pts[1:]) if p != q] for i, pts in rounded.items()}
    hot = {p for pts in rounded.values() for p in pts}
    turn = lambda a, b, c: (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])
    every = [s for found in segs.values() for s in found]
    for (a, b), (c, d) in itertools.combinations(every, 2):
        if turn(a, b, c) * turn(a, b, d) < 0 and turn(c, d, a) * turn(c, d, b) < 0:
            t = Fraction(turn(c, d, a), turn(c, d, a) - turn(c, d, b))
            hot.add((cell(a[0] + t * (b[0] - a[0])), cell(a[1] + t * (b[1] - a[1]))))

    def enters(a, b, h):
        """Where the segment is first and last inside the cell; open ends count as a hair inside."""
        low, high = (Fraction(0), 0), (Fraction(1), 0)
        for k in (0, 1):
            start, d, least, most = a[k], b[k] - a[k], h[k] - Fraction(1, 2), h[k] + Fraction(1, 2)
            if d == 0:
                if not least <= start < most:
                    return None
            else:
                ends = [((least - start) / d, 0), ((most - start) / d, -1 if d > 0 else 1)]
                low, high = max(low, min(ends)), min(high, max(ends))
        return low if low <= high else None

    found = {}
    for i, own in segs.items():
        for a, b in own:
            path = [h for _, h in sorted((enters(a, b, h), h) for h in hot if enters(a, b, h) is not None)]
            for p, q in zip(path, path[1:]):
                found.setdefault((*min(p, q), *max(p, q)), set()).add(i)
    return {e: len(users) for e, users in found.items()}


def test_snap_rounding_agrees_with_exact_fractions(spark):
    draw = random.Random(5)
    lines = {i: [(draw.randrange(0, 48) / 4, draw.randrange(-24, 24) / 4) for _ in range(4)] for i in range(14)}
    lines[14] = lines[3][::-1]
    lines[15] = [(1.0, 1.0), (1.2, 0.9)]
    v = spark.createDataFrame([(i, n, *p) for i, pts in lines.items() for n, p in enumerate(pts)], "line long, pos int, x double, y double")
    got = {(r.x0, r.y0, r.x1, r.y1): r.lines for r in snap_round(v, ["line"], 1.0).collect()}
    assert got == _snapped_by_hand(lines)


def test_trails_need_lines_that_hang_together(spark, tmp_path):
    roads = [(1, "LINESTRING (0 0, 1 0)"), (2, "LINESTRING (1 0, 1 1, 0 0)"),
             (3, "MULTILINESTRING ((5 5, 6 5, 5 6, 5 5), (8 8, 9 8, 8 9, 8 8))"),
             (4, "LINESTRING (20 0, 21 0)"), (5, "LINESTRING (20 0, 20 1)"), (6, "LINESTRING (20 0, 19 0)")]
    spark.createDataFrame(roads, "road_id long, wkt string").write.parquet(str(tmp_path / "roads.parquet"))
    got = {r.component: (r.lines, r.odd_nodes, r.sequenceable) for r in J.sequence_lines(spark, str(tmp_path)).collect()}
    assert got == {1: (2, 0, True), 3: (2, 0, False), 4: (3, 4, False)}


def test_faces_tile_the_outline_where_lines_share_stretches(spark, tmp_path):
    wkts = ["LINESTRING (0 0, 12 0, 12 12, 0 12, 0 0)", "LINESTRING (0 0, 9 3)", "LINESTRING (3 1, 12 4)", "LINESTRING (12 4, 6 2)",
            "LINESTRING (5 0, 7 12)", "LINESTRING (0 7, 12 1)", "LINESTRING (2 9, 4 9, 4 11, 2 11, 2 9)", "LINESTRING (9 9, 10 10)"]
    spark.createDataFrame(list(enumerate(wkts)), "road_id long, wkt string").write.parquet(str(tmp_path / "roads.parquet"))
    faces = J.polygonize(spark, str(tmp_path)).collect()
    assert sum(f.area for f in faces) == pytest.approx(144) and all(f.area > 0 for f in faces)
    # Three lines cut the box into seven faces; the small square fills the only hole.
    assert (len(faces), sum(f.num_holes for f in faces)) == (8, 1)


def test_faces_that_touch_themselves_are_split(spark, tmp_path):
    wkts = ["LINESTRING (0 0, 10 0, 10 10, 0 10, 0 0)", "LINESTRING (0 0, 3 1, 1 3, 0 0)"]
    spark.createDataFrame(list(enumerate(wkts)), "road_id long, wkt string").write.parquet(str(tmp_path / "roads.parquet"))
    faces = {tuple(r) for r in J.polygonize(spark, str(tmp_path)).collect()}
    assert faces == {(0, 0, 0, 10, 96, 1), (0, 0, 1, 3, 4, 0)}


def test_faces_beside_slanted_edges_get_no_false_holes(spark, tmp_path):
    draw = random.Random(8)
    wkts, area = [], 0
    for k in range(12):
        at = lambda x, y: (100 * k + x + draw.randrange(900) / 100, y + draw.randrange(900) / 100)
        a, b, c, d = at(0, 0), at(30, 0), at(30, 30), at(0, 30)
        text = lambda *p: "LINESTRING (" + ", ".join(f"{x} {y}" for x, y in p) + ")"
        wkts += [text(a, b, c, d, a), text(a, c)]
        area += sum(p[0] * q[1] - q[0] * p[1] for p, q in zip((a, b, c, d), (b, c, d, a))) / 2
    spark.createDataFrame(list(enumerate(wkts)), "road_id long, wkt string").write.parquet(str(tmp_path / "roads.parquet"))
    faces = J.polygonize(spark, str(tmp_path)).collect()
    assert len(faces) == 24 and all(f.area > 0 and f.num_holes == 0 for f in faces)
    assert sum(f.area for f in faces) == pytest.approx(area)


def test_branches_and_links_between_blocks_are_told_apart(spark, tmp_path):
    # Two blocks joined by a path of two lines, with a branch off the path, one inside a block and a lone tree.
    wkts = ["LINESTRING (0 0, 4 0, 4 4, 0 4, 0 0)", "LINESTRING (10 0, 14 0, 14 4, 10 4, 10 0)", "LINESTRING (4 0, 7 1)", "LINESTRING (7 1, 10 0)",
            "LINESTRING (7 1, 7 5)", "LINESTRING (7 5, 6 6)", "LINESTRING (7 5, 8 6)", "LINESTRING (0 0, 1 1, 2 1)", "LINESTRING (20 0, 21 0)",
            "LINESTRING (21 0, 22 3)", "LINESTRING (21 0, 22 -3)"]
    spark.createDataFrame(list(enumerate(wkts)), "road_id long, wkt string").write.parquet(str(tmp_path / "roads.parquet"))
    dangles, cut_edges, invalid = J.polygonize_side_tables(spark, str(tmp_path))
    ends = lambda table: {tuple(sorted([tuple(r.points[0]), tuple(r.points[-1])])) for r in table.collect()}
    assert ends(cut_edges) == {((4, 0), (7, 1)), ((7, 1), (10, 0))}
    assert ends(dangles) == {((7, 1), (7, 5)), ((6, 6), (7, 5)), ((7, 5), (8, 6)), ((0, 0), (2, 1)), ((20, 0), (21, 0)), ((21, 0), (22, 3)),
                             ((21, 0), (22, -3))}
    assert invalid.count() == 0
    assert sorted(r.area for r in J.polygonize(spark, str(tmp_path)).collect()) == [16, 16]


def test_rings_that_cross_themselves_are_invalid(spark):
    corners = {(0, 0): [(0, 0), (0, 2), (2, 2), (2, 0), (0, 0)], (1, 0): [(0, 0), (2, 2), (2, 0), (0, 3), (0, 0)], (2, 0): [(0, 0), (1, 1), (0, 0)]}
    rows = [(*k, i, float(x), float(y)) for k, c in corners.items() for i, (x, y) in enumerate(c)]
    faces = spark.createDataFrame(rows, "part int, ring int, pos int, x double, y double")
    assert {tuple(r) for r in invalid_rings(faces).collect()} == {(1, 0), (2, 0)}
