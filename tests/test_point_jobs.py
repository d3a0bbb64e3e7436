"""Point and sighting jobs against brute-force SQL and hand-built point sets."""

import datetime
import itertools
import math
import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from tessera.operators import hull as H
from tessera.operators import pairs as P


# The hull fixture: forty points whose hull has eight vertices.
HULL_POINTS = [
    (0.321534855, 0.036295831),
    (0.024023581, -0.23567288),
    (0.045908512, -0.415640992),
    (0.3218384, 0.13798507),
    (0.115064798, -0.105952147),
    (0.262254, -0.297028733),
    (-0.161920957, -0.405533972),
    (0.190537863, 0.369860101),
    (0.238709092, -0.016298271),
    (0.074958887, -0.165982511),
    (0.331934184, -0.18218141),
    (0.077036358, -0.249943064),
    (0.2069243, -0.223297076),
    (0.046040795, -0.192357319),
    (0.050542958, 0.475492946),
    (-0.390058917, 0.279782952),
    (0.312069339, -0.050632987),
    (0.011388127, 0.40025047),
    (0.00964515, 0.10602511),
    (-0.035979332, 0.295363946),
    (0.181829087, 0.001454398),
    (0.444056063, 0.250249717),
    (-0.053017525, -0.065539216),
    (0.482389623, -0.477617),
    (-0.308922685, -0.063561122),
    (-0.271780741, 0.18108106),
    (0.429362652, 0.298089796),
    (-0.004796652, 0.382663813),
    (0.430695573, -0.29950735),
    (0.179966839, -0.297346747),
    (0.493216685, 0.492809416),
    (-0.352148791, 0.43526562),
    (-0.490736801, 0.186582687),
    (-0.104792472, -0.247073392),
    (0.437496186, -0.00160628),
    (0.003256208, -0.272919432),
    (0.043103782, 0.445260405),
    (0.491619838, -0.345391701),
    (0.001675087, 0.153183767),
    (-0.440428957, -0.289485599),
]


def _pts(spark, pts, extra="", group=None):
    rows = [(i, float(x), float(y)) for i, (x, y) in enumerate(pts)]
    return spark.createDataFrame(rows, "id bigint, x double, y double")


def test_hull_fixture(spark):
    got = H.hull_vertices(_pts(spark, HULL_POINTS)).orderBy("pos").collect()
    # The hull runs through data rows 33, 32, 15, 31, 38, 24, 7 and 40 (1-based).
    idx = [33, 32, 15, 31, 38, 24, 7, 40]
    assert [(r.x, r.y) for r in got] == [HULL_POINTS[i - 1] for i in idx]
    area = 0.5 * abs(sum(a.x * b.y - b.x * a.y for a, b in zip(got, got[1:] + got[:1])))
    assert abs(area - 0.828353843870) < 1e-9


@pytest.mark.parametrize("pts,expected", [
    ([], []), ([(1, 1)], [(1, 1)]), ([(1, 1), (1, 1)], [(1, 1)]),
    ([(0, 0), (1, 1), (2, 2), (3, 3)], [(0, 0), (3, 3)]),
    ([(0, 0), (0, 2), (2, 2), (2, 0), (1, 1), (1, 0), (0, 1)], [(0, 0), (0, 2), (2, 2), (2, 0)]),
])
def test_hull_edge_cases(spark, pts, expected):
    got = H.hull_vertices(_pts(spark, pts)).orderBy("pos").collect()
    assert [(r.x, r.y) for r in got] == [(float(a), float(b)) for a, b in expected]


def test_salted_hull_matches_single_stage(spark, monkeypatch):
    rng = np.random.default_rng(7)
    pts = [tuple(p) for p in rng.normal(size=(3000, 2)).round(3)]
    monkeypatch.setattr(H, "SUBGROUP_ROWS", 97)
    got = H.hull_vertices(_pts(spark, pts)).orderBy("pos").collect()
    want = H.monotone_chain(np.unique(np.array(pts), axis=0))
    assert [(r.x, r.y) for r in got] == [tuple(p) for p in want]
    # No point lies left of any clockwise hull edge.
    arr = np.array(pts)
    for a, b in zip(got, got[1:] + got[:1]):
        c = (b.x - a.x) * (arr[:, 1] - a.y) - (b.y - a.y) * (arr[:, 0] - a.x)
        assert (c <= 1e-12).all()


def test_pair_fixture(spark):
    pts = HULL_POINTS[:20]
    df = _pts(spark, pts)
    close = P.ids_for_position_pairs(P.closest_position_pairs(df), df, "id").first()
    assert (close.id_a, close.id_b) == (9, 13)
    assert abs(close.distance - 0.039139322196) < 1e-9
    far = P.ids_for_position_pairs(H.farthest_position_pairs(df), df, "id").first()
    assert (far.id_a, far.id_b) == (6, 14)
    assert abs(far.distance - 0.906283258931) < 1e-9


def test_closest_pair_brute_force(spark):
    rng = np.random.default_rng(3)
    pts = [tuple(p) for p in rng.integers(0, 200, size=(400, 2)).astype(float)]
    pts = list(dict.fromkeys(pts))
    df = _pts(spark, pts)
    got = P.closest_position_pairs(df).collect()
    best = min(math.dist(a, b) for a, b in itertools.combinations(pts, 2))
    want = {tuple(sorted((a, b))) for a, b in itertools.combinations(pts, 2) if math.dist(a, b) == best}
    assert {((r.ax, r.ay), (r.bx, r.by)) for r in got} == want


def test_minimum_width(spark):
    square = [(0, 0), (4, 0), (4, 3), (0, 3), (2, 1)]
    line = [(0, 0), (1, 1), (2, 2)]
    df = spark.createDataFrame([(1, float(x), float(y)) for x, y in square] + [(2, float(x), float(y)) for x, y in line],
                               "g int, x double, y double")
    got = {r.g: r.width for r in H.minimum_width(df, ["g"]).collect()}
    assert got == {1: 3.0, 2: 0.0}
