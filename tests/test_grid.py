import math
import random

from tessera.grid import box_pairs, plan_grid
from tessera.operators.pairs import closest_position_pairs

SCHEMA = "xmin double, ymin double, xmax double, ymax double"


def boxes(spark, rows, side):
    names = [f"{side}_{c}" for c in ("id", "xmin", "ymin", "xmax", "ymax")]
    return spark.createDataFrame([(i, *map(float, r)) for i, r in enumerate(rows)],
                                 ", ".join(f"{n} {'long' if n.endswith('id') else 'double'}" for n in names))


def test_one_far_box_leaves_the_cells_as_they_are(spark):
    rng = random.Random(1)
    rows = [(x, y, x + 5.0, y + 5.0) for x, y in ((rng.uniform(0, 1000), rng.uniform(0, 1000)) for _ in range(5000))]
    near = plan_grid(spark.createDataFrame(rows, SCHEMA))
    far = plan_grid(spark.createDataFrame(rows + [(1e9, 1e9, 1e9 + 5, 1e9 + 5)], SCHEMA))
    assert near.cell <= far.cell < 1.1 * near.cell < 12


def test_pairs_of_far_infinite_and_huge_boxes_equal_all_pairs(spark):
    rng = random.Random(2)
    def some():
        rows = []
        for _ in range(150):
            x, y, w = rng.uniform(-100, 100), rng.uniform(-100, 100), rng.choice([0, 1, 20])
            rows.append((x, y, x + w, y + w))
        return rows + [(-math.inf, 0, 3, math.inf), (50, 50, math.inf, 51), (1e12, 0, 1e12, 5), (-1e12, -5, 1e12, 5), (1e300, 1, 1e300, 2)]
    a, b = some(), some()
    want = {(i, j) for i, p in enumerate(a) for j, q in enumerate(b) if p[0] <= q[2] and q[0] <= p[2] and p[1] <= q[3] and q[1] <= p[3]}
    got = [(r.a_id, r.b_id) for r in box_pairs(boxes(spark, a, "a"), boxes(spark, b, "b")).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_closest_pair_across_the_axes(spark):
    rng = random.Random(3)
    for points in ([(-1.0, -1.0), (1.0, 1.0)], [(-9.0, 9.0), (9.0, 9.0), (9.0, -9.0), (-9.0, -8.0)],
                   [(rng.uniform(-50, 50), rng.uniform(-50, 50)) for _ in range(300)]):
        least = min(math.dist(p, q) for i, p in enumerate(points) for q in points[:i])
        rows = closest_position_pairs(spark.createDataFrame(points, "x double, y double")).collect()
        assert rows and all(abs(r.distance - least) < 1e-9 for r in rows)
