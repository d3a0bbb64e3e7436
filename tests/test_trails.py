"""Trails over networks built for the test: each line once, every line starting where the one before ends."""

import random
from collections import defaultdict

from tessera.operators.trails import trails
from tessera.plans import road_jobs as J


def _check(rows, lines):
    """``lines`` maps (comp, line) to its two ends."""
    ways = defaultdict(list)
    for r in rows:
        ways[r.comp].append((r.seq, r.line, r.reversed))
    assert sorted((c, line) for c, way in ways.items() for _, line, _ in way) == sorted(lines)
    for c, way in ways.items():
        way.sort()
        assert [seq for seq, _, _ in way] == list(range(len(way)))
        runs = [lines[c, line][::-1] if back else lines[c, line] for _, line, back in way]
        assert all(a[1] == b[0] for a, b in zip(runs, runs[1:]))


def test_trails_use_every_line_once(spark):
    draw, lines = random.Random(5), {}
    for comp in range(12):
        # A random walk over few nodes is one trail; its lines are shuffled and turned.
        at = [(draw.randrange(4), draw.randrange(4)) for _ in range(draw.choice([2, 3, 9, 40, 90]))]
        if comp % 3 == 0:
            at.append(at[0])
        steps = [s if draw.random() < .5 else s[::-1] for s in zip(at, at[1:])]
        draw.shuffle(steps)
        lines |= {(comp, k): s for k, s in enumerate(steps)}
    rows = [(c, k, e, float(p[0]), float(p[1])) for (c, k), s in lines.items() for e, p in enumerate(s)]
    ends = spark.createDataFrame(rows, "comp long, line long, end int, x double, y double")
    _check(trails(ends).collect(), lines)
    assert trails(ends.limit(0)).count() == 0


def test_only_sequenceable_components_have_trails(spark, tmp_path):
    wkts = ["LINESTRING (0 0, 1 0)", "LINESTRING (2 0, 1 0)", "LINESTRING (1 0, 1 5, 3 5, 1 0)", "LINESTRING (9 9, 9 8)", "LINESTRING (9 9, 8 9)", "LINESTRING (9 9, 9 10)"]
    spark.createDataFrame(list(enumerate(wkts)), "road_id long, wkt string").write.parquet(str(tmp_path / "roads.parquet"))
    rows = J.road_trails(spark, str(tmp_path)).orderBy("seq").collect()
    assert {r.component for r in rows} == {0}
    assert [(r.road_id, r.reversed) for r in rows if r.road_id != 2] in ([(0, False), (1, True)], [(1, False), (0, True)])
    assert [r.road_id for r in rows][1] == 2
