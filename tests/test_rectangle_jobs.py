"""Rectangle-file jobs against brute-force DuckDB restatements and hand-built inputs."""

import pytest
from pyspark.sql import Row

from tessera.operators import rectangles as R
from tessera.sources import text_lines as TL


def _raw(spark, lines):
    rows = [Row(line_id=i, path=p, line_no=n, line=t) for i, (p, n, t) in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id bigint, path string, line_no int, line string")


def test_line_rule_reasons(spark):
    lines = [
        ("targets/a.csv", 1, "x1,y1,x2,y2"),
        ("targets/a.csv", 2, "   "),
        ("targets/a.csv", 3, "1,2,3"),
        ("targets/a.csv", 4, "1,2,3,4,,"),
        ("targets/a.csv", 5, " 1 ,\t2, 3e0 ,4\r"),
        ("targets/a.csv", 6, "1,NaN,3,4"),
        ("targets/a.csv", 7, "1,-infinity,3,4"),
        ("targets/a.csv", 8, "1,2,3,1e999"),
        ("targets/a.csv", 9, "1,2,3,４"),
        ("targets/a.csv", 10, "1,2,3,4,5"),
        ("targets/a.csv", 11, ".5,2.,3,4"),
        ("windows/b.csv", 1, "0,0,10,10"),
    ]
    got = {r.line_no: r.reason for r in TL.validate_rectangles(_raw(spark, lines)).collect()
           if r.path == "targets/a.csv"}
    assert got == {1: "not_a_number", 2: "blank", 3: "field_count", 6: "not_finite", 7: "not_finite",
                   8: "not_finite", 9: "not_a_number", 10: "field_count", 11: "not_a_number"}
    ok = TL.load_rectangles(_raw(spark, lines)).orderBy("line_id").collect()
    assert [(r.x1, r.y1, r.x2, r.y2) for r in ok] == [(1.0, 2.0, 3.0, 4.0), (1.0, 2.0, 3.0, 4.0), (0.0, 0.0, 10.0, 10.0)]


# The range-job fixture: twenty targets and the unit-square window; rows 1 and 19 lie inside.
RANGE_TARGETS = [
    (0.321534855, 0.036295831, 0.181829087, 0.001454398), (0.024023581, -0.23567288, 0.444056063, 0.250249717),
    (0.045908512, -0.415640992, -0.053017525, -0.065539216), (0.3218384, 0.13798507, 0.482389623, -0.477617),
    (0.115064798, -0.105952147, -0.308922685, -0.063561122), (0.262254, -0.297028733, -0.271780741, 0.18108106),
    (-0.161920957, -0.405533972, 0.429362652, 0.298089796), (0.190537863, 0.369860101, -0.004796652, 0.382663813),
    (0.238709092, -0.016298271, 0.430695573, -0.29950735), (0.074958887, -0.165982511, 0.179966839, -0.297346747),
    (0.331934184, -0.18218141, 0.493216685, 0.492809416), (0.077036358, -0.249943064, -0.352148791, 0.43526562),
    (0.2069243, -0.223297076, -0.490736801, 0.186582687), (0.046040795, -0.192357319, -0.104792472, -0.247073392),
    (0.050542958, 0.475492946, 0.437496186, -0.00160628), (-0.390058917, 0.279782952, 0.003256208, -0.272919432),
    (0.312069339, -0.050632987, 0.043103782, 0.445260405), (0.011388127, 0.40025047, 0.491619838, -0.345391701),
    (0.00964515, 0.10602511, 0.001675087, 0.153183767), (-0.035979332, 0.295363946, -0.440428957, -0.289485599),
]
# Five windows, squares about the origin of half-width 0.5 down to 0.1.
JOIN_WINDOWS = [(-0.5, -0.5, 0.5, 0.5), (-0.4, -0.4, 0.4, 0.4), (-0.3, -0.3, 0.3, 0.3),
                (-0.2, -0.2, 0.2, 0.2), (-0.1, -0.1, 0.1, 0.1)]


def _fixture_raw(spark):
    lines = [("targets/t.csv", i + 1, ",".join(repr(v) for v in r)) for i, r in enumerate(RANGE_TARGETS)]
    lines += [("windows/w.csv", i + 1, ",".join(repr(v) for v in r)) for i, r in enumerate(JOIN_WINDOWS)]
    return _raw(spark, lines)


def test_range_fixture(spark):
    t = TL.targets(_fixture_raw(spark))
    got = sorted(r.line_no for r in R.range_query(t, (0, 0, 1, 1)).collect())
    assert got == [1, 19]


def test_join_fixture_counts(spark):
    raw = _fixture_raw(spark)
    t, w = TL.targets(raw), TL.windows(raw)
    for cell in (None, 0.01, 0.07, 5.0):
        cont = R.containment_pairs(t, w, ["line_no"], ["line_no"], cell=cell)
        per_window = {r.b_line_no: r["count"] for r in cont.groupBy("b_line_no").count().collect()}
        assert cont.count() == 33
        assert [per_window.get(i, 0) for i in range(1, 6)] == [20, 8, 4, 1, 0]
        inter = R.intersecting_pairs(t, w, ["line_no"], ["line_no"], cell=cell)
        per_window = {r.b_line_no: r["count"] for r in inter.groupBy("b_line_no").count().collect()}
        assert inter.count() == 85
        assert [per_window.get(i, 0) for i in range(1, 6)] == [20, 20, 17, 16, 12]
