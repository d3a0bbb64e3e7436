"""District jobs: point location against SQL, relate matrices and clipping on hand-built shapes."""

import pytest

from tessera.operators.relations import rectangle_relations


SQUARE = [[(0, 0), (0, 10), (10, 10), (10, 0), (0, 0)]]
DIAMOND = [[(5, 0), (10, 5), (5, 10), (0, 5), (5, 0)]]
WITH_HOLE = [[(0, 0), (0, 10), (10, 10), (10, 0), (0, 0)], [(4, 4), (6, 4), (6, 6), (4, 6), (4, 4)]]


def _edges(spark, polygons):
    return spark.createDataFrame(
        [(i, k, *map(float, p), *map(float, q)) for i, rings in polygons.items() for k, ring in enumerate(rings)
         for p, q in zip(ring, ring[1:])], "district_id long, ring int, x0 double, y0 double, x1 double, y1 double")


RELATIONS = [
    (SQUARE, (2, 2, 3, 3), "2FF1FF212"),          # within
    (SQUARE, (0, 0, 10, 10), "2FFF1FFF2"),        # equal
    (SQUARE, (-1, -1, 11, 11), "212FF1FF2"),      # contains the district
    (SQUARE, (8, 8, 12, 12), "212101212"),        # overlaps
    (SQUARE, (10, 2, 12, 4), "FF2F11212"),        # shares an edge stretch
    (SQUARE, (10, 10, 12, 12), "FF2F01212"),      # touches at a corner
    (WITH_HOLE, (4, 4, 6, 6), "FF2F1F212"),       # fills the hole exactly
    (WITH_HOLE, (3, 3, 7, 7), "2121FF212"),       # covers the hole
    (DIAMOND, (5, 5, 15, 15), "212101212"),       # a corner of the rectangle at the centre
    (DIAMOND, (0, 0, 10, 10), "212F01FF2"),       # touches all four sides from inside
    (DIAMOND, (7.5, 7.5, 9, 9), "FF2F01212"),     # a corner on a slanted edge
    (DIAMOND, (2.5, 2.5, 7.5, 7.5), "2FF10F212"),  # all corners on slanted edges
    (DIAMOND, (5, 0, 10, 10), "212101212"),       # a side through two opposite vertices
]


def test_relations_of_rectangles(spark):
    edges = _edges(spark, {i: rings for i, (rings, _, _) in enumerate(RELATIONS)})
    rects = spark.createDataFrame([(i, *map(float, r)) for i, (_, r, _) in enumerate(RELATIONS)],
                                  "id long, xmin double, ymin double, xmax double, ymax double")
    got = {r.id: r.matrix for r in rectangle_relations(rects, edges, "id", "district_id").filter("id = district_id").collect()}
    assert got == {i: m for i, (_, _, m) in enumerate(RELATIONS)}


def test_rectangles_apart_from_a_polygon_have_no_relation(spark):
    edges = _edges(spark, {1: WITH_HOLE})
    apart = [(-5, 2, -1, 4), (11, 2, 12, 4), (2, 11, 4, 12), (4.5, 4.5, 5.5, 5.5)]
    rects = spark.createDataFrame([(i, *map(float, r)) for i, r in enumerate(apart)], "id long, xmin double, ymin double, xmax double, ymax double")
    assert rectangle_relations(rects, edges, "id", "district_id").count() == 0
