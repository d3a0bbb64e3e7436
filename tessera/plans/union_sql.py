"""Reference SQL for the dissolve and overlay areas, by brute-force slab sweeps.

The covered area of a group of rectangles is computed without tiles: every
distinct x edge of the group cuts a slab, every rectangle is paired with every
slab it spans, and the y-intervals of each slab are merged with a running max.
"""

from .rectangle_sql import RECTANGLES_CTE

# Expects a CTE named ``r`` with columns g, xmin, ymin, xmax, ymax; yields ``covered(g, area)``.
_COVERED = """
xs AS (SELECT DISTINCT g, x FROM (SELECT g, xmin AS x FROM r UNION ALL SELECT g, xmax FROM r)),
slabs AS (SELECT g, x AS x0, lead(x) OVER (PARTITION BY g ORDER BY x) AS x1 FROM xs),
iv AS (
  SELECT s.g, s.x0, s.x1, r.ymin, r.ymax FROM slabs s JOIN r
    ON r.g = s.g AND r.xmin <= s.x0 AND s.x1 <= r.xmax WHERE s.x1 IS NOT NULL
),
runs AS (
  SELECT *, max(ymax) OVER (PARTITION BY g, x0 ORDER BY ymin, ymax
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_top FROM iv
),
isl AS (
  SELECT *, sum(CASE WHEN prev_top IS NULL OR ymin > prev_top THEN 1 ELSE 0 END)
              OVER (PARTITION BY g, x0 ORDER BY ymin, ymax ROWS UNBOUNDED PRECEDING) AS k FROM runs
),
merged AS (SELECT g, x0, x1, min(ymin) AS y0, max(ymax) AS y1 FROM isl GROUP BY g, x0, x1, k),
covered AS (SELECT g, sum((x1 - x0) * (y1 - y0)) AS area FROM merged GROUP BY g)
"""

WINDOW_COVERAGE_SQL = RECTANGLES_CTE + """,
r AS (
  SELECT w.line_id AS g, greatest(t.xmin, w.xmin) AS xmin, greatest(t.ymin, w.ymin) AS ymin,
         least(t.xmax, w.xmax) AS xmax, least(t.ymax, w.ymax) AS ymax
  FROM t JOIN w ON t.xmin < w.xmax AND w.xmin < t.xmax AND t.ymin < w.ymax AND w.ymin < t.ymax
  WHERE t.xmax > t.xmin AND t.ymax > t.ymin
),""" + _COVERED + """
SELECT w.line_id AS window_line_id, (w.xmax - w.xmin) * (w.ymax - w.ymin) AS window_area,
       coalesce(c.area, 0.0) AS covered_area,
       CASE WHEN (w.xmax - w.xmin) * (w.ymax - w.ymin) > 0
            THEN coalesce(c.area, 0.0) / ((w.xmax - w.xmin) * (w.ymax - w.ymin)) END AS ratio
FROM w LEFT JOIN covered c ON c.g = w.line_id"""

_PARCELS = """
WITH p AS (
  SELECT DISTINCT parcel_id, layer, least(x1, x2) AS xmin, least(y1, y2) AS ymin,
         greatest(x1, x2) AS xmax, greatest(y1, y2) AS ymax
  FROM parcels WHERE isfinite(x1) AND isfinite(y1) AND isfinite(x2) AND isfinite(y2)
),
pp AS (SELECT * FROM p WHERE xmax > xmin AND ymax > ymin),
z AS (SELECT * FROM pp WHERE layer = 'zoning'),
f AS (SELECT * FROM pp WHERE layer = 'flood'),
zf AS (
  SELECT z.parcel_id AS zoning_id, f.parcel_id AS flood_id,
         greatest(z.xmin, f.xmin) AS xmin, greatest(z.ymin, f.ymin) AS ymin,
         least(z.xmax, f.xmax) AS xmax, least(z.ymax, f.ymax) AS ymax
  FROM z JOIN f ON z.xmin < f.xmax AND f.xmin < z.xmax AND z.ymin < f.ymax AND f.ymin < z.ymax
)"""

OVERLAY_INTERSECTION_SQL = _PARCELS + """
SELECT zoning_id, flood_id, xmin, ymin, xmax, ymax, (xmax - xmin) * (ymax - ymin) AS area FROM zf"""

OVERLAY_DIFFERENCE_SQL = _PARCELS + """,
r AS (SELECT zoning_id AS g, xmin, ymin, xmax, ymax FROM zf),""" + _COVERED + """
SELECT z.parcel_id AS zoning_id, (z.xmax - z.xmin) * (z.ymax - z.ymin) AS area,
       greatest(0.0, (z.xmax - z.xmin) * (z.ymax - z.ymin) - coalesce(c.area, 0.0)) AS remaining_area
FROM z LEFT JOIN covered c ON c.g = z.parcel_id"""

# Area of the union of all valid targets, for checking the summary and the rings.
TARGET_UNION_AREA_SQL = RECTANGLES_CTE + """,
r AS (SELECT 0 AS g, xmin, ymin, xmax, ymax FROM t WHERE xmax > xmin AND ymax > ymin),""" + _COVERED + """
SELECT coalesce((SELECT area FROM covered), 0.0) AS area"""

# Area of each parcel layer's union.
LAYER_UNION_AREA_SQL = _PARCELS + """,
r AS (SELECT layer AS g, xmin, ymin, xmax, ymax FROM pp),""" + _COVERED + """
SELECT g AS layer, area FROM covered"""
