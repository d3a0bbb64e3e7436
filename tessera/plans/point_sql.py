"""Reference SQL for the point and sighting jobs, as brute-force DuckDB queries."""

from .rectangle_sql import _PARSED

POINTS_CTE = "WITH " + _PARSED.format(n=2, folders="path LIKE 'points/%'") + """,
pts AS (SELECT line_id, v[1] + 0.0 AS x, v[2] + 0.0 AS y FROM parsed WHERE reason IS NULL)
"""

SIGHTINGS_CTE = """
WITH s AS (
  SELECT DISTINCT sighting_id, device_id, ts, x, y FROM sightings WHERE isfinite(x) AND isfinite(y)
)
"""

_BEST_PAIR = """
SELECT a.line_id AS id_a, b.line_id AS id_b, a.x AS ax, a.y AS ay, b.x AS bx, b.y AS by,
       sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS distance
FROM pts a JOIN pts b ON a.line_id < b.line_id
ORDER BY distance {direction}, id_a, id_b LIMIT 1"""

CLOSEST_PAIR_SQL = POINTS_CTE + _BEST_PAIR.format(direction="ASC")
FARTHEST_PAIR_SQL = POINTS_CTE + _BEST_PAIR.format(direction="DESC")

# Hull edges are ordered pairs of distinct points with no point on their left
# and every collinear point between them; vertices are ordered clockwise from
# the least one by decreasing angle seen from it.
CONVEX_HULL_SQL = POINTS_CTE + """,
p AS (SELECT DISTINCT x, y FROM pts),
edge AS (
  SELECT a.x AS ax, a.y AS ay, b.x AS bx, b.y AS by FROM p a JOIN p b ON (a.x, a.y) <> (b.x, b.y)
  WHERE NOT EXISTS (
    SELECT 1 FROM p q WHERE (b.x - a.x) * (q.y - a.y) - (b.y - a.y) * (q.x - a.x) > 0
       OR ((b.x - a.x) * (q.y - a.y) - (b.y - a.y) * (q.x - a.x) = 0
           AND ((q.x - a.x) * (b.x - a.x) + (q.y - a.y) * (b.y - a.y) < 0
                OR (q.x - b.x) * (a.x - b.x) + (q.y - b.y) * (a.y - b.y) < 0)))
),
v AS (SELECT DISTINCT ax AS x, ay AS y FROM edge
      UNION SELECT x, y FROM p WHERE (SELECT count(*) FROM p) = 1),
least_v AS (SELECT x AS x0, y AS y0 FROM v ORDER BY x, y LIMIT 1)
SELECT (row_number() OVER (ORDER BY CASE WHEN x = x0 AND y = y0 THEN 0 ELSE 1 END,
                                     atan2(y - y0, x - x0) DESC) - 1)::INTEGER AS pos, x, y
FROM v, least_v"""

EXTENT_BY_DEVICE_SQL = SIGHTINGS_CTE + """
SELECT device_id, count(*)::BIGINT AS fixes, min(x) AS xmin, min(y) AS ymin, max(x) AS xmax, max(y) AS ymax,
       max(x) - min(x) AS width, max(y) - min(y) AS height,
       (min(x) + max(x)) / 2 AS cx, (min(y) + max(y)) / 2 AS cy
FROM s GROUP BY device_id"""

FARTHEST_PAIR_BY_DEVICE_SQL = SIGHTINGS_CTE + """
SELECT device_id, id_a, id_b, distance FROM (
  SELECT a.device_id, a.sighting_id AS id_a, b.sighting_id AS id_b,
         sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS distance,
         row_number() OVER (PARTITION BY a.device_id
                            ORDER BY (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) DESC,
                                     a.sighting_id, b.sighting_id) AS rk
  FROM s a JOIN s b ON a.device_id = b.device_id AND a.sighting_id < b.sighting_id
) WHERE rk = 1"""

CLOSEST_DISTINCT_POSITIONS_SQL = """
WITH p AS (SELECT DISTINCT x + 0.0 AS x, y + 0.0 AS y FROM sightings WHERE isfinite(x) AND isfinite(y))
SELECT a.x AS ax, a.y AS ay, b.x AS bx, b.y AS by,
       sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS distance
FROM p a JOIN p b ON (a.x < b.x OR (a.x = b.x AND a.y < b.y))
  AND b.x - a.x <= 50 AND abs(b.y - a.y) <= 50
ORDER BY distance, ax, ay, bx, "by" LIMIT 1"""

ASSEMBLE_TRACKS_SQL = SIGHTINGS_CTE + """
SELECT device_id, CASE WHEN count(*) >= 2 THEN 'LineString' ELSE 'Point' END AS geom_type,
       count(*)::INTEGER AS num_points,
       list({'x': x, 'y': y} ORDER BY ts, sighting_id) AS points
FROM s GROUP BY device_id"""

HEADINGS_AND_TURNS_SQL = SIGHTINGS_CTE + """,
k AS (
  SELECT * FROM (
    SELECT *, lag(x) OVER w AS lx, lag(y) OVER w AS ly FROM s
    WINDOW w AS (PARTITION BY device_id ORDER BY ts, sighting_id))
  WHERE lx IS NULL OR NOT (lx = x AND ly = y)
),
n AS (
  SELECT device_id, sighting_id, x, y,
         (row_number() OVER w - 1)::INTEGER AS seq,
         lag(x) OVER w AS px, lag(y) OVER w AS py, lead(x) OVER w AS nx, lead(y) OVER w AS ny
  FROM k WINDOW w AS (PARTITION BY device_id ORDER BY ts, sighting_id)
)
SELECT device_id, seq, sighting_id,
       CASE WHEN nx IS NOT NULL THEN atan2(ny - y, nx - x) END AS heading,
       CASE WHEN px IS NOT NULL AND nx IS NOT NULL THEN
         CASE WHEN abs(atan2(py - y, px - x) - atan2(ny - y, nx - x)) > pi()
              THEN 2 * pi() - abs(atan2(py - y, px - x) - atan2(ny - y, nx - x))
              ELSE abs(atan2(py - y, px - x) - atan2(ny - y, nx - x)) END END AS angle,
       CASE WHEN px IS NOT NULL AND nx IS NOT NULL THEN
         sign((x - px) * (ny - py) - (y - py) * (nx - px))::INTEGER END AS turn
FROM n"""

TRACK_LENGTHS_BY_DAY_SQL = SIGHTINGS_CTE + """
SELECT device_id, day, count(*)::BIGINT AS fixes, coalesce(sum(step), 0.0) AS length_m,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM (
  SELECT device_id, ts, CAST(ts AS DATE) AS day,
         sqrt((x - lag(x) OVER w) ** 2 + (y - lag(y) OVER w) ** 2) AS step
  FROM s WINDOW w AS (PARTITION BY device_id, CAST(ts AS DATE) ORDER BY ts, sighting_id)
) GROUP BY device_id, day"""

MAKE_CIRCLES_SQL = """
WITH s AS (SELECT DISTINCT sighting_id, x, y, accuracy_m::DOUBLE AS r FROM sightings
           WHERE isfinite(x) AND isfinite(y) AND accuracy_m > 0)
SELECT sighting_id, k.pos::INTEGER AS pos,
       x + r * cos(2 * pi() * (k.pos % 100) / 100.0) AS x,
       y + r * sin(2 * pi() * (k.pos % 100) / 100.0) AS y
FROM s, (SELECT unnest(range(101)) AS pos) k"""

DEVICE_ENCOUNTERS_SQL = """
with fixes as (select distinct sighting_id, device_id, ts, x, y from sightings where isfinite(x) and isfinite(y) and (x <> 0 or y <> 0)),
contacts as (
  select a.device_id as device_a, b.device_id as device_b, greatest(a.ts, b.ts) as ts, sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2) as distance
  from fixes a join fixes b on a.device_id < b.device_id and b.x between a.x - 100 and a.x + 100
  where abs(epoch_us(a.ts) - epoch_us(b.ts)) <= 3600000000 and sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2) <= 100),
runs as (select *, case when epoch_us(ts) - epoch_us(lag(ts) over w) <= 3600000000 then 0 else 1 end as begins
  from contacts window w as (partition by device_a, device_b order by ts)),
numbered as (select *, sum(begins) over (partition by device_a, device_b order by ts) as n from runs)
select device_a, device_b, min(ts) as started, max(ts) as ended, count(*) as contacts, min(distance) as distance
from numbered group by device_a, device_b, n
"""
