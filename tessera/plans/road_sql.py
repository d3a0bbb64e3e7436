"""Reference SQL for the road jobs: brute-force DuckDB restatements."""

ROAD_VERTICES_CTE = r"""
WITH rp AS (
  SELECT road_id, road_class, regexp_split_to_array(
           regexp_replace(regexp_replace(wkt, '^\s*(MULTI)?LINESTRING\s*\(+', '', 'i'), '\)+\s*$', ''),
           '\)\s*,\s*\(') AS parts
  FROM roads
),
rpart AS (SELECT road_id, road_class, unnest(parts) AS txt, generate_subscripts(parts, 1) - 1 AS part FROM rp),
rpts AS (SELECT road_id, part, regexp_split_to_array(trim(txt), '\s*,\s*') AS pts FROM rpart),
rv0 AS (SELECT road_id, part, unnest(pts) AS p, generate_subscripts(pts, 1) - 1 AS pos FROM rpts),
rv AS (
  SELECT road_id, part::INTEGER AS part, pos::INTEGER AS pos,
         CAST(regexp_split_to_array(trim(p), '\s+')[1] AS DOUBLE) AS x,
         CAST(regexp_split_to_array(trim(p), '\s+')[2] AS DOUBLE) AS y
  FROM rv0
),
rm AS (
  SELECT *, coalesce(sum(step) OVER (PARTITION BY road_id ORDER BY part, pos ROWS UNBOUNDED PRECEDING), 0.0) AS m
  FROM (SELECT *, CASE WHEN lag(part) OVER w = part
                       THEN sqrt((x - lag(x) OVER w) ** 2 + (y - lag(y) OVER w) ** 2) ELSE 0.0 END AS step
        FROM rv WINDOW w AS (PARTITION BY road_id ORDER BY part, pos))
),
seg AS (
  SELECT * FROM (
    SELECT road_id, part, pos, x AS x0, y AS y0, lead(x) OVER w AS x1, lead(y) OVER w AS y1,
           m AS m0, lead(m) OVER w AS m1
    FROM rm WINDOW w AS (PARTITION BY road_id, part ORDER BY pos))
  WHERE x1 IS NOT NULL
)
"""

ROUTE_MEASURES_SQL = ROAD_VERTICES_CTE + """
SELECT road_id, part, pos, x, y, m FROM rm"""

NETWORK_NODES_SQL = ROAD_VERTICES_CTE + """,
ends AS (
  SELECT x, y FROM rv r WHERE pos = 0
  UNION ALL
  SELECT x, y FROM rv r WHERE pos = (SELECT max(pos) FROM rv q WHERE q.road_id = r.road_id AND q.part = r.part)
)
SELECT x, y, count(*)::INTEGER AS degree, count(*) % 2 = 1 AS boundary FROM ends GROUP BY x, y"""

INTERVAL_JOIN_SQL = """
WITH iv AS (
  SELECT DISTINCT event_id, road_id, least(measure, measure_end) AS lo, greatest(measure, measure_end) AS hi
  FROM road_events WHERE road_id IS NOT NULL AND measure IS NOT NULL AND measure_end IS NOT NULL
    AND kind IN ('closure', 'works', 'speed_zone')
)
SELECT a.road_id, a.event_id AS event_a, b.event_id AS event_b,
       least(a.hi, b.hi) - greatest(a.lo, b.lo) AS overlap
FROM iv a JOIN iv b ON a.road_id = b.road_id AND a.event_id < b.event_id AND a.lo <= b.hi AND b.lo <= a.hi"""

_NEAREST = """,
obs AS (SELECT DISTINCT event_id, road_id, x, y FROM road_events
        WHERE road_id IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL),
cand AS (
  SELECT o.event_id, o.road_id, s.part, s.pos, s.m0, s.m1,
         CASE WHEN (s.x1 - s.x0) ** 2 + (s.y1 - s.y0) ** 2 = 0 THEN 0.0
              ELSE least(1.0, greatest(0.0, ((o.x - s.x0) * (s.x1 - s.x0) + (o.y - s.y0) * (s.y1 - s.y0))
                                            / ((s.x1 - s.x0) ** 2 + (s.y1 - s.y0) ** 2))) END AS t,
         o.x, o.y, s.x0, s.y0, s.x1, s.y1
  FROM obs o JOIN seg s ON s.road_id = o.road_id
),
q AS (
  SELECT *, CASE WHEN t <= 0 THEN x0 WHEN t >= 1 THEN x1 ELSE x0 + (x1 - x0) * t END AS px,
            CASE WHEN t <= 0 THEN y0 WHEN t >= 1 THEN y1 ELSE y0 + (y1 - y0) * t END AS py,
            CASE WHEN t <= 0 THEN m0 WHEN t >= 1 THEN m1 ELSE m0 + (m1 - m0) * t END AS measure
  FROM cand
),
ranked AS (
  SELECT *, sqrt((x - px) ** 2 + (y - py) ** 2) AS distance,
         row_number() OVER (PARTITION BY event_id ORDER BY (x - px) ** 2 + (y - py) ** 2, part, pos) AS rk
  FROM q
)
"""

PAIR_DISTANCES_SQL = ROAD_VERTICES_CTE + _NEAREST + """
SELECT event_id, road_id, distance, px, py FROM ranked WHERE rk = 1"""

LOCATE_ON_ROUTE_SQL = ROAD_VERTICES_CTE + _NEAREST + """
SELECT event_id, road_id, measure, distance FROM ranked WHERE rk = 1"""

POINTS_AT_MEASURE_SQL = ROAD_VERTICES_CTE + """,
len AS (SELECT road_id, max(m) AS L FROM rm GROUP BY road_id),
lastv AS (SELECT road_id, x AS ex, y AS ey FROM (
  SELECT *, row_number() OVER (PARTITION BY road_id ORDER BY part DESC, pos DESC) AS rk FROM rv) WHERE rk = 1),
pe AS (
  SELECT DISTINCT e.event_id, e.road_id,
         least(l.L, greatest(0.0, CASE WHEN e.measure < 0 THEN l.L + e.measure ELSE e.measure END)) AS v
  FROM road_events e JOIN len l ON l.road_id = e.road_id
  WHERE e.kind IN ('pothole', 'sign', 'crash') AND e.measure IS NOT NULL
),
hit AS (
  SELECT pe.event_id, pe.road_id, s.x0 + (s.x1 - s.x0) * (pe.v - s.m0) / (s.m1 - s.m0) AS x,
         s.y0 + (s.y1 - s.y0) * (pe.v - s.m0) / (s.m1 - s.m0) AS y,
         row_number() OVER (PARTITION BY pe.event_id ORDER BY s.part, s.pos) AS rk
  FROM pe JOIN seg s ON s.road_id = pe.road_id AND s.m1 > s.m0 AND s.m0 <= pe.v AND pe.v < s.m1
)
SELECT pe.event_id, pe.road_id, coalesce(h.x, lv.ex) AS x, coalesce(h.y, lv.ey) AS y
FROM pe JOIN lastv lv ON lv.road_id = pe.road_id LEFT JOIN (SELECT * FROM hit WHERE rk = 1) h ON h.event_id = pe.event_id"""

_SIGHTING_NEAR = """,
s AS (SELECT DISTINCT sighting_id, x, y FROM sightings WHERE isfinite(x) AND isfinite(y)),
c AS (
  SELECT s.sighting_id, g.road_id, g.part, g.pos, g.m0, g.m1, s.x, s.y, g.x0, g.y0, g.x1, g.y1,
         CASE WHEN (g.x1 - g.x0) ** 2 + (g.y1 - g.y0) ** 2 = 0 THEN 0.0
              ELSE least(1.0, greatest(0.0, ((s.x - g.x0) * (g.x1 - g.x0) + (s.y - g.y0) * (g.y1 - g.y0))
                                            / ((g.x1 - g.x0) ** 2 + (g.y1 - g.y0) ** 2))) END AS t
  FROM s JOIN seg g ON s.x BETWEEN least(g.x0, g.x1) - {d} AND greatest(g.x0, g.x1) + {d}
                   AND s.y BETWEEN least(g.y0, g.y1) - {d} AND greatest(g.y0, g.y1) + {d}
),
cq AS (
  SELECT *, sqrt((x - CASE WHEN t <= 0 THEN x0 WHEN t >= 1 THEN x1 ELSE x0 + (x1 - x0) * t END) ** 2
               + (y - CASE WHEN t <= 0 THEN y0 WHEN t >= 1 THEN y1 ELSE y0 + (y1 - y0) * t END) ** 2) AS distance,
         CASE WHEN t <= 0 THEN m0 WHEN t >= 1 THEN m1 ELSE m0 + (m1 - m0) * t END AS measure
  FROM c
)
"""

DISTANCE_JOIN_SQL = ROAD_VERTICES_CTE + _SIGHTING_NEAR.format(d=15) + """
SELECT sighting_id, road_id, min(distance) AS distance FROM cq WHERE distance <= 15 GROUP BY sighting_id, road_id"""

NEAREST_ROAD_SQL = ROAD_VERTICES_CTE + _SIGHTING_NEAR.format(d=30) + """
SELECT sighting_id, road_id, distance, measure FROM (
  SELECT *, row_number() OVER (PARTITION BY sighting_id ORDER BY distance, road_id, part, pos) AS rk
  FROM cq WHERE distance <= 30) WHERE rk = 1"""

DISSOLVE_EDGES_SQL = ROAD_VERTICES_CTE + """,
mv AS (
  SELECT * FROM (SELECT *, lag(x) OVER w AS px, lag(y) OVER w AS py FROM rv
                 WINDOW w AS (PARTITION BY road_id, part ORDER BY pos))
  WHERE px IS NULL OR NOT (px = x AND py = y)
),
ln AS (SELECT road_id, part, list({'x': x, 'y': y} ORDER BY pos) AS pts FROM mv GROUP BY road_id, part),
k AS (SELECT road_id, part, least(pts, list_reverse(pts)) AS key FROM ln)
SELECT min({'road_id': road_id, 'part': part}).road_id AS road_id,
       min({'road_id': road_id, 'part': part}).part AS part,
       count(*)::BIGINT AS copies,
       list({'road_id': road_id, 'part': part} ORDER BY road_id, part) AS members
FROM k GROUP BY key"""

ROAD_RESTRICTIONS_SQL = ROAD_VERTICES_CTE + """,
len AS (SELECT road_id, max(m) AS l FROM rm GROUP BY road_id HAVING max(m) > 0),
ev0 AS (
  SELECT DISTINCT e.event_id, e.road_id, e.kind, l,
         least(l, greatest(0.0, CASE WHEN measure < 0 THEN l + measure ELSE measure END)) AS a,
         least(l, greatest(0.0, CASE WHEN measure_end < 0 THEN l + measure_end ELSE measure_end END)) AS b
  FROM road_events e JOIN len ON e.road_id = len.road_id
  WHERE e.kind IN ('closure', 'works', 'speed_zone') AND measure IS NOT NULL AND measure_end IS NOT NULL
),
ev AS (SELECT road_id, kind, least(a, b) AS lo, greatest(a, b) AS hi FROM ev0 WHERE a <> b),
cut AS (SELECT road_id, 0.0::DOUBLE AS m FROM len UNION SELECT road_id, l FROM len
        UNION SELECT road_id, lo FROM ev UNION SELECT road_id, hi FROM ev),
st AS (SELECT road_id, m AS from_m, lead(m) OVER (PARTITION BY road_id ORDER BY m) AS to_m,
              (row_number() OVER (PARTITION BY road_id ORDER BY m) - 1)::INTEGER AS seq FROM cut)
SELECT s.road_id, s.seq, s.from_m, s.to_m, count(*) FILTER (e.kind = 'closure') AS closures,
       count(*) FILTER (e.kind = 'works') AS works, count(*) FILTER (e.kind = 'speed_zone') AS speed_zones
FROM st s LEFT JOIN ev e ON e.road_id = s.road_id AND e.lo <= s.from_m AND e.hi >= s.to_m
WHERE s.to_m IS NOT NULL GROUP BY s.road_id, s.seq, s.from_m, s.to_m"""
