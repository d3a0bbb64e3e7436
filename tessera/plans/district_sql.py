"""Reference SQL for point location in districts: every sighting against every edge."""

DISTRICT_EDGES_CTE = r"""
WITH dr AS (
  SELECT district_id, regexp_split_to_array(
           regexp_replace(regexp_replace(wkt, '^\s*POLYGON\s*\(\s*\(', '', 'i'), '\)\s*\)\s*$', ''),
           '\)\s*,\s*\(') AS rings
  FROM districts
),
dring AS (SELECT district_id, unnest(rings) AS txt, generate_subscripts(rings, 1) AS ring FROM dr),
dpts AS (SELECT district_id, ring, regexp_split_to_array(trim(txt), '\s*,\s*') AS pts FROM dring),
dv AS (
  SELECT district_id, ring, generate_subscripts(pts, 1) AS pos, unnest(pts) AS p FROM dpts
),
dxy AS (
  SELECT district_id, ring, pos, CAST(regexp_split_to_array(trim(p), '\s+')[1] AS DOUBLE) AS x,
         CAST(regexp_split_to_array(trim(p), '\s+')[2] AS DOUBLE) AS y FROM dv
),
de AS (
  SELECT * FROM (SELECT district_id, x AS x0, y AS y0, lead(x) OVER w AS x1, lead(y) OVER w AS y1
                 FROM dxy WINDOW w AS (PARTITION BY district_id, ring ORDER BY pos))
  WHERE x1 IS NOT NULL
),
s AS (SELECT DISTINCT sighting_id, device_id, ts, x, y FROM sightings WHERE isfinite(x) AND isfinite(y)),
t AS (
  SELECT s.sighting_id, de.district_id,
         max(CASE WHEN (de.x1 - de.x0) * (s.y - de.y0) - (de.y1 - de.y0) * (s.x - de.x0) = 0
                   AND s.x BETWEEN least(de.x0, de.x1) AND greatest(de.x0, de.x1)
                   AND s.y BETWEEN least(de.y0, de.y1) AND greatest(de.y0, de.y1) THEN 1 ELSE 0 END) AS on_edge,
         sum(CASE WHEN (de.y0 <= s.y AND s.y < de.y1
                        AND (de.x1 - de.x0) * (s.y - de.y0) - (de.y1 - de.y0) * (s.x - de.x0) > 0)
                    OR (de.y1 <= s.y AND s.y < de.y0
                        AND (de.x1 - de.x0) * (s.y - de.y0) - (de.y1 - de.y0) * (s.x - de.x0) < 0)
                  THEN 1 ELSE 0 END) AS k
  FROM s JOIN de ON s.y BETWEEN least(de.y0, de.y1) AND greatest(de.y0, de.y1)
  GROUP BY s.sighting_id, de.district_id
),
located AS (
  SELECT sighting_id, district_id,
         CASE WHEN on_edge = 1 THEN 'boundary' WHEN k % 2 = 1 THEN 'interior' END AS location
  FROM t
)
"""

POINT_LOCATION_SQL = DISTRICT_EDGES_CTE + """
SELECT sighting_id, district_id, location FROM located WHERE location IS NOT NULL"""

DISTRICT_SIGHTING_COUNTS_SQL = DISTRICT_EDGES_CTE + """
SELECT l.district_id, CAST(s.ts AS DATE) AS day, count(DISTINCT s.sighting_id)::BIGINT AS sightings,
       count(DISTINCT s.device_id)::BIGINT AS devices
FROM located l JOIN s ON s.sighting_id = l.sighting_id
WHERE l.location IS NOT NULL GROUP BY l.district_id, CAST(s.ts AS DATE)"""

DISTRICT_VISITS_SQL = DISTRICT_EDGES_CTE + """,
held AS (SELECT sighting_id, min(district_id) AS district_id FROM located WHERE location IS NOT NULL GROUP BY sighting_id),
f AS (SELECT s.*, h.district_id FROM s LEFT JOIN held h ON h.sighting_id = s.sighting_id),
g AS (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY ts, sighting_id)
                - row_number() OVER (PARTITION BY device_id, district_id ORDER BY ts, sighting_id) AS island FROM f),
v AS (SELECT device_id, district_id, min(ts) AS entered, max(ts) AS last_seen, count(*) AS fixes,
             min((ts, sighting_id)) AS first_fix
      FROM g WHERE district_id IS NOT NULL GROUP BY device_id, district_id, island)
SELECT device_id, (row_number() OVER (PARTITION BY device_id ORDER BY first_fix) - 1)::INTEGER AS seq,
       district_id, entered, last_seen, fixes FROM v"""
