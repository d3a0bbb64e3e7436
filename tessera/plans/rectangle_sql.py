"""Reference SQL for the rectangle-file jobs, written as plain DuckDB queries.

They restate each job by brute force (theta joins over all pairs) over the
``raw_lines``/``sightings`` views, and serve as independent checks of the
Spark plans in :mod:`tessera.plans.rectangle_jobs` on small tables.
"""

# Rectangle and point lines with their stripped fields and a failure reason.
_PARSED = r"""
parsed AS (
  SELECT line_id, path, line_no, line, fields,
         list_transform(fields, lambda f: TRY_CAST(f AS DOUBLE)) AS v,
         CASE
           WHEN regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = '' THEN 'blank'
           WHEN len(fields) <> {n} THEN 'field_count'
           WHEN NOT list_bool_and(list_transform(fields, lambda f:
                  regexp_full_match(f, '[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                  OR regexp_full_match(lower(f), 'nan|[+-]?infinity'))) THEN 'not_a_number'
           WHEN NOT list_bool_and(list_transform(fields, lambda f:
                  regexp_full_match(f, '[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                  AND isfinite(TRY_CAST(f AS DOUBLE)))) THEN 'not_finite'
         END AS reason
  FROM (SELECT *, list_transform(string_split(regexp_replace(line, ',+$', ''), ','),
                                 lambda f: regexp_replace(f, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS fields
        FROM raw_lines WHERE {folders})
)"""

_RECT_FOLDERS = "(path LIKE 'targets/%' OR path LIKE 'windows/%')"

RECTANGLES_CTE = "WITH " + _PARSED.format(n=4, folders=_RECT_FOLDERS) + """,
rects AS (
  SELECT line_id, path, line_no,
         CASE WHEN path LIKE 'targets/%' THEN 'target' ELSE 'window' END AS role,
         v[1] AS x1, v[2] AS y1, v[3] AS x2, v[4] AS y2,
         least(v[1], v[3]) AS xmin, least(v[2], v[4]) AS ymin,
         greatest(v[1], v[3]) AS xmax, greatest(v[2], v[4]) AS ymax
  FROM parsed WHERE reason IS NULL
),
t AS (SELECT * FROM rects WHERE role = 'target'),
w AS (SELECT * FROM rects WHERE role = 'window'),
contained AS (
  SELECT t.line_id AS tid, w.line_id AS wid FROM t JOIN w
    ON t.xmin >= w.xmin AND t.xmax <= w.xmax AND t.ymin >= w.ymin AND t.ymax <= w.ymax
)
"""

VALIDATE_RECTANGLE_FILES_SQL = "WITH " + _PARSED.format(n=4, folders=_RECT_FOLDERS) + """
SELECT line_id, path, line_no, line, reason FROM parsed WHERE reason IS NOT NULL"""

LOAD_RECTANGLE_FILES_SQL = RECTANGLES_CTE + """
SELECT line_id, role, x1, y1, x2, y2, xmin, ymin, xmax, ymax FROM rects"""

LOAD_POINT_FILES_SQL = "WITH " + _PARSED.format(n=2, folders="path LIKE 'points/%'") + """
SELECT line_id, path, v[1] AS x, v[2] AS y FROM parsed WHERE reason IS NULL"""

RANGE_QUERY_SQL = RECTANGLES_CTE + """
SELECT line_id, x1, y1, x2, y2, xmin, ymin, xmax, ymax FROM t
WHERE xmin >= 40000 AND xmax <= 55000 AND ymin >= 45000 AND ymax <= 60000"""

SPATIAL_JOIN_SQL = RECTANGLES_CTE + """
SELECT t.line_id AS target_line_id, t.x1, t.y1, t.x2, t.y2,
       list({'line_id': w.line_id, 'x1': w.x1, 'y1': w.y1, 'x2': w.x2, 'y2': w.y2}
            ORDER BY w.path, w.line_no) AS windows
FROM contained c JOIN t ON t.line_id = c.tid JOIN w ON w.line_id = c.wid
GROUP BY t.line_id, t.x1, t.y1, t.x2, t.y2"""

INTERSECTS_JOIN_SQL = RECTANGLES_CTE + """
SELECT t.line_id AS target_line_id, w.line_id AS window_line_id,
       (t.xmin = w.xmax OR w.xmin = t.xmax OR t.ymin = w.ymax OR w.ymin = t.ymax) AS touch_only
FROM t JOIN w ON t.xmin <= w.xmax AND w.xmin <= t.xmax AND t.ymin <= w.ymax AND w.ymin <= t.ymax"""

MATCH_COUNTS_SQL = RECTANGLES_CTE + """
SELECT w.line_id AS window_line_id, count(c.tid)::BIGINT AS target_count,
       coalesce(list(c.tid ORDER BY c.tid) FILTER (WHERE c.tid IS NOT NULL), []::BIGINT[]) AS target_line_ids
FROM w LEFT JOIN contained c ON c.wid = w.line_id GROUP BY w.line_id"""

RANGE_BY_TABLE_SQL = RECTANGLES_CTE + """
SELECT tid AS target_line_id, count(*)::BIGINT AS windows FROM contained GROUP BY tid"""

OUTSIDE_ALL_WINDOWS_SQL = RECTANGLES_CTE + """
SELECT line_id AS target_line_id, xmin, ymin, xmax, ymax FROM t
WHERE line_id NOT IN (SELECT tid FROM contained)"""

TEXT_LENGTH_SQL = """
SELECT line_id, length(line)::INTEGER AS length FROM raw_lines"""

MAKE_RECTANGLES_SQL = RECTANGLES_CTE + """
SELECT line_id, role, p.pos::INTEGER AS pos,
       CASE WHEN p.pos IN (1, 2) THEN x2 ELSE x1 END AS x,
       CASE WHEN p.pos IN (2, 3) THEN y2 ELSE y1 END AS y
FROM rects, (SELECT unnest(range(5)) AS pos) p"""

SIGHTINGS_IN_WINDOWS_SQL = RECTANGLES_CTE + """,
s AS (SELECT DISTINCT sighting_id, device_id, x, y FROM sightings WHERE isfinite(x) AND isfinite(y))
SELECT w.line_id AS window_line_id, count(DISTINCT s.sighting_id)::BIGINT AS sightings,
       count(DISTINCT s.device_id)::BIGINT AS devices
FROM w LEFT JOIN s ON s.x BETWEEN w.xmin AND w.xmax AND s.y BETWEEN w.ymin AND w.ymax
GROUP BY w.line_id"""

MAKE_SHAPES_SQL = """
WITH p AS (
  SELECT DISTINCT parcel_id, least(x1, x2) AS a, least(y1, y2) AS b, abs(x2 - x1) AS w, abs(y2 - y1) AS h FROM parcels
  WHERE isfinite(x1) AND isfinite(y1) AND isfinite(x2) AND isfinite(y2) AND x1 <> x2 AND y1 <> y2
),
k AS (SELECT unnest(range(0, 101))::INTEGER AS pos)
SELECT parcel_id, 'ellipse' AS shape, pos, a + w / 2 + w / 2 * cos(2 * pi() * (pos % 100) / 100) AS x,
       b + h / 2 + h / 2 * sin(2 * pi() * (pos % 100) / 100) AS y FROM p, k
UNION ALL
SELECT parcel_id, 'arc', pos, a + w / 2 + w / 2 * cos(pi() / 2 * pos / 99), b + h / 2 + h / 2 * sin(pi() / 2 * pos / 99)
FROM p, k WHERE pos < 100
UNION ALL
SELECT parcel_id, 'rectangle', pos, a + w * greatest(0, least(1, pos / 25, 3 - pos / 25)),
       b + h * greatest(0, least(1, pos / 25 - 1, 4 - pos / 25)) FROM p, k"""
