"""tessera: planar spatial analytics expressed as Spark DataFrame plans.

Geometry lives in ordinary columns (bounds, vertex rows, segment rows, or a
nested ``geom`` struct), and every operator takes and returns DataFrames so
that Catalyst can prune, push down and plan the joins.

Sub-packages:
    sources    readers for raw text lines, parquet tables and WKT/WKB layers
    functions  Column-expression helpers (orientation, distances, parsing)
    operators  the spatial operators: range, joins, hulls, unions, routes ...
    plans      end-to-end jobs over the standard tables, one per query
    streaming  the narrow operators applied to streaming DataFrames
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
