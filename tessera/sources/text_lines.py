"""Rectangle and point text files, read line by line.

The batch jobs read text files of rectangles (``x1,y1,x2,y2``, two opposite
corners in any order) and points (``x,y`` under a header).  Each line arrives as
a row ``(line_id, path, line_no, line)``; these functions turn those rows into
typed tables and a quarantine of the lines that fail the rules.

The rectangle rule: after removing trailing commas the line splits at ``,``
into exactly four fields, and each field, stripped of leading and trailing
characters up to U+0020, is an ASCII decimal number with a finite double value.
The point rule is the same with two fields.  Everything is built-in Column
expressions, so the parse runs inside whole-stage codegen and the path filter
reaches the parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_table

# Plain ASCII decimal: optional sign, digits with an optional point and
# fraction, or a point and digits, then an optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Non-finite spellings that are still numbers: NaN and a signed Infinity, any case.
NON_FINITE_PATTERN = r"^(?i)(nan|[+-]?infinity)$"
# Characters stripped from both ends of a line or field: U+0000 to U+0020.
EDGE_BLANKS = r"^[\x00-\x20]+|[\x00-\x20]+$"

TARGET_FOLDER = "targets/"
WINDOW_FOLDER = "windows/"
POINT_FOLDER = "points/"


def raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_lines")


def _folder_filter(folders) -> F.Column:
    cond = None
    for f in folders:
        c = F.col("path").startswith(f)
        cond = c if cond is None else (cond | c)
    return cond


def _checked_fields(lines: DataFrame, n_fields: int) -> DataFrame:
    """Add ``fields`` (stripped strings), ``values`` (doubles) and ``reason``.

    ``reason`` is null for a valid line, else one of ``blank``,
    ``field_count``, ``not_a_number`` or ``not_finite``, tested in that order.
    """
    body = F.regexp_replace(F.col("line"), r",+\z", "")
    fields = F.transform(F.split(body, ",", -1), lambda s: F.regexp_replace(s, EDGE_BLANKS, ""))
    df = lines.withColumn("fields", fields)
    is_number = F.forall("fields", lambda s: s.rlike(DECIMAL_PATTERN))
    is_numeric = F.forall("fields", lambda s: s.rlike(DECIMAL_PATTERN) | s.rlike(NON_FINITE_PATTERN))
    values = F.transform("fields", lambda s: s.try_cast("double"))
    df = df.withColumn("values", values)
    finite = F.forall("values", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    reason = (
        F.when(F.regexp_replace(F.col("line"), EDGE_BLANKS, "") == "", F.lit("blank"))
        .when(F.size("fields") != n_fields, F.lit("field_count"))
        .when(~is_numeric, F.lit("not_a_number"))
        .when(~(is_number & finite), F.lit("not_finite"))
    )
    return df.withColumn("reason", reason)


def rectangle_lines(raw: DataFrame, folders=(TARGET_FOLDER, WINDOW_FOLDER)) -> DataFrame:
    """All rectangle-file lines with their parse: values and a reason (null when valid)."""
    lines = raw.select("line_id", "path", "line_no", "line").filter(_folder_filter(folders))
    return _checked_fields(lines, 4)


def point_lines(raw: DataFrame) -> DataFrame:
    """All point-file lines with their parse: values and a reason (null when valid)."""
    lines = raw.select("line_id", "path", "line_no", "line").filter(_folder_filter([POINT_FOLDER]))
    return _checked_fields(lines, 2)


def validate_rectangles(raw: DataFrame, folders=(TARGET_FOLDER, WINDOW_FOLDER)) -> DataFrame:
    """Quarantine of invalid rectangle lines: line_id, path, line_no, line, reason."""
    return (rectangle_lines(raw, folders)
            .filter(F.col("reason").isNotNull())
            .select("line_id", "path", "line_no", "line", "reason"))


def _role() -> F.Column:
    first = F.substring_index(F.col("path"), "/", 1)
    return F.when(first == "targets", F.lit("target")).when(first == "windows", F.lit("window"))


def load_rectangles(raw: DataFrame, folders=(TARGET_FOLDER, WINDOW_FOLDER)) -> DataFrame:
    """Typed rectangles: one row per valid line, repeated lines included.

    Columns: line_id, role, path, line_no, x1, y1, x2, y2 (as written) and the
    normalised bounds xmin, ymin, xmax, ymax.
    """
    v = F.col("values")
    return (rectangle_lines(raw, folders)
            .filter(F.col("reason").isNull())
            .select("line_id", _role().alias("role"), "path", "line_no",
                    F.get(v, 0).alias("x1"), F.get(v, 1).alias("y1"), F.get(v, 2).alias("x2"), F.get(v, 3).alias("y2"))
            .withColumns({
                "xmin": F.least("x1", "x2"), "ymin": F.least("y1", "y2"),
                "xmax": F.greatest("x1", "x2"), "ymax": F.greatest("y1", "y2"),
            }))


def targets(raw: DataFrame) -> DataFrame:
    return load_rectangles(raw, (TARGET_FOLDER,))


def windows(raw: DataFrame) -> DataFrame:
    return load_rectangles(raw, (WINDOW_FOLDER,))


def is_point_header(line: F.Column) -> F.Column:
    """The ``x,y`` header line of a point file, blanks and case aside."""
    return F.lower(F.regexp_replace(line, r"[\x00-\x20]", "")) == "x,y"


def load_points(raw: DataFrame) -> DataFrame:
    """Typed points: line_id, path, line_no, x, y; one row per valid point line."""
    v = F.col("values")
    return (point_lines(raw)
            .filter(F.col("reason").isNull())
            .select("line_id", "path", "line_no", F.get(v, 0).alias("x"), F.get(v, 1).alias("y")))


def validate_points(raw: DataFrame) -> DataFrame:
    """Quarantine of invalid point lines, headers excepted."""
    return (point_lines(raw)
            .filter(F.col("reason").isNotNull() & ~is_point_header(F.col("line")))
            .select("line_id", "path", "line_no", "line", "reason"))
