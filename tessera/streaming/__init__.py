"""Narrow operators on streaming DataFrames.

Line validation, the range filter and per-window counting are row-local or a
join with a small static table, so they apply unchanged to Structured
Streaming sources; this module wires them to a text-file stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import rectangles as R
from ..sources import text_lines as TL


def rectangle_line_stream(spark: SparkSession, folder: str, role_folder: str = TL.TARGET_FOLDER) -> DataFrame:
    """Stream of text lines of the rectangle files dropped into ``folder``, shaped like raw_lines."""
    lines = spark.readStream.format("text").load(folder).withColumn("path", F.input_file_name())
    return lines.select(F.xxhash64("path", "value").alias("line_id"),
                        F.concat(F.lit(role_folder), F.substring_index("path", "/", -1)).alias("path"),
                        F.lit(None).cast("int").alias("line_no"), F.col("value").alias("line"))


def streaming_range_query(lines: DataFrame, window) -> DataFrame:
    """Valid target lines of a stream lying inside ``window``; invalid lines are dropped."""
    return R.range_query(TL.load_rectangles(lines, (TL.TARGET_FOLDER,)), window)


def streaming_quarantine(lines: DataFrame) -> DataFrame:
    """Invalid lines of a stream with their reasons."""
    return TL.validate_rectangles(lines, (TL.TARGET_FOLDER,))
