"""Access to the standard parquet tables and their cleaned forms.

Every loader takes the folder holding ``<name>.parquet`` files as an argument.
Cleaning rules common to many queries live here so that each query states only
its own logic: identical re-delivered rows are dropped by their id, and
positions must be finite.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def is_finite(c) -> F.Column:
    """True when a double column is neither null, NaN nor infinite."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def finite_sightings(spark: SparkSession, tables_dir: str, columns=None) -> DataFrame:
    """Sightings with finite x and y, each re-delivered copy counted once.

    Copies are identical rows sharing a ``sighting_id``; ``dropDuplicates`` on
    the id is a map-side partial aggregate followed by one shuffle on the id.
    """
    cols = columns or ["sighting_id", "device_id", "ts", "x", "y"]
    df = read_table(spark, tables_dir, "sightings").select(*cols)
    return df.filter(is_finite("x") & is_finite("y")).dropDuplicates(["sighting_id"])


def parcel_rectangles(spark: SparkSession, tables_dir: str, positive_area: bool = True,
                      layers=None) -> DataFrame:
    """Parcels with finite corners as normalised rectangles, copies once.

    With ``positive_area`` only rectangles of positive width and height are kept.
    """
    df = read_table(spark, tables_dir, "parcels").select("parcel_id", "layer", "x1", "y1", "x2", "y2")
    if layers is not None:
        df = df.filter(F.col("layer").isin(list(layers)))
    ok = is_finite("x1") & is_finite("y1") & is_finite("x2") & is_finite("y2")
    df = df.filter(ok).select(
        "parcel_id", "layer",
        F.least("x1", "x2").alias("xmin"), F.least("y1", "y2").alias("ymin"),
        F.greatest("x1", "x2").alias("xmax"), F.greatest("y1", "y2").alias("ymax"),
    )
    if positive_area:
        df = df.filter((F.col("xmax") > F.col("xmin")) & (F.col("ymax") > F.col("ymin")))
    return df.dropDuplicates(["parcel_id"])
