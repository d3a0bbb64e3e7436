"""Trails that use every line of a network once.

At every node the line ends are paired, which splits the lines into closed circuits.
Circuits that pass a common node are then spliced there, in rounds: each circuit joins
one with a lesser label, so their number at least halves.  Where two nodes have an odd
number of ends, an extra line between them closes the trail and is left out at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored
from .rings import label_rings


def _paired(ends: DataFrame) -> DataFrame:
    """``comp, key, succ, x, y`` for both directions of every line: the node it runs to and how it goes on there."""
    w = Window.partitionBy("comp", "x", "y").orderBy("line", "end")
    at = ends.withColumn("turn", F.row_number().over(w) - 1).select("*", F.floor(F.col("turn") / 2).alias("pair"), (F.col("turn") % 2).alias("side"))
    other = at.select("comp", "x", "y", "pair", (1 - F.col("side")).alias("side"), F.col("line").alias("next"), F.col("end").alias("from"))
    # A line run from its end 0 has direction 0 and arrives with its end 1.
    return at.join(other, ["comp", "x", "y", "pair", "side"]).select(
        "comp", F.struct("line", (1 - F.col("end")).alias("back")).alias("key"),
        F.struct(F.col("next").alias("line"), F.col("from").alias("back")).alias("succ"), "x", "y")


def _spliced(steps: DataFrame) -> DataFrame | None:
    """Circuits (``lab``) joined at shared nodes by exchanging how they go on; None if no node has two of them."""
    here = ["comp", "x", "y"]
    visits = steps.groupBy(*here, "lab").agg(F.min("key").alias("key"))
    least = visits.groupBy(*here).agg(F.min("lab").alias("least"))
    joins = stored(visits.join(least, here).filter("lab > least").groupBy("comp", "lab")
                   .agg(F.min(F.struct("x", "y", "least", "key")).alias("j")).select("comp", "lab", "j.*"))
    if joins.isEmpty():
        return None
    host = joins.select(*here, F.col("least").alias("lab")).distinct().join(visits, [*here, "lab"])
    turns = host.select(*here, "lab", "key").unionByName(joins.select(*here, "lab", "key")).join(steps.select("comp", "key", "succ"), ["comp", "key"])
    w = Window.partitionBy(*here).orderBy("lab")
    last = F.last("succ").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    changed = turns.select("comp", "key", F.coalesce(F.lag("succ").over(w), last).alias("new"))
    return (steps.drop("lab", "pos", "ring_len").join(changed, ["comp", "key"], "left")
            .withColumn("succ", F.coalesce("new", "succ")).drop("new"))


def trails(ends: DataFrame) -> DataFrame:
    """``comp, seq, line, reversed``: the lines of each component in the order and direction of one trail.

    ``ends`` has ``comp, line, end, x, y``, two rows (``end`` 0 and 1) for each line.  Every
    component must hang together and have at most two nodes with an odd number of ends.
    """
    ends = ends.select("comp", F.struct(F.lit(1).alias("real"), F.col("line").alias("id")).alias("line"), "end", "x", "y")
    odd = ends.groupBy("comp", "x", "y").count().filter("count % 2 = 1")
    none = F.lit(None).cast(ends.schema["line"].dataType["id"].dataType)
    extra = odd.select("comp", F.struct(F.lit(0).alias("real"), none.alias("id")).alias("line"),
                       (F.row_number().over(Window.partitionBy("comp").orderBy("x", "y")) - 1).alias("end"), "x", "y")
    steps = stored(_paired(ends.unionByName(extra)))
    # Each circuit comes once in either direction; the one that runs its least line forward stays.
    labelled = label_rings(steps, ["comp"]).filter("lab.back = 0")
    while True:
        steps = stored(steps.select("comp", "key", "x", "y").join(labelled, ["comp", "key"]))
        joined = _spliced(steps)
        if joined is None:
            break
        steps = stored(joined)
        labelled = label_rings(steps, ["comp"])
    # The extra line has the least key, so it is at position 0 and the trail starts after it.
    w = Window.partitionBy("comp")
    return (steps.withColumn("first", F.min(F.when(F.col("key.line.real") == 1, F.col("pos"))).over(w)).filter("key.line.real = 1")
            .select("comp", (F.col("pos") - F.col("first")).alias("seq"), F.col("key.line.id").alias("line"), (F.col("key.back") == 1).alias("reversed")))
