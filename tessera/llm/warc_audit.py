"""Audits replicas of WARC files by Merkle trees over records and offset ranges.

Each record is hashed.  Records of one stretch of a file form a leaf, ``FAN`` leaves or
nodes form the node above, and a file's root covers all of it.  Two replicas with equal
roots are equal; otherwise only the branches that differ are followed, down to the
records.  A stretch is bounded in bytes, so no task ever holds a whole file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage

STRETCH_BYTES = 1 << 18
FAN = 16


def record_hashes(records: DataFrame) -> DataFrame:
    """``file, offset, hash`` of ``records`` (``file, offset, record``); a null record counts as empty."""
    return records.select(F.coalesce("file", F.lit("")).alias("file"), F.coalesce("offset", F.lit(-1)).alias("offset"),
                          F.sha2(F.coalesce(F.col("record").cast("binary"), F.lit("").cast("binary")), 256).alias("hash"))


def _joined(children: DataFrame, place: str) -> DataFrame:
    """One node for each parent: the hash of its children's places and hashes in order."""
    listed = F.transform(F.sort_array(F.collect_list(F.struct(place, "hash"))),
                         lambda c: F.concat_ws(":", c[place].cast("string"), c["hash"]))
    return children.groupBy("file", "parent").agg(F.sha2(F.array_join(listed, ","), 256).alias("hash"))


def merkle_levels(hashes: DataFrame, levels: int) -> list[DataFrame]:
    """``file, node, hash`` from the leaves up to the roots; ``levels`` nodes lie above each leaf."""
    out = [_joined(hashes.withColumn("parent", F.floor(F.col("offset") / STRETCH_BYTES)), "offset")
           .withColumnRenamed("parent", "node")]
    for _ in range(levels):
        out.append(_joined(out[-1].withColumn("parent", F.floor(F.col("node") / FAN)), "node")
                   .withColumnRenamed("parent", "node"))
    return out


def _differing(a: DataFrame, b: DataFrame, keys: list[str]) -> DataFrame:
    """Keys whose hashes differ, with both hashes; null where one side lacks the key."""
    return (a.withColumnRenamed("hash", "hash_a").join(b.withColumnRenamed("hash", "hash_b"), keys, "full")
            .filter(~F.col("hash_a").eqNullSafe(F.col("hash_b"))))


def damaged_records(original: DataFrame, replica: DataFrame) -> DataFrame:
    """``file, offset, state`` of records that two replicas do not share.

    ``state`` is ``changed``, ``missing`` (only the original has it) or ``extra``.  Both
    inputs have ``file, offset, record``; other columns are ignored.  A null file counts
    as ``""`` and a null offset as -1.  Rows that repeat a file and offset are hashed
    together in order, so a row repeated on one side only is a change.
    """
    sides = []
    for records in (original, replica):
        hashes = record_hashes(records)
        sides.append(cut_lineage(hashes.groupBy("file", "offset").agg(
            F.array_join(F.sort_array(F.collect_list("hash")), ",").alias("hash"))))
    last = max((s.agg(F.max("offset")).first()[0] or 0) for s in sides)
    levels, nodes = 0, last // STRETCH_BYTES
    while nodes:
        levels, nodes = levels + 1, nodes // FAN
    trees = [[cut_lineage(level) for level in merkle_levels(s, levels)] for s in sides]
    wrong = _differing(trees[0][-1], trees[1][-1], ["file", "node"]).select("file", F.col("node").alias("parent"))
    for level in range(levels - 1, -1, -1):
        below = [t[level].withColumn("parent", F.floor(F.col("node") / FAN)).join(wrong, ["file", "parent"], "left_semi")
                 .drop("parent") for t in trees]
        wrong = _differing(*below, ["file", "node"]).select("file", F.col("node").alias("parent"))
    wrong = cut_lineage(wrong)
    records = [s.withColumn("parent", F.floor(F.col("offset") / STRETCH_BYTES)).join(wrong, ["file", "parent"], "left_semi")
               .drop("parent") for s in sides]
    state = F.when(F.col("hash_b").isNull(), "missing").when(F.col("hash_a").isNull(), "extra").otherwise("changed")
    return _differing(*records, ["file", "offset"]).select("file", "offset", state.alias("state"))
