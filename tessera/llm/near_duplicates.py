"""Near-duplicate groups from bottom-k sketches under one hash function.

Two documents are linked when the Jaccard similarity of their word-shingle sets
is at least ``threshold`` per cent, and groups are the connected components of
the links.  The work goes in these steps, all keyed so that no group of copies
has to fit into one task:

1. Every text becomes its sorted set of shingle hashes.  The ``SKETCH`` smallest
   values are retained.  Texts with equal sets collapse to one representative.
2. Retained values held by two or more representatives become inverted lists.  A
   similar pair must share many retained values, so each document enters only the
   lists of its rarest ones: widely shared boilerplate drops out by itself.
3. Each list elects its most typical document as a centre and compares the
   others with it on full sets, which costs a number of pairs linear in the lists.
4. Documents that are not linked to a centre may still be linked to each other.
   Jaccard distance is a metric, so their distances to the common centre rule out
   most of these pairs; an estimate from larger sketches of the union rules out
   most of the rest, and full sets decide about what remains.

A link can be missed only when unusually few of the smallest values of the union are
common to both, which has a chance below 1e-5 at any threshold
that is accepted.
"""

from __future__ import annotations

import hashlib
import math
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..session import cut_lineage
from .batches import long_lists, slices
from .bloom import encode, held, key_hashes
from .shingles import WIDTH, shingle_hashes

THRESHOLD = 75
SKETCH, WIDE_SKETCH = 64, 256
#: Chance of missing a link at the threshold that each of the two sketches may have.
MISSED = 7e-7
#: Most documents on each side of a block of pairs that one task compares.
STAR_SHARE = 400


def _sketch_batches(batches, width: int):
    for part in slices(batches):
        sets = [shingle_hashes(t, width) for t in part.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([
            part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
            pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
            long_lists([s[:SKETCH] for s in sets])], names=["doc_id", "n", "digest", "sketch"])


def _set_batches(batches, width: int):
    for part in slices(batches):
        sets = [shingle_hashes(t, width) for t in part.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), long_lists(sets)], names=["doc_id", "hashes"])


def least_shared(size: int, threshold: int) -> int:
    """How many of ``size`` least values of the union similar documents share, but for a chance of ``MISSED``."""
    share, chance, count = threshold / 100, 0.0, 0
    while count < size:
        chance += math.comb(size, count) * share**count * (1 - share)**(size - count)
        if chance > MISSED:
            break
        count += 1
    return count


def _similar(shared: Column, a: Column, b: Column, threshold: int) -> Column:
    return 100 * shared >= threshold * (a + b - shared)


def _rare_values(sketches: DataFrame, threshold: int) -> DataFrame:
    """``value, doc_id, typical``: each document under the rarest of its retained values that others retain too."""
    rows = sketches.select("doc_id", F.size("sketch").alias("kept"), F.explode("sketch").alias("value"))
    common = rows.groupBy("value").agg(F.count("*").alias("held")).filter("held > 1")
    by_doc = Window.partitionBy("doc_id")
    ranked = (rows.join(common, "value")
              .withColumn("shared", F.count("*").over(by_doc))
              .withColumn("typical", F.sum("held").over(by_doc))
              .withColumn("place", F.row_number().over(by_doc.orderBy("held", "value"))))
    whole = F.col("kept") * 100 <= threshold * SKETCH
    needed = F.when(whole, F.ceil(F.col("kept") * threshold / 100)).otherwise(F.lit(least_shared(SKETCH, threshold)))
    # Values that nobody else retains are rarer still and take the first places.
    return (ranked.filter(F.col("kept") - F.col("shared") + F.col("place") <= F.col("kept") - needed + 1)
            .select("value", "doc_id", "typical"))


def _stars(lists: DataFrame) -> DataFrame:
    """``centre, doc_id``: every other member of a list beside the list's most typical document."""
    best = lists.groupBy("value").agg(F.max(F.struct("typical", "doc_id"))["doc_id"].alias("centre"))
    return (lists.join(best, "value").filter("centre <> doc_id").select("centre", "doc_id").distinct())


def _compared(pairs: DataFrame, sets: DataFrame, a: str, b: str) -> DataFrame:
    """``pairs`` with the sizes of both full sets and of what they share."""
    left = sets.select(F.col("doc_id").alias(a), F.col("hashes").alias("_ha"))
    right = sets.select(F.col("doc_id").alias(b), F.col("hashes").alias("_hb"))
    return (pairs.join(left, a).join(right, b)
            .withColumn("shared", F.size(F.array_intersect("_ha", "_hb")))
            .withColumn("size_a", F.size("_ha")).withColumn("size_b", F.size("_hb"))
            .drop("_ha", "_hb"))


def _beside_centres(stars: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """Pairs around one centre that neither the centre's links nor distances and wide sketches settle."""
    wide = sets.select("doc_id", F.size("hashes").alias("n"), F.slice("hashes", 1, WIDE_SKETCH).alias("wide"))
    members = (stars.withColumn("far", 1 - F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared")))
               .withColumn("linked", _similar(F.col("shared"), F.col("size_a"), F.col("size_b"), threshold)))
    # Large stars are cut into blocks of loose documents (rows) and of all members (columns).
    blocks = lambda count: F.ceil(count / STAR_SHARE).cast("int")
    spread = members.groupBy("centre").agg(blocks(F.count_if(~F.col("linked"))).alias("rows"), blocks(F.count("*")).alias("columns"))
    members = (members.select("centre", "doc_id", "far", "linked").join(spread.filter("rows > 0"), "centre")
               .join(wide, "doc_id"))
    own = lambda count: F.pmod(F.xxhash64("doc_id"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    # A block's bytes say little about its work, so Spark must not merge the partitions of small ones.
    tasks = int(stars.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block = ["centre", "row", "column"]
    loose = (members.filter(~F.col("linked")).withColumn("row", own("rows")).withColumn("column", every("columns"))
             .repartition(tasks, *block).alias("x"))
    others = (members.withColumn("row", every("rows")).withColumn("column", own("columns"))
              .repartition(tasks, *block).alias("y"))
    reach = 1 - threshold / 100 + 1e-9
    common = F.size(F.array_intersect("x.wide", "y.wide"))
    whole = (F.col("x.n") <= WIDE_SKETCH) & (F.col("y.n") <= WIDE_SKETCH)
    # The smaller set holds at most all of what is shared.
    sized = 100 * F.least("x.n", "y.n") >= threshold * F.greatest("x.n", "y.n")
    maybe = F.when(whole, _similar(common, F.col("x.n"), F.col("y.n"), threshold)).otherwise(common >= least_shared(WIDE_SKETCH, threshold))
    return (loose.join(others, (F.col("x.centre") == F.col("y.centre")) & (F.col("x.row") == F.col("y.row"))
                       & (F.col("x.column") == F.col("y.column"))
                       & (F.col("x.doc_id") != F.col("y.doc_id"))
                       & (F.abs(F.col("x.far") - F.col("y.far")) <= reach)
                       & sized & maybe)
            .select(F.least("x.doc_id", "y.doc_id").alias("u"), F.greatest("x.doc_id", "y.doc_id").alias("v"))
            .distinct())


def verified_links(lists: DataFrame, texts: DataFrame, threshold: int, width: int = WIDTH) -> DataFrame:
    """``u, v, shared, size_a, size_b``: similar documents of the same list, with the sizes of their full sets.

    ``lists`` has ``value, doc_id, typical``.  Similar documents that are both linked to
    their list's centre are not linked to each other as well.
    """
    pairs = cut_lineage(_stars(lists))
    wanted = pairs.select("doc_id").union(pairs.select("centre")).distinct()
    sets = cut_lineage(texts.join(wanted, "doc_id", "left_semi").mapInArrow(
        partial(_set_batches, width=width), "doc_id long, hashes array<long>"))
    stars = cut_lineage(_compared(pairs, sets, "centre", "doc_id"))
    close = _similar(F.col("shared"), F.col("size_a"), F.col("size_b"), threshold)
    rest = _compared(_beside_centres(stars, sets, threshold), sets, "u", "v").filter(close)
    sizes = ["shared", "size_a", "size_b"]
    return (stars.filter(close).select(F.col("centre").alias("u"), F.col("doc_id").alias("v"), *sizes)
            .union(rest.select("u", "v", *sizes)))


def near_duplicate_groups(docs: DataFrame, threshold: int = THRESHOLD, width: int = WIDTH) -> DataFrame:
    """Group near-duplicate texts.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id, n_shingles, component_id, kept``,
    where ``component_id`` is the least id of the group and ``kept`` marks that
    document.  Null and empty texts, and texts of white space alone, have no
    shingles and stay alone.  An id that several rows repeat takes the least of their
    groups.  A row without an id is kept and has no group.  An empty table gives an
    empty result.
    """
    if not least_shared(SKETCH, threshold):
        raise ValueError(f"sketches cannot find all links at a threshold of {threshold} per cent")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = cut_lineage(texts.mapInArrow(partial(_sketch_batches, width=width),
                                            "doc_id long, n long, digest binary, sketch array<long>"))
    filled = sketches.filter("n > 0 and doc_id is not null")
    first = filled.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    single = filled.join(first, ["digest", "doc_id"]).select("doc_id", "sketch")
    links = cut_lineage(verified_links(_rare_values(single, threshold), texts, threshold, width).select("u", "v"))
    same = filled.join(first.withColumnRenamed("doc_id", "first"), "digest").select("doc_id", "first")
    groups = linked_groups(same, links)
    return (sketches.select("doc_id", F.col("n").alias("n_shingles")).join(groups, "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def linked_groups(same: DataFrame, links: DataFrame) -> DataFrame:
    """``doc_id, component``: links join representatives, and each document follows its representative."""
    linked = links.select(F.explode(F.array("u", "v")).alias("node"))
    found = connected_components(linked, links)
    return (same.join(found, F.col("first") == F.col("node"), "left")
            .groupBy("doc_id").agg(F.min(F.coalesce("component", "first")).alias("component")))


def one_of_each_group(docs: DataFrame, threshold: int = THRESHOLD, width: int = WIDTH) -> DataFrame:
    """The document of least id of every near-duplicate group, with its own columns.

    Of rows that repeat an id one stays.  Rows without an id all stay.  A Bloom filter of
    the ids to look at lets most documents pass without being shuffled.
    """
    groups = near_duplicate_groups(docs, threshold, width).filter("doc_id is not null")
    doubtful = cut_lineage(groups.groupBy("doc_id").agg(F.count("*").alias("rows"), F.min("kept").alias("kept"))
                           .filter("rows > 1 or not kept").select(F.col("doc_id").alias("_doubtful"), "kept"))
    hashes = key_hashes(F.col("_doubtful"))
    bits = encode(doubtful.select(*hashes), doubtful.count())
    caught = F.col("doc_id").isNotNull() & held(bits, 0, *key_hashes(F.col("doc_id").cast("long")))
    gone = doubtful.filter("not kept").select("_doubtful")
    looked_at = (docs.filter(caught).join(gone, F.col("doc_id") == F.col("_doubtful"), "left_anti")
                 .dropDuplicates(["doc_id"]))
    return docs.filter(~caught).unionByName(looked_at)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document: same words in nearly the same order."""
    return near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
