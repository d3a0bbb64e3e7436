"""MinHash fingerprints: the least value of each of many universal hash functions over word shingles.

The share of equal positions in two fingerprints estimates the Jaccard similarity of
the shingle sets.  Bands of a fingerprint find similar documents by an equi-join, and
the full sets decide.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

from ..session import cut_lineage
from .batches import ROWS, slices
from .bloom import encode, held, key_hashes
from .near_duplicates import linked_groups, verified_links
from .shingles import WIDTH, shingle_hashes

FUNCTIONS = 128
#: Bytes that a fingerprint holds for each hash function.
BYTES = 2
_BLOCK = 2048

_rng = np.random.default_rng(8191)
_FACTOR = (_rng.integers(0, 2**31, FUNCTIONS, dtype=np.uint32) * np.uint32(2) + np.uint32(1))[:, None]
_OFFSET = _rng.integers(0, 2**32, FUNCTIONS, dtype=np.uint32)[:, None]


def signature(text: str | None, width: int = WIDTH) -> np.ndarray:
    """Least value of every hash function over the shingles; all ones without words."""
    return _least(shingle_hashes(text, width))


def _least(hashes: np.ndarray) -> np.ndarray:
    values = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(FUNCTIONS, 2**32 - 1, dtype=np.uint32)
    for start in range(0, len(values), _BLOCK):
        np.minimum(least, (values[start:start + _BLOCK] * _FACTOR + _OFFSET).min(axis=1), out=least)
    return least


def _mark(hashes: np.ndarray) -> bytes:
    # A multiplication carries the differences to the bits that are kept.
    return ((_least(hashes) * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype("<u2").tobytes()


@F.arrow_udf(BinaryType())
def _fingerprint(texts: pa.Array) -> pa.Array:
    return pa.array([_mark(shingle_hashes(t)) for start in range(0, len(texts), ROWS) for t in texts.slice(start, ROWS).to_pylist()], pa.binary())


@F.arrow_udf(DoubleType())
def _likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array([None if x is None or y is None else float((np.frombuffer(x, "<u2") == np.frombuffer(y, "<u2")).mean())
                     for x, y in zip(a.to_pylist(), b.to_pylist())], pa.float64())


def fingerprint(text: Column | str) -> Column:
    """Fingerprint of a text column as binary; null counts as empty."""
    return _fingerprint(text)


def likeness(a: Column | str, b: Column | str) -> Column:
    """Estimated similarity of two fingerprints' texts, from 0 to 1; null if either is null."""
    return _likeness(a, b)


def _marked_batches(batches):
    for part in slices(batches):
        sets = [shingle_hashes(t) for t in part.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([
            part.column("doc_id"), pa.array([_mark(s) if len(s) else None for s in sets], pa.binary()),
            pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary())],
            names=["doc_id", "mark", "digest"])


def _copies_and_links(docs: DataFrame, threshold: float, rows: int) -> tuple[DataFrame, DataFrame]:
    """``doc_id, first`` for every text with words, and the verified links between the first of equal texts."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id is not null")
    marked = cut_lineage(texts.mapInArrow(_marked_batches, "doc_id long, mark binary, digest binary").filter("mark is not null"))
    same = marked.join(marked.groupBy("digest").agg(F.min("doc_id").alias("first")), "digest")
    size = rows * BYTES
    bands = (same.filter("doc_id = first").dropDuplicates(["doc_id"])
             .select("doc_id", F.explode(F.array(*[F.xxhash64(F.lit(at), F.substring("mark", 1 + at, size))
                                                   for at in range(0, FUNCTIONS * BYTES, size)])).alias("value")))
    shared = bands.groupBy("value").agg(F.count("*").alias("held")).filter("held > 1").select("value")
    # The document of least id is the centre of every band it is in.
    lists = cut_lineage(bands.join(shared, "value").select("value", "doc_id", (-F.col("doc_id")).alias("typical")))
    wanted = lists.select("doc_id").distinct()
    bits = encode(wanted.select(*key_hashes(F.col("doc_id"))), wanted.count())
    # Most texts share no band, and need not be shuffled to find that out.
    links = verified_links(lists, texts.filter(held(bits, 0, *key_hashes(F.col("doc_id")))), round(100 * threshold))
    return same.select("doc_id", "first"), links


def similar_documents(docs: DataFrame, threshold: float = 0.75, rows: int = 4) -> DataFrame:
    """Links ``doc_id, like_id, similarity`` between similar documents, found by equal bands.

    A band is ``rows`` consecutive positions of the fingerprint; with four, a pair at a
    similarity of 0.75 is missed with a chance of 5e-6.  Among documents that share a
    band, each is compared with the one of least id, and those that are not similar to it
    with the others.  The Jaccard similarity of the full shingle sets decides; ``threshold``
    counts in whole per cent.  Similar documents are joined by a chain of links, not each
    with each.  Texts without words, null texts and rows without an id are linked with
    nothing; rows that repeat an id count as one document.
    """
    same, links = _copies_and_links(docs, threshold, rows)
    copies = same.filter("doc_id <> first").select("doc_id", F.col("first").alias("like_id"), F.lit(1.0).alias("similarity"))
    return copies.union(links.select(
        F.greatest("u", "v"), F.least("u", "v"), F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared")))
    ).dropDuplicates(["doc_id", "like_id"])


def similar_groups(docs: DataFrame, threshold: float = 0.75, rows: int = 4) -> DataFrame:
    """``doc_id, component``: the least id that links of :func:`similar_documents` lead to, for every text with words."""
    same, links = _copies_and_links(docs, threshold, rows)
    return linked_groups(same, cut_lineage(links.select("u", "v")))
