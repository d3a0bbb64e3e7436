"""Passages of at least ``length`` bytes that occur before, found by merging Burrows-Wheeler transforms.

A corpus is too large to sort all of its suffixes together, and most of them stand in no
repeated passage.  So the work is dealt out by content first, without losing a passage:

1. Of the :data:`GRAM`-byte strings inside a window of ``length`` bytes, the one of least
   hash is the window's anchor.  Equal windows have equal anchors.  Neighbouring windows
   that share an anchor form a piece.  A filter of the anchors that occur twice lets only
   pieces through that can repeat anything.
2. Equal pieces collapse to their first occurrence; the others are repeated throughout.
3. Different pieces of one anchor may still have windows in common.  They are dealt out by
   anchor and taken in shards.  Each shard's suffixes are sorted once
   and kept as a Burrows-Wheeler transform.  The transforms are merged by refining their
   interleave one byte at a time; after ``length`` rounds, every interval without a new
   boundary is a repeated window, whose first occurrence stays.

If more than :data:`MANY` different pieces share an anchor, each of their windows is
looked up by itself instead, so no group has to fit into one task.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import cut_lineage, stored
from .batches import slices
from .bloom import encode, held, holds, key_hashes
from .shingles import mix

LENGTH = 100
#: Bytes of an anchor; windows must be longer.
GRAM = 50
MANY = 2000
#: Pieces whose suffixes are sorted together, and pieces that one task merges, at 125 bytes each on average.
SHARD, MERGED = 4096, 8_000
#: Pieces among which a task looks for copies before it passes them on.
_LOOKED_AT = 200_000

_BLOCK = 1 << 20
_BYTE = np.random.default_rng(20250117).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = 0x9E3779B97F4A7C15


def _powers(base: int, size: int) -> np.ndarray:
    factors = np.full(size + 1, base, dtype=np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


_UP, _DOWN = _powers(_STEP, _BLOCK + 1), _powers(pow(_STEP, -1, 2**64), _BLOCK + 1)


class _Hashes:
    """Hashes of all substrings of a text, from running sums."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE[data] * _UP[:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, size: int | np.ndarray) -> np.ndarray:
        return mix((self.sums[start + size] - self.sums[start]) * _DOWN[start])


def _blocks(data: np.ndarray, length: int):
    """Parts of a text with their first byte's place; every window lies in exactly one part."""
    for start in range(0, max(0, len(data) - length + 1), _BLOCK - length + 1):
        yield start, data[start:start + _BLOCK]


def _pieces(data: np.ndarray, length: int) -> list[np.ndarray]:
    """Anchor, digest, start and number of windows of every piece of a part."""
    hashes, width, windows = _Hashes(data), length - GRAM + 1, len(data) - length + 1
    grams = hashes.of(np.arange(len(data) - GRAM + 1), GRAM)
    # The low bits hold the place, so that the first of equal strings is the anchor.
    least, reach = grams >> np.uint64(20) << np.uint64(20) | np.arange(len(grams), dtype=np.uint64), 1
    while 2 * reach <= width:
        least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
    least = np.minimum(least[:windows], least[width - reach:width - reach + windows])
    start = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    n = np.diff(np.append(start, windows))
    place = (least[start] & np.uint64(_BLOCK - 1)).astype(np.int64)
    return [grams[place], hashes.of(start, n + length - 1), start, n]


def _bytes(text: bytes | None) -> np.ndarray:
    return np.frombuffer(text or b"", dtype=np.uint8)


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _anchor_batches(batches, length: int):
    for part in slices(batches):
        found = [_pieces(block, length)[0] for text in part.column("data").to_pylist()
                 for _, block in _blocks(_bytes(text), length)]
        if found:
            yield pa.RecordBatch.from_arrays([_signed(np.concatenate(found))], names=["a"])


def _piece_batches(batches, length: int, repeated: np.ndarray):
    """Pieces with a repeated anchor.  ``copy`` is 0 for the first of equal pieces seen together and differs for the others."""
    names = ["anchor", "digest", "doc_id", "start", "n", "copy"]

    def rows(found):
        anchor, digest, doc_id, start, n = map(np.concatenate, zip(*found))
        order = np.lexsort((start, doc_id, digest, anchor))
        same = (anchor[order][1:] == anchor[order][:-1]) & (digest[order][1:] == digest[order][:-1])
        copy = np.zeros(len(order), dtype=np.int64)
        copy[order[1:][same]] = np.arange(1, same.sum() + 1)
        return pa.RecordBatch.from_arrays([_signed(anchor), _signed(digest), pa.array(doc_id), pa.array(start),
                                           pa.array(n.astype(np.int32)), pa.array(copy)], names=names)

    found, held_back = [], 0
    for part in slices(batches):
        for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("data").to_pylist()):
            for first, block in _blocks(_bytes(text), length):
                anchor, digest, start, n = _pieces(block, length)
                at = holds(repeated, 0, anchor, anchor)
                found.append((anchor[at], digest[at], np.full(at.sum(), doc_id), start[at] + first, n[at]))
                held_back += len(found[-1][0])
        if held_back > _LOOKED_AT:
            yield rows(found)
            found, held_back = [], 0
    if found:
        yield rows(found)


def _wanted_batches(batches, length: int):
    """The bytes of wanted pieces, each with its anchor."""
    for part in slices(batches, 64):
        anchor, doc_ids, start, n, strings = [], [], [], [], []
        for doc_id, text, wanted in zip(*(part.column(c).to_pylist() for c in ("doc_id", "data", "wanted"))):
            for x in wanted:
                anchor.append(x["anchor"])
                doc_ids.append(doc_id)
                start.append(x["start"])
                n.append(x["n"])
                strings.append(text[x["start"]:x["start"] + x["n"] + length - 1])
        yield pa.RecordBatch.from_arrays([pa.array(anchor, pa.int64()), pa.array(doc_ids, pa.int64()), pa.array(start, pa.int64()),
                                          pa.array(n, pa.int32()), pa.array(strings, pa.binary())],
                                         names=["anchor", "doc_id", "start", "n", "string"])


def transform(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Burrows-Wheeler transform of several strings, and the place of each of its suffixes in their concatenation.

    Every string ends in an end mark, 0, and symbols are bytes plus 1, which fits a byte as UTF-8 has
    no 255.  End marks are ordered by string, so a comparison never runs on into the next string.
    """
    size = np.array([len(s) + 1 for s in strings])
    ends = np.cumsum(size) - 1
    text = np.zeros(int(size.sum()), dtype=np.int64)
    inside = np.ones(len(text), dtype=bool)
    inside[ends] = False
    text[inside] = np.frombuffer(b"".join(strings), dtype=np.uint8).astype(np.int64) + len(strings)
    text[ends] = np.arange(len(strings))
    rank, reach = text, 1
    while True:
        behind = np.zeros(len(text), dtype=np.int64)
        behind[:-reach] = rank[reach:] + 1
        key = rank * (int(rank.max()) + 2) + behind
        order = np.argsort(key)
        new = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        rank = np.empty_like(new)
        rank[order] = new
        if new[-1] == len(text) - 1:
            break
        reach *= 2
    symbols = np.where(inside, text - len(strings) + 1, 0).astype(np.uint8)
    return symbols[order - 1], order


def merge(transforms: list[np.ndarray], strings: list[int], depth: int,
          row: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Interleave of several transforms by the first ``depth`` symbols of their suffixes.

    Returns each merged suffix's row in the transforms laid end to end, and whether
    it differs from the one before within ``depth`` symbols.  Each round moves every suffix behind
    its preceding symbol, which refines the interleave by one symbol.  With ``row``, only the suffixes
    that lie ``depth`` symbols before those rows take part; no string may end in between.
    """
    begins = np.cumsum([0, *map(len, transforms)])[:-1]
    symbols = np.concatenate(transforms)
    longer = np.empty(len(symbols), dtype=np.int32)
    for begin, own in zip(begins, transforms):
        # Suffixes that take the same symbol in front keep their order.
        longer[begin + np.argsort(own, kind="stable")] = np.arange(begin, begin + len(own), dtype=np.int32)
    end_marks = np.concatenate([np.arange(b, b + n, dtype=np.int32) for b, n in zip(begins, strings)])
    row = np.arange(len(symbols), dtype=np.int32) if row is None else row.astype(np.int32)
    new = np.zeros(len(row), dtype=bool)
    new[:1] = True
    for _ in range(depth):
        before = symbols[row]
        order = np.argsort(before, kind="stable")
        block, symbol = np.cumsum(new, dtype=np.int32)[order], before[order]
        row = longer[row[order]]
        np.not_equal(block[1:], block[:-1], out=new[1:])
        new[1:] |= symbol[1:] != symbol[:-1]
        # End marks keep the order of the strings and all differ.
        ends = int(np.searchsorted(symbol, 1))
        row[:ends], new[:ends + 1] = end_marks[:ends], True
    return row, new


def _later_windows(batches, length: int):
    """Windows of a partition's pieces that occur earlier, as ``doc_id, start, n``."""
    found = [batch for batch in batches if batch.num_rows]
    if not found:
        return
    table = pa.Table.from_batches(found)
    transforms, counts, string, offset = [], [], [], []
    for first in range(0, table.num_rows, SHARD):
        strings = table.column("string").slice(first, SHARD).to_pylist()
        symbols, order = transform(strings)
        ends = np.cumsum([len(s) + 1 for s in strings])
        own = np.searchsorted(ends, order, side="right")
        transforms.append(symbols)
        counts.append(len(strings))
        string.append((own + first).astype(np.int32))
        offset.append((order - np.concatenate([[0], ends])[own]).astype(np.int32))
    string, offset = np.concatenate(string), np.concatenate(offset)
    n, doc_id, start = (table.column(c).to_numpy() for c in ("n", "doc_id", "start"))
    row, new = merge(transforms, counts, length, np.flatnonzero((offset >= length) & (offset < length + n[string])))
    string, offset, block = string[row], offset[row], np.cumsum(new)
    doc_id, start = doc_id[string], start[string] + offset
    order = np.lexsort((start, doc_id, block))
    later = order[1:][block[order][1:] == block[order][:-1]]
    yield pa.RecordBatch.from_arrays([pa.array(doc_id[later]), pa.array(start[later]),
                                      pa.array(np.ones(len(later), dtype=np.int32))], names=["doc_id", "start", "n"])


def _later_of_many(pieces: DataFrame, length: int) -> DataFrame:
    """The same as :func:`_later_windows` for pieces of any number, by the hash of each window."""
    window = F.substring("string", F.col("at") + 1, F.lit(length))
    single = (pieces.withColumn("at", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
              .select("doc_id", (F.col("start") + F.col("at")).alias("start"), *key_hashes(window)))
    first = single.groupBy("a", "b").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("held")).filter("held > 1")
    return (single.join(first, ["a", "b"]).filter(F.struct("doc_id", "start") != F.col("first"))
            .select("doc_id", "start", F.lit(1).alias("n")))


def _with_ids(texts: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The texts that ``ids`` may name, joined with it, and the others, which are not shuffled."""
    hashes = key_hashes(F.col("doc_id"))
    named = F.col("doc_id").isNotNull() & held(encode(ids.select(*hashes), ids.count()), 0, *hashes)
    return texts.filter(named).join(ids, "doc_id", "left"), texts.filter(~named)


def repeated_windows(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """Runs of windows that occur earlier, as ``doc_id, start, n``.

    ``texts`` has ``doc_id`` (long, without repeats) and ``data`` (binary, not null).  A window is any ``length``
    bytes of one text; it occurs earlier if a text of smaller ``doc_id``, or the same text
    further left, holds the same bytes.
    """
    if length <= GRAM:
        raise ValueError(f"windows must be longer than {GRAM} bytes")
    twice = cut_lineage(texts.select("data").mapInArrow(partial(_anchor_batches, length=length), "a long")
                        .groupBy("a").count().filter("count > 1").select("a"))
    bits = encode(twice.withColumn("b", F.col("a")), twice.count())
    found = texts.mapInArrow(partial(_piece_batches, length=length, repeated=bits),
                             "anchor long, digest long, doc_id long, start long, n int, copy long")
    # Copies that one task sees are already known for such and get keys of their own, which spreads large groups.
    place = F.row_number().over(Window.partitionBy("anchor", "digest", "copy").orderBy("doc_id", "start"))
    pieces = stored(found.withColumn("first", (F.col("copy") == 0) & (place == 1)).select("anchor", "doc_id", "start", "n", "first"))
    firsts = pieces.filter("first")
    several = firsts.groupBy("anchor").agg(F.count("*").alias("different")).filter("different > 1")
    wanted = (firsts.join(several, "anchor").groupBy("doc_id")
              .agg(F.collect_list(F.struct("anchor", "start", "n")).alias("wanted")))
    looked_at, _ = _with_ids(texts, cut_lineage(wanted))
    different = stored(looked_at.filter("wanted is not null").mapInArrow(
        partial(_wanted_batches, length=length), "anchor long, doc_id long, start long, n int, string binary"))
    crowded = several.filter(F.col("different") > MANY)
    tasks = -(-different.count() // MERGED) or 1
    merged = (different.join(crowded, "anchor", "left_anti").repartition(tasks, "anchor")
              .mapInArrow(partial(_later_windows, length=length), "doc_id long, start long, n int"))
    return (pieces.filter("not first").select("doc_id", "start", "n").union(merged)
            .union(_later_of_many(different.join(crowded, "anchor", "left_semi"), length)))


def _texts(docs: DataFrame) -> DataFrame:
    """``doc_id, data``, with the least text of those that share an id."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("data"))
    shared = cut_lineage(texts.filter("doc_id is not null").groupBy("doc_id").count().filter("count > 1"))
    looked_at, single = _with_ids(texts, shared.select("doc_id"))
    return single.union(looked_at.groupBy("doc_id").agg(F.min("data").alias("data")))


def _kept_batches(batches, length: int):
    """Cut the bytes under repeated windows out of each text."""
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for part in slices(batches):
        removed, kept = [], []
        for text, starts, counts in zip(*(part.column(c).to_pylist() for c in ("data", "starts", "counts"))):
            data = _bytes(text)
            start, n = np.array(starts or [], dtype=np.int64), np.array(counts or [], dtype=np.int64)
            depth = np.zeros(len(data) + 1, dtype=np.int32)
            np.add.at(depth, start, 1)
            np.add.at(depth, start + n + length - 1, -1)
            gone = np.cumsum(depth[:-1]) > 0
            edge = np.flatnonzero(np.diff(gone, prepend=False, append=False)).tolist()
            removed.append([{"start": a, "end": b} for a, b in zip(edge[::2], edge[1::2])])
            kept.append(data[~gone].tobytes())
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(removed, span), pa.array(kept, pa.binary())],
                                         names=["doc_id", "removed", "kept"])


def without_repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Every text without the bytes that belong to a passage of ``length`` bytes seen before.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.  Returns
    ``doc_id, removed, kept``: the removed stretches, as starts and ends in bytes of the
    UTF-8 text, and the bytes that remain.  Overlapping occurrences count, and passages are
    judged on the texts as given.  Null texts are empty.  Rows that share an id are one
    document with the least of their texts.  A row without an id is compared with nothing.
    """
    texts = _texts(docs)
    windows = repeated_windows(texts.filter("doc_id is not null"), length)
    runs = cut_lineage(windows.groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("n").alias("counts")))
    touched, whole = _with_ids(texts, runs)
    none = F.lit(None).cast("array<long>").alias("starts"), F.lit(None).cast("array<int>").alias("counts")
    return touched.union(whole.select("doc_id", "data", *none)).mapInArrow(
        partial(_kept_batches, length=length), "doc_id long, removed array<struct<start: long, end: long>>, kept binary")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and the digest of what remains."""
    found = without_repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["start"])
    return found.select("doc_id", (F.octet_length("kept") + n_removed).alias("n_bytes"), n_removed.alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
