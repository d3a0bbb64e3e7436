"""Packs documents into training sequences by power-of-two decomposition.

A document of n tokens is cut in order into pieces whose lengths are the binary
digits of n, with the longest allowed length repeated as often as it fits.  Each
piece is a sequence of its own, so no sequence crosses documents and none needs
padding.  Sequences of equal length form a bucket from which batches are drawn.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .batches import slices

LONGEST = 1024
END = 0
TOKENIZER_FILE = "byte_bpe_50k.json"
PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary"

#: The words that byte-level BPE merges within.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_bpe_encoder(definition: str) -> Callable[[str], np.ndarray]:
    """Token ids of a text under a byte-level BPE tokenizer given as its JSON file's content.

    ``tiktoken`` does the work, several times faster than ``tokenizers`` and with the
    same ids, since the file ranks its merges by id.  Runs of white space too long
    for its splitter go to ``tokenizers`` itself.
    """
    import tiktoken
    from tokenizers import Tokenizer

    whole = Tokenizer.from_str(definition)
    spec = json.loads(definition)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    added = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in added}
    fast = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)

    def encode(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.array(whole.encode(text, add_special_tokens=False).ids, dtype=np.uint32)

    return encode


def piece_lengths(tokens: int, longest: int = LONGEST) -> list[int]:
    """Lengths of a document's pieces: ``longest`` while it fits, then falling powers of two."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1]


def _pieces(batches, definition: str, longest: int, end: int):
    encode = byte_bpe_encoder(definition)
    for part in slices(batches):
        rows: list[tuple] = []
        for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
            ids = np.append(encode(text or ""), np.uint32(end)).astype("<u4")
            start = 0
            for length in piece_lengths(len(ids), longest):
                rows.append((doc_id, start, length, len(ids), ids[start:start + length].tobytes()))
                start += length
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                         names=["doc_id", "start", "length", "doc_tokens", "ids"])


def pack_documents(docs: DataFrame, tokenizer: str | None = None, longest: int = LONGEST, end: int = END) -> DataFrame:
    """One row per sequence: ``doc_id, start, length, doc_tokens, ids, sequence_id``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  ``ids`` holds
    little-endian unsigned 32-bit token ids, ``start`` counts the document's ids before
    them, and ``end`` closes every document, so a null or empty text is one sequence of
    length 1.  ``longest`` must be a power of two.  Rows that repeat an id are packed
    each for itself, and a row without an id keeps null there.  Write the result with
    ``partitionBy("length")`` to read one bucket at a time.  ``tokenizer`` is the path
    of a byte-level BPE file, by default ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError(f"the longest sequence must be a power of two, not {longest}")
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        definition = file.read()
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return (texts.mapInArrow(partial(_pieces, definition=definition, longest=longest, end=end), PIECES)
            .withColumn("sequence_id", F.monotonically_increasing_id()))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its token ids."""
    pieces = pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", F.lit(0).cast("long").alias("offset"))
