"""Bloom filters over two 64-bit hashes of a key, built in Spark and tested in numpy."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from .shingles import mix

#: Hash functions of a filter; at its full size an error has a chance of 2**-PROBES.
PROBES = 8
#: Largest filter; with more keys it errs more often.
LARGEST_BYTES = 1 << 25


def key_hashes(key: Column) -> tuple[Column, Column]:
    """The two hashes ``a`` and ``b`` that stand for a key."""
    return F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b")


def hash_values(column: pa.Array) -> np.ndarray:
    """A column of hashes as unsigned numbers."""
    return column.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)


def _positions(a: np.ndarray, b: np.ndarray, seed: int, bits: int) -> np.ndarray:
    """One row of bit positions for each hash function."""
    salt = np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    first, step = mix(a ^ salt), mix(b + salt) | np.uint64(1)
    return (first + np.arange(PROBES, dtype=np.uint64)[:, None] * step) % np.uint64(bits)


def holds(bits: np.ndarray, seed: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether a filter takes each key for one of its own."""
    at = _positions(a, b, seed, len(bits) * 8)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).all(axis=0)


def encode(keys: DataFrame, count: int, seed: int = 0, largest: int = LARGEST_BYTES) -> np.ndarray:
    """Bit array over about ``count`` keys ``a, b``; Spark merges partial arrays word by word."""
    words = min(largest // 8, max(1, math.ceil(count * PROBES * 1.45 / 64)))

    def set_bits(batches):
        for batch in batches:
            at = np.unique(_positions(hash_values(batch.column("a")), hash_values(batch.column("b")), seed, words * 64))
            word, first = np.unique(at >> np.uint64(6), return_index=True)
            value = np.bitwise_or.reduceat(np.uint64(1) << (at & np.uint64(63)), first) if len(at) else at
            yield pa.RecordBatch.from_arrays([pa.array(word.astype(np.int64)), pa.array(value.view(np.int64))],
                                             names=["word", "value"])

    found = (keys.select("a", "b").mapInArrow(set_bits, "word long, value long")
             .groupBy("word").agg(F.bit_or("value").alias("value")).toArrow())
    bits = np.zeros(words, dtype="<u8")
    bits[found.column("word").to_numpy()] = found.column("value").to_numpy().view(np.uint64)
    return bits.view(np.uint8)


def held(bits: np.ndarray, seed: int, a: Column | str, b: Column | str) -> Column:
    """:func:`holds` for columns of hashes."""
    return F.arrow_udf(lambda x, y: pa.array(holds(bits, seed, hash_values(x), hash_values(y))), BooleanType())(a, b)
