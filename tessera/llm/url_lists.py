"""Judges urls by a few rules and by a long list of pages held in a Bloom filter cascade.

The first filter of a cascade encodes the listed keys.  The second encodes those other
keys of the corpus that the first one takes for listed, the third the listed keys that
the second one takes for unlisted, and so on until a filter errs about no key.  Since
the levels cover every key of the corpus, answers about the corpus are exact, and the
urls are judged where they lie, without a join.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from ..session import cut_lineage
from .bloom import encode, hash_values, held, holds, key_hashes

#: Listed keys in one cascade at most; longer lists are split into several cascades by hash.
CASCADE_KEYS = 20_000_000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"

#: Host, path and verdict; a rule holds for the host's subdomains and for paths that start with its path.
Rule = tuple[str, str, str]


def url_host(url: Column | str) -> Column:
    """Host of a url in lower case; empty when there is none."""
    return F.coalesce(F.translate(F.regexp_extract(url, URL, 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column | str) -> Column:
    """Path of a url without query and fragment; empty when there is none."""
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def longest_rule(rules: list[Rule], host: Column, path: Column) -> Column:
    """The longest fitting rule as a struct of ``rule`` and ``verdict``, or null."""
    fits = [F.when(((host == h) | host.endswith(f".{h}")) & path.startswith(p),
                   F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")))
            for h, p, v in sorted(rules, key=lambda r: (-len(r[0] + r[1]), r))]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule: string, verdict: string>"))


@dataclass
class Cascade:
    """Bit arrays by level; the first, third and so on encode listed keys."""

    levels: list[np.ndarray] = field(default_factory=list)

    def lists(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether each key is listed: decided by the first level that does not hold it."""
        answer, open_ = np.full(len(a), len(self.levels) % 2 == 1), np.arange(len(a))
        for level in range(len(self.levels)):
            kept = holds(self.levels[level], level, a[open_], b[open_])
            answer[open_[~kept]] = level % 2 == 1
            open_ = open_[kept]
        return answer


def build_cascade(keys: DataFrame) -> Cascade:
    """Cascade over distinct keys ``a, b`` (two hashes) with the mark ``listed``."""
    inside, outside = keys.filter("listed").select("a", "b"), keys.filter("not listed").select("a", "b")
    cascade, count = Cascade(), inside.count()
    while count:
        level = len(cascade.levels)
        cascade.levels.append(encode(inside, count, level, largest=2 * CASCADE_KEYS))
        wrong = cut_lineage(outside.filter(held(cascade.levels[level], level, "a", "b")))
        inside, outside, count = wrong, inside, wrong.count()
    return cascade


def with_listed(pages: DataFrame, listed: DataFrame, key: Column, name: str = "listed",
                cascade_keys: int = CASCADE_KEYS) -> DataFrame:
    """``pages`` with a column that says whether ``key`` is among ``listed`` (column ``key``).

    Null keys are never listed, repeated keys count once, and an empty list lists nothing.
    """
    wanted = listed.filter("key is not null").select(*key_hashes(F.col("key")), F.lit(True).alias("listed"))
    seen = pages.filter(key.isNotNull()).select(*key_hashes(key), F.lit(False).alias("listed"))
    keys = cut_lineage(wanted.union(seen).groupBy("a", "b").agg(F.max("listed").alias("listed")))
    parts = 1 + keys.filter("listed").count() // cascade_keys
    part = lambda b: F.pmod(b, F.lit(parts))

    def judged(k: int) -> DataFrame:
        cascade = build_cascade(keys.filter(part(F.col("b")) == k) if parts > 1 else keys)
        test = F.arrow_udf(lambda a, b: pa.array(cascade.lists(hash_values(a), hash_values(b))), BooleanType())
        a, b = key_hashes(key)
        rows = pages.filter(part(b) == k) if parts > 1 else pages
        return rows.withColumn(name, F.coalesce(key.isNotNull() & test(a, b), F.lit(False)))

    return reduce(DataFrame.unionByName, map(judged, range(parts)))


def judge_urls(pages: DataFrame, rules: list[Rule], listed: DataFrame) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every page.

    The longest fitting rule decides.  Without one, a page is blocked when its host and
    path together are in ``listed`` (column ``key``).  A null url, or one without
    ``://``, has an empty host and path.  Repeated rows are judged alike.
    """
    parts = pages.select("page_id", url_host("url").alias("host"), url_path("url").alias("path"))
    judged = with_listed(parts, listed, F.concat("host", "path"))
    best = longest_rule(rules, F.col("host"), F.col("path"))
    return judged.select("page_id", "host", "path", best["rule"].alias("rule"), F.coalesce(
        best["verdict"], F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict"))
