"""Finds benchmark passages in documents by Wu-Manber multi-pattern search over words.

Every run of ``WINDOW`` consecutive words of a benchmark item is a pattern; an item
with fewer words is one pattern as a whole.  The search looks at the last two words
of a position's window.  A shift table says how far the window can move before these
two words could stand at the place where some pattern has them, so most words of a
clean text are never looked at.  Where the shift is zero, a bucket chosen by these
words holds the patterns to compare word by word.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage
from .batches import ROWS

WINDOW = 10
#: Benchmark text searched for in one pass; a larger benchmark takes several passes.
PASS_CHARS = 2_000_000
FOUND = "struct<n_words: long, hits: array<struct<start: int, stop: int>>, items: array<string>>"
_FOUND_ARROW = pa.struct([
    ("n_words", pa.int64()), ("hits", pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))),
    ("items", pa.list_(pa.string()))])

#: Bytes outside digits, letters and non-ASCII characters separate words; A-Z become a-z.
_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words of a text; null has none."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


class PatternSearch:
    """Search for patterns that all have ``size`` words."""

    def __init__(self, size: int):
        self.size, self.block = size, min(2, size)
        self.shift: dict[tuple, int] = {}
        self.buckets: dict[tuple, dict[bytes, dict[tuple, set[str]]]] = {}

    def add(self, pattern: tuple[bytes, ...], item: str) -> None:
        last = self.size - self.block
        for at in range(last + 1):
            part = pattern[at:at + self.block]
            self.shift[part] = min(self.shift.get(part, last), last - at)
        bucket = self.buckets.setdefault(pattern[last:], {})
        bucket.setdefault(pattern[0], {}).setdefault(pattern, set()).add(item)

    def matches(self, words: list[bytes]):
        """``(start, items)`` of every occurrence, by start."""
        size, block, end = self.size, self.block, self.size
        free, shift = size - block + 1, self.shift.get
        while end <= len(words):
            last = tuple(words[end - block:end])
            step = shift(last, free)
            if step:
                end += step
                continue
            start = end - size
            for pattern, items in self.buckets[last].get(words[start], {}).items():
                if pattern == tuple(words[start:end]):
                    yield start, items
            end += 1


class Benchmark:
    """Patterns of a set of items, searched by length."""

    def __init__(self, items: list[tuple[str, str | None]], window: int):
        searches: dict[int, PatternSearch] = {}
        for item, text in items:
            words = words_of(text)
            size = min(window, len(words))
            if size:
                search = searches.setdefault(size, PatternSearch(size))
                for start in range(len(words) - size + 1):
                    search.add(tuple(words[start:start + size]), item)
        self.searches = list(searches.values())

    def find(self, text: str | None, before: dict | None) -> dict:
        """What the text holds of the items, together with what an earlier pass has found."""
        words = words_of(text)
        found = {"n_words": len(words), "hits": [], "items": []}
        items = set(before["items"]) if before else set()
        spans = [(h["start"], h["stop"]) for h in before["hits"]] if before else []
        for search in self.searches:
            for start, named in search.matches(words):
                spans.append((start, start + search.size))
                items |= named
        for start, stop in sorted(spans):
            if found["hits"] and start <= found["hits"][-1]["stop"]:
                found["hits"][-1]["stop"] = max(stop, found["hits"][-1]["stop"])
            else:
                found["hits"].append({"start": start, "stop": stop})
        found["items"] = sorted(items)
        return found


def _search_column(items: list[tuple[str, str | None]], window: int, text: Column, before: Column | None) -> Column:
    ready: dict[str, Benchmark] = {}

    def found(texts: pa.Array, earlier: pa.Array | None) -> pa.Array:
        if not ready:
            ready["search"] = Benchmark(items, window)
        search = ready["search"]
        out = []
        for start in range(0, len(texts), ROWS):
            part = texts.slice(start, ROWS).to_pylist()
            known = earlier.slice(start, ROWS).to_pylist() if earlier is not None else [None] * len(part)
            out += [search.find(t, k) for t, k in zip(part, known)]
        return pa.array(out, _FOUND_ARROW)

    if before is None:
        @F.arrow_udf(FOUND)
        def first(texts: pa.Array) -> pa.Array:
            return found(texts, None)
        return first(text)

    @F.arrow_udf(FOUND)
    def again(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        return found(texts, earlier)
    return again(text, before)


def with_benchmark_hits(docs: DataFrame, benchmark: DataFrame, name: str = "found", window: int = WINDOW,
                        pass_chars: int = PASS_CHARS) -> DataFrame:
    """``docs`` with a column ``name`` that says which benchmark items its ``text`` quotes.

    The column is a struct of ``n_words``, ``hits`` (merged word ranges inside any
    occurrence) and ``items`` (ids as sorted strings).  ``docs`` keeps its rows and
    other columns; a column called ``name`` is replaced.  Null and empty texts have no
    words and no hits.  Items without words are never found, repeated items count once,
    and an item without an id is called ``""``.  An empty benchmark gives no hits.
    """
    known = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text").distinct()
    chars = known.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = 1 + chars // pass_chars
    before = None
    for k in range(passes):
        part = known.filter(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == k) if passes > 1 else known
        items = [(r["item"], r["text"]) for r in part.collect()]
        docs = docs.withColumn(name, _search_column(items, window, F.col("text"), before))
        if k + 1 < passes:
            docs, before = cut_lineage(docs), F.col(name)
    return docs


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that quote no benchmark item, with their own columns."""
    found = with_benchmark_hits(docs, benchmark, "_found")
    return found.filter(F.size("_found.hits") == 0).select(*[F.col(f"`{c}`") for c in docs.columns])


def contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is quoted from benchmark items, and from which."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = with_benchmark_hits(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    n_hit = F.aggregate("found.hits", F.lit(0).cast("long"), lambda n, h: n + h["stop"] - h["start"])
    return found.select(
        "doc_id", F.col("found.n_words").alias("n_words"), n_hit.alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
