"""How far the sources of a corpus differ in their use of words.

Only terms in at least ``least_docs`` documents of a language count.  A document holds each term
once however often it says it, so most different terms of a corpus are rare, and counting
all of them would shuffle far more than what is kept.  They are found by an iceberg search
instead: one pass counts the documents that hold each term of at most :data:`FIRST` bytes and each longer
term's prefix of that size.  The next pass doubles the size and looks only at terms whose
prefix was in enough documents, until no prefix is left to extend.  Surviving prefixes reach the tasks as a bitmap of hashes; a clash
only lets a term be counted in vain.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from .batches import slices

LEAST_DOCS, TOP = 30, 50
#: Bytes of the first prefixes.
FIRST = 6
#: Parts of a billion, the added count, and how a share is rounded up.
SCALE, ADDED = 1_000_000_000, 5
#: Largest bitmap of prefixes, as a power of two; with more prefixes it lets more terms through.
LARGEST_BITS = 27
#: Cells of a table of sources by terms that one task compares.
CELLS = 2_000_000
_COUNTED = 300_000

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


class _Passing(dict):
    """Whether the prefixes of a language's terms are marked; each is looked up once."""

    def __init__(self, bits: np.ndarray, lang: bytes):
        self.bits, self.seed = bits, zlib.crc32(lang + b"\0")

    def __missing__(self, prefix: bytes) -> bool:
        at = zlib.crc32(prefix, self.seed) % (len(self.bits) * 64)
        self[prefix] = found = bool(int(self.bits[at >> 6]) >> (at & 63) & 1)
        return found


def _marked(prefixes: DataFrame, count: int) -> np.ndarray:
    """Bitmap of hashed prefixes, 16 bits or more for each unless it would grow too large."""
    size = 1 << min(LARGEST_BITS, max(6, (16 * count).bit_length()))
    at = F.crc32(F.concat(F.col("lang").cast("binary"), F.lit(b"\0"), "term")) % size
    words = (prefixes.select(at.alias("at")).groupBy(F.expr("at div 64").alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(at % 64 as int)))").alias("value")).toArrow())
    bits = np.zeros(size // 64, dtype=np.uint64)
    bits[words.column("word").to_numpy()] = words.column("value").to_numpy().view(np.uint64)
    return bits


def _level(docs: DataFrame, before: int, size: int, bits: np.ndarray | None) -> DataFrame:
    """Documents and occurrences of terms of ``before + 1`` to ``size`` bytes, and documents of longer terms' prefixes."""
    pattern = re.compile(rb"[a-z\x80-\xff]{%d,}" % (before + 1))

    def rows(held, said, prefixes):
        lang, source, term, n_docs, n = [], [], [], [], []
        for (a, b), counts in held.items():
            lang += [a] * len(counts)
            source += [b] * len(counts)
            term += counts
            n_docs += counts.values()
            n += map(said[a, b].__getitem__, counts)
        for a, counts in prefixes.items():
            lang += [a] * len(counts)
            source += [None] * len(counts)
            term += counts
            n_docs += counts.values()
            n += [0] * len(counts)
        return pa.RecordBatch.from_arrays(
            [pa.array(lang, pa.binary()).cast(pa.string()), pa.array(source, pa.binary()).cast(pa.string()), pa.array(term, pa.binary()),
             pa.array(n_docs, pa.int64()), pa.array(n, pa.int64())], names=["lang", "source", "term", "n_docs", "n"])

    def count(batches):
        held, said, prefixes, passing = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter), {}
        for part in slices(batches):
            for lang, source, text in zip(*(part.column(c).to_pylist() for c in ("lang", "source", "text"))):
                terms = pattern.findall(text.translate(_LOWER))
                if bits is not None:
                    known = passing.get(lang) or passing.setdefault(lang, _Passing(bits, lang))
                    terms = [t for t in terms if known[t[:before]]]
                whole = [t for t in terms if len(t) <= size]
                said[lang, source].update(whole)
                held[lang, source].update(set(whole))
                prefixes[lang].update({t[:size] for t in terms if len(t) > size})
            if sum(map(len, held.values())) + sum(map(len, prefixes.values())) > _COUNTED:
                yield rows(held, said, prefixes)
                held, said, prefixes = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
        yield rows(held, said, prefixes)

    return (docs.mapInArrow(count, "lang string, source string, term binary, n_docs long, n long")
            .groupBy("lang", "source", "term").agg(F.sum("n_docs").alias("n_docs"), F.sum("n").alias("n")))


def _plain(docs: DataFrame) -> DataFrame:
    return docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))


def kept_terms(docs: DataFrame, least_docs: int = LEAST_DOCS) -> DataFrame:
    """``lang, source, term, n``: occurrences of the terms that at least ``least_docs`` documents of a language hold."""
    texts = _plain(docs).select(*(F.col(c).cast("binary").alias(c) for c in ("lang", "source", "text")))
    before, size, bits, levels = 0, FIRST, None, []
    while True:
        counts = cut_lineage(_level(texts, before, size, bits))
        whole = counts.filter("source is not null")
        frequent = whole.groupBy("lang", "term").agg(F.sum("n_docs").alias("n_docs")).filter(F.col("n_docs") >= least_docs)
        levels.append(whole.join(frequent.select("lang", "term"), ["lang", "term"])
                      .select("lang", "source", F.col("term").cast("string").alias("term"), "n"))
        prefixes = counts.filter(F.col("source").isNull() & (F.col("n_docs") >= least_docs))
        left = prefixes.count()
        if not left:
            break
        before, size, bits = size, 2 * size, _marked(prefixes, left)
    kept = levels[0]
    for level in levels[1:]:
        kept = kept.union(level)
    return cut_lineage(kept)


def _share(n: Column | int, total: Column, terms: Column) -> Column:
    """Exact share of a count, in parts of a billion; long decimals keep large counts from overflowing."""
    n = (F.lit(n) if isinstance(n, int) else n).cast("decimal(28,0)")
    return F.lit(1).cast("long") + F.call_function("div", F.lit(SCALE).cast("decimal(10,0)") * (n + ADDED),
                                                   (total + ADDED * terms).cast("decimal(28,0)"))


def _distances(table: pa.Table) -> pa.Table:
    """Summed differences between all sources of a language over one block of terms."""
    source, term = table.column("source").combine_chunks().dictionary_encode(), table.column("term").combine_chunks().dictionary_encode()
    row, column = source.indices.to_numpy(), term.indices.to_numpy(zero_copy_only=False)
    share = table.column("share").to_numpy()
    # Rows without a term hold the share of a term that the source never uses.
    basic = table.column("term").is_null().to_numpy(zero_copy_only=False)
    shares = np.zeros((len(source.dictionary), len(term.dictionary)), dtype=np.int64)
    shares[row[basic]] = share[basic][:, None]
    shares[row[~basic], column[~basic].astype(np.int64)] = share[~basic]
    lang = table.column("lang")[0].as_py()
    names, count = source.dictionary, len(shares)
    found = [np.abs(shares - one).sum(axis=1) for one in shares]
    return pa.table({"lang": [lang] * count**2, "source": names.take(pa.array(np.repeat(np.arange(count), count))),
                     "item": names.take(pa.array(np.tile(np.arange(count), count))), "value": np.concatenate(found)})


def source_divergence(docs: DataFrame, least_docs: int = LEAST_DOCS, top: int = TOP) -> DataFrame:
    """Distance between the sources of each language, and the terms that mark each source.

    ``docs`` needs ``text``, ``lang`` and ``source``; nulls count as empty strings, repeated rows as
    documents of their own, and other columns are ignored.  Terms are runs of letters and of characters beyond ASCII, with A-Z
    lower-cased.  A source's share of a term is ``1 + floor(10^9 * (count + 5) / (all counts + 5 * terms))``.
    Returns ``lang, source, part, item, value, rank``.  In part ``pair``, ``item`` is another source of
    the language and ``value`` the summed difference of their shares.  In part ``term``,
    ``item`` is one of the ``top`` terms whose share in the source exceeds that in the language most.
    Equal values rank by item.  An empty table gives an empty result.
    """
    kept = kept_terms(docs, least_docs)
    terms = cut_lineage(kept.groupBy("lang", "term").agg(F.sum("n").alias("lang_n")))
    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    groups = cut_lineage(_plain(docs).select("lang", "source").distinct())
    sources = (groups.join(kept.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
               .join(langs, "lang", "left").na.fill(0, ["total", "terms", "lang_total"])
               .join(groups.groupBy("lang").agg(F.count("*").alias("sources")), "lang")
               .withColumn("blocks", F.ceil(F.col("sources") * F.col("terms") / CELLS).cast("int")))
    used = kept.join(sources, ["lang", "source"]).withColumn("share", _share(F.col("n"), F.col("total"), F.col("terms")))
    block = F.pmod(F.xxhash64("term"), F.col("blocks")).cast("int").alias("block")
    unused = sources.filter("terms > 0").select("lang", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "source",
                                                F.lit(None).cast("string").alias("term"), _share(0, F.col("total"), F.col("terms")).alias("share"))
    distances = (used.select("lang", block, "source", "term", "share").union(unused).groupBy("lang", "block")
                 .applyInArrow(_distances, "lang string, source string, item string, value long")
                 .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    pairs = (groups.join(groups.select("lang", F.col("source").alias("item")), "lang").filter("source <> item")
             .join(distances, ["lang", "source", "item"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0).cast("long")).alias("value")))
    marks = (used.join(terms, ["lang", "term"])
             .withColumn("value", F.col("share") - _share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))).filter("value > 0")
             .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).union(marks.withColumn("rank", rank).filter(F.col("rank") <= top))


def divergence_of_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which sources of each language use other words than the rest, and which words they are."""
    return source_divergence(spark.read.parquet(f"{tables_dir}/documents.parquet"))
