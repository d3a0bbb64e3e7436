"""Scores document quality with gradient-boosted trees over statistics of the text.

The trees are trained on histograms of binned statistics and kept as flat arrays, in
which a whole batch of documents descends level by level with numpy indexing.
"""

from __future__ import annotations

import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from .batches import ROWS

#: Labelled documents that the trees are trained on at most, chosen by a hash of their id.
TRAINING_ROWS = 20_000
TREES, DEPTH, BINS, RATE, SMOOTHING = 60, 4, 64, 0.2, 5.0

_KINDS = np.full(256, 3)
_KINDS[[c for c in range(128) if chr(c).islower()]] = 0
_KINDS[[c for c in range(128) if chr(c).isupper()]] = 1
_KINDS[[c for c in range(128) if chr(c).isdigit()]] = 2
_KINDS[[c for c in range(128) if chr(c).isspace()]] = 4
_KINDS[[ord(c) for c in ".,;:'\"-()?"]] = 5
_KINDS[128:] = 6
STATISTICS = 7 + 13


def statistics(text: str | None) -> list[float]:
    """Lengths, kinds of characters, repetition and line structure of a whole text."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words, lines = data.split(), data.split(b"\n")
    counts = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)
    kinds = np.bincount(_KINDS, weights=counts, minlength=7) / max(1, len(data))
    n = max(1, len(words))
    common = Counter(words).most_common(1)[0][1] if words else 0
    visible = np.delete(counts, 32)
    return [
        *kinds, np.log1p(len(data)), np.log1p(len(words)), sum(map(len, words)) / n, len(set(words)) / n, common / n,
        sum(map(bytes.__eq__, words, words[1:])) / n, len(set(zip(words, words[1:]))) / n,
        len(set(lines)) / len(lines), np.log1p(len(words) / len(lines)), data.count(b".") / n,
        visible.max() / max(1, len(data)), len(zlib.compress(data, 1)) / max(1, len(data)),
        max(map(len, words), default=0) ** 0.5]


def _table(texts: list[str | None]) -> np.ndarray:
    return np.array([statistics(t) for t in texts], dtype=np.float64).reshape(-1, STATISTICS)


@dataclass
class Trees:
    """Complete binary trees of equal depth; node k has the children 2k + 1 and 2k + 2."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    base: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row of statistics."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), dtype=np.int64)
            while len(feature) and len(x) and node[0] < len(feature):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def train(x: np.ndarray, y: np.ndarray) -> Trees:
    """Fit boosted trees to 0/1 labels; without both labels the trees give a constant."""
    inner = 2**DEPTH - 1
    share = (y.sum() + 1) / (len(y) + 2)
    model = Trees(np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)),
                  float(np.log(share / (1 - share))))
    if len(np.unique(y)) < 2:
        return model
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in x.T]
    binned = np.stack([np.searchsorted(c, v, side="left") for c, v in zip(cuts, x.T)])
    total = np.full(len(y), model.base)
    features, thresholds, values = [], [], []
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-total))
        slope, curve = y - p, p * (1 - p)
        node = np.zeros(len(y), dtype=np.int64)
        feature, threshold = np.zeros(inner, dtype=np.int64), np.full(inner, np.inf)
        for depth in range(DEPTH):
            first, width = 2**depth - 1, 2**depth
            place = node - first
            best = np.full(width, 1e-9)
            cut = np.full(width, -1)
            for f, bins in enumerate(binned):
                key = place * BINS + bins
                g, h = (np.bincount(key, w, width * BINS).reshape(width, BINS).cumsum(axis=1) for w in (slope, curve))
                all_g, all_h = g[:, -1:], h[:, -1:]
                gain = (g**2 / (h + SMOOTHING) + (all_g - g)**2 / (all_h - h + SMOOTHING)
                        - all_g**2 / (all_h + SMOOTHING))[:, :len(cuts[f])]
                if gain.shape[1]:
                    at = gain.argmax(axis=1)
                    better = gain[np.arange(width), at] > best
                    best = np.where(better, gain[np.arange(width), at], best)
                    feature[first:first + width][better] = f
                    cut = np.where(better, at, cut)
                    threshold[first:first + width][better] = cuts[f][at[better]]
            right = (binned[feature[node], np.arange(len(y))] > cut[place]) & (cut[place] >= 0)
            node = 2 * node + 1 + right
        leaf = node - inner
        value = RATE * (np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + SMOOTHING))
        total += value[leaf]
        features.append(feature)
        thresholds.append(threshold)
        values.append(value)
    return Trees(np.array(features), np.array(thresholds), np.array(values), model.base)


def held_out(doc_id: Column | str) -> Column:
    """Whether a document is kept from training, to measure the scores on."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train_on_labels(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Trees:
    """Trees from the documents that ``labels`` (``doc_id, quality``) marks and that are not held out.

    At most ``rows`` labels are used.  Labels without an id or a quality are ignored.
    """
    chosen = (labels.select(F.col("doc_id").alias("label_id"), "quality").filter(~held_out("doc_id"))
              .dropna().orderBy(F.xxhash64("label_id"), "label_id", "quality").limit(rows))
    table = (docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("label_id"))
             .select(_statistics("text").alias("x"), "quality").toArrow())
    x = np.array(table.column("x").to_pylist(), dtype=np.float64).reshape(-1, STATISTICS)
    return train(x, table.column("quality").to_numpy().astype(np.float64))


@F.arrow_udf(ArrayType(DoubleType()))
def _statistics(texts: pa.Array) -> pa.Array:
    return pa.array([statistics(t) for t in texts.to_pylist()], pa.list_(pa.float64()))


def quality_score(trees: Trees, text: Column | str) -> Column:
    """Score of a text column from 0 to 1; null counts as empty."""
    @F.arrow_udf(DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        parts = [trees.scores(_table(texts.slice(at, ROWS).to_pylist())) for at in range(0, len(texts), ROWS)]
        return pa.array(np.concatenate(parts) if parts else [], pa.float64())
    return score(text)


def good_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents that score at least ``threshold``, with their own columns.

    The trees are trained on the labelled ones among ``docs``.  Null and empty texts are
    scored like others.  Repeated rows are judged alike.  An empty table stays empty.
    """
    return docs.filter(quality_score(train_on_labels(docs, labels), "text") >= threshold)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, with a mark on those kept from training."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    trees = train_on_labels(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return (docs.select("doc_id", held_out("doc_id").alias("held_out"), quality_score(trees, "text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
