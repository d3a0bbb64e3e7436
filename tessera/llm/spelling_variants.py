"""Groups spelling variants: rare words that differ by one letter from a much more frequent one.

Words are compared by their letters first.  The letters of a word, each counted with its
occurrence, are a binary vector.  One inserted or deleted letter changes one place of it, and
one replaced letter changes two.  The places are parted into :data:`PARTS` classes, so
words that differ by one edit agree in all places of at least ``PARTS - 2`` classes, and every choice of
that many classes gives one signature.  Anagrams share their letters, so each signature
is joined with the half of the word that the edit leaves alone.  Words with an equal signature
meet in an equi-join, where their edit distance is verified.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .batches import slices

LETTERS, COUNT, DOMINANCE = 7, 2, 10
PARTS = 4
#: Different words that a task counts before it passes them on.
_COUNTED = 300_000

_FREQUENT = "etaonihrsdlu"
_CLASSES = np.random.default_rng(7).integers(0, PARTS, (256, 64))
_CLASSES[[ord(c) for c in _FREQUENT]] = (np.arange(len(_FREQUENT))[:, None] + np.arange(64)) % PARTS
_VALUES = np.random.default_rng(8).integers(1, 2**63, (256, 64), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def word_counts(docs: DataFrame, letters: int = LETTERS) -> DataFrame:
    """``word, n``: how often each run of at least ``letters`` letters of ``A-Z``, ``a-z`` and ``U+00C0`` to ``U+00FF`` occurs."""
    pattern = re.compile(rb"[a-z\xc0-\xff]{%d,}" % letters)

    def rows(counts):
        return pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in counts], pa.string()),
                                           pa.array(list(counts.values()), pa.int64())], names=["word", "n"])

    def count(batches):
        counts = Counter()
        for part in slices(batches):
            for text in part.column("text").to_pylist():
                # Characters beyond the letters asked for become question marks, which end a word as well.
                counts.update(pattern.findall((text or "").encode("latin-1", "replace").translate(_LOWER)))
            if len(counts) > _COUNTED:
                yield rows(counts)
                counts = Counter()
        yield rows(counts)

    return (docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def signatures(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of each word for partners of its own length or one letter longer, and for partners one letter shorter."""
    size = np.array([len(w) for w in words])
    letter = np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4") % 256
    first = np.cumsum(size) - size
    word = np.repeat(np.arange(len(words)), size)
    place = np.arange(len(letter)) - first[word]
    order = np.argsort(word * 256 + letter, kind="stable")
    begins = np.flatnonzero(np.diff(word[order] * 256 + letter[order], prepend=-1))
    occurrence = np.empty(len(letter), dtype=np.int64)
    occurrence[order] = np.arange(len(letter)) - np.repeat(begins, np.diff(np.append(begins, len(letter))))
    occurrence = np.minimum(occurrence, 63)
    kind, value = _CLASSES[letter, occurrence], _VALUES[letter, occurrence]
    classes = [np.add.reduceat(np.where(kind == c, value, np.uint64(0)), first) for c in range(PARTS)]
    chosen = [sum(classes[c] * _VALUES[c, i] for c in choice)
              for i, choice in enumerate(combinations(range(PARTS), PARTS - 2))]

    def of(shorter: np.ndarray) -> np.ndarray:
        left = shorter[word] // 2
        right = shorter[word] - left
        back = size[word] - 1 - place
        halves = [np.where(place < left, _VALUES[letter, np.minimum(place, 63)], np.uint64(0)),
                  np.where(back < right, _VALUES[letter, np.minimum(back, 63)] * np.uint64(3), np.uint64(0))]
        salt = shorter.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return np.stack([np.add.reduceat(half, first) * np.uint64(5) + c + salt for half in halves for c in chosen], axis=1)

    return of(size), of(size - 1)


def _signature_batches(batches, both: bool):
    for part in slices(batches, 8192):
        if part.num_rows:
            words = part.column("word")
            own, shorter = signatures(words.to_pylist())
            for found, longer in ((own, False), (shorter, True))[:1 + both]:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.ravel().view(np.int64)), words.take(pa.array(np.repeat(np.arange(len(words)), found.shape[1]))),
                     pa.array(np.full(found.size, longer))], names=["signature", "word", "longer"])


def near_words(words: DataFrame) -> DataFrame:
    """``word, other``: all pairs of words that differ by one inserted, deleted or replaced letter, in both directions.

    ``words`` has ``word``, not null, empty or repeated.
    """
    # Making signatures again costs less than storing them: a word has 24.
    a, b = (words.select("word").mapInArrow(partial(_signature_batches, both=both), "signature long, word string, longer boolean").alias(name)
            for name, both in (("a", False), ("b", True)))
    pairs = (a.join(b, (F.col("a.signature") == F.col("b.signature")) & (F.col("b.longer") | (F.col("a.word") < F.col("b.word")))
                    & (F.levenshtein("a.word", "b.word", 1) == 1))
             .select(F.col("a.word").alias("word"), F.col("b.word").alias("other")).distinct())
    ways = [F.struct(F.col(a).alias("word"), F.col(b).alias("other")) for a, b in (("word", "other"), ("other", "word"))]
    return pairs.select(F.explode(F.array(*ways)).alias("pair")).select("pair.*")


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: the last word that each word's forms lead to; each round doubles the steps taken."""
    roots = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = cut_lineage(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        if further.filter("next is not null").isEmpty():
            return further.select("word", "root")
        roots = further.select("word", "root")


def spelling_variants(docs: DataFrame, letters: int = LETTERS, count: int = COUNT, dominance: int = DOMINANCE) -> DataFrame:
    """Words of a corpus with the more frequent words that they are variants of.

    ``docs`` needs ``text``; other columns are ignored, and null texts have no words.  Words are
    runs of at least ``letters`` letters that occur ``count`` times or more; only A-Z are
    lower-cased.  Returns ``word, form, root, n, n_near, form_n``: a word's form is the most
    frequent word at one edit, the first in code-point order among equals, if it occurs ``dominance`` times
    as often.  Following forms leads to the root, which is the word itself if it has no form.  An
    empty table gives an empty result.
    """
    words = cut_lineage(word_counts(docs, letters).filter(F.col("n") >= count))
    near = near_words(words)
    best = (near.join(words.withColumnRenamed("word", "other"), "other").groupBy("word")
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("n")).alias("less"), F.col("other").alias("form"))).alias("best"))
            .select("word", "n_near", "best.form", (-F.col("best.less")).alias("form_n")))
    dominant = F.col("form_n") >= dominance * F.col("n")
    joined = cut_lineage(words.join(best, "word", "left").select(
        "word", F.when(dominant, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(dominant, F.col("form_n")).alias("form_n")))
    return (joined.join(_roots(joined.filter("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
