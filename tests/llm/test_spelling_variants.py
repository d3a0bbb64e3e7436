"""Spelling variants against comparing all pairs of words."""

import random

from pyspark.sql import functions as F

from tessera.llm.spelling_variants import near_words, spelling_variants


def edited(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns one word into the other."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def test_near_words_like_all_pairs(spark):
    rng = random.Random(3)
    words = {"".join(rng.choice("aabcé") for _ in range(rng.randint(2, 9))) for _ in range(700)} | {"a", "é", "ab", "a" * 90, "a" * 91}
    found = near_words(spark.createDataFrame([(w,) for w in words], "word string")).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == {(a, b) for a in words for b in words if edited(a, b)}


def test_forms_and_roots(spark):
    counts = {"language": 4000, "langage": 300, "langagé": 20, "langgagé": 2, "lonely one": 3, "solitary": 1, "Anagrams": 20, "anagrama": 2, "anagramz": 2, "anagrams": 0}
    rows = [(" ".join([w] * n), "clash", 1) for w, n in counts.items()] + [(None, None, None), ("", "", 0)]
    schema = "text string, word string, n int"
    found = {r.word: tuple(r)[1:] for r in spelling_variants(spark.createDataFrame(rows, schema)).collect()}
    assert found == {
        "language": (None, "language", 4000, 1, None), "langage": ("language", "language", 300, 2, 4000),
        "langagé": ("langage", "language", 20, 2, 300), "langgagé": ("langagé", "language", 2, 1, 20),
        "anagrams": (None, "anagrams", 20, 2, None), "anagrama": ("anagrams", "anagrams", 2, 2, 20),
        "anagramz": ("anagrams", "anagrams", 2, 2, 20)}
    assert spelling_variants(spark.createDataFrame([], schema)).select(F.count("*")).first()[0] == 0
