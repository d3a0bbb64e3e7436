import os
import random

import pytest

from tessera.llm import near_duplicates
from tessera.llm.near_duplicates import near_duplicate_groups, one_of_each_group
from tessera.llm.shingles import shingle_hashes, word_hashes

SCHEMA = "doc_id long, text string, size_a string, n int"


def brute_force(rows):
    """Groups by comparing every pair of word-shingle sets."""
    sets, parent = {}, {}
    for i, text in rows:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        size = min(5, len(words))
        sets[i] = {tuple(words[j:j + size]) for j in range(len(words) - size + 1)} if words else set()
        parent[i] = i

    def root(a):
        while parent[a] != a:
            a = parent[a]
        return a

    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and sets[b]:
                shared = len(sets[a] & sets[b])
                if 100 * shared >= 75 * len(sets[a] | sets[b]):
                    x, y = sorted((root(a), root(b)))
                    parent[y] = x
    return {i: (len(sets[i]), root(i)) for i in ids}


def groups(spark, rows):
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)
    return {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(df).collect()}


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = [rng.choice(vocabulary) for _ in range(40)]
    rows = []
    for _ in range(12):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([3, 8, 60, 150, 400]))] + passage
        for _ in range(9):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 2, 4, 7])):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append((len(rows) * 7 % 1009, " ".join(copy)))
    rows += [(2000 + i, t) for i, t in enumerate(
        [None, "", " \n ", "one", "ONE", "one two", "one two three four", "É one two", "é one two", "a b c d e", "A b\tc d e"])]
    assert groups(spark, rows) == brute_force(rows)


def test_tables_that_are_empty_or_hold_no_words(spark):
    assert near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0
    assert groups(spark, [(1, None), (2, ""), (3, None)]) == {1: (0, 1), 2: (0, 2), 3: (0, 3)}


def test_a_row_without_an_id_is_kept(spark):
    df = spark.createDataFrame([(None, "a b c", "x", 1), (4, "a b c", "x", 1), (4, "a b c", "x", 1)], SCHEMA)
    out = sorted(near_duplicate_groups(df).collect(), key=str)
    assert [r.kept for r in out] == [True] * 3


def test_one_document_of_each_group_stays(spark):
    rows = [(5, "a b c", "x", 1), (4, "a b c", "y", 1), (4, "a b c", "y", 1), (None, "a b c", "x", 1), (None, "a b c", "x", 1),
            (6, None, "x", 1), (7, None, "x", 1), (7, None, "x", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    out = one_of_each_group(docs)
    assert out.columns == docs.columns
    assert sorted((r.doc_id or 0, r.size_a) for r in out.collect()) == [(0, "x"), (0, "x"), (4, "y"), (6, "x"), (7, "x")]
    assert one_of_each_group(docs.limit(0)).count() == 0


def test_hashes_do_not_depend_on_where_a_long_text_is_cut():
    words = [f"word{i % 977}" for i in range(300_000)]
    whole = word_hashes(" ".join(words))
    assert len(whole) == len(words)
    assert (whole[:977] == whole[977 * 200:977 * 201]).all()
    assert len(shingle_hashes(" ".join(words))) == 977


def test_documents_of_a_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    out = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs).collect()}
    assert out == brute_force(rows)


def test_low_thresholds_lose_no_links(spark):
    rng = random.Random(8)
    words = lambda n: [f"v{rng.randrange(10**6)}" for _ in range(n)]
    rows = []
    for k in range(0, 200, 2):
        common = words(404)
        rows += [(k, " ".join(common + words(190))), (k + 1, " ".join(common + words(190)))]
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), threshold=50).collect()
    assert all(r.component_id == r.doc_id // 2 * 2 for r in found)
    with pytest.raises(ValueError):
        near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), threshold=10)


def test_blocks_of_a_large_group_lose_no_links_and_links_are_found_once(spark, monkeypatch, capsys):
    rng = random.Random(3)
    words = lambda n: [f"u{rng.randrange(10**6)}" for _ in range(n)]
    # Made-up texts: one passage in all of them, and pairs that share most of the rest.
    passage, rows = words(60), []
    for k in range(0, 60, 2):
        own = words(60)
        rows += [(k, " ".join(passage + own)), (k + 1, " ".join(passage + own[:-3] + words(3)))]
    plans = []
    real = near_duplicates.linked_groups

    def seen(same, links):
        capsys.readouterr()
        links.explain()
        plans.append(capsys.readouterr().out)
        return real(same, links)

    monkeypatch.setattr(near_duplicates, "linked_groups", seen)
    monkeypatch.setattr(near_duplicates, "STAR_SHARE", 4)
    assert groups(spark, rows) == brute_force(rows)
    assert len(plans) == 1 and "Scan" in plans[0] and "Join" not in plans[0]
