import random

from tessera.llm.fingerprints import fingerprint, likeness, similar_documents


def test_likeness_estimates_the_share_of_common_shingles(spark):
    rng = random.Random(2)
    words = [f"w{rng.randrange(10**6)}" for _ in range(1000)]
    pairs = [(" ".join(words), " ".join(words[:cut] + [w + "x" for w in words[cut:]])) for cut in (0, 250, 500, 900, 1000)]
    pairs += [(None, ""), (None, "a"), ("A b", "a b")]
    rows = spark.createDataFrame(pairs, "a string, b string").select(likeness(fingerprint("a"), fingerprint("b")).alias("x")).collect()
    for row, true in zip(rows, [0, 246 / 1746, 496 / 1496, 896 / 1096, 1, 1, 0, 1]):
        assert abs(row.x - true) < .15 and (true not in (0, 1) or row.x == true)


def test_copies_are_linked_to_the_first(spark):
    rng = random.Random(4)
    texts = [" ".join(f"t{rng.randrange(10**6)}" for _ in range(200)) for _ in range(3)]
    rows = [(10, texts[0], 1), (11, texts[0] + " more", 1), (12, texts[0], 1), (20, texts[1], 1), (30, texts[2][:600] + texts[1][600:], 1),
            (40, None, 1), (41, "", 1), (42, " ", 1), (None, texts[0], 1), (20, texts[1], 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, mark int")
    links = {(r.doc_id, r.like_id): r.similarity for r in similar_documents(docs).collect()}
    assert set(links) == {(11, 10), (12, 10)} and links[12, 10] == 1 and links[11, 10] > .99
    assert similar_documents(docs.limit(0)).count() == 0


def test_similar_documents_are_linked_past_a_dissimilar_first_one(spark):
    rng = random.Random(6)
    words = lambda n: [f"u{rng.randrange(10**6)}" for _ in range(n)]
    rows, pairs = [], []
    for k in range(0, 300, 3):
        # The first shares about half its shingles with the others, which are 0.76 alike.
        common, own = words(200), words(100)
        rows += [(k, " ".join(common + words(60))), (k + 1, " ".join(common + own)), (k + 2, " ".join(common + own[:59] + words(41)))]
        pairs.append((k + 2, k + 1))
    links = similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.like_id) for r in links} == set(pairs)
    assert all(.75 <= r.similarity < .78 for r in links)
