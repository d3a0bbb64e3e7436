import random
import re

from tessera.llm.decontamination import Benchmark, with_benchmark_hits, without_contaminated, words_of


def every_position(text, items, window=10):
    """Compare every window of every item at every word of the text."""
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in t or ""))
    words, hit, found = split(text), set(), set()
    for item, other in items:
        pattern = split(other)
        size = min(window, len(pattern))
        for i in range(len(pattern) - size + 1) if size else ():
            for j in range(len(words) - size + 1):
                if words[j:j + size] == pattern[i:i + size]:
                    hit |= set(range(j, j + size))
                    found.add(item)
    return len(words), len(hit), sorted(found)


def counted(found):
    return found["n_words"], sum(h["stop"] - h["start"] for h in found["hits"]), list(found["items"])


def test_hits_equal_a_comparison_at_every_position():
    rng = random.Random(11)
    word = lambda: rng.choice(["a", "b", "É", "é", "x1"])
    for _ in range(300):
        items = [(str(i), " ".join(word() for _ in range(rng.choice([0, 1, 2, 3, 9, 10, 11, 14])))) for i in range(rng.randint(0, 5))]
        text = rng.choice([" ", "-"]).join([word() for _ in range(rng.randint(0, 30))] + [t for _, t in items if rng.random() < .5])
        assert counted(Benchmark(items, 10).find(text, None)) == every_position(text, items), (text, items)


def test_words_are_split_at_everything_but_letters_digits_and_other_scripts():
    assert words_of("It's A–b_c\x00É٣ 4.2") == [b"it", b"s", "a–b".encode(), b"c", "É٣".encode(), b"4", b"2"]


def test_odd_rows_and_several_passes(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    items = [(7, passage), (7, passage), (8, None), (9, ""), (10, "Short item"), (None, "nameless words here"), (11, "zz yy")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = [(1, None, 1), (2, "", 1), (3, f"x {passage.upper()} y", 1), (3, f"x {passage.upper()} y", 1), (4, "a short item. nameless words here", 1),
            (None, "clean", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, found int")
    wanted = [(0, 0, []), (0, 0, []), (13, 11, ["7"]), (13, 11, ["7"]), (6, 5, ["", "10"]), (1, 0, [])]
    for chars in (1_000_000, 60):
        out = with_benchmark_hits(docs, benchmark, pass_chars=chars)
        assert [counted(r.found.asDict(recursive=True)) for r in out.collect()] == wanted
    kept = without_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [1, 2, None]
    assert without_contaminated(docs, benchmark.limit(0)).count() == len(rows)
    assert without_contaminated(docs.limit(0), benchmark).count() == 0
