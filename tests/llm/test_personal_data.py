import random
import re

from pyspark.sql import functions as F

from tessera.llm.personal_data import (KINDS, base_spans, masked, passes_luhn, personal_data, personal_spans, train_field,
                                       without_personal_data)


def plain_matches(text):
    """The patterns as they are written, without any shortcut."""
    def luhn(s):
        total = 0
        for k, c in enumerate(reversed(s)):
            d = int(c) * (1 + k % 2)
            total += d - 9 if d > 9 else d
        return total % 10 == 0
    found = []
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        found.append((m.start(), 0, m.end()))
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def test_patterns_equal_their_plain_form_on_random_text():
    rng = random.Random(3)
    pieces = ["1", "0", "42", "255", "256", ".", ".", "-", " ", "+", "(", ")", "@", "a", "b.c", "é", "%", "\n", "0007",
              "4111111111111111", "4111 1111 1111 1111", "٣"]
    for _ in range(20_000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 25)))
        assert base_spans(text) == plain_matches(text), text


def test_very_long_runs_take_linear_time():
    for text in ("a" * 3_000_000, "1" * 1_000_000, "a@" * 300_000, "1.2" * 300_000, "+1 " * 300_000, "@a" * 300_000):
        base_spans(text)


def test_the_field_adds_what_the_patterns_miss():
    # Made up for the test: no such person, number or credential exists.
    text = ('Write to anna.berg [at] nordmail [dot] org or call 020 5551234. The api_key="b44e15e09fd311c3cf3163b66d5a9875b883d8ce" '
            "was set in 2019, see pp. 12-19 of version 2.0.1; mail x@y.org. Order 9807915762804491 cost $ 12.99.")
    spans = personal_spans(text, train_field())
    assert [(s["kind"], text[s["start"]:s["stop"]], s["base"]) for s in spans] == [
        ("email", "anna.berg [at] nordmail [dot] org", False), ("phone", "020 5551234", False),
        ("secret", "b44e15e09fd311c3cf3163b66d5a9875b883d8ce", False), ("email", "x@y.org", True)]


def test_spans_and_masks_of_a_table(spark):
    assert passes_luhn("4111111111111111") and KINDS[0] == "email"
    rows = [(1, None, "x", 0), (2, "", "x", 0), (3, "mail a@b.de now", "x", 99), (3, "mail a@b.de now", "x", 99), (None, "é +1 (017) 555-7713", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string, n_chars long")
    found = [[(s.kind, s.start, s.stop) for s in r.found] for r in docs.select(personal_data("text").alias("found")).collect()]
    assert found == [[], [], [("email", 5, 11)], [("email", 5, 11)], [("phone", 2, 19)]]
    out = without_personal_data(docs)
    assert out.columns == docs.columns
    assert [(r.text, r.n_chars) for r in out.collect()] == [
        (None, None), ("", 0), ("mail <EMAIL> now", 16), ("mail <EMAIL> now", 16), ("é <PHONE>", 9)]
    assert without_personal_data(docs.filter(F.lit(False))).count() == 0


def test_overlapping_spans_are_masked_once():
    spans = [{"kind": "ip", "start": 2, "stop": 9}, {"kind": "card", "start": 4, "stop": 12}, {"kind": "phone", "start": 12, "stop": 14}]
    assert masked("a 123456789012345 b", spans) == "a <IP><PHONE>345 b"


def test_keys_of_any_length_are_found_whole():
    # Made up for the test: no such credential exists.
    rng = random.Random(5)
    for size in (101, 128, 256, 1000):
        for letters in ("0123456789abcdef", "ABCDEFGHKLMabcdefghk0123456789"):
            key = "".join(rng.choice(letters) for _ in range(size))
            text = f"set api_key={key} here"
            assert masked(text, personal_spans(text, train_field())) == "set api_key=<SECRET> here"
    key = "k" * 300 + "7" + "k" * 300
    text = f"token = \"{key}\" "
    assert masked(text, personal_spans(text, train_field())) == 'token = "<SECRET>" '
