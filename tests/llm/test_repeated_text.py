"""Repeated passages against a plain search over all earlier windows."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.llm import repeated_text
from tessera.llm.repeated_text import merge, transform, without_repeated_passages


def plainly(texts: dict, length: int) -> dict:
    """Spans and remaining bytes by looking up every window among the earlier ones."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            window = data[i:i + length]
            if window in seen:
                gone[i:i + length] = b"\1" * length
            seen.add(window)
        edges = [i for i in range(len(data) + 1) if (gone[i - 1] if i else 0) != (gone[i] if i < len(data) else 0)]
        result[doc_id] = (list(zip(edges[::2], edges[1::2])), bytes(b for b, g in zip(data, gone) if not g))
    return result


def found(spark, rows, length):
    docs = spark.createDataFrame(rows, "doc_id long, text string, removed string, kept int")
    return {r.doc_id: ([(x.start, x.end) for x in r.removed], bytes(r.kept))
            for r in without_repeated_passages(docs, length).collect()}


@pytest.fixture(scope="module")
def texts():
    # Invented texts of few letters, so that passages of all kinds repeat.
    rng = random.Random(4)
    line = "".join(rng.choice("abc é") for _ in range(97))
    long = "".join(rng.choice("abcdefgh ") for _ in range(700))
    out = {i: "".join(rng.choice("xyz ") for _ in range(rng.randint(0, 12))) + line
           + "".join(rng.choice("xyz ") for _ in range(rng.randint(0, 12))) for i in range(60)}
    out |= {100 + i: long[:i * 11] + "#" + long[i * 11 + rng.randint(0, 2):] for i in range(50)}
    return out | {200: None, 201: "", 202: "a" * 350, 203: "ab" * 200, 204: long, 205: long, 206: long[:99], 207: "a" * 100, -3: long[300:420]}


@pytest.mark.parametrize("many", [repeated_text.MANY, 3])
def test_same_as_plain_search(spark, texts, monkeypatch, many):
    monkeypatch.setattr(repeated_text, "MANY", many)
    rows = [(i, t, "clash", i) for i, t in texts.items()]
    assert found(spark, rows, 100) == plainly(texts, 100)


def test_odd_rows(spark):
    rng = random.Random(1)
    text = "".join(rng.choice("abcdef") for _ in range(150))
    rows = [(1, text, None, None), (1, text, None, None), (None, text, None, None), (2, None, None, None)]
    result = found(spark, rows, 100)
    assert result == {1: ([], text.encode()), None: ([], text.encode()), 2: ([], b"")}
    assert found(spark, [], 100) == {}


def test_windows_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "_BLOCK", 1 << 9)
    rng = random.Random(2)
    base = "".join(rng.choice("abcd") for _ in range(1500))
    texts = {1: base, 2: base[700:] + base[:400], 3: "q" + base}
    found_windows = {}
    for first, block in repeated_text._blocks(np.frombuffer(base.encode(), dtype=np.uint8), 100):
        for start, n in zip(*repeated_text._pieces(block, 100)[2:4]):
            for i in range(n):
                found_windows[first + start + i] = found_windows.get(first + start + i, 0) + 1
    assert found_windows == dict.fromkeys(range(1401), 1)
    assert found(spark, [(i, t, None, None) for i, t in texts.items()], 100) == plainly(texts, 100)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(st.binary(max_size=12).map(lambda b: bytes(x % 3 for x in b)), min_size=1, max_size=4), min_size=1, max_size=4),
       st.integers(1, 8))
def test_merged_transforms_are_sorted_by_their_first_symbols(shards, depth):
    """The interleave gives all suffixes in order, with a boundary wherever neighbours differ."""
    parts = [transform(s) for s in shards]
    rows, new = merge([p[0] for p in parts], [len(s) for s in shards], depth)
    places = [(k, start) for k, p in enumerate(parts) for start in p[1]]
    assert sorted(rows) == list(range(len(places)))
    suffixes, number = [], 0
    texts = []
    for s in shards:
        text = []
        for string in s:
            text += [(1, b) for b in string] + [(0, number)]
            number += 1
        texts.append(text)
    for k, start in (places[r] for r in rows):
        suffix = texts[k][start:]
        stop = next(i for i, x in enumerate(suffix) if x[0] == 0)
        suffixes.append(tuple(suffix[:stop + 1][:depth]))
    assert suffixes == sorted(suffixes)
    assert new.tolist() == [i == 0 or suffixes[i] != suffixes[i - 1] for i in range(len(suffixes))]


def test_documents(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    expected = plainly({r.doc_id: r.text for r in rows}, 100)
    result = repeated_text.repeated_passages(spark, sf001).collect()
    assert len(result) == len(rows)
    for r in result:
        spans, kept = expected[r.doc_id]
        assert (r.n_removed, r.n_spans) == (sum(b - a for a, b in spans), len(spans))
        assert r.kept_sha256 == hashlib.sha256(kept).hexdigest() and r.n_bytes == r.n_removed + len(kept)
