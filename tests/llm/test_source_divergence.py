"""Divergence of sources against plain counting, over the tables and over invented rows."""

import re
from collections import Counter, defaultdict

from tessera.llm.source_divergence import divergence_of_sources, source_divergence


def plainly(rows, least_docs, top=50):
    held, said, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = [re.sub("[A-Z]", lambda c: c[0].lower(), t)
                 for t in re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        groups.add((lang, source))
        held[lang].update(set(terms))
        said[lang, source].update(terms)
        said[lang, None].update(terms)
    kept = {lang: [t for t, n in held[lang].items() if n >= least_docs] for lang in held}
    share = {}
    for (lang, source), counts in said.items():
        total = sum(counts[t] for t in kept[lang])
        share[lang, source] = {t: 1 + 10**9 * (counts[t] + 5) // (total + 5 * len(kept[lang])) for t in kept[lang]}
    out = set()
    for lang, source in groups:
        p, q = share[lang, source], share[lang, None]
        pairs = [(sum(abs(p[t] - share[lang, other][t]) for t in p), other) for a, other in groups if a == lang and other != source]
        terms = [(p[t] - q[t], t) for t in p if said[lang, source][t] and p[t] > q[t]]
        for part, found in (("pair", pairs), ("term", sorted(terms, key=lambda x: (-x[0], x[1].encode()))[:top])):
            for i, (value, item) in enumerate(sorted(found, key=lambda x: (-x[0], x[1].encode()))):
                out.add((lang, source, part, item, value, i + 1))
    return out


def test_documents(spark, sf001):
    rows = [(r.text, r.lang, r.source) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    found = divergence_of_sources(spark, sf001).collect()
    assert {tuple(r) for r in found} == plainly(rows, 30) and len(found) == len(plainly(rows, 30))


def test_odd_rows(spark):
    # Invented texts: terms of many lengths, ties, nulls and a source that uses no kept term.
    rows = [("Ab ab abcdefgh Übermäßigkeiten x1y", "en", "a")] * 3 + [("abcdefghij abcdefgi ab", "en", None)] * 2
    rows += [(None, None, None), ("", "en", "quiet"), ("rare", "en", "b"), ("z" * 70 + " " + "z" * 71, "fr", "a"), ("z" * 70, "fr", "b")]
    schema = "text string, lang string, source string, term int, n string"
    found = source_divergence(spark.createDataFrame([(*r, 1, "clash") for r in rows], schema), least_docs=2, top=2).collect()
    assert {tuple(r) for r in found} == plainly(rows, 2, 2)
    assert source_divergence(spark.createDataFrame([], schema)).collect() == []
