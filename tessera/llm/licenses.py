"""Finds the licence of each file from notices, and from licence files above it.

An SPDX tag settles the licence.  Else every line of a file, every sentence that runs over
several lines, and a licence file as a whole are compared with known notices by the cosine
of sparse TF-IDF vectors; only a notice whose licence name and version the text holds can
match.  A notice that offers or joins several licences gives all of them, as in ``GPL-2.0 OR MIT``,
and one that denies a licence gives none.  A file without a notice of its own takes the licence of the nearest directory
above it that has a licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .batches import ROWS

LIKENESS = 0.6
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|unlicense|notice)([-._].*)?$"

_GPL = "you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
_GNU = [("GPL", "General Public License", ("1.0", "2.0", "3.0")), ("LGPL", "Lesser General Public License", ("2.0", "2.1", "3.0")),
        ("AGPL", "Affero General Public License", ("1.0", "3.0"))]
_TITLES = [
    ("GPL-1.0", "GNU General Public License Version 1, February 1989"), ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"), ("LGPL-2.0", "GNU Library General Public License Version 2, June 1991"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("MIT", "MIT License"), ("ISC", "ISC License"), ("Apache-1.1", "Apache Software License, Version 1.1"),
    ("BSD-2-Clause", "BSD 2-Clause License"), ("BSD-3-Clause", "BSD 3-Clause License"), ("BSD-4-Clause", "BSD 4-Clause License"),
    ("MPL-1.1", "Mozilla Public License, Version 1.1"), ("MPL-2.0", "Mozilla Public License, Version 2.0"),
    ("EPL-1.0", "Eclipse Public License, Version 1.0"), ("EPL-2.0", "Eclipse Public License, Version 2.0"),
    ("EUPL-1.1", "European Union Public Licence, Version 1.1"), ("EUPL-1.2", "European Union Public Licence, Version 1.2"),
    ("CDDL-1.0", "Common Development and Distribution License, Version 1.0"),
    ("CDDL-1.1", "Common Development and Distribution License, Version 1.1"),
    ("BSL-1.0", "Boost Software License, Version 1.0"), ("Artistic-2.0", "Artistic License 2.0"), ("Zlib", "zlib License"),
    ("Unlicense", "Unlicense"), ("CC0-1.0", "CC0 1.0 Universal License")]

#: SPDX names and the notices that their licences are usually given by.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
            "permit persons to whom the Software is furnished to do so, subject to the following conditions"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
                "accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, "
                "execute, and transmit the Software"),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
             "alter it and redistribute it freely, subject to the following restrictions"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    *[(f"{short}-{v}", text) for short, title, versions in _GNU for v in versions for text in (
        f"This work is licensed under the GNU {title}, version {v}.", f"GNU {title} Version {v}", f"Released under the {short} v{v}",
        "This program is free software: " + _GPL.format(title, v), "This library is free software; " + _GPL.format(title, v),
        f"GNU {title} version {v} only", "This program is free software; you can redistribute it and/or modify it under the terms of the "
        f"GNU {title} version {v} as published by the Free Software Foundation.")],
    *[(name, text) for name, title in _TITLES for text in (f"Licensed under the {title}.", title)],
    *[(f"CC-{kind}-{v}", text) for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")
      for v in ("1.0", "2.0", "2.5", "3.0", "4.0") for text in (
          f"Licensed under CC {kind} {v}.", f"This work is licensed under a CC {kind} {v} International License.")],
]
#: Licences that begin with the sentence of another one, and the words further on that tell them from it.
LONGER = {"0BSD": [("ISC", r"(?i)provided\W+that\W+the\W+above\W+copyright\W+notice")],
          "BSD-2-Clause": [("Apache-1.1", r"(?i)developed\W+by\W+the\W+Apache\W+Software\W+Foundation"),
                           ("BSD-4-Clause", r"(?i)advertising\W+materials\W+mentioning"), ("BSD-3-Clause", r"(?i)endorse\W+or\W+promote")]}

_WORD = re.compile(r"cc0|[a-z]+|[1-9][0-9]*(?:\.[1-9][0-9]*)*")
_VERSION = re.compile(r"[1-9](?:\.[1-9])?")
#: Words that a text must have if the notice has them, as it must the version.
_NAMES = {"license", "mit", "isc", "apache", "bsd", "mpl", "epl", "eupl", "cddl", "boost", "artistic", "zlib", "unlicense", "cc0", "gpl", "lgpl", "agpl",
          "permission", "granted", "redistribution", "unencumbered"}
#: Words that name a licence by themselves.
_TITLE_WORDS = {"mit", "isc", "apache", "bsd", "mpl", "epl", "eupl", "cddl", "boost", "artistic", "zlib", "unlicense", "cc0", "gpl", "lgpl", "agpl"}
_PUBLIC = r"\W+(?:general\W+public\W+licen[cs]e|gpl)"
_ALIASES = [(re.compile(p), name) for p, name in (
    (r"gplv(?=[1-9])", "gpl "), (r"(?:gnu\W+)?(?:lesser|library)" + _PUBLIC, "lgpl"), (r"(?:gnu\W+)?affero" + _PUBLIC, "agpl"),
    (r"gnu" + _PUBLIC, "gpl"), (r"mozilla\W+public\W+licen[cs]e", "mpl"), (r"eclipse\W+public\W+licen[cs]e", "epl"),
    (r"european\W+union\W+public\W+licen[cs]e", "eupl"), (r"common\W+development\W+and\W+distribution\W+licen[cs]e", "cddl"),
    (r"\blicen[cs](?:e[sd]?|ing)\b", "license"))]
_COMMONS = re.compile(r"\b(?:cc|creative\W+commons)\W+(?:by|attribution)\b((?:\W+(?:nc|nd|sa|non\W?commercial|no\W?deriv\w*(?:\W+works)?|share\W?alike)\b)*)")
_TAG = re.compile(r"SPDX-License-Identifier:[ \t]*(?!NONE\b|NOASSERTION\b)(\(*[\w.+:-]+\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[\w.+:-]+\)*)*)")
_BREAK = re.compile(r"\W*(?:(?:copyright|\(c\)|©).*)?", re.IGNORECASE)
_SENTENCE = re.compile(r"(?<=[.:!?])\W+(?=[A-Z])")

#: What stands between the licences of a notice that names several.
_EITHER = re.compile(r"(?:\W+(and/or|and|or)\W+|\s*(/)\s*)(?:(?:under|the)\W+)*", re.IGNORECASE)
_DENIED = re.compile(r"\bnot\W+(?:\w+\W+)?(?:licen[cs]ed|released|distributed|available|provided|covered)\W+(?:under|by)\W+(?:the|an?)\W", re.IGNORECASE)


def _commons(found: re.Match) -> str:
    """One word for each kind of Creative Commons licence, however it is spelled."""
    rest = found[1]
    return "ccby" + "".join(short for short, long in (("nc", "commercial"), ("nd", "deriv"), ("sa", "alike"))
                            if long in rest or re.search(rf"\b{short}\b", rest))


def _words(text: str) -> list[str]:
    """Words and version numbers; a licence's names are made one word, and 2.0 is 2."""
    text = text.lower()
    if "licen" in text or "gpl" in text:
        for pattern, name in _ALIASES:
            text = pattern.sub(name, text)
    if "cc" in text or "commons" in text:
        text = _COMMONS.sub(_commons, text)
    return _WORD.findall(text)


def _passages(text: str):
    """Every line, and every sentence of the paragraphs that have several lines."""
    paragraph: list[str] = []
    for line in [*text.split("\n"), ""]:
        if line:
            yield line
        if not _BREAK.fullmatch(line):
            paragraph.append(line)
            continue
        if len(paragraph) > 1:
            yield from _SENTENCE.split("\n".join(paragraph))
        paragraph = []


class Notices:
    """TF-IDF vectors of notices; words that no notice has weigh as much as the rarest."""

    def __init__(self, notices: list[tuple[str, str]]):
        counts = [Counter(_words(text or "")) for _, text in notices]
        self.names = [name for name, _ in notices]
        self.marks = [{w for w in c if w in _NAMES or w.startswith("ccby") or _VERSION.fullmatch(w)} for c in counts]
        self.rarest = math.log(1 + len(notices)) + 1
        held = Counter(w for c in counts for w in c)
        self.weight = {w: math.log((1 + len(notices)) / (1 + n)) + 1 for w, n in held.items()}
        self.postings: dict[str, list[tuple[int, float]]] = defaultdict(list)
        for k, c in enumerate(counts):
            norm = math.sqrt(sum((n * self.weight[w])**2 for w, n in c.items()))
            for w, n in c.items():
                self.postings[w].append((k, n * self.weight[w] / norm))

    def several(self, text: str) -> tuple[float, str | None]:
        """The licences between which a notice says "and" or "or", as an SPDX expression, with the least of their cosines."""
        first, *rest = _EITHER.split(re.sub(r"(?i)\b(?:dual|double|multi)\b\W*", "", text))
        parts = [first, *("Licensed under the " + part for part in rest[2::3])]
        found = [(score, name) for score, name in (self.nearest(part, one=True) for part in parts) if name]
        names = list(dict.fromkeys(name for _, name in found))
        if len(names) < 2:
            return 0.0, None
        # Under a dual licence "and" offers a choice too.
        choice = re.search(r"(?i)\b(?:dual|or)\b|/", text)
        return min(found)[0], (" OR " if choice else " AND ").join(names)

    def nearest(self, text: str, one: bool = False) -> tuple[float, str | None]:
        """Highest cosine from ``LIKENESS`` on and the name it belongs to; the first notice wins ties.

        A text that names several licences gives all of them, but for ``one``.
        """
        counts = Counter(_words(text))
        if not one and len(_TITLE_WORDS & counts.keys()) > 1 and _EITHER.search(text):
            score, names = self.several(text)
            if names and not _DENIED.search(text):
                return score, names
        known = {w: n * self.weight[w] for w, n in counts.items() if w in self.weight}
        inside = sum(v * v for v in known.values())
        norm = inside + self.rarest**2 * sum(n * n for w, n in counts.items() if w not in known)
        # No cosine exceeds the share of the vector that lies in words of notices.
        if not known or inside < LIKENESS**2 * norm * (1 - 1e-9):
            return 0.0, None
        dots: dict[int, float] = defaultdict(float)
        for w, value in known.items():
            for k, other in self.postings[w]:
                dots[k] += value * other
        score, k = max(((dot / math.sqrt(norm), -k) for k, dot in dots.items() if self.marks[k] <= counts.keys()), default=(0.0, 0))
        return (score, self.names[-k]) if score >= LIKENESS and not _DENIED.search(text) else (0.0, None)

    def best(self, text: str | None, whole: bool) -> dict:
        """The tag of a text, or the best notice among its passages and the text as a whole if ``whole``."""
        text = text or ""
        tag = _TAG.search(text) if self.names else None
        if tag:
            return {"license": tag[1], "score": 1.0}
        words = {*_WORD.findall(text.lower()), *_words(text)}
        if not any(marks <= words for marks in self.marks):
            return {"license": None, "score": None}
        score, name = max([*map(self.nearest, _passages(text)), *([self.nearest(text, one=True)] if whole else [])], key=lambda s: s[0], default=(0.0, None))
        name = next((longer for longer, words in LONGER.get(name, ()) if re.search(words, text)), name)
        return {"license": name, "score": min(1.0, score) if name else None}


def file_licenses(files: DataFrame, notices: list[tuple[str, str]] | None = None) -> DataFrame:
    """``path, license, score, basis, source`` for every row of ``files`` (``path, text``).

    ``basis`` is ``notice`` (the file says it), ``directory`` (inherited from the licence
    file ``source``) or null.  Of several licence files in a directory the one most like
    a notice counts, then the first by name.  Null and empty texts have no notice.  A
    null path inherits nothing.  Repeated rows get equal results.
    """
    found = NOTICES if notices is None else notices
    ready: list[Notices] = []

    @F.arrow_udf("struct<license: string, score: double>")
    def match(texts: pa.Array, whole: pa.Array) -> pa.Array:
        if not ready:
            ready.append(Notices(found))
        return pa.array([ready[0].best(t, bool(w)) for at in range(0, len(texts), ROWS)
                         for t, w in zip(texts.slice(at, ROWS).to_pylist(), whole.slice(at, ROWS).to_pylist())],
                        pa.struct([("license", pa.string()), ("score", pa.float64())]))

    name = F.regexp_extract("path", r"([^/]*)$", 1)
    folder = F.regexp_replace("path", r"/?[^/]*$", "")
    # Read three times below, so the texts are matched once and only the short result is kept.
    own = cut_lineage(files.select("path", folder.alias("folder"), name.rlike(LICENSE_FILE).alias("is_license"),
                        match("text", name.rlike(LICENSE_FILE)).alias("found"))
                      .select("path", "folder", "is_license", "found.*"))
    given = (own.filter("is_license and license is not null").groupBy("folder")
             .agg(F.min_by(F.struct("license", "score", F.col("path").alias("source")),
                           F.struct(-F.col("score"), "path")).alias("given")))
    # Few directories hold many files, so the way up is walked once for each directory.
    steps = F.split(F.col("folder"), "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    ways = (own.select("folder").distinct().filter("folder is not null")
            .select("folder", F.explode(F.array_distinct(above)).alias("up")))
    inherited = (ways.join(given.withColumnRenamed("folder", "up"), "up")
                 .groupBy("folder").agg(F.max_by("given", F.length("up")).alias("given")))
    said = F.col("license").isNotNull()
    return own.join(inherited, "folder", "left").select(
        "path", F.coalesce("license", "given.license").alias("license"), F.coalesce("score", "given.score").alias("score"),
        F.when(said, "notice").when(F.col("given").isNotNull(), "directory").alias("basis"),
        F.when(said, F.col("path")).otherwise(F.col("given.source")).alias("source"))
