"""Finds personal data: fixed patterns first, then a semi-Markov conditional random field.

The patterns cover e-mail addresses, IPv4 addresses, payment cards and international
telephone numbers.  The field adds what they miss, such as national numbers, addresses
spelled with [at], bank accounts and credentials.  It scores whole candidate segments,
not single tokens, so a check digit or the shape of a complete number can count.
Dynamic programming over segments of at most ``LONGEST_TOKENS`` tokens, and of at most
``LONGEST_CHARS`` characters unless they are unbroken, then chooses boundaries and kinds together.  Every entity holds a digit, an @ or an [at], so text
without one nearby is never scored.
"""

from __future__ import annotations

import math
import random
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from .batches import ROWS

KINDS = ("email", "ip", "card", "phone", "account", "secret")
LONGEST_TOKENS, LONGEST_CHARS = 20, 100
SPANS = "array<struct<kind: string, start: int, stop: int, base: boolean>>"
_SPANS_ARROW = pa.list_(pa.struct(
    [("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32()), ("base", pa.bool_())]))

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?+[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ANCHOR = re.compile(r"[0-9@]|[(\[]at[)\]]")
_UNBROKEN = re.compile(r"[\w/+=-]+")
_LONG_RUN = re.compile(rf"(?<![\w/+=-])[\w/+=-]{{{LONGEST_CHARS + 1},}}+")
_TOKEN = re.compile(r"[^\W_]+|\s+|.", re.DOTALL)


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of a payment card number."""
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, place of the kind in KINDS, stop)`` of every match of the fixed patterns, in order."""
    found, done = [], 0
    at = text.find("@")
    while at >= 0:
        # Neither side of an address can hold an @, so each @ is looked at once.
        size = at - done - len(text[done:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if size else None
        done = domain.end() if domain else at + 1
        if domain:
            found.append((at - size, 0, done))
        at = text.find("@", done)
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= sum(map(str.isdigit, m[0])) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


_SIGNS = {
    "secret": re.compile(r"(?i)(?:token|secret|password|passwd|api[ _-]?key|access[ _-]?key|credential)s?[\"']?\s*(?:[:=]|is)?\s*[\"']?$"),
    "phone": re.compile(r"(?i)\b(?:tel|phone|telephone|mobile|fax|call)\b.{0,4}$"),
    "card": re.compile(r"(?i)\b(?:card|visa|mastercard)\b.{0,12}$"),
    "account": re.compile(r"(?i)\b(?:iban|account)\b.{0,6}$"),
}
_SHAPES = [re.compile(p) for p in (
    r"[\w.%+-]+@[\w-]+(?:\.[\w-]+)+", r"[\w.%+-]+\s?[(\[]at[)\]]\s?[\w-]+(?:(?:\.|\s?[(\[]dot[)\]]\s?)[\w-]+)+",
    r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}", r"[0-9]+(?:[ -][0-9]+)*", r"\+?[0-9]*\s?\([0-9]{2,5}\)\s?[0-9]{3,}(?:[ -][0-9]{2,})*",
    r"\+[0-9][0-9 ().-]*[0-9]", r"[0-9]{3}-[0-9]{3}-[0-9]{4}", r"0[0-9]{1,4}[ /-][0-9]{5,9}",
    r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{1,4}){3,8}", r"[0-9a-f]{32,}|[0-9A-F]{32,}", r"[A-Za-z0-9_/+=-]{20,}")]
FEATURES = 1 + len(_SHAPES) + len(_SIGNS) + 13


def _valid_account(s: str) -> bool:
    s = s.replace(" ", "")
    return s.isascii() and s.isalnum() and 15 <= len(s) <= 34 and int("".join(str(int(c, 36)) for c in s[4:] + s[:4])) % 97 == 1


def _features(text: str, start: int, stop: int, signs: list[bool]) -> list[float]:
    """What a segment looks like as a whole, and what stands beside it."""
    s = text[start:stop]
    shapes = [p.fullmatch(s) is not None for p in _SHAPES]
    digits = "".join(filter("0123456789".__contains__, s))
    before, after = text[start - 1:start], text[stop:stop + 1]
    inner = text[stop + 1:stop + 2].isalnum()
    n = len(digits)
    return [1, *shapes, *signs, shapes[2] and all(int(p) < 256 for p in s.split(".")),
            shapes[3] and 12 <= n <= 19 and passes_luhn(digits), shapes[3] and 12 <= n <= 19, 9 <= n <= 15, n < 7,
            shapes[8] and _valid_account(s), before.isalnum(), before != "" and before in "+@.-_/(#$", after.isalnum(),
            after != "" and after in "@._-/:," and inner, not s[0].isalnum() and s[0] not in "+(", not s[-1].isalnum(),
            any(c.isspace() for c in s)]


def _segments(text: str, start: int, stop: int):
    """Tokens' bounds in a stretch of text, and the candidate segments ``(first token, last token + 1)`` with features."""
    tokens = [(m.start(), m.end()) for m in _TOKEN.finditer(text, start, stop)]
    anchored = np.zeros(len(tokens) + 1, dtype=np.int64)
    begins = np.array([a for a, _ in tokens])
    for m in _ANCHOR.finditer(text, start, stop):
        anchored[np.searchsorted(begins, m.start(), side="right")] = 1
    seen = np.cumsum(anchored).tolist()
    spaces = [text[a].isspace() for a, _ in tokens]
    pieces, rows = [], []
    for i, (a, _) in enumerate(tokens):
        if spaces[i] or seen[min(i + LONGEST_TOKENS, len(tokens))] == seen[i]:
            continue
        near = text[max(0, a - 24):a]
        signs = [p.search(near) is not None for p in _SIGNS.values()]
        for j in range(i + 1, min(i + LONGEST_TOKENS, len(tokens)) + 1):
            b = tokens[j - 1][1]
            # A key may be longer than any entity that has spaces.
            if text[tokens[j - 1][0]] == "\n" or b - a > LONGEST_CHARS and not _UNBROKEN.fullmatch(text, a, b):
                break
            if seen[j] > seen[i] and not spaces[j - 1]:
                pieces.append((i, j))
                rows.append(_features(text, a, b, signs))
    return tokens, pieces, np.array(rows, dtype=np.float64).reshape(-1, FEATURES)


def _decode(count: int, pieces: list[tuple[int, int]], scores: np.ndarray) -> list[tuple[int, int, int]]:
    """The segmentation of highest score, as ``(first, last + 1, kind)``; tokens outside segments score 0."""
    kinds = scores.argmax(axis=1).tolist()
    tops = scores.max(axis=1).tolist()
    ending: dict[int, list[int]] = {}
    for c, (_, j) in enumerate(pieces):
        if tops[c] > 0:
            ending.setdefault(j, []).append(c)
    best, back = [0.0] * (count + 1), [-1] * (count + 1)
    for j in range(1, count + 1):
        best[j] = best[j - 1]
        for c in ending.get(j, ()):
            total = best[pieces[c][0]] + tops[c]
            if total > best[j]:
                best[j], back[j] = total, c
    out, j = [], count
    while j > 0:
        if back[j] < 0:
            j -= 1
        else:
            out.append((*pieces[back[j]], kinds[back[j]]))
            j = pieces[back[j]][0]
    return out[::-1]


def _chances(count: int, pieces: list[tuple[int, int]], scores: np.ndarray) -> np.ndarray:
    """Probability of every candidate segment and kind over all segmentations."""
    if not pieces:
        return scores
    total = np.logaddexp.reduce(scores, axis=1).tolist()
    ending: dict[int, list[int]] = {}
    starting: dict[int, list[int]] = {}
    for c, (i, j) in enumerate(pieces):
        ending.setdefault(j, []).append(c)
        starting.setdefault(i, []).append(c)

    def add(values: list[float]) -> float:
        top = max(values)
        return top + math.log(sum(math.exp(v - top) for v in values))

    left, right = [0.0] * (count + 1), [0.0] * (count + 1)
    for j in range(1, count + 1):
        left[j] = add([left[j - 1], *(left[pieces[c][0]] + total[c] for c in ending.get(j, ()))])
    for i in range(count - 1, -1, -1):
        right[i] = add([right[i + 1], *(right[pieces[c][1]] + total[c] for c in starting.get(i, ()))])
    around = np.array([left[i] + right[j] - left[count] for i, j in pieces])
    return np.exp(scores + around[:, None])


def made_up_examples(count: int, seed: int = 7) -> list[tuple[str, list[tuple[int, int, int]]]]:
    """Invented lines with known entities, and with numbers that are none."""
    rng = random.Random(seed)
    digits = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    word = lambda: "".join(rng.choice("abcdefghilmnoprstuvé") for _ in range(rng.randint(2, 9)))

    def card() -> str:
        body = digits(15)
        number = next(body + d for d in "0123456789" if passes_luhn(body + d))
        return rng.choice(["", " ", "-"]).join(number[i:i + 4] for i in range(0, 16, 4))

    def account() -> str:
        land, body = rng.choice(["DE", "FR", "ES", "NL"]), digits(18)
        check = 98 - int(body + "".join(str(int(c, 36)) for c in land) + "00") % 97
        number = f"{land}{check:02d}{body}"
        return rng.choice(["", " "]).join(number[i:i + 4] for i in range(0, 22, 4))

    def email() -> str:
        at, dot = rng.choice([("@", "."), ("@", "."), (" [at] ", " [dot] "), ("(at)", ".")])
        return f"{word()}{rng.choice(['', '.' + word(), digits(2), '.' + digits(2)])}{at}{word()}{rng.choice(['', digits(1)])}{dot}{rng.choice(['com', 'org', 'de'])}"

    def phone() -> str:
        return rng.choice([f"+{digits(1)} ({digits(3)}) {digits(3)}-{digits(4)}", f"({digits(3)}) {digits(3)}-{digits(4)}",
                           f"+{digits(2)} {digits(3)} {digits(7)}", f"{digits(3)}-{digits(3)}-{digits(4)}",
                           f"0{digits(2)} {digits(7)}", f"0{digits(3)}/{digits(6)}"])

    entities = {0: email, 1: lambda: ".".join(str(rng.randint(0, 255)) for _ in range(4)), 2: card, 3: phone, 4: account,
                5: lambda: rng.choice(["".join(rng.choice("0123456789abcdef") for _ in range(rng.choice([32, 40, 64]))),
                                       "".join(rng.choice("ABCDEFGHKLMabcdefghk0123456789") for _ in range(rng.randint(20, 44)))])}
    leads = {2: ["card: ", "visa "], 3: ["tel ", "phone: "], 4: ["IBAN ", "account "]}
    secret_leads = ['token = "', "api_key=", "password: ", "secret is ", "TOKEN = \""]
    plain = [lambda: str(rng.randint(1900, 2030)), lambda: f"{digits(2)}.{digits(2)}", lambda: f"v{digits(1)}.{digits(1)}.{digits(2)}",
             lambda: f"20{digits(2)}-{digits(2)}-{digits(2)}", lambda: f"{digits(2)}.{digits(2)}.20{digits(2)}", lambda: f"{digits(2)}:{digits(2)}",
             lambda: f"{digits(1)},{digits(3)},{digits(3)}", lambda: digits(rng.randint(1, 9)), lambda: f"pp. {digits(2)}-{digits(3)}",
             lambda: "@" + word(), lambda: "#" + digits(6), lambda: f"{digits(2)}%", lambda: f"{digits(1)}.{digits(1)}.",
             lambda: f"{digits(2)}.{rng.randint(256, 999)}.{digits(1)}.{digits(2)}", lambda: word() + digits(2),
             lambda: next(d for d in iter(lambda: digits(16), "") if not passes_luhn(d)),
             lambda: "commit " + "".join(rng.choice("0123456789abcdef") for _ in range(40)), lambda: f"$ {digits(3)}.{digits(2)}",
             lambda: f"{digits(2)} {word()} {digits(3)}", lambda: f"{digits(3)} {digits(3)}", lambda: f"version {digits(1)}. {digits(2)}"]
    out = []
    for _ in range(count):
        text, spans = "", []
        for _ in range(rng.randint(1, 3)):
            text += " ".join(word() for _ in range(rng.randint(1, 4))) + " "
            kind = rng.choice([*entities, None, None, None, None])
            if kind is None:
                text += rng.choice(plain)()
            else:
                text += rng.choice(secret_leads if kind == 5 else ["", "", *leads.get(kind, [])])
                value = entities[kind]()
                spans.append((len(text), len(text) + len(value), kind))
                text += value
            text += rng.choice([" ", " ", ". ", ", ", "!! ", "### ", '" ', ") "])
        out.append((text + word(), spans))
    return out


@lru_cache(maxsize=4)
def train_field(examples: int = 400, rounds: int = 25, rate: float = 0.7, decay: float = 1e-3) -> np.ndarray:
    """Weights ``FEATURES x KINDS`` that maximise the likelihood of made-up examples."""
    data = []
    for text, spans in made_up_examples(examples):
        tokens, pieces, x = _segments(text, 0, len(text))
        where = {(tokens[i][0], tokens[j - 1][1]): c for c, (i, j) in enumerate(pieces)}
        gold = np.zeros((len(pieces), len(KINDS)))
        for start, stop, kind in spans:
            if (start, stop) in where:
                gold[where[start, stop], kind] = 1
        data.append((len(tokens), pieces, x, gold))
    weights, size = np.full((FEATURES, len(KINDS)), 0.0), np.full((FEATURES, len(KINDS)), 1e-6)
    weights[0] = -4
    for _ in range(rounds):
        slope = -decay * weights
        for count, pieces, x, gold in data:
            slope += x.T @ (gold - _chances(count, pieces, x @ weights)) / len(data)
        size = 0.9 * size + 0.1 * slope**2
        weights += rate * slope / np.sqrt(size)
        rate *= 0.92
    return weights


def _stretches(text: str):
    """Parts of a text that reach as far as an entity around any anchor can, and to the ends of a long key."""
    start = stop = -1
    runs = _LONG_RUN.finditer(text)
    run = next(runs, None)
    for m in _ANCHOR.finditer(text):
        low, high = m.start() - LONGEST_CHARS, m.end() + LONGEST_CHARS
        while run and run.end() <= m.start():
            run = next(runs, None)
        if run and run.start() <= m.start():
            low, high = min(low, run.start()), max(high, run.end())
        if low > stop:
            if stop >= 0:
                yield start, min(stop, len(text))
            start = max(0, low)
        stop = max(stop, high)
    if stop >= 0:
        yield start, min(stop, len(text))


def personal_spans(text: str | None, weights: np.ndarray) -> list[dict]:
    """Pattern matches, and the field's entities that overlap none of them or are keys around them, by start and kind."""
    text = text or ""
    base = base_spans(text)
    spans = [(a, k, b, True) for a, k, b in base]
    for start, stop in _stretches(text):
        tokens, pieces, x = _segments(text, start, stop)
        for i, j, kind in _decode(len(tokens), pieces, x @ weights) if pieces else ():
            a, b = tokens[i][0], tokens[j - 1][1]
            # Digits within a key can look like a card; the rest of the key is secret all the same.
            around = KINDS[kind] == "secret"
            if not any(a < v and u < b and not (around and a <= u and v <= b and v - u < b - a) for u, _, v in base):
                spans.append((a, kind, b, False))
    return [{"kind": KINDS[k], "start": a, "stop": b, "base": f} for a, k, b, f in sorted(spans)]


def personal_data(text: Column | str) -> Column:
    """Spans of personal data in a text column, in code points; null and empty texts have none."""
    weights = train_field()

    @F.arrow_udf(SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        return pa.array([personal_spans(t, weights) for at in range(0, len(texts), ROWS)
                         for t in texts.slice(at, ROWS).to_pylist()], _SPANS_ARROW)
    return spans(text)


def masked(text: str, spans: list[dict]) -> str:
    """The text with each run of overlapping spans replaced by its first kind, such as ``<EMAIL>``."""
    out, done = [], 0
    for span in spans:
        if span["start"] >= done:
            out += [text[done:span["start"]], f"<{span['kind'].upper()}>"]
        done = max(done, span["stop"])
    return "".join(out) + text[done:]


def without_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` masked and ``n_chars``, if there, counted anew.

    Null texts stay null.  Rows, their order of columns and all other columns stay.
    """
    weights = train_field()

    @F.arrow_udf(StringType())
    def mask(texts: pa.Array) -> pa.Array:
        return pa.array([t if t is None else masked(t, personal_spans(t, weights)) for at in range(0, len(texts), ROWS)
                         for t in texts.slice(at, ROWS).to_pylist()], pa.string())
    out = docs.withColumn("text", mask("text"))
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: how much of each kind, and where."""
    found = (spark.read.parquet(f"{tables_dir}/documents.parquet")
             .select("doc_id", personal_data("text").alias("spans")))
    base = F.filter("spans", lambda s: s["base"])
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS[:4]), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
