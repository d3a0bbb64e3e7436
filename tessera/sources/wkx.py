"""Well-known text and binary codecs for one value at a time.

These are the small per-row helpers behind the bulk layer import and export
in :mod:`tessera.sources.layers`, which run them inside Arrow-batched map
functions on the executors.  A parsed shape is a plain tuple::

    (geom_type, srid_or_None, has_z, num_parts, parts, nesting)

where ``parts`` lists the leaf members depth-first as ``(top, type, rings)``:
``top`` is the index of the top-level member the leaf belongs to, ``type`` is
Point, LineString or Polygon, and ``rings`` is a list of vertex lists (one for
points and lines, shell first for polygons; empty for an empty member).
``nesting`` is ``[type, members]``, where ``members`` lists the nestings of a
collection's members and counts those of a multi-shape; each leaf of it takes
the next entry of ``parts``.
Vertices are ``(x, y, z)`` with ``z`` None when absent.
"""

from __future__ import annotations

import math
import re
import struct
from itertools import islice

import numpy as np

TYPES = ["Point", "LineString", "Polygon", "MultiPoint", "MultiLineString", "MultiPolygon", "GeometryCollection"]
_KEYWORDS = {t.upper(): t for t in TYPES}
_TOKEN = re.compile(r"\s*([A-Za-z]+|[()]|,|[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
                    r"|[+-]?(?i:nan|infinity|inf))")
_NUMBER = re.compile(r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$|^[+-]?(?i:nan|infinity)$")


class ParseError(ValueError):
    pass


def _tokens(text: str) -> list[str]:
    out, pos = [], 0
    text = text.strip()
    while pos < len(text):
        m = _TOKEN.match(text, pos)
        if not m:
            raise ParseError("unexpected character")
        out.append(m.group(1))
        pos = m.end()
        if m.group(1) not in "()," and pos < len(text) and not (text[pos].isspace() or text[pos] in "(),"):
            raise ParseError("no separator")
        while pos < len(text) and text[pos].isspace():
            pos += 1
    return out


class _Reader:
    def __init__(self, tokens):
        self.t, self.i = tokens, 0

    def peek(self):
        return self.t[self.i] if self.i < len(self.t) else None

    def take(self, expected=None):
        tok = self.peek()
        if tok is None or (expected is not None and tok != expected):
            raise ParseError(f"expected {expected}")
        self.i += 1
        return tok

    def is_empty(self):
        if self.peek() is not None and self.peek().upper() == "EMPTY":
            self.i += 1
            return True
        return False

    def number(self):
        tok = self.take()
        if not _NUMBER.match(tok):
            raise ParseError("bad number")
        return float(tok)

    def coord(self):
        vals = [self.number()]
        while self.peek() not in (",", ")", None):
            vals.append(self.number())
        if len(vals) < 2 or len(vals) > 4:
            raise ParseError("bad coordinate")
        return (vals[0], vals[1], vals[2] if len(vals) >= 3 else None)

    def coords(self):
        if self.is_empty():
            return []
        self.take("(")
        pts = [self.coord()]
        while self.peek() == ",":
            self.take(",")
            pts.append(self.coord())
        self.take(")")
        return pts


def _check_line(pts):
    if len(pts) == 1:
        raise ParseError("line with one point")


def _check_ring(pts):
    if not pts:
        return
    if len(pts) < 4:
        raise ParseError("ring with fewer than four points")
    if not (pts[0][0] == pts[-1][0] and pts[0][1] == pts[-1][1]):
        raise ParseError("ring not closed")


def _polygon_rings(r: _Reader):
    if r.is_empty():
        return []
    r.take("(")
    rings = [r.coords()]
    while r.peek() == ",":
        r.take(",")
        rings.append(r.coords())
    r.take(")")
    for ring in rings:
        _check_ring(ring)
    if rings and not rings[0]:
        return []
    return rings


def _read(r: _Reader, top: int, out: list) -> list:
    """Append the leaves of the next shape to ``out`` and return its nesting."""
    members = 1
    kw = r.take().upper()
    gtype = _KEYWORDS.get(kw)
    if gtype is None:
        raise ParseError("unknown type")
    if r.peek() is not None and r.peek().upper() in ("Z", "M", "ZM"):
        r.take()
    if gtype == "Point":
        pts = r.coords()
        if len(pts) > 1:
            raise ParseError("point with several coordinates")
        out.append((top, "Point", [pts] if pts else []))
    elif gtype == "LineString":
        pts = r.coords()
        _check_line(pts)
        out.append((top, "LineString", [pts] if pts else []))
    elif gtype == "Polygon":
        out.append((top, "Polygon", _polygon_rings(r)))
    else:
        nested = []
        if r.is_empty():
            return [gtype, nested if gtype == "GeometryCollection" else 0]
        r.take("(")
        k = 0
        while True:
            if gtype == "MultiPoint":
                if r.peek() == "(":
                    pts = r.coords()
                elif r.peek() is not None and r.peek().upper() == "EMPTY":
                    r.take()
                    pts = []
                else:
                    pts = [r.coord()]
                out.append((k, "Point", [pts] if pts else []))
            elif gtype == "MultiLineString":
                pts = r.coords()
                _check_line(pts)
                out.append((k, "LineString", [pts] if pts else []))
            elif gtype == "MultiPolygon":
                out.append((k, "Polygon", _polygon_rings(r)))
            else:
                inner = []
                nested.append(_read(r, k, inner))
                out.extend((k, t, rg) for _, t, rg in inner)
            k += 1
            if r.peek() == ",":
                r.take(",")
                continue
            r.take(")")
            break
        members = nested if gtype == "GeometryCollection" else k
    return [gtype, members]


def _parsed(srid, parts, nesting):
    gtype, members = nesting
    if gtype in ("Point", "LineString", "Polygon") and not parts[0][2]:
        parts, members = [], 0
    has_z = any(v[2] is not None for _, _, rings in parts for ring in rings for v in ring)
    empty = not any(ring for _, _, rings in parts for ring in rings)
    return gtype, srid, has_z, 0 if empty else members if isinstance(members, int) else len(members), parts, nesting


def parse_wkt(text: str):
    """Parse well-known text; raises ParseError when it does not parse completely."""
    r = _Reader(_tokens(text))
    parts: list = []
    nesting = _read(r, 0, parts)
    if r.peek() is not None:
        raise ParseError("trailing text")
    return _parsed(None, parts, nesting)


def parse_wkb(data: bytes):
    """Parse (extended) well-known binary in either byte order."""
    buf = memoryview(bytes(data))
    pos = 0
    srid_found = [None]

    def read_geom(top, out, depth=0):
        nonlocal pos
        if pos + 5 > len(buf):
            raise ParseError("truncated")
        order = "<" if buf[pos] == 1 else ">"
        if buf[pos] not in (0, 1):
            raise ParseError("bad byte order")
        (code,) = struct.unpack_from(order + "I", buf, pos + 1)
        pos += 5
        has_z = bool(code & 0x80000000)
        has_m = bool(code & 0x40000000)
        if code & 0x20000000:
            (srid,) = struct.unpack_from(order + "i", buf, pos)
            pos += 4
            if depth == 0:
                srid_found[0] = srid
        base = code & 0x0FFFFFFF
        if base >= 1000:
            dim = base // 1000
            base %= 1000
            has_z = has_z or dim in (1, 3)
            has_m = has_m or dim in (2, 3)
        if not 1 <= base <= 7:
            raise ParseError("unknown type")
        nd = 2 + has_z + has_m

        def point():
            nonlocal pos
            vals = struct.unpack_from(order + "d" * nd, buf, pos)
            pos += 8 * nd
            return (vals[0], vals[1], vals[2] if has_z else None)

        def count():
            nonlocal pos
            (n,) = struct.unpack_from(order + "I", buf, pos)
            pos += 4
            if n > len(buf):
                raise ParseError("bad count")
            return n

        gtype, members = TYPES[base - 1], 1
        if base == 1:
            p = point()
            empty = math.isnan(p[0]) and math.isnan(p[1])
            out.append((top, "Point", [] if empty else [[p]]))
        elif base == 2:
            pts = [point() for _ in range(count())]
            _check_line(pts)
            out.append((top, "LineString", [pts] if pts else []))
        elif base == 3:
            rings = [[point() for _ in range(count())] for _ in range(count())]
            for ring in rings:
                _check_ring(ring)
            out.append((top, "Polygon", rings if rings and rings[0] else []))
        else:
            n, nested = count(), []
            for k in range(n):
                inner: list = []
                sub = read_geom(k, inner, depth + 1)
                if base != 7 and sub[0] != TYPES[base - 4]:
                    raise ParseError("wrong member type")
                nested.append(sub)
                out.extend((k, t, rg) for _, t, rg in inner)
            members = nested if base == 7 else n
        return [gtype, members]

    parts: list = []
    try:
        nesting = read_geom(0, parts)
    except struct.error as exc:
        raise ParseError("truncated") from exc
    if pos != len(buf):
        raise ParseError("trailing bytes")
    return _parsed(srid_found[0], parts, nesting)


def format_number(v: float) -> str:
    """Shortest plain decimal that reads back as ``v``; integral values without a point."""
    if math.isnan(v):
        return "NaN"
    if math.isinf(v):
        return "Infinity" if v > 0 else "-Infinity"
    if v == 0:
        return "0"
    s = np.format_float_positional(v, trim="-")
    return s


def _coords_text(pts) -> str:
    return "(" + ", ".join(f"{format_number(p[0])} {format_number(p[1])}" for p in pts) + ")"


def _member_text(gtype: str, rings) -> str:
    if not rings:
        return "EMPTY"
    if gtype == "Polygon":
        return "(" + ", ".join(_coords_text(r) for r in rings) + ")"
    return _coords_text(rings[0])


def to_wkt(nesting, parts) -> str:
    """Canonical 2-D text: upper-case keyword, ', ' separators, members parenthesised."""
    leaves = iter(parts)

    def text(gtype, members):
        if gtype in ("Point", "LineString", "Polygon"):
            _, _, rings = next(leaves, (0, gtype, []))
            body = _member_text(gtype, rings)
        elif not members:
            body = "EMPTY"
        elif gtype == "GeometryCollection":
            body = "(" + ", ".join(text(*m) for m in members) + ")"
        else:
            body = "(" + ", ".join(_member_text(t, rings) for _, t, rings in islice(leaves, members)) + ")"
        return f"{gtype.upper()} {body}"

    return text(*nesting)


def to_wkb(nesting, parts) -> bytes:
    """Big-endian 2-D WKB without SRID; an empty point is written with NaN coordinates."""
    leaves = iter(parts)

    def vertices(pts):
        return struct.pack(">I", len(pts)) + b"".join(struct.pack(">dd", p[0], p[1]) for p in pts)

    def binary(gtype, members):
        head = struct.pack(">bI", 0, TYPES.index(gtype) + 1)
        if gtype == "GeometryCollection":
            return head + struct.pack(">I", len(members)) + b"".join(binary(*m) for m in members)
        if gtype.startswith("Multi"):
            return head + struct.pack(">I", members) + b"".join(binary(gtype[5:], 1) for _ in range(members))
        _, _, rings = next(leaves, (0, gtype, []))
        if gtype == "Point":
            x, y = rings[0][0][:2] if rings else (math.nan, math.nan)
            return head + struct.pack(">dd", x, y)
        if gtype == "LineString":
            return head + vertices(rings[0] if rings else [])
        return head + struct.pack(">I", len(rings)) + b"".join(map(vertices, rings))

    return binary(*nesting)
