"""Secrets left in texts: passwords, access keys, tokens, digests.

A text is searched once for all keywords by an Aho-Corasick automaton, and a
regular expression is tried only where a keyword starts. Tokens that carry
their own checksum are reported only when it holds. Long hexadecimal runs
have no keyword and are found by their character class. All patterns are
ASCII, so the work is done on UTF-8 bytes; spans are given in code points,
end exclusive.
"""

from __future__ import annotations

import re
import zlib
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from pagewright.llm.staging import whole_texts

# Kinds in the order in which spans with the same start are listed.
BASE_KINDS = ("assign", "access", "hex")
CHECKED_KINDS = ("code_host", "package_host")

BASE62 = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def _long_value(found: re.Match) -> bool:
    return len(found[2]) >= 6


def _long_key(found: re.Match) -> bool:
    return len(found[0]) >= 20


def base62_crc32(payload: bytes) -> bytes:
    """CRC-32 of ``payload`` as six base-62 digits, the checksum these tokens end with."""
    value, digits = zlib.crc32(payload), bytearray()
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits.append(BASE62[digit])
    return bytes(digits[::-1])


def _checksum_holds(found: re.Match) -> bool:
    return base62_crc32(found[1]) == found[2]


# kind: (keywords in lower case, pattern tried where one starts, test of the match)
RULES = {
    "assign": (("password", "passwd", "secret", "token", "apikey", "api_key"),
               re.compile(rb"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
               _long_value),
    "access": (("akia",), re.compile(rb"AKIA[A-Z0-9]+"), _long_key),
    "code_host": (("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
                  re.compile(rb"gh[pousr]_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])"), _checksum_holds),
    "package_host": (("npm_",), re.compile(rb"npm_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])"), _checksum_holds),
}
HEX_RUN = re.compile(rb"[0-9a-f]{24,}")


@cache
def _keywords() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, (words, _, _) in RULES.items():
        for word in words:
            automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def find_secrets(text: bytes) -> list[tuple[str, int, int]]:
    """(kind, start, end) in bytes, by start and then kind as listed.

    Per kind, matches are leftmost and do not overlap; a match that fails its
    test still uses up its characters.
    """
    # Latin-1 keeps one character per byte, so automaton positions are byte positions.
    hits = sorted((end - size + 1, kind) for end, (kind, size) in _keywords().iter(text.lower().decode("latin-1")))
    spans, free = [], dict.fromkeys(RULES, 0)
    for start, kind in hits:
        if start < free[kind]:
            continue
        _, pattern, holds = RULES[kind]
        if found := pattern.match(text, start):
            free[kind] = found.end()
            if holds(found):
                spans.append((kind, start, found.end()))
    spans += [("hex", *found.span()) for found in HEX_RUN.finditer(text)]
    order = (*BASE_KINDS, *CHECKED_KINDS)
    return sorted(spans, key=lambda s: (s[1], order.index(s[0])))


def in_code_points(text: bytes, spans: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """The same spans with positions counted in code points."""
    if not spans or text.isascii():
        return spans
    at, seen, points = 0, 0, {}
    for position in sorted({p for _, start, end in spans for p in (start, end)}):
        seen += len(text[at:position].decode("utf-8", "replace"))
        at = position
        points[position] = seen
    return [(kind, points[start], points[end]) for kind, start, end in spans]


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def _secrets(texts: pa.Array) -> pa.Array:
    out = []
    for text in texts:
        text = text.as_py() or b""
        out.append([{"kind": k, "start": s, "end": e} for k, s, e in in_code_points(text, find_secrets(text))])
    return pa.array(out, SPANS)


def scan_secrets(docs: DataFrame, text_col: str = "text", out_col: str = "secrets") -> DataFrame:
    """Add the secrets of each text as an array of (kind, start, end).

    A null or empty text has an empty array. All other rows and columns stay
    as they are; a column already called ``out_col`` is replaced.
    """
    find = arrow_udf(_secrets, "array<struct<kind: string, start: bigint, end: bigint>>")
    return whole_texts(docs).withColumn(out_col, find(F.col(text_col).cast("binary")))
