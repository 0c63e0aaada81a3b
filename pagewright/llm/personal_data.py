"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Strict patterns find the usual forms. A semi-Markov conditional random field
finds other forms: it scores whole spans of up to ``LONGEST`` chunks (runs
without white space) by features of the entire span, and dynamic programming
chooses boundaries and types of a stretch of chunks together. Only chunks with
a digit or an ``@`` can be part of an entity, so only stretches of such chunks
are scored. Patterns are ASCII and work on UTF-8 bytes; spans are given in code
points, end exclusive.
"""

from __future__ import annotations

import re
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from pagewright.llm.secrets import in_code_points
from pagewright.llm.staging import whole_texts

KINDS = ("email", "ip", "card", "phone")
#: Chunks in an entity at most.
LONGEST = 5

# Patterns start where a run of digits starts, so long runs are read once.
DOMAIN = re.compile(rb"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
LOCAL = re.compile(rb"[A-Za-z0-9._%+-]")
IP = re.compile(rb"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(rb"(?<![0-9])[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(rb"\+[0-9][\x20().0-9-]+[0-9]")
SIGN = re.compile(rb"[0-9@]+")
SPACE = re.compile(rb"[\x20\t-\r]")
#: Bytes of a chunk that is scored as it is; longer ones are scored in parts.
LONG = 100
PART = re.compile(rb"[A-Za-z0-9@._%+()-]+")
NUMBER = re.compile(rb"[0-9+(][0-9+().-]*")

Span = tuple[str, int, int]


def digits(text: bytes) -> bytes:
    """The digits of a text."""
    return bytes(c for c in text if 48 <= c <= 57)


def luhn(number: bytes) -> bool:
    """Whether the last digit checks the others."""
    odd, even = number[::-2], number[-2::-2]
    return (sum(c - 48 for c in odd) + sum(sum(divmod(2 * (c - 48), 10)) for c in even)) % 10 == 0


def emails(text: bytes) -> list[Span]:
    """Addresses, found from their @ so that long words cost nothing."""
    found, free, at = [], 0, text.find(b"@")
    while at >= 0:
        start = at
        while start > free and LOCAL.match(text, start - 1):
            start -= 1
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            free = domain.end()
            found.append(("email", start, free))
        at = text.find(b"@", domain.end() if domain else at + 1)
        free = max(free, 0)
    return found


def by_pattern(text: bytes) -> list[Span]:
    """Spans of the strict patterns, by start and then kind; bytes, end exclusive."""
    spans = emails(text)
    spans += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip(b"0")) <= 3 and int(p.lstrip(b"0") or b"0") <= 255 for p in m.groups())]
    for found in CARD.finditer(text):
        number = digits(found[0]) if found.end() - found.start() <= 40 else b""
        if 14 <= len(number) <= 19 and luhn(number):
            spans.append(("card", *found.span()))
    if b"+" in text:
        spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 10 <= len(digits(m[0])) <= 15]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


# ---- semi-Markov conditional random field ----

def features(span: bytes) -> list[int]:
    """Numbers of the features that hold for a whole span."""
    number = digits(span)
    parts = re.split(rb"[^0-9]+", span.strip(b"()+ .-"))
    tests = (
        True, b"@" in span, re.search(rb"@.+\.[A-Za-z]{2,}", span), re.search(rb"[A-Za-z]", span), span.startswith(b"+"),
        span.startswith((b"(", b"+", b"00")), b"-" in span, b"." in span, b" " in span, b"(" in span,
        re.fullmatch(rb"[0-9 .()+-]+", span), len(number) < 7, 7 <= len(number) <= 9, 10 <= len(number) <= 12,
        13 <= len(number) <= 19, len(number) > 19, 14 <= len(number) <= 19 and luhn(number),
        len(parts) == 4 and all(p and int(p[:4]) <= 255 for p in parts), all(len(p) == 4 for p in parts) and len(parts) == 4,
        len(parts) >= 3 and len(parts[-1]) == 4 and len(parts[-2]) == 3, re.fullmatch(rb"[0-9a-f]{16,}", span),
        re.search(rb"[:/=$%#\"']", span), len(parts) == 1)
    return [i for i, holds in enumerate(tests) if holds]


N_FEATURES = 23


class SpanField:
    """Weights of every feature for each kind; a chunk outside all entities scores 0."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights

    def _scores(self, chunks: list[bytes]) -> dict[tuple[int, int], np.ndarray]:
        return {(i, j): self.weights[:, features(b" ".join(chunks[i:j]))].sum(axis=1)
                for i in range(len(chunks)) for j in range(i + 1, min(i + LONGEST, len(chunks)) + 1)}

    def best(self, chunks: list[bytes]) -> list[tuple[int, int, int]]:
        """(kind, first chunk, end chunk) of the segmentation with the highest score."""
        scores, best, back = self._scores(chunks), [0.0], [None]
        for j in range(1, len(chunks) + 1):
            options = [(best[j - 1], None)]
            for i in range(max(0, j - LONGEST), j):
                kind = int(scores[i, j].argmax())
                options.append((best[i] + scores[i, j][kind], (kind, i, j)))
            value, segment = max(options, key=lambda o: o[0])
            best.append(value), back.append(segment)
        found, j = [], len(chunks)
        while j:
            if back[j]:
                found.append(back[j])
            j = back[j][1] if back[j] else j - 1
        return found[::-1]

    def gradient(self, chunks: list[bytes], gold: set[tuple[int, int, int]]) -> np.ndarray:
        """Of the log-probability of the gold entities, by forward and backward sums."""
        scores, n = self._scores(chunks), len(chunks)
        ahead, after = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
        ahead[0] = after[n] = 0
        for j in range(1, n + 1):
            ahead[j] = np.logaddexp.reduce([ahead[j - 1], *(x for i in range(max(0, j - LONGEST), j) for x in ahead[i] + scores[i, j])])
        for i in range(n - 1, -1, -1):
            after[i] = np.logaddexp.reduce([after[i + 1], *(x for j in range(i + 1, min(i + LONGEST, n) + 1) for x in after[j] + scores[i, j])])
        out = np.zeros_like(self.weights)
        for (i, j), score in scores.items():
            seen = np.array([(kind, i, j) in gold for kind in range(len(KINDS))], float)
            out[:, features(b" ".join(chunks[i:j]))] += (seen - np.exp(ahead[i] + score + after[j] - ahead[n]))[:, None]
        return out


def example(rng: Random) -> tuple[list[bytes], set[tuple[int, int, int]]]:
    """A made-up stretch of chunks and the entities in it."""
    d = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    word = lambda: "".join(rng.choice("abcdefghilmnoprstu") for _ in range(rng.randint(2, 8)))

    def card() -> str:
        number = d(15)
        number += next(c for c in "0123456789" if luhn((number + c).encode()))
        return rng.choice((number, " ".join(number[i:i + 4] for i in range(0, 16, 4)), "-".join(number[i:i + 4] for i in range(0, 16, 4)), ".".join(number[i:i + 4] for i in range(0, 16, 4))))

    makers = {
        0: lambda: f"{word()}.{d(2)}@{word()}.{rng.choice(('com', 'org', 'net'))}",
        1: lambda: ".".join(str(rng.randint(0, 255)) for _ in range(4)),
        2: card,
        3: lambda: rng.choice(("+1 ({}) {}-{}", "({}) {}-{}", "{}-{}-{}", "{}.{}.{}", "001 {} {} {}", "{} {} {}")).format(d(3), d(3), d(4)),
    }
    others = (lambda: d(rng.randint(1, 6)), lambda: f"{d(1)}.{d(1)}", lambda: f"{word()}{d(2)}", lambda: f"{d(4)}-{d(2)}-{d(2)}",
              lambda: "".join(rng.choice("0123456789abcdef") for _ in range(40)), lambda: f"${d(3)}.{d(2)}", lambda: f"{d(2)}:{d(2)}",
              lambda: f"{d(1)}.{d(1)}.{d(2)}", lambda: d(13), lambda: d(24), lambda: f"@{word()}")
    chunks, gold = [], set()
    for _ in range(rng.randint(1, 3)):
        if rng.random() < 0.5:
            kind = rng.randrange(len(KINDS))
            new = makers[kind]().encode().split()
            gold.add((kind, len(chunks), len(chunks) + len(new)))
        else:
            new = [rng.choice(others)().encode()]
        chunks += new
    return chunks, gold


def train(examples: int = 4000, seed: int = 2) -> SpanField:
    """A field fitted to made-up examples by stochastic gradient ascent; takes seconds."""
    rng, field = Random(seed), SpanField(np.zeros((len(KINDS), N_FEATURES)))
    total = np.full_like(field.weights, 1e-6)
    for _ in range(examples):
        step = field.gradient(*example(rng)) - 1e-3 * field.weights
        total += step ** 2
        field.weights += 0.5 * step / np.sqrt(total)
    return field


def stretches(text: bytes) -> list[list[tuple[int, int]]]:
    """Chunks with a digit or @, as (start, end), grouped where one blank parts them."""
    found, end = [], -1
    for sign in SIGN.finditer(text):
        if sign.start() < end:
            continue
        start = sign.start()
        while start > max(end, 0) and not SPACE.match(text, start - 1):
            start -= 1
        gap = SPACE.search(text, sign.end())
        near = found and start == end + 1 and text[end:start] == b" "
        end = gap.start() if gap else len(text)
        if near:
            found[-1].append((start, end))
        else:
            found.append([(start, end)])
    return found


def parts(text: bytes, start: int, end: int) -> list[tuple[int, int]]:
    """The chunk itself, or of a long one the parts that can be an entity or begin or end one.

    These are runs of the characters that entities consist of. Of a run that is
    long itself only the numbers count: addresses of any length are found by
    pattern, and the other kinds have at least four digits.
    """
    if end - start <= LONG:
        return [(start, end)]
    found = []
    for part in PART.finditer(text, start, end):
        if part.end() - part.start() > LONG:
            found += [n.span() for n in NUMBER.finditer(text, *part.span())
                      if len(digits(n[0])) >= 4 or n.start() == start or n.end() == end]
        elif SIGN.search(part[0]):
            found.append(part.span())
    return found


def find_personal_data(text: bytes, field: SpanField) -> tuple[list[Span], list[Span]]:
    """Spans of the patterns, and those that the field adds beside them."""
    base = by_pattern(text)
    added, at = [], 0
    for chunks in stretches(text):
        # Chunks that a pattern has explained are settled. They part the stretch, as does all that is not scored.
        runs: list[list[tuple[int, int]]] = []
        for start, end in (part for chunk in chunks for part in parts(text, *chunk)):
            while at < len(base) and base[at][2] <= start:
                at += 1
            if at < len(base) and base[at][1] < end:
                continue
            if runs and text[runs[-1][-1][1]:start] == b" ":
                runs[-1].append((start, end))
            else:
                runs.append([(start, end)])
        for run in runs:
            for kind, i, j in field.best([text[s:e].strip(b".,;:!?#*$%&\"'") for s, e in run]):
                start, end = run[i][0], run[j - 1][1]
                whole = text[start:end]
                start += len(whole) - len(whole.lstrip(b".,;:!?#*$%&\"'"))
                end -= len(whole) - len(whole.rstrip(b".,;:!?#*$%&\"'"))
                added.append((KINDS[kind], start, end))
    return base, added


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def scan_personal_data(docs: DataFrame, field: SpanField, text_col: str = "text") -> DataFrame:
    """Add ``base_spans``, ``spans`` and ``redacted`` to every row, replacing such columns.

    ``spans`` holds the base spans and those of the field, by start and kind;
    ``redacted`` is the text with every span replaced by its kind in square
    brackets. A null text counts as empty, but stays null when redacted.
    """

    def scan(texts: pa.Array) -> pa.Array:
        bases, alls, clean = [], [], []
        for text in texts:
            text = text.as_py()
            if not text:
                bases.append([]), alls.append([]), clean.append(text)
                continue
            base, added = find_personal_data(text, field)
            spans = sorted(base + added, key=lambda s: (s[1], KINDS.index(s[0])))
            parts, at = [], 0
            for kind, start, end in spans:
                if start >= at:
                    parts += [text[at:start], b"[%s]" % kind.encode()]
                at = max(at, end)
            clean.append(b"".join([*parts, text[at:]]) if spans else text)
            for out, some in ((bases, base), (alls, spans)):
                out.append([{"kind": k, "start": s, "end": e} for k, s, e in in_code_points(text, some)])
        return pa.StructArray.from_arrays([pa.array(bases, SPANS), pa.array(alls, SPANS), pa.array(clean, pa.binary()).cast(pa.string())],
                                          names=["base_spans", "spans", "redacted"])

    span = "array<struct<kind: string, start: bigint, end: bigint>>"
    scanned = whole_texts(docs).withColumn("_s", arrow_udf(scan, f"base_spans {span}, spans {span}, redacted string")(F.col(text_col).cast("binary")))
    return scanned.withColumns({name: F.col(f"_s.{name}") for name in ("base_spans", "spans", "redacted")}).drop("_s")
