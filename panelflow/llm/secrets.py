"""Find credentials in texts: known formats, and strings too random to be words.

The formats are pattern searches. The rest are candidate strings (long runs of
characters that keys are made of) scored by Shannon entropy: a window slides
over the string, one character in and one out, with the entropy kept up to
date from the changed counts alone. A window above its character class's
limit marks the whole string as a secret, unless it is on the allow-list.
"""

from __future__ import annotations

import re
from math import log2

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SPANS = "array<struct<kind:string,start:int,end:int>>"
KINDS = ("assign", "access", "hex", "entropy")

ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")

WINDOW = 20
# Least entropy, in bits a character over a window, by the characters a string is made of: 99 % of random windows have
# more. For letters of one case that holds for base32, the smallest such alphabet. Words can have as much; a candidate
# needs a digit and letters, and the allow-list has the usual ways to join words and numbers.
LIMITS = {"hex": 2.88, "lower": 3.34, "mixed": 3.64}

_PIECE = r"(?:[A-Za-z]+|[0-9]+|[A-Za-z]{3,}[0-9]{1,4}|[0-9]{1,4}(?:st|nd|rd|th|d|g|k|s))"

# Strings that look random but are no secrets.
ALLOWED = re.compile(
    r"[0-9a-fA-F]{8}-(?:[0-9a-fA-F]{4}-){3}[0-9a-fA-F]{12}"  # UUIDs
    r"|(?:sha(?:1|256|384|512)|md5)[-=].*"                   # integrity digests
    r"|.*(?:example|sample|placeholder|changeme|your[-_]).*"  # documentation
    rf"|[-_/=+]*{_PIECE}(?:[-_/=+]+{_PIECE})*[-_/=+]*",       # words, numbers and paths made of them
    re.IGNORECASE)


def character_class(text: str) -> str | None:
    """The class whose limit holds for a string; None where it has no digit or no letter."""
    if not re.search(r"[0-9]", text) or not re.search(r"[A-Za-z]", text):
        return None
    if re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", text):
        return "hex"
    return "mixed" if re.search(r"[a-z]", text) and re.search(r"[A-Z]", text) else "lower"


def random_stretches(text: str, limit: float, window: int = WINDOW) -> list[tuple[int, int]]:
    """Maximal (start, end) stretches covered by windows whose entropy is at least ``limit``."""
    gain = [0.0, *(n * log2(n) for n in range(1, window + 2))]
    counts: dict[str, int] = {}
    total, found = 0.0, []
    for end, char in enumerate(text, 1):
        n = counts.get(char, 0)
        total += gain[n + 1] - gain[n]
        counts[char] = n + 1
        if end > window:
            out = text[end - window - 1]
            n = counts[out]
            total += gain[n - 1] - gain[n]
            counts[out] = n - 1
        if end >= window and log2(window) - total / window >= limit:
            start = end - window
            if found and found[-1][1] >= start:
                found[-1] = (found[-1][0], end)
            else:
                found.append((start, end))
    return found


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """All (kind, start, end) in a text, by start, then in the order of KINDS.

    The first three kinds are formats: ``assign`` is a value of six characters
    or more given to a name such as password or token, ``access`` an access key
    id, ``hex`` 24 hexadecimal digits or more. ``entropy`` spans are strings
    outside them that have a random stretch.
    """
    spans = []
    if "=" in text or ":" in text:
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    known = sorted((start, end) for _, start, end in spans)
    covered = 0
    at = 0
    for m in CANDIDATE.finditer(text):
        while at < len(known) and known[at][0] < m.end():
            covered = max(covered, known[at][1])
            at += 1
        kind = character_class(m[0])
        if covered > m.start() or not kind or ALLOWED.fullmatch(m[0]):
            continue
        if random_stretches(m[0], LIMITS[kind]):
            spans.append(("entropy", *m.span()))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def redacted(text: str, mark: str = "[SECRET]") -> str:
    """The text with every secret replaced; overlapping spans are replaced as one."""
    parts, done = [], 0
    for _, start, end in secret_spans(text):
        if start >= done:
            parts += [text[done:start], mark]
        done = max(done, end)
    return "".join([*parts, text[done:]]) if parts else text


def _spans(texts: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    names = ("kind", "start", "end")
    return pa.array([[dict(zip(names, s)) for s in secret_spans(t.as_py() or "")] for t in texts], kind)


def _redacted(texts: pa.Array) -> pa.Array:
    return pa.array([None if (text := t.as_py()) is None else redacted(text) for t in texts], pa.string())


def find_secrets(text: Column) -> Column:
    """The secrets of a text column as an array of (kind, start, end), in code points; null has none."""
    return arrow_udf(_spans, SPANS)(text)


def redact_secrets(text: Column) -> Column:
    """The text column with ``[SECRET]`` in place of each secret; null stays null."""
    return arrow_udf(_redacted, "string")(text)
