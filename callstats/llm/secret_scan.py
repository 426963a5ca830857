"""Find secrets: known forms by pattern, others by the entropy of their characters.

A candidate is a long run of characters that keys are written in. A window
slides over it, and the Shannon entropy of the window follows from counts that
change by one character in and one out. Each class of characters has its own
threshold, since random hexadecimal digits carry less than random letters. Marks
join a key to other text, so what stands between them is judged by its own class too.
Strings on the allow-list, such as UUIDs, are not reported.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

#: Kinds in the order in which equal starts are listed, their patterns and least lengths.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "entropy")
KEYWORDS = ("password", "passwd", "secret", "token", "api")

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: The parts of a candidate between marks.
UNMARKED = re.compile(r"[A-Za-z0-9]{20,}")
#: Classes of characters, from the narrowest, and the bits per character from which a window is random.
#: Of random keys of 20 and 32 characters, "one case" finds 99 and 100 % (base32: 98 and 100 %), "letters" 46 and 84 %,
#: "mixed" 81 and 98 %. Long words keep the threshold of letters high.
CLASSES = (("digits", re.compile(r"[0-9]+"), math.inf), ("hex", re.compile(r"[0-9a-fA-F]+"), 3.2),
           ("letters", re.compile(r"[a-z]+|[A-Z]+|[A-Z][a-z]+"), 3.7),
           ("one case", re.compile(r"[a-z0-9]+|[A-Z0-9]+"), 3.4), ("mixed", re.compile(r".+", re.S), 3.9))
#: Long strings that are no secrets: UUIDs, dates and numbers, words joined by marks, rules of one repeated mark.
ALLOWED = re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[0-9_/+=-]+|([A-Z]?[a-z]+|[A-Z]+)([/_=+-]+([A-Z]?[a-z]+|[A-Z]+|[0-9]{1,4}))*[/_=+-]*")
WINDOW = 20


def random_span(text: str, threshold: float, window: int = WINDOW) -> tuple[int, int] | None:
    """First to last character of the windows of ``text`` whose entropy reaches ``threshold``.

    Entropy is log2(w) - sum(c * log2(c)) / w over the counts c of a window of w.
    """
    weight = [0.0] + [c * math.log2(c) for c in range(1, window + 2)]
    most = (math.log2(window) - threshold) * window
    counts: dict[str, int] = {}
    total, first, last = 0.0, None, None
    for i, c in enumerate(text):
        n = counts.get(c, 0)
        counts[c] = n + 1
        total += weight[n + 1] - weight[n]
        if i >= window:
            n = counts[text[i - window]]
            counts[text[i - window]] = n - 1
            total -= weight[n] - weight[n - 1]
        if i >= window - 1 and total <= most + 1e-9:
            first, last = (i - window + 1 if first is None else first), i + 1
    return None if first is None else (first, last)


def random_parts(run: str) -> list[tuple[int, int]]:
    """Where a candidate is random, as a whole or between its marks; places that overlap are one."""
    parts = [(m.start(), m.group()) for m in UNMARKED.finditer(run)]
    if not ALLOWED.fullmatch(run) and (0, run) not in parts:
        parts.append((0, run))
    found: list[tuple[int, int]] = []
    for at, part in parts:
        threshold = next(bits for _, form, bits in CLASSES if form.fullmatch(part))
        if threshold < math.inf and (span := random_span(part, threshold)):
            found.append((at + span[0], at + span[1]))
    merged: list[tuple[int, int]] = []
    for a, b in sorted(found):
        if merged and a < merged[-1][1]:
            first, last = merged.pop()
            a, b = first, max(b, last)
        merged.append((a, b))
    return merged


def blanked(text: str, spans: list[tuple[str, int, int]]) -> str:
    """``text`` with spaces in place of ``spans``, so that only what lies beside them is searched."""
    parts, at = [], 0
    for a, b in sorted((a, b) for _, a, b in spans):
        if b > at:
            parts += [text[at:a], " " * (b - max(a, at))]
            at = b
    return "".join([*parts, text[at:]])


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each secret, in code points, by start and then kind."""
    spans = []
    low = text.lower()
    if any(k in low for k in KEYWORDS):
        spans += [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    if "AKIA" in text:
        spans += [("access", m.start(), m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    spans += [("hex", m.start(), m.end()) for m in HEX.finditer(text)]
    for m in CANDIDATE.finditer(blanked(text, spans)):
        spans += [("entropy", m.start() + a, m.start() + b) for a, b in random_parts(m.group())]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def _listed(spans) -> str:
    return ",".join(f"{kind}:{a}:{b}" for kind, a, b in spans)


def _scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "n_assign", "n_access", "n_hex", "n_entropy", "base_sha256", "spans"]
    for batch in batches:
        found = [find_secrets(t.as_py() or "") for t in batch["text"]]
        counts = [pa.array([sum(s[0] == kind for s in spans) for spans in found], pa.int64()) for kind in KINDS]
        base = [hashlib.sha256(_listed(s for s in spans if s[0] != "entropy").encode()).hexdigest() for spans in found]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], *counts, pa.array(base, pa.string()), pa.array([_listed(s) for s in found], pa.string())], names)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, spans found per kind, and the spans themselves.

    ``spans`` lists kind:start:end, and base_sha256 is the digest of those found
    by pattern. Null and empty texts have none. Only ``doc_id`` and ``text`` are
    read, and no rows are moved between tasks.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _scanned, f"doc_id {id_type}, n_assign long, n_access long, n_hex long, n_entropy long, base_sha256 string, spans string")
