"""Finds secrets in texts: known forms by pattern, others by their randomness.

Known forms are assignments to names such as ``password``, access key ids and
long hexadecimal strings. Beyond them, a window slides over every long string
without white space, and its Shannon entropy is kept up to date from character
counts. A whole string counts as a secret once a window comes near the entropy of
random characters of the kinds in it, unless the allow-list names it as harmless.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.decontamination import joined

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"""([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
#: Part of every name of an assignment, in lower case.
NAMES = (b"passw", b"secret", b"token", b"api")
KINDS = ("assign", "access", "hex", "entropy")

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
WINDOW = 20
#: Bits a character that a window may lie below what is expected of a random one.
#: At most 1 in 40 random windows lies lower.
SLACK = 0.4
#: Strings that look random and are not secret: words and paths without digits,
#: numbers, UUIDs, and names joined by hyphens, underscores or slashes.
ALLOWED = re.compile(r"[A-Za-z+/_=-]+|[0-9+/_=-]+|"
                     r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|"
                     r"([A-Za-z]+|[0-9]{1,8})([-_/=]+([A-Za-z]+|[0-9]{1,8}))*")

_PLOGP = [0.0] + [n * math.log2(n) for n in range(1, WINDOW + 1)]
_CANDIDATE_BYTES = bytes(b if CANDIDATE.match(chr(b) * 20) else 32 for b in range(256))
_HEX_BYTES = bytes(48 if chr(b) in "0123456789abcdef" else 32 for b in range(256))


def alphabet_size(string: str) -> int:
    """Number of characters of the kinds in a string. Marks join parts of any kind, so
    they count only where nothing else is there."""
    kinds = (("[0-9]", 10), ("[g-z]", 20), ("[a-z]", 6), ("[G-Z]", 20), ("[A-Z]", 6))
    return sum(n for kind, n in kinds if re.search(kind, string)) or 5


@cache
def entropy_limit(size: int) -> float:
    """Least entropy of a window that counts as random, for an alphabet of ``size``.

    A character's count in a random window follows the binomial distribution."""
    p = 1 / size
    total = size * sum(math.comb(WINDOW, n) * p ** n * (1 - p) ** (WINDOW - n) * _PLOGP[n]
                       for n in range(1, WINDOW + 1))
    return math.log2(WINDOW) - total / WINDOW - SLACK


def random_part(string: str, limit: float) -> tuple[int, int] | None:
    """The part of a string covered by windows whose entropy reaches the limit.

    Entropy is log2(w) - sum(n log2 n) / w over the characters' counts n in a
    window of w, so a step changes two terms of the sum.
    """
    counts: dict[str, int] = {}
    total, first, last = 0.0, None, 0
    for i, c in enumerate(string):
        n = counts[c] = counts.get(c, 0) + 1
        total += _PLOGP[n] - _PLOGP[n - 1]
        if i >= WINDOW - 1:
            if math.log2(WINDOW) - total / WINDOW >= limit:
                first, last = i + 1 - WINDOW if first is None else first, i + 1
            old = string[i + 1 - WINDOW]
            counts[old] -= 1
            total += _PLOGP[counts[old]] - _PLOGP[counts[old] + 1]
    return None if first is None else (first, last)


def _between(known: list[tuple[int, int]], strings: Iterator[tuple[int, int]]
             ) -> Iterator[tuple[int, int]]:
    """What known spans leave of strings; both are in order, so one walk is enough."""
    at = 0
    for start, end in strings:
        while at < len(known) and known[at][0] < end:
            yield start, known[at][0]
            start = max(start, known[at][1])
            if start >= end:
                break
            at += 1
        yield start, end


def secret_spans(text: str | None, allowed: re.Pattern = ALLOWED) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret by position, in characters.

    Known forms are not judged by entropy, but what they leave of a string is."""
    if not text:
        return []
    raw, found, random = text.encode("utf-8", "replace"), [], []
    lower = raw.lower()
    if any(name in lower for name in NAMES):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if b"AKIA" in raw:
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    if b"0" * 32 in raw.translate(_HEX_BYTES):
        found += [("hex", *m.span()) for m in HEX.finditer(text)]
    if max(map(len, raw.translate(_CANDIDATE_BYTES).split()), default=0) >= WINDOW:
        known = joined([(start, end) for _, start, end in found])
        for start, end in _between(known, (m.span() for m in CANDIDATE.finditer(text))):
            string = text[start:end]
            if len(string) >= WINDOW and not allowed.fullmatch(string):
                if random_part(string, entropy_limit(alphabet_size(string))):
                    random.append(("entropy", start, end))
    return sorted(found + random, key=lambda s: (s[1], KINDS.index(s[0])))


def find_secrets(docs: DataFrame, allowed: re.Pattern = ALLOWED) -> DataFrame:
    """One row for each document: ``doc_id`` and ``secrets``, an array of (kind,
    start, end) in order of their start.

    ``docs`` has ``doc_id`` and ``text``; other columns are not read. Null and empty
    texts have no secrets. Repeated rows are scanned each on its own.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches):
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in secret_spans(t.as_py(), allowed)]
                     for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(spans, kind)], names=["doc_id", "secrets"])

    own = docs.select("doc_id", "text")
    return own.mapInArrow(run, f"doc_id {own.schema['doc_id'].dataType.simpleString()}, "
                               "secrets array<struct<kind: string, start: bigint, end: bigint>>")


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts of the known forms, a digest of their spans, and all spans as text."""
    found = find_secrets(docs)

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    def text(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    known = F.filter("secrets", lambda s: s["kind"] != "entropy")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
        count("hex").alias("n_hex"), F.sha2(text(known), 256).alias("base_sha256"),
        text(F.col("secrets")).alias("spans"))


def redact(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; other columns stay."""
    def run(batches):
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = [_redacted(t.as_py(), mark) for t in batch["text"]]
            yield batch.set_column(at, "text", pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(run, docs.schema)


def _redacted(text: str | None, mark: str) -> str | None:
    at, kept = 0, []
    for _, start, end in secret_spans(text):
        if start >= at:
            kept += [text[at:start], mark]
        at = max(at, end)
    return "".join([*kept, text[at:]]) if kept else text
