"""Replaces personal numbers, addresses and dates by pseudonyms of the same form.

A value is checked (card numbers by their check digit, dates by the calendar,
addresses by their range), read as one number among all values of its form, and
moved by a keyed permutation of them: a Feistel network, repeated until it lands
on a value of the form. So a card number becomes another valid card number, and
equal values get equal pseudonyms in every document.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame

ROUNDS = 8
KINDS = ("email", "card", "phone", "ip", "date")
#: Surer forms come first; later ones are looked for in what these leave. Card
#: and phone numbers are in the usual groups at first, then in any.
FORMS = [(kind, re.compile(form)) for kind, form in (
    ("email", r"[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
    ("date", r"(?<![\d./-])(?:\d{4}([./-])\d\d?\1\d\d?|\d\d?([./-])\d\d?\2\d{4})(?![\d/-]|\.\d)"),
    ("ip", r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"),
    ("card", r"(?<!\d)(?=[3-6]|2[2-7])(?:\d{4}(?:[ -]?\d{4}){3}(?:[ -]?\d{1,3})?"
             r"|\d{4}[ -]?\d{6}[ -]?\d{4,5}|\d{13,19})(?!\d)"),
    # Ten digits in a row may be anything; a country code, brackets or groups make them a phone.
    ("phone", r"(?<![\w+])(?:\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{3})[ .-]?|\(\d{2,4}\)[ .-]?|\d{3}[ .-])"
              r"\d{3}[ .-]?\d{4}(?!\d)"),
    ("phone", r"(?<![\w+])\(?0\d{1,4}\)?(?:[ /-]\d{2,4}){2,3}(?!\d)"),
    ("phone", r"(?<![\w+])\+\d(?:(?:[ ./-]?\(?|\)[ ./-]?)\d){7,14}(?!\d)"),
    ("card", r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)"))]
_DIGITS = re.compile(r"\d+")
FIRST_DAY, DAYS = dt.date(1900, 1, 1).toordinal(), 73_049
#: Orders in which dates are read; the first that gives a day counts.
_ORDERS = ("ymd", "dmy", "mdy")


def permuted(value: int, size: int, key: bytes) -> int:
    """A keyed permutation of 0 to ``size - 1``."""
    if size < 2:
        return value
    half = -(-(size - 1).bit_length() // 2)
    mask, width = (1 << half) - 1, half // 8 + 1
    while True:
        left, right = value >> half, value & mask
        for n in range(ROUNDS):
            mixed = hashlib.blake2b(right.to_bytes(width, "big"), key=key, digest_size=width,
                                    salt=bytes([n])).digest()
            left, right = right, left ^ (int.from_bytes(mixed, "big") & mask)
        value = left << half | right
        if value < size:
            return value


def _alphabet(c: str) -> str:
    for letters in ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"):
        if c in letters:
            return letters
    return c


def permuted_text(text: str, key: bytes) -> str:
    """Letters and digits permuted together, each within its kind; marks stay."""
    alphabets = [_alphabet(c) for c in text]
    value, size = 0, 1
    for c, letters in zip(text, alphabets):
        value, size = value * len(letters) + letters.index(c), size * len(letters)
    value, out = permuted(value, size, key), []
    for letters in reversed(alphabets):
        value, at = divmod(value, len(letters))
        out.append(letters[at])
    return "".join(reversed(out))


def check_digit(digits: str) -> str:
    """The last digit that makes a card number valid."""
    total = sum(int(d) if i % 2 else sum(divmod(2 * int(d), 10))
                for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _moved_date(value: str, key: bytes) -> str | None:
    """Another date in the same order, with the same marks and leading zeros."""
    parts = re.split(r"(\D)", value)
    for order in _ORDERS:
        at = dict(zip(order, (0, 2, 4)))
        if len(parts[at["y"]]) != 4:
            continue
        try:
            day = dt.date(*(int(parts[at[c]]) for c in "ymd")).toordinal() - FIRST_DAY
        except ValueError:
            continue
        if not 0 <= day < DAYS:
            return None
        while True:
            day = permuted(day, DAYS, key)
            new = dt.date.fromordinal(FIRST_DAY + day)
            # A month comes first only where the day cannot be a month; that holds for both.
            if order != "mdy" or new.day > 12:
                break
        padded = all(len(parts[at[c]]) == 2 for c in "md")
        for c, n in zip("ymd", (new.year, new.month, new.day)):
            parts[at[c]] = f"{n:02}" if padded else str(n)
        return "".join(parts)
    return None


def pseudonym(kind: str, value: str, key: bytes) -> str | None:
    """Another value of the same form; None if this is no valid one."""
    own = hashlib.blake2b(kind.encode(), key=key, digest_size=32).digest()
    if kind == "card":
        digits = re.sub(r"\D", "", value)
        if check_digit(digits[:-1]) != digits[-1] or len(set(digits)) == 1:
            return None
        body = permuted_text(digits[:-1], own)
        new = iter(body + check_digit(body))
        return re.sub(r"\d", lambda _: next(new), value)
    if kind == "date":
        return _moved_date(value, own)
    if kind == "ip":
        parts = [int(p) for p in value.split(".")]
        if max(parts) > 255:
            return None
        moved = permuted(int.from_bytes(bytes(parts), "big"), 1 << 32, own)
        return ".".join(map(str, moved.to_bytes(4, "big")))
    if kind == "phone":
        code = re.match(r"\+\d{1,3}(?=[ .(-])|", value)[0]
        return code + permuted_text(value[len(code):], own)
    name, _, domain = value.partition("@")
    return f"{permuted_text(name, own)}@{domain}"


def _shorter(kind: str, value: str):
    """The value, then for a card number what is left without its last groups of digits:
    a security code or expiry date may follow the number."""
    yield value
    while kind == "card" and (cut := re.search(r"[ -]\d+$", value)):
        value = value[:cut.start()]
        if len(re.sub(r"\D", "", value)) < 13:
            return
        yield value


def pseudonymised(text: str | None, key: bytes) -> tuple[str | None, dict[str, int]]:
    """The text with pseudonyms, and how many values of each kind were replaced."""
    counts = dict.fromkeys(KINDS, 0)
    if not text:
        return text, counts
    mail, digits = "@" in text, _DIGITS.search(text)
    free, done = [(0, len(text))], []
    for kind, form in FORMS:
        if not (mail if kind == "email" else digits):
            continue
        left = []
        for start, end in free:
            at = start
            while m := form.search(text, at, end):
                for value in _shorter(kind, m[0]):
                    new = pseudonym(kind, value, key)
                    if new is not None:
                        left.append((start, m.start()))
                        start = at = m.start() + len(value)
                        done.append((m.start(), start, new))
                        counts[kind] += 1
                        break
                else:
                    # Another value may start at the next group of digits.
                    at = _DIGITS.search(text, m.start()).end()
            left.append((start, end))
        free = left
    out, at = [], 0
    for start, end, new in sorted(done):
        out += [text[at:start], new]
        at = end
    return "".join([*out, text[at:]]), counts


def pseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """One row for each document: ``doc_id``, ``text`` with pseudonyms, and the number
    of replaced values of each kind (``n_email`` and so on).

    ``docs`` has ``doc_id`` and ``text``; other columns are not read. ``key`` is a secret
    of 16 to 64 bytes; the same key gives the same pseudonyms in every run. Null
    texts stay null, and repeated rows are treated each on its own.
    """
    own = docs.select("doc_id", "text")
    kind = own.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "text", *(f"n_{k}" for k in KINDS)]

    def run(batches):
        for batch in batches:
            done = [pseudonymised(t.as_py(), key) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([t for t, _ in done], pa.string()),
                 *(pa.array([c[k] for _, c in done], pa.int64()) for k in KINDS)], names=names)

    return own.mapInArrow(run, ", ".join([f"doc_id {kind}", "text string",
                                          *(f"n_{k} long" for k in KINDS)]))
