"""Finds passages of benchmark items in documents with a suffix automaton.

The automaton holds every run of words of every item. A document's words are
streamed through it; at each word it knows the longest run ending there that
some item contains. Where that run is as long as a window, the words under it
are hit. Items shorter than a window count when they occur whole.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left, bisect_right
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.shared import stored, unused

WINDOW = 10
#: Characters of items that one automaton holds; more items take more passes.
BLOCK_CHARACTERS = 2_000_000

#: Digits, letters and bytes of other characters stand, A-Z as a-z; the rest is space.
_PLAIN = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(_PLAIN).split() if text else []


class ItemAutomaton:
    """Generalised suffix automaton over the words of items."""

    def __init__(self, items: list[tuple[str, str | None]], window: int = WINDOW):
        """``items``: (name, text); ``window``: consecutive words that count as a hit."""
        self.window = window
        self.ids: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        own = [(name, [self.ids.setdefault(w, len(self.ids)) for w in words(text)])
               for name, text in items]
        own = [(name, ids) for name, ids in own if ids]
        for _, ids in own:
            last = 0
            for w in ids:
                last = self._extend(last, w)
        #: Each item's name and the length of its windows.
        self.items = [(name, min(len(ids), window)) for name, ids in own]
        self.shortest = min((n for _, n in self.items), default=window)
        windows = set()
        for item, (_, ids) in enumerate(own):
            n, state = self.items[item][1], 0
            for i, w in enumerate(ids):
                state = self.next[state][w]
                while self.length[self.link[state]] >= n:
                    state = self.link[state]
                if i + 1 >= n:
                    windows.add((state, item))
        #: The states that stand for windows, ascending, each with the item of the window.
        self.window_state = array("i", [state for state, _ in sorted(windows)])
        self.window_item = array("i", [item for _, item in sorted(windows)])
        #: The nearest state at or above each one that stands for a window.
        self.found = array("i", [-1]) * len(self.length)
        ends = set(self.window_state)
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__):
            self.found[state] = state if state in ends else self.found[self.link[state]]
        # Flat arrays take a tenth of the memory of a dictionary for each state.
        steps = sorted((state * len(self.ids) + w, to) for state, nexts in enumerate(self.next)
                       for w, to in nexts.items())
        self.step_key, self.step_to = array("q", [k for k, _ in steps]), array("i", [to for _, to in steps])
        self.link, self.length = array("i", self.link), array("i", self.length)
        del self.next
        known = [a * len(self.ids) + b for _, ids in own for a, b in zip(ids, ids[1:])]
        self.pairs = np.unique(np.array(known, np.int64))
        self.pair_bits = np.zeros(1 << 22, bool)
        self.pair_bits[self._slot(self.pairs)] = True

    def _extend(self, last: int, w: int) -> int:
        """Adds a word behind state ``last``; returns the state of the longer run."""
        nexts, link, length = self.next, self.link, self.length
        if w in nexts[last]:
            to = nexts[last][w]
            return to if length[to] == length[last] + 1 else self._split(last, w, to)
        new = len(length)
        nexts.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and w not in nexts[at]:
            nexts[at][w] = new
            at = link[at]
        if at >= 0:
            to = nexts[at][w]
            link[new] = to if length[to] == length[at] + 1 else self._split(at, w, to)
        return new

    def _split(self, at: int, w: int, to: int) -> int:
        """Gives the shorter runs of state ``to`` a state of their own."""
        copy = len(self.length)
        self.next.append(dict(self.next[to]))
        self.link.append(self.link[to])
        self.length.append(self.length[at] + 1)
        self.link[to] = copy
        while at >= 0 and self.next[at].get(w) == to:
            self.next[at][w] = copy
            at = self.link[at]
        return copy

    def _step(self, state: int, w: int) -> int:
        """The state behind a word; 0 if no item goes on so."""
        key = state * len(self.ids) + w
        at = bisect_left(self.step_key, key)
        return self.step_to[at] if at < len(self.step_key) and self.step_key[at] == key else 0

    def _windows(self, state: int) -> list[tuple[str, int]]:
        """(item, length) of the windows that a state stands for."""
        first = bisect_left(self.window_state, state)
        last = bisect_right(self.window_state, state, first)
        return [self.items[i] for i in self.window_item[first:last]]

    @staticmethod
    def _slot(pairs: np.ndarray) -> np.ndarray:
        return (pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(42)

    def _stretches(self, ids: np.ndarray) -> list[tuple[int, int]]:
        """Parts of a text in which every two neighbours stand in some item, and
        which are long enough for a window. No hit reaches beyond them."""
        together = (ids[:-1] >= 0) & (ids[1:] >= 0)
        together &= self.pair_bits[self._slot(ids[:-1] * len(self.ids) + ids[1:])]
        cuts = np.concatenate(([-1], np.flatnonzero(~together), [len(together)]))
        long = np.flatnonzero(np.diff(cuts) >= self.shortest)
        return [(a + 1, b + 1) for a, b in zip(cuts[long].tolist(), cuts[long + 1].tolist())]

    def hits(self, text_words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Spans of words that are hit, in order and apart, and the items found."""
        spans: list[tuple[int, int]] = []
        names: set[str] = set()
        if len(text_words) < self.shortest or not self.ids:
            return spans, names
        ids = np.fromiter(map(self.ids.get, text_words, repeat(-1)), np.int64, len(text_words))
        for start, end in self._stretches(ids):
            state = run = 0
            for i, w in enumerate(ids[start:end].tolist(), start + 1):
                to = self._step(state, w)
                while state and not to:
                    state = self.link[state]
                    run = self.length[state]
                    to = self._step(state, w)
                state = to
                run = run + 1 if state else 0
                # A state stands for runs of several lengths; take one that fits in.
                at = self.found[state] if state else -1
                while at > 0:
                    fits = [(name, n) for name, n in self._windows(at) if n <= run]
                    names.update(name for name, _ in fits)
                    longest = max((n for _, n in fits), default=0)
                    if longest:
                        first = i - longest
                        while spans and spans[-1][1] >= first:
                            first = min(first, spans.pop()[0])
                        spans.append((first, i))
                    at = self.found[self.link[at]] if self.link[at] > 0 else -1
        return spans, names


def item_blocks(items: DataFrame, window: int = WINDOW, most: int = BLOCK_CHARACTERS):
    """One automaton after another, each over a bounded share of the items."""
    own = items.select(F.col("item_id").cast("string").alias("item_id"), "text").where(
        F.col("item_id").isNotNull() & F.col("text").isNotNull())
    size = own.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-size // most) or 1
    for i in range(blocks):
        share = own.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i)
        yield ItemAutomaton([tuple(r) for r in share.collect()], window)


def with_hits(docs: DataFrame, items: DataFrame, window: int = WINDOW, then=None,
              name: str = "hits") -> DataFrame:
    """``docs`` with a column ``name``: a struct of the number of words (``n_words``), the hit
    spans of words (``spans``, each [start, end)) and the sorted ``items`` found.

    A null text or one without words has no hits, and items without words are
    never found. Rows that repeat an ``item_id`` count as parts of one item.
    ``then`` alters each record batch once its hits are complete, in the same pass.
    """
    kind = "struct<n_words: bigint, spans: array<array<bigint>>, items: array<string>>"
    out = docs.withColumn(name, F.lit(None).cast(kind))
    automatons = item_blocks(items, window)
    current = next(automatons)
    while current is not None:
        following = next(automatons, None)
        shared = docs.sparkSession.sparkContext.broadcast(current)
        out = out.mapInArrow(_matched(shared, name, None if following else then), out.schema)
        if following:
            out = stored(out, "hits")
        current = following
    return out


def _matched(shared, name: str, then):
    def run(batches):
        for batch in batches:
            found = []
            for text, before in zip(batch["text"], batch[name].to_pylist()):
                own = words(text.as_py())
                spans, names = shared.value.hits(own)
                if before:
                    spans = joined(spans + [tuple(s) for s in before["spans"]])
                    names |= set(before["items"])
                found.append({"n_words": len(own), "spans": spans, "items": sorted(names)})
            at = batch.schema.get_field_index(name)
            batch = batch.set_column(at, name, pa.array(found, batch.schema.field(at).type))
            yield then(batch) if then else batch

    return run


def joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, those that touch or overlap as one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row for each document: its words, how many are hit, and the items found.

    ``docs`` has ``doc_id`` and ``text``; other columns are not read. Repeated rows
    are judged each on its own, and empty tables give no rows or no hits.
    """
    found = with_hits(docs.select("doc_id", "text"), items, window)
    n_hit = F.aggregate("hits.spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])
    return found.select(
        "doc_id", F.col("hits.n_words").alias("n_words"), n_hit.alias("n_hit"),
        F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"))


def decontaminate(docs: DataFrame, items: DataFrame, window: int = WINDOW,
                  most_covered: float = 0.5) -> DataFrame:
    """``docs`` without benchmark passages, in the same columns.

    Words of hit spans are cut out of ``text`` with what stands between them. A
    document goes altogether when more than ``most_covered`` of its words are hit.
    """
    name = unused("hits", docs.columns)

    def cut(batch):
        hits = batch[name].to_pylist()
        kept = [sum(b - a for a, b in h["spans"]) <= most_covered * h["n_words"] for h in hits]
        texts = [_without(t.as_py(), h["spans"]) if k and h["spans"] else t.as_py()
                 for t, h, k in zip(batch["text"], hits, kept)]
        at = batch.schema.get_field_index("text")
        return batch.set_column(at, "text", pa.array(texts, batch.schema.field(at).type)).filter(
            pa.array(kept, pa.bool_()))

    return with_hits(docs, items, window, cut, name).select(*docs.columns)


def _without(text: str, spans: list[list[int]]) -> str:
    """A text without the words of the spans."""
    raw = text.encode("utf-8", "replace")
    inside = np.frombuffer(raw.translate(_PLAIN), np.uint8) != 32
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    start, end = edges[::2], edges[1::2]
    at, kept = 0, []
    for first, last in spans:
        kept.append(raw[at:start[first]])
        at = end[last - 1]
    return b"".join([*kept, raw[at:]]).decode("utf-8", "replace")


