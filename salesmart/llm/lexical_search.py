"""Ranked search for the documents that share the most telling words with an item.

Documents are held as signatures: every word sets two bits, and bit i of a whole block
of documents is one row of a bit matrix (a slice). Two slices, intersected, name
at least the documents of the block that hold a word. The sum of the words' weights
over their documents is thus never below a document's score. Documents whose sum
cannot reach an item's best scores so far are excluded; all others are scored exactly.

A word that stands more often in a document also sets the bits of the levels it reaches,
which keeps the bound close to the score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from salesmart.llm.decontamination import words
from salesmart.llm.shared import stored

#: Characters of items that are searched for in one pass over the documents.
BLOCK_CHARACTERS = 4_000_000
#: Rows of a block's bit matrix.
SLICES = 4096
#: Occurrences from which a word sets the bits of a further level.
LEVELS = (1, 2, 4)
#: Documents of a block that are scored first, to have scores to measure the others by.
FIRST = 32
#: Terms of an item that are looked up at once.
TERMS_AT_ONCE = 256


def item_blocks(items: DataFrame, most: int) -> Iterator[dict[str, set[bytes]]]:
    """The terms of each item, for items of about ``most`` characters at a time.

    Rows that repeat an ``item_id`` count as parts of one item."""
    own = items.select(F.col("item_id").cast("string").alias("item_id"), "text").where(
        F.col("item_id").isNotNull() & F.col("text").isNotNull())
    blocks = -(-(own.agg(F.sum(F.length("text"))).first()[0] or 0) // most)
    for i in range(blocks):
        found: dict[str, set[bytes]] = {}
        for name, text in own.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == i).collect():
            found.setdefault(name, set()).update(words(text))
        yield {name: terms for name, terms in found.items() if terms}


def counted_terms(docs: DataFrame, terms: list[bytes]) -> DataFrame:
    """(doc_id, n, term, times): a document's number of words, and which ``terms`` stand in
    it how often. Documents without words are left out."""
    shared = docs.sparkSession.sparkContext.broadcast({t: i for i, t in enumerate(terms)})
    lists = pa.list_(pa.int32())

    def run(batches):
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                own = words(text.as_py())
                if own:
                    ids = np.fromiter(map(shared.value.get, own, repeat(-1)), np.int32, len(own))
                    rows.append((doc_id.as_py(), len(own), *np.unique(ids[ids >= 0], return_counts=True)))
            doc_id, n, term, times = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_id, pa.int64()), pa.array(n, pa.int64()), pa.array(term, lists),
                 pa.array(times, lists)], names=["doc_id", "n", "term", "times"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n long, term array<int>, times array<int>")


def part_score(times, m):
    """What a word's weight is multiplied by, for its occurrences in a document of measure ``m``."""
    return 1_000_000_000 * times // (1000 * times + 8 * m)


class Block:
    """Documents of one block: their terms, and the bit matrix over them."""

    def __init__(self, ids: np.ndarray, m: np.ndarray, starts: np.ndarray, term: np.ndarray,
                 times: np.ndarray, terms: int, slices: int = SLICES):
        """Document i has the entries of ``term`` and ``times`` from ``starts[i]`` on."""
        self.ids, self.m, self.terms, self.slices = ids, m, terms, slices
        rows = np.repeat(np.arange(len(ids)), np.diff(starts))
        #: Ascending, as the terms of a document are.
        self.keys, self.times = rows * np.int64(terms) + term, times.astype(np.int64)
        most = np.ones(len(ids), np.int64)
        np.maximum.at(most, rows, self.times)
        tops = [part_score(n - 1, m) for n in LEVELS[1:]] + [part_score(most, m)]
        #: What a word adds to the bound of each document when it reaches a level.
        self.steps = np.diff(np.maximum.accumulate(tops, axis=0), axis=0, prepend=0)
        self.bits = []
        for level in LEVELS:
            matrix = np.zeros((slices, len(ids)), bool)
            there = self.times >= level
            for i in (0, 1):
                matrix[self.slots(term[there], i), rows[there]] = True
            self.bits.append(np.packbits(matrix, axis=1))

    def slots(self, term: np.ndarray, i: int) -> np.ndarray:
        """The slice of each term's first or second bit."""
        mixed = (term.astype(np.uint64) * np.uint64(2) + np.uint64(i + 1)) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(40)).astype(np.int64) % self.slices

    def bounds(self, term: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """For every document a number that its score does not exceed."""
        total = np.zeros(len(self.ids), np.int64)
        for at in range(0, len(term), TERMS_AT_ONCE):
            own, w = term[at:at + TERMS_AT_ONCE], weight[at:at + TERMS_AT_ONCE]
            first, second = self.slots(own, 0), self.slots(own, 1)
            exact = np.float32 if w.sum() < 1 << 24 else np.float64
            for bits, step in zip(self.bits, self.steps):
                there = np.unpackbits(bits[first] & bits[second], axis=1, count=len(self.ids))
                total += (w.astype(exact) @ there.astype(exact)).astype(np.int64) * step
        return total

    def scores(self, rows: np.ndarray, term: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """Exact scores of some documents."""
        total = np.zeros(len(rows), np.int64)
        for at in range(0, len(term) if len(self.keys) else 0, TERMS_AT_ONCE):
            own, w = term[at:at + TERMS_AT_ONCE], weight[at:at + TERMS_AT_ONCE]
            wanted = rows[:, None] * np.int64(self.terms) + own
            found = np.searchsorted(self.keys, wanted).clip(max=len(self.keys) - 1)
            times = np.where(self.keys[found] == wanted, self.times[found], 0)
            total += (part_score(times, self.m[rows, None]) * w).sum(axis=1)
        return total


class Best:
    """The best documents of one item so far: highest score first, then smallest id."""

    def __init__(self, k: int):
        self.k = k
        self.score = self.ids = np.zeros(0, np.int64)

    def add(self, score: np.ndarray, ids: np.ndarray) -> None:
        score, ids = np.append(self.score, score[score > 0]), np.append(self.ids, ids[score > 0])
        order = np.lexsort((ids, -score))[:self.k]
        self.score, self.ids = score[order], ids[order]

    @property
    def least(self) -> int:
        """A document needs this score to be among the best."""
        return int(self.score[-1]) if len(self.score) == self.k else 1


def search(block: Block, term: np.ndarray, weight: np.ndarray, best: Best) -> int:
    """Adds a block's best documents for an item; returns how many were scored."""
    bound = block.bounds(term, weight)
    first = np.argpartition(-bound, FIRST)[:FIRST] if len(bound) > FIRST else np.arange(len(bound))
    best.add(block.scores(first, term, weight), block.ids[first])
    bound[first] = 0
    rest = np.flatnonzero(bound >= best.least)
    best.add(block.scores(rest, term, weight), block.ids[rest])
    return len(first) + len(rest)


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 10,
                     most: int = BLOCK_CHARACTERS) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for every item.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns
    are not read. Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``; equal scores go
    by ascending ``doc_id``. A word counts once for an item. Its weight falls with the
    number of documents that hold it; a document's length dampens its occurrences.

    Texts that are null or have no word take no part, nor do documents or items without
    an id, though such documents count in the statistics. Repeated documents rank each on
    their own. Empty tables give no rows.
    """
    spark, kind = docs.sparkSession, items.schema["item_id"].dataType
    results = spark.createDataFrame([], "item_id string, doc_id long, score long")
    for block in item_blocks(items, most):
        terms = sorted(set().union(*block.values()))
        rows = stored(counted_terms(docs, terms), "counted-terms")
        n_docs, n_words = rows.agg(F.count("*"), F.sum("n")).first()
        if not n_docs:
            continue
        holding = dict(rows.select(F.explode("term").alias("term")).groupBy("term").count().collect())
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding.get(i, 0) + 1)))
                            for i in range(len(terms))], np.int64)
        numbers = {t: i for i, t in enumerate(terms)}
        asked = {name: np.array(sorted(numbers[t] for t in own), np.int64) for name, own in block.items()}
        found = rows.where("doc_id is not null").mapInArrow(
            _searched(spark.sparkContext.broadcast((asked, weights)), n_docs, n_words, k),
            "item_id string, doc_id long, score long")
        results = results.unionByName(found)
    order = W.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (results.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select(F.col("item_id").cast(kind).alias("item_id"), "rank", "doc_id", "score"))


def _searched(shared, n_docs: int, n_words: int, k: int):
    """The best ``k`` of a task's documents for every item."""
    def run(batches):
        asked, weights = shared.value
        best = {name: Best(k) for name in asked}
        for batch in filter(len, batches):
            n = batch["n"].to_numpy()
            starts = np.append(0, np.cumsum(batch["term"].value_lengths().to_numpy()))
            block = Block(batch["doc_id"].to_numpy(), 10 + 90 * n * n_docs // n_words, starts,
                          batch["term"].flatten().to_numpy(), batch["times"].flatten().to_numpy(),
                          len(weights))
            for name, term in asked.items():
                search(block, term, weights[term], best[name])
        found = [(name, d, s) for name, own in best.items() for d, s in zip(own.ids, own.score)]
        columns = list(zip(*found)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64()))],
            names=["item_id", "doc_id", "score"])

    return run
