"""Packing of tokenized documents into training sequences of a fixed length.

Each task packs the documents of its own part of the table, so no text or token
moves between machines. It keeps how many open sequences stand at each fill
level and places a document where the sum of the squared counts grows least
(the sum-of-squares rule): levels with many open sequences are used up, and
the open sequences stay spread over many levels, so most later documents find
one that they fill. When a task's documents end, the sequences still open are
poured together, cutting documents where a sequence is full.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from salesmart.llm.tokens import MOST_BYTES, encoder

SEQUENCE_TOKENS = 4096
END_ID = 2
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")


class SumOfSquares:
    """Chooses fill levels for one stream of pieces, each shorter than a sequence."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, dtype=np.int64)
        self.open: list[list[int]] = [[] for _ in range(capacity)]
        self.made = 0

    def new(self) -> int:
        self.made += 1
        return self.made - 1

    def place(self, length: int) -> tuple[int, int]:
        """(sequence, offset) for a piece of this length."""
        n, c = self.capacity, self.counts
        # A sequence at fill f moves to f + length: (c + 1)^2 - c^2 there, (c - 1)^2 - c^2 here.
        before, after = c[1:n - length + 1], c[length + 1:n + 1]
        growth = np.where(before > 0, 2 * (after - before + 1), np.iinfo(np.int64).max)
        if len(growth) and before[-1]:
            growth[-1] -= 1  # a full one no longer counts
        fill = int(growth.argmin()) + 1 if len(growth) else 0
        if fill and growth[fill - 1] <= 2 * c[length] + 1:
            sequence = self.open[fill].pop()
            c[fill] -= 1
        else:
            sequence, fill = self.new(), 0
        if fill + length < n:
            self.open[fill + length].append(sequence)
            c[fill + length] += 1
        return sequence, fill


def pack(pieces: Iterator[tuple[int, int, int]], capacity: int
         ) -> Iterator[tuple[int, int, int, int, int]]:
    """Places documents given as (document, start, length) into sequences.

    Yields (document, start, length, sequence, offset). Whole sequences' worth of
    a long document go into sequences of their own; the rest is placed by the
    sum-of-squares rule. Only the open sequences' pieces are held in memory.
    """
    levels = SumOfSquares(capacity)
    waiting: dict[int, list[tuple[int, int, int]]] = {}
    for document, start, length in pieces:
        while length >= capacity:
            yield document, start, capacity, levels.new(), 0
            start, length = start + capacity, length - capacity
        if not length:
            continue
        sequence, offset = levels.place(length)
        waiting.setdefault(sequence, []).append((document, start, length))
        if offset + length == capacity:
            at = 0
            for d, s, n in waiting.pop(sequence):
                yield d, s, n, sequence, at
                at += n
    sequence, at = levels.new(), 0
    for held in waiting.values():
        for document, start, length in held:
            while length:
                if at == capacity:
                    sequence, at = levels.new(), 0
                n = min(length, capacity - at)
                yield document, start, n, sequence, at
                start, length, at = start + n, length - n, at + n


def pack_documents(docs: DataFrame, tokenizer: str | None = None,
                   capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID,
                   most_bytes: int = MOST_BYTES) -> DataFrame:
    """One row for each piece of a document in a sequence.

    ``docs`` has ``doc_id`` and ``text``; other columns are not read. A null or
    empty text is the end id alone. Repeated rows are packed each on its own, a
    null ``doc_id`` stays null, and an empty table gives no rows. ``tokenizer``
    is a ``tokenizers`` file, by default the 49k word vocabulary in the folder
    that TOKENIZER_DIR names where the task runs. ``ids_crc32`` covers the
    piece's ids as little-endian 32-bit integers; ``sequence_id`` holds the task
    in its upper bits, so sequences of different tasks never meet. ``most_bytes``
    bounds the memory for words whose ids a worker keeps: less memory takes more time.
    """
    schema = pa.schema([pa.field(c.split()[0], pa.int64()) for c in PIECES.split(", ")])

    def run(batches):
        task = TaskContext.get().partitionId() << 33
        tokens = encoder(tokenizer or f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json",
                         most_bytes)
        ids: dict[int, tuple[int | None, np.ndarray, int]] = {}

        def documents():
            n = 0
            for batch in batches:
                for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                    own = np.append(tokens.encode(text.as_py()), tokens.dtype.type(end_id))
                    ids[n] = doc_id, own, len(own)
                    yield n, 0, len(own)
                    n += 1

        rows = []
        for n, start, length, sequence, offset in pack(documents(), capacity):
            doc_id, own, left = ids[n]
            crc = zlib.crc32(own[start:start + length].astype("<u4"))
            rows.append((doc_id, start, length, crc, len(own), task + sequence, offset))
            if left == length:
                del ids[n]
            else:
                ids[n] = doc_id, own, left - length
            if len(rows) == 50_000:
                yield _batch(rows, schema)
                rows = []
        yield _batch(rows, schema)

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)],
                                      schema=schema)
