"""Short codes for vectors: each part of a vector is named by its nearest codebook entry.

The codebooks are learned in rounds over the whole table: every part goes to its
nearest entry, and each entry moves to the mean of its parts. All values are whole
numbers, so a run on other machines or in another order gives the same codes.

The nearest entry is found by slices. For every coordinate the entries lie sorted, with a
bit mask of the entries up to each place. A radius that is known to hold an entry cuts
a slice out of each coordinate. Two masks give the entries of a slice, and the slices'
masks, intersected, leave few entries, of which the nearest is sought by distance.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.shared import stored

SCALE = 4096
PARTS = 8
#: Entries of each codebook; a code has two hexadecimal digits for each, so 256 at most.
ENTRIES = 16
ROUNDS = 6
#: Components up to here keep every sum of squares within 64 bits.
LARGEST = 1 << 26


class Slices:
    """The entries of one codebook, sorted along every coordinate."""

    def __init__(self, entries: np.ndarray):
        n, size = entries.shape
        self.entries = entries
        self.order = np.argsort(entries, axis=0, kind="stable").T
        self.sorted = np.take_along_axis(entries.T, self.order, axis=1)
        bits = np.zeros((n, -(-n // 64)), np.uint64)
        bits[np.arange(n), np.arange(n) // 64] = np.uint64(1) << (np.arange(n) % 64).astype(np.uint64)
        #: [coordinate, i]: mask of the i lowest entries.
        self.masks = np.zeros((size, n + 1, bits.shape[1]), np.uint64)
        self.masks[:, 1:] = np.bitwise_or.accumulate(bits[self.order], axis=1)
        self.widest = int(np.argmax(self.sorted[:, -1] - self.sorted[:, 0]))

    def candidates(self, x: np.ndarray) -> np.ndarray:
        """Masks of the entries that may be nearest to each row of ``x``.

        The radius is the distance to an entry close by in the widest coordinate. An entry
        that is as near or nearer differs by no more than that in any coordinate."""
        near = np.searchsorted(self.sorted[self.widest], x[:, self.widest]).clip(max=len(self.entries) - 1)
        guess = self.entries[self.order[self.widest][near]]
        radius = np.sqrt(((x - guess) ** 2).sum(axis=1)).astype(np.int64) + 1
        left = np.full((len(x), self.masks.shape[2]), ~np.uint64(0))
        for own, masks, c in zip(self.sorted, self.masks, x.T):
            left &= (masks[np.searchsorted(own, c + radius, "right")]
                     ^ masks[np.searchsorted(own, c - radius, "left")])
        return left

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(index, squared distance) of each row's nearest entry, the first of equals."""
        masks = self.candidates(x)
        index = np.zeros(len(x), np.int64)
        least = np.full(len(x), np.iinfo(np.int64).max)
        for i, entry in enumerate(self.entries):
            rows = np.flatnonzero(masks[:, i // 64] >> np.uint64(i % 64) & np.uint64(1))
            distance = ((x[rows] - entry) ** 2).sum(axis=1)
            nearer = distance < least[rows]
            index[rows[nearer]], least[rows[nearer]] = i, distance[nearer]
        return index, least


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, label, v): components times ``scale``, rounded down.

    Rows whose vector is null, has no component or a null or non-finite one are left out.
    A component beyond ``LARGEST`` after scaling stops the job."""
    finite = F.forall("embedding", lambda x: F.coalesce(
        F.abs(x.cast("double")) < float("inf"), F.lit(False)))

    def whole(x):
        y = F.floor(x.cast("double") * scale)
        return F.when(F.abs(x.cast("double")) * scale < LARGEST, y.cast("int")).otherwise(
            F.raise_error(F.lit("a vector component is too large to be coded")))

    return vectors.where((F.size("embedding") > 0) & finite).select(
        "vec_id", "label", F.transform("embedding", whole).alias("v"))


def _parts(batch: pa.RecordBatch, parts: int) -> np.ndarray:
    """[row, part, coordinate] of a batch of vectors."""
    v = batch["v"].flatten().to_numpy().astype(np.int64)
    return v.reshape(batch.num_rows, parts, -1)


def _totals(rows: DataFrame, books: np.ndarray) -> DataFrame:
    """For every part, entry and coordinate: the sum over the parts assigned, and their number."""
    def run(batches):
        own = [Slices(b) for b in books]
        total, count = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            for p, x in enumerate(_parts(batch, len(books)).swapaxes(0, 1)):
                index, _ = own[p].nearest(x)
                np.add.at(total[p], index, x)
                count[p] += np.bincount(index, minlength=len(count[p]))
        used = np.argwhere(count[:, :, None] > np.zeros_like(total))
        p, e, c = used.T
        yield pa.RecordBatch.from_arrays(
            [pa.array(x.astype(np.int64)) for x in (p, e, c, total[p, e, c], count[p, e])],
            names=["part", "entry", "coordinate", "total", "n"])

    return rows.select("v").mapInArrow(
        run, "part long, entry long, coordinate long, total long, n long")


def learn_codebooks(rows: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
                    rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks [part, entry, coordinate] for rows of ``whole_vectors``.

    They start as the parts of the vectors with the smallest ids. Only sums for each entry
    reach the driver."""
    first = [r["v"] for r in rows.orderBy(F.asc_nulls_last("vec_id"), "v").limit(entries).collect()]
    sizes = rows.agg(F.min(F.size("v")), F.max(F.size("v"))).first()
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    if sizes[0] != sizes[1] or sizes[0] % parts:
        raise ValueError(f"vectors need equal lengths that {parts} divides, not {sizes[0]} to {sizes[1]}")
    books = np.array(first, np.int64).reshape(len(first), parts, -1).swapaxes(0, 1).copy()
    for _ in range(rounds):
        sums = _totals(rows, books).groupBy("part", "entry", "coordinate").agg(
            F.sum("total"), F.sum("n"))
        for p, e, c, total, n in sums.collect():
            books[p, e, c] = total // n
    return books


def encode(rows: DataFrame, books: np.ndarray) -> DataFrame:
    """``vec_id``, ``label``, ``code`` and ``error`` (squared distance over all parts)."""
    def run(batches):
        own = [Slices(b) for b in books if len(b)]
        for batch in filter(len, batches):
            found = [s.nearest(x) for s, x in zip(own, _parts(batch, len(books)).swapaxes(0, 1))]
            digits = np.column_stack([i for i, _ in found]).astype(np.uint8).tobytes().hex()
            step = 2 * len(books)
            codes = [digits[i:i + step] for i in range(0, len(digits), step)]
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["label"], pa.array(codes, pa.string()),
                 pa.array(sum(d for _, d in found), pa.int64())],
                names=["vec_id", "label", "code", "error"])

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    return rows.mapInArrow(run, f"vec_id {kinds['vec_id']}, label {kinds['label']}, "
                                "code string, error long")


def vector_codes(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
                 rounds: int = ROUNDS) -> DataFrame:
    """Code and error of every vector, with the error of all vectors of its label.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns are not read.
    Rows without a usable vector (see ``whole_vectors``) are left out, and an empty table
    gives no rows. Repeated rows are coded each on its own, rows without an id too. Null
    labels count as one label. ``codebooks_sha256`` names the codebooks: the digest of all
    components in the order of part, entry and coordinate.
    """
    rows = stored(whole_vectors(vectors), "whole-vectors")
    books = learn_codebooks(rows, parts, entries, rounds)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    coded = stored(encode(rows, books), "codes")
    # Stored, so that Spark knows how many labels there are before it joins them.
    sums = stored(coded.groupBy(F.col("label").alias("own_label")).agg(
        F.sum("error").alias("label_error")), "label-errors")
    return coded.join(sums, F.col("label").eqNullSafe(F.col("own_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
