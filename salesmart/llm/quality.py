"""Document quality by a regularised quadratic discriminant.

Every document is described by statistics of its whole text, transformed so that
they spread evenly. Each class of labelled documents has a mean and a covariance
of them; the covariance is drawn towards the one all classes share and towards a
sphere, so few or like documents cannot make it singular. The score compares the
two log densities, whose Mahalanobis distances come from Cholesky factors that
are computed once.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.shared import remainder, stored

STATISTICS = ("size", "word_length", "letters", "capitals", "digits", "marks", "other_bytes",
              "byte_entropy", "compressed", "distinct_words", "distinct_lines", "word_spread")
GOOD = 0.7
#: Shares of the common covariance and of the sphere that are tried.
SETTINGS = [(pooled, sphere) for pooled in (0.1, 0.3, 0.5, 0.8) for sphere in (0.01, 0.05, 0.2)]

_B = np.arange(256)
_UPPER, _LOWER, _DIGIT = (np.isin(_B, [*map(ord, s)]) for s in (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"))
_GROUPS = np.stack([_UPPER | _LOWER | (_B >= 128), _UPPER, _DIGIT,
                    (_B > 32) & (_B < 127) & ~(_UPPER | _LOWER | _DIGIT), _B >= 128]).astype(float)


def statistics(text: str | None) -> np.ndarray:
    """The transformed statistics of one text; null counts as empty."""
    raw = (text or "").encode("utf-8", "replace")
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    n, words, lines = len(raw) or 1, raw.split(), raw.split(b"\n")
    shares = _GROUPS @ counts / n
    p = counts[counts > 0] / n
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    return np.array([
        np.log1p(len(raw)), np.log1p(lengths.mean() if words else 0), *np.sqrt(shares),
        -(p * np.log2(p)).sum(), np.log(len(zlib.compress(raw, 1)) / n),
        np.log((len(set(words)) + 1) / (len(words) + 1)),
        np.log((len(set(lines)) + 1) / (len(lines) + 1)),
        np.log1p(lengths.std() if words else 0)])


@dataclass
class Discriminant:
    """Class means, inverse Cholesky factors and log weights, by label 0 and 1."""

    scale: np.ndarray
    means: np.ndarray
    factors: np.ndarray
    weights: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for rows of statistics."""
        x = x / self.scale
        density = [w - 0.5 * (((x - m) @ f.T) ** 2).sum(axis=1)
                   for m, f, w in zip(self.means, self.factors, self.weights)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def fit(moments: dict[int, np.ndarray], pooled: float = 0.5, sphere: float = 0.05
        ) -> Discriminant:
    """The discriminant from each label's moments.

    ``moments[label]`` is the sum of the outer products of (1, statistics). A label
    without documents gets the other's shape and half a document's weight.
    """
    d = len(STATISTICS)
    zero = np.zeros((d + 1, d + 1))
    own = [moments.get(label, zero) for label in (0, 1)]
    n = np.array([m[0, 0] for m in own])
    mean_all = sum(own)[0, 1:] / max(n.sum(), 1)
    means = np.array([m[0, 1:] / m[0, 0] if m[0, 0] else mean_all for m in own])
    scatter = [m[1:, 1:] - m[0, 0] * np.outer(c, c) for m, c in zip(own, means)]
    shared = sum(scatter) / max(n.sum(), 1)
    scale = np.sqrt(np.maximum(shared.diagonal(), 1e-6))
    unit = np.outer(scale, scale)
    factors, weights = [], []
    for s, k in zip(scatter, n):
        # With few documents the shared covariance counts more.
        share = max(pooled, d / (k + d))
        cov = (1 - share) * s / max(k, 1) / unit + share * shared / unit
        cov = (1 - sphere) * cov + sphere * max(np.trace(cov) / d, 1e-3) * np.eye(d)
        cholesky = np.linalg.cholesky(cov)
        factors.append(np.linalg.inv(cholesky))
        weights.append(np.log((k + 0.5) / (n.sum() + 1)) - np.log(cholesky.diagonal()).sum())
    return Discriminant(scale, means / scale, np.array(factors), np.array(weights))


def described(docs: DataFrame) -> DataFrame:
    """``doc_id`` and one column for each statistic of the whole text."""
    def run(batches):
        for batch in batches:
            x = np.array([statistics(t.as_py()) for t in batch["text"]]).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, x.T.copy())],
                                             names=["doc_id", *STATISTICS])

    own = docs.select("doc_id", "text")
    kind = own.schema["doc_id"].dataType.simpleString()
    return own.mapInArrow(run, ", ".join([f"doc_id {kind}", *(f"{s} double" for s in STATISTICS)]))


def _losses(rows: DataFrame, models: list[Discriminant]) -> list[float]:
    """Summed log loss of each model over rows with a ``quality``."""
    def run(batches):
        total = np.zeros(len(models))
        for batch in batches:
            x = np.column_stack([batch[s].to_numpy() for s in STATISTICS])
            good = batch["quality"].to_numpy() == 1
            for i, model in enumerate(models):
                p = np.clip(model.scores(x), 1e-6, 1 - 1e-6)
                total[i] -= np.log(np.where(good, p, 1 - p)).sum()
        yield pa.RecordBatch.from_arrays([pa.array(range(len(models)), pa.int64()), pa.array(total)],
                                         names=["model", "loss"])

    sums = rows.mapInArrow(run, "model long, loss double").groupBy("model").agg(F.sum("loss")).collect()
    return [loss for _, loss in sorted(sums)]


def learn_quality(rows: DataFrame) -> Discriminant:
    """Fits on every row of statistics with a ``quality`` of 0 or 1.

    Spark sums the products of all pairs of statistics for each label; only those
    sums reach this process. How much the covariances are drawn together is chosen on every
    fifth of these rows, by a fit on the others."""
    names = [F.lit(1.0), *map(F.col, STATISTICS)]
    at = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
    rows = rows.where(F.col("quality").isin(0, 1)).withColumn("tuning", remainder("doc_id", 5) == 0)
    sums = rows.groupBy("quality", "tuning").agg(
        *[F.sum(names[i] * names[j]).alias(f"s_{i}_{j}") for i, j in at]).collect()
    parts: dict[bool, dict[int, np.ndarray]] = {True: {}, False: {}}
    for r in sums:
        m = parts[bool(r["tuning"])][r["quality"]] = np.zeros((len(names), len(names)))
        for i, j in at:
            m[i, j] = m[j, i] = r[f"s_{i}_{j}"]
    best = 0.5, 0.05
    if len(parts[False]) == len(parts[True]) == 2:
        losses = _losses(rows.where("tuning").select("quality", *STATISTICS),
                         [fit(parts[False], *s) for s in SETTINGS])
        best = SETTINGS[int(np.argmin(losses))]
    labels = set(parts[True]) | set(parts[False])
    return fit({label: sum(p[label] for p in parts.values() if label in p) for label in labels}, *best)


def score_quality(docs: DataFrame, labels: DataFrame, usable: Column | None = None,
                  good: float = GOOD) -> DataFrame:
    """One row for each document: ``doc_id``, ``score`` (0 to 1) and ``predicted``.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``quality``; other
    columns are not read. ``usable`` limits the labels learned from. Null texts
    score as empty ones, null labels are left out, repeated rows are scored each on
    its own, and without any label every score is a half.
    """
    rows = stored(described(docs), "statistics")
    known = labels.where(F.col("quality").isNotNull()).select("doc_id", "quality")
    model = learn_quality(rows.join(known if usable is None else known.where(usable), "doc_id"))

    def run(batches):
        for batch in batches:
            x = np.column_stack([batch[s].to_numpy() for s in STATISTICS])
            score = model.scores(x)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(score), pa.array((score >= good).astype(np.int32))],
                names=["doc_id", "score", "predicted"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, score double, predicted int")
