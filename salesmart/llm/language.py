"""Language identification with averaged subword embeddings.

A text is the average of the embeddings of its subwords (runs of two to four
bytes of the lower-cased text, hashed to buckets), and a linear softmax over
that average gives the language. Embeddings and softmax are trained together by
stochastic gradient descent on a bounded sample. As both are linear, scoring
needs only one row of class scores for each bucket.

Confidence is calibrated on held-back training texts: a temperature scales it,
and a text is rejected when its confidence, or the share of its subwords that
training has met, is lower than for nearly all texts of the known languages.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

BUCKETS = 1 << 16
#: Labelled texts a language is learned from, at most.
TEXTS_A_LANGUAGE = 600
UNKNOWN = "und"
PREDICTIONS = "doc_id long, lang_pred string, score double, rejected boolean"
CHUNK = 1 << 16

#: ASCII letters and all bytes of other characters stand; the rest counts as space.
_BYTES = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.uint32)


def subwords(text: str) -> np.ndarray:
    """Buckets of every run of two, three and four bytes."""
    b = _BYTES[np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8)]
    found, code = [], b
    for n in (2, 3, 4):
        code = code[:-1] * np.uint32(257) + b[n - 1:]
        found.append((code * np.uint32(2654435761)) >> np.uint32(16))
    return np.concatenate(found).astype(np.intp)


def has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


@dataclass
class LanguageModel:
    """``table``: class scores for each bucket; last, whether training met it."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    least_score: float = 0.0
    least_known: float = 0.0

    def logits(self, text: str) -> tuple[np.ndarray, float]:
        """Class scores and the share of known subwords of a whole text."""
        total, n = np.zeros(self.table.shape[1]), 0
        for at in range(0, len(text), CHUNK):
            own = subwords(text[at:at + CHUNK])
            total += np.ones(len(own), np.float32) @ np.take(self.table, own, axis=0, mode="clip")
            n += len(own)
        mean = total / max(n, 1)
        return mean[:-1] + self.bias, float(mean[-1])

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """(language, confidence, rejected)."""
        if not self.languages or not has_letter(text):
            return UNKNOWN, 0.0, True
        logits, known = self.logits(text)
        p = softmax(logits * self.temperature)
        best = int(p.argmax())
        return (self.languages[best], float(p[best]),
                bool(p[best] < self.least_score or known < self.least_known))


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max())
    return e / e.sum()


def train(texts: list[str], labels: list[str], dimensions: int = 16, epochs: int = 6,
          rate: float = 2.0, rejected_share: float = 0.001,
          margin: float = 0.6, seed: int = 7) -> LanguageModel:
    """Fits embeddings and softmax, then calibrates on every fifth text.

    The limits of rejection are the confidence and known share that all but
    ``rejected_share`` of the rightly named held-back texts reach, times ``margin``.
    Without texts the model knows no language.
    """
    languages = sorted(set(labels))
    if not texts:
        return LanguageModel([], np.zeros((BUCKETS, 1), np.float32), np.zeros(0, np.float32))
    y = np.array([languages.index(x) for x in labels])
    rng = np.random.default_rng(seed)
    embeddings = rng.normal(0, 0.1, (BUCKETS, dimensions)).astype(np.float32)
    weights = rng.normal(0, 0.1, (len(languages), dimensions)).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    order = rng.permutation(len(texts))
    held, fitted = order[::5], np.setdiff1d(order, order[::5])
    if not len(fitted):
        held = fitted = order
    bags = {i: np.unique(subwords(texts[i]), return_counts=True) for i in fitted}
    met = np.zeros(BUCKETS, np.float32)
    for own, _ in bags.values():
        met[own] = 1
    steps, step = epochs * len(fitted), 0
    for _ in range(epochs):
        for i in rng.permutation(fitted):
            own, counts = bags[i]
            share = (counts / counts.sum()).astype(np.float32)
            rows = embeddings[own]
            mean = share @ rows
            error = softmax(weights @ mean + bias).astype(np.float32)
            error[y[i]] -= 1
            pace = np.float32(rate * (1 - step / steps))
            # A bucket's share is small, so its embedding takes a longer step.
            embeddings[own] = rows - pace * 50 * np.outer(share, error @ weights)
            weights -= pace * 0.2 * np.outer(error, mean)
            bias -= pace * 0.01 * error
            step += 1
    table = np.column_stack([embeddings @ weights.T, met]).astype(np.float32)
    model = LanguageModel(languages, table, bias)
    found = [model.logits(texts[i]) for i in held]
    logits, known = np.array([x for x, _ in found]), np.array([k for _, k in found])

    def probabilities(t: float) -> np.ndarray:
        return np.array([softmax(x * t) for x in logits])

    def loss(t: float) -> float:
        return -np.log(probabilities(t)[np.arange(len(held)), y[held]] + 1e-12).mean()

    model.temperature = min(np.geomspace(0.1, 10, 25).tolist(), key=loss)
    best = probabilities(model.temperature).max(axis=1)
    right = logits.argmax(axis=1) == y[held]
    if right.any():
        model.least_score = float(np.quantile(best[right], rejected_share)) * margin
        model.least_known = float(np.quantile(known[right], rejected_share)) * margin
    return model


def learn_languages(docs: DataFrame, usable: Column | None = None,
                    most: int = TEXTS_A_LANGUAGE) -> LanguageModel:
    """Trains on ``most`` texts at most of each ``lang`` among the usable rows, chosen by a hash
    of id and text, so the sample is the same in every run and has few copies of one text."""
    rows = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    if usable is not None:
        rows = rows.where(usable)
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    chance = F.lit(0.0)
    for lang, n in counts.items():  # somewhat more than needed; the window below takes the first
        chance = F.when(F.col("lang") == lang, F.lit(min(1.0, 1.2 * most / n))).otherwise(chance)
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20))
    drawn = rows.select("text", "lang", place.alias("place")).where(F.col("place") < chance * (1 << 20))
    first = F.row_number().over(W.partitionBy("lang").orderBy("place", "text"))
    sample = (drawn.withColumn("nth", first).where(F.col("nth") <= most)
              .orderBy("lang", "nth").select("text", "lang").toPandas())
    return train(sample["text"].tolist(), sample["lang"].tolist())


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Language, confidence and rejection of every whole text.

    ``docs`` has ``doc_id`` and ``text``; other columns are not read. A text that is
    null or has no letter is ``und`` with score 0 and rejected, as is every text
    if nothing was learned. Repeated rows are judged each on its own.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            found = [shared.value.predict(t.as_py()) for t in batch["text"]]
            lang, score, rejected = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), pa.array(lang, pa.string()),
                 pa.array(score, pa.float64()), pa.array(rejected, pa.bool_())],
                names=["doc_id", "lang_pred", "score", "rejected"])

    return docs.select("doc_id", "text").mapInArrow(run, PREDICTIONS)


def keep_known(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents that are not rejected, all columns, null ``lang`` filled in."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            found = [shared.value.predict(t.as_py()) for t in batch["text"]]
            at = batch.schema.get_field_index("lang")
            lang = [old or new for old, (new, _, _) in zip(batch["lang"].to_pylist(), found)]
            yield batch.set_column(at, "lang", pa.array(lang, batch.schema.field(at).type)).filter(
                pa.array([not rejected for _, _, rejected in found], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
