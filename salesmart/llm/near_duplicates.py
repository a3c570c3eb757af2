"""Near-duplicate documents by odd sketches over MinHash samples.

A document's set holds its distinct shingles of a few words. The steps:

1. One pass hashes each set and takes MinHash samples of it. Documents with
   equal sets form one class, so copies cost nothing further.
2. Classes that share a band of samples meet in a bucket. Each of them gets an
   odd sketch: many more samples, folded into a bitmap in which every sample
   flips one bit. Two sketches differ in few bits exactly when the sets are alike.
3. In a bucket, the sketches' XOR gives the likely similarity. Pairs that may
   reach the limit are candidates. In crowded buckets a class is first tied to one
   hub of each group that is surely alike, instead of to every member.
4. Candidates are confirmed on their full sets, and links joined to components.
5. Crowded buckets that still hold several components are compared again, every
   member outside the largest component against all: first with its likeliest
   partners, then with all that may reach the limit. By then only confirmed links
   join groups, as a hub that seemed alike may have failed on the full sets.

Two classes are compared in the first band they share only.

So a large group costs about its own length, and no link between different
components is left out. With 20 bands of 3 samples, two documents at the limit
of 0.8 miss each other in every band with a chance of one in a million.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.shared import stored

SHINGLE_WORDS = 5
PERCENT = 80
BANDS, ROWS = 20, 3
SAMPLES, SKETCH_BITS = 1024, 2048
#: A pair is a candidate from so much below the limit on: four standard errors.
SLACK = 0.055
#: Pairs so much above the limit count as linked while hubs are chosen.
SURE = 0.04
#: Buckets up to this size compare all their pairs.
SMALL = 8
#: Members of a crowded bucket that one task compares at once.
BLOCK = 2000
#: For each repeat over crowded buckets: whether hubs are chosen, and how many other
#: candidates a member has (None: all there are). The last one must leave none out.
REPEATS = ((True, 0), (True, 16), (False, 16), (False, None))

_RANDOM = np.random.default_rng(20240229)
_BYTE = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_FLIP = _RANDOM.integers(0, 1 << 32, (SAMPLES, 1), dtype=np.uint32)
_FACTOR = _RANDOM.integers(0, 1 << 31, (SAMPLES, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def _powers(n: int, base: np.uint64) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_UP = _powers(1 << 16, _BASE)
_DOWN = _powers(1 << 16, np.uint64(pow(int(_BASE), -1, 1 << 64)))


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of every word; words end at ASCII white space, A-Z count as a-z."""
    global _UP, _DOWN
    b = np.frombuffer(text.encode("utf-8", "replace").lower(), np.uint8)
    if len(b) > len(_UP):
        _UP = _powers(2 * len(b), _BASE)
        _DOWN = _powers(2 * len(b), np.uint64(pow(int(_BASE), -1, 1 << 64)))
    edges = np.flatnonzero(np.diff(_SPACE[b], prepend=True, append=True))
    start, end = edges[::2], edges[1::2]
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE[b] * _UP[:len(b)])))
    return _mixed((sums[end] - sums[start]) * _DOWN[start] + (end - start).astype(np.uint64))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles. A text of fewer words has its
    whole sequence as one; one without words has none."""
    w = word_hashes(text) if text else np.empty(0, np.uint64)
    if not len(w):
        return w
    n = min(words, len(w))
    total = np.full(len(w) - n + 1, n, np.uint64)
    for i in range(n):
        total = total * np.uint64(0xD6E8FEB86659FD93) + w[i:len(w) - n + 1 + i]
    return np.unique(_mixed(total))


def samples(shingles: np.ndarray, count: int) -> np.ndarray:
    """MinHash: the least value of the set under each of ``count`` permutations."""
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(count, np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(x), 512):
        np.minimum(least, ((x[at:at + 512] ^ _FLIP[:count]) * _FACTOR[:count]).min(axis=1),
                   out=least)
    return least


def bands(shingles: np.ndarray) -> np.ndarray:
    """One key for each band of samples."""
    rows = samples(shingles, BANDS * ROWS).reshape(BANDS, ROWS).astype(np.uint64)
    key = np.arange(BANDS, dtype=np.uint64)
    for i in range(ROWS):
        key = _mixed(key * _BASE + rows[:, i])
    return key.view(np.int64)


def odd_sketch(shingles: np.ndarray) -> bytes:
    """A bitmap in which every sample flips one bit."""
    own = np.arange(SAMPLES, dtype=np.uint64) * _BASE + samples(shingles, SAMPLES)
    at = (_mixed(own) % np.uint64(SKETCH_BITS)).astype(np.int64)
    return np.packbits(np.bincount(at, minlength=SKETCH_BITS) & 1).tobytes()


def set_key(shingles: np.ndarray) -> bytes:
    """Names a set; equal sets have equal names."""
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def likely_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Similarity of sets from their sketches (last axis: 64-bit words)."""
    differ = np.bitwise_count(a ^ b).sum(axis=-1, dtype=np.int64)
    return _SIMILARITY[differ]


#: By the number of differing bits.
_SIMILARITY = 1 + SKETCH_BITS / (4 * SAMPLES) * np.log(np.maximum(
    1e-9, 1 - 2 * np.arange(SKETCH_BITS + 1) / SKETCH_BITS))


def _as_words(sketches) -> np.ndarray:
    return np.frombuffer(b"".join(sketches), np.uint64).reshape(-1, SKETCH_BITS // 64)


def _signatures(docs: DataFrame, words: int) -> DataFrame:
    def run(batches):
        for batch in batches:
            sets = [shingle_set(text.as_py(), words) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([set_key(s) for s in sets], pa.binary()),
                 pa.array([bands(s) if len(s) else None for s in sets], pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "node", "bands"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, node binary, bands array<long>")


def _sketched(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """(node, text, sketch, band keys) of the wanted classes, read by their ``doc_id``."""
    def run(batches):
        for batch in batches:
            sets = [shingle_set(text.as_py(), words) for text in batch["text"]]
            # Of rows that share an id, only those with the class's set count.
            own = [set_key(s) == node.as_py() for s, node in zip(sets, batch["node"])]
            sketch = [odd_sketch(s) if o else None for s, o in zip(sets, own)]
            keys = [bands(s).tobytes() if o else None for s, o in zip(sets, own)]
            yield pa.RecordBatch.from_arrays(
                [batch["node"], batch["text"], pa.array(sketch, pa.binary()),
                 pa.array(keys, pa.binary())],
                names=["node", "text", "sketch", "keys"]).filter(pa.array(own, pa.bool_()))

    texts = docs.select("doc_id", "text").join(
        wanted, docs["doc_id"].eqNullSafe(wanted["doc_id"])).select("node", "text")
    return texts.mapInArrow(
        run, "node binary, text string, sketch binary, keys binary").dropDuplicates(["node"])


def _alike(low: float):
    """Pairs whose sketches may reach the limit."""
    def run(batches):
        for batch in batches:
            near = likely_similarity(_as_words(batch["sketch_a"].to_pylist()),
                                     _as_words(batch["sketch_b"].to_pylist())) >= low
            yield batch.select(["a", "b"]).filter(pa.array(near))

    return run


def _compare(low: float, sure: float, partners: int | None):
    """Candidates in one block of a crowded bucket: its sources against its targets."""
    def run(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("node", ignore_index=True)
        sketch, node, band = _as_words(block["sketch"]), block["node"], block["band"][0]
        keys = np.frombuffer(b"".join(block["keys"]), np.int64).reshape(-1, BANDS)
        label = pd.factorize(block["component"])[0]
        target = block["target"].to_numpy()
        pairs: list[tuple[int, int]] = []
        waiting: list[tuple[int, np.ndarray]] = []
        for i in np.flatnonzero(block["source"]):
            other = np.flatnonzero(target & (label != label[i]))
            other = other[(keys[other] == keys[i]).argmax(axis=1) == band]
            alike = likely_similarity(sketch[i], sketch[other])
            order = np.argsort(-alike, kind="stable")[:int((alike >= low).sum())]
            other, alike = other[order], alike[order]
            hubs = other[alike >= sure]
            if len(hubs):
                groups, first = np.unique(label[hubs], return_index=True)
                pairs += [(i, j) for j in hubs[first]]
                label[np.isin(label, groups)] = label[i]
            waiting.append((i, other))
        for i, other in waiting:
            pairs += [(i, j) for j in other[label[other] != label[i]][:partners]]
        return pd.DataFrame({"a": [min(node[i], node[j]) for i, j in pairs],
                             "b": [max(node[i], node[j]) for i, j in pairs]})

    return run


def _blocks(members: DataFrame, first: bool) -> DataFrame:
    """Rows of ``members`` (band, key, node, sketch, component), and the number ``n`` of
    rows in their bucket, dealt to blocks.

    At first each bucket is cut into blocks compared within. Later only buckets
    with several components count, and every block of members outside the
    largest component meets every block of the bucket.

    Blocks are dealt to tasks one by one. Left to itself, Spark would keep the rows
    where they were counted, so that all blocks of a large bucket shared one task.
    """
    bucket = ["band", "key"]
    block = [*bucket, "i", "j"]
    if first:
        n = F.ceil(F.col("n") / BLOCK)
        return members.select(
            *bucket, F.lit(0).cast("long").alias("i"),
            F.pmod(F.xxhash64("node"), n).alias("j"), "node", "sketch", "keys", "component",
            F.lit(True).alias("source"), F.lit(True).alias("target")).repartition(*block)
    by_component = members.groupBy(*bucket, "component").agg(F.count("*").alias("n"))
    # Stored, so that Spark knows whether these few rows are small enough to send around.
    sizes = stored(by_component.groupBy(*bucket).agg(
        F.sum("n").alias("n"), F.max(F.struct("n", "component")).alias("top")
    ).where(F.col("top.n") < F.col("n")), "crowds")
    members = members.drop("n")
    here, strays = F.ceil(F.col("n") / BLOCK), F.ceil((F.col("n") - F.col("top.n")) / BLOCK)
    own = members.join(sizes, bucket).select(
        *bucket, "node", "sketch", "keys", "component", here.alias("blocks"), strays.alias("strays"),
        (F.col("component") != F.col("top.component")).alias("stray"),
        F.xxhash64("node").alias("h"))
    target = own.select("*", F.explode(F.sequence(F.lit(0), F.col("strays") - 1)).alias("i"),
                        F.pmod("h", "blocks").alias("j"), F.lit(False).alias("source"),
                        F.lit(True).alias("target"))
    source = own.where("stray").select(
        "*", F.pmod("h", "strays").alias("i"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("j"),
        F.lit(True).alias("source"), F.lit(False).alias("target"))
    return target.unionByName(source).repartition(*block).groupBy(*block, "node").agg(
        F.first("sketch").alias("sketch"), F.first("keys").alias("keys"),
        F.first("component").alias("component"), F.max("source").alias("source"),
        F.max("target").alias("target"))


def _confirmed(texts: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs of classes whose full sets are similar enough."""
    def run(batches):
        last, left = None, None
        for batch in batches:
            kept = []
            for a, text_a, text_b in zip(batch["a"].to_pylist(), batch["text_a"], batch["text_b"]):
                if a != last:
                    last, left = a, shingle_set(text_a.as_py(), words)
                right = shingle_set(text_b.as_py(), words)
                union = len(np.union1d(left, right))
                kept.append(100 * (len(left) + len(right) - union) >= percent * union)
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    own = texts.select("node", "text")
    return (pairs.join(own.toDF("b", "text_b"), "b").join(own.toDF("a", "text_a"), "a")
            .select("a", "b", "text_a", "text_b").mapInArrow(run, "a binary, b binary"))


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every linked node; a component's name is its least node.

    Alternates between tying every neighbour to the least one among those above
    and those below a node until each component is a star.
    """
    edges, before = stored(links.select("a", "b").distinct(), "links"), None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"),
                                                             F.col("m").alias("b"))
                 .where("a != b"))
        below = large.groupBy("a").agg(F.min("b").alias("m"))
        edges = stored(large.join(below, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                       .where("a != b").union(below.select("a", F.col("m").alias("b")))
                       .distinct(), "stars")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            roots = edges.select(F.col("b").alias("node")).distinct()
            return edges.toDF("node", "component").union(
                roots.select("node", F.col("node").alias("component")))
        before = now


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT
                    ) -> DataFrame:
    """One row for each document: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    Two documents are linked when ``percent`` of the shingles of either are
    shared. ``component_id`` is the least ``doc_id`` reachable over links, and
    ``kept`` marks the document of that id. ``docs`` has ``doc_id`` and ``text``;
    other columns are not read. Null texts and texts without words have no
    shingles and stand alone. Rows that repeat an id each get the component of
    their own text. A null id is never a component's name unless no other is
    there; such a row is kept if its component has no named document.
    """
    low, sure = percent / 100 - SLACK, percent / 100 + SURE
    all_docs = stored(_signatures(docs, words), "signatures")
    full = all_docs.where("n_shingles > 0")
    classes = stored(full.groupBy("node").agg(F.min("doc_id").alias("doc_id"),
                                              F.first("bands").alias("bands")), "classes")
    rows = classes.select("node", "doc_id", F.posexplode("bands").alias("band", "key"))
    shared = rows.groupBy("band", "key").agg(F.count("*").alias("n")).where("n > 1")
    met = stored(rows.join(shared, ["band", "key"]), "buckets")
    texts = stored(_sketched(docs, met.select("node", "doc_id").distinct(), words), "sketches")
    members = stored(met.drop("doc_id").join(texts.select("node", "sketch", "keys"), "node"),
                     "members")

    few = members.where(F.col("n") <= SMALL).select("band", "key", "node", "sketch")
    pairs = few.toDF("band", "key", "a", "sketch_a").join(
        few.toDF("band", "key", "b", "sketch_b"), ["band", "key"]).where("a < b").select(
        "a", "b", "sketch_a", "sketch_b").mapInArrow(_alike(low), "a binary, b binary")
    crowded = members.where(F.col("n") > SMALL)

    checked = label = None
    for hubs, partners in REPEATS:
        own = crowded.withColumn("component", F.col("node")) if label is None else (
            crowded.join(label, "node", "left")
            .withColumn("component", F.coalesce("component", "node")))
        found = _blocks(own, checked is None).groupBy("band", "key", "i", "j").applyInPandas(
            _compare(low, sure if hubs else np.inf, partners), "a binary, b binary")
        new = stored((found.union(pairs) if checked is None else
                      found.join(checked, ["a", "b"], "left_anti")).distinct(), "pairs")
        checked = new if checked is None else checked.union(new)
        links = stored(_confirmed(texts, new, words, percent), "links")
        if not links.isEmpty():
            known = [] if label is None else [label.toDF("a", "b").where("a != b")]
            label = stored(components(reduce(DataFrame.union, known, links)), "components")

    named = classes.select("node", "doc_id")
    if label is not None:
        own = named.join(label, "node", "left").withColumn(
            "component", F.coalesce("component", "node"))
        named = own.join(own.groupBy("component").agg(F.min("doc_id").alias("component_id")),
                         "component").select("node", "component_id")
    else:
        named = named.withColumnRenamed("doc_id", "component_id")
    linked = full.join(named, "node").select("doc_id", "n_shingles", "component_id")
    alone = all_docs.where("n_shingles = 0").select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
