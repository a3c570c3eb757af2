"""Near-duplicates against all pairs of sets."""

import random
import re
import string

import numpy as np
import pandas as pd

from salesmart.llm import near_duplicates as nd

from .conftest import WORDS


def shingles(text, n):
    lower = (text or "").translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", lower) if w]
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def expected(docs, n, percent=80):
    sets = {i: shingles(t, n) for i, t in docs}
    name = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                low, high = sorted((name[a], name[b]))
                name = {k: low if v == high else v for k, v in name.items()}
    return {i: (len(sets[i]), name[i], name[i] == i) for i in sets}


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(9)
    docs = []
    for group in range(12):
        base = [rng.choice(WORDS) + str(rng.randint(0, 40)) for _ in range(rng.randint(30, 90))]
        # One crowded group, whose members differ by up to a third.
        for copy in range(60 if group == 0 else rng.randint(1, 6)):
            own = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 3, 4])):
                own[rng.randrange(len(own))] = f"changed{rng.randint(0, 99)}"
            docs.append(" ".join(own).upper() if copy % 5 == 4 else "\n".join(own))
    docs += ["few words", "FEW  words", "", None, " \t", "a\x85b c d e", "one", "one"]
    rng.shuffle(docs)
    rows = list(enumerate(docs, 100))
    found = nd.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=4)
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == expected(rows, 4)


def test_last_repeat_leaves_out_no_pair_of_different_components():
    rng = np.random.default_rng(7)
    base = rng.integers(0, 1 << 63, 1000, dtype=np.uint64)
    sets = [np.unique(np.concatenate((base, rng.integers(0, 1 << 63, 20, dtype=np.uint64))))
            for _ in range(10)]
    keys = np.arange(nd.BANDS, dtype=np.int64).tobytes()
    block = pd.DataFrame({
        "band": 0, "node": [bytes([i]) for i in range(10)], "sketch": map(nd.odd_sketch, sets),
        "keys": [keys] * 10, "component": [bytes([i // 5]) for i in range(10)],
        "source": [i < 5 for i in range(10)], "target": True})
    hubs, partners = nd.REPEATS[-1]
    found = nd._compare(0.8 - nd.SLACK, 0.8 + nd.SURE if hubs else np.inf, partners)(block)
    # Every pair seems surely alike, and none is confirmed yet.
    assert set(zip(found["a"], found["b"])) == {
        (bytes([i]), bytes([j])) for i in range(5) for j in range(5, 10)}


def test_odd_rows(odd_documents, no_documents):
    found = nd.near_duplicates(odd_documents).collect()
    assert len(found) == odd_documents.count()
    own = {r["doc_id"]: r for r in found}
    assert [own[i]["n_shingles"] for i in (2, 3, 4, 7)] == [0, 0, 0, 1]
    assert all(r["component_id"] == r["doc_id"] and r["kept"] for r in found)
    assert nd.near_duplicates(no_documents).count() == 0


def test_sketches_estimate_high_similarity():
    rng = np.random.default_rng(4)
    for shared in (800, 900, 980):
        both = rng.integers(0, 1 << 63, 2000 - shared, dtype=np.uint64)
        a, b = both[:1000], np.concatenate((both[:shared], both[1000:]))
        sketch = [np.frombuffer(nd.odd_sketch(x), np.uint64) for x in (a, b)]
        true = shared / (2000 - shared)
        assert abs(float(nd.likely_similarity(*sketch)) - true) < nd.SLACK


def test_components_of_a_chain_and_a_star(spark):
    links = [(bytes([i]), bytes([i + 1])) for i in range(1, 30)]
    links += [(b"\x40", bytes([i])) for i in range(0x41, 0x60)]
    found = dict(map(tuple, nd.components(spark.createDataFrame(links, "a binary, b binary")).collect()))
    assert {bytes(v) for k, v in found.items() if bytes(k) < b"\x40"} == {b"\x01"}
    assert {bytes(v) for k, v in found.items() if bytes(k) >= b"\x40"} == {b"\x40"}
    assert len(found) == 62
