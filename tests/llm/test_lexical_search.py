"""Ranked search against scores worked out for every document."""

import math
import random
import re
from collections import Counter

import numpy as np

from salesmart.llm import lexical_search as ls

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def by_brute_force(docs, items, k):
    own = [(i, terms(t)) for i, t in docs]
    own = [(i, t) for i, t in own if t]
    n_docs, n_words = len(own), sum(len(t) for _, t in own)
    held = Counter(t for _, u in own for t in set(u))
    rows = []
    for item, text in items:
        found = []
        for i, t in own:
            m, score = 10 + 90 * len(t) * n_docs // n_words, 0
            for term in set(terms(text)):
                w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[term] + 1)))
                score += w * (1_000_000_000 * t.count(term) // (1000 * t.count(term) + 8 * m))
            if score > 0:
                found.append((-score, i))
        rows += [(item, n, i, -s) for n, (s, i) in enumerate(sorted(found)[:k], 1)]
    return sorted(rows)


def made_up(seed, n):
    """Texts in which few words are frequent and most are rare."""
    rng = random.Random(seed)
    vocabulary = [f"wort{i}" if i % 3 else f"Ñandú{i}" for i in range(400)]
    weights = [1 / (i + 1) for i in range(400)]
    return [" ".join(rng.choices(vocabulary, weights, k=rng.choice([3, 30, 200]))) for _ in range(n)]


def test_ranks_equal_those_of_all_scores(spark):
    docs = list(enumerate(made_up(1, 300)))
    docs += [(400 + i, docs[5][1]) for i in range(20)]  # ties
    docs += [(900, None), (901, ""), (902, "... --"), (903, docs[6][1] * 50)]
    items = list(enumerate(made_up(2, 12))) + [(50, None), (51, "!?"), (52, "unheard of"), (53, docs[5][1])]
    found = ls.ranked_documents(
        spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, term int, n int")
        .repartition(4), spark.createDataFrame(items, "item_id int, text string"), k=7)
    assert dict(found.dtypes)["item_id"] == "int"
    assert sorted(map(tuple, found.collect())) == by_brute_force(docs, items, 7)


def test_bounds_hold_and_exclude(spark):
    rng = np.random.default_rng(4)
    sizes = rng.integers(1, 40, 2000)
    term = np.concatenate([np.sort(rng.choice(300, n, replace=False)) for n in sizes])
    times = rng.geometric(0.6, len(term))
    block = ls.Block(np.arange(2000), rng.integers(10, 900, 2000), np.append(0, np.cumsum(sizes)),
                     term, times, 300, slices=512)
    scored = 0
    for _ in range(30):
        own = np.sort(rng.choice(300, 12, replace=False))
        weight = rng.integers(100, 9000, 12)
        scores = block.scores(np.arange(2000), own, weight)
        assert (block.bounds(own, weight) >= scores).all()
        best = ls.Best(10)
        scored += ls.search(block, own, weight, best)
        assert best.ids.tolist() == np.lexsort((np.arange(2000), -scores))[:10].tolist()
    assert scored < 30 * 2000 / 4


def test_items_in_several_blocks_and_empty_tables(spark, odd_documents, no_documents, monkeypatch):
    items = spark.createDataFrame([(i, "river stone " * 3, 0) for i in "abcdef"] + [(None, "stone", 1)],
                                  "item_id string, text string, score int")
    whole = sorted(ls.ranked_documents(odd_documents, items).collect())
    monkeypatch.setattr(ls, "TERMS_AT_ONCE", 1)
    assert sorted(ls.ranked_documents(odd_documents, items, most=40).collect()) == whole
    assert len({r.item_id for r in whole}) == 6
    assert ls.ranked_documents(no_documents, items).count() == 0
    assert ls.ranked_documents(odd_documents, items.where("false")).count() == 0
