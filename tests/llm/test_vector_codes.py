"""Vector codes against plain loops over all entries."""

import hashlib
import math

import numpy as np
import pytest

from salesmart.llm import vector_codes as vc

KIND = "vec_id long, embedding array<float>, label int, code string, error string"


def by_brute_force(rows, parts, entries, rounds):
    kept = sorted((i, [math.floor(4096 * float(np.float32(x))) for x in v], label) for i, v, label in rows)
    size = len(kept[0][1]) // parts
    cut = [[v[p * size:(p + 1) * size] for p in range(parts)] for _, v, _ in kept]
    books = [[c[p] for c in cut[:entries]] for p in range(parts)]

    def nearest(book, x):
        return min((sum((a - b) ** 2 for a, b in zip(e, x)), i) for i, e in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            own = {}
            for c in cut:
                own.setdefault(nearest(books[p], c[p])[1], []).append(c[p])
            for i, members in own.items():
                books[p][i] = [sum(x) // len(members) for x in zip(*members)]
    found = [[nearest(books[p], c[p]) for p in range(parts)] for c in cut]
    errors = [sum(d for d, _ in f) for f in found]
    labels = {}
    for (_, _, label), e in zip(kept, errors):
        labels[label] = labels.get(label, 0) + e
    text = ",".join(str(x) for book in books for e in book for x in e)
    digest = hashlib.sha256(text.encode()).hexdigest()
    return sorted((i, "".join(f"{k:02x}" for _, k in f), e, labels[label], digest)
                  for (i, _, label), f, e in zip(kept, found, errors))


@pytest.mark.parametrize("entries", [5, 70])
def test_codes_equal_those_of_all_distances(spark, entries):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(0, 0.2, 12).round(2).tolist(), [0, 1, None][i % 3]) for i in range(150)]
    rows += [(200 + i, rows[3][1], 1) for i in range(60)]  # many equal vectors
    odd = [(1000, None, 1), (1001, [], 1), (1002, [None] * 12, 1), (1003, [math.nan] * 12, None),
           (-5, [math.inf] + [0.0] * 11, 1)]
    table = spark.createDataFrame([(*r, "x", "y") for r in rows + odd], KIND).repartition(5)
    found = vc.vector_codes(table, parts=4, entries=entries, rounds=3).collect()
    assert sorted(map(tuple, found)) == by_brute_force(rows, 4, entries, 3)


def test_slices_keep_the_nearest_and_rule_out_others():
    rng = np.random.default_rng(2)
    entries, x = rng.integers(-500, 500, (100, 3)), rng.integers(-700, 700, (2000, 3))
    own = vc.Slices(entries)
    distances = ((x[:, None] - entries) ** 2).sum(axis=2)
    index, least = own.nearest(x)
    assert (index == distances.argmin(axis=1)).all() and (least == distances.min(axis=1)).all()
    assert np.bitwise_count(own.candidates(x)).sum() < x.shape[0] * 50


def test_empty_tables_and_vectors_that_do_not_fit(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0], 1, "", ""), (2, [1.0], 1, "", "")], KIND)
    assert vc.vector_codes(table.where("false")).count() == 0
    with pytest.raises(ValueError, match="equal lengths"):
        vc.vector_codes(table, parts=1)
