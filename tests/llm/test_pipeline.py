"""The stages one after another on made-up documents."""

import random

import corpus_pipeline

from .conftest import WORDS


def test_stages_keep_columns_and_take_effect(spark, tmp_path):
    rng = random.Random(4)

    def prose(n):
        return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ing"]) for _ in range(n))

    item = prose(30)
    texts = [prose(80) for _ in range(30)]
    texts += [texts[3], texts[4] + " end", f"{prose(60)} {item} {prose(60)}", item,
              f"{prose(40)} password=abcd12345 {prose(9)}", None, "12345", "Привет мир это русский текст"]
    docs = spark.createDataFrame([(i, t, "en" if i < 35 else None, "s", len(t or ""))
                                  for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)), "test-stage")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    kept = {r["doc_id"]: r for r in docs.collect()}
    assert set(kept) == {*range(30), 32, 34}
    assert item not in kept[32]["text"] and "abcd12345" not in kept[34]["text"]
    assert all(r["n_chars"] == len(r["text"]) for r in kept.values())
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in pieces.select("doc_id").collect()} == set(kept)


def test_repeated_and_missing_ids_lose_copies_only(spark):
    rng = random.Random(6)
    a, b, c, d = (" ".join(rng.choice(WORDS) for _ in range(40)) for _ in range(4))
    # Made up: a row loaded twice, an id with two texts, and copies without an id.
    docs = spark.createDataFrame([(1, a, 5), (1, a, 5), (2, a, 6), (2, b, 77), (None, c, 8), (None, c, 8),
                                  (None, d, 9), (3, d, 78)], "doc_id long, text string, row long")
    kept = corpus_pipeline.one_of_each_group(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, a, 5), (2, b, 77), (None, c, 8), (3, d, 78)], key=str)
