"""Quality, language and URL models on rows held out from training."""

import random

from pyspark.sql import functions as F

from salesmart.llm import language, quality, url_filter

from .conftest import WORDS

GERMAN = ("der die das und nicht eine werden haben ich sie zwischen durch immer heute straße "
          "schön größer übung menschen arbeit zeitung kinder").split()
FRENCH = ("le la les et ne pas une être avoir nous vous entre toujours aujourd'hui rue beau "
          "élève français travail journal enfants château").split()


def texts(words, n, seed, longest=40):
    rng = random.Random(seed)
    return [" ".join(rng.choice(words) for _ in range(rng.randint(3, longest))) for _ in range(n)]


def test_languages_of_held_out_texts(spark, odd_documents, no_documents):
    rows = [(t, lang) for lang, w in (("en", WORDS), ("de", GERMAN), ("fr", FRENCH))
            for t in texts(w, 80, lang)]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)],
                                 "doc_id long, text string, lang string")
    model = language.learn_languages(docs, usable=F.col("doc_id") % 3 != 1)
    found = language.identify(docs, model).join(docs, "doc_id").where("doc_id % 3 = 1")
    assert found.where("lang = lang_pred").count() >= 0.95 * found.count()
    assert found.where("rejected").count() <= 2
    odd = {r["doc_id"]: r for r in language.identify(odd_documents, model).collect()}
    assert all(tuple(odd[i])[1:] == ("und", 0.0, True) for i in (2, 3, 4, 6))
    assert odd[0]["lang_pred"] == "en" and not odd[0]["rejected"] and odd[8]["rejected"]
    assert {r["doc_id"] for r in language.keep_known(odd_documents, model).collect()} >= {0, 1, 5, None}
    none = language.learn_languages(no_documents)
    assert {r["lang_pred"] for r in language.identify(odd_documents, none).collect()} == {"und"}


def test_one_text_repeated_does_not_fill_the_sample(spark, monkeypatch):
    learned = []
    monkeypatch.setattr(language, "train", lambda t, lang: learned.append(list(zip(t, lang))))
    docs = spark.range(30_000).selectExpr(
        "id doc_id", "if(id % 10 = 0, concat('own text ', id), 'copy') text", "if(id % 3 = 0, 'en', 'de') lang")
    for rows in (docs, docs.withColumn("doc_id", F.lit(1))):
        language.learn_languages(rows, most=50)
        assert max(sum(lang == own for _, lang in learned[-1]) for own in ("en", "de")) <= 50
    assert len(set(learned[0])) > 5


def test_quality_of_held_out_texts(spark, odd_documents, no_documents):
    good = texts(WORDS, 120, 1, 200)
    bad = [" ".join([w.upper() + "!!"] * 30) for w in texts(WORDS, 60, 2, 4)]
    docs = spark.createDataFrame(list(enumerate(good + bad)), "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") < 120).cast("int").alias("quality"),
                         F.lit(0.0).alias("score"))
    found = quality.score_quality(docs, labels, usable=F.col("doc_id") % 3 != 0)
    held = found.join(labels.drop("score"), "doc_id").where("doc_id % 3 = 0")
    assert held.where("predicted = quality").count() >= 0.95 * held.count()
    odd = quality.score_quality(odd_documents, labels)
    assert odd.where("score between 0 and 1").count() == odd_documents.count()
    assert quality.score_quality(no_documents, labels).count() == 0
    unlabelled = quality.score_quality(odd_documents, labels.where("false")).collect()
    assert {round(r["score"], 6) for r in unlabelled} == {0.5}


def test_urls_of_hosts_never_labelled(spark):
    """Made-up sites: those with long numbers in their paths are labelled unwanted."""
    rng = random.Random(2)
    rows = [(i, f"https://{rng.choice(WORDS)}{i % 90}.example/{rng.getrandbits(40) if i % 90 % 4 == 0 else 'page'}"
                f"/{rng.choice(WORDS)}", i % 90 % 4 == 0) for i in range(900)]
    pages = spark.createDataFrame(rows, "page_id long, url string, bad boolean")
    known = F.pmod(F.xxhash64("host"), F.lit(3)) > 0
    judged = url_filter.judge_urls(pages, rules=[], unwanted=F.col("bad"), usable=known)
    held = judged.where(~known).join(pages.select("page_id", "bad"), "page_id")
    assert held.where(F.col("bad") == (F.col("verdict") == "block")).count() >= 0.95 * held.count() > 100


def test_url_rules_and_model(spark):
    urls = ["http://a.NET/x?q=1", "https://b.example.net/en/1#top", "http://example.net/en", "//none",
            "http://www.example.com/de/1", "http://z.org/fr/", "http://net", "http://planet/x", None, ""]
    clean = [f"https://www.{w}.example.org/en/{i}" for i, w in enumerate(WORDS * 8)]
    unwanted = [f"https://m.casino-{i % 3}.example.org/win/{i}?a=1&b=2" for i in range(60)]
    rows = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls + clean + unwanted)],
                                 "page_id long, url string, verdict string")
    found = [r for r in url_filter.judge_urls(rows).orderBy("page_id").collect()]
    assert [(r["host"], r["path"], r["rule"]) for r in found[:len(urls)]] == [
        ("a.net", "/x", "net/"), ("b.example.net", "/en/1", "example.net/en/"),
        ("example.net", "/en", "net/"), ("", "", None),
        ("www.example.com", "/de/1", "example.com/de/"), ("z.org", "/fr/", "org/fr/"),
        ("net", "", None), ("planet", "/x", None), ("", "", None), ("", "", None)]
    assert [r["verdict"] for r in found[:3]] == ["block", "allow", "block"]
    judged = [r["verdict"] for r in found[len(urls):]]
    assert judged.count("block") == 60 and set(judged[-60:]) == {"block"}
    assert url_filter.judge_urls(rows.where("false")).count() == 0
