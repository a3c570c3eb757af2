"""Licence scan against a plain search through each document's words."""

import random
import re

from salesmart.llm import licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def base(text):
    own, at, labels = plain(text), [], set()
    for phrase, label in licenses.PHRASES.items():
        p = phrase.split()
        found = [i for i in range(len(own)) if own[i:i + len(p)] == p]
        at += found
        labels |= {label} if found else set()
    return (len(own), len(at), min(at, default=None), max(at, default=None), ",".join(sorted(labels)))


def test_phrases_equal_those_of_a_plain_search(spark, odd_documents):
    rng = random.Random(9)
    pieces = ["CC BY", "cc-by", "cc", "by", "General\nPublic  License", "public license", "all rights reserved",
              "All Rights, Reserved!", "ALL", "é", "Straße", "K", "İ", "...", "x1"]
    docs = [(i, rng.choice([" ", "-", ". "]).join(rng.choices(pieces, k=rng.randrange(12)))) for i in range(300)]
    docs += [(500, "by" + " cc by" * 5000 + " c"), (500, "cc by"), (500, "cc by"), (None, "cc by cc by")]
    table = spark.createDataFrame([(*d, "a", 3) for d in docs], "doc_id long, text string, labels string, row int")
    for rows, own in ((table, docs), (odd_documents, odd_documents.select("doc_id", "text").collect())):
        found = licenses.license_report(rows).select(
            "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels").collect()
        assert sorted(map(repr, map(tuple, found))) == sorted(repr((i, *base(t))) for i, t in own)


def test_notices_are_found_whatever_stands_between_their_words(spark, odd_documents):
    notice = licenses.NOTICES[1].text
    texts = {
        1: ("# " + notice.title().replace(" software", "\n# software"), "mit"),
        2: ("A tale. Released under the MIT License.", "mit"),
        3: ("Licensed under the Apache License, Version 1.1", "apache"),
        4: ("Licensed under CC BY-NC 4.0.", "cc-by,cc-by-nc"),
        5: ("the license of MIT was released under charge", ""),  # words, but not in their places
        6: ("We discussed the MIT license.", ""),  # the key phrase alone
        7: (" ".join(notice.split()[:6]), ""),  # too little of the notice
        8: ("licensed under the GNU General Public License version 2, and under the Apache License "
            "version 2.0", "apache,gpl"),
    }
    docs = spark.createDataFrame([(i, t) for i, (t, _) in texts.items()], "doc_id long, text string")
    found = {r.doc_id: r for r in licenses.license_report(
        docs.unionByName(odd_documents.selectExpr("doc_id + 100", "text").toDF("doc_id", "text"))).collect()}
    assert {i: found[i].labels for i in texts} == {i: labels for i, (_, labels) in texts.items()}
    assert all((r.score > 0) == bool(r.labels) and 0 <= r.score <= 1 for r in found.values())


def test_the_plan_runs_no_python(spark, odd_documents, no_documents):
    path = licenses.stored(odd_documents, "documents")
    plan = licenses.scanned(path, licenses.NOTICES, licenses.PHRASES)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "ExistingRDD" not in plan
    assert licenses.license_report(no_documents).count() == 0
