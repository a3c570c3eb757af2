import random

import pytest

WORDS = ("river stone market window garden letter simple corner bridge yellow silver summer "
         "winter travel music paper story light night forest ocean metal cloud flower").split()


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up documents: plain ones, null, empty, blank, very long and repeated
    texts, and columns named like results."""
    rng = random.Random(5)

    def prose(n):
        return " ".join(rng.choice(WORDS) for _ in range(n))

    texts = [prose(60), prose(40), None, "", " \n\t ", prose(30_000), "!!! ???", "one", "日本語 テキスト",
             prose(50)]
    rows = [(i, t, "en" if t else None, "x", 1.5, True, 7) for i, t in enumerate(texts)]
    rows += [rows[0], rows[0], (None, prose(20), None, None, None, None, None)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, score double, "
              "kept boolean, component_id long").repartition(3)


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.where("false")
