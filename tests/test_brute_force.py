"""Keys and classification against plain-Python versions of the same rules,
on generated text (made up for the test)."""

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from salesmart.functions import hash_key

TEXT = st.one_of(st.none(), st.text(alphabet="аБвСТАФФмд -|xY ", max_size=12))
CATEGORIES = st.sampled_from([None, "", " стафф ", "СТАФФ", "Стафф", "МАРКЕТИНГ", "маркетинг",
                              "АКЦИИ/ПОДАРКИ", "надбавка за обслуживание", "ДОПЫ", "допы ",
                              "Модификаторы", "Пицца", "стафф "])
DISHES = st.sampled_from([None, "", "- соус", "  -лёд", "Суп", " - x", "-", "Чай - с мятой"])


def _py_key(prefix, parts):
    text = "|".join(p for p in parts if p is not None)
    return prefix + hashlib.md5(text.encode("utf-8")).hexdigest()[:16]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(TEXT, TEXT, TEXT), min_size=1, max_size=20))
def test_hash_key_matches_python_md5(spark, rows):
    df = spark.createDataFrame(rows, "a string, b string, c string")
    got = [r[0] for r in df.select(hash_key("k_", "a", "b", "c")).collect()]
    assert got == [_py_key("k_", r) for r in rows]


def _py_type(dish, category):
    dish = (dish or "").strip(" ")
    cat = (category or "").strip(" ").upper()
    is_mod = re.match(r"[ \t\n\x0b\f\r]*-", dish) is not None or cat in ("МОДИФИКАТОРЫ", "ДОПЫ")
    kinds = {"НАДБАВКА ЗА ОБСЛУЖИВАНИЕ": "service_charge", "АКЦИИ/ПОДАРКИ": "promotion",
             "СТАФФ": "staff", "МАРКЕТИНГ": "marketing"}
    return kinds.get(cat, "modifier" if is_mod else "dish"), is_mod
