"""Judges URLs by rules, and where no rule fits by gradient-boosted trees.

The trees see only the URL itself: lengths, depth, shares of digits and marks,
entropy, parameters, and how often URLs of other sites under the same host suffix were
labelled as unwanted. A site's own labels are no feature of its URLs.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.shared import stored

#: (verdict, host, start of the path)
RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"),
         ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]
#: Words in a host name that label a URL as unwanted in training, where no labels are given.
UNWANTED = ("adult", "porn", "sex", "casino", "bets", "poker", "pills", "viagra", "spam", "track",
            "malware", "warez")
FEATURES = ("url_length", "host_length", "path_length", "depth", "host_parts", "digits", "marks",
            "hyphens", "parameters", "entropy", "suffix_rate", "suffix_seen")
#: A URL is blocked from this chance of being unwanted on.
LIMIT = 0.5
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path() -> tuple[Column, Column]:
    """Host in lower case and path of ``url``; both empty if it has no ``://``."""
    def part(n: int) -> Column:
        return F.coalesce(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)([^?#]*)", n), F.lit(""))

    return F.translate(part(1), _CAPITALS, _SMALL), part(2)


def matching_rule(rules=RULES) -> tuple[Column, Column]:
    """The longest fitting rule, as host and path start, and its verdict; else null."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for own, host, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = (((F.col("host") == host) | F.col("host").endswith(f".{host}"))
                & F.col("path").startswith(start))
        rule = F.when(fits, F.lit(host + start)).otherwise(rule)
        verdict = F.when(fits, F.lit(own)).otherwise(verdict)
    return rule, verdict


def _lexical(urls: DataFrame) -> DataFrame:
    """Features of ``url`` by itself, and its host suffix."""
    url = F.coalesce("url", F.lit(""))
    n = F.greatest(F.length(url), F.lit(1))

    def count(pattern: str, of=url) -> Column:
        return F.length(F.regexp_replace(of, pattern, "")).cast("double")

    shares = F.transform(F.array_distinct(F.split(url, "")), lambda c: F.when(
        c != "", (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / n).otherwise(0.0))
    entropy = F.aggregate(shares, F.lit(0.0), lambda s, p: s - F.when(
        p > 0, p * F.log2(p)).otherwise(0.0))
    return urls.select(
        "*", F.length(url).cast("double").alias("url_length"),
        F.length("host").cast("double").alias("host_length"),
        F.length("path").cast("double").alias("path_length"),
        count("[^/]", F.col("path")).alias("depth"), count("[^.]", F.col("host")).alias("host_parts"),
        (count("[^0-9]") / n).alias("digits"), (count("[A-Za-z0-9]") / n).alias("marks"),
        count("[^-]", F.col("host")).alias("hyphens"), count("[^=&]").alias("parameters"),
        entropy.alias("entropy"),
        F.substring_index("host", ".", -2).alias("suffix"), F.substring_index("host", ".", -3).alias("site"))


def judge_urls(pages: DataFrame, rules=RULES, unwanted: Column | None = None, trees: int = 12,
               depth: int = 3, most_labelled: int = 200_000, usable: Column | None = None) -> DataFrame:
    """One row for each page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``chance``.

    ``pages`` has ``page_id`` and ``url``; other columns are read only by ``unwanted``, a boolean
    that labels URLs for training (null: no label). By default the words ``UNWANTED`` in their host
    do. About ``most_labelled`` URLs, chosen by a hash, train the trees; ``usable``, over ``host``,
    leaves URLs out of training. Null URLs and those without
    ``://`` have an empty host and path, and are judged like any other. Repeated rows
    are judged each on its own. If only one label occurs, nothing can be learned:
    every URL that no rule fits is allowed, or blocked if all are unwanted.
    """
    host, path = host_and_path()
    by_words = host.rlike("|".join(UNWANTED))
    label = (by_words if unwanted is None else unwanted).cast("double")
    own = pages.select("page_id", "url", label.alias("label"), host.alias("host"), path.alias("path"))
    if usable is not None:
        own = own.withColumn("label", F.when(usable, F.col("label")))
    rows = _lexical(own)
    sites = stored(rows.groupBy("suffix", "site").agg(
        F.coalesce(F.sum("label"), F.lit(0.0)).alias("bad"), F.count("label").alias("n")), "sites")
    total = sites.agg(F.sum("bad").alias("bad"), F.sum("n").alias("n")).first()
    overall = (total["bad"] or 0.0) / (total["n"] or 1)
    suffixes = sites.groupBy("suffix").agg(F.sum("bad").alias("all_bad"), F.sum("n").alias("all_n"))
    others = F.col("all_n") - F.col("n")
    # The rate is smoothed towards all URLs' by two imagined ones.
    rate = (F.col("all_bad") - F.col("bad") + 2 * overall) / (others + 2)
    rates = stored(sites.join(suffixes, "suffix").select(
        "site", rate.alias("suffix_rate"), F.log1p(others).alias("suffix_seen")), "suffixes")
    rows = stored(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        rows.join(rates, "site")).select("page_id", "url", "host", "path", "label", "features"), "urls")
    if 0 < overall < 1:
        share = min(1.0, most_labelled / total["n"])
        sample = rows.where(F.col("label").isNotNull() & (F.pmod(F.xxhash64("url"), F.lit(1 << 20)) < share * (1 << 20)))
        model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=7).fit(sample)
        judged = model.transform(rows).withColumn(
            "chance", vector_to_array("probability")[1])
    else:
        judged = rows.withColumn("chance", F.lit(overall))
    rule, verdict = matching_rule(rules)
    learned = F.when(F.col("chance") >= LIMIT, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", rule.alias("rule"),
                         F.coalesce(verdict, learned).alias("verdict"), "chance")
