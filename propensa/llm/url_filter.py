"""URL filter: listed hosts and paths first, gradient-boosted trees for the rest.

The trees see only how a URL is written: length, depth, digits, entropy,
parameters, and how often labelled URLs of the same suffix are bad.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensa.llm.storage import saved

FEATURES = [
    "length", "host_length", "depth", "digits", "entropy", "parameters", "host_parts", "hyphens", "longest_part", "suffix_bad", "suffix_seen"
]
# Parts of host names that tell gambling, adult, pharmacy, spam and advertising sites.
BAD_HOST_TERMS = ["casino", "bets", "adult", "pills", "spam", "ads"]


@dataclass(frozen=True)
class Trees:
    """Size of the model, the most labelled URLs of each class that it is
    fitted on (they stand for all of their class), and the probability of "bad" from which a URL is blocked."""

    trees: int = 15
    depth: int = 4
    sample: int = 20_000
    block_from: float = 0.5
    seed: int = 11


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def with_parts(urls: DataFrame, url_col: str) -> DataFrame:
    """Add ``host`` (in small letters) and ``path``; both are empty without ``://``."""
    url = F.coalesce(F.col(url_col), F.lit(""))
    pattern = "://([^/?#]*)([^?#]*)"
    return urls.withColumns({"host": lower_ascii(F.regexp_extract(url, pattern, 1)), "path": F.regexp_extract(url, pattern, 2)})


def rule_for(rules: dict[str, str]) -> Column:
    """The longest rule that fits ``host`` and ``path``, or null.  A rule such
    as ``example.net/en/`` fits its host and all subdomains where the path
    begins with the rule's."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)
        found = F.when(fits, rule).otherwise(found)
    return found


def with_features(urls: DataFrame, url_col: str) -> DataFrame:
    url = F.coalesce(F.col(url_col), F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))
    letters = F.filter(F.split(url, ""), lambda c: c != "")

    def share(c: Column) -> Column:
        return F.size(F.filter("_letters", lambda x: x == c)) / size

    urls = urls.withColumn("_letters", letters).withColumns(
        {
            "length": F.length(url),
            "host_length": F.length("host"),
            "depth": F.size(F.filter(F.split("path", "/"), lambda p: p != "")),
            "digits": F.length(F.regexp_replace(url, "[^0-9]", "")) / size,
            "entropy": -F.aggregate(F.array_distinct("_letters"), F.lit(0.0), lambda s, c: s + share(c) * F.log2(share(c))),
            "parameters": F.size(F.filter(F.split(F.regexp_extract(url, r"\?([^#]*)", 1), "&"), lambda p: p != "")),
            "host_parts": F.size(F.split("host", r"\.")),
            "hyphens": F.length("host") - F.length(F.translate("host", "-", "")),
            "longest_part": F.array_max(F.transform(F.split("host", r"\."), lambda p: F.length(p))),
            "suffix": F.substring_index("host", ".", -1),
        }
    )
    return urls.drop("_letters")


def by_host_terms(host: Column) -> Column:
    """1 if a part of the host name, cut at dots and hyphens, is a bad term, else 0."""
    return F.arrays_overlap(F.split(host, "[.-]"), F.array(*map(F.lit, BAD_HOST_TERMS))).cast("int")


def judged(urls: DataFrame, labelled: DataFrame, rules: dict[str, str], url_col: str = "url", trees: Trees | None = None) -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule``, ``verdict`` and ``p_bad``.

    ``labelled`` has ``url`` and ``bad`` (0 or 1); ``rules`` maps a rule to
    "allow" or "block".  A URL without rule is blocked if the trees think so;
    if the labels don't have both classes there is nothing to learn, and it is
    allowed."""
    trees = trees or Trees()
    known = saved(with_parts(labelled.where("bad is not null").select("url", "bad").dropDuplicates(["url"]), "url"))
    counts = {r.bad: r.n for r in known.where("bad in (0, 1)").groupBy("bad").agg(F.count("*").alias("n")).collect()}
    ranked = known.withColumn("_draw", F.xxhash64(F.lit(trees.seed), "url"))
    # Weights give both classes the shares that they have among all labelled URLs.
    classes = [
        ranked.where(F.col("bad") == c).orderBy("_draw", "url").limit(trees.sample)
        .withColumn("_weight", F.lit(max(1.0, counts.get(c, 0) / trees.sample)))
        for c in (0, 1)
    ]
    sample = with_features(classes[0].union(classes[1]), "url").withColumn("label", F.col("bad").cast("double")).cache()
    suffixes = saved(
        known.groupBy(F.substring_index("host", ".", -1).alias("_suffix")).agg(
            ((F.sum("bad") + 1) / (F.count("*") + 2)).alias("suffix_bad"), F.log1p(F.count("*")).alias("suffix_seen")
        )
    )

    def vectors(df: DataFrame) -> DataFrame:
        df = df.join(suffixes, F.col("suffix") == F.col("_suffix"), "left").fillna({"suffix_bad": 0.5, "suffix_seen": 0.0})
        return VectorAssembler(inputCols=FEATURES, outputCol="_features").transform(df)

    judged_ = with_parts(urls, url_col).withColumn("rule", rule_for(rules))
    columns = judged_.columns
    if len(counts) < 2:
        judged_ = judged_.withColumn("p_bad", F.lit(0.0))
    else:
        learner = GBTClassifier(
            featuresCol="_features", labelCol="label", weightCol="_weight", maxIter=trees.trees, maxDepth=trees.depth, seed=trees.seed, predictionCol="_said",
        )
        model = learner.setProbabilityCol("_odds").setRawPredictionCol("_raw").fit(vectors(sample))
        judged_ = model.transform(vectors(with_features(judged_, url_col))).withColumn("p_bad", vector_to_array("_odds")[1])
    sample.unpersist()
    listed = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair))[F.col("rule")]
    said = F.when(F.col("p_bad") >= trees.block_from, "block").otherwise("allow")
    return judged_.select(*columns, F.coalesce(listed, said).alias("verdict"), "p_bad")
