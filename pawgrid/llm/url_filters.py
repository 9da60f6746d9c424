"""Whether to keep a page by its url: a list of rules, and for all other urls boosted trees on how the url is written.

The trees are trained from labelled urls. They see the url's length, depth,
share of digits, entropy, number of parameters, the shape of its host, and how
often labelled urls with the same suffix were blocked.
"""

from __future__ import annotations

import random
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pawgrid.llm.common import materialize, read

ALLOW, BLOCK = "allow", "block"

#: Rules of the default policy: a host, which stands for its subdomains too, with the beginning of a path.
RULES = {"net/": BLOCK, "example.net/en/": ALLOW, "example.com/de/": BLOCK, "org/fr/": ALLOW}

#: Labelled urls that a model is trained on, at most, chosen by checksum; the default ones are this many.
TRAINING_URLS = 8000
#: A suffix's block share counts as if it had so many more labelled urls with the overall share.
SUFFIX_PRIOR = 20
TREES, DEPTH = 20, 3

FEATURES = ["length", "depth", "digit_ratio", "entropy", "parameters", "host_length", "host_parts", "host_hyphens",
            "suffix_share", "suffix_urls"]

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first :// up to a slash, question mark or hash, A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or hash; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` that fits, else null. The rules become one expression, so they may be some hundreds."""
    def fits(rule: str) -> Column:
        domain, slash, rest = rule.partition("/")
        return ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + rest)

    ordered = sorted(rules, key=lambda rule: (-len(rule), rule))
    return F.coalesce(*[F.when(fits(rule), F.lit(rule)) for rule in ordered], F.lit(None).cast("string"))


def _with_features(urls: DataFrame) -> DataFrame:
    """``urls`` (url, ...) with what is known from the url itself."""
    url, host = F.coalesce("url", F.lit("")), url_host(F.col("url"))
    chars = F.split(url, "")
    shares = F.transform(F.array_distinct(chars), lambda c: F.size(F.filter(chars, lambda d: d == c)) / F.size(chars))
    length = F.greatest(F.length(url), F.lit(1))
    return urls.withColumns({
        "length": F.length(url), "depth": F.regexp_count(url_path(F.col("url")), F.lit("/+[^/]")),
        "digit_ratio": F.regexp_count(url, F.lit("[0-9]")) / length,
        "entropy": F.aggregate(shares, F.lit(0.0), lambda total, p: total - p * F.log2(p)),
        "parameters": F.regexp_count(F.regexp_extract(url, r"\?([^#]*)", 1), F.lit("[^&]+")),
        "host_length": F.length(host), "host_parts": F.regexp_count(host, F.lit("[^.]+")),
        "host_hyphens": F.regexp_count(host, F.lit("-")), "suffix": F.substring_index(host, ".", -1)})


@dataclass
class Model:
    trees: GBTClassificationModel
    suffixes: DataFrame  # suffix, suffix_share, suffix_urls: bounded by the training urls
    share: float


def _vectors(urls: DataFrame, suffixes: DataFrame, share: float) -> DataFrame:
    known = _with_features(urls).join(F.broadcast(suffixes), "suffix", "left").fillna(
        {"suffix_share": share, "suffix_urls": 0})
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(known)


def train(labelled: DataFrame) -> Model:
    """Fit trees to labelled urls (url, blocked 0 or 1); rows with a null are left out."""
    urls = materialize(labelled.select("url", F.col("blocked").cast("double").alias("label")).dropna()
                       .orderBy(F.xxhash64("url"), "label").limit(TRAINING_URLS))
    share = urls.agg(F.avg("label")).first()[0]
    if share is None:
        raise ValueError("there are no labelled urls to learn from")
    n = F.count(F.lit(1))
    suffixes = materialize(_with_features(urls).groupBy("suffix").agg(
        ((F.sum("label") + SUFFIX_PRIOR * share) / (n + SUFFIX_PRIOR)).alias("suffix_share"),
        n.alias("suffix_urls")))
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=1)
    # Every tree reads the rows several times, so their features are computed once.
    return Model(trees.fit(materialize(_vectors(urls, suffixes, share).select("features", "label"))), suffixes, share)


def judge(pages: DataFrame, model: Model, rules: dict[str, str] | None = None) -> DataFrame:
    """(page_id, host, path, rule, verdict) of every row of ``pages`` (page_id, url).

    The longest rule that fits decides, or the model where none does. A url that
    is null or has no :// has an empty host and path, fits no rule and is judged
    by the model. Repeated rows return as they are; other columns are ignored.
    """
    scored = model.trees.transform(_vectors(pages.select("page_id", "url"), model.suffixes, model.share))
    rules = RULES if rules is None else rules
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    found = scored.select("page_id", host.alias("host"), path.alias("path"),
                          matching_rule(host, path, rules).alias("rule"), "prediction")
    listed = F.col("rule").isin([r for r, verdict in rules.items() if verdict == BLOCK])
    blocked = F.when(F.col("rule").isNotNull(), listed).otherwise(F.col("prediction") == 1)
    return found.withColumn("verdict", F.when(blocked, BLOCK).otherwise(ALLOW)).drop("prediction")


def labelled_urls(n: int = TRAINING_URLS, seed: int = 11) -> list[tuple[str, int]]:
    """Made-up urls (url, blocked) for training where no labelled ones are at hand.

    Blocked ones have what link farms show: hosts of several bait words joined by
    hyphens or followed by digits, and often long random path parts and many
    parameters. All of it occurs in ordinary urls too, but rarely.
    """
    rng = random.Random(seed)

    def word(low: int = 1, high: int = 4) -> str:
        return "".join(rng.choice("bcdfghklmnprstvw") + rng.choice("aeiou") for _ in range(rng.randint(low, high)))

    def url(blocked: bool) -> str:
        odd = rng.random() < (0.85 if blocked else 0.03)
        name = "-".join(word(1, 3) for _ in range(rng.randint(2, 4))) if odd else word(2, 5)
        if rng.random() < (0.3 if blocked else 0.03):
            name += str(rng.randint(1, 9999))
        host = ".".join([*rng.choices([[], ["www"], ["m"], ["blog"]])[0], name, *([word()] if rng.random() < 0.5 else []),
                         rng.choices(["com", "net", "org", "info", "top"], [5, 2, 2, 1, 1 + 2 * blocked])[0]])
        parts = [rng.choice([word(), word(), str(rng.randint(1, 99999))]) for _ in range(rng.randint(0, 4))]
        if rng.random() < (0.3 if blocked else 0.03):
            parts.append("".join(rng.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=rng.randint(15, 60))))
        names = rng.choices([0, 1, 2, 6], [6, 3, 2, 2 if blocked else 0.2])[0]
        query = "&".join(f"{word()}={rng.choice([word(), rng.randint(1, 999)])}" for _ in range(names))
        ending = rng.choice(["", "/", ".html", "#top"]) if parts else "/"
        return f"{rng.choice(['http', 'https'])}://{host}/{'/'.join(parts)}{ending}" + (f"?{query}" if query else "")

    return [(url(i % 2 == 1), i % 2) for i in range(n)]


def url_filter_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdicts on the urls of all pages, by the default rules and training urls."""
    model = train(spark.createDataFrame(labelled_urls(), "url string, blocked int"))
    return judge(read(spark, sf_dir, "pages"), model)
