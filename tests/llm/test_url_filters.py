"""Url rules against a plain comparison, and the trained model on labelled urls that it has not seen."""

import random

import pytest

from pawgrid.llm import url_filters as U


@pytest.fixture(scope="module")
def model(spark):
    return U.train(spark.createDataFrame(U.labelled_urls(), "url string, blocked int"))


def plain_parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1].split("?")[0].split("#")[0]
    host, slash, path = rest.partition("/")
    return "".join(c.lower() if c.isascii() else c for c in host), slash + path


def plain_rule(host, path, rules):
    fits = [r for r in rules if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0]))
            and path.startswith(r[len(r.split("/")[0]):])]
    return max(fits, key=len, default=None)


def test_rules_fit_hosts_and_subdomains(spark, model):
    rng = random.Random(4)
    hosts = ["net", "a.net", "Example.NET", "x.example.net", "anet", "example.com", "b.example.com", "org", "É.org", ""]
    paths = ["", "/", "/en", "/en/", "/en/1.html", "/de/", "/fr/x/", "/FR/", "/net/"]
    urls = [f"{rng.choice(['http', 'x', ''])}://{rng.choice(hosts)}{rng.choice(paths)}{rng.choice(['', '?a=/en/', '#://b'])}"
            for _ in range(300)] + [None, "", "example.net/en/", "http:/net/", "a\nb://net/\n?"]
    pages = spark.createDataFrame([(i, u, "x", 1.0) for i, u in enumerate(urls)],
                                  "page_id long, url string, host string, length double")
    got = U.judge(pages, model).collect()
    assert len(got) == len(urls)
    for r in got:
        host, path = plain_parts(urls[r.page_id])
        rule = plain_rule(host, path, U.RULES)
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == U.RULES[rule] if rule else r.verdict in (U.ALLOW, U.BLOCK)


def test_unseen_urls_are_told_apart(spark, model):
    labelled = U.labelled_urls(2000, seed=99)
    pages = spark.createDataFrame([(i, u) for i, (u, _) in enumerate(labelled)], "page_id long, url string")
    right = sum((r.verdict == U.BLOCK) == labelled[r.page_id][1] for r in U.judge(pages, model, {}).collect())
    assert right > 0.88 * len(labelled)


def test_empty_tables(spark, model):
    assert U.judge(spark.createDataFrame([], "page_id long, url string"), model).count() == 0
    with pytest.raises(ValueError, match="no labelled urls"):
        U.train(spark.createDataFrame([(None, 1)], "url string, blocked int"))
