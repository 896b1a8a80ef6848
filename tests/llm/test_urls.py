"""Hosts, paths, rules and the template tree on made-up addresses."""

import random

from pyspark.sql import functions as F

from tablier.llm.urls import ALIKE, PRIOR_PAGES, Rule, host_and_path, judge_urls, template_purity

SCHEMA = "page_id bigint, url string"


def test_host_and_path(spark):
    urls = {"http://A.Org/x?y": ("a.org", "/x"), "https://b.c#d": ("b.c", ""), "no": ("", ""), None: ("", ""), "x://h?q://z/": ("h", ""), "http://h/a b\n/c": ("h", "/a b\n/c")}
    rows = spark.createDataFrame(list(enumerate(urls)), SCHEMA)
    host, path = host_and_path(F.col("url"))
    assert [tuple(r) for r in rows.orderBy("page_id").select(host, path).collect()] == list(urls.values())


def test_rules_and_bad_branches(spark):
    urls = [f"http://site.test/{'spam' if i % 2 else 'news'}/{i}" for i in range(400)]
    urls += ["http://www.site.test/news/1", "http://xsite.test/news/1", "http://site.test/news/7/a", None]
    pages = spark.createDataFrame(list(enumerate(urls)), SCHEMA)
    labelled = pages.where("page_id < 200").select("url", (F.col("page_id") % 2 == 1).alias("bad"))
    rules = [Rule("site.test", "/news/7", "block"), Rule("site.test", "/spam/9", "allow"), Rule("test", "/news/7/", "allow")]
    rows = {r["page_id"]: r for r in judge_urls(pages, labelled, rules).collect()}
    assert len(rows) == len(urls)
    for i in range(400):
        ruled = urls[i].startswith(("http://site.test/news/7", "http://site.test/spam/9"))
        assert (rows[i]["rule"] is not None) == ruled
        assert rows[i]["verdict"] == ("block" if (i % 2 == 1) != ruled else "allow"), urls[i]
    assert rows[402]["rule"] == "site.test/news/7"
    assert rows[401]["rule"] is None and rows[403]["host"] == ""


def test_bad_section_among_many(spark):
    names = [a + b for a in "abcdefgh" for b in "abcdefgh"]
    urls = [f"http://site.test/{name}/{i}" for name in names for i in range(30)]
    pages = spark.createDataFrame(list(enumerate(urls)), SCHEMA)
    labelled = pages.where("page_id % 2 = 0").select("url", F.col("url").contains("/cd/").alias("bad"))
    blocked = {r["path"].split("/")[1] for r in judge_urls(pages, labelled).where("verdict = 'block'").collect()}
    assert blocked == {"cd"}


def test_section_is_judged_under_its_parent(spark):
    # 60 sections under each of two parents; "cd" is bad under one and good under the other.
    names = ["cd"] + [a + b for a in "efghijkl" for b in "mnopqrst"][:59]
    urls = [f"http://site.test/{top}/{name}/{i}" for top in ("one", "two") for name in names for i in range(30)]
    pages = spark.createDataFrame(list(enumerate(urls)), SCHEMA)
    labelled = pages.where("page_id % 2 = 0").select("url", F.col("url").contains("/one/cd/").alias("bad"))
    blocked = {r["path"].rsplit("/", 1)[0] for r in judge_urls(pages, labelled).where("verdict = 'block'").collect()}
    assert blocked == {"/one/cd"}


def test_purity_equals_a_plain_tree(spark):
    pick = random.Random(5)
    bad_share = {"a": 0.9, "b": 0.1, "*": 0.4}
    paths = ["".join("/" + pick.choice("ab*") for _ in range(pick.randrange(4))) for _ in range(600)]
    rows = [(pick.choice("gh"), p, None if pick.random() < 0.3 else pick.random() < bad_share[p[-1:] or "*"]) for p in paths]
    prior = (sum(bad is True for *_, bad in rows) + 1) / (sum(bad is not None for *_, bad in rows) + 2)

    def plain(host, template):
        parts, share, kept = template.split("/"), prior, 0
        for depth in range(len(parts)):
            under = [bad for h, t, bad in rows if h == host and t.split("/")[:depth + 1] == parts[:depth + 1] and bad is not None]
            n, bad = len(under), sum(under)
            if depth == 0 or abs(bad - share * n) > ALIKE * (share * (1 - share) * n) ** 0.5:
                share, kept = (bad + PRIOR_PAGES * share) / (n + PRIOR_PAGES), depth
        return "/".join(parts[:kept + 1]) + ("" if kept + 1 == len(parts) else "/*"), round(share, 9)

    found = template_purity(spark.createDataFrame(rows, "host string, template string, bad boolean")).collect()
    assert {(r["host"], r["template"]) for r in found} == {(h, t) for h, t, _ in rows}
    for r in found:
        assert (r["merged"], round(r["bad_share"], 9)) == plain(r["host"], r["template"])


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert judge_urls(empty, empty.select("url", F.lit(True).alias("bad"))).count() == 0
