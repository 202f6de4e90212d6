"""URL decisions: rules by hand, aliases over redirects and canonical links. All addresses are made up for the test."""

from urllib.parse import urljoin

from pyspark.sql import functions as F

from aidmart.llm.queries import CRAWL_RULES
from aidmart.llm.url_filter import judge_urls, resolve_link

PAGES = [
    (1, "http://A.Example.com/en/1?x=/es/", None, "a.example.com", "/en/1", "example.com/en/", "block"),
    (2, "https://www.example.com/en/", None, "www.example.com", "/en/", "www.example.com/en/", "allow"),
    (3, "https://notexample.com/en/", None, "notexample.com", "/en/", "com/", "allow"),
    (4, "https://x.net/es/9", None, "x.net", "/es/9", "net/es/", "block"),
    (5, "https://x.com", None, "x.com", "", None, "allow"),
    (6, None, "<p>", "", "", None, "allow"),
    (7, "mailto:x@y.net", None, "", "", None, "allow"),
    (8, "https://copy.org/9", '<LINK rel="canonical" href="https://x.net/es/9/">', "copy.org", "/9", None, "block"),
    (9, "https://copy.org/9#top", None, "copy.org", "/9", None, "block"),
    (10, "https://hop.org/a", '<meta http-equiv="refresh" content="0; url=https://hop.org/b">', "hop.org", "/a", None, "allow"),
    (11, "https://hop.org/b", '<link rel=canonical href=https://x.net/fr/1>', "hop.org", "/b", None, "allow"),
    (12, "https://x.net/fr/1", "<link rel='canonical' href='https://good.com/1'>", "x.net", "/fr/1", "net/fr/", "block"),
    (13, "https://good.com/1", None, "good.com", "/1", "com/", "allow"),
    (13, "https://good.com/1", None, "good.com", "/1", "com/", "allow"),
    (None, "ftp://alone.org/?utm_source=x", "", "alone.org", "/", None, "allow"),
]


def test_rules_and_aliases(spark):
    pages = spark.createDataFrame([(*p[:3], "x") for p in PAGES], "page_id long, url string, html string, host string")
    found = [tuple(r) for r in judge_urls(pages, CRAWL_RULES).collect()]
    assert sorted(found, key=str) == sorted(((p[0], *p[3:]) for p in PAGES), key=str)


def test_links_of_a_crawler_and_empty_table(spark):
    pages = spark.createDataFrame([(1, "https://a.org/1", None), (2, "https://b.net/es/", None)], "page_id long, url string, html string")
    links = spark.createDataFrame([("https://a.org/1", "https://b.net/es/")], "url string, target string")
    assert {r.page_id: r.verdict for r in judge_urls(pages, CRAWL_RULES, links).collect()} == {1: "block", 2: "block"}
    assert judge_urls(pages.limit(0), CRAWL_RULES).collect() == []


def test_relative_links_carry_decisions(spark):
    rows = [
        (1, "https://copy.org/a/b?x=1", '<link rel=canonical href="/c">', "block"),
        (2, "https://copy.org/c", '<link rel=canonical href="//x.net/es/1">', "block"),
        (3, "http://copy.org/d/e/f", '<meta http-equiv="refresh" content="0; url=../../c">', "block"),
        (4, "https://other.org/1", '<link rel=canonical href="#top"><link rel=canonical href="mailto:a@x.net">', "allow"),
        (5, "https://x.net/es/1", None, "block"),
    ]
    pages = spark.createDataFrame([r[:3] for r in rows], "page_id long, url string, html string")
    assert {r.page_id: r.verdict for r in judge_urls(pages, CRAWL_RULES).collect()} == {r[0]: r[3] for r in rows}


def test_links_resolve_like_the_standard_library(spark):
    bases = ["https://a.org/x/y/z?q=1#t", "http://a.org", "https://a.org/", "https://a.org/x/"]
    links = ["b", "/b", "../b", "../../../b", "./b/./c/../d", "?p=2", "//c.org/d", "https://c.org/e", "..", "../", ".", "b?c=../d"]
    cases = spark.createDataFrame([(b, link) for b in bases for link in links], "page string, link string")
    for r in cases.select("*", resolve_link(F.col("link"), F.col("page")).alias("target")).collect():
        assert r.target == urljoin(r.page, r.link), (r.page, r.link)
