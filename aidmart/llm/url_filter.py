"""Allow and block decisions for URLs by rules, carried over to a page's aliases.

A rule is ``host/path``. It fits its host and all subdomains when the URL's path starts with the
rule's path; the longest fitting rule wins. A page that no rule fits takes the decision of its
aliases: the URLs connected with it by redirects and canonical links. One allowed alias allows
them all, otherwise one blocked alias blocks them all. Everything is a DataFrame expression.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aidmart.llm.components import connected_components
from aidmart.operators.staging import Staging

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)(\?[^#]*)?"
# Query parameters that tell where a visitor came from, not which page is shown.
_TRACKING = r"(?<=[?&])(?:utm_[^=&]*|ref|gclid|fbclid)(?:=[^&]*)?(?:&|$)"


def url_host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A to Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """After the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def canonical_url(url: Column) -> Column:
    """The address that sites redirect a URL's common variants to.

    Scheme, ``www.``, fragment, tracking parameters and a closing slash or ``index.html`` do not count.
    """
    host = F.regexp_replace(url_host(url), r"^www\.", "")
    path = F.regexp_replace(url_path(url), r"/(?:index\.html?)?$", "")
    query = F.regexp_replace(F.regexp_replace(F.regexp_extract(url, _PARTS, 3), _TRACKING, ""), "[?&]$", "")
    return F.concat(F.lit("https://"), host, path, query)


def resolve_link(link: Column, page: Column) -> Column:
    """The full URL of a link on a page; NULL for links that lead to no other page (``mailto:``, ``#part``)."""
    scheme, host = F.regexp_extract(page, "^(.*?)://", 1), F.regexp_extract(page, _PARTS, 1)
    site = F.concat(scheme, F.lit("://"), host)
    folder = F.regexp_replace(url_path(page), "[^/]*$", "")
    path = F.when(link.startswith("/"), link).otherwise(F.concat(F.when(folder == "", F.lit("/")).otherwise(folder), link))
    # ".." takes one step back, "." none; both only before a query.
    steps, query = F.split(F.regexp_extract(path, "^([^?#]*)", 1), "/"), F.regexp_extract(path, r"^[^?#]*(.*)$", 1)
    last = F.element_at(steps, -1)
    closed = F.when(last.isin(".", ".."), F.concat(steps, F.array(F.lit("")))).otherwise(steps)
    walked = F.aggregate(
        F.slice(closed, 2, F.size(closed)), F.array().cast("array<string>"),
        lambda way, s: F.when(s == ".", way).when(s == "..", F.slice(way, 1, F.greatest(F.size(way) - 1, F.lit(0)))).otherwise(F.concat(way, F.array(s))),
    )
    return (
        F.when(link.rlike("(?i)^[a-z][a-z0-9+.-]*://"), link)
        .when(link.startswith("//"), F.concat(scheme, F.lit(":"), link))
        .when((link == "") | link.startswith("#") | link.rlike("(?i)^[a-z][a-z0-9+.-]*:") | (host == ""), F.lit(None))
        .when(link.startswith("?"), F.concat(site, url_path(page), link))
        .otherwise(F.concat(site, F.lit("/"), F.array_join(walked, "/"), query))
    )


def page_links(pages: DataFrame) -> DataFrame:
    """``url`` and ``target`` for canonical links and refresh redirects in the pages' HTML, relative ones resolved."""
    tags = F.regexp_extract_all("html", F.lit(r"(?i)(<(?:link|meta)\s[^>]*>)"), F.lit(1))
    tag = pages.where("url is not null").select("url", F.explode(tags).alias("tag"))
    aliases = tag.where(F.col("tag").rlike(r"""(?i)\srel\s*=\s*["']?canonical\b|\shttp-equiv\s*=\s*["']?refresh\b"""))
    found = F.regexp_extract("tag", r"""(?i)\b(?:href|url)\s*=\s*["']?([^"'\s>]+)""", 1)
    links = aliases.select("url", F.replace(found, F.lit("&amp;"), F.lit("&")).alias("link"))
    return links.select("url", resolve_link(F.col("link"), F.col("url")).alias("target")).where("target is not null")


def _host_rules(hosts: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """The rules that fit each host, longest first."""
    rows = [(r[: r.index("/")], r[r.index("/") :], r, action) for action, r in rules]
    table = hosts.sparkSession.createDataFrame(rows, "suffix string, start string, rule string, action string")
    labels = F.split("host", r"\.")
    ends = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    fits = hosts.select("host", F.explode(ends).alias("suffix")).join(table, "suffix")
    ranked = F.struct((-F.length("rule")).alias("order"), "rule", "start", "action")
    return fits.groupBy("host").agg(F.sort_array(F.collect_set(ranked)).alias("rules"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], links: DataFrame | None = None) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages``.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored. ``rules`` holds
    (``allow`` or ``block``, ``host/path``) pairs. ``links`` may add redirects seen by a crawler, as
    ``url`` and ``target``. ``rule`` is NULL where none fits. Without a rule or a decided alias the
    verdict is ``allow``; so it is for a NULL URL or one without ``://``, whose host and path are
    empty. Repeated rows give a row each.
    """
    staging = Staging(pages.sparkSession, "url_filter")
    named = pages.select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    fitting = staging.save(_host_rules(named.select("host").distinct(), rules), "host_rules")
    best = F.get(F.filter("rules", lambda r: F.startswith(F.col("path"), r["start"])), F.lit(0))
    ruled = named.join(fitting, "host", "left").withColumn("best", best)
    ruled = staging.save(ruled.select("page_id", "url", "host", "path", F.col("best.rule").alias("rule"), F.col("best.action").alias("action")), "ruled")

    seen = page_links(pages) if links is None else page_links(pages).union(links.select("url", "target"))
    variants = ruled.where("host <> ''").select("url", canonical_url(F.col("url")).alias("target"))
    targets = seen.select("target", canonical_url(F.col("target")).alias("canonical"))
    aliases = connected_components(variants.union(seen).union(targets).distinct(), staging, "aliases")
    placed = staging.save(ruled.join(aliases.withColumnRenamed("node", "url"), "url", "left"), "placed")
    decided = placed.where("action is not null and component is not null").groupBy("component").agg(F.min("action").alias("shared"))
    judged = placed.join(staging.save(decided, "decided"), "component", "left")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("action", "shared", F.lit("allow")).alias("verdict"))
