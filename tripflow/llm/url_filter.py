"""URL filter: allow and block rules, with block decisions following redirects.

A blocked page is often reached by another address that redirects to it or
names it as canonical. Such addresses are aliases: connected components over
redirect and canonical links. An address without a rule of its own is blocked
if an alias is blocked and none is expressly allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.components import connected_components
from tripflow.session import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _address(url: Column) -> Column:
    """Host, path and query: what names a page, whatever the scheme or the place on the page."""
    return F.concat(url_host(url), F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1))


def linked_urls(url: Column, html: Column) -> Column:
    """The absolute URLs that a page redirects to by a refresh tag and names as canonical, as an array of up to two."""
    refresh = F.regexp_extract(html, r"(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>", 0)
    canonical = F.regexp_extract(html, r"(?i)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>", 0)
    found = F.array(
        F.nullif(F.regexp_extract(refresh, r"(?i)\burl\s*=\s*['\"]?\s*([^'\">\s]+)", 1), F.lit("")),
        F.nullif(F.regexp_extract(canonical, r"(?i)\bhref\s*=\s*[\"']?\s*([^\"'>\s]+)", 1), F.lit("")))
    scheme = F.regexp_extract(url, r"(?s)^(.*?:)//", 1)
    site = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*", 0)
    folder = F.regexp_extract(url_path(url), r"(?s)^.*/", 0)
    return F.array_compact(F.transform(found, lambda to: (
        F.when(to.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), to)
        .when(to.startswith("//"), F.concat(scheme, to))
        .when(to.startswith("/"), F.concat(site, to))
        .when(to.isNotNull(), F.concat(site, F.when(folder == "", "/").otherwise(folder), to))
    )))


def _own_rule(rules: list[tuple[str, str, str]], host: Column, path: Column) -> Column:
    fits = [
        F.when(((host == h) | host.endswith("." + h)) & path.startswith(p), F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")))
        for v, h, p in sorted(rules, key=lambda r: -len(r[1] + r[2]))
    ]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], redirects: DataFrame | None = None,
               page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``aliases_blocked`` for every row.

    ``rules`` are a short list of (``allow`` or ``block``, host, path prefix). A
    rule fits its host and all subdomains; of those that fit, the longest
    decides. Pages without one follow their aliases, and are allowed if those
    say nothing. ``redirects`` may add (from URL, to URL) pairs, say from a crawl
    log, to the links found in the pages. A null URL, or one without ``://``, has
    an empty host and path and no alias. Repeated rows are judged alike.
    """
    own = _own_rule(rules, F.col("host"), F.col("path"))
    judged = materialize(
        pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), linked_urls(F.col(url), F.col(html)).alias("links"))
        .withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url")), "address": _address(F.col("url"))})
        .withColumn("own", own)
    )
    links = judged.select("address", F.explode("links").alias("link")).select("address", _address(F.col("link")).alias("to"))
    if redirects is not None:
        links = links.union(redirects.select(*[_address(F.col(c)) for c in redirects.columns[:2]]))
    members = connected_components(links.where("address <> '' and to <> ''"))
    ruled = _own_rule(rules, F.regexp_extract("node", "(?s)^[^/?]*", 0), F.regexp_extract("node", "(?s)^[^/?]*([^?]*)", 1))
    # An alias need not be a page of the table to have a rule.
    blocked = members.withColumn("own", ruled).groupBy("component").agg(
        F.max(F.expr("own.verdict <=> 'block'")).alias("blocked"), F.max(F.expr("own.verdict <=> 'allow'")).alias("allowed"),
    ).where("blocked and not allowed").select("component")
    aliases = members.join(blocked, "component", "left_semi").select(F.col("node").alias("address"), F.lit(True).alias("aliases_blocked"))
    return judged.join(aliases, "address", "left").select(
        "page_id", "host", "path", F.col("own.rule").alias("rule"),
        F.coalesce("own.verdict", F.when(F.col("aliases_blocked"), "block").otherwise("allow")).alias("verdict"),
        F.coalesce("aliases_blocked", F.lit(False)).alias("aliases_blocked"))
