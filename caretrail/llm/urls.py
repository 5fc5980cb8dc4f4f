"""Allow or block pages by URL, and propagate blocks to URL aliases.

A block list contains one URL for a page, but redirects and canonical links give it many. Those
links are the edges of a graph whose connected components are the URL equivalence classes.
"""

from __future__ import annotations

from html import unescape
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretrail.llm.frames import join_results, stored
from caretrail.llm.links import find_components
from caretrail.operators.joins import lookup

ALLOW, BLOCK = "allow", "block"

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)([^#]*)"
_TRACKING_PARAMETER = r"(?<=[?&])(?:utm_\w+|gclid|fbclid)=[^&]*&?"
# Comments and scripts are matched only so that tags inside them are skipped.
_TAGS = r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*))"
_CANONICAL = (
    r"""(?is)^link(?=.*\srel\s*=\s*["']?canonical\b).*\shref\s*=\s*["']?([^"'\s]+)"""
)
_REFRESH = r"""(?is)^meta(?=.*\shttp-equiv\s*=\s*["']?refresh\b).*?\burl\s*=\s*["']?([^"'\s]+)"""


def url_host(url: Column | str) -> Column:
    """Extract the host (after the first ``://``, up to ``/``, ``?`` or ``#``), lower-casing A-Z."""
    return _lower(_url_part(url, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path (after the host, up to ``?`` or ``#``)."""
    return _url_part(url, 2)


def url_section(url: Column | str) -> Column:
    """Extract the first path segment, such as ``/news``."""
    return F.substring_index(url_path(url), "/", 2)


def filter_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Evaluate each page's ``url`` against ``rules`` (``host``, ``path``, ``verdict``).

    A rule matches its host and all subdomains by path prefix. The longest matching ``rule`` sets
    the ``verdict``, with ties going to allow. A page with no matching rule is blocked if a rule
    blocks any URL in its ``alias_class``, and ``blocked_by`` then holds that URL. An explicitly
    allowed page is never blocked through an alias. Also adds ``host`` and ``path``.

    Aliases come from canonical links and refresh tags in the optional ``html`` column, and from
    ``redirects`` (``url``, ``target``). URLs that differ only in scheme, fragment or tracking
    parameters are treated as the same page. Targets do not have to be in ``pages``.

    A url that is null or lacks ``://`` has an empty host and path and no aliases, and is allowed.
    Null html has no links. Rules without a host or a known verdict are ignored, and a null path
    matches all paths. Duplicate pages or rules do not affect the verdicts. Existing columns with
    the output names are overwritten, and an empty input returns no rows.
    """
    links = stored(_extract_links(pages, redirects))
    urls = links.select(F.explode(F.array("url", "target")).alias("url")).distinct()
    edges = links.select(
        _page_key("url").alias("node"), _page_key("target").alias("parent")
    )
    urls_with_rule = _match_longest_rules(urls, rules).withColumn(
        "node", _page_key("url")
    )
    urls_with_class = stored(
        lookup(urls_with_rule, find_components(edges), ["node"]).select(
            "url", "rule", "verdict", F.coalesce("root", "node").alias("alias_class")
        )
    )
    blocked_by_class = urls_with_class.filter(F.col("verdict") == BLOCK).groupBy(
        "alias_class"
    )
    verdicts = lookup(
        urls_with_class,
        blocked_by_class.agg(F.min("url").alias("blocked_by")),
        ["alias_class"],
    )
    inherited_verdict = F.when(F.isnotnull("blocked_by"), BLOCK).otherwise(ALLOW)
    return join_results(pages, verdicts, url=F.col("url")).withColumns(
        {
            "host": url_host("url"),
            "path": url_path("url"),
            "verdict": F.coalesce("verdict", inherited_verdict),
            "blocked_by": F.when(F.isnull("verdict"), F.col("blocked_by")),
        }
    )


def _url_part(url: Column | str, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _HOST_PATH_QUERY, group), F.lit(""))


def _lower(text: Column | str) -> Column:
    return F.translate(text, _UPPER_CASE, _UPPER_CASE.lower())


def _page_key(url: str) -> Column:
    """Normalise a URL into a key that identifies its page; null if the URL has no host."""
    query = F.rtrim(
        F.regexp_replace(_url_part(url, 3), _TRACKING_PARAMETER, ""), F.lit("?&")
    )
    path = F.coalesce(F.nullif(url_path(url), F.lit("")), F.lit("/"))
    return F.concat(F.nullif(url_host(url), F.lit("")), path, query)


def _extract_links(pages: DataFrame, redirects: DataFrame | None) -> DataFrame:
    """Return a ``url`` and absolute ``target`` per link; URLs without links get a null target."""
    html = F.col("html") if "html" in pages.columns else F.lit("")

    def extract_target(tag: Column) -> Column:
        return F.concat(
            F.regexp_extract(tag, _CANONICAL, 1), F.regexp_extract(tag, _REFRESH, 1)
        )

    targets = F.array_remove(
        F.transform(F.regexp_extract_all(html, F.lit(_TAGS)), extract_target), ""
    )
    links = pages.select("url", F.explode_outer(targets).alias("target"))
    if redirects is not None:
        links = links.union(redirects.select("url", "target"))
    return links.withColumn(
        "target", F.arrow_udf(_resolve_urls, "string")("url", "target")
    )


def _resolve_urls(urls: pa.Array, targets: pa.Array) -> pa.Array:
    def resolve(url: str | None, target: str | None) -> str | None:
        try:
            return target and urljoin(url or "", unescape(target))
        except ValueError:
            return None

    return pa.array(map(resolve, urls.to_pylist(), targets.to_pylist()), pa.string())


def _match_longest_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Find the longest matching ``rule`` and its ``verdict`` per ``url`` by joining on domain."""
    rules = rules.filter(
        F.col("verdict").isin(ALLOW, BLOCK) & (F.col("host") != "")
    ).select(
        _lower("host").alias("domain"),
        F.coalesce("path", F.lit("")).alias("prefix"),
        "verdict",
    )
    max_depth = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    parent_domains = F.array(
        *(F.substring_index("host", ".", -1 - depth) for depth in range(max_depth))
    )
    parsed_urls = urls.select(
        "url", url_host("url").alias("host"), url_path("url").alias("path")
    )
    domains = parsed_urls.withColumn(
        "parent", F.explode(F.array_distinct(parent_domains))
    )

    join_condition = (F.col("parent") == F.col("domain")) & F.startswith(
        "path", "prefix"
    )
    rule = F.concat("domain", "prefix")
    priority = F.struct(
        F.length(rule), F.col("verdict") == ALLOW, rule.alias("rule"), "verdict"
    )
    best_matches = (
        domains.join(rules, join_condition, "left")
        .groupBy("url")
        .agg(F.max(priority).alias("best"))
    )
    return best_matches.select("url", "best.rule", "best.verdict")
