"""Allow and block rules for URLs, spread over pages that redirect to each other."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelherd.llm.components import connected_components

_UPPER, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_CANONICAL = r"(?is)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>"
_HREF = r"(?is)\bhref\s*=\s*[\"']?\s*([^\"'\s>]+)"
_REFRESH = r"(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>"
_TARGET = r"(?is)\burl\s*=\s*[\"']?\s*([^\"'\s>]+)"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, with A to Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 1), _UPPER, _SMALL), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``. A rule fits its host and the
    host's subdomains where the path starts with the rule's path. Among rules of one
    length, allow comes first. Each rule is a condition of the expression, so this suits
    hand-kept lists.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), rules[r] == "allow")):
        name, slash, rest = rule.partition("/")
        found = F.when(((host == name) | host.endswith("." + name)) & path.startswith(slash + rest), F.lit(rule)).otherwise(found)
    return found


def _address(url: Column) -> Column:
    """A URL without scheme and fragment: what http and https forms of one address share."""
    return F.concat(url_host(url), F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1))


def alias_links(pages: DataFrame, url: str, html: str) -> DataFrame:
    """(a, b): addresses linked by a page's canonical link or its redirect to another address."""
    base, body = F.col(f"`{url}`"), F.col(f"`{html}`")
    targets = F.array(F.regexp_extract(F.regexp_extract(body, _CANONICAL, 0), _HREF, 1),
                      F.regexp_extract(F.regexp_extract(body, _REFRESH, 0), _TARGET, 1))
    found = pages.where(base.contains("://") & (F.lower(body).contains("canonical") | F.lower(body).contains("refresh"))).select(
        base.alias("base"), F.explode(targets).alias("target")).where("target != ''")
    target = F.replace("target", F.lit("&amp;"), F.lit("&"))
    site = F.concat(F.lit("http://"), url_host(F.col("base")))
    whole = (F.when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), target).when(target.startswith("//"), F.concat(F.lit("http:"), target))
             .when(target.startswith("/"), F.concat(site, target))
             .otherwise(F.concat(site, F.regexp_extract(F.concat(url_path(F.col("base")), F.lit("")), "(?s)^(.*/)?", 0), target)))
    return found.select(_address(F.col("base")).alias("a"), _address(whole).alias("b"))


def judge_urls(pages: DataFrame, rules: dict[str, str], page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Verdict on every page: (page_id, host, path, rule, verdict).

    The page's own rule decides, so an explicit allow always holds. A page without a rule is
    blocked if it is an alias of a blocked address: one connected to it through redirects and
    canonical links. All others are allowed. Null URLs and URLs without ``://`` have an
    empty host and path, no rule and no aliases. Repeated rows are judged alike.
    """
    action = lambda rule: reduce(lambda rest, r: F.when(rule == r, F.lit(rules[r])).otherwise(rest), rules, F.lit(None).cast("string"))
    judged = pages.select(F.col(f"`{page_id}`").alias("page_id"), F.col(f"`{url}`").alias("url"))
    judged = judged.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), _address(F.col("url")).alias("address"))
    judged = judged.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    aliases = connected_components(alias_links(pages, url, html), "aliases")
    place = F.concat(F.lit("http://"), F.col("node"))
    blocked = (aliases.where(action(matching_rule(url_host(place), url_path(place), rules)) == "block").select("component").distinct())
    blocked = aliases.join(blocked, "component").select(F.col("node").alias("address"), F.lit(True).alias("alias_blocked"))
    return judged.join(blocked, "address", "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce(action(F.col("rule")), F.when(F.col("alias_blocked"), F.lit("block")).otherwise(F.lit("allow"))).alias("verdict"))
