"""Allow and block rules for urls, carried over to every alias of a ruled url."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.components import components


@dataclass(frozen=True)
class Rule:
    """``host`` and its subdomains, below ``path``; the longest fitting rule decides."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule (struct of name and verdict) that fits, or NULL."""
    longest_first = sorted(rules, key=lambda r: (-len(r.name), r.name))
    fits = [
        F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
               F.struct(F.lit(r.name).alias("rule"), F.lit(r.verdict).alias("verdict")))
        for r in longest_first
    ]
    return F.coalesce(*fits)


def canonical_url(url: Column) -> Column:
    """One spelling for the addresses of a page: no scheme, fragment, tracking parameters or closing slash."""
    bare = F.regexp_replace(url, r"(?s)#.*\z", "")
    bare = F.regexp_replace(bare, r"(?<=[?&])(?:utm_[a-z]+|gclid|fbclid|ref)=[^&]*(?:&|\z)", "")
    bare = F.regexp_replace(bare, r"[?&]+\z", "")
    tail = F.regexp_replace(F.regexp_extract(bare, r"(?s)\A.*?://[^/?#]*(.*)\z", 1), r"/\z", "")
    return F.when(F.contains(url, F.lit("://")), F.concat(F.lit("//"), host_of(url), tail))


def absolute_url(target: Column, page: Column) -> Column:
    """The full url that ``target`` means on the page at url ``page``, or NULL if it names no other page.

    Steps up (``../``) stay in the path as they are.
    """
    site = F.regexp_extract(page, r"(?s)\A(.*?://[^/?#]*)", 1)
    path = F.regexp_extract(page, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)
    folder = F.concat(site, F.regexp_replace(path, r"[^/]*\z", ""))
    below = F.regexp_replace(target, r"\A(?:\./)+", "")
    return (
        F.when(target.rlike(r"(?i)\A[a-z][a-z0-9+.-]*://"), target)
        .when((site == "") | (target == "") | target.rlike(r"(?i)\A(?:#|[a-z][a-z0-9+.-]*:)"), F.lit(None))
        .when(target.startswith("//"), F.concat(F.lit("http:"), target))
        .when(target.startswith("/"), F.concat(site, target))
        .when(target.startswith("?"), F.concat(site, path, target))
        .otherwise(F.concat(folder, F.when(path == "", "/").otherwise(""), below))
    )


def declared_links(pages: DataFrame) -> DataFrame:
    """Links (a, b) that the pages declare by canonical-link elements and immediate refresh redirects, as full urls."""
    tag = r"(?is)<{0}\b(?=[^>]*\b{1})[^>]*\b{2}"
    canonical = F.regexp_extract("html", tag.format("link", r"rel\s*=\s*[\"']?canonical\b", r"href\s*=\s*[\"']?([^\"'\s>]+)"), 1)
    refresh = F.regexp_extract("html", tag.format("meta", r"http-equiv\s*=\s*[\"']?refresh\b", r"content\s*=\s*[\"']?\s*\d+\s*;\s*url\s*=\s*[\"']?([^\"'\s>]+)"), 1)
    found = pages.select(F.col("url").alias("a"), F.explode(F.array(canonical, refresh)).alias("target")).where("a is not null and target <> ''")
    return found.select("a", absolute_url(F.replace("target", F.lit("&amp;"), F.lit("&")), F.col("a")).alias("b")).where("b is not null")


def judge_urls(pages: DataFrame, rules: list[Rule], links: DataFrame | None = None) -> DataFrame:
    """Add host, path, rule and verdict (``allow`` or ``block``) to every row of ``pages`` (a column ``url``).

    ``links`` (a, b) joins urls that lead to one another, such as redirects and canonical links. Urls with one
    canonical spelling are aliases too. A url that no rule fits is blocked if an alias is blocked by a rule and no
    alias is explicitly allowed; otherwise it is allowed. A fitting rule always decides for its own url. A url that is
    NULL or has no ``://`` has an empty host and path, fits no rule and has no alias. Rows that repeat are all judged;
    columns of the input with the names of the new ones are replaced.
    """
    rules = [Rule(r.verdict, r.host.lower(), r.path) for r in rules]
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    judged = pages.select(*kept, host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    # Rows without an alias get keys of their own, which match nothing, so they don't all meet in one task.
    plain = [c for c, kind in judged.dtypes if not kind.startswith(("map", "variant"))]
    node = F.coalesce(canonical_url(F.col("url")), F.concat(F.lit("? "), F.xxhash64(*plain)))
    judged = judged.withColumn("_own", fitting_rule(F.col("host"), F.col("path"), rules)).withColumn("_node", node)
    own = judged.where("startswith(_node, '//') and _own is not null").groupBy("_node").agg(
        F.bool_or(F.col("_own.verdict") == "allow").alias("allowed"), F.bool_or(F.col("_own.verdict") == "block").alias("blocked"))
    if links is not None:
        named = links.select(canonical_url(F.col("a")).alias("a"), canonical_url(F.col("b")).alias("b")).where("a is not null and b is not null")
        ends = named.select(F.explode(F.array("a", "b")).alias("_node")).distinct()
        where = fitting_rule(F.regexp_extract("_node", "//([^/?#]*)", 1), F.regexp_extract("_node", "//[^/?#]*([^?#]*)", 1), rules)
        told = ends.select("_node", where.alias("r")).where("r is not null").select(
            "_node", (F.col("r.verdict") == "allow").alias("allowed"), (F.col("r.verdict") == "block").alias("blocked"))
        member = components(named)
        votes = own.union(told).join(member, F.col("_node") == F.col("node"), "left").select(
            F.coalesce("component", "_node").alias("component"), "allowed", "blocked")
        votes = votes.groupBy("component").agg(F.bool_or("allowed").alias("allowed"), F.bool_or("blocked").alias("blocked"))
        spread = member.join(votes, "component").select(F.col("node").alias("_node"), "allowed", "blocked")
        own = own.union(spread).groupBy("_node").agg(F.bool_or("allowed").alias("allowed"), F.bool_or("blocked").alias("blocked"))
    blocked = own.where("blocked and not allowed").select("_node", F.lit(True).alias("_alias_blocked"))
    return judged.join(blocked, "_node", "left").select(
        *kept, "host", "path", F.col("_own.rule").alias("rule"),
        F.coalesce("_own.verdict", F.when(F.col("_alias_blocked"), "block"), F.lit("allow")).alias("verdict"))
