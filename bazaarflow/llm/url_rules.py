"""Allow and block decisions for URLs, also through redirects.

Rules decide for the hosts and paths that they fit.  URLs without a rule take
the decision of their aliases: those that redirects and canonical links
connect them with, over any number of steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaarflow.llm.components import connected_components
from bazaarflow.plans.storage import cut_lineage

RULE_FIELDS = T.StructType([T.StructField(c, T.StringType()) for c in ("host", "path", "verdict")])
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to the path, query or fragment; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), _CAPITALS, _CAPITALS.lower())


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_query(url: Column) -> Column:
    """The query with its question mark, up to the fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^?#]*(\?[^#]*)", 1), F.lit(""))


def _without_dots(path: Column) -> Column:
    """A path without ``.`` and ``..``, which stand for its own and the upper folder."""
    parts = F.split(F.regexp_replace(path, r"/\.{1,2}$", "$0/"), "/")
    upper = lambda kept: F.slice(kept, 1, F.greatest(F.size(kept) - 1, F.lit(1)))
    step = lambda kept, part: F.when(part == "..", upper(kept)).when(part == ".", kept).otherwise(F.array_append(kept, part))
    return F.array_join(F.aggregate(parts, F.array().cast("array<string>"), step), "/")


def resolve(target: Column, base: Column) -> Column:
    """The whole URL that a link means on the page at ``base``; null if it leads to no page."""
    site = F.regexp_extract(base, r"(?s)^(.*?://[^/?#]*)", 1)
    path, rest = F.regexp_extract(target, r"(?s)^([^?#]*)", 1), F.regexp_extract(target, r"(?s)^[^?#]*(.*)", 1)
    folder = F.regexp_extract(url_path(base), r"(?s)^(.*/)", 1)
    folder = F.when(folder == "", "/").otherwise(folder)
    return (
        F.when(target.rlike(r"(?i)^[a-z][a-z0-9+.-]*://"), target)
        .when((target == "") | (site == "") | target.rlike(r"(?i)^(#|[a-z][a-z0-9+.-]*:)"), None)
        .when(target.startswith("//"), F.concat(F.regexp_extract(base, r"(?s)^(.*?:)//", 1), target))
        .when(target.startswith("?"), F.concat(site, url_path(base), target))
        .otherwise(F.concat(site, _without_dots(F.when(path.startswith("/"), path).otherwise(F.concat(folder, path))), rest))
    )


def page_links(pages: DataFrame) -> DataFrame:
    """(source, target) URLs of canonical links and immediate redirects in ``html``.
    Targets that are relative are resolved against the page's own URL."""
    tags = {
        r"(?is)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>": r"(?is)\bhref\s*=\s*[\"']?([^\"'\s>]+)",
        r"(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>": r"(?is)\burl\s*=\s*[\"']?([^\"'\s>]+)",
    }
    found = F.array(*[F.regexp_extract(F.regexp_substr("html", F.lit(tag)), url, 1) for tag, url in tags.items()])
    links = pages.select(F.col("url").alias("source"), F.explode(found).alias("target")).filter("target != ''")
    return links.withColumn("target", resolve(F.col("target"), F.col("source"))).filter("target IS NOT NULL")


def _usual_form(host: Column, path: Column) -> Column:
    """Where sites send other forms of an address: without ``www.`` or ``m.``,
    and without a slash at the end."""
    return F.concat(F.regexp_replace(host, r"^(?:www|m)\.(?=[^.]+\.)", ""), F.regexp_replace(path, r"/+$", ""))


def _best_rules(places: DataFrame, rules: DataFrame) -> DataFrame:
    """(host, path, rule, verdict) for places that a rule fits.  Rules are joined
    on the hosts that each host belongs to, so a long list costs no more."""
    parts = F.split("host", r"\.")
    within = places.select("host", "path", parts.alias("p")).select(
        "host", "path", F.explode_outer(F.transform("p", lambda _, i: F.array_join(F.slice("p", i + 1, F.size("p")), "."))).alias("within")
    )
    named = rules.select(F.col("host").alias("within"), F.col("path").alias("below"), "verdict", F.concat("host", "path").alias("rule"))
    # Allow wins where a rule is listed with both verdicts.
    strength = F.struct(F.length("rule").alias("n"), (F.col("verdict") == "allow").alias("a"), "rule", "verdict")
    fitting = within.join(named, "within").filter(F.col("path").startswith(F.col("below")))
    return fitting.groupBy("host", "path").agg(F.max(strength).alias("best")).select("host", "path", "best.rule", "best.verdict")


#: What tells pages apart: rules fit the host and path, but the query may name another page.
ADDRESS = ["host", "path", "query"]


def _address(url: str) -> list[Column]:
    return [part(F.col(url)).alias(name) for name, part in zip(ADDRESS, (url_host, url_path, url_query))]


def judge_urls(pages: DataFrame, links: DataFrame, rules: DataFrame) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages``.

    ``rules`` has host, path and verdict, allow or block.  A rule fits its
    host and all hosts below it, where a URL's path starts with the rule's;
    of several the longest decides.  ``links`` has source and target URLs.

    A URL without a rule is blocked if an alias is, unless an alias is allowed
    by a rule; without a decision among them it is allowed.  A URL's own rule
    always comes first.

    A null URL, or one without ``://``, has an empty host and path, fits no
    rule, has no aliases and is allowed.  Rules and links with nulls are
    ignored.  Repeated rows each get a row.
    """
    own = pages.select("page_id", *_address("url"))
    ends = cut_lineage(links.dropna(subset=["source", "target"]).select(*[F.struct(*_address(c)).alias(c) for c in ("source", "target")]))
    places = cut_lineage(own.select(*ADDRESS).unionByName(ends.select("source.*")).unionByName(ends.select("target.*")).distinct())
    ruled = _best_rules(places.select("host", "path").distinct(), rules.dropna())

    node = lambda end="": F.concat(*[end + part for part in ADDRESS])
    usual = places.filter("host != ''").select(node().alias("a"), F.concat(_usual_form(F.col("host"), F.col("path")), "query").alias("b"))
    named = ends.filter("source.host != '' AND target.host != ''")
    edges = usual.unionByName(named.select(node("source.").alias("a"), node("target.").alias("b")))
    aliases = connected_components(edges, "a", "b")

    known = cut_lineage(
        places.join(ruled, ["host", "path"], "left")
        .withColumn("node", node())
        .join(aliases, "node", "left")
        .select(*ADDRESS, "rule", "verdict", F.coalesce("component", "node").alias("component"))
    )
    allowed, blocked = F.max(F.col("verdict") == "allow"), F.max(F.col("verdict") == "block")
    inherited = known.groupBy("component").agg(F.when(blocked & ~F.coalesce(allowed, F.lit(False)), "block").otherwise("allow").alias("shared"))
    decided = known.join(inherited, "component").select(*ADDRESS, "rule", F.coalesce("verdict", "shared").alias("verdict"))
    return own.join(decided, ADDRESS).select("page_id", "host", "path", "rule", "verdict")
