"""Allow and block decisions for web pages, shared by the addresses of one page.

Rules decide the pages that they fit.  Pages that redirect to each other, or
name the same canonical page, form a component; a block spreads to the pages of
its component that no rule fits, unless a rule allows one of them.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.components import connected_components
from lakeshore.llm.stored import Scratch, lower_ascii
from lakeshore.sources.tables import read_table


class Rule(NamedTuple):
    """Fits ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)

TRACKING = r"(^|&)(utm_[^=&]*|ref|fbclid|gclid)(=[^&]*)?(?=&|$)"


def _rest(url: Column) -> Column:
    """What follows the first ``://``; empty without one."""
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + 3)).otherwise("")


def host(url: Column) -> Column:
    return lower_ascii(F.regexp_extract(_rest(url), r"^[^/?#]*", 0))


def path(url: Column) -> Column:
    return F.regexp_extract(_rest(url), r"^[^/?#]*([^?#]*)", 1)


def address(url: Column) -> Column:
    """The address without scheme, fragment, closing slash and tracking parameters; NULL without a host."""
    query = F.regexp_replace(F.regexp_extract(_rest(url), r"^[^?#]*\?([^#]*)", 1), TRACKING, "")
    query = F.regexp_replace(query, r"^&", "")
    plain = F.concat(host(url), F.regexp_replace(path(url), r"/$", ""))
    return F.when(host(url) != "", F.when(query == "", plain).otherwise(F.concat(plain, F.lit("?"), query)))


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as ``(length, rule, verdict)``, or NULL."""
    fits = [F.when(((host == r.host) | F.endswith(host, F.lit(f".{r.host}"))) & F.startswith(path, F.lit(r.path)),
                   F.struct(F.lit(len(r.host + r.path)).alias("length"), F.lit(r.host + r.path).alias("rule"),
                            F.lit(r.verdict).alias("verdict"))) for r in rules]
    return F.array_max(F.array(*fits))


def resolved(target: Column, url: Column) -> Column:
    """The whole address of a link ``target`` on the page at ``url``; NULL if it leads to no page."""
    target = F.replace(target, F.lit("&amp;"), F.lit("&"))
    site = F.concat(F.lit("http://"), host(url))
    tail = F.regexp_extract(target, r"[?#].*$", 0)
    steps = F.split(F.concat(F.regexp_extract(path(url), r"^.*/", 0), F.regexp_extract(target, r"^[^?#]*", 0)), "/")
    walked = F.aggregate(F.filter(steps, lambda s: ~s.isin("", ".")), F.array().cast("array<string>"),
                         lambda kept, s: F.when(s != "..", F.array_append(kept, s)).otherwise(F.slice(kept, F.lit(1), F.greatest(F.size(kept) - 1, F.lit(0)))))
    return (F.when(target.rlike("(?i)^[a-z][a-z0-9+.-]*://"), target)
            .when(F.startswith(target, F.lit("//")), F.concat(F.lit("http:"), target))
            .when(target.rlike("(?i)^[a-z][a-z0-9+.-]*:"), F.lit(None))
            .when(F.startswith(target, F.lit("/")), F.concat(site, target))
            .when(target.rlike("^[?#]"), F.concat(site, path(url), target))
            .otherwise(F.concat(site, F.lit("/"), F.array_join(walked, "/"), tail)))


def linked_addresses(pages: DataFrame) -> DataFrame:
    """``source, target`` addresses of canonical links and redirects in the pages' HTML."""
    def attribute(tag: Column, pattern: str) -> Column:
        return F.regexp_extract(tag, pattern, 1)

    canonical = F.regexp_extract("html", r"(?i)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>", 0)
    refresh = F.regexp_extract("html", r"(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>", 0)
    targets = F.array(attribute(canonical, r"(?i)\bhref\s*=\s*[\"']?([^\"'\s>]+)"),
                      attribute(refresh, r"(?i)\burl\s*=\s*[\"']?([^\"'\s>]+)"))
    found = pages.filter("html IS NOT NULL").select("url", F.explode(targets).alias("target")).filter("target <> ''")
    whole = found.select("url", resolved(F.col("target"), F.col("url")).alias("target"))
    return whole.select(address(F.col("url")).alias("source"), address(F.col("target")).alias("target")).dropna()


def judge_pages(pages: DataFrame, rules: Sequence[Rule], scratch: Scratch, links: DataFrame | None = None) -> DataFrame:
    """``page_id, host, path, rule, verdict`` of every page.

    ``links(source, target)`` adds redirects known from elsewhere, such as a
    crawl log, as addresses.  A page that neither a rule nor its component
    decides is allowed; so is one whose address is NULL or has no ``://``.
    Addresses are told apart by a 64-bit hash.
    """
    judged = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"),
                          F.xxhash64(address(F.col("url"))).alias("node"), address(F.col("url")).isNotNull().alias("named"))
    judged = judged.withColumn("fits", fitting_rule(F.col("host"), F.col("path"), rules))
    judged = scratch.store("judged", judged.select("page_id", "host", "path", F.when(F.col("named"), F.col("node")).alias("node"),
                                                   F.col("fits.rule").alias("rule"), F.col("fits.verdict").alias("verdict")))
    edges = linked_addresses(pages)
    if links is not None:
        edges = edges.unionByName(links.select("source", "target"))
    edges = scratch.store("edges", edges.select(F.xxhash64("source").alias("u"), F.xxhash64("target").alias("v")))
    labels = connected_components(edges, scratch)
    placed = judged.join(labels, judged["node"] == labels["node"], "left").select(
        judged["*"], F.coalesce(labels["component"], judged["node"]).alias("component"))
    # Allow is the smaller word, so the least verdict of a component lets it win over block.
    spread = placed.filter("component IS NOT NULL AND verdict IS NOT NULL").groupBy("component").agg(F.min("verdict").alias("spread"))
    return placed.join(spread, "component", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", "spread", F.lit("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts of all crawled pages under the standing rules."""
    return judge_pages(read_table(spark, tables_dir, "pages"), RULES, Scratch(spark, "page_verdicts"))
