"""URL filtering by explicit rules and, where no rule applies, by a tree of path templates learned from them.

**Rules** name a host suffix and a path prefix and allow or block what they cover; the longest wins.

**Templates.**  The URLs that rules cover are labelled examples.  Per host, paths are cut at slashes into a tree.
Segments that vary (they hold digits, or are rare at their place) become a wildcard.  Sibling branches whose shares of blocked
examples do not differ significantly are merged.  A template is rejected if its share of blocked examples is high,
after smoothing towards one half: a template with few examples, or none, is not rejected, whatever is blocked on other
hosts.  All of it is joins and aggregates in Spark; a busy host is counted in every task before its counts meet.

Defined results: a URL that is NULL or has no ``://`` has an empty host and path and is allowed.  Rows that repeat a
``page_id`` are judged alike.  Other columns are neither read nor returned.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.session import checkpointed

ALLOW, BLOCK = "allow", "block"
WILDCARD, ALTERNATIVES = "*", "|"
LEVELS = 3
# A segment is kept as it is if it has at least this share of the URLs that reach its place.
CONSTANT_SHARE = 0.02
# Branches whose blocked shares are less than this many standard errors apart are alike.
ALIKE_ERRORS = 2.0
PRIOR_SHARE, PRIOR_WEIGHT = 0.5, 10.0
REJECT_SHARE = 0.8


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with its ASCII letters lower-cased, and path."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://(.*)\z", 1)
    host = F.translate(F.regexp_extract(rest, r"\A[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The longest rule that covers a URL, as a struct (``rule``, ``verdict``); NULL if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        covers = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        named = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(covers, named).otherwise(found)
    return found


def _generalised(paths: DataFrame, level: int) -> DataFrame:
    """Replaces variable segments at ``level`` by the wildcard, given the template so far, and merges branches that are alike."""
    place, segment = ["host", "template"], f"s{level}"
    branches = paths.groupBy(*place, segment).agg(
        F.sum("n").alias("n"), F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked")
    )
    totals = branches.groupBy(*place).agg(
        F.sum("n").alias("all_n"), F.sum("labelled").alias("all_labelled"), F.sum("blocked").alias("all_blocked")
    )
    joined = branches.join(totals, place)
    rate = (F.col("all_blocked") + 1) / (F.col("all_labelled") + 2)
    error = F.sqrt(rate * (1 - rate) / F.greatest(F.col("labelled"), F.lit(1)))
    # Branches without examples of their own are not mixed with labelled ones.
    same_labels = F.when(F.col("labelled") == 0, F.col("all_labelled") == 0).otherwise(
        F.abs(F.col("blocked") / F.col("labelled") - rate) < ALIKE_ERRORS * error
    )
    variable = (F.col(segment) == WILDCARD) | (F.col("n") < CONSTANT_SHARE * F.col("all_n"))
    named = F.when(variable, WILDCARD).when(same_labels & F.col(segment).isNotNull(), ALTERNATIVES).otherwise(F.col(segment))
    names = joined.select(F.col("host").alias("at_host"), F.col("template").alias("at_template"), F.col(segment).alias("own"), named.alias("named"))
    found = paths.join(names, F.expr(f"host = at_host and template = at_template and {segment} <=> own"))
    return found.withColumn("template", F.concat_ws("/", "template", "named")).select(paths.columns)


def path_shape(path: Column) -> Column:
    """The path's segments, those with digits replaced by the wildcard.  Levels below ``LEVELS`` are one last segment."""
    segments = F.split(F.regexp_replace(path, r"\A/+|/+\z", ""), "/+", LEVELS)
    return F.transform(segments, lambda segment: F.when(segment.rlike(r"\d"), WILDCARD).otherwise(segment))


def path_templates(pages: DataFrame) -> DataFrame:
    """The template of every distinct ``shape`` of a host's paths, with the URLs and examples the template covers.

    ``pages`` has ``host``, ``shape`` and ``verdict`` (NULL without a rule).  A host has few shapes, however many pages.
    """
    paths = pages.groupBy("host", "shape").agg(
        F.count(F.lit(1)).alias("n"), F.count("verdict").alias("labelled"), F.count_if(F.col("verdict") == BLOCK).alias("blocked")
    )
    tree = paths.select("*", F.lit("").alias("template"), *(F.get("shape", F.lit(k)).alias(f"s{k}") for k in range(LEVELS)))
    tree = checkpointed(tree)
    for level in range(LEVELS):
        tree = checkpointed(_generalised(tree, level))
    counts = tree.groupBy("host", "template").agg(F.sum("labelled").alias("examples"), F.sum("blocked").alias("rejected"))
    return tree.select("host", "shape", "template").join(counts, ["host", "template"])


def judge_urls(pages: DataFrame) -> DataFrame:
    """Each page's host, path, rule and verdict, with the template that decided where no rule did."""
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    ruled = parts.select("*", matching_rule(F.col("host"), F.col("path")).alias("found")).select("page_id", "host", "path", "found.*", path_shape(F.col("path")).alias("shape"))
    purity = (F.col("rejected") + PRIOR_WEIGHT * PRIOR_SHARE) / (F.col("examples") + PRIOR_WEIGHT)
    learned = F.when(purity >= REJECT_SHARE, BLOCK).otherwise(ALLOW)
    return ruled.join(path_templates(ruled), ["host", "shape"]).select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", learned).alias("verdict"), "template", purity.alias("blocked_share")
    )
