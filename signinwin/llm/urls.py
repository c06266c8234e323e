"""URL filter: explicit rules, and a tree of path templates for what they leave open.

Paths of a host form a tree. Where a place in it has too many different segments to
be names of sections, they are generalised into a wildcard, but for branches that a rule
names. Neighbouring branches whose labelled pages are equally clean, by a Hoeffding
test, are merged. What is left are templates such as ``/fr/*``; one is rejected if the
share of blocked pages among its labelled ones is high enough. It is smoothed by the share that
the same template has over all hosts, which also judges hosts without labels. The
labels are the pages that rules decide.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import reduce
from math import log
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import stored

Rule = tuple[str, str]


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, ascii_uppercase, ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_of(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule ``host/path`` that holds for the host or a parent domain and starts the path; else null."""
    out = F.lit(None).cast("string")
    for rule, _ in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + rest)
        out = F.when(fits, F.lit(rule)).otherwise(out)
    return out


def _prefix(depth: int) -> Column:
    return F.concat_ws("/", F.slice("segments", 1, depth)) if depth else F.lit("")


def path_templates(pages: DataFrame, depth: int = 4, most_names: int = 20, confidence: float = 0.95,
                   named: Collection[str] = ()) -> DataFrame:
    """(host, raw, template, n, labelled, blocked) of every different path shape.

    ``pages`` has host, raw (from ``raw_template``) and blocked (null where unlabelled).
    Segments below ``depth`` count as one. A place with more than ``most_names``
    different segments is a wildcard ``*``, without the branches in ``named``, such as ``fr`` or
    ``fr/shop``; merged branches share ``+``.
    """
    tree = (pages.groupBy("host", "raw").agg(F.count("*").alias("n"), F.count("blocked").alias("labelled"),
                                             F.count_if("blocked").alias("blocked"))
            .withColumn("segments", F.split("raw", "/", depth)))
    slack = (log(2 / (1 - confidence)) / 2) ** 0.5
    for at in range(depth):
        here, segment = _prefix(at), F.get("segments", F.lit(at))
        tree = tree.withColumn("place", here).withColumn("segment", segment)
        branches = (tree.where("segment IS NOT NULL").groupBy("host", "place", "segment")
                    .agg(F.sum("labelled").alias("seen"), F.sum("blocked").alias("bad"))
                    .withColumn("open", ~F.concat_ws("/", *["place"] * (at > 0), "segment").isin(list(named))))
        places = branches.groupBy("host", "place").agg(
            F.count_if("open").alias("names"), F.sum("seen").alias("all_seen"), F.sum("bad").alias("all_bad"))
        # A branch is compared with its neighbours together; without labels on both sides nothing is merged.
        rest_seen, rest_bad = F.col("all_seen") - F.col("seen"), F.col("all_bad") - F.col("bad")
        apart = F.abs(F.col("bad") / F.col("seen") - rest_bad / rest_seen)
        alike = F.when((F.col("seen") > 0) & (rest_seen > 0),
                       apart <= slack * (1 / F.sqrt("seen") + 1 / F.sqrt(rest_seen))).otherwise(False)
        new = F.when(F.col("open") & (F.col("names") > most_names), F.lit("*")).when(alike, F.lit("+"))
        changed = (branches.join(places, ["host", "place"]).select("host", "place", "segment", new.alias("new"))
                   .where("new IS NOT NULL AND segment <> '*'"))
        tree = stored(tree.join(changed, ["host", "place", "segment"], "left").withColumn(
            "segments", F.when(F.col("new").isNull(), F.col("segments")).otherwise(
                F.transform("segments", lambda s, i: F.when(i == at, F.col("new")).otherwise(s))))
            .drop("new", "place", "segment"), "path-tree")
    return tree.select("host", "raw", F.concat_ws("/", "segments").alias("template"), "n", "labelled", "blocked")


def raw_template(path: Column) -> Column:
    """The path with segments that are numbers, dates or long identifiers as ``*``, keeping file endings."""
    shapes = [r"(?<=/)[0-9][0-9_-]*(?=/|$|\.[a-z]+$)", r"(?<=/)[0-9a-fA-F-]{16,}(?=/|$|\.[a-z]+$)"]
    return F.regexp_replace(reduce(lambda p, shape: F.regexp_replace(p, shape, "*"), shapes, path), "^/|/$", "")


def judge_urls(pages: DataFrame, allow: Sequence[str], block: Sequence[str], purity: float = 0.7,
               smoothing: float = 2.0, most_names: int = 20) -> DataFrame:
    """Per row of ``pages`` (page_id, url): host, path, the rule that decides it, and the verdict.

    Rules are texts like ``example.com/en/``; the longest that fits wins. Pages
    without a rule are blocked if their template's share of blocked pages reaches ``purity``. It is
    smoothed by ``smoothing`` pages of the share that the template has over all hosts, whatever its last
    segment, and that by as many of the overall share. Templates without labelled pages on any host are allowed, as are null urls
    and those without ``://``, whose host and path are empty. Templates of nothing but wildcards
    tell nothing about other hosts. Repeated rows are judged each; no rows give none.
    """
    rules = [(r, "allow") for r in allow] + [(r, "block") for r in block]
    paths = [rule.partition("/")[2].strip("/").split("/") for rule, _ in rules]
    named = {"/".join(path[:n]) for path in paths for n in range(1, len(path) + 1)} - {""}
    read = (pages.select(F.col("page_id").cast("long"), host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
            .withColumn("rule", rule_of(F.col("host"), F.col("path"), rules))
            .withColumn("raw", raw_template(F.col("path"))))
    blocked = F.when(F.col("rule").isNotNull(), F.col("rule").isin(list(block)))
    templates = path_templates(read.select("host", "raw", blocked.alias("blocked")), most_names=most_names, named=named)
    total = templates.agg(F.sum("labelled").alias("seen"), F.sum("blocked").alias("bad")).first()
    share = (total["bad"] or 0) / (total["seen"] or 1)
    judged = templates.groupBy("host", "template").agg(F.sum("labelled").alias("seen"), F.sum("blocked").alias("bad"))
    # Small hosts have too few pages for a wildcard at the end, so hosts are compared without the last segment.
    judged = judged.withColumn("section", F.regexp_replace("template", "/[^/]*$", "/*"))
    everywhere = (judged.where(F.col("section").rlike("[^*+/]") & (F.col("seen") > 0)).groupBy("section")
                  .agg(((F.sum("bad") + smoothing * share) / (F.sum("seen") + smoothing)).alias("usual")))
    usual = F.coalesce("usual", F.when(F.col("seen") > 0, share))
    rejected = (judged.join(everywhere, "section", "left")
                .where((F.col("bad") + smoothing * usual) / (F.col("seen") + smoothing) >= purity).select("host", "template"))
    bad = (templates.where("n > labelled").join(rejected, ["host", "template"]).select("host", "raw", F.lit(True).alias("bad")))
    verdict = F.when(F.col("rule").isNotNull(), F.when(F.col("rule").isin(list(block)), "block").otherwise("allow"))
    return (read.join(bad, ["host", "raw"], "left")
            .select("page_id", "host", "path", "rule",
                    F.coalesce(verdict, F.when(F.col("bad"), "block"), F.lit("allow")).alias("verdict")))
