"""URL filter: listed rules first, then templates of paths learnt per host.

Each host's paths form a tree of templates. A path segment stays literal where enough
pages under the same parent share it and becomes ``*`` otherwise (ids, dates, titles).
Sibling branches whose share of blocked pages doesn't differ significantly from the
other branches' are merged. A template is rejected when the smoothed share of
blocked pages among its judged pages is high. One without judged pages is rejected only
where most pages of its host are judged, and nearly all of those are blocked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelytics.sources.stages import written_once

#: (verdict, host and path prefix). A rule fits its host and all subdomains.
RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)


def url_host(url: Column) -> Column:
    """The host with A-Z in lower case; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """The path up to the query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """(rule, verdict) of the longest rule that fits, else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, prefix = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + prefix)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def path_templates(pages: DataFrame, least_pages: int = 5) -> DataFrame:
    """Add ``template`` to rows of host and path: variable segments become ``*``.

    The tree is built from the root, a level at a time: a segment is literal if
    ``least_pages`` pages have it below the same template, however large the host is.
    Levels that no host reaches with so many pages are variable.
    """
    size = F.size(F.split("path", "/"))
    deeper = F.sum("n").over(Window.partitionBy("host").orderBy(F.desc("size")))
    sizes = pages.groupBy("host", size.alias("size")).agg(F.count("*").alias("n")).withColumn("deeper", deeper)
    levels = sizes.where(F.col("deeper") >= least_pages).agg(F.max("size")).first()[0] or 1
    rows = pages.withColumn("template", F.lit(""))
    for level in range(1, levels):
        rows = rows.withColumn("segment", F.get(F.split("path", "/"), F.lit(level)))
        counts = rows.where("segment is not null").groupBy("host", "template", "segment").agg(F.count("*").alias("n"))
        literals = written_once(counts.where(F.col("n") >= least_pages).select("host", "template", "segment", F.lit(True).alias("literal")), "url_segments")
        own = F.concat("template", F.lit("/"), F.when(F.col("literal"), F.col("segment")).otherwise("*"))
        rows = (
            rows.join(literals, ["host", "template", "segment"], "left")
            .withColumn("template", F.when(F.col("segment").isNull(), F.col("template")).otherwise(own))
            .drop("segment", "literal")
        )
    return rows.withColumn("template", F.concat("template", F.repeat(F.lit("/*"), F.greatest(size - levels, F.lit(0)))))


def template_verdicts(templates: DataFrame, least_z: float = 1.96, prior_pages: float = 4.0, reject_from: float = 0.8) -> DataFrame:
    """Verdict for each host and template from the pages that are already judged.

    ``templates`` has host, template, pages, judged and blocked (counts). A branch that differs
    from its siblings by fewer than ``least_z`` standard errors takes the counts of all
    such siblings. The share is smoothed by ``prior_pages`` pages with the host's own
    share, which in turn is smoothed by the share over all hosts. A template without judged
    pages is blocked only if more than half of the host's pages are judged.
    """
    host = Window.partitionBy("host")
    siblings = Window.partitionBy("host", "parent")
    merged = Window.partitionBy("host", "parent", "similar")
    overall = templates.agg((F.coalesce(F.sum("blocked"), F.lit(0)) / F.greatest(F.sum("judged"), F.lit(1))).alias("overall"), F.lit(1).alias("one"))
    others, others_blocked = F.sum("judged").over(siblings) - F.col("judged"), F.sum("blocked").over(siblings) - F.col("blocked")
    pooled = F.sum("blocked").over(siblings) / F.greatest(F.sum("judged").over(siblings), F.lit(1))
    gap = F.abs(F.col("blocked") / F.greatest("judged", F.lit(1)) - others_blocked / F.greatest(others, F.lit(1)))
    error = F.sqrt(pooled * (1 - pooled) * (1 / F.greatest("judged", F.lit(1)) + 1 / F.greatest(others, F.lit(1))))
    smooth = lambda blocked, judged, prior: (blocked + prior_pages * prior) / (judged + prior_pages)
    return (
        templates.withColumn("parent", F.regexp_replace("template", "[^/]*$", ""))
        .withColumn("similar", (F.col("judged") == 0) | (others == 0) | (gap <= least_z * error))
        .withColumn("host_judged", F.sum("judged").over(host))
        .withColumn("known", (F.col("judged") > 0) | (2 * F.col("host_judged") > F.sum("pages").over(host)))
        .withColumn("host_blocked", F.sum("blocked").over(host))
        .withColumn("branch_judged", F.when(F.col("similar"), F.sum("judged").over(merged)).otherwise(F.col("judged")))
        .withColumn("branch_blocked", F.when(F.col("similar"), F.sum("blocked").over(merged)).otherwise(F.col("blocked")))
        .withColumn("one", F.lit(1))
        .join(F.broadcast(overall), "one")
        .withColumn("purity", smooth(F.col("branch_blocked"), F.col("branch_judged"), smooth(F.col("host_blocked"), F.col("host_judged"), F.col("overall"))))
        .select("host", "template", "purity", F.when(F.col("known") & (F.col("purity") >= reject_from), "block").otherwise("allow").alias("learnt"))
    )


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """page_id, host, path, rule, verdict, template and purity for every row of ``pages``.

    Pages that a rule judges are the labelled examples for the templates, which judge the
    rest. A null url, or one without ``://``, has an empty host and path. Repeated rows
    are judged alike and count each; other columns are ignored.
    """
    judged = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = judged.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules))
    rows = path_templates(judged)
    counts = rows.groupBy("host", "template").agg(
        F.count("*").alias("pages"), F.count("found").alias("judged"), F.count_if(F.col("found.verdict") == "block").alias("blocked")
    )
    return rows.join(template_verdicts(counts), ["host", "template"]).select(
        "page_id",
        "host",
        "path",
        F.col("found.rule").alias("rule"),
        F.coalesce(F.col("found.verdict"), F.col("learnt")).alias("verdict"),
        "template",
        "purity",
    )
