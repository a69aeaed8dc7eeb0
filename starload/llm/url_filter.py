"""URL filtering by rules and by templates learned per host.

Rules name a host and a path prefix. For all other URLs, each host's paths form
a tree of templates: level by level a segment keeps its name only where it is
frequent and its share of blocked URLs differs clearly from its siblings'; rare
segments and statistically similar branches merge into a wildcard. A template is
rejected if its smoothed share of labelled, blocked URLs is high. URLs without a
label count as not blocked, so a template needs evidence of its own.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.components import stored

RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-cased host after the first ``://`` and the path up to a query
    or fragment; both empty for a null url or one without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as struct (rule, verdict), or null. A rule
    fits its host and all subdomains where the path starts with the rule's."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        name, slash, prefix = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + prefix)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def with_templates(urls: DataFrame, min_count: int = 20, min_z: float = 3.0) -> DataFrame:
    """Adds `template` to `urls` (host, path, blocked int or null).

    A segment is kept if at least `min_count` URLs have it and its blocked share
    differs from its siblings' by `min_z` standard errors. Templates go down as
    long as `min_count` URLs share one; every segment below is a wildcard.
    """
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    rows = stored(urls.withColumn("segments", segments).withColumn("template", F.lit("")), "urls")
    at, level = ["host", "template"], 0
    while rows.filter(F.size("segments") > level).groupBy(*at).count().filter(F.col("count") >= min_count).limit(1).count():
        rows = rows.withColumn("segment", F.get("segments", F.lit(level)))
        branches = rows.filter("segment is not null").groupBy(*at, "segment").agg(
            F.count("*").alias("n"), F.coalesce(F.sum("blocked"), F.lit(0)).alias("bad")
        )
        every = branches.groupBy(*at).agg(F.sum("n").alias("all_n"), F.sum("bad").alias("all_bad"))
        other_n, other_bad = F.col("all_n") - F.col("n"), F.col("all_bad") - F.col("bad")
        share = F.col("all_bad") / F.col("all_n")
        error = F.sqrt(share * (1 - share) * (1 / F.col("n") + 1 / other_n))
        differs = F.abs(F.col("bad") / F.col("n") - other_bad / other_n) > min_z * error
        own = branches.filter(F.col("n") >= min_count).join(every, at).filter((other_n > 0) & differs)
        named = rows.join(own.select(*at, "segment", F.lit(True).alias("kept")), [*at, "segment"], "left")
        step = F.when(F.col("segment").isNull(), "").when(F.col("kept"), F.concat(F.lit("/"), "segment")).otherwise("/*")
        rows = named.withColumn("template", F.concat("template", step)).drop("segment", "kept")
        rows, level = stored(rows, "templates"), level + 1
    deeper = F.repeat(F.lit("/*"), F.greatest(F.size("segments") - level, F.lit(0)))
    return rows.withColumn("template", F.concat("template", deeper)).drop("segments")


def judge_urls(
    urls: DataFrame,
    rules: Sequence[tuple[str, str]],
    threshold: float = 0.8,
    prior: float = 0.1,
    strength: float = 10.0,
) -> DataFrame:
    """Adds host, path, rule, verdict, template and purity to `urls` (url).

    URLs that a rule fits get its verdict and serve as labels for the templates.
    A template's purity is its blocked share, drawn towards `prior` as by
    `strength` more URLs; from `threshold` on, its other URLs are blocked.
    """
    host, path = host_and_path(F.col("url"))
    parsed = urls.withColumn("host", host).withColumn("path", path)
    ruled = parsed.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    blocked = (F.col("found.verdict") == "block").cast("int")
    placed = with_templates(ruled.withColumn("blocked", blocked))
    purity = (F.coalesce(F.sum("blocked"), F.lit(0)) + prior * strength) / (F.count("*") + strength)
    judged = placed.join(placed.groupBy("host", "template").agg(purity.alias("purity")), ["host", "template"])
    verdict = F.coalesce("found.verdict", F.when(F.col("purity") >= threshold, "block").otherwise("allow"))
    return judged.withColumn("rule", F.col("found.rule")).withColumn("verdict", verdict).drop("found", "blocked")


def page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's url."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, RULES).select("page_id", "host", "path", "rule", "verdict", "template", "purity")
