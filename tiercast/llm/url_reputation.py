"""Filter urls by written rules and by the reputation of their host.

A host's share of bad pages is a beta-binomial posterior whose prior comes
from its registered domain, the domain's from its suffix, and the suffix's
from all pages.  How strongly each level pulls is estimated from how much its
members differ.  A host is blocked only when the lower posterior bound of its
bad share is above the limit, so a few bad pages on a small host are not enough.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercast.runtime import shared_dir
from tiercast.sources.tables import read_table

URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LEVELS = ["suffix", "domain", "host"]

# Verdict, host and path prefix of the written rules.
RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def with_url_parts(pages: DataFrame) -> DataFrame:
    """Adds ``host`` (A-Z lower-cased) and ``path``; both are empty without a ``://``."""
    url = F.coalesce("url", F.lit(""))
    return pages.withColumns({
        "host": F.translate(F.regexp_extract(url, URL, 1), string.ascii_uppercase, string.ascii_lowercase),
        "path": F.regexp_extract(url, URL, 2),
    })


def matching_rule(rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits a row's ``host`` or a parent domain of it and its ``path``, as a struct."""
    choices = []
    for verdict, host, path in sorted(rules, key=lambda r: -len(r[1] + r[2])):
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        choices.append(F.when(fits, F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*choices) if choices else F.lit(None).cast("struct<rule:string,verdict:string>")


def prior_strength(level: DataFrame) -> float:
    """Pages the parent's rate counts for, by the moments of the members' rates around it.

    ``level`` has ``bad``, ``n`` and ``parent_rate``.  Members that differ no
    more than chance allows get the largest strength.
    """
    rate = F.col("parent_rate")
    spread = level.where("n > 1").agg(
        F.sum(F.pow(F.col("bad") - F.col("n") * rate, 2) - F.col("n") * rate * (1 - rate)).alias("excess"),
        F.sum(F.col("n") * (F.col("n") - 1) * rate * (1 - rate)).alias("scale"),
    ).first()
    correlation = (spread.excess or 0.0) / spread.scale if spread.scale else 0.0
    return min(1000.0, max(1.0, 1 / correlation - 1)) if correlation > 0 else 1000.0


def host_reputation(outcomes: DataFrame, z: float = 1.645) -> DataFrame:
    """One row per host of ``outcomes`` (``host``, ``bad`` as 0 or 1): pages, posterior bad share and its lower bound.

    Null outcomes are unlabelled pages: they count for nothing, but their host still gets its domain's rate.
    """
    shared_dir(outcomes.sparkSession)
    part = F.split("host", r"\.")
    hosts = outcomes.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
    hosts = hosts.withColumns({
        "suffix": F.element_at(part, -1),
        "domain": F.concat_ws(".", F.slice(part, F.greatest(F.size(part) - 1, F.lit(1)), 2)),
    }).checkpoint()
    total = hosts.agg(F.sum("bad").alias("bad"), F.sum("n").alias("n")).first()
    parents, overall = None, ((total.bad or 0) + 0.5) / ((total.n or 0) + 1)
    for i, name in enumerate(LEVELS):
        keys = LEVELS[: i + 1]
        level = hosts.groupBy(*keys).agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"))
        level = level.withColumn("parent_rate", F.lit(overall)) if parents is None else level.join(parents, keys[:-1])
        strength = prior_strength(level)
        rate = (F.col("bad") + strength * F.col("parent_rate")) / (F.col("n") + strength)
        level = level.select(*keys, "n", rate.alias("rate"), (F.col("n") + strength).alias("weight"))
        parents = level.select(*keys, F.col("rate").alias("parent_rate"))
    bound = F.col("rate") - z * F.sqrt(F.col("rate") * (1 - F.col("rate")) / (F.col("weight") + 1))
    return level.select("host", F.col("n").alias("labelled_pages"), F.col("rate").alias("bad_share"), bound.alias("bad_share_bound"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: list[tuple[str, str, str]], limit: float = 0.3) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages``.

    A written rule decides where one fits; elsewhere the host is blocked when
    its bad share is above ``limit`` with confidence.  Null and malformed urls
    have an empty host and path and share one reputation.  Hosts without
    outcomes are allowed.  Repeated rows stay, other columns are ignored.
    """
    parts = with_url_parts(pages.select("page_id", "url")).withColumn("match", matching_rule(rules))
    judged = parts.join(host_reputation(outcomes), "host", "left")
    by_host = F.when(F.col("bad_share_bound") > limit, "block").otherwise("allow")
    return judged.select(
        "page_id", "host", "path", "match.rule", F.coalesce("match.verdict", by_host).alias("verdict"),
        "labelled_pages", "bad_share", "bad_share_bound",
    )


def page_outcomes(pages: DataFrame) -> DataFrame:
    """``host`` and ``bad``: 1 for a page whose visible text is mostly symbols or capitals; null without text."""
    visible = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>|<[^>]*>|&[a-z]+;", " ")
    shown = with_url_parts(pages.select("url", visible.alias("text")))
    letters = F.length(F.regexp_replace("text", r"\P{L}+", ""))
    loud = F.length(F.regexp_replace("text", r"[^\p{Lu}#*$%|!]+", ""))
    return shown.select("host", F.when(letters > 0, (2 * loud > letters).cast("int")).alias("bad"))


def judged_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every url of ``pages``, with host reputations learnt from the pages' own texts."""
    pages = read_table(spark, folder, "pages")
    return judge_urls(pages, page_outcomes(pages), RULES)
