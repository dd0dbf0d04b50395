"""Filter pages by address rules and by the learned reputation of their hosts.

Labelled pages give every host a share of good pages.  Few labels say little,
so a host's share is shrunk towards that of its registered domain, the
domain's towards its suffix, and the suffix's towards all pages.  How strongly
is itself learned from the labels, as the prior strength of a beta-binomial
model at each level.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.operators.joins import join_counted
from vigil.session import materialize

#: Rule as host and path, and what it decides.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
#: Labels under which countries register domains, as in co.uk.
SECOND_LEVEL = ("ac", "co", "com", "edu", "gob", "gov", "ne", "net", "or", "org")
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the path, in lower case; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, _ADDRESS, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """The path without query and fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits a host or a parent domain of it, and its verdict; null if none."""
    name = verdict = None
    for rule, decision in sorted(rules, key=lambda r: -len(r[0])):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        name = F.when(fits, rule) if name is None else name.when(fits, rule)
        verdict = F.when(fits, decision) if verdict is None else verdict.when(fits, decision)
    return (name, verdict) if rules else (F.lit(None).cast("string"), F.lit(None).cast("string"))


def host_reputation(outcomes: DataFrame, certainty: float = 2.0) -> DataFrame:
    """Range of the share of good pages of each labelled host.

    Takes ``host, good`` with one row per labelled page; returns ``host,
    pages, good_share, low, high``, with the bounds ``certainty`` posterior
    standard deviations from the mean.  Rows without a host or an outcome do
    not count.
    """
    parts = F.split("host", r"\.")
    labels = F.when((F.length(F.element_at(parts, -1)) == 2) & (F.size(parts) > 2)
                    & F.try_element_at(parts, F.lit(-2)).isin(*SECOND_LEVEL), 2).otherwise(1)

    def last(count: Column) -> Column:
        return F.array_join(F.slice(parts, F.greatest(F.size(parts) - count + 1, F.lit(1)), count), ".")

    levels = outcomes.filter("host <> '' and good is not null").groupBy("host").agg(
        F.count("*").alias("pages"), F.count_if("good").alias("good")).select(
        "host", "pages", "good", last(labels + 1).alias("domain"), last(labels).alias("suffix"))
    levels = materialize(levels)
    totals = levels.agg(F.sum("pages").alias("pages"), F.sum("good").alias("good")).first()
    overall = ((totals["good"] or 0) + 1) / ((totals["pages"] or 0) + 2)
    known = levels.select("suffix").distinct().withColumn("mean", F.lit(overall))
    for level, parent in (("suffix", "suffix"), ("domain", "suffix"), ("host", "domain")):
        counted = levels.groupBy(*{level, parent}).agg(F.sum("pages").alias("pages"), F.sum("good").alias("good"))
        counted = materialize(counted.join(known.withColumnRenamed("mean", "prior"), parent))
        spread = F.col("prior") * (1 - F.col("prior"))
        fit = counted.agg(
            F.sum(F.pow(F.col("good") - F.col("pages") * F.col("prior"), 2) - F.col("pages") * spread).alias("over"),
            F.sum(F.col("pages") * (F.col("pages") - 1) * spread).alias("scale")).first()
        alike = min(max((fit["over"] or 0) / (fit["scale"] or 1), 0.001), 0.5)
        strength = 1 / alike - 1
        known = counted.select(
            level, "pages", (F.col("pages") + strength).alias("weight"),
            ((F.col("good") + strength * F.col("prior")) / (F.col("pages") + strength)).alias("mean"))
        if level != "host":
            known = known.select(level, "mean")
    margin = certainty * F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("weight") + 1))
    return known.select("host", "pages", F.col("mean").alias("good_share"),
                        F.greatest(F.lit(0.0), F.col("mean") - margin).alias("low"),
                        F.least(F.lit(1.0), F.col("mean") + margin).alias("high"))


def judge_pages(pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str]] = RULES,
                least_good: float = 0.5) -> DataFrame:
    """Allow or block every page by its address.

    Takes ``page_id, url`` and ``page_id, good`` for labelled pages; returns
    ``page_id, host, path, rule, verdict, good_share, low, high``.  The longest
    fitting rule decides.  Without one a page is blocked if even the upper
    bound of its host's share of good pages is below ``least_good``; hosts
    without labels are allowed.  A null address, or one without ``://``, has an
    empty host and path and is allowed.
    """
    url = F.col("url").cast("string")
    placed = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"))
    labelled = placed.join(outcomes.select("page_id", F.col("good").cast("boolean")), "page_id")
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    learned = F.when(F.col("high") < least_good, "block").otherwise("allow")
    hosts = materialize(host_reputation(labelled.select("host", "good"))).withColumnRenamed("pages", "copies")
    return join_counted(placed, hosts, ["host"], "left").select(
        "page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, learned).alias("verdict"),
        "good_share", "low", "high")


def judge_page_addresses(spark, folder: str) -> DataFrame:
    """Every page with its host, path, rule and verdict.

    A page's address ends in the number of the document it shows, which links
    it to the quality and toxicity labels of documents.
    """
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    number = F.regexp_extract(path_of(F.col("url")), r"/(\d{1,18})(?:\.\w+)?/?$", 1)
    shown = pages.select("page_id", number.try_cast("long").alias("doc_id"))
    outcomes = shown.join(labels, "doc_id").select(
        "page_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))
    return judge_pages(pages, outcomes)
