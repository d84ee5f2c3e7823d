"""URL filtering by rules and by the reputation of hosts.

A page that no rule decides is judged by its host.  Pages with a known
outcome (bad or not) are counted per host, registered domain and suffix.  The
bad rate of each level has a beta prior centred on the posterior mean of the
level above, so hosts with few labelled pages follow their domain, and rare
domains their suffix.  A host is blocked when the lower bound of its posterior
bad rate exceeds the tolerated rate.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F

from santelake.llm.shrinkage import level_rates
from santelake.llm.storage import saved


class UrlRule(NamedTuple):
    """``host`` with its subdomains, under paths starting with ``path``."""

    host: str
    path: str
    verdict: str


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case.

    Empty for a null url and for one without ``://``.
    """
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty as for the host."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def registered_domain(host: Column, suffix: Column) -> Column:
    """The suffix with the one label before it; the host itself when it has no such label."""
    before = F.regexp_replace(host.substr(F.lit(1), F.length(host) - F.length(suffix)), r"\.$", "")
    label = F.substring_index(before, ".", -1)
    return F.when(label == "", host).otherwise(F.concat_ws(".", label, suffix))


def public_suffix(host: Column, long_suffixes: Sequence[str] = ()) -> Column:
    """The last label, or the first of ``long_suffixes`` (such as ``co.uk``) that fits."""
    found = F.substring_index(host, ".", -1)
    for suffix in sorted(long_suffixes, key=len):
        found = F.when(F.endswith(host, F.lit("." + suffix)), F.lit(suffix)).otherwise(found)
    return found


def host_reputation(outcomes: DataFrame, *, long_suffixes: Sequence[str] = (),
                    deviations: float = 2.0) -> DataFrame:
    """Posterior bad rate of every host in ``outcomes`` (host, bad).

    ``bad`` is true, false, or null where the outcome is unknown; a host with
    unknown outcomes only gets its domain's rate.  Returns host, labelled,
    bad_rate and bad_rate_low, the posterior mean less ``deviations`` standard
    deviations.  Rows without a host are left out.
    """
    counts = saved(
        outcomes.where("host <> ''").groupBy("host").agg(
            F.count("bad").alias("labelled"),
            F.sum(F.coalesce(F.col("bad"), F.lit(False)).cast("long")).alias("bad"))
        .withColumn("suffix", public_suffix(F.col("host"), long_suffixes))
        .withColumn("domain", registered_domain(F.col("host"), F.col("suffix"))), "host-counts")
    total = counts.agg(F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad")).first()
    mean = ((total.bad or 0) + 0.5) / ((total.labelled or 0) + 1)
    suffixes = level_rates(counts, "suffix", None, None, mean)
    domains = level_rates(counts, "domain", suffixes.select(
        "suffix", F.col("mean").alias("parent_mean")), "suffix", mean)
    hosts = level_rates(counts, "host", domains.select(
        "domain", F.col("mean").alias("parent_mean")), "domain", mean)
    deviation = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("weight") + 1))
    return hosts.select("host", "labelled", F.col("mean").alias("bad_rate"),
                        F.greatest(F.col("mean") - deviations * deviation, F.lit(0.0)).alias("bad_rate_low"))


def matching_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """The longest rule that fits, as a struct of rule text and verdict; null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = (((host == rule.host) | F.endswith(host, F.lit("." + rule.host)))
                & F.startswith(path, F.lit(rule.path)))
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"),
                                      F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def judge_urls(pages: DataFrame, reputation: DataFrame, rules: Sequence[UrlRule], *,
               tolerated: float = 0.5) -> DataFrame:
    """Give every page its host, path, rule and verdict.

    Rules (a short list) come first, the longest one winning.  Other pages are
    blocked when their host's ``bad_rate_low`` exceeds ``tolerated``; pages
    without a host or with an unknown one are allowed.  Every row of ``pages``
    (columns page_id and url) stays, repeated ones included.
    """
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    rated = parts.join(reputation, "host", "left")
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    blocked = F.coalesce(F.col("bad_rate_low") > tolerated, F.lit(False))
    return (rated.withColumn("match", rule)
            .select("page_id", "host", "path", F.col("match.rule").alias("rule"),
                    F.coalesce("match.verdict", F.when(blocked, "block").otherwise("allow")).alias("verdict"),
                    "bad_rate", "bad_rate_low"))
