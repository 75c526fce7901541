"""Allow or block pages by url rules and, where no rule fits, by the reputation of their host.

A rule names a host, a path and a verdict. It fits its host and all subdomains if the page's path
starts with the rule's; of several fitting rules the longest wins, then the first in the alphabet.

Every other page gets the verdict of its host. From labelled page outcomes (bad or not), the
share of bad pages is estimated by empirical Bayes: a beta prior passes from a suffix such
as ``net`` to its registered domains and from these to their hosts. How strongly the prior
pulls is learned at each level from how much the shares of its members differ. A host with
few pages stays near its domain, one with many follows its own record. It is blocked only
if a lower bound of its share of bad pages reaches ``limit``, so doubt is in favour of the page.

All steps are DataFrame expressions. Pages are counted per host before anything is
compared, and rules and reputations are settled per host, so a host that owns a third of all
pages is one row there.

A NULL url, or one without ``://``, has an empty host and path; no rule fits and it is
allowed. Repeated pages are judged alike. Rules with a NULL field never fit, and NULL
outcomes don't count. Without rules and outcomes everything is allowed; an empty table gives an empty result. Only id and url are read.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextbrand.runtime import materialize

# Standard deviations between the expected share of bad pages and its lower bound. By Cantelli's
# inequality the true share lies below the bound with a probability of at most 1 / (1 + 3 ** 2).
DEVIATIONS = 3.0
# The correlation of outcomes within a host, domain or suffix; a prior weighs 1 / correlation - 1 pages.
LEAST_CORRELATION, MOST_CORRELATION = 0.001, 0.5


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host with A-Z in lower case and the path, both as written otherwise; empty without ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """(host, rules): the rules of each host and of the domains above it, the longest first."""
    text = F.concat("host", "path")
    entry = F.struct((-F.length(text)).alias("order"), text.alias("rule"), "verdict", "path")
    known = rules.dropna(subset=["host", "path", "verdict"]).select(F.col("host").alias("rule_host"), entry.alias("entry"))
    most_parts = known.agg(F.max(F.size(F.split("rule_host", "[.]")))).first()[0] or 1
    above = F.array_distinct(F.array(*[F.substring_index("host", ".", -n) for n in range(1, most_parts + 1)]))
    return hosts.select("host", F.explode(above).alias("rule_host")).join(known, "rule_host").groupBy("host").agg(F.array_sort(F.collect_set("entry")).alias("rules"))


def shrunk(members: DataFrame) -> DataFrame:
    """Turn ``expected`` and ``weight`` of the level above into each member's own.

    They are the share of bad pages and the number of pages it rests on. What a member itself
    added to the level above is taken out first, so no page counts twice. How many pages the rest
    weighs is fitted over all members by the method of moments: the more their shares differ
    beyond chance, the less it weighs.
    """
    n, k, mean = F.col("pages").cast("double"), F.col("bad").cast("double"), F.col("prior")
    others = (F.col("expected") * F.col("weight") - k) / (F.col("weight") - n)
    rows = members.withColumn("prior", F.least(F.greatest(others, F.lit(0.0)), F.lit(1.0)))
    beyond = F.sum((k - n * mean) * (k - n * mean) - n * mean * (1 - mean))
    fitted = rows.agg(F.try_divide(beyond, F.sum(n * (n - 1) * mean * (1 - mean)))).first()[0]
    pull = 1 / min(max(fitted or 0.0, LEAST_CORRELATION), MOST_CORRELATION) - 1
    return rows.withColumns({"expected": (pull * mean + k) / (pull + n), "weight": pull + n}).drop("prior")


def host_reputations(outcomes: DataFrame, two_part_suffixes: tuple[str, ...] = ()) -> DataFrame:
    """(host, pages, bad, expected, lowest): the share of bad pages by its mean and lower bound.

    ``outcomes`` has one row per host: ``pages``, how many of its pages are labelled, and ``bad``,
    how many of these are bad.
    """
    in_two_parts = F.substring_index("host", ".", -2).isin(list(two_part_suffixes))
    suffix = F.when(in_two_parts, F.substring_index("host", ".", -2)).otherwise(F.substring_index("host", ".", -1))
    domain = F.when(in_two_parts, F.substring_index("host", ".", -3)).otherwise(F.substring_index("host", ".", -2))
    hosts = outcomes.select("host", "pages", "bad", domain.alias("domain"), suffix.alias("suffix"))
    sums = [F.sum("pages").alias("pages"), F.sum("bad").alias("bad")]
    domains = hosts.groupBy("suffix", "domain").agg(*sums)
    suffixes = domains.groupBy("suffix").agg(*sums)
    total = suffixes.agg(*sums).first()
    # Two pages, half of them bad, stand for what is known before any outcome.
    everywhere = {"expected": F.lit(((total["bad"] or 0) + 1) / ((total["pages"] or 0) + 2)), "weight": F.lit((total["pages"] or 0) + 2.0)}
    suffix_share = shrunk(suffixes.withColumns(everywhere)).select("suffix", "expected", "weight")
    domain_share = shrunk(domains.join(suffix_share, "suffix")).select("domain", "expected", "weight")
    p, weight = F.col("expected"), F.col("weight")
    return shrunk(hosts.join(domain_share, "domain")).select("host", "pages", "bad", "expected", (p - DEVIATIONS * F.sqrt(p * (1 - p) / (weight + 1))).alias("lowest"))


def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    outcomes: DataFrame | None = None,
    limit: float = 0.5,
    two_part_suffixes: tuple[str, ...] = (),
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """(id, host, path, rule, verdict) of every page; ``rule`` is NULL where the host's reputation decides.

    ``rules`` has host, path and verdict ('allow' or 'block'). ``outcomes`` has url and bad (true
    or false). Without it the rules label the pages: those that a rule blocks are bad, all
    others are not. ``two_part_suffixes`` lists suffixes such as ``co.uk``.
    """
    spark = pages.sparkSession
    host, path = host_and_path(pages[url_col])
    rows = pages.select(pages[id_col].alias("id"), host.alias("host"), path.alias("path"))
    listed = materialize(rules_by_host(rows.select("host").distinct(), rules), spark, "url-rules")
    fitting = F.get(F.filter("rules", lambda r: F.startswith(F.col("path"), r["path"])), F.lit(0))
    ruled = materialize(rows.join(listed, "host", "left").select("id", "host", "path", fitting.alias("fit")), spark, "ruled-urls")
    if outcomes is None:
        labelled = ruled.select("host", F.coalesce(F.col("fit.verdict") == "block", F.lit(False)).alias("bad"))
    else:
        labelled = outcomes.select(host_and_path(outcomes["url"])[0].alias("host"), outcomes["bad"].alias("bad")).where("bad IS NOT NULL")
    counts = labelled.groupBy("host").agg(F.count(F.lit(1)).alias("pages"), F.count_if("bad").alias("bad"))
    known = host_reputations(materialize(counts, spark, "url-outcomes"), two_part_suffixes)
    blocked = materialize(known.where((F.col("lowest") >= limit) & (F.col("host") != "")).select("host", F.lit("block").alias("reputation")), spark, "blocked-hosts")
    verdict = F.coalesce("fit.verdict", "reputation", F.lit("allow"))
    return ruled.join(blocked, "host", "left").select(F.col("id").alias(id_col), "host", "path", F.col("fit.rule").alias("rule"), verdict.alias("verdict"))
