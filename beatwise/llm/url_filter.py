"""URL filtering by rules and by the reputation of a page's host.

Reputation is estimated from labelled pages.  Few hosts have enough of them, so each
estimate is shrunk towards the level above: a host towards its registered domain, the
domain towards its suffix, the suffix towards all pages.  How strongly is itself learned
from how much the groups of a level differ.  A page is blocked only when even the lower
bound of its host's posterior share of bad pages is too high, also beside that of all pages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatwise.llm.staging import staged, table

#: (host and path prefix, verdict); a rule also covers all subdomains of its host.
RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)
#: Second-level names under which country registries sell domains, as in ``co.uk``.
REGISTRY_NAMES = ("ac", "co", "com", "edu", "gov", "net", "org")
LEVELS = ("suffix", "domain", "host")
#: Share of bad pages that any host may have, and how many standard deviations the bound
#: lies below the posterior mean.
MOST_BAD, DEVIATIONS = 0.25, 1.645
#: Odds of a bad page that any host may have, as a multiple of those among all pages.  So a
#: host that is like all others is never blocked, however common bad pages are.
MOST_ODDS = 2.0
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case, and path; both empty for null and for urls without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, pattern, 1), CAPITALS, SMALL), F.regexp_extract(url, pattern, 2)


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null without one."""
    found = F.lit(None)
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        name, _, start = rule.partition("/")
        fits = F.concat(F.lit("."), host).endswith(f".{name}") & path.startswith(f"/{start}")
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def with_levels(pages: DataFrame) -> DataFrame:
    """Add the registered domain and the suffix of ``host``; its port belongs to neither.

    An IP address has no levels above it, so it is its own domain and suffix.
    """
    name = F.regexp_replace("host", r":[0-9]*$", "")
    names = F.split(name, r"\.")
    registry = (F.length(F.element_at(names, -1)) == 2) & F.try_element_at(names, F.lit(-2)).isin(*REGISTRY_NAMES)
    address = name.rlike(r"^(\[.*\]|[0-9]+(\.[0-9]+){3})$")

    def last(plain: int) -> Column:
        return F.when(address, name).when(registry, F.substring_index(name, ".", -plain - 1)).otherwise(F.substring_index(name, ".", -plain))

    return pages.withColumns({"suffix": last(1), "domain": last(2)})


def _strength(groups: DataFrame, mean: float) -> float:
    """How many pages a level's prior is worth, from the spread of its groups' bad shares."""
    spread = F.sum(F.pow(F.col("bad") / F.col("n") - mean, 2) * F.col("n"))
    s, n, squares, count = groups.agg(spread, F.sum("n"), F.sum(F.col("n") * F.col("n")), F.count("*")).first()
    noise = mean * (1 - mean)
    if count < 2 or not noise or n - squares / n <= count - 1:
        return 1e6
    alike = (s - noise * (count - 1)) / (noise * (n - squares / n - (count - 1)))
    return 1 / min(max(alike, 1e-6), 0.5) - 1


def host_reputation(pages: DataFrame) -> DataFrame:
    """Posterior share of bad pages of every host, from pages with ``bad`` 0, 1 or null.

    ``most_bad`` is the share above which ``bad_at_least`` speaks against a host.
    """
    hosts = staged(with_levels(pages).groupBy(*LEVELS).agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad")), "hosts")
    n, bad = hosts.agg(F.sum("n"), F.sum("bad")).first()
    mean = bad / n if n else 0.0
    known = hosts.withColumn("mean", F.lit(mean))
    for level in LEVELS:
        groups = hosts.groupBy(level).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        strength = _strength(groups.where("n > 0"), mean) if n else 1e6
        seen = groups.select(F.col(level).alias("group"), F.col("n").alias("seen"), F.col("bad").alias("found"))
        weight = F.col("seen") + strength
        known = known.join(seen, F.col(level) == F.col("group")).withColumns(
            {"mean": (F.col("found") + strength * F.col("mean")) / weight, "weight": weight}
        ).drop("group", "seen", "found")
    deviation = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("weight") + 1))
    most_bad = max(MOST_BAD, MOST_ODDS * mean / (1 + (MOST_ODDS - 1) * mean))
    return known.select(
        "host", F.col("mean").alias("bad_share"), (F.col("mean") - DEVIATIONS * deviation).alias("bad_at_least"), F.lit(most_bad).alias("most_bad")
    )


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """Allow or block every page by its url.

    ``outcomes`` holds ``page_id`` and ``bad`` (0 or 1) of labelled pages.  Rules decide first;
    the reputation of the host decides the rest.  A url that is null or has no ``://`` has an
    empty host and path and is judged by what such pages are like.  Repeated rows are judged
    alike, and an empty table gives no rows.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    labelled = outcomes.groupBy("page_id").agg(F.max("bad").alias("bad"))
    known = staged(host_reputation(parts.join(labelled, "page_id", "left")), "reputation")
    rule = longest_rule(F.col("host"), F.col("path"), rules)
    by_host = F.when(F.col("bad_at_least") > F.col("most_bad"), "block").otherwise("allow")
    return parts.join(known, "host", "left").withColumn("fits", rule).select(
        "page_id", "host", "path", F.col("fits.rule").alias("rule"), F.coalesce("fits.verdict", by_host).alias("verdict"), "bad_share", "bad_at_least"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge all urls of ``folder``; labels with a page's id tell whether it is bad."""
    bad = ((F.col("toxic") == 1) | (F.col("quality") == 0)).cast("int")
    outcomes = table(spark, folder, "labels").select(F.col("doc_id").alias("page_id"), bad.alias("bad"))
    return judge_urls(table(spark, folder, "pages"), outcomes)
