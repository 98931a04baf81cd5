"""URL filtering by rules and by empirical-Bayes host reputation.

Rules name a host with its subdomains and a path prefix; the longest that fits
a page decides.  Elsewhere a host's reputation does: the share of good pages
among its labelled ones, shrunk through a chain of beta-binomial priors.  A
public suffix is shrunk towards all pages, a registered domain towards its
suffix, a host towards its domain.  The strength of each prior (its worth in
pages) is estimated from how much the shares of a level's members differ.  A
host is blocked when it is good with a share below ``min_good`` even at the
upper bound of its posterior.

A NULL url, or one without ``://``, has an empty host and path, fits no rule
and is judged by the reputation of the empty host.  Pages without outcome
don't count as labelled; a host without labelled pages has its domain's
estimate.  An empty table gives an empty result.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.session import materialize
from orderlake.sources.lake import read_table


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for the pages of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)
# Country codes below which names are registered under a general label, as in co.uk or com.br.
TWO_LABEL_SUFFIX = r"(^|\.)(ac|co|com|edu|go|gob|gov|mil|ne|net|or|org)\.[a-z]{2}$"
MIN_GOOD = 0.5
# Standard deviations between the posterior mean and its upper bound.
BOUND_WIDTH = 1.645
JUNK_MARKS = "%*$#|~^"
MAX_JUNK_SHARE = 0.01
# Words of gambling, adult, drug, loan and spam sites.
UNWANTED_WORDS = (
    "adult", "bets", "betting", "casino", "cialis", "escort", "gambling", "jackpot", "payday", "pills", "poker", "porn", "sex", "slots", "spam",
    "viagra", "xxx",
)
LEVELS = ("suffix", "domain", "host")


def url_host(url: Column) -> Column:
    """From the first ``://`` to ``/``, ``?``, ``#`` or the end, ASCII letters in lower case."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _rule_text(rule: UrlRule) -> str:
    return rule.host + rule.path


def match_rule(host: Column, path: Column, rules: tuple[UrlRule, ...] = URL_RULES) -> Column:
    """The longest fitting rule as struct (verdict, rule), else NULL."""
    fits = F.lit(None).cast("struct<verdict:string,rule:string>")
    for rule in sorted(rules, key=lambda r: len(_rule_text(r))):
        hit = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        fits = F.when(hit, F.struct(F.lit(rule.verdict).alias("verdict"), F.lit(_rule_text(rule)).alias("rule"))).otherwise(fits)
    return fits


def host_levels(host: Column) -> dict[str, Column]:
    """Public suffix, registered domain and host."""
    labels = F.when(host.rlike(TWO_LABEL_SUFFIX), 2).otherwise(1)
    return {
        "suffix": F.when(labels == 2, F.substring_index(host, ".", -2)).otherwise(F.substring_index(host, ".", -1)),
        "domain": F.when(labels == 2, F.substring_index(host, ".", -3)).otherwise(F.substring_index(host, ".", -2)),
        "host": host,
    }


def host_posteriors(outcomes: DataFrame) -> DataFrame:
    """Posterior mean and ``upper`` bound of the share of good pages for each host.

    ``outcomes`` has host and good (true, false, or NULL if not labelled).
    """
    counts = outcomes.groupBy("host").agg(F.count_if("good").alias("good"), F.count("good").alias("n"))
    hosts = materialize(counts.withColumns({k: v for k, v in host_levels(F.col("host")).items() if k != "host"}))
    overall = hosts.agg(((F.sum("good") + 1) / (F.sum("n") + 2)).alias("mean"))
    above = hosts.select("suffix").distinct().crossJoin(overall)
    for level, keys in (("suffix", ["suffix"]), ("domain", ["suffix", "domain"]), ("host", ["suffix", "domain", "host"])):
        own = hosts.groupBy(*keys).agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
        own = own.join(above.withColumnRenamed("mean", "prior"), keys[:-1] or keys)
        # Method of moments: members' spread beyond chance, against the spread that chance alone gives.
        chance = F.col("prior") * (1 - F.col("prior"))
        excess = F.sum(F.col("n") * F.pow(F.col("good") / F.nullif("n", F.lit(0)) - F.col("prior"), 2) - chance)
        spread = own.filter("n > 0").agg(
            F.greatest(F.try_divide(excess, F.sum(F.col("n") - 1)), F.lit(1e-3)).alias("between"), F.avg(chance).alias("within")
        )
        worth = F.greatest(F.coalesce(F.col("within") / F.col("between") - 1, F.lit(1.0)), F.lit(1.0))
        own = own.crossJoin(spread).withColumn("worth", worth)
        own = own.withColumn("mean", (F.col("good") + F.col("worth") * F.col("prior")) / (F.col("n") + F.col("worth")))
        above = own.select(*keys, "mean", "n", "worth") if level == "host" else own.select(*keys, "mean")
    deviation = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("n") + F.col("worth") + 1))
    return above.select("host", "mean", (F.col("mean") + BOUND_WIDTH * deviation).alias("upper"))


def judge_urls(
    pages: DataFrame, rules: tuple[UrlRule, ...] = URL_RULES, min_good: float = MIN_GOOD
) -> DataFrame:
    """``pages`` (page_id, url, good) as page_id, host, path, rule, verdict, and the host's ``reputation``."""
    judged = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "good")
    judged = materialize(judged.withColumn("fit", match_rule(F.col("host"), F.col("path"), rules)))
    posteriors = host_posteriors(judged.select("host", "good"))
    by_host = F.when(F.col("upper") < min_good, "block").otherwise("allow")
    return judged.join(posteriors, "host").select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", by_host).alias("verdict"), F.col("mean").alias("reputation"),
    )


def page_outcome(html: Column) -> Column:
    """Whether a page's source is good: few junk marks and no word of unwanted sites; NULL without source."""
    source = F.nullif(html, F.lit(""))
    junk = (F.length(source) - F.length(F.translate(source, JUNK_MARKS, ""))) / F.length(source)
    return (junk <= MAX_JUNK_SHARE) & ~source.rlike(rf"(?i)\b({'|'.join(UNWANTED_WORDS)})\b")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its url.

    Where no rule fits, a host is blocked if most of its pages are surely bad,
    as :func:`page_outcome` labels them; one bad page of a good host stays.
    """
    pages = read_table(spark, f"{data_dir}/pages.parquet")
    return judge_urls(pages.select("page_id", "url", page_outcome(F.col("html")).alias("good")))
