"""URL filtering by host rules and empirical-Bayes host reputation.

Rules name a host and the start of a path; the longest rule that fits decides.
Where none fits, the host's reputation does: the share of good pages among the
labelled ones of its host, drawn to the share of its registered domain, that to
the share of its suffix, and that to the share of all.  How strongly each level
is drawn to the one above follows from how much the shares differ there.  A url
is blocked when, after all that, its host is most likely bad beyond doubt: the
upper posterior bound of its share of good pages lies below a limit.

Everything is a DataFrame expression.  A null url, or one without ``://``, has
an empty host and path and is judged as the host ``""``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qsoline.llm.common import staged
from qsoline.sources.tables import read_table

# (verdict, host and start of path); a rule fits its host and all subdomains.
RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
         ("block", "net/es/"), ("block", "net/fr/"))

# A url is blocked when fewer than this share of its host's pages is good ...
LEAST_GOOD = 0.5
# ... with this many standard deviations to spare.
SPARE = 1.64

LEVELS = ("suffix", "domain", "host")
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(found, F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """From the end of the host to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column,
                  rules: Sequence[tuple[str, str]] = RULES) -> tuple[Column, Column]:
    """``(rule, verdict)`` of the longest rule that fits, or nulls."""
    rule = verdict = None
    for decides, text in sorted(rules, key=lambda r: -len(r[1])):
        name, _, start = text.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit("/" + start))
        if rule is None:
            rule, verdict = F.when(fits, text), F.when(fits, decides)
        else:
            rule, verdict = rule.when(fits, text), verdict.when(fits, decides)
    null = F.lit(None).cast("string")
    return (null, null) if rule is None else (rule, verdict)


def host_levels(host: Column) -> dict[str, Column]:
    """The host without a port, its registered domain and its suffix.

    The suffix is the last label, or the last two of forms like ``co.uk``; the
    registered domain has one label more.
    """
    name = F.regexp_replace(F.regexp_replace(host, "^.*@", ""), r":\d*$", "")
    labels = F.split(name, r"\.")
    double = F.when(F.regexp_like(name, F.lit(r"(^|\.)(ac|co|com|edu|gov|net|org)\.[a-z]{2}$")), 2).otherwise(1)
    last = lambda n: F.array_join(F.slice(labels, F.greatest(F.size(labels) - n + 1, F.lit(1)), n), ".")
    return {"host": name, "domain": last(double + 1), "suffix": last(double)}


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """Posterior of each known suffix, domain and host from ``url, good`` rows (good: 0/1).

    Returns ``level, name, alpha, beta``, the parameters of a beta distribution of the
    share of good pages, and one row of level ``all``.
    """
    spark = outcomes.sparkSession
    levels = host_levels(url_host(F.col("url")))
    counts = (outcomes.where(F.col("good").isin(0, 1))
              .select("good", *[c.alias(k) for k, c in levels.items()])
              .groupBy("suffix", "domain", "host").agg(F.count("good").alias("n"), F.sum("good").alias("good")))
    counts = staged(counts, "url_hosts")
    sums = counts.select("good", (F.col("n") - F.col("good")).alias("bad"))
    alpha, beta = (sums.agg(F.coalesce(F.sum(c), F.lit(0)) + 1.0) for c in ("good", "bad"))
    found = spark.range(1).select(F.lit("all").alias("level"), F.lit("").alias("name"),
                                  alpha.scalar().alias("alpha"), beta.scalar().alias("beta"))
    above = None
    for i, level in enumerate(LEVELS):
        keys = list(LEVELS[:i + 1])
        own = counts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
        own = (own.join(above, keys[:-1]) if i else
               own.select("*", alpha.scalar().alias("alpha"), beta.scalar().alias("beta")))
        own = own.withColumn("mean", F.expr("alpha / (alpha + beta)"))
        # method of moments: how much more the shares differ than chance explains
        strength = own.agg(F.sum(F.expr("n * pow(good / n - mean, 2)")).alias("seen"),
                           F.sum(F.expr("mean * (1 - mean)")).alias("chance"),
                           F.sum(F.expr("(n - 1) * mean * (1 - mean)")).alias("room")).select(F.expr(
            "coalesce(1 / greatest(least((seen - chance) / nullif(room, 0), 0.5), 0.001) - 1, 1)"))
        k = strength.scalar()
        above = staged(own.select(*keys, (F.col("good") + k * F.col("mean")).alias("alpha"),
                                  (F.col("n") - F.col("good") + k * (1 - F.col("mean"))).alias("beta")),
                       f"url_{level}")
        found = found.unionByName(above.select(F.lit(level).alias("level"), F.col(level).alias("name"),
                                               "alpha", "beta"))
    return found


def judge_urls(urls: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str]] = RULES,
               least_good: float = LEAST_GOOD, spare: float = SPARE) -> DataFrame:
    """Per row of ``urls`` (``page_id, url``): ``host, path, rule, verdict`` and ``good_bound``.

    ``good_bound`` is the upper posterior bound of the host's share of good
    pages; a host without labelled pages takes its domain's, suffix's or the
    overall one.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    parts = urls.select("page_id", host.alias("host"), path.alias("path"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    keys = {f"_{k}": c for k, c in host_levels(F.col("host")).items()}
    reputation = staged(host_reputation(outcomes).withColumn("bound", F.expr(
        f"alpha / (alpha + beta) + {spare} * sqrt(alpha * beta / (alpha + beta + 1)) / (alpha + beta)")),
        "url_reputation")
    # each host once, with the bound of the nearest level that has one
    hosts = parts.select("host").distinct().select("host", *[c.alias(k) for k, c in keys.items()])
    bounds = []
    for level in reversed(LEVELS):
        part = reputation.where(F.col("level") == level).select(
            F.col("name").alias(f"_{level}"), F.col("bound").alias(f"_{level}_bound"))
        hosts = hosts.join(part, f"_{level}", "left")
        bounds.append(F.col(f"_{level}_bound"))
    overall = reputation.where("level = 'all'").select("bound").scalar()
    hosts = staged(hosts.select("host", F.coalesce(*bounds, overall).alias("good_bound")), "url_bounds")
    return (parts.join(hosts, "host", "left")
            .select("page_id", "host", "path", rule.alias("rule"),
                    F.coalesce(verdict, F.when(F.col("good_bound") < least_good, "block").otherwise("allow"))
                    .alias("verdict"), "good_bound"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page's url.

    A page is good when the document taken from it has quality 1; the first number in
    the path of its url is that document's id.
    """
    pages = read_table(spark, root, "pages").select("page_id", "url")
    labels = read_table(spark, root, "labels").select("doc_id", F.col("quality").alias("good"))
    number = F.expr(r"try_cast(regexp_extract(url, '://[^/?#]*/(?:[^/?#]*/)*?([0-9]+)', 1) AS bigint)")
    outcomes = pages.select("url", number.alias("doc_id")).join(labels, "doc_id").select("url", "good")
    return judge_urls(pages, outcomes)
