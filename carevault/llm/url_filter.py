"""Filtering pages by rules and by the reputation of their hosts.

Outcomes of known pages (good or bad) are counted per host.  A host with few
outcomes says little, so its rate of good pages is shrunk towards the rate of
its registered domain, that towards its public suffix, and that towards the
overall rate: beta-binomial posteriors whose prior strengths are estimated from
how much the groups of a level differ.  A page is blocked when even the upper
bound of its host's posterior rate is too low; an unseen host has its domain's
posterior.

Written rules go first.  A null url, or one without ``://``, has an empty host
and path, fits no rule, and is judged by the overall rate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carevault.plans.workspace import stored

#: (host/path prefix, verdict); the longest rule that fits decides.
RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]
#: Suffixes of two labels, under which names are registered.
LONG_SUFFIXES = ["co.uk", "org.uk", "ac.uk", "com.au", "net.au", "co.nz", "co.jp", "com.br", "co.in", "co.za"]
#: Hosts whose rate of good pages is surely below this are blocked.
MIN_GOOD = 0.5
#: Standard deviations between the posterior mean and its upper bound.
BOUND = 1.645
LEVELS = ["suffix", "domain", "host"]


def host_and_path(url: Column) -> tuple[Column, Column]:
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    part = lambda n: F.coalesce(F.regexp_extract(url, pattern, n), F.lit(""))
    return F.translate(part(1), letters, letters.lower()), part(2)


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]] = RULES) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null where none does."""
    rule = verdict = F.lit(None).cast("string")
    for text, decision in sorted(rules, key=lambda r: len(r[0])):
        name, _, start = text.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def _levels(host: Column) -> dict[str, Column]:
    """The host, its registered domain and its public suffix."""
    labels = r"[^.]+\.[^.]+$"
    last_two = F.regexp_extract(host, labels, 0)
    long = last_two.isin(LONG_SUFFIXES)
    return {
        "host": host,
        "domain": F.when(long, F.regexp_extract(host, r"[^.]+\." + labels, 0)).otherwise(F.when(last_two == "", host).otherwise(last_two)),
        "suffix": F.when(long, last_two).otherwise(F.regexp_extract(host, r"[^.]+$", 0)),
    }


def reputation(outcomes: DataFrame) -> tuple[dict[str, DataFrame], float]:
    """Per level a table (name, mean, weight), and the overall rate, from (host, good) rows.

    ``mean`` is the posterior rate of good pages and ``weight`` the number of
    outcomes, real and prior, behind it.
    """
    counts = outcomes.groupBy("host").agg(F.count("good").alias("n"), F.sum("good").alias("good"))
    counts = stored(counts.filter("n > 0").withColumns({k: v for k, v in _levels(F.col("host")).items() if k != "host"}), "outcomes")
    total = counts.agg(F.sum("good") / F.sum("n")).first()[0]
    overall = 1.0 if total is None else float(total)
    tables: dict[str, DataFrame] = {}
    for level, above in zip(LEVELS, [None, *LEVELS]):
        keys = [level] if above is None else [level, above]
        groups = counts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
        if above is None:
            groups = groups.withColumn("prior", F.lit(overall))
        else:
            groups = groups.join(tables[above].select(F.col("name").alias(above), F.col("mean").alias("prior")), above)
        strength = _strength(groups)
        weight = F.col("n") + strength
        tables[level] = stored(
            groups.select(F.col(level).alias("name"), ((F.col("good") + strength * F.col("prior")) / weight).alias("mean"), weight.alias("weight")),
            "reputation",
        )
    return tables, overall


def _strength(groups: DataFrame) -> float:
    """How many outcomes the prior is worth, by the method of moments."""
    rate, prior, n = F.col("good") / F.col("n"), F.col("prior"), F.col("n")
    spread = F.sum(n * (rate - prior) ** 2)  # expected: sum of p(1-p) (1 + (n-1) / (strength+1))
    binomial = F.sum(prior * (1 - prior))
    excess = F.sum(prior * (1 - prior) * (n - 1))
    row = groups.agg(spread.alias("s"), binomial.alias("b"), excess.alias("e")).first()
    if row.s is None or not row.e or row.s <= row.b:
        return 1000.0
    return float(min(1000.0, max(1.0, row.e / (row.s - row.b) - 1)))


def judge_pages(pages: DataFrame, outcomes: DataFrame) -> DataFrame:
    """(page_id, host, path, rule, verdict, good_rate) for (page_id, url) rows; outcomes: (url, good 0/1)."""
    tables, overall = reputation(outcomes.select(host_and_path(F.col("url"))[0].alias("host"), F.col("good").cast("int")))
    host, path = host_and_path(F.col("url"))
    out = pages.select("page_id", host.alias("host"), path.alias("path"))
    hosts = out.select("host").distinct().withColumns({k: v for k, v in _levels(F.col("host")).items() if k != "host"})
    for level in LEVELS:
        hosts = hosts.join(tables[level].select(F.col("name").alias(level), F.struct("mean", "weight").alias(f"{level}_rate")), level, "left")
    known = F.coalesce("host_rate", "domain_rate", "suffix_rate", F.struct(F.lit(overall).alias("mean"), F.lit(1000.0).alias("weight")))
    hosts = hosts.select("host", known.alias("rate"))
    mean = F.col("rate.mean")
    bound = mean + BOUND * F.sqrt(mean * (1 - mean) / (F.col("rate.weight") + 1))
    rule, verdict = matching_rule(F.col("host"), F.col("path"))
    return out.join(hosts, "host", "left").select(
        "page_id", "host", "path", rule.alias("rule"),
        F.coalesce(verdict, F.when(bound < MIN_GOOD, "block").otherwise("allow")).alias("verdict"),
        mean.alias("good_rate"),
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts for every page.

    The last number in a page's path is the id of the document taken from it;
    that document's quality label is the page's outcome.
    """
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    document = F.regexp_extract(host_and_path(F.col("url"))[1], r"/([0-9]{1,18})[^/]*/?$", 1)
    quality = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("quality").alias("good")).filter("good in (0, 1)")
    taken = pages.withColumn("n", document).select("url", F.expr("try_cast(n as long)").alias("doc_id"))
    return judge_pages(pages, taken.join(quality, "doc_id").select("url", "good"))
