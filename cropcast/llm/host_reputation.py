"""URL filtering by curated rules and, where none fits, by the host's reputation.

A host's reputation is the share of bad pages among its labelled ones, shrunk
by beta-binomial priors: all pages inform each public suffix, the suffix its
registered domains, and a domain its hosts. How strongly a level pulls is
estimated from how much the rates of that level really differ (empirical
Bayes). A page is blocked only where even the lower bound of the posterior is
bad, so hosts with few labels stay allowed until there is evidence. A host
without labels is judged by its domain, or else by its suffix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cropcast.llm.shared import read_input

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Public suffixes of two labels under which names are registered.
TWO_LABEL_SUFFIXES = ("ac.uk", "co.jp", "co.ke", "co.nz", "co.uk", "co.za", "com.au", "com.br", "com.mx", "gov.uk", "org.uk")

#: (verdict, host, path): fits the host and its subdomains where the url's path starts with the rule's.
DEFAULT_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lowered; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The fitting rule with the longest text, as a struct of ``rule`` and ``verdict``; null if none fits."""
    longest_first = sorted(rules, key=lambda r: len(r[1] + r[2]), reverse=True)
    fits = [
        F.when(
            ((host == name) | host.endswith("." + name)) & path.startswith(start),
            F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for verdict, name, start in longest_first
    ]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """The posterior share of bad pages of every host.

    ``outcomes`` holds ``host`` and ``bad`` (boolean, null for a page without
    label), a row per page; rows without host are ignored. Returns ``host``,
    ``n`` labelled pages, and the ``mean`` and standard deviation ``sd`` of the
    posterior, null if no page at all has a label. Without labels of its own, a
    host is as uncertain as its domain and suffix and the hosts in them together.
    An empty table gives an empty result.
    """
    labels = F.split("host", r"\.")
    last_two = F.concat_ws(".", F.slice(labels, -2, 2))
    own = F.when(last_two.isin(*TWO_LABEL_SUFFIXES), 3).otherwise(2)
    hosts = (
        outcomes.filter("host is not null")
        .groupBy("host")
        .agg(F.count("bad").cast("double").alias("n"), F.count_if("bad").cast("double").alias("k"))
        .withColumn("labels", F.size(labels))
        .withColumn("domain", F.concat_ws(".", F.slice(labels, -F.least(own, "labels"), F.least(own, "labels"))))
        .withColumn("suffix", F.when(own == 3, last_two).otherwise(F.element_at(labels, -1)))
    )
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
    overall = suffixes.agg(F.when(F.sum("n") > 0, (F.sum("k") + 0.5) / (F.sum("n") + 1))).scalar()
    suffixes = _with_strength(suffixes.withColumn("prior", overall).withColumn("above", F.lit(1.0)))
    domains = _with_strength(_below(domains, suffixes, "suffix"))
    hosts = _with_strength(_below(hosts, domains, "domain"))
    weight = F.col("n") + F.col("m")
    certain = F.when(F.col("n") > 0, F.lit(1.0)).otherwise(F.col("above")) * weight / (weight + 1)
    return hosts.withColumn("mean", (F.col("k") + F.col("m") * F.col("prior")) / weight).select(
        "host", "n", "mean", F.sqrt(F.col("mean") * (1 - F.col("mean")) * (1 - certain)).alias("sd")
    )


def _below(groups: DataFrame, parents: DataFrame, parent: str) -> DataFrame:
    """Add each group's ``prior``: the posterior mean of its ``parent`` without the group's own pages.

    ``above`` is the share of ``p (1 - p)`` that the uncertainty of all levels above leaves.
    """
    weight = F.col("n") + F.col("m")
    certain = (F.col("above") * weight / (weight + 1)).alias("above")
    above = parents.select(parent, certain, *[F.col(name).alias(f"parent_{name}") for name in ("n", "k", "m", "prior")])
    bad = F.col("parent_k") - F.col("k") + F.col("parent_m") * F.col("parent_prior")
    return groups.join(above, parent).withColumn("prior", bad / (F.col("parent_n") - F.col("n") + F.col("parent_m")))


def _with_strength(groups: DataFrame) -> DataFrame:
    """Add ``m``, the number of pages that the prior of each group's rate counts for.

    With a variance of ``p (1 - p) / (m + 1)`` between groups, the moments of
    all groups give ``m``, held between 1 and 1000 pages for rates that differ
    wildly or not at all.
    """
    p, n = F.col("prior"), F.col("n")
    spread = p * (1 - p)
    # groups without labels give null and don't count
    between = F.try_divide(F.sum(n * F.pow(F.try_divide(F.col("k"), n) - p, 2) - F.when(n > 0, spread)), F.sum(n * spread))
    strength = F.coalesce(1 / F.greatest(between, F.lit(1e-3)) - 1, F.lit(1.0))
    return groups.withColumn("m", groups.agg(F.greatest(strength, F.lit(1.0))).scalar())


def judge_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[tuple[str, str, str]] = DEFAULT_RULES,
    max_bad: float = 0.5,
    deviations: float = 1.645,
) -> DataFrame:
    """Allow or block every row of ``pages`` (``page_id``, ``url``).

    ``outcomes`` are the labelled pages: ``url`` and ``bad``. The longest
    fitting rule decides. Without one, a page is blocked where the posterior
    share of bad pages of its host exceeds ``max_bad`` by ``deviations``
    standard deviations (1.645: with 95 % certainty). Hosts without labels have
    the posterior of their domain, or else suffix. Null or malformed urls are allowed.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``,
    ``host_labels`` and ``bad_bound``, the lower bound of that share.
    """
    judged = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    labelled = outcomes.select(url_host(F.col("url")).alias("host"), "bad")
    unlabelled = judged.select("host", F.lit(None).cast("boolean").alias("bad"))
    hosts = host_reputation(labelled.unionByName(unlabelled).filter("host <> ''"))
    bound = F.greatest(F.col("mean") - deviations * F.col("sd"), F.lit(0.0))
    return (
        judged.join(hosts.select("host", "n", bound.alias("bad_bound")), "host", "left")
        .withColumn("by_rule", longest_rule(F.col("host"), F.col("path"), rules))
        .select(
            "page_id",
            "host",
            "path",
            F.col("by_rule.rule").alias("rule"),
            F.coalesce("by_rule.verdict", F.when(F.col("bad_bound") > max_bad, "block").otherwise("allow")).alias("verdict"),
            F.coalesce(F.col("n").cast("long"), F.lit(0)).alias("host_labels"),
            "bad_bound",
        )
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """A verdict for every page, with reputations from the labelled documents the pages were made from.

    The number in a page's path (``/en/4033.html``) names its document, and
    ``labels`` rates documents: a page is bad where its document is toxic or
    of low quality.
    """
    pages = read_input(spark, data_dir, "pages").select("page_id", "url")
    labels = (
        read_input(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg(F.max((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    )
    named = F.regexp_extract(url_path(F.col("url")), r"^/[a-z]+/([0-9]{1,18})\b", 1)
    outcomes = pages.select("url", named.try_cast("long").alias("doc_id"))
    return judge_urls(pages, outcomes.join(labels, "doc_id").select("url", "bad"))
