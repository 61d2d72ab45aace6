"""Filter pages by URL rules and host reputation.

A host's bad-page rate is uncertain when few of its pages are labelled. Empirical Bayes shrinks it
towards the registered domain's rate, the domain's towards its suffix's, and the suffix's towards
the global rate. The strength of each beta prior is estimated from the between-group variance at
that level. Only built-in Spark functions are used.
"""

import re
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marksdue.functions.values import prevent_inlining
from marksdue.llm.beta import with_quantile
from marksdue.llm.documents import require, word_count
from marksdue.operators.joins import join_lookup
from marksdue.runtime import (
    broadcast_if_small,
    collect_small,
    materialize,
    create_small_df,
)

# Common second-level labels under country-code TLDs, as in example.co.uk.
SECOND_LEVEL_LABELS = ("ac", "co", "com", "edu", "gov", "net", "org")
# Lower and upper bounds on prior strength, as pseudo-counts of pages.
WEAKEST_PRIOR, STRONGEST_PRIOR = 2.0, 1000.0

# A public suffix list entry, and the label count adjustment for its exception or wildcard marker.
_SUFFIX_ENTRY_PATTERN = re.compile(r"(?P<mark>!|\*\.|)(?P<ending>[^\s/]+)")
_LABEL_COUNT_OFFSETS = {"!": -1, "": 0, "*.": 1}
_LEVELS = ("suffix", "domain", "site")
_VERDICT_COLUMNS = ("host", "path", "rule", "bad_rate", "bad_rate_bound", "verdict")


class UrlRule(NamedTuple):
    """A rule to ``allow`` or ``block`` a ``path`` prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str = "/"


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Return the ASCII-lowercased host and the path, both empty if null or missing ``://``."""
    pattern = r"://([^/?#]*)([^?#]*)"
    host, path = (
        F.regexp_extract(F.ifnull(url, F.lit("")), pattern, group) for group in (1, 2)
    )
    return F.translate(host, ascii_uppercase, ascii_lowercase), path


def label_by_content(pages: DataFrame) -> DataFrame:
    """Label an unrated crawl heuristically: return each ``url`` and if its ``html`` is ``bad``.

    A page is bad if symbols make up over 5% of its visible text, or if over 20% of its words
    repeat the previous word. A page without visible text gets a null label.
    """
    markup = r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>"
    visible_text = F.regexp_replace(
        F.regexp_replace("html", markup, " "), r"&#?\w++;", "&"
    )
    texts = pages.select("url", prevent_inlining(visible_text).alias("text"))
    counts = texts.select(
        "url",
        F.length("text").alias("characters"),
        word_count(F.col("text")).alias("words"),
        F.regexp_count("text", F.lit(r"[!#$%&*+<=>@^_|~]")).alias("symbols"),
        F.regexp_count("text", F.lit(r"(?<!\S)(\S++)(?=\s++\1(?!\S))")).alias("echoes"),
    )
    is_bad = F.expr("symbols > characters / 20 OR echoes > words / 5")
    return counts.select("url", F.when(F.col("words") > 0, is_bad).alias("bad"))


def fit_reputation(
    labelled_pages: DataFrame, public_suffixes: Sequence[str] = ()
) -> DataFrame:
    """Fit beta posteriors of the bad-page rate from labelled pages (``url``, boolean ``bad``).

    Returns each ``level`` (suffix, domain or site) and ``name`` with the posterior's ``mean`` and
    ``strength`` (alpha + beta). A row with a null name holds the level's prior strength and the
    global mean. Each input row is one observation; rows without a label or a host are ignored.

    ``public_suffixes`` are the lines of a public suffix list, including wildcards and exceptions.
    By default, the suffix is the TLD, or a country-code TLD with one of ``SECOND_LEVEL_LABELS``.
    """
    observations = labelled_pages.select(
        parse_host_and_path(F.col("url"))[0].alias("host"), F.col("bad").cast("int")
    )
    hosts = observations.groupBy("host").agg(
        F.count("bad").alias("n"), F.sum("bad").alias("bad")
    )
    hosts = materialize(
        _with_domain_hierarchy(hosts.filter("host <> '' AND n > 0"), public_suffixes)
    )
    global_mean = hosts.selectExpr(
        "(ifnull(sum(bad), 0) + 1) / (ifnull(sum(n), 0) + 2)"
    ).first()[0]

    posteriors, priors = [], []
    for level in _LEVELS:
        parent_key = F.col(_LEVELS[len(posteriors) - 1]) if posteriors else F.lit("")
        groups = hosts.groupBy(F.col(level).alias("name"), parent_key.alias("parent"))
        groups = groups.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        if posteriors:
            parents = posteriors[-1].selectExpr("name AS parent", "mean AS prior")
            groups = join_lookup(groups, parents, ["parent"])
        else:
            groups = groups.withColumn("prior", F.lit(global_mean))
        groups = materialize(groups)
        strength = _estimate_prior_strength(groups)
        priors.append((level, None, global_mean, strength))
        mean = (F.col("bad") + strength * F.col("prior")) / (F.col("n") + strength)
        columns = [F.lit(level), "name", mean, F.col("n") + strength]
        posteriors.append(
            groups.select(*columns).toDF("level", "name", "mean", "strength")
        )
    schema = "level string, name string, mean double, strength double"
    return reduce(
        DataFrame.union,
        posteriors,
        create_small_df(labelled_pages.sparkSession, priors, schema),
    )


def classify_urls(
    pages: DataFrame,
    reputation: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    public_suffixes: Sequence[str] = (),
) -> DataFrame:
    """Add a URL's ``host``, ``path``, ``rule``, ``bad_rate``, ``bad_rate_bound`` and ``verdict``.

    The longest matching rule applies, with ties going to the first. If no rule matches, a page
    is blocked when its host's posterior bad-page rate exceeds ``max_bad_rate`` with the given
    ``confidence``. An unlabelled host falls back to the prior from its nearest labelled ancestor,
    so ``public_suffixes`` must match those passed to ``fit_reputation``. A null or malformed URL
    gets an empty host and path, and is allowed. All rows are kept, including duplicates, and
    existing columns with the names above are overwritten.
    """
    require(
        all(rule.verdict in ("allow", "block") for rule in rules),
        "a rule allows or blocks",
    )
    require(0 < confidence < 1, "the confidence lies between 0 and 1")
    host, path = parse_host_and_path(F.col("url"))
    df = pages.drop(*_VERDICT_COLUMNS).select(
        F.struct("*").alias("page"), host.alias("host"), path.alias("path")
    )
    hosts = _with_domain_hierarchy(df.select("host").distinct(), public_suffixes)
    df = df.join(
        broadcast_if_small(_estimate_bad_rates(hosts, reputation, confidence)),
        "host",
        "left",
    )
    rule = _longest_matching_rule(rules)
    is_bad_host = (F.col("host") != "") & (F.col("bad_rate_bound") > max_bad_rate)
    verdict = F.coalesce(
        rule["verdict"], F.when(is_bad_host, "block").otherwise("allow")
    )
    df = df.withColumns({"rule": rule["name"], "verdict": verdict})
    return df.select("page.*", *_VERDICT_COLUMNS)


def _with_domain_hierarchy(
    hosts: DataFrame, public_suffixes: Sequence[str]
) -> DataFrame:
    """Add ``site`` (the host without userinfo, port or trailing dot), ``domain`` and ``suffix``."""
    site = F.col("site")
    is_ip = site.rlike(r"^\[|^[0-9.]+\z")
    num_labels = _count_suffix_labels(site, public_suffixes)
    hostname = prevent_inlining(
        F.regexp_replace("host", r"(?s)^.*@|\.?(:[0-9]*)?\z", "")
    )
    return hosts.withColumn("site", hostname).withColumns(
        {
            "domain": F.when(is_ip, site).otherwise(_last_labels(site, num_labels + 1)),
            "suffix": F.when(is_ip, "").otherwise(_last_labels(site, num_labels)),
        }
    )


def _last_labels(site: Column, count: Column | int) -> Column:
    return F.call_function("substring_index", site, F.lit("."), -F.lit(count))


def _count_suffix_labels(site: Column, public_suffixes: Sequence[str]) -> Column:
    """Count the labels in a site's suffix. Exceptions take precedence over the longest match."""
    if not public_suffixes:
        cctld_pattern = rf"(?<![^.])(?:{'|'.join(SECOND_LEVEL_LABELS)})\.[a-z]{{2}}\z"
        return F.when(site.rlike(cctld_pattern), 2).otherwise(1)
    suffix_groups = defaultdict(list)
    for entry in filter(None, map(_SUFFIX_ENTRY_PATTERN.match, public_suffixes)):
        suffix_groups[entry["mark"], entry["ending"].count(".") + 1].append(
            entry["ending"]
        )
    exceptions, candidates = [], [F.lit(1)]
    for (marker, num_labels), suffixes in suffix_groups.items():
        matches = _last_labels(site, num_labels).isin(suffixes)
        (exceptions if marker == "!" else candidates).append(
            F.when(matches, num_labels + _LABEL_COUNT_OFFSETS[marker])
        )
    return F.coalesce(*exceptions, F.array_max(F.array(candidates)))


def _estimate_prior_strength(groups: DataFrame) -> float:
    """Estimate the prior strength by the method of moments.

    A beta-binomial count has variance n p (1 - p) (1 + (n - 1) rho).
    """
    excess_variance, scale = groups.selectExpr(
        "sum(pow(bad - n * prior, 2) / n - prior * (1 - prior)) FILTER (WHERE n > 1)",
        "sum((n - 1) * prior * (1 - prior))",
    ).first()
    if not scale or excess_variance <= 0:
        return STRONGEST_PRIOR
    return min(max(scale / excess_variance - 1, WEAKEST_PRIOR), STRONGEST_PRIOR)


def _estimate_bad_rates(
    hosts: DataFrame, reputation: DataFrame, confidence: float
) -> DataFrame:
    """Estimate each host's bad-page rate and its lower bound, from suffix down to site.

    Each unlabelled level inherits its parent's estimate and adds its prior's uncertainty.
    """
    priors = {
        row.level: row
        for row in collect_small(reputation.filter("name IS NULL"), "priors")
    }
    mean = F.lit(priors["suffix"]["mean"])
    dispersion = F.lit(0.0)
    for level in _LEVELS:
        posteriors = reputation.filter(
            (F.col("level") == level) & F.col("name").isNotNull()
        )
        posteriors = posteriors.drop("level").toDF(
            level, f"{level}_mean", f"{level}_strength"
        )
        hosts = join_lookup(hosts, posteriors, [level])
        mean = F.coalesce(f"{level}_mean", mean)
        fallback_dispersion = dispersion + (1 - dispersion) / (
            priors[level].strength + 1
        )
        dispersion = F.coalesce(
            1 / (F.col(f"{level}_strength") + 1), fallback_dispersion
        )
    # Dispersion is variance / (mean * (1 - mean)), which determines the beta's strength.
    hosts = hosts.select(
        "host", mean.alias("bad_rate"), (1 / dispersion - 1).alias("strength")
    )
    alpha = F.expr("bad_rate * strength")
    beta = F.expr("(1 - bad_rate) * strength")
    estimates = with_quantile(hosts, alpha, beta, 1 - confidence)
    return estimates.selectExpr("host", "bad_rate", "quantile AS bad_rate_bound")


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    dotted_host = F.concat(F.lit("."), "host")
    candidates = []
    rule_type = "struct<name: string, verdict: string>"
    for verdict, host, path in sorted(
        rules, key=lambda rule: -len(rule.host + rule.path)
    ):
        matches = dotted_host.endswith(f".{host}") & F.col("path").startswith(path)
        candidates.append(
            F.when(
                matches, F.struct(F.lit(host + path), F.lit(verdict)).cast(rule_type)
            )
        )
    return F.coalesce(*candidates, F.lit(None).cast(rule_type))
