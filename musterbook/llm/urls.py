"""URL filtering by explicit allow and block rules, falling back to host reputation.

Most hosts have too few labelled pages for a reliable estimate of their bad-page rate, so the model
is hierarchical. A host's beta prior comes from the other hosts in its registered domain, the
domain's from its public suffix, and the suffix's from all pages. The prior strength at each level
is also estimated from the data (empirical Bayes).
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterbook.llm.training import sigmoid
from musterbook.operators import join_summary
from musterbook.storage import Scratch, materialize

# Common two-label public suffixes. Pass those from the Public Suffix List for full coverage.
COMPOUND_SUFFIXES = (
    "ac.jp",
    "ac.uk",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "com.tw",
    "edu.au",
    "gov.uk",
    "net.au",
    "org.uk",
)

# Minimum and maximum prior strength, as a pseudo-count of labelled pages.
PRIOR_STRENGTHS = (2.0, 200.0)

_LEVELS = ("suffix", "domain", "host")
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on ``host`` or its subdomains with path prefix ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""

    def __str__(self) -> str:
        return self.host + self.path


def url_host(url: Column | str) -> Column:
    """Extract the host: the text after the first ``://`` up to ``/``, ``?`` or ``#``.

    Only A-Z are lowercased. A null URL or one without ``://`` gives an empty string.
    """
    host = F.translate(
        F.regexp_extract(url, "://([^/?#]*)", 1),
        _ASCII_UPPERCASE,
        _ASCII_UPPERCASE.lower(),
    )
    return F.coalesce(host, F.lit(""))


def url_path(url: Column | str) -> Column:
    """Extract the path up to ``?`` or ``#``; empty for a null URL or one without ``://``."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_reputation(
    pages: DataFrame,
    labels: DataFrame,
    confidence: float = 0.95,
    compound_suffixes: Collection[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Estimate the bad-page rate of every ``host`` with a ``url`` in ``pages`` or ``labels``.

    Each row of ``labels`` is one page with a boolean ``bad``; null means unlabelled. The result has
    one row per host, with its ``labelled`` page count, its posterior mean ``bad_rate``, and
    ``bad_rate_bound``, the lower credible bound on that rate at the given confidence.
    """
    urls_df = labels.select("url", F.col("bad").cast("boolean")).unionByName(
        pages.select("url"), allowMissingColumns=True
    )
    host_counts_df = urls_df.groupBy(url_host("url").alias("host")).agg(
        F.count("bad").alias("labelled"), F.count_if("bad").alias("bad")
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("labelled", "bad")]
    with Scratch(pages.sparkSession) as scratch:
        hosts_df = scratch.table(
            host_counts_df.withColumns(
                _parent_domain_columns(F.col("host"), compound_suffixes)
            )
        )
        total_labelled, total_bad = (
            total or 0 for total in hosts_df.agg(*sum_exprs).first()
        )
        # Each node's posterior is Beta(bad_mass, mass - bad_mass). The root has a uniform prior.
        root_posterior = {
            "bad_mass": F.lit(total_bad + 1.0),
            "mass": F.lit(total_labelled + 2.0),
        }
        posteriors_df = _shrink_toward_parent(
            hosts_df.groupBy("suffix").agg(*sum_exprs).withColumns(root_posterior)
        )
        for parent, level in zip(_LEVELS, _LEVELS[1:]):
            children_df = hosts_df.groupBy(level).agg(
                F.min(parent).alias(parent), *sum_exprs
            )
            posteriors_df = _shrink_toward_parent(
                join_summary(
                    children_df, posteriors_df.select(parent, *root_posterior), [parent]
                )
            )

        def lower_bound(bad_mass: pa.Array, mass: pa.Array) -> pa.Array:
            alpha = bad_mass.to_numpy()
            return pa.array(
                beta_quantile(alpha, mass.to_numpy() - alpha, 1 - confidence)
            )

        return materialize(
            posteriors_df.select(
                "host",
                "labelled",
                F.expr("bad_mass / mass").alias("bad_rate"),
                F.arrow_udf(lower_bound, "double")("bad_mass", "mass").alias(
                    "bad_rate_bound"
                ),
            )
        )


def judge_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    reputation: DataFrame,
    max_bad_rate: float = 0.5,
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and reputation.

    The longest matching rule applies, with ties going to the first. If none matches, ``rule`` is
    null and the page is blocked if its host's ``bad_rate_bound`` exceeds ``max_bad_rate``. Hosts
    missing from ``reputation`` are allowed. Null and malformed URLs share the empty host. URLs are
    never truncated, duplicate rows are kept, other columns are ignored, and empty input gives
    empty output.
    """
    host, path = F.col("host"), F.col("path")
    rule_matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.lit([str(rule), rule.verdict]),
        )
        for rule in sorted(rules, key=lambda rule: -len(str(rule)))
    ]
    reputation_verdict = F.when(
        F.col("bad_rate_bound") > max_bad_rate, "block"
    ).otherwise("allow")
    decision = F.coalesce(*rule_matches, F.array(F.lit(None), reputation_verdict))
    return (
        pages.select(
            "page_id", url_host("url").alias("host"), url_path("url").alias("path")
        )
        .join(reputation, "host", "left")
        .withColumns({"rule": decision[0], "verdict": decision[1]})
        .select(
            "page_id", "host", "path", "rule", "verdict", "bad_rate", "bad_rate_bound"
        )
    )


def beta_quantile(
    alpha: np.ndarray, beta: np.ndarray, probability: float
) -> np.ndarray:
    """Approximate beta quantiles by integrating the log-odds density on a grid around its mode."""
    alpha, beta = alpha[:, None], beta[:, None]
    scale = np.sqrt(1 / alpha + 1 / alpha**2 + 1 / beta + 1 / beta**2)
    grid, step = np.linspace(-8, 8, 257, retstep=True)
    log_odds = np.log(alpha / beta) + scale * grid
    log_density = alpha * log_odds - (alpha + beta) * np.logaddexp(0, log_odds)
    mass = np.exp(log_density - log_density.max(axis=1, keepdims=True))
    mass /= mass.sum(axis=1, keepdims=True)
    overshoot = mass.cumsum(axis=1) - probability
    cell = np.arange(len(log_odds)), (overshoot >= 0).argmax(axis=1)
    return sigmoid(
        log_odds[cell] + scale[:, 0] * step * (0.5 - overshoot[cell] / mass[cell])
    )


def _parent_domain_columns(
    host: Column, compound_suffixes: Collection[str]
) -> dict[str, Column]:
    """Derive a host's public ``suffix`` and registered ``domain``. An IP is its own domain."""
    hostname = F.regexp_replace(host, r"^.*@|\.?(:\d*)?$", "")
    is_ip_address = hostname.rlike(r"^(\d+\.){3}\d+$|^\[")
    suffix, domain = (
        F.substring_index(hostname, ".", -num_labels) for num_labels in (1, 2)
    )
    for num_labels in sorted(
        {known_suffix.count(".") + 1 for known_suffix in compound_suffixes}
    ):
        candidate_suffix = F.substring_index(hostname, ".", -num_labels)
        is_known_suffix = candidate_suffix.isin(list(compound_suffixes))
        suffix = F.when(is_known_suffix, candidate_suffix).otherwise(suffix)
        domain = F.when(
            is_known_suffix, F.substring_index(hostname, ".", -num_labels - 1)
        ).otherwise(domain)
    return {
        "suffix": F.when(is_ip_address, "").otherwise(suffix),
        "domain": F.when(is_ip_address, hostname).otherwise(domain),
    }


def _shrink_toward_parent(children_df: DataFrame) -> DataFrame:
    """Replace the parent's posterior in each row with the child's posterior.

    The prior mean is the parent's mean excluding the child's own pages, to avoid double counting.
    The prior strength is a method-of-moments estimate from the overdispersion of the children's
    rates. Each child's weight is capped at 50 pages so that one large child can't dominate it.
    """
    labelled, bad = F.col("labelled"), F.col("bad")
    prior_mean = F.greatest(F.col("bad_mass") - bad, F.lit(1e-6)) / (
        F.col("mass") - labelled + 1e-5
    )
    variance = prior_mean * (1 - prior_mean)
    weight = F.least(labelled, F.lit(50))
    excess_variance, max_excess_variance = (
        children_df.filter("labelled > 0")
        .agg(
            F.sum(weight * ((bad / labelled - prior_mean) ** 2 - variance / labelled)),
            F.sum(weight * variance * (1 - 1 / labelled)),
        )
        .first()
    )
    strength = (
        max_excess_variance / excess_variance - 1
        if max_excess_variance and excess_variance > 0
        else np.inf
    )
    strength = round(float(np.clip(strength, *PRIOR_STRENGTHS)), 6)
    return children_df.withColumns(
        {"bad_mass": bad + strength * prior_mean, "mass": labelled + strength}
    )
