"""Tests for URL rules on hand-computed cases and host reputation on synthetic labels."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from musterbook.llm import UrlRule, host_reputation, judge_urls
from musterbook.llm.definitions import URL_RULES_SQL
from musterbook.llm.queries import URL_RULES, url_verdicts
from musterbook.llm.urls import beta_quantile
from tests.llm.corpora import table, with_clashing_columns
from tests.support import assert_same_result, collect_result, collect_rows, run_sql


def run_judge_urls(spark, urls, outcomes, rules):
    pages = table(spark, enumerate(urls), page_id=pa.int64(), url=pa.string())
    pages = with_clashing_columns(pages)
    labelled_urls = table(spark, outcomes, url=pa.string(), bad=pa.bool_())
    return judge_urls(pages, rules, host_reputation(pages, labelled_urls))


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://A.Example.ORG/es/x?q": (
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12#top": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "x://com/de/\ny://org/": ("com", "/de/\ny://org/", "com/de/", "block"),
        "http://É.com:80/de/": ("É.com:80", "/de/", None, "allow"),
        "example.com/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = collect_rows(run_judge_urls(spark, cases, [], URL_RULES))
    assert [row[1:5] for row in rows] == list(cases.values())


def make_labelled_urls(host, num_bad, num_good):
    return [(f"http://{host}/", True)] * num_bad + [
        (f"http://{host}/", False)
    ] * num_good


def make_outcomes_with_one_bad_domain():
    counts_by_site = {"spam": (19, 1), **{f"fine{n}": (1, 19) for n in range(8)}}
    hosts = [
        (f"h{n}.{site}.co.uk", *counts)
        for site, counts in counts_by_site.items()
        for n in range(6)
    ]
    return [page for host in hosts for page in make_labelled_urls(*host)]


def get_verdicts_by_url(spark, urls, outcomes, rules=()):
    rows = collect_rows(
        run_judge_urls(spark, urls, outcomes, rules), "page_id", "verdict"
    )
    return {url: verdict for url, (_, verdict) in zip(urls, rows)}


def test_host_with_few_labels_falls_back_to_domain_reputation(spark):
    outcomes = [*make_outcomes_with_one_bad_domain(), (None, None)]
    outcomes += make_labelled_urls("unlucky.fine0.co.uk", 1, 0) + make_labelled_urls(
        "lucky.spam.co.uk", 0, 1
    )
    expected = {
        "http://unlucky.fine0.co.uk/": "allow",
        "http://lucky.spam.co.uk/": "block",
        "http://me@new.spam.co.uk:8080/": "block",
        "http://unheard-of.co.uk/": "allow",
        "http://10.0.0.1/": "allow",
        "http://h0.spam.co.uk/about": "allow",
    }
    rules = [UrlRule("allow", "spam.co.uk", "/about")]
    assert get_verdicts_by_url(spark, expected, outcomes, rules) == expected


def test_host_with_many_labels_overrides_domain_reputation(spark):
    outcomes = make_outcomes_with_one_bad_domain() + make_labelled_urls(
        "rogue.fine1.co.uk", 300, 5
    )
    expected = {"http://rogue.fine1.co.uk/": "block", "http://h0.fine1.co.uk/": "allow"}
    assert get_verdicts_by_url(spark, expected, outcomes) == expected


def test_posteriors_match_reference_hierarchical_shrinkage(spark):
    rng = np.random.default_rng(0)
    rates = {
        (suffix, f"d{n}"): rng.random() for suffix in ("com", "org") for n in range(4)
    }
    host_counts = {
        (*domain, f"h{size}"): (int(rng.binomial(size, rate)), size)
        for domain, rate in rates.items()
        for size in (1, 6, 80)
    }
    node_counts = defaultdict(lambda: np.zeros(2))
    for host, counts in host_counts.items():
        for depth in range(4):
            node_counts[host[:depth]] += counts
    posteriors = {(): node_counts[()] + (1, 2)}
    for depth in (1, 2, 3):
        prior_means, excess_var, max_excess_var = {}, 0, 0
        for node in (node for node in node_counts if len(node) == depth):
            num_bad, size = node_counts[node]
            prior_means[node] = mean = np.divide(
                *posteriors[node[:-1]] - node_counts[node]
            )
            excess_var += min(size, 50) * (
                (num_bad / size - mean) ** 2 - mean * (1 - mean) / size
            )
            max_excess_var += min(size, 50) * mean * (1 - mean) * (1 - 1 / size)
        strength = np.clip(
            max_excess_var / excess_var - 1 if excess_var > 0 else np.inf, 2, 200
        )
        posteriors |= {
            node: node_counts[node] + (strength * m, strength)
            for node, m in prior_means.items()
        }

    hosts_by_name = {".".join(reversed(host)): host for host in host_counts}
    rows = [
        r
        for name, h in hosts_by_name.items()
        for r in make_labelled_urls(name, *np.diff([0, *host_counts[h]]))
    ]
    outcomes = table(spark, rows, url=pa.string(), bad=pa.bool_())
    actual = host_reputation(outcomes, outcomes).collect()
    assert len(actual) == len(host_counts)
    for name, _, rate, lower_bound in actual:
        num_bad, total = posteriors[hosts_by_name[name]]
        empirical_quantile = np.quantile(
            rng.beta(num_bad, total - num_bad, 100_000), 0.05
        )
        assert rate == pytest.approx(num_bad / total, abs=1e-4)
        assert lower_bound == pytest.approx(empirical_quantile, abs=0.01)


def test_handles_duplicate_pages_long_urls_and_tied_rules(spark):
    rules = [UrlRule("block", "a.org", "/"), UrlRule("allow", "org", "/xx")]
    page = (1, f"http://{'w.' * 50_000}a.org/{'x' * 10**6}")
    pages = table(spark, [page] * 2, page_id=pa.int64(), url=pa.string())
    reputation = host_reputation(pages, pages.withColumn("bad", F.lit(False)))
    for ordered_rules in (rules, rules[::-1]):
        actual = collect_rows(
            judge_urls(pages, ordered_rules, reputation), "page_id", "rule", "verdict"
        )
        assert actual == [(1, str(ordered_rules[0]), ordered_rules[0].verdict)] * 2


@pytest.mark.parametrize(
    "alpha, beta", [(1, 1), (0.3, 5), (20, 3), (4e9, 6e9), (3, 0.5)]
)
def test_beta_quantile_matches_empirical_quantile(alpha, beta):
    expected = np.quantile(np.random.default_rng(0).beta(alpha, beta, 400_000), 0.05)
    actual = beta_quantile(np.array([alpha], float), np.array([beta], float), 0.05)[0]
    assert actual == pytest.approx(expected, abs=0.004)


def test_empty_input_returns_no_verdicts(spark):
    assert run_judge_urls(spark, [], [], []).collect() == []


def test_sample_rule_verdicts_match_sql_definition(spark, sample_extract):
    rule_verdict = F.when(F.col("rule").isNotNull(), F.col("verdict")).alias("verdict")
    verdicts = url_verdicts(spark, sample_extract).select(
        "page_id", "host", "path", "rule", rule_verdict
    )
    assert_same_result(collect_result(verdicts), run_sql(sample_extract, URL_RULES_SQL))
