import numpy as np
import pytest

from marksdue.llm.queries import URL_RULES
from marksdue.llm.urls import UrlRule, fit_reputation, classify_urls, label_by_content
from marksdue.runtime import materialize, create_small_df
from tests.llm.support import generate_text
from tests.support import collect_tuples


def fit_reputation_from_counts(spark, counts, **options):
    rows = [
        (f"http://{host}/", i < bad_count)
        for host, (bad_count, page_count) in counts.items()
        for i in range(page_count)
    ]
    rows += [(None, True), ("no address", True), ("http://unrated.example/", None)]
    labels = create_small_df(spark, rows, "url string, bad boolean")
    return materialize(fit_reputation(labels, **options))


def collect_url_verdicts(spark, urls, reputation, rules=(), **options):
    pages = create_small_df(spark, [(url,) for url in urls], "url string")
    return {
        row.url: row
        for row in classify_urls(pages, reputation, rules, **options).collect()
    }


@pytest.fixture(scope="module")
def reputation(spark):
    counts = {f"{sub}.good{n}.example": (n % 3, 20) for n in range(20) for sub in "ab"}
    counts |= {f"{sub}.spam.example": (19, 20) for sub in "abc"} | {
        "unlucky.good0.example": (1, 1)
    }
    counts |= {"spam.co.zz": (60, 60), "good.co.zz": (0, 200), "192.0.2.1": (60, 60)}
    return fit_reputation_from_counts(spark, counts)


def test_longest_matching_rule_takes_precedence(spark, reputation):
    expected = {
        "https://A.Example.ORG/es/x?q=/#f": (
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "https://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "https://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "https://example.org?to=/es/": ("example.org", "", None, "allow"),
        "x://com/de/": ("com", "/de/", "com/de/", "block"),
        "http://É.example.com:80/de/": ("É.example.com:80", "/de/", None, "allow"),
        "a://b\n/c://d": ("b\n", "/c://d", None, "allow"),
        "a://" + "x." * 50_000: ("x." * 50_000, "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    actual = collect_url_verdicts(spark, expected, reputation, URL_RULES)
    for url, row in actual.items():
        assert (row.host, row.path, row.rule, row.verdict) == expected.pop(url)
    assert not expected


def test_hosts_inherit_domain_prior_and_rules_override_reputation(spark, reputation):
    expected = {
        "http://a.spam.example/": "block",
        "http://me@a.spam.example.:8080/": "block",
        "http://new.spam.example/": "block",
        "http://a.spam.example/help/": "allow",
        "http://unlucky.good0.example/": "allow",
        "http://new.spam.co.zz/": "block",
        "http://other.co.zz/": "allow",
        "http://192.0.2.1/": "block",
        "http://unheard.test/": "allow",
    }
    actual = collect_url_verdicts(
        spark, expected, reputation, [UrlRule("allow", "spam.example", "/help/")]
    )
    assert {url: row.verdict for url, row in actual.items()} == expected
    assert actual["http://unlucky.good0.example/"].bad_rate < 0.2


def test_bad_rate_bound_matches_host_posterior_quantile(spark, reputation):
    sites = {
        row["name"]: row
        for row in reputation.filter("level = 'site' AND name > ''").collect()
    }
    rng = np.random.default_rng(0)
    for row in collect_url_verdicts(
        spark, [f"http://{name}/" for name in sites], reputation
    ).values():
        beta_params = sites[row.host].strength * np.array(
            [row.bad_rate, 1 - row.bad_rate]
        )
        sample_quantile = np.quantile(rng.beta(*beta_params, 200_000), 0.05)
        assert row.bad_rate_bound == pytest.approx(sample_quantile, abs=0.001)


def test_public_suffix_list_determines_registered_domain(spark):
    options = {
        "public_suffixes": ["// made up", "", "blogs.example ", "*.zz", "!city.zz"]
    }
    counts = {f"{sub}.spam.blogs.example": (50, 50) for sub in "ab"}
    counts |= dict.fromkeys(
        ["ann.blogs.example", "a.b.c.zz", "a.city.zz", "a.b.test"], (0, 500)
    )
    posteriors = fit_reputation_from_counts(spark, counts, **options)
    domains = collect_tuples(posteriors.filter("level = 'domain'").dropna(), "name")
    expected = [
        "ann.blogs.example",
        "b.c.zz",
        "b.test",
        "city.zz",
        "spam.blogs.example",
    ]
    assert sorted(name for (name,) in domains) == expected
    verdicts = {
        "http://c.spam.blogs.example/": "block",
        "http://new.blogs.example/": "allow",
    }
    actual = collect_url_verdicts(spark, verdicts, posteriors, **options)
    assert {url: row.verdict for url, row in actual.items()} == verdicts


def test_fit_recovers_prior_strength_and_shrinkage_outperforms_raw_rates(spark):
    rng = np.random.default_rng(0)
    true_rates = rng.beta(2, 8, 1500)
    bad_counts = rng.binomial(10, true_rates)
    counts = {
        f"site{i}.example": (int(count), 10) for i, count in enumerate(bad_counts)
    }
    posteriors = fit_reputation_from_counts(spark, counts)
    domains = {
        row["name"]: row for row in posteriors.filter("level = 'domain'").collect()
    }
    assert domains[None].strength == pytest.approx(10, rel=0.2)
    means = np.array(
        [domains[f"site{i}.example"]["mean"] for i in range(len(true_rates))]
    )
    assert np.mean((means - true_rates) ** 2) < 0.6 * np.mean(
        (bad_counts / 10 - true_rates) ** 2
    )


def test_allows_all_rows_without_labels_and_handles_column_name_collisions(spark):
    rows = [("http://a.example/", 1, 2)] * 2
    pages = create_small_df(spark, rows, "url string, host int, domain int")
    classified = classify_urls(pages, fit_reputation_from_counts(spark, {}))
    assert (
        collect_tuples(classified, "host", "domain", "verdict")
        == [("a.example", 2, "allow")] * 2
    )


def test_labels_symbol_heavy_and_repetitive_pages_as_bad(spark):
    expected = {
        f"<script>{'$&' * 500}</script><p>{generate_text(0, 50_000)}</p>": False,
        "<p>" + generate_text(0, 50).replace(" ", "&amp;&amp; "): True,
        "<p>buy buy buy buy now": True,
        "<p> </p>": None,
        None: None,
    }
    pages = create_small_df(spark, zip("abcde", expected), "url string, html string")
    assert [bad for _, bad in sorted(collect_tuples(label_by_content(pages)))] == list(
        expected.values()
    )
