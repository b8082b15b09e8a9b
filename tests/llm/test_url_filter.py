"""Tests for URL filtering. All hosts and pages are synthetic."""

import numpy as np
import pytest

from riskloom.llm.queries import URL_RULES
from riskloom.llm.url_filter import UrlRule, filter_urls, label_pages_by_content
from tests.llm.corpus import generate_text, make_table, values

PAGES = "page_id long, url string"
OUTCOMES = "url string, bad boolean"


def make_labelled_urls(host: str, n_bad: int, n_good: int) -> list[tuple]:
    return [(f"https://{host}/p", True)] * n_bad + [
        (f"https://{host}/p", False)
    ] * n_good


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    long_path = "/de/" + "x" * 200_000
    cases = [
        (
            "HTTP://Www.Example.NET/en/A?x=/y#z",
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        ("https://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("https://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("https://example.net?/en/", "example.net", "", None, "allow"),
        ("x://net/#a://b", "net", "/", "net/", "block"),
        ("https://É.planet/", "É.planet", "/", None, "allow"),
        (
            f"https://a.example.com{long_path}",
            "a.example.com",
            long_path,
            "example.com/de/",
            "block",
        ),
        ("https://tie.org/fr/", "tie.org", "/fr/", "org/fr/", "block"),
        ("example.net/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = make_table(spark, PAGES, enumerate(url for url, *_ in cases))
    verdicts = filter_urls(
        pages,
        make_table(spark, OUTCOMES, []),
        [*URL_RULES, UrlRule("block", "org", "/fr/")],
    )
    expected = [(i, *case[1:]) for i, case in enumerate(cases)]
    assert values(verdicts, "page_id", "host", "path", "rule", "verdict") == expected


def test_pools_outcomes_within_registered_domain(spark):
    outcomes = [
        row
        for site in range(20)
        for subdomain in "ab"
        for row in make_labelled_urls(f"{subdomain}.site{site}.co.uk", 1, 19)
    ]
    outcomes += [
        row for i in range(8) for row in make_labelled_urls(f"h{i}.farm.co.uk", 19, 1)
    ]
    outcomes += (
        make_labelled_urls("once.co.uk", 1, 0)
        + make_labelled_urls("honest.farm.co.uk", 0, 200)
        + make_labelled_urls("spam.org", 90, 2)
    )
    outcomes += make_labelled_urls("young.farm.co.uk", 6, 0) + make_labelled_urls(
        "young.site1.co.uk", 6, 0
    )
    cases = {
        "https://h1.farm.co.uk/": "block",
        "https://young.farm.co.uk/": "block",
        "https://young.site1.co.uk/": "allow",
        "https://user@never-seen.farm.co.uk:8080/": "allow",
        "https://honest.farm.co.uk/": "allow",
        "https://once.co.uk/": "allow",
        "https://never-seen.co.uk/": "allow",
        "https://10.0.0.1/": "allow",
        "https://spam.org/de/": "block",
        "https://spam.org/fr/": "allow",
    }
    verdicts = filter_urls(
        make_table(spark, PAGES, enumerate(cases)),
        make_table(spark, OUTCOMES, outcomes),
        URL_RULES,
    )
    assert [verdict for _, verdict in values(verdicts, "page_id", "verdict")] == list(
        cases.values()
    )
    # farm.co.uk has one legitimate host, so an unseen host in that domain is high risk but not certain to be bad.
    bad_rates = dict(verdicts.select("host", "bad_share").collect())
    assert (
        bad_rates["never-seen.co.uk"] < 0.25
        and bad_rates["user@never-seen.farm.co.uk:8080"] > 0.7
    )


def test_shrinkage_reduces_error_and_lower_bound_holds(spark):
    rng = np.random.default_rng(0)
    domain_rates = np.repeat(rng.beta(1, 2, size=30), 12)
    true_rates = rng.beta(20 * domain_rates, 20 * (1 - domain_rates))
    bad_counts = rng.binomial(6, true_rates)
    hosts = [f"h{i}.d{i // 12}.com" for i in range(len(true_rates))]
    outcomes = [
        row
        for host, count in zip(hosts, bad_counts)
        for row in make_labelled_urls(host, count, 6 - count)
    ]
    pages = make_table(spark, PAGES, enumerate(f"http://{host}" for host in hosts))
    actual = values(
        filter_urls(pages, make_table(spark, OUTCOMES, outcomes)),
        "page_id",
        "bad_share",
        "bad_share_bound",
    )
    _, estimated_rates, lower_bounds = np.array(actual).T
    assert np.mean((estimated_rates - true_rates) ** 2) < 0.5 * np.mean(
        (bad_counts / 6 - true_rates) ** 2
    )
    assert np.mean(true_rates >= lower_bounds) >= 0.95 and lower_bounds.max() > 0.5


def test_handles_edge_cases_and_empty_input(spark):
    rows = [(1, "http://a.com/", "x", "x", True)] * 2
    rows += [(None, "http://a.net/", "x", "x", None), (2, None, "x", "x", True)]
    pages = make_table(
        spark, f"{PAGES}, host string, verdict string, bad boolean", rows
    )
    actual = values(filter_urls(pages, pages, URL_RULES), "page_id", "host", "verdict")
    assert actual == [
        (1, "a.com", "allow"),
        (1, "a.com", "allow"),
        (2, "", "allow"),
        (None, "a.net", "block"),
    ]
    assert filter_urls(pages.limit(0), pages.limit(0)).isEmpty()
    with pytest.raises(ValueError, match="allow or block"):
        UrlRule("deny", "net")


def test_labels_pages_by_visible_text(spark):
    hidden_html = (
        '<script>var t="</p>";'
        + "a && b || c;" * 99
        + "</script><!-- "
        + "#" * 99
        + " -->"
    )
    bodies = {
        "prose": f"{hidden_html}<p>{generate_text(60, 0)}" + " &amp;" * 30,
        "symbols": generate_text(60, 0) + "#" * 9,
        "bare": hidden_html,
    }
    rows = [(1, *page) for page in (bodies | {"missing": None}).items()]
    outcomes = label_pages_by_content(make_table(spark, f"{PAGES}, html string", rows))
    assert values(outcomes, "url", "bad") == [
        ("bare", True),
        ("prose", False),
        ("symbols", True),
    ]
