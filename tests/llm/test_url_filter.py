"""Tests for URL filtering and host reputation. All hosts and pages are synthetic."""

import random

import numpy as np
import pytest

from ledgerflow.llm.link_graph import extract_host_links, compute_host_reputation
from ledgerflow.llm.queries import URL_RULES
from ledgerflow.llm.url_filter import Rule, filter_urls
from ledgerflow.sources.tables import create_small_dataframe
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import pages


def make_html_links(*hosts):
    return "".join(f'<a href="https://{host}/page">link</a>' for host in hosts)


def test_longest_matching_rule_takes_precedence(spark, without_broadcasts):
    cases = {
        None: ("", "", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "HTTP://WWW.Example.NET/en/A?b#c": (
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://myexample.net/": ("myexample.net", "/", "net/", "block"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://planet/": ("planet", "/", None, "allow"),
        "http://É.example.com/de/\nx": (
            "É.example.com",
            "/de/\nx",
            "example.com/de/",
            "block",
        ),
        "http://a.org?next=http://b.net/": ("a.org", "", None, "allow"),
        "://a.org/fr/#/x": ("a.org", "/fr/", "org/fr/", "allow"),
        "http://myexample.net": ("myexample.net", "", None, "block"),
    }
    rows = [(None if i == 3 else i // 2, url, None) for i, url in enumerate(cases)]
    verdicts_df = filter_urls(pages(spark, rows * 2), URL_RULES)
    expected = [(page_id, *cases[url]) for page_id, url, _ in rows * 2]
    assert_same_rows(
        collect_sorted_rows(verdicts_df, "page_id", "host", "path", "rule", "verdict"),
        expected,
    )


def test_extracts_only_rendered_links_to_other_hosts(spark):
    html = (
        "<A class=x HREF='HTTP://user@B.example:80/x'> <a href=//c.example?q> <a href='/own'>"
        "<a data-href='//d.example'> <link href='//e.example'>"
        f"{make_html_links('a.example', 'c.example')}"
        f"<!-- {make_html_links('f.example')} --> <script>{make_html_links('g.example')}</script>"
    )
    links_df = extract_host_links(
        pages(spark, [(1, "https://a.example/", html + "<p>text" * 100_000)])
    )
    assert collect_sorted_rows(links_df) == [
        ("a.example", "b.example"),
        ("a.example", "c.example"),
    ]


def test_scores_match_exact_personalised_pagerank(spark):
    rng = random.Random(0)
    edges = {tuple(rng.sample(range(20), 2)) for _ in range(30)}
    edges |= {(n, 0) for n in range(12, 20)}
    links_df = create_small_dataframe(
        spark, [map(str, edge) for edge in edges], "origin string, target string"
    )
    seed_rows = [("1", True), ("2", True), ("0", False)]
    seeds_df = create_small_dataframe(spark, seed_rows, "site string, trusted boolean")
    scores = {
        row.site: row
        for row in compute_host_reputation(links_df, seeds_df, damping=0.5).collect()
    }

    adjacency = np.zeros((20, 20))
    adjacency[tuple(zip(*edges))] = 1
    for column, matrix, seed_nodes in (
        ("trust", adjacency, [1, 2]),
        ("distrust", adjacency.T, [0]),
    ):
        restart = np.isin(range(20), seed_nodes) / len(seed_nodes)
        transitions = np.array(
            [row / row.sum() if row.any() else restart for row in matrix]
        )
        expected = len(seed_nodes) * np.linalg.solve(
            np.eye(20) - 0.5 * transitions.T, 0.5 * restart
        )
        actual = [
            scores[str(site)][column] if str(site) in scores else 0
            for site in range(20)
        ]
        assert actual == pytest.approx(expected, abs=3e-3)


def test_hosts_linking_to_blocked_host_are_blocked_unless_trusted(spark):
    outlinks = {
        "spam.example": ["victim.example"],
        "farm.example": ["spam.example"],
        "feeder.example": ["farm.example"],
        "portal.example": ["news.example"],
        "news.example": ["spam.example"],
        "victim.example": [],
    }
    rows = [
        (1, f"https://{host}/", make_html_links(*targets))
        for host, targets in outlinks.items()
    ]
    rules = [Rule("block", "spam.example"), Rule("allow", "portal.example")]
    blocked_df = filter_urls(pages(spark, rows), rules).filter("verdict = 'block'")
    assert collect_sorted_rows(blocked_df, "host") == [
        ("farm.example",),
        ("feeder.example",),
        ("spam.example",),
    ]


def test_unrelated_seeds_do_not_stop_distrust_propagation_early(spark):
    rows = [(n, f"https://{n}.spam.example/", None) for n in range(1000)]
    rows.append((-1, "https://farm.example/", make_html_links("0.spam.example")))
    rows.append((-2, "https://feeder.example/", make_html_links("farm.example")))
    verdicts_df = filter_urls(pages(spark, rows), [Rule("block", "spam.example")])
    feeder_row = verdicts_df.filter("host = 'feeder.example'").first()
    assert feeder_row.distrust == pytest.approx(
        0.85**2 * 1000 / (1000 + 0.85 + 0.85**2)
    )
    assert feeder_row.verdict == "block"


def test_blocks_large_link_farm_targeting_one_blocked_host(spark):
    farm_hosts = [f"farm{n}.example" for n in range(300)]
    outlinks = dict.fromkeys(farm_hosts, ["spam.example"]) | {
        "spam.example": [],
        "feeder.example": farm_hosts[:2],
        "directory.example": ["spam.example", *(f"shop{n}.example" for n in range(19))],
    }
    rows = [
        (1, f"https://{host}/", make_html_links(*targets))
        for host, targets in outlinks.items()
    ]
    results = filter_urls(pages(spark, rows), [Rule("block", "spam.example")]).collect()
    assert [row.host for row in results if row.verdict == "allow"] == [
        "directory.example"
    ]
    expected = {
        "spam.example": 1,
        "feeder.example": 0.85**2,
        "directory.example": 0.85 / 20,
    }
    exposures = {row.host: row.exposure for row in results}
    assert exposures == pytest.approx(dict.fromkeys(farm_hosts, 0.85) | expected)


def test_exposure_propagates_through_cycles_and_stops_at_first_blocked_host(spark):
    edges = [("a", "spam"), ("a", "b"), ("b", "a"), ("spam", "b")]
    links_df = create_small_dataframe(spark, edges, "origin string, target string")
    seeds_df = create_small_dataframe(
        spark, [("spam", False)], "site string, trusted boolean"
    )
    actual = dict(
        collect_sorted_rows(
            compute_host_reputation(links_df, seeds_df, damping=0.4), "site", "exposure"
        )
    )
    exposure_a = 0.2 / (1 - 0.2 * 0.4)
    assert actual == pytest.approx(
        {"spam": 1, "a": exposure_a, "b": 0.4 * exposure_a}, abs=1e-3
    )
