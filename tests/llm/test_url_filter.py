"""Tests for URL filtering rules and trust propagation, using synthetic hosts and pages."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.llm.queries import URL_POLICY
from riskframe.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    UrlPolicy,
    extract_host_links,
    classify_pages,
    propagate_trust,
)
from tests.building import make_df
from tests.comparing import collect_rows

pytestmark = pytest.mark.usefixtures("spark")


def make_pages(*rows):
    records = (
        {"page_id": page_id, "url": url, "html": html}
        for page_id, (url, html) in enumerate(rows)
    )
    return make_df("page_id long, url string, html string", records)


def make_page_with_links(host, *targets):
    return f"https://{host}/", "".join(
        f'<a href="http://{target}/x">x</a>' for target in targets
    )


def test_applies_longest_matching_rule_and_allows_malformed_urls():
    cases = {
        "http://WWW.Example.com/en/?b": (
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://m.example.com/en/#x": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            BLOCK,
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "http://example.com?u=x://y.net/es/": ("example.com", "", None, ALLOW),
        "ftp://É.net/fr/\n": ("É.net", "/fr/\n", "net/fr/", BLOCK),
        "http://a.net:80/es/": ("a.net:80", "/es/", None, ALLOW),
        "http://big-casino.org/": ("big-casino.org", "/", None, BLOCK),
        "http://big-casino.com/": ("big-casino.com", "/", "com/", ALLOW),
        "http://roads.org/": ("roads.org", "/", None, ALLOW),
        "a.net/es/": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    pages_df = make_pages(*((url, None) for url in cases))
    pages_df = pages_df.withColumns(
        {name: F.lit(1) for name in ("host", "rule", "verdict", "target")}
    )
    classified_df = classify_pages(pages_df.union(pages_df), URL_POLICY).drop(
        "trust", "distrust"
    )
    assert [row[1:] for row in collect_rows(classified_df)] == [
        case for case in cases.values() for _ in (1, 2)
    ]


def test_extracts_distinct_external_anchor_links_from_large_page():
    html = """<A class=x HREF='HTTPS://B.org/1'> <a href=//c.org> <a href="/local">
        <a href="//a.org"> <a data-href="//d.org"> <img src="//e.org"> <a href="mailto:f@g.org">"""
    pages_df = make_pages(("http://a.org/", "<a " * 100_000 + html * 2), (None, html))
    assert collect_rows(extract_host_links(pages_df)) == [
        ("a.org", "b.org"),
        ("a.org", "c.org"),
    ]


def test_propagate_trust_matches_linear_system_solution():
    rng, num_hosts, damping = Random(0), 30, 0.4
    hosts = list(range(num_hosts))
    links = {
        (rng.choice(hosts), rng.choice(hosts + [0] * num_hosts)) for _ in range(90)
    }
    links_df = make_df(
        "source int, target int", ({"source": a, "target": b} for a, b in links)
    )
    seeds_df = make_df(
        "host int, trusted boolean", ({"host": n, "trusted": n > 1} for n in range(5))
    )
    actual = np.zeros((num_hosts, 2))
    for host, *ranks in collect_rows(
        propagate_trust(links_df, seeds_df, damping, tolerance=1e-4)
    ):
        actual[host] = ranks

    adjacency = np.zeros((num_hosts, num_hosts))
    adjacency[tuple(zip(*links))] = 1
    for ranks, edges, seed_hosts in zip(
        actual.T, (adjacency, adjacency.T), ([2, 3, 4], [0, 1])
    ):
        transitions = edges / np.maximum(edges.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(num_hosts) - damping * transitions.T,
            np.isin(range(num_hosts), seed_hosts),
        )
        assert ranks == pytest.approx(expected, abs=5e-4)


@pytest.mark.usefixtures("no_broadcasts")
def test_blocks_hosts_linking_to_blocked_hosts_unless_trust_outweighs_distrust():
    expected_verdicts = {
        make_page_with_links("bad.org", "victim.org"): BLOCK,
        make_page_with_links("victim.org"): ALLOW,
        make_page_with_links("farm.org", "bad.org"): BLOCK,
        make_page_with_links("feeder.org", "farm.org"): BLOCK,
        make_page_with_links("library.edu", "news.org"): ALLOW,
        make_page_with_links("news.org", "bad.org"): ALLOW,
        make_page_with_links("island.org"): ALLOW,
    }
    policy = UrlPolicy([Rule(ALLOW, "edu"), Rule(BLOCK, "bad.org")])
    verdicts = collect_rows(
        classify_pages(make_pages(*expected_verdicts), policy), "page_id", "verdict"
    )
    assert verdicts == list(enumerate(expected_verdicts.values()))
