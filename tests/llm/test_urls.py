"""URLs are filtered by rules, then by trust and distrust scores. All hosts and pages are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import table
from wardline.llm.queries import URL_RULES
from wardline.llm.urls import Rule, filter_urls, score_hosts


def make_pages_df(spark, rows):
    return table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://A.Example.ORG/es/X?q=/#f": (
            "a.example.org",
            "/es/X",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12#top": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/en/21": ("example.org", "/en/21", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "ftp://com/de/://x": ("com", "/de/://x", "com/de/", "block"),
        "http://É.com/DE/": ("É.com", "/DE/", None, "allow"),
        "http://b.org?/": ("b.org", "", None, "allow"),
        "http://c.org:80/": ("c.org:80", "/", None, "allow"),
        "http://tied.net/": ("tied.net", "/", "net/", "block"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(page_id, url, None) for page_id, url in enumerate(cases)]
    rows += [(None, None, "<a " * 300_000)] * 2
    rules = [*URL_RULES, Rule("allow", "net"), Rule("block", "net")]
    verdicts_df = filter_urls(make_pages_df(spark, rows), rules, steps=1)
    assert collect_sorted_rows(
        verdicts_df, "page_id", "host", "path", "rule", "verdict"
    ) == [
        *[(None, *cases[None])] * 2,
        *[(page_id, *case) for page_id, case in enumerate(cases.values())],
    ]


def test_distrust_propagates_to_linking_hosts_unless_outweighed_by_trust(
    spark, large_input_plans
):
    links = {
        "big-casino.test": ["victim.test"],
        "farm.test": ["BIG-casino.test"],
        "www.farm.test": [],
        "victim.test": [],
        "library.org": ["news.test"],
        "news.test": ["big-casino.test"],
        "island.test": [],
    }
    rows = [
        (
            0,
            f"http://{host}/",
            "".join(f'<A class="x" href="//{target}/page">' for target in targets),
        )
        for host, targets in links.items()
    ]
    blocked_df = filter_urls(make_pages_df(spark, rows), URL_RULES, steps=4).filter(
        "verdict = 'block'"
    )
    assert collect_sorted_rows(blocked_df, "host") == [
        ("big-casino.test",),
        ("farm.test",),
        ("www.farm.test",),
    ]


def test_blocks_large_link_farm(spark):
    farm_links = {f"farm{i}.test": ["casino.test"] for i in range(400)}
    farm_links |= {"casino.test": [], "feeder.test": ["farm0.test"]}
    portal_links = {
        "portal.test": ["casino.test", *(f"shop{i}.test" for i in range(50))]
    }
    rows = [
        (0, f"http://{host}/", "".join(f'<a href="//{target}">' for target in targets))
        for host, targets in (farm_links | portal_links).items()
    ]
    blocked_df = filter_urls(make_pages_df(spark, rows), [], steps=2).filter(
        "verdict = 'block'"
    )
    assert collect_sorted_rows(blocked_df, "host") == sorted(zip(farm_links))


def test_listed_hosts_are_seeds_even_if_never_crawled(spark):
    html_by_host = {
        "fan.test": '<a href="//scam.test">',
        "poker-history.test": "",
        "both.test": "",
        "": "",
    }
    rows = [(0, f"http://{host}/", html) for host, html in html_by_host.items()]
    host_labels = [
        ("SCAM.test", False),
        ("poker-history.test", True),
        ("fan.test", None),
        ("", False),
    ]
    host_labels += [("both.test", True), ("both.test", False), (None, False)]
    listed_hosts_df = table(spark, host_labels, host=pa.string(), trusted=pa.bool_())
    verdicts_df = filter_urls(
        make_pages_df(spark, rows), [], steps=1, listed_hosts=listed_hosts_df
    )
    assert collect_sorted_rows(verdicts_df.filter("verdict = 'block'"), "host") == [
        ("both.test",),
        ("fan.test",),
    ]


def test_scores_match_power_iteration(spark):
    rng = random.Random(0)
    edges = {
        (rng.randrange(30), rng.choice([0, rng.randrange(30)])) for _ in range(120)
    }
    seeds = {0: False, 1: False, 2: True, 3: True}
    scores_df = score_hosts(
        spark.createDataFrame(edges, "source long, target long"),
        spark.createDataFrame(seeds.items(), "host long, trusted boolean"),
        damping=0.85,
        steps=6,
    )
    actual = np.zeros((30, 2))
    adjacency = np.zeros((30, 30))
    for host, *scores in collect_sorted_rows(scores_df):
        actual[host] = scores
    adjacency[tuple(zip(*edges))] = 1
    for column, (trusted, graph) in enumerate(
        {True: adjacency, False: adjacency.T}.items()
    ):
        expected = restart_vector = np.array(
            [0.15 * (seeds.get(host) is trusted) for host in range(30)]
        )
        for _ in range(6):
            expected = restart_vector + 0.85 * expected @ (
                graph / graph.sum(1, keepdims=True).clip(1)
            )
        assert actual[:, column] == pytest.approx(expected)


def test_empty_input_without_rules_returns_no_rows(spark):
    assert filter_urls(make_pages_df(spark, []), [], [], steps=1).isEmpty()
