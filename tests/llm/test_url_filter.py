"""Tests for URL rule matching against reference SQL, and for trust propagation against an exact linear solve."""

import random

import numpy as np
import pytest

from postvigil.llm.queries import url_verdicts
from postvigil.llm.url_filter import RULE_COLUMNS, filter_urls, propagate_trust
from postvigil.operators import sizing
from tests.llm.support import (
    assert_columns_preserved,
    run_sql_query,
    frame,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, read_table, collect_sorted_tuples

URL_EDGE_CASES = {
    None: ("", "", None),
    "example.com/en/": ("", "", None),
    "http://WWW.Example.COM/en/A?x=/es/": (
        "www.example.com",
        "/en/A",
        "www.example.com/en/",
    ),
    "http://awww.example.com/en/": ("awww.example.com", "/en/", "example.com/en/"),
    "http://notexample.com/en/#/fr/": ("notexample.com", "/en/", "com/"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/"),
    "http://example.com?x=/en/": ("example.com", "", None),
    "a://net/es/b://c.com/": ("net", "/es/b://c.com/", "net/es/"),
    "://É.net:80/fr/\n": ("É.net:80", "/fr/\n", None),
}


def test_rules_on_sample_pages_and_edge_case_urls(spark, samples, tmp_path):
    pages = [tuple(row.values()) for row in read_table(samples / "sf0.01", "pages")]
    pages += [
        (-1 - index, url, None) for index, url in enumerate(URL_EDGE_CASES)
    ] + pages[:1]
    corpus = write_corpus(tmp_path, pages=pages)
    verdicts_df = url_verdicts(spark, corpus)
    assert "Python" not in verdicts_df._jdf.queryExecution().executedPlan().toString()
    rule_matches_df = verdicts_df.selectExpr(
        "page_id", "host", "path", "rule", "IF(rule IS NULL, NULL, verdict) AS verdict"
    )
    assert_same_rows(rule_matches_df, run_sql_query(corpus, "url_rule_matches"))
    assert [
        row[1:4] for row in collect_sorted_tuples(verdicts_df.filter("page_id < 0"))
    ] == [*URL_EDGE_CASES.values()][::-1]
    assert collect_sorted_tuples(verdicts_df.select("verdict").distinct()) == [
        ("allow",),
        ("block",),
    ]


def test_scores_match_personalised_pagerank(spark):
    rng = random.Random(0)
    hosts = [f"h{index}" for index in range(12)]
    links = {(rng.choice(hosts[:9]), rng.choice(hosts[2:])) for _ in range(30)}
    seeds = np.array([[1.0, 0.5] + [0] * 10, [0] * 11 + [1.0]])
    scores_df = propagate_trust(
        frame(spark, links, "host string, target string"),
        frame(
            spark,
            zip(hosts, *seeds.tolist()),
            "host string, trust double, distrust double",
        ),
        damping=0.5,
        tolerance=1e-4,
    )
    scores = {host: values for host, *values in collect_sorted_tuples(scores_df)}
    adjacency = np.array([[(a, b) in links for b in hosts] for a in hosts], float)
    for score_index, (transitions, seed) in enumerate(
        zip((adjacency, adjacency.T), seeds)
    ):
        transitions = np.where(
            transitions.any(axis=1, keepdims=True), transitions, seed
        )
        exact = np.linalg.solve(
            np.eye(12) - 0.5 * (transitions / transitions.sum(axis=1, keepdims=True)).T,
            0.5 * seed,
        )
        assert [
            scores.get(host, (0, 0))[score_index] for host in hosts
        ] == pytest.approx(exact, abs=1e-3)


@pytest.mark.parametrize("broadcast_bytes", [sizing.MAX_BROADCAST_BYTES, 0])
def test_hosts_without_a_rule_are_classified_by_link_graph(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", broadcast_bytes)
    html_by_host = {
        "a.good.test": '<a href="https://news.test/x">',
        "b.good.test": "<A class=x HREF=//NEWS.test>",
        "news.test": "<a href='http://spam.test'>",
        "spam.test": '<a href="http://victim.test/">',
        "feeder.test": '<a href="http://spam.test/"> <a href="/own">',
        "farm.test": '<a href="http://feeder.test#x">',
        "victim.test": None,
        "quoter.test": "http://spam.test/ is no link",
    }
    extra_columns = ["page", "rules", "fitting", "target", "row_key", "crawled"]
    pages_df = frame(
        spark,
        [(f"http://{host}/", body) for host, body in html_by_host.items()],
        "url string, html string",
    )
    rules = [
        ("allow", "GOOD.test", None),
        ("block", "spam.test", "/"),
        ("allow", "spam.test", "/"),
        (None, "test", "/"),
    ]
    verdicts_df = filter_urls(
        with_conflicting_columns(pages_df, *extra_columns, "host"),
        frame(spark, rules, RULE_COLUMNS),
    )
    assert collect_sorted_tuples(verdicts_df.filter("verdict = 'block'"), "host") == [
        ("farm.test",),
        ("feeder.test",),
        ("spam.test",),
    ]
    assert verdicts_df.count() == len(html_by_host)
    assert_columns_preserved(verdicts_df, *extra_columns)


def test_uncrawled_blocked_host_propagates_distrust(spark):
    targets = {
        "feeder.test": "www.spam.test",
        "farm.test": "feeder.test",
        "fair.test": "forum.test",
    }
    pages = [
        (f"http://{host}/", f'<a href="http://{target}/page">')
        for host, target in targets.items()
    ]
    rules_df = frame(
        spark,
        [("block", "spam.test", "/"), ("block", "forum.test", "/ads/")],
        RULE_COLUMNS,
    )
    verdicts_df = filter_urls(frame(spark, pages, "url string, html string"), rules_df)
    assert dict(collect_sorted_tuples(verdicts_df, "host", "verdict")) == {
        "feeder.test": "block",
        "farm.test": "block",
        "fair.test": "allow",
    }


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert url_verdicts(spark, write_corpus(tmp_path)).count() == 0
