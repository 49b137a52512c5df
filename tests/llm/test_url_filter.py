"""Tests for URL filtering. All URLs and pages are synthetic."""

import duckdb
import numpy as np

from sensorlens.llm import queries, queries_sql
from sensorlens.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    apply_url_rules,
    extract_host_links,
    classify_urls,
    propagate_trust,
)
from tests.support.compare import assert_same_rows
from tests.support.tables import create_dataframe

PAGE_SCHEMA = "url string, html string"


def make_page(host, *targets):
    return f"https://{host}/", "".join(
        f'<p><a href="http://{target}/x">link</a>' for target in targets
    )


def test_url_rules_match_sql(spark, corpus_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus_dir}/pages.parquet").create_view("pages")
        expected = connection.sql(queries_sql.URL_RULE_MATCHES).fetchall()
    assert_same_rows(
        queries.url_verdicts(spark, corpus_dir).select(
            "page_id", "host", "path", "rule"
        ),
        expected,
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    expected = [
        (
            "http://A.Example.NET/en/x?q=/de/#f",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            ALLOW,
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", BLOCK),
        ("http://example.net?to=http://b.org/fr/", "example.net", "", None, None),
        ("http://planet/", "planet", "/", None, None),
        ("x://É.org:80/fr/\n", "É.org:80", "/fr/\n", None, None),
        ("://org/fr/", "org", "/fr/", "org/fr/", ALLOW),
        ("example.com/de/", "", "", None, None),
        (None, "", "", None, None),
    ]
    urls_df = create_dataframe(spark, [row[:1] for row in expected], "url string")
    assert_same_rows(apply_url_rules(urls_df, queries.URL_RULES), expected)


def test_extracts_only_anchor_links_to_other_hosts(spark):
    html = (
        """<A class=x HREF='HTTPS://B.test/1'> <a href="//b.test?2"> <a\nhref=http://c.test> <a href="/local">
        <a href="http://a.test/self"> <img src="http://d.test/"> <a data-href="http://e.test/">"""
        + "<a " * 50_000
    )
    rows = [
        ("http://a.test/", html),
        make_page("a.test", "b.test"),
        (None, html),
        ("http://f.test", None),
    ]
    assert_same_rows(
        extract_host_links(create_dataframe(spark, rows, PAGE_SCHEMA)),
        [("a.test", "b.test", 2), ("a.test", "c.test", 1)],
    )


def test_scores_match_exact_pagerank_solution(spark):
    rng = np.random.default_rng(0)
    weights = (
        rng.integers(1, 4, (12, 12))
        * (rng.random((12, 12)) < 0.25)
        * (1 - np.eye(12, dtype=int))
    )
    seed_scores = rng.random((2, 12))
    links = [(str(a), str(b), int(weights[a, b])) for a, b in zip(*np.nonzero(weights))]
    exact_scores = [
        np.linalg.solve(
            np.eye(12)
            - 0.3 * (adjacency / np.maximum(adjacency.sum(axis=1, keepdims=True), 1)).T,
            seed_vector,
        )
        for adjacency, seed_vector in zip((weights, weights.T), seed_scores)
    ]
    hosts = list(map(str, range(12)))
    result = propagate_trust(
        create_dataframe(
            spark,
            list(zip(hosts, *seed_scores)),
            "host string, trust double, distrust double",
        ),
        create_dataframe(spark, links, "host string, target string, n_pages long"),
        damping=0.3,
        tolerance=1e-4,
    )
    assert_same_rows(result, zip(hosts, *exact_scores), tolerance=2e-4)


def test_trust_propagates_forward_and_distrust_backward(spark):
    expected_verdicts = {
        make_page("good.test", "vouched.test"): ALLOW,
        make_page("spam.test", "victim.test"): BLOCK,
        make_page("more.spam.test"): BLOCK,
        make_page("farm.test", "spam.test"): BLOCK,
        make_page("feeder.test", "farm.test"): BLOCK,
        make_page("vouched.test", "more.spam.test"): ALLOW,
        make_page("victim.test"): ALLOW,
        make_page("unknown.test"): ALLOW,
        (None, None): ALLOW,
    }
    pages_df = create_dataframe(spark, [*expected_verdicts] * 2, PAGE_SCHEMA)
    classified_df = classify_urls(
        pages_df, [UrlRule(ALLOW, "good.test"), UrlRule(BLOCK, "spam.test")]
    )
    assert_same_rows(
        classified_df.select("url", "verdict"),
        [(url, verdict) for (url, _), verdict in expected_verdicts.items()] * 2,
    )


def test_score_is_preserved_across_fan_out_and_fan_in(spark):
    intermediate_hosts = [f"middle{i}.test" for i in range(1000)]
    rows = [
        make_page("spam.test"),
        *(make_page(host, "spam.test") for host in intermediate_hosts),
        make_page("hub.test", *intermediate_hosts),
    ]
    classified_df = classify_urls(
        create_dataframe(spark, rows, PAGE_SCHEMA), [UrlRule(BLOCK, "spam.test")]
    )
    assert_same_rows(
        classified_df.filter("host = 'hub.test'").select("verdict", "distrust"),
        [(BLOCK, 0.85**2)],
    )
