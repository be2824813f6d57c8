import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from fundgauge.llm import link_graph
from fundgauge.llm.link_graph import classify_urls, propagate_trust, find_reprint_links
from fundgauge.llm.queries import classify_page_urls
from fundgauge.llm.recipe import URL_RULES
from tests.llm.corpora import (
    COLLIDING_COLUMNS,
    sort_records,
    generate_text,
    collect_sorted_tuples,
)


def make_pages_df(spark, records):
    pages_df = spark.createDataFrame(records, "url string, html string")
    return pages_df.withColumns({name: lit(name) for name in COLLIDING_COLUMNS})


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        ("http://a.example.net/de/1", "a.example.net", "/de/1", "net/", "block"),
        (
            "http://A.Example.NET/en/1?x#y",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://example.com/de/", "example.com", "/de/", "example.com/de/", "block"),
        ("http://org/fr/a://b", "org", "/fr/a://b", "org/fr/", "allow"),
        ("http://Ä.planet/x", "Ä.planet", "/x", None, "allow"),
        ("http://b.net?q=/", "b.net", "", None, "allow"),
        ("example.net/de/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    classified_df = classify_urls(
        make_pages_df(spark, [(case[0], None) for case in cases]), URL_RULES
    )
    assert collect_sorted_tuples(
        classified_df, "url", "host", "path", "rule", "verdict"
    ) == sort_records(cases)


def test_classifies_hosts_by_link_graph(spark):
    records = [
        ("http://spam/", '<a href="http://victim/">'),
        ("http://good/", '<a class=x HREF="//Vouched/page">'),
        (
            "http://farm/",
            "text " * 200_000 + "<a href='https://spam/x'><a href=//spam>",
        ),
        (
            "http://vouched/",
            '<a href="http://spam/"><a href="/own"><a href="http://vouched/">',
        ),
        ("http://feeder/", '<a href="http://farm/">'),
        ("http://victim/", '<img src="http://spam/"><a data-href="http://spam/">'),
        (None, '<a href="http://spam/">'),
    ]
    classified_df = classify_urls(
        make_pages_df(spark, records), {"spam/": "block", "good/": "allow"}
    )
    assert collect_sorted_tuples(
        classified_df, "host", "verdict", F.round("trust", 4), F.round("distrust", 5)
    ) == [
        ("", "allow", 0, 0),
        ("farm", "block", 0, 0.425),
        ("feeder", "allow", 0, 0.36125),
        ("good", "allow", 1, 0.36125),
        ("spam", "block", 0.7225, 1),
        ("victim", "allow", 0.6141, 0),
        ("vouched", "allow", 0.85, 0.425),
    ]


def test_reprints_link_to_first_seen_host(spark):
    article = generate_text(1, 100)
    long_article = "<p>word" * 100_000
    records = [
        (5, "http://origin/a", f"<nav>one</nav><article>{article}</article>"),
        (9, "http://origin/b", f"<article>{article}</article>"),
        (
            6,
            "http://Mirror/",
            f"<article>own</article><ARTICLE id=x><b>{article}</b></ARTICLE>two",
        ),
        *[(None, "http://undated/", f"<article>{article}</article>")] * 2,
        (1, None, f"<article>{article}</article>"),
        (2, "http://editor/", f"<article>{article} and more</article>"),
        (3, "http://tied-b/", f"<article>{long_article}"),
        (3, "http://tied-a/", f"<article>{long_article}</article>"),
        (4, "http://other-end/", f"<article>{long_article}s</article>"),
        (7, "http://broken-a/", "<article>Not found</article>"),
        (8, "http://broken-b/", "<article>Not found</article>"),
        (None, "http://blank/", None),
    ]
    pages_df = spark.createDataFrame(records, "target long, url string, html string")
    assert collect_sorted_tuples(
        find_reprint_links(pages_df.withColumn("source", lit(0)), seen="target")
    ) == [
        ("mirror", "origin"),
        ("tied-b", "tied-a"),
        ("undated", "origin"),
    ]
    assert find_reprint_links(pages_df.limit(0), seen="target").isEmpty()


def test_hub_is_allowed_when_distrust_slightly_exceeds_trust(spark):
    links = [(f"{n}.good", "hub") for n in range(4)] + [
        ("hub", f"{n}.spam") for n in range(5)
    ]
    links.append(("mirror", "9.spam"))
    classified_df = classify_urls(
        make_pages_df(
            spark, [(f"http://{host}/", None) for host in set().union(*links)]
        ),
        {"spam/": "block", "good/": "allow"},
        links=spark.createDataFrame(links, "source string, target string"),
    )
    net_distrust = F.round(col("distrust") - col("trust"), 2)
    assert collect_sorted_tuples(
        classified_df.filter("rule IS NULL"), "host", "verdict", net_distrust
    ) == [
        ("hub", "allow", 0.85),
        ("mirror", "block", 0.85),
    ]


def test_scores_solve_pagerank_equations(spark, monkeypatch):
    monkeypatch.setattr(link_graph, "ARCS_PER_SLICE", 2)
    rng = np.random.default_rng(0)
    adjacency = (rng.random((12, 12)) < 0.25) & ~np.eye(12, dtype=bool)
    seed_scores = rng.random((12, 2)) * (rng.random((12, 2)) < 0.3)
    links = [(str(a), str(b)) for a, b in np.argwhere(adjacency)] * 2 + [
        ("1", "1"),
        (None, "1"),
    ]
    scores_df = propagate_trust(
        spark.createDataFrame(links, "source string, target string"),
        spark.createDataFrame(
            [
                (str(host), *host_scores)
                for host, host_scores in enumerate(seed_scores.tolist())
            ],
            "host string, trust double, distrust double",
        ),
        damping=0.85,
        tolerance=1e-3,
    )
    actual = np.zeros((12, 2))
    for host, *host_scores in collect_sorted_tuples(scores_df):
        actual[int(host)] = host_scores
    for score_index, arcs in enumerate([adjacency, adjacency.T]):
        transition_matrix = arcs / np.maximum(arcs.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(12) - 0.85 * transition_matrix.T, seed_scores[:, score_index]
        )
        assert actual[:, score_index] == pytest.approx(expected, abs=1e-3)


def test_report_propagates_scores_and_prunes_html_before_join(
    spark, sample_dir, as_on_a_cluster
):
    classified_df = classify_page_urls(spark, sample_dir)
    plan = classified_df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "html" not in plan
    assert not classified_df.filter("greatest(trust, distrust) > 1").isEmpty()


def test_empty_table_and_no_rules(spark):
    assert classify_urls(make_pages_df(spark, []), {}).isEmpty()
