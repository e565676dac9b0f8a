"""Tests for URL filtering by rule, with a fallback to classifying hostname words. All URLs are synthetic."""

import math
from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millwatch.llm.queries import URL_RULES
from millwatch.llm.segmentation import viterbi_split
from millwatch.llm.url_filter import (
    ALLOW,
    BLOCK,
    NaiveBayes,
    UrlRule,
    filter_urls,
    build_page_vocabulary,
)
from millwatch.session import create_small_df
from tests.llm.corpus import frame, sorted_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
URL_RULE_CASES = [
    (
        "https://Blog.EXAMPLE.org/es/1?x=/en#y",
        "blog.example.org",
        "/es/1",
        "example.org/es/",
        BLOCK,
    ),
    (
        "http://example.org/en/12.html",
        "example.org",
        "/en/12.html",
        "example.org/en/1",
        BLOCK,
    ),
    ("http://example.org/en/21", "example.org", "/en/21", "org/", ALLOW),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", ALLOW),
    ("http://myexample.org/es/", "myexample.org", "/es/", "org/", ALLOW),
    ("http://casino.example.org/", "casino.example.org", "/", "org/", ALLOW),
    ("http://a.com/de/x://b.org/", "a.com", "/de/x://b.org/", "com/de/", BLOCK),
    ("http://tied.net/", "tied.net", "/", "tied.net/", BLOCK),
    ("http://example.org?/es/", "example.org", "", None, None),
    ("://É.borg/\nx", "É.borg", "/\nx", None, None),
    (
        f"http://{'w' * 5000}.net/{'p' * 50_000}",
        f"{'w' * 5000}.net",
        f"/{'p' * 50_000}",
        None,
        None,
    ),
    ("example.org/es/", "", "", None, None),
    (None, "", "", None, None),
    (None, "", "", None, None),
]


@settings(deadline=None)
@given(
    st.text("ab", min_size=1, max_size=8),
    st.dictionaries(st.text("ab", min_size=1, max_size=3), st.floats(0, 9)),
)
def test_viterbi_finds_minimum_cost_segmentation(name, costs):
    def total_cost(words):
        return sum(costs.get(word, 5 + math.log(10) * len(word)) for word in words)

    candidate_splits = (
        boundaries
        for n in range(len(name))
        for boundaries in combinations(range(1, len(name)), n)
    )
    min_cost = min(
        total_cost(
            name[start:stop] for start, stop in pairwise([0, *boundaries, len(name)])
        )
        for boundaries in candidate_splits
    )
    words = viterbi_split(name, costs, unknown_cost=5)
    assert "".join(words) == name and total_cost(words) == pytest.approx(min_cost)


def test_naive_bayes_counts_every_token_occurrence(spark):
    rows = [(0, ["a", "a", "b"], True), (1, ["b", "c"], False), (2, ["c"], False)]
    rows += [(3, ["a", "a", "?"], None), (4, [], None)]
    examples = create_small_df(
        spark, rows, "number bigint, tokens array<string>, is_blocked boolean"
    )
    scores = dict(NaiveBayes.fit(examples).score(examples).collect())
    prior_odds = 2 / 3
    ratio_a = 2.5 / 0.5
    ratio_c = 0.5 / 2.5
    posterior_odds = [
        prior_odds * ratio_a * ratio_a,
        prior_odds * ratio_c,
        prior_odds * ratio_c,
        prior_odds * ratio_a * ratio_a,
        prior_odds,
    ]
    assert [scores[n] for n in range(5)] == pytest.approx(
        [odds / (1 + odds) for odds in posterior_odds]
    )


def test_longest_matching_rule_takes_precedence(spark):
    pages = frame(
        spark, [(None, url, None) for url, *_ in URL_RULE_CASES], PAGES_SCHEMA
    )
    rules = [*URL_RULES, UrlRule(ALLOW, "tied.net"), UrlRule(BLOCK, "tied.net")]
    classified_rows = filter_urls(
        pages, build_page_vocabulary(pages), rules, carry=["url", "host"]
    ).collect()
    assert sorted_rows(
        (*row[:4], row.rule and row.verdict) for row in classified_rows
    ) == sorted_rows(URL_RULE_CASES)
    assert all(
        (row.verdict == BLOCK) == (row.block_score > 0.5)
        for row in classified_rows
        if not row.rule
    )


def test_classifies_concatenated_hostnames_by_segmented_words(spark):
    html = "<p class=unseen>The best chips for roads: oil spills report, city garden news. Visit {}</p>"
    topics = ["city", "garden", "news", "report", "oil"]
    training_names = [f"{first}-{second}" for first in topics for second in topics] + [
        "best-casino",
        "pills",
        "ads",
    ] * 4
    held_out = {
        "bestcasinochips": (["best", "casino", "chips"], BLOCK),
        "pillsforchips": (["pills", "for", "chips"], BLOCK),
        "spillsreport": (["spills", "report"], ALLOW),
        "cityroads": (["city", "roads"], ALLOW),
        "qqzzy": (["qqzzy"], BLOCK),
    }
    hosts = [f"{name}.net" for name in [*training_names, *held_out, *["qqzzy"] * 4]]
    pages = frame(
        spark,
        [(n, f"http://{host}/", html.format(host)) for n, host in enumerate(hosts)],
        PAGES_SCHEMA,
    )
    classified_rows = filter_urls(
        pages, build_page_vocabulary(pages), label="IF(url LIKE '%qqzzy%', true, NULL)"
    ).collect()
    actual = {
        row.host.removesuffix(".net"): (row.host_words[:-1], row.verdict)
        for row in classified_rows
    }
    assert {name: actual[name] for name in held_out} == held_out
    assert actual["city-news"][1] == ALLOW and actual["best-casino"][1] == BLOCK


def test_empty_input_returns_no_rows(spark):
    pages = frame(spark, [], PAGES_SCHEMA)
    assert filter_urls(pages, build_page_vocabulary(pages)).collect() == []
