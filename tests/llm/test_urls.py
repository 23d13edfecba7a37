"""Test URL rule matching and propagation to aliases. All sites and pages are synthetic."""

from __future__ import annotations

import re

import pytest

from daymark.llm import queries, urls
from daymark.operators import distribution
from tests.builders import records
from tests.llm.corpus import with_conflicting_columns

EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/",
    "://",
    "http:///es/",
    "http://org",
    "http://org/",
    "http://EXAMPLE.org/es/?a=/b#c",
    "http://example.org/ES/",
    "http://notexample.org/es/",
    "http://a.b.example.org/en/17",
    "http://example.org/en/27",
    "http://example.org:80/es/",
    "http://example.org?/es/",
    "http://É.com/de/a\nb",
    "x?y=ftp://a.com/fr/://b.com/de/",
    "http://a.com/de/" + "x" * 100_000,
]


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )


def reference_url_verdict(url):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        (len(rule), rule, action)
        for action, rule in queries.URL_RULES
        if f".{host}".endswith("." + rule.split("/")[0])
        and path.startswith(rule[rule.index("/") :])
    ]
    return host, path, *max(matching_rules, default=(0, None, "allow"))[1:]


def test_applies_longest_matching_rule_to_each_url(spark, data_dir):
    sample = queries.read_table(spark, data_dir, "pages").select("url").collect()
    input_urls = [*EDGE_CASE_URLS, *(row.url for row in sample)]
    rows = [
        (None, input_urls[7], None),
        *((n, url, None) for n, url in enumerate(input_urls) for _ in range(2)),
    ]
    result = urls.apply_url_rules(
        make_pages_df(spark, rows), urls.build_rule_table(spark, queries.URL_RULES)
    )
    assert records(result.drop("blocked_alias")) == [
        (n, *reference_url_verdict(url)) for n, url, _ in rows
    ]


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_blocks_propagate_to_aliases_unless_one_is_explicitly_allowed(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(distribution, "BROADCAST_ROWS", broadcast_rows)
    canonical_link = '<link href="{}" REL=canonical>'.format
    cases = [
        (
            "http://a.test/1",
            canonical_link("https://bad.test/x#top"),
            "block",
            "bad.test/x",
        ),
        ("http://a.test/d/2", canonical_link("../1"), "block", "bad.test/x"),
        (
            "http://b.test/",
            "<meta http-equiv='refresh' content='0; URL=//a.test/d/2'>",
            "block",
            "bad.test/x",
        ),
        ("https://www.a.test/1/?utm_source=z", None, "block", "bad.test/x"),
        ("http://a.test/1?page=2", None, "allow", None),
        ("http://short.test/0", None, "block", "bad.test/y"),
        ("http://bad.test/fine/3", canonical_link("/z"), "allow", None),
        ("http://bad.test/z", None, "block", None),
        ("http://c.test/", canonical_link("http://bad.test/z"), "allow", None),
        (
            "http://d.test/",
            f"<!-- {canonical_link('http://bad.test/x')} -->",
            "allow",
            None,
        ),
        (
            "http://e.test/",
            f"</head>{canonical_link('http://bad.test/x')}",
            "allow",
            None,
        ),
        ("http://tie.test/", None, "allow", None),
        (None, canonical_link("http://bad.test/x"), "allow", None),
    ]
    redirects = [(f"http://short.test/{n}", f"/{n + 1}") for n in range(6)]
    redirects += [
        ("http://short.test/6", "http://bad.test/y"),
        ("http://bad.test/y", "//short.test/2"),
        (None, None),
    ]
    rules = [
        ("block", "BAD.test/"),
        ("allow", "bad.test/fine/"),
        ("block", "tie.test"),
        ("allow", "tie.test"),
    ]
    result = urls.apply_url_rules(
        make_pages_df(spark, [(n, *case[:2]) for n, case in enumerate(cases)]),
        urls.build_rule_table(spark, rules),
        spark.createDataFrame(redirects, "url string, target string"),
    )
    assert records(result, "page_id", "verdict", "blocked_alias") == [
        (n, *case[2:]) for n, case in enumerate(cases)
    ]


def test_empty_rule_table_allows_all_urls(spark):
    result = urls.apply_url_rules(
        make_pages_df(spark, [(1, "http://a.test/", "")]),
        urls.build_rule_table(spark, []),
    )
    assert records(result) == [(1, "a.test", "/", None, "allow", None)]
