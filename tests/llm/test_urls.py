"""Test the glob automaton against regular expressions, and the filter rules on handwritten URLs."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotledger.llm.queries import URL_RULES, url_verdicts
from lotledger.llm.urls import GlobAutomaton, Rule, canonical_parts, filter_urls
from tests.llm.corpus import table, with_conflicting_columns


def as_pattern(glob):
    host, slash, path = glob.partition("/")
    return (
        host.replace("?", "[^/]").replace("*", "[^/]*")
        + slash
        + path.replace("?", ".").replace("*", ".*")
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("ab/é*?", max_size=9), max_size=40),
    st.lists(st.text("abc/é😀", max_size=9), min_size=1),
)
def test_automaton_finds_first_matching_glob(globs, texts):
    patterns = [*map(as_pattern, globs), ".*"]
    expected = [
        next(i for i, pattern in enumerate(patterns) if re.fullmatch(pattern, text))
        for text in texts
    ]
    assert GlobAutomaton(globs).first_matches(texts).tolist() == expected


def test_glob_can_span_multiple_bitset_words():
    automaton = GlobAutomaton(["a" * 150 + "*b", "a" * 149])
    assert automaton.first_matches(
        ["a" * 149, "a" * 150, "a" * 170 + "b"]
    ).tolist() == [1, 2, 0]


def collect_url_verdicts(spark, urls, rules, **options):
    pages_df = with_conflicting_columns(
        table(spark, [(url,) for url in urls], url=pa.string()),
        "host",
        "rule",
        "verdict",
    )
    return [
        (row.host, row.path, row.rule, row.verdict)
        for row in filter_urls(pages_df, rules, **options).collect()
    ]


def test_parses_urls_and_applies_longest_matching_rule(spark):
    # All URLs are fictitious.
    cases = [
        (None, ("", "", None, "allow")),
        (None, ("", "", None, "allow")),
        ("", ("", "", None, "allow")),
        ("example.org/es/", ("", "", None, "allow")),
        (
            "HTTP://WWW.Example.ORG/es/A?b=/c#d",
            ("www.example.org", "/es/A", "example.org/es/", "block"),
        ),
        ("http://example.org/ES/", ("example.org", "/ES/", "org/", "allow")),
        ("http://notexample.org/es/", ("notexample.org", "/es/", "org/", "allow")),
        (
            "http://example.org/en/12",
            ("example.org", "/en/12", "example.org/en/1", "block"),
        ),
        ("http://example.org?to=/es/", ("example.org", "", None, "allow")),
        ("http://É.net/a.com/de/", ("É.net", "/a.com/de/", None, "allow")),
        ("x://com/de/\n://org/", ("com", "/de/\n://org/", "com/de/", "block")),
        (
            "http://a.com/de/" + "x" * 50_000,
            ("a.com", "/de/" + "x" * 50_000, "com/de/", "block"),
        ),
    ]
    assert collect_url_verdicts(
        spark, [url for url, _ in cases], URL_RULES, canonical=False
    ) == [expected for _, expected in cases]


def test_non_canonical_urls_cannot_bypass_rules(spark):
    # All URLs and the password are fictitious.
    hosts = [
        "example.org:443",
        "me:p@ss@example.org",
        "EXAMPLE.org.",
        "%65xample..org",
        "ｅxample.org",
        "exam\tple.org",
    ]
    paths = [
        "//es/a",
        "/./es/a",
        "/en/../es/a",
        "/../es//a",
        "/%65s/a",
        "/x/%2e%2e/es/a",
        "\\es\\a",
        "/es/a ",
    ]
    urls = [f" https://{host}{path}" for host in hosts for path in paths]
    assert set(collect_url_verdicts(spark, urls, URL_RULES)) == {
        ("example.org", "/es/a", "example.org/es/", "block")
    }


@pytest.mark.parametrize(
    "url, parts",
    [
        ("", ("", "")),
        ("file:///a", ("", "")),
        ("http://a.test?b", ("a.test", "/")),
        ("http://a.test/b/..", ("a.test", "/")),
        ("http://a.test/B/c/.", ("a.test", "/B/c/")),
        ("http://a.test/%ff%2541", ("a.test", "/\ufffd%41")),
        ("http://good.test@bad.test/", ("bad.test", "/")),
        ("http://good.test%2F.bad.test/", ("good.test%2f.bad.test", "/")),
        ("http://[::1]:80/", ("[::1]", "/")),
        ("http://XN--BCHER-KVA.É.xn--é.test/", ("bücher.é.xn--é.test", "/")),
    ],
)
def test_canonical_parts(url, parts):
    assert canonical_parts(url) == parts


def test_falls_back_to_canonical_url_when_no_listed_rule_matches(spark, tmp_path):
    cases = [
        (None, (None, "allow", None)),
        ("http://a.test/", (None, "allow", None)),
        ("http://example.org:80/es/", (None, "block", "example.org/es/")),
        ("http://www.mycasino.test/", (None, "block", "*casino*.*")),
        ("http://a.test/casino.html", (None, "allow", None)),
        ("http://a.test/blog/wp-admin/x", (None, "block", "*/*/wp-admin/")),
        ("http://casino.org/", ("org/", "allow", "*casino*.*")),
    ]
    pages = pa.table({"page_id": range(len(cases)), "url": [url for url, _ in cases]})
    pq.write_table(pages, tmp_path / "pages.parquet")
    verdicts_df = (
        url_verdicts(spark, str(tmp_path))
        .orderBy("page_id")
        .select("rule", "verdict", "canonical_rule")
    )
    assert list(map(tuple, verdicts_df.collect())) == [
        expected for _, expected in cases
    ]


def test_wildcards_tie_breaking_and_default_verdict(spark):
    rules = [
        Rule("allow", "ad?.*", "/*.js"),
        Rule("block", "AD*.*", "/*.js"),
        Rule("allow", "good.test"),
    ]
    urls = [
        "a://x.ads.test/lib/a.js",
        "a://good.test",
        "a://good.test/a",
        "a://good.tests",
        "a://x/ads.test/a.js",
    ]
    verdicts = [
        verdict
        for *_, verdict in collect_url_verdicts(spark, urls, rules, default="block")
    ]
    assert verdicts == ["block", "allow", "allow", "block", "block"]


def test_handles_empty_rules_and_empty_input(spark):
    assert collect_url_verdicts(spark, ["a://b/c"], []) == [("b", "/c", None, "allow")]
    assert collect_url_verdicts(spark, [], URL_RULES) == []


@pytest.mark.parametrize(
    "fields", [("deny", "a"), ("block", ""), ("block", "a/b"), ("block", "a", "b")]
)
def test_rejects_malformed_rules(fields):
    with pytest.raises(ValueError):
        Rule(*fields)
