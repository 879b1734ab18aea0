from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import kept_clashing_columns, with_conflicting_columns
from tests.support.compare import (
    assert_tables_equal,
    get_physical_plan,
    run_reference_sql,
)
from waxledger.llm import queries, url_filter
from waxledger.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    build_tries,
    classify_urls,
    longest_match,
    parse_rules,
)
from waxledger.sources.tables import create_local_dataframe

RULES = parse_rules(queries.URL_RULES.splitlines())

URL_CASES = {
    "https://WWW.Example.COM/en/a?b#c": (
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        ALLOW,
    ),
    "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", BLOCK),
    "http://example.com/en": ("example.com", "/en", "com/", ALLOW),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
    "http://example.com?to=://a.net/es/": ("example.com", "", None, ALLOW),
    "x://É.net/es/"
    + "a/" * 100_000: ("É.net", "/es/" + "a/" * 100_000, "net/es/", BLOCK),
    "http://a.net:80/fr/": ("a.net:80", "/fr/", None, ALLOW),
    "example.com/en/": ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    None: ("", "", None, ALLOW),
}

hosts = st.lists(st.sampled_from(["a", "b", "ab"]), min_size=1, max_size=3).map(
    ".".join
)
paths = st.just("") | st.text("ab/", max_size=4).map("/{}".format)


@given(
    st.lists(
        st.builds(Rule, st.sampled_from([ALLOW, BLOCK]), hosts, paths), max_size=25
    ),
    hosts,
    paths,
)
def test_trie_lookup_matches_linear_scan(rules, host, path):
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    expected = max(
        matching_rules,
        key=lambda rule: (len(rule.host), len(rule.path), rule.verdict == BLOCK),
        default=None,
    )
    match = longest_match(*build_tries(rules), host, path)
    assert (match and match[2:]) == (
        expected and (expected.verdict, expected.host + expected.path)
    )


@pytest.mark.parametrize("trie_entries", [1000, 8])
def test_handles_edge_cases_with_single_and_multiple_tries(
    spark, monkeypatch, trie_entries
):
    monkeypatch.setattr(url_filter, "MOST_TRIE_ENTRIES", trie_entries)
    pages_df = with_conflicting_columns(
        create_local_dataframe(spark, zip([*URL_CASES, *URL_CASES]), "url string"),
        "judgement",
        "match",
    )
    rows = classify_urls(pages_df, RULES, bare_host=False).collect()
    assert Counter((row.url, tuple(row.judgement)) for row in rows) == dict.fromkeys(
        URL_CASES.items(), 2
    )
    assert (
        all(map(kept_clashing_columns, rows))
        and classify_urls(pages_df.limit(0), []).collect() == []
    )


def test_userinfo_port_and_trailing_dot_do_not_bypass_rules(spark):
    pages_df = create_local_dataframe(
        spark, [("http://me:pw@a.net.:80/fr/",), ("http://a.org/",)], "url string"
    )
    rows = (
        classify_urls(pages_df, RULES, default=BLOCK)
        .select("judgement.rule", "judgement.verdict")
        .collect()
    )
    assert rows == [("net/fr/", BLOCK), (None, BLOCK)]


@pytest.mark.parametrize("line", ["deny a.org", "block /path", "block"])
def test_rejects_invalid_rules(line):
    with pytest.raises(ValueError, match="not a"):
        next(build_tries(parse_rules([line])))


def test_url_verdicts_matches_reference_sql_without_shuffle_or_html_scan(
    spark, sample_dir
):
    result_df = queries.url_verdicts(spark, sample_dir)
    assert_tables_equal(result_df, run_reference_sql(sample_dir, "url_verdicts"))
    assert "Exchange" not in get_physical_plan(
        result_df
    ) and "html" not in get_physical_plan(result_df)
