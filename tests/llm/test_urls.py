"""Test URL rules against a pure Python reference, and block propagation through synthetic redirects."""

import re

import pyarrow as pa
import pytest

from mailsieve.llm import queries
from mailsieve.llm.urls import ALLOW, BLOCK, UrlRule, apply_url_rules
from tests.llm.corpus import uses_python_workers, table, write_corpus
from tests.support.compare import assert_same_rows
from tests.support.tables import read_rows

EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/1",
    "HTTP://Example.ORG/es/?a=/#b",
    "http://example.org",
    "http://example.org?x=http://a.com/de/",
    "http://example.org:80/es/",
    "http://notexample.org/es/",
    "http://a.b.example.org/en/10",
    "http://example.org/EN/1",
    "http://com/de/",
    "http://İ.com/de",
    "://.org/\nnext",
    "x?y://a.com/fr/#/de/",
    "http://a.com/de/" + "long/" * 50_000,
]


def pages(rows):
    return table(rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def canonical_link_html(target: str) -> str:
    return f'<head><link rel="canonical" href="{target}"></head>'


def meta_refresh_html(target: str) -> str:
    return f"<META content=\"0; URL='{target}'\" HTTP-EQUIV=Refresh>"


def test_longest_matching_rule_takes_precedence(spark, sample_dir, tmp_path):
    rows = [(row.page_id, row.url, row.html) for row in read_rows(sample_dir, "pages")]
    rows += [(-n, url, None) for n, url in enumerate(EDGE_CASE_URLS, start=1)] + [
        (None, "http://a.com/de/", "")
    ] * 2
    expected = []
    for page_id, url, _ in rows:
        host, path = re.match(
            r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
        ).groups()
        host = host.encode().lower().decode()
        matching_rules = [
            r
            for r in queries.URL_RULES
            if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
        ]
        rule = max(matching_rules, key=lambda r: len(r.name), default=None)
        expected.append(
            (page_id, host, path, rule and rule.name, rule and rule.verdict)
        )

    verdicts_df = queries.url_verdicts(spark, write_corpus(tmp_path, pages=pages(rows)))

    assert not uses_python_workers(verdicts_df)
    assert_same_rows(
        [(*row[:4], row.rule and row.verdict) for row in verdicts_df.collect()],
        expected,
    )


def check_aliases(spark):
    rules = [
        UrlRule(BLOCK, "bad.test"),
        UrlRule(ALLOW, "good.test"),
        UrlRule(BLOCK, "Good.test"),
    ]
    cases = [
        ("http://bad.test/a", canonical_link_html("http://target.test/"), BLOCK),
        ("https://www.target.test", None, BLOCK),
        (
            "http://one.test/x",
            meta_refresh_html("http://two.test/dir/y?utm_source=feed&amp;id=1"),
            BLOCK,
        ),
        ("http://two.test/dir/y?id=1#top", canonical_link_html("../z"), BLOCK),
        (
            "http://two.test:80/z/",
            canonical_link_html("//bad.test/never-crawled"),
            BLOCK,
        ),
        ("http://two.test/dir/y?id=2", canonical_link_html("?id=3"), ALLOW),
        ("http://two.test", canonical_link_html("z"), BLOCK),
        ("http://good.test/mirror", canonical_link_html("http://bad.test/b"), ALLOW),
        ("http://beyond.test/", canonical_link_html("http://good.test/mirror"), BLOCK),
        ("http://loop.test/1", meta_refresh_html("/2"), ALLOW),
        (
            "http://loop.test/2",
            meta_refresh_html("/1") + canonical_link_html("#self"),
            ALLOW,
        ),
        (
            "http://quoted.test/",
            f"<!-- {canonical_link_html('http://bad.test/')} --><script>{meta_refresh_html('//bad.test/')}",
            ALLOW,
        ),
        (
            "http://styled.test/",
            '<link rel="stylesheet" href="http://bad.test/s.css">',
            ALLOW,
        ),
        ("http://short.test/301", "", BLOCK),
        (None, canonical_link_html("http://bad.test/a"), ALLOW),
        ("no host", None, ALLOW),
        *(
            (f"http://farm.test/{n}", canonical_link_html("http://one.test/x"), BLOCK)
            for n in range(100)
        ),
    ]
    pages_df = spark.createDataFrame(
        pages([(n, url, html) for n, (url, html, _) in enumerate(cases)])
    )
    redirects_df = spark.createDataFrame(
        [("http://short.test/301", "http://one.test/x"), (None, None)],
        ["url", "target"],
    )
    verdicts_df = apply_url_rules(pages_df, rules, redirects_df).select(
        "page_id", "verdict", "blocked_by"
    )
    expected = [
        (n, verdict, "bad.test/" if verdict == BLOCK else None)
        for n, (*_, verdict) in enumerate(cases)
    ]
    assert_same_rows(verdicts_df, expected)


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark):
    check_aliases(spark)


def test_blocks_propagate_to_aliases_without_broadcast_joins(
    spark, nothing_fits_in_a_broadcast
):
    check_aliases(spark)


@pytest.mark.parametrize(
    "rule",
    [("maybe", "a.test"), (BLOCK, ""), (BLOCK, "a.test/x"), (ALLOW, "a.test", "x")],
)
def test_rejects_invalid_rules(rule):
    with pytest.raises(ValueError):
        UrlRule(*rule)
