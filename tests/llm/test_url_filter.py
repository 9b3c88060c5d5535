from __future__ import annotations

import re
from urllib.parse import urljoin

from pyspark.sql.functions import lit

from epipanel.llm.tables import read_table
from epipanel.llm.url_filter import (
    DEFAULT_RULES,
    RULE_COLUMNS,
    alias_links,
    classify_urls,
    url_verdicts,
)
from epipanel.llm.urls import canonical_url
from epipanel.operators.frames import local_frame
from tests.support import get_physical_plan, values

# All test URLs are synthetic.


def by_rule(url):
    """Return the expected host, path, matching rule and verdict for a URL with no aliases."""
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].lower(), match[2]) if match else ("", "")
    matching_rules = [
        (len(domain + path_prefix), domain + path_prefix, action)
        for action, domain, path_prefix in DEFAULT_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    return host, path, *max(matching_rules, default=(0, None, "allow"))[1:]


def run_url_filter(spark, urls, redirects=(), rules=DEFAULT_RULES):
    pages_df = local_frame(spark, enumerate(urls), "n int, url string").withColumn(
        "rule", lit(0)
    )
    redirects = local_frame(spark, redirects, "url string, target string")
    rows = classify_urls(
        pages_df, local_frame(spark, rules, RULE_COLUMNS), redirects
    ).collect()
    return sorted(rows, key=lambda row: row.n)


def test_longest_matching_rule_takes_precedence(spark):
    urls = [
        None,
        "",
        "example.org/es/",
        "x://",
        "http://example.org",
        "http://notexample.org/es/",
    ]
    urls += [
        "HTTP://A.Example.ORG/en/12?u=http://b/",
        "http://example.org/en/2",
        "a://com/de/#",
    ]
    urls += [
        "http://x.com/DE/",
        "http://x.com/de",
        "http://x.com?/de/",
        "http://x.com/fr/",
    ] * 2
    actual = [
        (row.host, row.path, row.rule, row.verdict)
        for row in run_url_filter(spark, urls)
    ]
    assert actual == list(map(by_rule, urls))


def test_block_propagates_to_aliases_unless_one_is_explicitly_allowed(spark):
    redirects = [
        ("http://short.example/a", "http://hop.example/"),
        ("https://www.hop.example", "http://example.com/de/1"),
        ("http://example.com/de/1", "http://mirror.example/"),
        ("http://both.example/", "http://example.com/de/2"),
        ("http://both.example/", "http://example.com/fr/2"),
        ("http://alone.example/", None),
    ]
    verdicts = {
        "http://short.example/a?utm_source=feed": "block",
        "http://mirror.example/#top": "block",
        "http://both.example/": "allow",
        "http://example.com/de/2": "block",
        "http://example.com/fr/2": "allow",
        "http://alone.example/": "allow",
        "http://tie.example/": "allow",
    }
    rules = [
        *DEFAULT_RULES,
        ("block", "tie.example", None),
        ("allow", "TIE.example", ""),
    ]
    assert {
        row.url: row.verdict
        for row in run_url_filter(spark, verdicts, redirects, rules)
    } == verdicts


def test_empty_pages_and_rules_return_no_rows(spark):
    assert run_url_filter(spark, [], rules=[]) == []


def test_alias_links_are_extracted_and_resolved_against_base_url(spark):
    base_url = "https://a.example/b/c/d?q=1#f"
    links = ["//o.example/x", "/x", "x?y=1&z", "../x", "./", "..", "?p=2", "#g"]
    links += ["http://o.example/"]
    pages = [
        (base_url, f"<LINK href='{link.replace('&', '&amp;')}' rel=canonical>")
        for link in links
    ]
    pages += [
        ("http://a.example", '<meta content="0; URL=next" http-equiv="Refresh">'),
        (
            base_url,
            '<!-- <link rel="canonical" href="/old"> --><link rel="icon" href="/i">',
        ),
        (base_url, None),
    ]
    aliases_df = alias_links(spark.createDataFrame(pages, "url string, html string"))
    expected = [*(urljoin(base_url, link) for link in links), "http://a.example/next"]
    assert values(aliases_df, "target") == sorted(expected)


def test_block_propagates_through_any_canonical_or_refresh_tag(spark):
    link_tag = '<link rel="canonical" href="{}">'
    refresh_tag = '<meta http-equiv="refresh" content="{}">'
    blocked_urls = [f"http://example.com/de/{n}" for n in range(3)]
    pages = {
        "http://a.example/": link_tag.format("/a") + link_tag.format(blocked_urls[0]),
        "http://b.example/": refresh_tag.format("30")
        + refresh_tag.format(f"0; url={blocked_urls[1]}"),
        "http://c.example/": refresh_tag.format("9; url=/c")
        + refresh_tag.format(f"0; url={blocked_urls[2]}"),
    }
    aliases_df = alias_links(
        spark.createDataFrame(list(pages.items()), "url string, html string")
    )
    assert values(aliases_df, "target") == [
        "http://a.example/a",
        "http://c.example/c",
        *blocked_urls,
    ]
    assert [
        row.verdict for row in run_url_filter(spark, pages, aliases_df.collect())
    ] == ["block"] * 3


def test_canonical_url_normalizes_url_variants(spark):
    expected = {
        "HTTPS://WWW.A.example:443/x/../Y?b=2&utm_medium=m&a=1#top": "a.example/Y?a=1&b=2",
        "http://a.example": "a.example/",
        "http://a.example:8080/.hidden?": "a.example:8080/.hidden",
        "no address": None,
    }
    urls_df = spark.createDataFrame(list(expected), "string")
    assert (
        values(
            urls_df.withColumn("form", canonical_url(urls_df.value)), "form", by="value"
        )
        == expected
    )


def test_sample_pages_are_classified_without_python_udfs(spark, sample_dir):
    urls = values(read_table(spark, sample_dir, "pages"), "url", by="page_id")
    result_df = url_verdicts(spark, sample_dir)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))
    actual = values(result_df, "host", "path", "rule", "verdict", by="page_id")
    assert actual == {page_id: by_rule(url) for page_id, url in urls.items()}
