"""Tests for URL rule matching against brute force, and rule propagation through aliases. All sites are fictional."""

from __future__ import annotations

import re
from urllib.parse import urljoin

import pytest
from pyspark.sql import functions as F

from reelforge.errors import JobError
from reelforge.llm import jobs
from reelforge.llm.url_filter import RULES_SCHEMA, apply_url_rules
from reelforge.llm.urls import extract_declared_aliases
from reelforge.runtime import local_table
from tests.llm.support import read_table_rows, with_clashing_columns
from tests.support import assert_rows

PAGES_SCHEMA = "page_id long, url string, html string"


def get_expected_rule_match(page_id: int, url: str | None) -> tuple:
    url_match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (url_match[1].encode().lower().decode(), url_match[2])
        if url_match
        else ("", "")
    )
    matching_rules = [
        (domain + prefix, action)
        for action, domain, prefix in jobs.URL_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return (
        page_id,
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")),
    )


def build_canonical_link_html(target: str) -> str:
    return f'<head><LINK href="{target}" rel=canonical></head>'


def test_longest_matching_rule_applies_to_edge_case_urls(spark, either_plan):
    urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "http://org",
        "http://org/",
        "HTTP://Ä.Example.ORG/es/x?y#z",
    ]
    urls += [
        "http://badexample.org/es/",
        "http://example.org/ES/",
        "http://example.org/en/12",
        "x://com/de/\n",
    ]
    urls += [
        "http://a.com?/de/",
        "http://a.net/go?to=http://a.com/de/",
        "http://" + "a." * 5000 + "com/fr/",
    ]
    rows = [(page_id, url, "<link " * 5000) for page_id, url in enumerate(urls)] + [
        (None, urls[6], None)
    ] * 2
    verdicts_df = apply_url_rules(
        with_clashing_columns(local_table(spark, rows, PAGES_SCHEMA)),
        local_table(spark, jobs.URL_RULES, RULES_SCHEMA),
    )
    assert_rows(
        verdicts_df.select(verdicts_df.columns[:5]),
        [get_expected_rule_match(page_id, url) for page_id, url, _ in rows],
    )


def test_filter_job_matches_brute_force(spark, sample_dir):
    verdicts_df = jobs.filter_urls(spark, sample_dir)
    expected = [
        get_expected_rule_match(page["page_id"], page["url"])
        for page in read_table_rows(sample_dir, "pages")
    ]
    assert_rows(verdicts_df.select(verdicts_df.columns[:5]), expected)


def test_block_rules_propagate_through_aliases_unless_explicitly_allowed(
    spark, either_plan
):
    rules = [
        ("block", "Spam.test", "/"),
        ("allow", "good.test", None),
        ("block", "tie.test", "/"),
        ("allow", "tie.test", "/"),
    ]
    pages = [
        (
            1,
            "http://mirror.test/a",
            build_canonical_link_html("https://spam.test/never-fetched"),
        ),
        (
            2,
            "http://hop.test/",
            '<meta http-equiv="Refresh" content="0; URL=//www.mirror.test/a/?utm_source=x">',
        ),
        (3, "http://short.test/x", None),
        (4, "http://spam.test/b", build_canonical_link_html("http://good.test/home")),
        (5, "http://good.test/home", ""),
        (
            6,
            "http://friend.test/",
            build_canonical_link_html("http://good.test/home#top"),
        ),
        (
            7,
            "http://quiet.test/",
            f"<!-- {build_canonical_link_html('http://spam.test/')} --><a href='http://spam.test/'>",
        ),
        (8, "http://tie.test/", None),
        *[
            (
                100 + i,
                f"http://farm{i}.test/",
                build_canonical_link_html("http://spam.test/hub"),
            )
            for i in range(30)
        ],
    ]
    redirects_df = local_table(
        spark,
        [("http://short.test/x", "https://hop.test"), (None, "x")],
        "url string, target string",
    )
    verdicts_df = apply_url_rules(
        local_table(spark, pages, PAGES_SCHEMA),
        local_table(spark, rules, RULES_SCHEMA),
        redirects_df,
    )
    expected = [
        (page_id, None, "block", "spam.test/")
        for page_id in (1, 2, 3, *range(100, 130))
    ] + [
        (4, "spam.test/", "block", None),
        (5, "good.test", "allow", None),
        (6, None, "allow", "good.test"),
        (7, None, "allow", None),
        (8, "tie.test/", "allow", None),
    ]
    assert_rows(
        verdicts_df.select("page_id", "rule", "verdict", "alias_rule"), expected
    )


def test_relative_target_resolution_matches_urljoin(spark):
    hrefs = [
        "c",
        "./c/",
        "../c",
        "../../../c?x=../y",
        "/c",
        "//b.test/c",
        "?q=1",
        "https://b.test",
        "..",
        ".",
    ]
    cases = [
        (base, href)
        for base in ("http://a.test/x/y/z.html?p=1", "https://a.test")
        for href in hrefs
    ]
    pages_df = local_table(
        spark,
        [
            (page_id, base, build_canonical_link_html(href))
            for page_id, (base, href) in enumerate(cases)
        ],
        PAGES_SCHEMA,
    )
    aliases_df = pages_df.select(
        "page_id", extract_declared_aliases(F.col("url"), F.col("html"))
    )
    assert_rows(
        aliases_df,
        [
            (page_id, [urljoin(base, href)])
            for page_id, (base, href) in enumerate(cases)
        ],
    )


def test_handles_empty_inputs_and_rejects_unknown_actions(spark):
    pages_df = local_table(spark, [(1, "http://a.org/", None)], PAGES_SCHEMA)
    assert apply_url_rules(
        pages_df.limit(0), local_table(spark, jobs.URL_RULES, RULES_SCHEMA)
    ).isEmpty()
    assert (
        apply_url_rules(pages_df, local_table(spark, [], RULES_SCHEMA)).first().verdict
        == "allow"
    )
    with pytest.raises(JobError, match="action"):
        apply_url_rules(
            pages_df, local_table(spark, [("deny", "org", "/")], RULES_SCHEMA)
        )


def test_filter_job_follows_chains_in_redirects_table(spark, tmp_path):
    pages = [(1, "http://mirror.test/a", None), (2, "http://mirror.test/b", None)]
    redirects = [
        ("http://mirror.test/a", "http://short.test/x"),
        ("http://short.test/x", "http://example.org/es/a"),
    ]
    local_table(spark, pages, PAGES_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    local_table(spark, redirects, "url string, target string").write.parquet(
        str(tmp_path / "redirects.parquet")
    )
    assert_rows(
        jobs.filter_urls(spark, str(tmp_path)).select("page_id", "verdict"),
        [(1, "block"), (2, "allow")],
    )
