"""All sites and pages in these tests are synthetic."""

import re
from urllib.parse import urljoin

import pyarrow.parquet as pq
from pyspark.sql.functions import col, lit

from mailtide.llm import urls
from mailtide.llm.url_filter import (
    RULE_SCHEMA,
    STANDARD_RULES,
    apply_url_rules,
    run_url_verdicts,
    apply_standard_rules,
)
from mailtide.operators.shapes import literal_table
from mailtide.storage.scratch import materialize
from tests.llm import corpora
from tests.support import assert_rows_equal, get_physical_plan, collect_rows

PAGES_SCHEMA = "page_id long, url string, html string"


def brute_force(page_id, url, rules=STANDARD_RULES):
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = [
        (domain + prefix, action)
        for action, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return (
        page_id,
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")),
        None,
    )


def make_canonical_html(target):
    return f'<html><head><link rel="canonical" href="{target}"></head>'


def test_url_resolution_matches_urljoin(spark):
    base_url = "https://a.test/x/y/page?q=1"
    references = [
        "http://b.test/z",
        "//b.test",
        "/z?k",
        "z",
        "../z#f",
        "./",
        "..",
        "../../../z",
        "?p=2",
        "#top",
    ]
    df = literal_table(
        spark,
        [(reference,) for reference in [*references, "mailto:x"]],
        "reference string",
    )
    resolved = collect_rows(
        df.select(urls.resolve_url(lit(base_url), col("reference")))
    )
    assert resolved == [
        *[(urljoin(base_url, reference),) for reference in references],
        (None,),
    ]


def test_extracts_only_canonical_links_and_meta_refreshes_outside_comments_and_scripts(
    spark,
):
    html = f"""<!-- {make_canonical_html("/old")} --><script>'{make_canonical_html("/code")}'</script><link rel=icon href=/icon>
        <LINK HREF='/a?x=1&amp;y=2' REL=Canonical><meta http-equiv="refresh" content="30">
        <meta content="0; URL='/b'" http-equiv=Refresh>{"<p>long</p>" * 100_000}<!-- {make_canonical_html("/open")}"""
    df = literal_table(spark, [(html,), (None,)], "html string")
    assert collect_rows(df.select(urls.extract_alias_targets(col("html")))) == [
        (["/a?x=1&y=2", "/b"],),
        (None,),
    ]


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark):
    rules = [
        ("block", "bad.test", "/"),
        ("allow", "good.test", "/"),
        ("block", "good.test", "/"),
        ("block", None, "/"),
    ]
    cases = [
        ("https://bad.test/1", None, "block", None),
        (
            "https://mirror.test/1",
            make_canonical_html("http://BAD.test/1#top"),
            "block",
            "bad.test/",
        ),
        (
            "https://mirror.test/2",
            '<meta http-equiv="refresh" content="0;url=1">',
            "block",
            "bad.test/",
        ),
        ("https://short.test", "", "block", "bad.test/"),
        (
            "https://mirror.test/3",
            make_canonical_html("https://www.bad.test/never-crawled"),
            "block",
            "bad.test/",
        ),
        (
            "https://good.test/4",
            make_canonical_html("https://bad.test/4"),
            "allow",
            None,
        ),
        (
            "https://mirror.test/4",
            make_canonical_html("https://bad.test/4"),
            "allow",
            None,
        ),
        (
            "https://bad.test/4",
            make_canonical_html("https://good.test/4"),
            "block",
            None,
        ),
        ("https://mirror.test/1?other", make_canonical_html("?other"), "allow", None),
        (None, make_canonical_html("https://bad.test/1"), "allow", None),
    ]
    pages = materialize(
        literal_table(spark, [(0, url, html) for url, html, *_ in cases], PAGES_SCHEMA)
    )
    redirects = literal_table(
        spark,
        [("http://short.test/", "https://mirror.test/2")] * 2,
        "url string, target string",
    )
    result = apply_url_rules(
        corpora.with_conflicting_columns(pages, "host"),
        literal_table(spark, rules, RULE_SCHEMA),
        redirects,
    )
    assert_rows_equal(result.select("url", "html", "verdict", "blocked_via"), cases)
    assert "Python" not in get_physical_plan(result)
    corpora.assert_conflicting_columns_preserved(result)


def test_applies_longest_matching_rule_to_edge_case_urls(spark, as_if_large):
    edge_cases = [
        None,
        "",
        "example.org/es/",
        "://",
        "http://org",
        "http://org/",
        "http://xorg/",
        "HTTP://A.EXAMPLE.ORG/es/x",
    ]
    edge_cases += [
        "http://example.org/en/12?a",
        "http://notexample.org/es/",
        "http://İ.com/DE/",
        "http://a.com:80/de/",
    ]
    edge_cases += ["x?u=http://a.com/de/\n#/", *["https://a.com/fr/"] * 9]
    pages = literal_table(
        spark, [(None, url, None) for url in edge_cases], PAGES_SCHEMA
    )
    assert_rows_equal(
        apply_standard_rules(pages), [brute_force(None, url) for url in edge_cases]
    )


def test_host_with_many_rules_uses_lookup_instead_of_linear_scan(spark, as_if_large):
    rules = [
        ("block" if n % 3 else "allow", "İ.test", f"/😀{n}") for n in range(1, 500)
    ] + [("block", "test", "")]
    url_rows = [(n, f"https://www.İ.test/😀{n * 37}") for n in range(200)] + [
        (200, "https://İ.test")
    ]
    pages = materialize(
        literal_table(spark, [(*row, None) for row in url_rows], PAGES_SCHEMA)
    )
    result = apply_url_rules(pages, literal_table(spark, rules * 2, RULE_SCHEMA))
    assert "StartsWith" not in get_physical_plan(result)
    assert_rows_equal(
        result.drop("url", "html"), [brute_force(*row, rules) for row in url_rows]
    )


def test_empty_input_returns_no_rows(spark):
    assert apply_url_rules(
        materialize(literal_table(spark, [], PAGES_SCHEMA)),
        literal_table(spark, [], RULE_SCHEMA),
    ).isEmpty()


def test_sample_matches_brute_force(spark, data_root):
    pages = pq.read_table(data_root / "sf0.01" / "pages.parquet").to_pylist()
    expected = [brute_force(page["page_id"], page["url"]) for page in pages]
    assert_rows_equal(run_url_verdicts(spark, str(data_root / "sf0.01")), expected)
