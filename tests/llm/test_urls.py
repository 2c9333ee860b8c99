"""All URLs and pages in this module are synthetic test data."""

import pytest

from marketlake.llm.queries import URL_RULES, url_verdicts
from marketlake.llm.urls import Rule, is_junk_page, classify_urls, normalise_path
from tests.llm.corpus import (
    sort_rows,
    get_executed_plan,
    read_stored_rows,
    with_colliding_columns,
)

PAGES_SCHEMA = "page_id bigint, url string, is_bad boolean"


def collect_url_results(spark, labels_by_url: dict, rules=()) -> dict:
    pages = spark.createDataFrame(
        [(page_id, *page) for page_id, page in enumerate(labels_by_url.items())],
        PAGES_SCHEMA,
    )
    return dict(zip(labels_by_url, sorted(classify_urls(pages, rules).collect())))


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    expected = {
        "https://WWW.Example.NET/en/A?x=/de/#y": (
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "https://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://a.net": ("a.net", "", None, "allow"),
        "http://a.net?next=http://b.net/": ("a.net", "", None, "allow"),
        "http://É.example.com/de/\n": (
            "É.example.com",
            "/de/\n",
            "example.com/de/",
            "block",
        ),
        "http://example.com/DE/": ("example.com", "/DE/", None, "allow"),
        "http://internet/": ("internet", "/", None, "allow"),
        "x://a.org/fr/1": ("a.org", "/fr/1", "org/fr/", "allow"),
        "a.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = collect_url_results(spark, dict.fromkeys(expected), URL_RULES)
    assert {url: tuple(row[1:5]) for url, row in rows.items()} == expected


def test_variable_segments_become_wildcards(spark):
    expected = {
        "/de//4033.html/": "/de/{n}.html",
        "/u/123e4567-e89b-12d3-a456-426614174000/0a1b2c3d4e5f6a7b": "/u/{id}/{id}",
        "/a/b/c/d/e": "/a/b/c/**",
        "/": "",
    }
    paths = spark.createDataFrame([(path,) for path in expected], "path string")
    assert dict(paths.select("path", normalise_path("path", 3)).collect()) == expected


def test_similar_paths_pool_labels_and_explicit_rule_takes_precedence(spark):
    languages = [first + second for first in "abcd" for second in "wxyz"]
    labels_by_url = {
        f"http://shop.test/{language}/tag/1": True for language in languages
    }
    labels_by_url |= {
        f"http://shop.test/{language}/item/{page}": False
        for language in languages
        for page in range(3)
    }
    unlabeled_urls = [
        "http://shop.test/new/tag/99",
        "http://shop.test/aw/item/7",
        "http://other.test/aw/tag/1",
        "http://shop.test/ax/tag/2",
    ]
    rows = collect_url_results(
        spark,
        labels_by_url | dict.fromkeys(unlabeled_urls),
        [Rule("allow", "shop.test", "/ax/")],
    )
    assert [(rows[url].template, rows[url].verdict) for url in unlabeled_urls] == [
        ("/*/tag/*", "block"),
        ("/*/item/*", "allow"),
        ("/*/*/*", "allow"),
        ("/*/tag/*", "allow"),
    ]
    assert rows[unlabeled_urls[0]].purity == pytest.approx(
        (16 + 4 * 17 / 66) / (16 + 4)
    )


def test_smoothing_prevents_blocking_host_with_few_bad_labels(spark):
    labels_by_url = {f"http://good.test/{page}": page % 10 == 0 for page in range(200)}
    labels_by_url |= {f"http://few.test/{page}": True for page in range(5)} | {
        f"http://many.test/{page}": True for page in range(20)
    }
    verdicts = {
        (row.host, row.verdict)
        for row in collect_url_results(spark, labels_by_url).values()
    }
    assert verdicts == {
        ("good.test", "allow"),
        ("few.test", "allow"),
        ("many.test", "block"),
    }


def test_junk_detection_uses_only_visible_text(spark):
    expected = {
        "<script>a&&b||!c</script><p>Plain words &amp; more</p>": False,
        "<p>buy$$$ now!!</p>": True,
        "<p>Best</p><p>CASINO in town</p>": True,
        "<a href='/casino'>Alphabets and spills</a>": False,
        "<br>": True,
        None: None,
    }
    pages = spark.createDataFrame([(html,) for html in expected], "html string")
    assert dict(pages.select("html", is_junk_page("html")).collect()) == expected


def test_handles_duplicates_null_ids_long_urls_tied_rules_and_extra_columns(spark):
    rows = [
        (1, "http://a.test/x", True),
        (1, "http://a.test/x", True),
        (None, "http://b.test" + "/1a" * 200_000, None),
    ]
    tied_rules = [Rule("allow", "a.test", "/"), Rule("block", "a.test", "/")]
    result = classify_urls(
        with_colliding_columns(spark.createDataFrame(rows, PAGES_SCHEMA)), tied_rules
    )
    assert sort_rows(result.select("page_id", "verdict")) == [
        (1, "block"),
        (1, "block"),
        (None, "allow"),
    ]


def test_empty_input_returns_no_verdicts(spark):
    assert collect_url_results(spark, {}) == {}


def test_classifies_all_generated_pages_without_python_udfs(spark, data_dir):
    result = url_verdicts(spark, f"{data_dir}/sf0.001")
    assert "Python" not in get_executed_plan(result)
    assert sort_rows(result.select("page_id")) == sort_rows(
        read_stored_rows(f"{data_dir}/sf0.001", "pages", "page_id")
    )
