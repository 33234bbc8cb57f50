import pytest
from pyspark.sql.functions import expr

from epitally.llm.queries import URL_RULES
from epitally.llm.urls import UrlFilter, UrlRule
from tests.llm.corpus import uses_python_udf, with_conflicting_columns
from tests.support import assert_same_rows


def make_pages_df(spark, urls):
    return with_conflicting_columns(
        spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    )


def test_longest_matching_rule_wins_with_blocklist_as_fallback(spark):
    long_path = "/" + "x" * 200_000
    cases = {
        "https://A.Example.ORG/es/1?x#y": (
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://com/de/": ("com", "/de/", "com/de/", "block"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        "http://É.com/DE/\nx": ("É.com", "/DE/\nx", None, "allow"),
        "https://me@WWW.bad.net:443//a/?utm_source=x&q=1&p=2#top": (
            "me@www.bad.net:443",
            "//a/",
            None,
            "block",
        ),
        "http://bad.net/a/index.html?p=2&q=1": (
            "bad.net",
            "/a/index.html",
            None,
            "block",
        ),
        "http://bad.net/a?p=3&q=1": ("bad.net", "/a", None, "allow"),
        f"http://bad.net{long_path}": ("bad.net", long_path, None, "block"),
        "bad.net/a": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    blocklist = ["http://bad.net/a?p=2&q=1"] * 2 + [
        "http://example.org/en/2",
        f"ftp://bad.net{long_path}/",
        "",
        None,
    ]
    verdicts_df = UrlFilter(make_pages_df(spark, blocklist), URL_RULES).verdicts(
        make_pages_df(spark, cases).union(make_pages_df(spark, cases))
    )
    expected = [(n, *outcome) for n, outcome in enumerate(cases.values())]
    assert_same_rows(
        verdicts_df.select("page_id", "host", "path", "rule", "verdict"), expected * 2
    )


@pytest.mark.parametrize(
    ("max_filter_bytes", "false_hits"), [(1 << 20, range(100)), (64, [18_000])]
)
def test_exact_join_removes_false_positives_for_any_filter_size(
    spark, max_filter_bytes, false_hits
):
    pages_df = spark.range(20_000).selectExpr(
        "id AS page_id", "'http://h.example/' || id AS url"
    )
    verdicts_df = UrlFilter(
        pages_df.filter("page_id < 2000"), max_filter_bytes=max_filter_bytes
    ).verdicts(pages_df)
    n_misclassified, n_false_positives = verdicts_df.select(
        expr("count_if((verdict = 'block') != (page_id < 2000))"),
        expr("count_if(possible_hit AND NOT listed)"),
    ).first()
    assert (
        n_misclassified == 0
        and n_false_positives in false_hits
        and not uses_python_udf(verdicts_df)
    )


def test_block_rule_wins_ties_and_allowed_rows_preserve_columns(spark):
    pages_df = make_pages_df(spark, ["http://a.example/1", "http://b.example/1"])
    allowed_df = UrlFilter(
        make_pages_df(spark, []),
        [UrlRule("allow", "a.example"), UrlRule("block", "a.example")],
    ).allowed(pages_df)
    assert_same_rows(allowed_df, pages_df.filter("page_id = 1"))


def test_empty_input_returns_no_rows(spark):
    assert (
        UrlFilter(make_pages_df(spark, [])).verdicts(make_pages_df(spark, [])).collect()
        == []
    )
