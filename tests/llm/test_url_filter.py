"""Tests for URL filtering. All URLs are synthetic."""

from pyspark.sql.functions import coalesce, col, lit, when

from catalogkit.llm import queries
from catalogkit.llm.queries import URL_RULES
from catalogkit.llm.queries_sql import URL_VERDICTS_SQL
from catalogkit.llm.url_filter import filter_urls, is_low_quality, path_shape
from tests.comparison import assert_matches_sql
from tests.llm.corpora import sort_rows, generate_text, with_clashing_columns


def run_url_filter(spark, rows, rules=()):
    pages_df = with_clashing_columns(
        spark.createDataFrame(rows, "page_id bigint, url string, label boolean")
    )
    return filter_urls(pages_df, col("label"), rules).collect()


def test_parses_edge_case_urls_and_applies_rules(spark):
    deep_path = "/a" * 5_000
    expected = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "http://EXAMPLE.com/en/X?a=/b": (
            "example.com",
            "/en/X",
            "example.com/en/",
            "block",
        ),
        "://a.www.example.com/en/#x": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "x://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "x://É.net/es/\n?u=http://b.com/": ("É.net", "/es/\n", "net/es/", "block"),
        "x://net/ES/": ("net", "/ES/", None, "allow"),
        "x://a.net:80/es/": ("a.net:80", "/es/", None, "allow"),
        "x://a.net?/es/": ("a.net", "", None, "allow"),
        f"x://a.org{deep_path}": ("a.org", deep_path, None, "allow"),
    }
    urls = [*expected, *expected]
    actual = run_url_filter(spark, [(None, url, None) for url in urls], URL_RULES)
    assert sort_rows(row[:5] for row in actual) == sort_rows(
        (None, *expected[url]) for url in urls
    )


def test_blocks_low_quality_templates_and_merges_similar_branches(
    spark, like_a_cluster
):
    labelled = [
        *(
            (f"a.org/{section}/story/{n}", n % 10 == 0)
            for section in ("news", "sport", "arts")
            for n in range(30)
        ),
        *(
            (f"a.org/{section}/tag/{generate_text(n, 3)}", True)
            for section in ("news", "sport", "arts")
            for n in range(10)
        ),
        *((f"b.org/news/tag/{n}", False) for n in range(20)),
        *((f"spam.org/{n}", True) for n in range(20)),
        ("small.org/1", True),
    ]
    expected = {
        "a.org/travel/tag/new": ("block", "/*/tag/*"),
        "a.org/travel/story/77": ("allow", "/*/story/*"),
        "b.org/news/tag/77": ("allow", "/*/*/*"),
        "spam.org/77": ("block", "/*"),
        "small.org/2": ("allow", "/*"),
        "unseen.org": ("allow", "/"),
    }
    unlabelled = [(url, None) for url in expected]
    rows = [
        (n, f"https://{url}", label)
        for n, (url, label) in enumerate(labelled + unlabelled)
    ]
    actual = {
        row.host + row.path: (row.verdict, row.template)
        for row in run_url_filter(spark, rows)
    }
    assert {url: actual[url] for url in expected} == expected


def test_deep_paths_do_not_mask_low_quality_branches_or_overcount_labels(spark):
    deep_path, deep_template = "/x" * 300, "/*" * 300
    labelled = [
        *(
            (f"a.org{deep_path}/{kind}/{n}", kind == "tag")
            for kind in ("story", "tag")
            for n in range(20)
        ),
        (f"b.org{deep_path}/1", True),
        *((f"c.org/{n}", False) for n in range(10)),
        *((f"c.org/{n}/{n}/{n}", True) for n in range(90)),
    ]
    expected = {
        f"a.org{deep_path}/tag/77": ("block", f"{deep_template}/tag/*"),
        f"a.org{deep_path}/story/77": ("allow", f"{deep_template}/story/*"),
        f"a.org{deep_path}/other/77": ("allow", f"{deep_template}/*/*"),
        f"b.org{deep_path}/2": ("allow", f"{deep_template}/*"),
        "c.org/777": ("allow", "/*"),
        "c.org/777/7/7": ("block", "/*/*/*"),
    }
    rows = [
        (n, f"https://{url}", label)
        for n, (url, label) in enumerate(labelled + [(url, None) for url in expected])
    ]
    actual = {
        row.host + row.path: (row.verdict, row.template)
        for row in run_url_filter(spark, rows)
    }
    assert {url: actual[url] for url in expected} == expected


def test_variable_segments_become_wildcards(spark):
    path = lit("/2024/page-17.html//3f2b8c1e-0a4d-4e7b-9c55-1d2e3f4a5b6c/decade/more/*")
    assert (
        spark.range(1).select(path_shape(path)).first()[0]
        == "{n}/page-{n}.html/{id}/decade/more/%2A"
    )


def test_quality_label_uses_only_visible_text(spark):
    text = generate_text(0, 100)
    pages = [
        f"<script>{'$' * 500}</script><p>{text}",
        f"<p>{text.replace(' ', '$$$ ')}",
        f"<a href='{text}'>x",
        None,
    ]
    labels_df = spark.createDataFrame(
        [(page,) for page in pages], "html string"
    ).select(is_low_quality("html"))
    assert [label for (label,) in labels_df.collect()] == [False, True, True, None]


def test_rule_verdicts_match_reference_sql(spark, corpus_dir):
    verdict = when(col("rule").isNotNull(), col("verdict")).alias("verdict")
    actual_df = queries.url_filter(spark, corpus_dir)
    assert actual_df.filter(
        ~coalesce(col("verdict").isin("allow", "block"), lit(False))
    ).isEmpty()
    assert_matches_sql(
        actual_df.select("page_id", "host", "path", "rule", verdict),
        URL_VERDICTS_SQL,
        corpus_dir,
    )


def test_empty_input_returns_no_verdicts(spark):
    assert run_url_filter(spark, [], URL_RULES) == []
