"""All URLs and pages in this module are synthetic test data."""

from manyfit.llm.plans import URL_RULES
from manyfit.llm.url_filter import UrlRule, filter_urls, create_rules_df
from tests.llm.corpus import table

SCHEMA = "page_id long, url string, html string"


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://WWW.Example.com/en/a?b=/c#d": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "http://a.b.example.com/en/": (
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://notexample.com/en/x": ("notexample.com", "/en/x", "com/", "allow"),
        "http://example.com?next=/en/": ("example.com", "", None, "allow"),
        "x://É.example.net/fr/://\n": (
            "É.example.net",
            "/fr/://\n",
            "net/fr/",
            "block",
        ),
        "http://example.net:80/fr/": ("example.net:80", "/fr/", None, "allow"),
        "http://tie.test/": ("tie.test", "/", "tie.test/", "allow"),
        "example.net/fr/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rules = create_rules_df(
        spark,
        [
            *URL_RULES,
            UrlRule("block", "tie.test"),
            UrlRule("allow", "TIE.test"),
            UrlRule(None, "test"),
        ],
    )
    pages = table(spark, [(None, url, None) for url in [*expected] * 2], SCHEMA)
    rows = filter_urls(pages, rules, keep=["url", "rule"]).collect()
    assert (
        len(rows) == 2 * len(expected)
        and {row.url: tuple(row)[1:5] for row in rows} == expected
    )


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark):
    blocked = "http://example.net/fr/1"
    canonical = '<link rel="canonical" href="{}">'.format
    pages = {
        "http://example.org/mirror": (canonical(blocked), "block"),
        "https://example.org/mirror?utm_source=x#top": ("", "block"),
        "http://example.org/a/b": (
            "<p>" * 50_000 + "<LINK HREF='../mirror' REL=canonical>",
            "block",
        ),
        "http://example.org/old": (
            '<meta http-equiv="refresh" content="0; URL=/a/b">',
            "block",
        ),
        "http://short.test/x": (None, "block"),
        "http://example.org/query?a=1&b=2": ("", "block"),
        "http://example.net/es/2": (
            canonical("//example.org/query?a=1&amp;b=2"),
            "block",
        ),
        "http://www.example.com/en/copy": (canonical(blocked), "allow"),
        "http://example.org/comment": (
            f"<!-- {canonical(blocked)} --><script>{canonical(blocked)}</script>",
            "allow",
        ),
        "http://example.org/style": (
            f'<link rel="stylesheet" href="{blocked}"><a href="{blocked}">',
            "allow",
        ),
        "http://example.org/loop": (
            canonical("/loop") + canonical("http://[broken"),
            "allow",
        ),
        None: (canonical(blocked), "allow"),
    }
    redirects = [
        ("http://short.test/x", "http://hop.test/"),
        ("http://hop.test", "http://example.org/old"),
        (None, blocked),
    ]
    rows = filter_urls(
        table(spark, [(1, url, html) for url, (html, _) in pages.items()], SCHEMA),
        create_rules_df(spark, URL_RULES),
        spark.createDataFrame(redirects, "url string, target string"),
        keep=["url"],
    ).collect()
    assert {row.url: row.verdict for row in rows} == {
        url: verdict for url, (_, verdict) in pages.items()
    }
    assert {row.url: row.blocked_alias for row in rows}[
        "http://short.test/x"
    ] == blocked


def test_empty_pages_and_rules_return_no_rows(spark):
    assert (
        filter_urls(table(spark, [], SCHEMA), create_rules_df(spark, [])).count() == 0
    )
