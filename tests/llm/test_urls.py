from functools import partial

from caretrail.llm.urls import filter_urls, url_host, url_path, url_section
from tests.llm.support import collect_by_id, run_with_conflicting_columns
from tests.support.compare import collect_sorted_rows
from tests.support.frames import evaluate, make_df

RULES = [
    ("bad.test", "", "block"),
    ("bad.test", "/fine/", "allow"),
    ("good.test", "/", "allow"),
]


def make_pages_df(spark, rows):
    return make_df(spark, "url string, html string", rows)


def make_rules_df(spark, rows):
    return make_df(spark, "host string, path string, verdict string", rows)


def make_canonical_link_html(url):
    return f'<head><link rel="canonical" href="{url}"></head>'


def test_extracts_url_host_path_and_section(spark):
    expected = {
        "HTTP://User@WWW.Étoile.Test:80/A/b/c?x=/y#z": (
            "user@www.Étoile.test:80",
            "/A/b/c",
            "/A",
        ),
        "a://b?next=http://c/d": ("b", "", ""),
        "://#/x": ("", "", ""),
        "example.test/path": ("", "", ""),
        None: ("", "", ""),
    }
    for i, extract in enumerate((url_host, url_path, url_section)):
        assert evaluate(spark, extract, "string", expected) == {
            url: parts[i] for url, parts in expected.items()
        }


def test_longest_matching_rule_applies_and_allow_breaks_ties(spark):
    rules = [*RULES, *RULES, ("A.TIE.test", "/", "block"), ("tie.test", "/xy", "allow")]
    rules += [(None, "/", "block"), ("test", "/", None), ("any.test", None, "block")]
    expected = {
        "http://bad.test": ("bad.test", "block"),
        "http://deep.sub.BAD.test/fine": ("bad.test", "block"),
        "http://sub.bad.test/fine/1": ("bad.test/fine/", "allow"),
        "http://notbad.test/": (None, "allow"),
        "http://bad.test.example/": (None, "allow"),
        "http://good.test": (None, "allow"),
        "http://a.tie.test/xyz": ("tie.test/xy", "allow"),
        "http://a.tie.test/XYZ": ("a.tie.test/", "block"),
        "http://any.test?q": ("any.test", "block"),
    }
    pages = make_pages_df(spark, [(url, None) for url in expected]).drop("html")
    assert (
        collect_by_id(
            filter_urls(pages, make_rules_df(spark, rules)), "rule", "verdict"
        )
        == expected
    )


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark):
    blocked_url = "http://bad.test/x?a=1&b=2"
    alias_pages = [
        (
            "http://one.test/a/b",
            make_canonical_link_html("http://bad.test/x?a=1&amp;b=2"),
        ),
        ("http://one.test/a/c", "<LINK HREF=b REL=canonical>"),
        ("https://ONE.test/a/c?utm_source=feed#top", ""),
        (
            "http://two.test/",
            "<meta http-equiv='refresh' content='0; URL=//one.test/a/c'>",
        ),
        ("http://hop.test/0", None),
    ]
    allowed_pages = [
        ("http://good.test/copy", make_canonical_link_html(blocked_url)),
        ("http://three.test/", f"<!-- {make_canonical_link_html(blocked_url)} -->"),
        (
            "http://three.test/js",
            f"<script>'{make_canonical_link_html(blocked_url)}'</script>",
        ),
        (
            "http://four.test/",
            f'<link rel="stylesheet" href="{blocked_url}"><a href="{blocked_url}">x</a>',
        ),
        ("http://one.test/a/c?page=2", make_canonical_link_html("http://five.test/")),
    ]
    hops = [(f"http://hop.test/{n}", f"/{n + 1}") for n in range(200)]
    redirects = make_df(
        spark,
        "url string, target string",
        [*hops, ("http://hop.test/200", blocked_url)],
    )
    pages = make_pages_df(spark, alias_pages + allowed_pages)
    result = filter_urls(pages, make_rules_df(spark, RULES), redirects)
    assert collect_by_id(result, "verdict", "blocked_by") == {
        **{url: ("block", blocked_url) for url, _ in alias_pages},
        **{url: ("allow", None) for url, _ in allowed_pages},
    }


def test_handles_edge_case_rows(spark):
    blocked_link = make_canonical_link_html("http://bad.test/")
    rows = [
        (None, blocked_link),
        (None, None),
        ("", blocked_link),
        ("http://a.test", make_canonical_link_html("//[")),
    ]
    rows += [("http://b.test", "<p>text <link <meta " * 100_000 + blocked_link)] * 2
    added_columns = ["host", "path", "rule", "verdict", "alias_class", "blocked_by"]
    operator = partial(filter_urls, rules=make_rules_df(spark, RULES))
    assert collect_sorted_rows(
        run_with_conflicting_columns(
            operator, make_pages_df(spark, rows), added_columns
        ),
        "host",
        "verdict",
    ) == [
        *[("", "allow")] * 3,
        *[("a.test", "allow"), ("b.test", "block"), ("b.test", "block")],
    ]


def test_handles_empty_inputs(spark):
    assert (
        filter_urls(make_pages_df(spark, []), make_rules_df(spark, RULES)).count() == 0
    )
    without_rules = filter_urls(
        make_pages_df(spark, [("http://bad.test/", "")]), make_rules_df(spark, [])
    )
    assert collect_sorted_rows(without_rules, "rule", "verdict") == [(None, "allow")]
