"""Test URL rules against handwritten cases, and alias blocking against a graph search."""

import random
from collections import Counter

from ordersieve.llm import queries
from ordersieve.llm.aliases import infer_redirects, extract_html_aliases
from ordersieve.llm.url_filter import RULES_SCHEMA, apply_url_rules
from ordersieve.sources.inputs import input_path
from tests.llm.corpus import assert_extra_columns_preserved, collect_row_counts, table

EDGE_SCHEMA = "source string, target string"


def run_url_filter(spark, urls, edges=(), rules=queries.URL_RULES):
    pages_df = table(spark, [(url,) for url in urls], "url string")
    return apply_url_rules(
        pages_df, table(spark, rules, RULES_SCHEMA), table(spark, edges, EDGE_SCHEMA)
    )


def test_longest_matching_rule_takes_precedence(spark):
    long_host = "a." * 20_000 + "net"
    cases = [
        (
            "http://W.Example.NET/en/A?x=/#y",
            "w.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        (
            "ftp://example.com/de/?u=a://org/fr/",
            "example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        ("http://example.com/de", "example.com", "/de", None, "allow"),
        ("://org/fr/\n1", "org", "/fr/\n1", "org/fr/", "allow"),
        ("http://É.internet/", "É.internet", "/", None, "allow"),
        ("http://a.net?next=/", "a.net", "", None, "block"),
        ("http://me@a.net.:80/x", "me@a.net.:80", "/x", None, "block"),
        ("http://tie.example/", "tie.example", "/", "tie.example/", "allow"),
        (f"http://{long_host}/", long_host, "/", "net/", "block"),
        ("example.net/de/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ] * 2
    edge_case_rules = [
        ("block", "tie.example", "/"),
        ("allow", "TIE.example", "/"),
        ("block", None, "/"),
    ]
    edge_case_rules += [(None, "internet", "/"), ("block", "", None)]
    result = run_url_filter(
        spark, [case[0] for case in cases], rules=[*queries.URL_RULES, *edge_case_rules]
    )
    assert collect_row_counts(
        result, "url", "host", "path", "rule", "verdict"
    ) == Counter(cases)
    assert_extra_columns_preserved(result, "rule")


def test_blocks_propagate_to_aliases_but_stop_at_allowed_urls(strained_spark):
    rng = random.Random(1)
    blocked = [f"http://spam.net/{i}" for i in range(8)]
    allowed = [f"http://example.net/en/{i}" for i in range(20)]
    unmatched = [f"http://site.example/{i}" for i in range(200)]
    edges = [
        tuple(rng.sample(blocked + allowed + unmatched[:120], 2)) for _ in range(90)
    ]
    edges += zip(unmatched[120:160], [*unmatched[121:160], blocked[0]], strict=True)
    edges += [(url, allowed[0]) for url in (blocked[1], *unmatched[160:])]

    reachable = set(blocked)
    undirected_edges = edges + [edge[::-1] for edge in edges]
    while (
        frontier := {b for a, b in undirected_edges if a in reachable}
        - reachable
        - set(allowed)
    ):
        reachable |= frontier
    crawled = blocked[2:] + allowed + unmatched[::2]
    variant_edges = [(a.replace("http:", "https:"), f"{b}#top") for a, b in edges]
    degenerate_edges = [
        (None, blocked[0]),
        (unmatched[-2], None),
        (unmatched[-2], unmatched[-2]),
        *variant_edges[:5],
    ]
    result = run_url_filter(strained_spark, crawled, variant_edges + degenerate_edges)
    assert collect_row_counts(result, "url", "verdict") == Counter(
        (url, "block" if url in reachable else "allow") for url in crawled
    )
    assert unmatched[120] in reachable and unmatched[-2] not in reachable


def test_extracts_aliases_from_html(spark):
    targets = {
        "<LINK href='../c?a=1&amp;b=2' REL='alternate Canonical'>": "http://h.example/c?a=1&b=2",
        '<base href="//cdn.example/x/"><link rel=canonical href=y>': "http://cdn.example/x/y",
        """<meta http-equiv="Refresh" content="0; URL='/moved'">""": "http://h.example/moved",
        "x" * 2_000_000
        + '<link rel="canonical" href="/late"/>': "http://h.example/late",
        '<meta http-equiv="refresh" content="30">': None,
        '<!-- <link rel="canonical" href="/no"> -->': None,
        """<script>s = '<link rel="canonical" href="/no">'</script>""": None,
        '<link rel="canonical" href="http://[broken"><link rel="canonical">': None,
        None: None,
    }
    rows = [("http://h.example/a/b", html) for html in targets] + [
        (None, next(iter(targets)))
    ]
    aliases_df = extract_html_aliases(table(spark, rows, "url string, html string"))
    assert collect_row_counts(aliases_df, "target") == Counter(
        (target,) for target in targets.values() if target
    )


def test_inferred_redirects_target_normalized_url(spark):
    targets = {
        "https://WWW.a.example/x/?utm_source=feed#top": "https://a.example/x",
        "http://m.a.example/x?gclid=1&page=2": "http://a.example/x?page=2",
        "http://a.example/index.html": "http://a.example",
    }
    urls = [*targets, "http://m.example/x?to=http://www.b.example", "no url", None]
    redirects_df = infer_redirects(table(spark, [(url,) for url in urls], "url string"))
    assert dict(redirects_df.collect()) == targets


def test_block_propagates_through_canonical_link_and_inferred_redirect(spark, folder):
    rows = [
        (
            1,
            "http://www.mirror.example/a",
            '<link rel="canonical" href="//spam.net/a">',
        ),
        (2, "https://m.mirror.example/a?utm_source=feed", None),
        (3, "https://m.mirror.example/b", ""),
    ]
    pages_df = table(spark, rows, "page_id long, url string, html string")
    pages_df.write.parquet(input_path(folder, "pages"))
    assert collect_row_counts(
        queries.url_verdicts(spark, folder), "page_id", "verdict", "blocked_alias"
    ) == {
        (1, "block", "https://spam.net/a"): 1,
        (2, "block", "https://spam.net/a"): 1,
        (3, "allow", None): 1,
    }


def test_url_verdicts_query_matches_reference(spark, small_tables):
    result = queries.url_verdicts(spark, small_tables).collect()
    assert len(result) == queries.read_table(spark, small_tables, "pages").count()
    for row in result:
        matching_rules = [
            (host + path, action)
            for action, host, path in queries.URL_RULES
            if f".{row.host}".endswith(f".{host}") and row.path.startswith(path)
        ]
        longest_match = max(
            matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")
        )
        assert (row.rule, row.verdict) == longest_match


def test_empty_tables(spark):
    assert run_url_filter(spark, [], rules=[]).collect() == []
