import re
from collections import Counter
from random import Random

import pytest

from pitchframe.llm.url_rules import (
    index_rules,
    apply_url_rules,
    build_pattern_rules,
    build_site_rules,
)
from tests.llm.corpus import row_multiset, with_conflicting_columns

# All hosts and URLs in this module are synthetic.
SITES = [
    ("allow", "test", "/"),
    ("block", "Shop.test", "/en/1"),
    ("block", "shop.test", "/a+b/"),
    ("allow", "a.shop.test", None),
    ("allow", "tie.test", "/x"),
    ("block", "tie.test", "/x"),
    ("block", "example", "/DE/"),
    ("block", None, "/"),
]
PATTERNS = [
    ("block", "^bets^"),
    ("allow", "/en/*.html^"),
    ("block", "ad*ner"),
    ("block", "?ID="),
    ("allow", None),
]
EDGE_CASE_URLS = [
    None,
    None,
    "",
    "shop.test/en/1",
    "://",
    "x://shop.test",
    "x:///en/1",
    "x://É.test/\n",
    "a://b://c.test/",
]


def make_rules(spark, sites=SITES, patterns=PATTERNS):
    return build_site_rules(
        spark.createDataFrame(sites, "action string, host string, path string")
    ).union(
        build_pattern_rules(
            spark.createDataFrame(patterns, "action string, pattern string")
        )
    )


def make_pages(spark, urls):
    return with_conflicting_columns(
        spark.createDataFrame(
            [(url, "old") for url in urls], "url string, Verdict string"
        )
    )


def lower(value):
    return value.encode().lower().decode()


def brute_force(url):
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = lower(host), slash + path
    site_matches = [
        (action, lower(site) + (prefix or ""))
        for action, site, prefix in SITES
        if site
        and f".{host}".endswith(f".{lower(site)}")
        and path.startswith(prefix or "")
    ]
    wildcards = {"*": ".*", "^": "(?:(?<![a-z0-9])|(?![a-z0-9]))"}
    pattern_matches = [
        (action, pattern)
        for action, pattern in PATTERNS
        if pattern
        and re.search(
            "".join(wildcards.get(c, re.escape(c)) for c in lower(pattern)),
            lower(url or ""),
        )
    ]
    site, pattern = (
        max(matches, key=lambda rule: (len(rule[1]), rule), default=(None, None))
        for matches in (site_matches, pattern_matches)
    )
    return url, host, path, site[1], site[0] or pattern[0] or "allow", pattern[1]


def test_indexed_rules_match_brute_force(spark):
    rng = Random(6)
    hosts = [
        "shop.test",
        "A.SHOP.test",
        "myshop.test",
        "shopxtest",
        "tie.test",
        "my-bets.example",
        "alphabets.example",
    ]
    paths = [
        "",
        "/",
        "/en/1",
        "/en/17.html",
        "/en/2.htmlx",
        "/a+b/",
        "/aab/",
        "/x",
        "/DE/",
        "/de/",
        "/badbanners",
    ]
    suffixes = ["", "?id=1", "#/en/1", "?to=x://shop.test/en/1", ":80/"]
    urls = [
        f"http://{rng.choice(hosts)}{rng.choice(paths)}{rng.choice(suffixes)}"
        for _ in range(900)
    ]
    urls += [*EDGE_CASE_URLS, "http://x.example/" + "ad" * 50_000]
    verdicts_df = apply_url_rules(make_pages(spark, urls), make_rules(spark))
    assert row_multiset(
        verdicts_df, "url", "host", "path", "rule", "verdict", "pattern"
    ) == Counter(map(brute_force, urls))


def test_rule_is_indexed_by_its_rarest_complete_token(spark):
    pages_df = make_pages(
        spark,
        ["x://shop.test/en/", "x://shop.test/a", "x://other.test/en/", "x://test/en/"],
    )
    token_by_rule = dict(
        index_rules(make_rules(spark), pages_df).select("rule", "token").collect()
    )
    expected = {
        "shop.test/en/1": "shop",
        "shop.test/a+b/": "b",
        "/en/*.html^": "html",
        "ad*ner": "",
        "?ID=": "id",
    }
    assert expected.items() <= token_by_rule.items()


def test_empty_rules_use_default_and_empty_pages_return_no_rows(spark):
    verdicts_df = apply_url_rules(
        make_pages(spark, ["x://test/", None]),
        make_rules(spark, [], []),
        default="block",
    )
    assert row_multiset(verdicts_df, "rule", "verdict") == {(None, "block"): 2}
    assert apply_url_rules(make_pages(spark, []), make_rules(spark)).collect() == []


def test_rejects_unknown_action(spark):
    with pytest.raises(ValueError, match="action"):
        apply_url_rules(
            make_pages(spark, []), make_rules(spark, [("deny", "test", "/")])
        )
