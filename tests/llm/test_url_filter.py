"""Tests the Bloom filter and join against brute-force rule matching. All URLs are synthetic."""

import random
import re
import time
from itertools import product
from posixpath import normpath

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotwatch.llm import blocked_bloom, url_filter, urls
from lotwatch.llm.blocked_bloom import BloomFilterSize
from lotwatch.llm.tables import PAGES
from lotwatch.sources.tables import STRING, Table
from tests.compare import assert_rows
from tests.conftest import AT_SCALE_SETTINGS, configured
from tests.llm.corpus import with_colliding_columns
from tests.rows import make_df

RULES = Table("rules", dict(host=STRING, path=STRING, verdict=STRING))

URL_VARIANTS = {
    "a.example/x/y": [
        "HTTPS://me:pw@WWW.A.Example.:443/x//./z/../y/#top",
        "http://a.example/%78/%79?utm_source=feed&&gclid=1",
        "ftp://a.example:/../x/y?",
    ],
    "a.example/X%2F~%zz%?a=%C3%A9&b=2": [
        "http://a.example/X%2f%7E%zz%?b=2&a=%c3%a9#c=3"
    ],
    "a.example:8080/": ["http://a.example:8080", "http://a.example:8080#/x"],
    "É.example/?utm=1": ["http://É.Example?utm=1"],
    None: [None, "", "a.example/x", "file:///x"],
}

EDGE_CASE_URLS = [
    *(
        None,
        "",
        "net/",
        "://",
        "http://net",
        "http://NET/",
        "http://a.net:80/",
        "http://anet/",
    ),
    *(
        "http://a.net?/x",
        "http://a.net#/x",
        "x?to=http://a.net/http://b.org/",
        "http://a\n.net/\n",
    ),
    *(
        "http://ÄB.net/é",
        "http://a.net/" + "x" * 200_000,
        "http://" + "a." * 20_000 + "net/",
    ),
    "http://trap.example" + "/again" * 100_000,
]


def reference_verdict(url, rules, blocked_urls):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    matching_rules = [
        (len(rule_host + path_prefix), len(rule_host), verdict, rule_host + path_prefix)
        for rule_host, path_prefix, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
    ]
    *_, verdict, rule = max(
        matching_rules, default=("block" if url in blocked_urls else "allow", None)
    )
    return host, path, rule, verdict


def compile_rules(spark, rules, blocked_urls, size=BloomFilterSize()):
    rules_df = make_df(
        spark, RULES, *(dict(zip(RULES.columns, rule)) for rule in rules)
    )
    return url_filter.compile_url_list(
        rules_df, make_pages_df(spark, blocked_urls), size
    )


def make_pages_df(spark, page_urls):
    rows = (
        dict(page_id=page_id, url=url, html="body")
        for page_id, url in enumerate(page_urls)
    )
    return make_df(spark, PAGES, *rows).coalesce(2)


def test_url_variants_normalize_to_same_canonical_url(spark):
    expected = [
        (url, canonical)
        for canonical, variants in URL_VARIANTS.items()
        for url in variants
    ]
    pages_df = make_pages_df(spark, (url for url, _ in expected))
    assert_rows(pages_df.select("url", urls.canonical_url(pages_df.url)), expected)


def test_dot_segment_resolution_matches_normpath(spark):
    templates = (
        segments
        for depth in range(8)
        for segments in product(["{}", "..", "."], repeat=depth)
    )
    paths = ["/" + "/".join(segments).format(*"gfedcba") for segments in templates]
    pages_df = make_pages_df(spark, (f"http://a.example{path}" for path in paths))
    expected = [
        (page_id, f"a.example{normpath(path)}") for page_id, path in enumerate(paths)
    ]
    assert_rows(pages_df.select("page_id", urls.canonical_url(pages_df.url)), expected)


def test_crawler_trap_with_many_parent_segments_resolves_within_time_limit(spark):
    pages_df = make_pages_df(
        spark, ["http://trap.example" + "/again" * 100_000 + "/.." * 99_998]
    )
    start_time = time.monotonic()
    assert (
        pages_df.select(urls.canonical_url(pages_df.url)).first()[0]
        == "trap.example/again/again"
    )
    assert time.monotonic() - start_time < 30


def test_bloom_filter_error_rates_and_size_limit(spark):
    hashes_df = spark.range(60_000).select(F.xxhash64("id"))
    members, non_members = np.split(hashes_df.toArrow().column(0).to_numpy(), [10_000])
    keys_df = spark.range(10_000).select(F.xxhash64("id"))
    bloom_filter = blocked_bloom.build_filter(keys_df, BloomFilterSize().blocks(10_000))
    assert (
        bloom_filter.shape == (313, 8)
        and blocked_bloom.might_contain(bloom_filter, members).all()
    )
    assert 0 < blocked_bloom.might_contain(bloom_filter, non_members).mean() < 0.003
    assert BloomFilterSize(max_bytes=640).blocks(10**12) == 10


@pytest.mark.parametrize(
    "size, settings",
    [(BloomFilterSize(), {}), (BloomFilterSize(max_bytes=64), AT_SCALE_SETTINGS)],
    ids=["roomy filter", "overfull filter at scale"],
)
def test_verdicts_match_brute_force(spark, size, settings):
    rng = random.Random(5)

    def random_host():
        return ".".join(
            [*rng.choices("abc", k=rng.randint(0, 3)), rng.choice(["net", "org"])]
        )

    def random_path(min_length):
        return "/" + "".join(rng.choices("abB/", k=rng.randint(min_length, 4)))

    rules = [
        (random_host(), random_path(2), rng.choice(["allow", "block"]))
        for _ in range(400)
    ]
    rules += [("net", "/", "block"), ("c.org", "", "allow"), ("c.org", "", "block")]
    blocked_urls = [f"http://listed.example/{i}" for i in range(0, 900, 3)]
    page_urls = [
        f"http://{random_host()}{random_path(0)}" for _ in range(500)
    ] + EDGE_CASE_URLS
    page_urls += [f"http://listed.example/{i}" for i in range(100)] + blocked_urls[
        :1
    ] * 300
    invalid_rules = [
        (None, "/", "block"),
        ("", "", "block"),
        ("org", "/", None),
        ("org", "/", "Block"),
    ]
    raw_rules = [("C.ORG", None, "block"), *rules[:-1], *rules[:9], *invalid_rules]
    with configured(spark, settings):
        url_list = compile_rules(
            spark, raw_rules, [None, "", *(f"{url}/#x" for url in blocked_urls)], size
        )
        pages_df = with_colliding_columns(make_pages_df(spark, page_urls)).withColumn(
            "verdict", F.lit("own")
        )
        classified_df = url_filter.classify_urls(pages_df, url_list)
        expected = [
            (n, *reference_verdict(url, rules, blocked_urls))
            for n, url in enumerate(page_urls)
        ]
        assert_rows(
            classified_df.select("page_id", "host", "path", "rule", "verdict"), expected
        )
        allowed_ids = [row[0] for row in expected if row[-1] == "allow"]
        allowed_df = url_filter.drop_blocked(pages_df, url_list)
        assert_rows(allowed_df, pages_df.filter(pages_df.page_id.isin(allowed_ids)))


def test_pages_are_not_shuffled_when_matches_can_be_broadcast(spark, capsys):
    url_list = compile_rules(spark, [("net", "/", "block")], ["http://a.org/1"])
    url_filter.classify_urls(
        make_pages_df(spark, ["http://a.net/", "http://a.org/1"]), url_list
    ).explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out


def test_parse_rules_supports_common_blocklist_formats(spark):
    expected_rules = {
        "allow example.net/en/": ("example.net", "/en/", "allow"),
        "\ufeff block\tnet/  # all of it": ("net", "/", "block"),
        "0.0.0.0 ads.example": ("ads.example", "", "block"),
        "127.0.0.1\tÄ.example\r": ("Ä.example", "", "block"),
        "127.0.0.10/x": ("127.0.0.10", "/x", "block"),
        "*.spam.example": ("spam.example", "", "block"),
        "allowed.example": ("allowed.example", "", "block"),
    }
    malformed = [
        "allow",
        "allow ",
        "permit a.net",
        "a.net/?q=1",
        "a.*.net",
        "/path",
        "a.net b.net",
    ]
    malformed += ["http://a.net/x", "||a.net^"]
    lines = [*expected_rules, *malformed, None, "", "  ", "# note", " ! note"]
    lines_df = make_df(
        spark, Table("lines", dict(value=STRING)), *(dict(value=line) for line in lines)
    )
    rules = {row.line: row[:3] for row in url_filter.parse_rules(lines_df).collect()}
    assert {line: rule for line, rule in rules.items() if rule[0]} == expected_rules
    assert rules.keys() - expected_rules.keys() == set(malformed)


def test_empty_url_list_and_empty_input(spark):
    url_list = compile_rules(spark, [], [])
    assert url_filter.classify_urls(PAGES.empty(spark), url_list).collect() == []
    assert url_filter.drop_blocked(
        make_pages_df(spark, EDGE_CASE_URLS), url_list
    ).count() == len(EDGE_CASE_URLS)
