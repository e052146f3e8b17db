"""Tests for URL classification against a brute-force reference. All sites are fictional."""

import random
import re

import pytest

from dewlake.llm.url_filter import build_url_list, classify_urls
from tests.helpers import assert_same_rows
from tests.llm.corpus import assert_input_columns_preserved, with_conflicting_columns

RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
]
RESULT_COLUMNS = ("url", "host", "path", "rule", "listed", "verdict")


def make_url_list(spark, entries, **storage):
    return build_url_list(
        spark.createDataFrame(entries, "host string, path string, verdict string"),
        **storage,
    )


def make_pages_df(spark, urls):
    return spark.createDataFrame(list(zip(urls)), "url string").coalesce(2)


@pytest.fixture(scope="module")
def rules(spark):
    return make_url_list(spark, RULES)


def find_longest_match(entries, host, path):
    matches = [
        (h + p, len(h), v)
        for h, p, v in entries
        if f".{host}".endswith(f".{h}") and path.startswith(p)
    ]
    return max(
        matches, key=lambda match: (len(match[0]), *match[1:]), default=(None, 0, None)
    )[::2]


@pytest.mark.parametrize(
    "storage",
    [{}, {"digest_bits": 4, "shard_bytes": 1000}],
    ids=["whole", "colliding in shards"],
)
def test_longest_match_takes_precedence_despite_hash_collisions(spark, rules, storage):
    rng = random.Random(0)

    def random_host(max_labels):
        return ".".join(
            [
                *rng.choices(["a", "ba", "é", "example"], k=rng.randint(1, max_labels)),
                rng.choice(["org", "net"]),
            ]
        )

    def random_path():
        return "".join(rng.choices(["/", "/es", "/en/1"], k=rng.randint(0, 3)))

    entries = [
        (random_host(3), random_path(), rng.choice(["block", "block", "allow"]))
        for _ in range(120)
    ]
    urls = [
        f"https://{random_host(4)}{random_path()}{rng.choice(['', '?a=/es/', '#/'])}"
        for _ in range(600)
    ]
    expected = []
    for url in urls:
        parts = re.search("://([^/?#]*)([^?#]*)", url).groups()
        (rule, rule_verdict), (list_entry, list_verdict) = find_longest_match(
            RULES, *parts
        ), find_longest_match(entries, *parts)
        expected.append(
            (url, *parts, rule, list_entry, rule_verdict or list_verdict or "allow")
        )
    classified_df = classify_urls(
        make_pages_df(spark, urls), make_url_list(spark, entries, **storage), rules
    )
    assert_same_rows(classified_df.select(*RESULT_COLUMNS), expected)


def test_handles_edge_case_urls_and_entries(spark, rules):
    entries = [("BAD.net", None, None), ("bad.net", "", "allow"), ("x.net", "ads", "")]
    entries += [(None, "/", "block"), ("", "", None)]
    long_host = "a." * 100_000 + "bad.net"
    expected = [
        (None, "", "", None, None, "allow"),
        (None, "", "", None, None, "allow"),
        ("bad.net/a", "", "", None, None, "allow"),
        ("http:///a", "", "/a", None, None, "allow"),
        ("HTTP://É.Example.ORG/EN/1", "É.example.org", "/EN/1", "org/", None, "allow"),
        ("http://example.org?/es/", "example.org", "", None, None, "allow"),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, None, "allow"),
        ("http://me@bad.net.:80", "me@bad.net.:80", "", None, "bad.net", "block"),
        (
            "http://notbad.net/http://bad.net",
            "notbad.net",
            "/http://bad.net",
            None,
            None,
            "allow",
        ),
        ("://x.net/ads\n1", "x.net", "/ads\n1", None, "x.net/ads", "block"),
        (f"http://{long_host}/", long_host, "/", None, "bad.net", "block"),
    ]
    pages_df = with_conflicting_columns(
        make_pages_df(spark, [row[0] for row in expected])
    )
    classified_df = classify_urls(
        pages_df.selectExpr("*", "1 AS host", "2 AS verdict"),
        make_url_list(spark, entries),
        rules,
    )
    assert_same_rows(classified_df.select(*RESULT_COLUMNS), expected)
    assert_input_columns_preserved(classified_df)


def test_empty_list_allows_urls_and_oversized_list_raises(spark, rules):
    empty_list = make_url_list(spark, [])
    assert (
        classify_urls(make_pages_df(spark, ["http://a.org/"]), empty_list, empty_list)
        .first()
        .verdict
        == "allow"
    )
    assert classify_urls(make_pages_df(spark, []), empty_list, rules).collect() == []
    with pytest.raises(ValueError, match="max_bytes"):
        make_url_list(spark, RULES, max_bytes=10)
