"""Test the digest-based rule index against a brute-force match of every rule on every URL."""

import itertools
import random
import re

import pytest

from monthwise.llm.url_filter import RuleIndex, url_verdicts
from tests.llm.support import assert_matches_sql_spec, sorted_row_reprs, table
from tests.support import physical_plan

HOSTS = [
    ".".join(labels)
    for count in (1, 2, 3)
    for labels in itertools.product(["a", "ba", "é"], repeat=count)
]
PATHS = ["", "/", "/x", "/x/", "/xy", "/X", "/é/1"]
RULES = [
    (host, path, random.Random(host + path).choice(["allow", "block"]))
    for host, path in random.Random(0).sample(list(itertools.product(HOSTS, PATHS)), 70)
]
URLS = [
    *(
        f"http://{prefix}{host}{path}"
        for prefix in ("", "WWW.")
        for host in HOSTS
        for path in PATHS
    ),
    *[
        None,
        "",
        "a/x",
        "://",
        "http://A?/x",
        "x://ba#/x",
        "http://É/x",
        "http://a./x",
        "http://a:80/x?u=b://a/",
    ]
    * 2,
    "http://" + "a." * 50_000 + "a/x" + "\ny" * 50_000,
]


def judged(url):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    matches = [
        rule
        for rule in RULES
        if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
    ]
    longest = max(
        matches, key=lambda rule: (len(rule[0] + rule[1]), len(rule[0])), default=None
    )
    return (
        url,
        host,
        path,
        longest and longest[0] + longest[1],
        longest[2] if longest else "unlisted",
    )


def build_rule_index(spark, rules, path, **options):
    return RuleIndex.write(
        table(spark, rules, "host string, path string, verdict string"),
        str(path),
        **options,
    )


@pytest.mark.parametrize("key_bits", [64, 3])
def test_selects_longest_matching_rule_despite_hash_collisions(
    spark, hot_groups, tmp_path, key_bits
):
    index = build_rule_index(spark, RULES, tmp_path, key_bits=key_bits)
    verdicts_df = index.judge(table(spark, zip(URLS), "url string"), default="unlisted")
    rows = verdicts_df.select("url", "host", "path", "rule", "verdict").collect()
    assert len(index.shards) > 1 and sorted_row_reprs(rows) == sorted_row_reprs(
        map(judged, URLS)
    )
    assert "Exchange" not in physical_plan(verdicts_df)


def test_handles_conflicting_and_malformed_rules(spark, tmp_path):
    rules = [
        ("A", None, "allow"),
        ("a", "", "block"),
        ("b", "x", "block"),
        (None, "/", "block"),
        ("c", "/", None),
    ]
    pages_df = table(
        spark, zip(["h://a", "h://b/x", "h://bx", "h:///", "h://c/"]), "url string"
    )
    verdicts = (
        build_rule_index(spark, rules, tmp_path)
        .judge(pages_df)
        .select("rule", "verdict")
        .collect()
    )
    assert verdicts == [("a", "block"), ("b/x", "block"), *[(None, "allow")] * 3]


def test_empty_tables(spark, tmp_path):
    index = build_rule_index(spark, [], tmp_path)
    pages_df = table(spark, [["h://a/"]], "url string")
    assert index.judge(pages_df).select("rule", "verdict").collect() == [
        (None, "allow")
    ]
    assert index.judge(table(spark, [], "url string")).collect() == []


def test_job_matches_sql_spec(spark, medium_dir):
    assert_matches_sql_spec(
        url_verdicts(spark, medium_dir).collect(), medium_dir, "url_verdicts"
    )
