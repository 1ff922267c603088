"""Tests for URL parsing, site rules and association rule mining. All URLs are synthetic."""

import random
from collections import Counter
from itertools import combinations, product

import pytest

from quotelake.llm.queries import SITE_RULES
from quotelake.llm.url_rules import (
    MiningConfig,
    filter_urls,
    label_by_topic,
    mine_rules,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    assert_scalable_native_plan,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows

LABELLED_URLS_SCHEMA = "url string, unwanted boolean"


def pages(spark, urls):
    return create_df(spark, "page_id bigint, url string", list(enumerate(urls)))


def brute_force_rules(baskets, labels, config):
    total_counts = Counter()
    unwanted_counts = Counter()
    for basket, label in zip(baskets, labels):
        itemsets = [
            frozenset(subset)
            for size in range(len(basket))
            for subset in combinations(basket, size + 1)
        ]
        total_counts.update(itemsets)
        unwanted_counts.update(itemsets * label)
    min_count = max(config.min_count, config.min_support * sum(labels))
    frequent = {
        tokens: (count, count / total_counts[tokens])
        for tokens, count in unwanted_counts.items()
        if count >= min_count
    }
    confident = [
        tokens
        for tokens, (_support, confidence) in frequent.items()
        if confidence >= config.min_confidence
    ]
    return {
        tokens: frequent[tokens]
        for tokens in confident
        if not any(other < tokens for other in confident)
    }


def index_rules_by_host_tokens(rules_df):
    return {
        frozenset(token.removeprefix("host:") for token in rule.tokens): (
            rule.support,
            rule.confidence,
        )
        for rule in rules_df.collect()
    }


@pytest.fixture(scope="module")
def no_rules(spark):
    return mine_rules(create_df(spark, LABELLED_URLS_SCHEMA, []))


def test_longest_matching_site_rule_takes_precedence(spark, no_rules):
    cases = [
        (
            "http://A.Example.NET/en/x?q=/de/",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("x://net/#a://b", "net", "/", "net/", "block"),
        ("http://example.net?x/", "example.net", "", None, "allow"),
        ("http://example.net:80/", "example.net:80", "/", None, "allow"),
        (
            "http://É.example.com/de/\n1",
            "É.example.com",
            "/de/\n1",
            "example.com/de/",
            "block",
        ),
        (
            "https://a.org/fr/" + "x" * 500_000,
            "a.org",
            "/fr/" + "x" * 500_000,
            "org/fr/",
            "allow",
        ),
        ("example.net/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    verdicts_df = filter_urls(
        with_conflicting_columns(pages(spark, [case[0] for case in cases]), "host"),
        no_rules,
        SITE_RULES,
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            verdicts_df.select("page_id", "url", "host", "path", "rule", "verdict")
        )
    ] == cases
    assert_conflicting_columns_preserved(verdicts_df)
    assert_scalable_native_plan(verdicts_df)


def test_mined_rules_are_minimal_high_confidence_itemsets(spark):
    rng = random.Random(0)
    config = MiningConfig(min_support=0.05, min_confidence=0.8)
    baskets = [
        frozenset(rng.sample(["free", "win", "news", "cash", "now", "big", "spin"], 3))
        for _ in range(500)
    ]
    labels = [
        ({"free", "win"} <= basket or "spin" in basket) != (rng.random() < 0.03)
        for basket in baskets
    ]
    urls = [f"http://{'-'.join(basket)}/{n}" for n, basket in enumerate(baskets)]

    expected = brute_force_rules(baskets, labels, config)
    assert set(expected) == {frozenset({"free", "win"}), frozenset({"spin"})}

    rules_df = mine_rules(
        create_df(
            spark,
            LABELLED_URLS_SCHEMA,
            [*zip(urls, labels), ("http://news/", None), (None, False)],
        ),
        config,
    )
    assert index_rules_by_host_tokens(rules_df) == expected

    unseen_urls = [
        "http://win.big.FREE.io/",
        "http://free.io/win",
        "http://spin.example.org/fr/",
        "http://spin.io/",
    ]
    verdicts_df = filter_urls(pages(spark, unseen_urls), rules_df, SITE_RULES).select(
        "page_id", "verdict"
    )
    assert collect_sorted_rows(verdicts_df) == list(
        enumerate(["block", "allow", "allow", "block"])
    )


def test_mines_all_rules_when_urls_exceed_fp_growth_basket_limit(spark):
    rng = random.Random(1)
    config = MiningConfig(min_support=0.05, min_confidence=0.95, max_basket=2)
    host_parts = ["free-gratis", "win", "cash", "news", "now", "big", "top", "hot"]
    hosts = ["-".join(rng.sample(host_parts, rng.randint(1, 6))) for _ in range(400)]
    baskets = [frozenset(host.split("-")) for host in hosts]
    labels = [{"free", "win", "cash"} <= basket for basket in baskets]

    expected = brute_force_rules(baskets, labels, config)
    assert {
        frozenset({"free", "win", "cash"}),
        frozenset({"gratis", "win", "cash"}),
    } <= set(expected)
    labelled_df = create_df(
        spark,
        LABELLED_URLS_SCHEMA,
        [(f"http://{host}/", label) for host, label in zip(hosts, labels)],
    )
    assert index_rules_by_host_tokens(mine_rules(labelled_df, config)) == expected


@pytest.mark.parametrize("is_shared", [False, True])
def test_duplicate_long_urls_avoid_combinatorial_explosion(spark, is_shared):
    path = "/".join(map("".join, product("abcdefgh", repeat=5)))
    pages_df = pages(
        spark,
        [
            f"http://casino.example.io/{path}",
            f"http://bakery.example.io/{path * is_shared}",
        ]
        * 20,
    )
    verdicts_df = (
        filter_urls(pages_df, mine_rules(label_by_topic(pages_df)))
        .groupBy("host", "verdict")
        .count()
    )
    assert collect_sorted_rows(verdicts_df) == [
        ("bakery.example.io", "allow", 20),
        ("casino.example.io", "block", 20),
    ]


def test_empty_input_returns_no_rows(spark, no_rules):
    assert no_rules.count() == filter_urls(pages(spark, []), no_rules).count() == 0
