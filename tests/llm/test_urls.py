"""Check URL rules against direct matching and brute-force mining. All URLs are synthetic."""

import random
import re
from collections import Counter
from itertools import combinations
from urllib.parse import urlsplit

import pytest

from playmeter.llm.urls import RuleMiningConfig, classify_urls, mine_block_rules
from playmeter.sources.inline import create_local_df
from tests.llm.corpus import to_multiset, get_physical_plan, add_conflicting_columns

LISTED_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def make_labelled_urls_df(spark, rows):
    return add_conflicting_columns(
        create_local_df(spark, rows, "url string, blocked boolean")
    )


def judged(spark, rows, mined_rules_df, listed_rules=LISTED_RULES):
    pages_df = add_conflicting_columns(
        create_local_df(spark, rows, "page_id long, url string")
    )
    return classify_urls(
        pages_df,
        create_local_df(
            spark, listed_rules, "host string, path string, verdict string"
        ),
        mined_rules_df,
    )


def generate_labelled_urls(seed: int, count: int) -> dict[str, bool]:
    """Generate URLs that are blocked only for token combinations: free with spins, or deals under /buy/."""
    rng, urls = random.Random(seed), {}
    for i in range(count):
        host = rng.sample(["free", "spins", "deals", "news", "town"], 2)
        directory = rng.choice(["buy", "read", "see"])
        is_blocked = (
            set(host) == {"free", "spins"} or "deals" in host and directory == "buy"
        )
        urls[f"http://{'-'.join(host)}.test/{directory}/{seed}x{i}"] = is_blocked
    return urls


def brute_force_rules(urls: dict[str, bool], config: RuleMiningConfig) -> list[tuple]:
    total_counts = Counter()
    blocked_counts = Counter()
    for url, is_blocked in urls.items():
        parts = zip(("host", "path", "query"), urlsplit(url)[1:4], strict=True)
        tokens = {
            f"{tag}:{word}"
            for tag, part in parts
            for word in re.findall("[a-z0-9]+", part)
        }
        itemsets = [
            frozenset(itemset)
            for size in range(config.max_tokens)
            for itemset in combinations(tokens, size + 1)
        ]
        total_counts.update(itemsets)
        blocked_counts.update(itemsets * is_blocked)
    min_count = max(config.min_count, config.min_support * len(urls))
    strong_rules = {
        rule
        for rule in blocked_counts
        if blocked_counts[rule] >= min_count
        and blocked_counts[rule] / total_counts[rule] >= config.min_confidence
    }
    minimal_rules = (
        rule for rule in strong_rules if not any(other < rule for other in strong_rules)
    )
    return sorted(
        (
            sorted(rule),
            blocked_counts[rule] / len(urls),
            blocked_counts[rule] / total_counts[rule],
        )
        for rule in minimal_rules
    )


def collect_mined_rules(
    spark, urls: dict[str, bool], config: RuleMiningConfig
) -> list[tuple]:
    rules_df = mine_block_rules(make_labelled_urls_df(spark, urls.items()), config)
    return sorted(
        (rule.tokens, rule.support, rule.confidence) for rule in rules_df.collect()
    )


@pytest.fixture(scope="module")
def mined(spark):
    edge_cases = [
        (None, True),
        ("http://unjudged.test", None),
        ("http://tied.test", True),
        ("http://tied.test", False),
    ]
    return mine_block_rules(
        make_labelled_urls_df(
            spark, [*generate_labelled_urls(1, 600).items(), *edge_cases]
        ),
        RuleMiningConfig(min_count=10),
    )


def test_mines_minimal_itemsets_meeting_support_and_confidence(mined):
    total_counts = Counter()
    blocked_counts = Counter()
    for url, is_blocked in generate_labelled_urls(1, 600).items():
        host, path = url.removeprefix("http://").split("/", 1)
        tokens = [f"host:{word}" for word in re.split("[-.]", host)] + [
            f"path:{word}" for word in path.split("/")
        ]
        itemsets = [
            frozenset(itemset)
            for size in (1, 2, 3)
            for itemset in combinations(tokens, size)
        ]
        total_counts.update(itemsets)
        blocked_counts.update(itemsets * is_blocked)
    strong_rules = {
        itemset
        for itemset in blocked_counts
        if blocked_counts[itemset] >= 10
        and blocked_counts[itemset] / total_counts[itemset] >= 0.9
    }
    minimal_rules = {
        itemset
        for itemset in strong_rules
        if not any(other < itemset for other in strong_rules)
    }
    assert {
        (frozenset(rule.tokens), rule.support, rule.confidence)
        for rule in mined.collect()
    } == {
        (
            itemset,
            blocked_counts[itemset] / 601,
            blocked_counts[itemset] / total_counts[itemset],
        )
        for itemset in minimal_rules
    }


def test_shared_tracking_params_do_not_mask_multi_token_rules(spark):
    query = "?utm_source=feed&utm_medium=mail&utm_campaign=spring&ref=x"
    sites = [
        ("free-spins", query, 100),
        ("news", query, 100),
        ("free-town", "", 300),
        ("spins-town", "", 300),
    ]
    urls = {
        f"http://{host}.test/{site_index}x{i}{suffix}": host == "free-spins"
        for site_index, (host, suffix, count) in enumerate(sites)
        for i in range(count)
    }
    rules = collect_mined_rules(spark, urls, RuleMiningConfig())
    assert (["host:free", "host:spins"], 100 / 800, 1.0) in rules
    assert rules == brute_force_rules(urls, RuleMiningConfig())


@pytest.mark.parametrize(
    "mining",
    [RuleMiningConfig(), RuleMiningConfig(max_tokens=4)],
    ids=["triples", "quadruples"],
)
def test_mined_rules_match_brute_force_across_url_lengths(spark, mining):
    rng, urls = random.Random(3), {}
    for i in range(400):
        words = rng.sample("abcdefghijklmnop", rng.randint(2, 13))
        is_blocked = (
            any(set(rule) <= set(words) for rule in ("ab", "cde", "fghi"))
            or rng.random() < 0.05
        )
        urls[f"http://site.test/{'/'.join(words)}/{i}"] = is_blocked
    expected = brute_force_rules(urls, mining)
    assert max(len(tokens) for tokens, *_ in expected) == mining.max_tokens
    assert collect_mined_rules(spark, urls, mining) == expected


def test_rule_support_counts_both_short_and_long_urls(spark):
    path = "/".join(f"part{i}" for i in range(10))
    urls = {f"http://news.test/{path}/x{i}": False for i in range(5)}
    for num_long in range(6):
        for i in range(5):
            urls[
                f"http://a{num_long}-b{num_long}.test/{path if i < num_long else ''}/{num_long}x{i}"
            ] = True
        urls |= {
            f"http://{prefix}{num_long}.test/{prefix}{num_long}x{i}": False
            for prefix in "ab"
            for i in range(5)
        }
    rules = collect_mined_rules(spark, urls, RuleMiningConfig())
    assert all(
        ([f"host:a{num_long}", f"host:b{num_long}"], 5 / len(urls), 1.0) in rules
        for num_long in range(6)
    )
    assert rules == brute_force_rules(urls, RuleMiningConfig())


def test_mined_rules_classify_unseen_urls(spark, mined):
    unseen_urls = generate_labelled_urls(2, 300)
    verdicts_df = judged(spark, enumerate(unseen_urls), mined)
    assert [
        row.verdict == "block" for row in verdicts_df.orderBy("page_id").collect()
    ] == list(unseen_urls.values())
    assert not re.search(
        "Python|Arrow|NestedLoop|Cartesian", get_physical_plan(verdicts_df)
    )


def test_verdicts_are_unchanged_when_rules_exceed_broadcast_limit(
    spark, mined, beyond_broadcast
):
    rows = [*generate_labelled_urls(1, 600).items(), ("http://tied.test", False)]
    rules_df = mine_block_rules(
        make_labelled_urls_df(spark, rows), RuleMiningConfig(min_count=10)
    )
    assert sorted(rules_df.collect()) == sorted(mined.collect())
    unseen_urls = generate_labelled_urls(2, 300)
    verdicts = (
        judged(spark, enumerate(unseen_urls), rules_df, [("test", "/see/", "allow")])
        .orderBy("page_id")
        .collect()
    )
    assert [row.verdict == "block" for row in verdicts] == [
        is_blocked and "/see/" not in url for url, is_blocked in unseen_urls.items()
    ]


def test_longest_listed_rule_takes_precedence_over_mined_rules(spark, mined):
    long_host = "a." * 20_000 + "net"
    cases = [
        (
            1,
            "https://A.Example.NET/en/x?q=/de/#f",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        (2, "http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        (3, "http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        (4, "http://example.net?x=/", "example.net", "", None, "allow"),
        (5, "http://internet/", "internet", "/", None, "allow"),
        (6, "http://example.net:80/", "example.net:80", "/", None, "allow"),
        (7, "x://É.org/fr/\n://net/", "É.org", "/fr/\n://net/", "org/fr/", "allow"),
        (8, "http://free-spins.org/fr/", "free-spins.org", "/fr/", "org/fr/", "allow"),
        (8, "http://free-spins.org/de/", "free-spins.org", "/de/", None, "block"),
        (9, f"http://{long_host}/", long_host, "/", "net/", "block"),
        (10, "example.net/", "", "", None, "allow"),
        (11, "", "", "", None, "allow"),
        (None, None, "", "", None, "allow"),
        *[(None, "://net/", "net", "/", "net/", "block")] * 2,
    ]
    verdicts_df = judged(
        spark,
        [case[:2] for case in cases],
        mined,
        [*LISTED_RULES, (None, "/", "block")],
    )
    assert to_multiset(
        verdicts_df, "page_id", "host", "path", "rule", "verdict"
    ) == to_multiset((case[0], *case[2:]) for case in cases)


def test_shared_long_path_does_not_cause_combinatorial_explosion(spark):
    path = "/".join(f"part{i}" for i in range(60))
    rows = [(f"http://trap.test/{path}/{n}", True) for n in range(30)]
    rows += [(f"http://{n}.test/", False) for n in range(30)]
    rules_df = mine_block_rules(make_labelled_urls_df(spark, rows))
    verdicts_df = judged(
        spark, [(1, f"http://trap.test/{path}"), (2, "http://fine.test/")], rules_df
    )
    assert to_multiset(verdicts_df, "page_id", "verdict") == to_multiset(
        [(1, "block"), (2, "allow")]
    )


def test_allows_all_urls_without_labels_or_listed_rules(spark):
    empty_rules_df = mine_block_rules(make_labelled_urls_df(spark, []))
    assert to_multiset(
        judged(spark, [(1, "http://a.net/")], empty_rules_df, []), "rule", "verdict"
    ) == to_multiset([(None, "allow")])
    assert judged(spark, [], empty_rules_df).isEmpty()
