"""Classify URLs with a list of host and path rules, falling back to association rules mined from labels.

Spark's FP-growth finds URL token itemsets associated with the *block* label; long URLs use level-wise (Apriori)
counting. Rules that meet the support and confidence thresholds go into an inverted index keyed by their rarest
token, so each URL is checked only against the few rules indexed by its tokens. Everything uses the DataFrame API.

Lists can contain millions of rules. At that scale, joins are salted on hot tokens and domains such as ``com``.
"""

import math
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmeter.llm.frames import join_skewed, row_key, stored

ALLOW, BLOCK = "allow", "block"

# Gambling, pharmacy and adult spam keywords. Hosts containing one can be used as blocked training examples.
SPAM_WORDS = (
    "bets",
    "casino",
    "escort",
    "jackpot",
    "pills",
    "poker",
    "porn",
    "viagra",
    "xxx",
)

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


@dataclass(frozen=True)
class RuleMiningConfig:
    """Thresholds for association rule mining.

    The blocked URLs matching a rule must number at least ``min_count`` and make up at least ``min_support``
    of all labelled URLs and ``min_confidence`` of the labelled URLs it matches. A rule has at most ``max_tokens``
    tokens. FP-growth enumerates every subset of a frequent basket, so URLs with more than ``basket_size`` frequent
    tokens are counted level-wise instead. ``basket_size`` affects only performance, never the resulting rules.
    """

    min_support: float = 0.002
    min_count: int = 5
    min_confidence: float = 0.9
    max_tokens: int = 3
    basket_size: int = 8


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to ``/``, ``?``, ``#`` or the end; empty if absent."""
    return F.translate(_extract_url_part(url, 1), _UPPER, _UPPER.lower())


def extract_path(url: Column) -> Column:
    """Extract the path, up to ``?``, ``#`` or the end; empty if the URL is null or has no ``://``."""
    return _extract_url_part(url, 2)


def tokenize_url(url: Column) -> Column:
    """Return the distinct alphanumeric tokens, prefixed with their URL component, e.g. ``host:example``."""

    def tokenize_part(tag: str, group_index: int) -> Column:
        words = F.regexp_extract_all(
            F.lower(_extract_url_part(url, group_index)), F.lit(r"[\p{L}\p{N}]+"), 0
        )
        return F.transform(words, lambda word: F.concat(F.lit(f"{tag}:"), word))

    return F.array_distinct(
        F.concat(
            tokenize_part("host", 1),
            tokenize_part("path", 2),
            tokenize_part("query", 3),
        )
    )


def has_spam_word(url: Column) -> Column:
    """Check whether any host token is in ``SPAM_WORDS``. Serves as a weak label for unreviewed URLs."""
    return F.arrays_overlap(
        tokenize_url(url), F.lit([f"host:{word}" for word in SPAM_WORDS])
    )


def mine_block_rules(
    labelled_urls: DataFrame, config: RuleMiningConfig = RuleMiningConfig()
) -> DataFrame:
    """Mine rules (``tokens``, ``support``, ``confidence`` and index ``key``) from ``url`` and ``blocked`` columns.

    URLs are deduplicated and count as blocked if a majority of their labels are. Rows with a null URL or label
    are ignored. The result is empty if no URL is blocked. Rules that are supersets of another rule are pruned.
    """
    labels_by_url = labelled_urls.dropna(subset=["url", "blocked"]).groupBy("url")
    majority_labels = labels_by_url.agg(
        (F.avg(F.col("blocked").cast("int")) > 0.5).alias("blocked")
    )
    examples = stored(majority_labels.withColumn("own", tokenize_url(F.col("url"))))
    num_examples = examples.count()
    min_support_count = max(config.min_count, config.min_support * num_examples)
    count_aggs = F.count("*").alias("uses"), F.count_if("blocked").alias("hits")
    confidence = F.col("hits") / F.col("uses")
    is_rule = confidence >= config.min_confidence

    occurrences = examples.select("url", "blocked", F.explode("own").alias("key"))
    frequent_tokens = stored(
        occurrences.groupBy("key")
        .agg(*count_aggs)
        .filter(F.col("hits") >= min_support_count)
    )
    # Exclude single-token rules, since they cannot be part of a larger minimal rule.
    basket_items = join_skewed(
        occurrences, frequent_tokens.filter(~is_rule).select("key"), "key"
    )
    baskets = stored(
        basket_items.groupBy("url", "blocked").agg(
            F.sort_array(F.collect_list("key")).alias("own")
        )
    )
    weighted_baskets = stored(baskets.groupBy("own").agg(*count_aggs))

    # A frequent itemset must reach half the minimum support count in either the short or the long baskets.
    half_count = math.ceil(min_support_count / 2)
    is_short = F.size("own") <= config.basket_size
    short_basket_itemsets = _mine_frequent_itemsets(
        baskets.filter(F.col("blocked") & is_short), half_count, config.max_tokens
    )
    long_baskets = weighted_baskets.filter((F.col("hits") > 0) & ~is_short)

    itemsets = frequent_tokens.select(
        F.array("key").alias("tokens"),
        "key",
        F.col("uses").alias("key_uses"),
        "uses",
        "hits",
    )
    rules = itemsets.filter(is_rule)
    for size in range(2, config.max_tokens + 1):
        base_itemsets = itemsets.filter(~is_rule)
        if base_itemsets.isEmpty():
            break
        candidates = (
            short_basket_itemsets.filter(F.size("tokens") == size)
            .union(_extend_itemsets(long_baskets, base_itemsets, half_count))
            .distinct()
        )
        itemsets = stored(
            _count_candidate_support(
                candidates, base_itemsets, weighted_baskets
            ).filter(F.col("hits") >= min_support_count)
        )
        rules = rules.unionByName(itemsets.filter(is_rule))
    support = F.col("hits") / max(num_examples, 1)
    return stored(
        rules.select(
            "tokens", support.alias("support"), confidence.alias("confidence"), "key"
        )
    )


def classify_urls(
    pages: DataFrame, listed_rules: DataFrame, mined_rules: DataFrame
) -> DataFrame:
    """Classify each (``page_id``, ``url``) row as allowed or blocked.

    Each of ``listed_rules`` (``host``, ``path``, ``verdict``) matches by path prefix on its host and all subdomains.
    The longest match takes precedence; ties go to the longer host, then to a block rule. Rules with nulls are
    ignored. If no listed rule matches, the URL is blocked when it contains every token of a rule from
    ``mine_block_rules``. All other URLs are allowed, including null URLs and those without ``://``.

    Returns, per input row: ``page_id``, ``host``, ``path``, ``rule`` (host and path of the listed rule),
    ``verdict``, and the highest-confidence matching ``mined_rule`` with its ``confidence``.
    """
    url = F.col("url")
    urls = pages.select(
        row_key(pages, "page_id", "url"),
        "url",
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
    )
    mined_matches = (
        _match_rules(urls.select("row", tokenize_url(url).alias("own")), mined_rules)
        .groupBy("row")
        .agg(F.max(F.struct("confidence", "support", "tokens")).alias("learned"))
    )
    fallback = F.when(F.col("learned").isNotNull(), BLOCK).otherwise(ALLOW)
    return (
        urls.join(_match_longest_listed_rule(urls, listed_rules), "row", "left")
        .join(mined_matches, "row", "left")
        .select(
            F.col("row.id").alias("page_id"),
            "host",
            "path",
            "listed.rule",
            F.coalesce("listed.verdict", fallback).alias("verdict"),
            F.array_join("learned.tokens", " ").alias("mined_rule"),
            "learned.confidence",
        )
    )


def _extract_url_part(url: Column, group_index: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group_index)


def _mine_frequent_itemsets(
    baskets: DataFrame, min_count: int, max_tokens: int
) -> DataFrame:
    """Run FP-growth to find sorted itemsets of up to ``max_tokens`` tokens in at least ``min_count`` baskets."""
    # Subtract 0.5 so that rounding cannot drop an itemset that is exactly at the threshold.
    fp_growth = FPGrowth(
        itemsCol="own", minSupport=min(1.0, (min_count - 0.5) / max(baskets.count(), 1))
    )
    itemsets = fp_growth.fit(baskets).freqItemsets
    return stored(
        itemsets.filter(F.size("items") <= max_tokens).select(
            F.sort_array("items").alias("tokens")
        )
    )


def _extend_itemsets(
    baskets: DataFrame, base_itemsets: DataFrame, min_count: int
) -> DataFrame:
    """Extend each itemset by one later-sorting token, keeping those in at least ``min_count`` blocked URLs."""
    later_tokens = F.filter("own", lambda token: token > F.element_at("tokens", -1))
    matches = _match_rules(
        _repartition_baskets(baskets), base_itemsets.select("tokens", "key")
    )
    extensions = matches.select(
        "tokens", "hits", F.explode(later_tokens).alias("added")
    )
    counts = extensions.groupBy(
        F.array_append("tokens", F.col("added")).alias("tokens")
    ).agg(F.sum("hits").alias("hits"))
    return counts.filter(F.col("hits") >= min_count).select("tokens")


def _count_candidate_support(
    candidates: DataFrame, base_itemsets: DataFrame, baskets: DataFrame
) -> DataFrame:
    """Count support across all baskets for the ``candidates`` that could form or extend to a minimal rule.

    Every subset with one token removed must be in ``base_itemsets`` and match more URLs: a token that adds no
    selectivity is redundant in every superset too. Tokens that always co-occur are therefore pruned as pairs.
    """
    subsets = F.transform("tokens", lambda token: F.array_remove("tokens", token))
    lookup = base_itemsets.withColumnRenamed("tokens", "stem")
    indexed_candidates = stored(
        join_skewed(candidates.withColumn("stem", F.explode(subsets)), lookup, "stem")
        .groupBy("tokens")
        .agg(
            F.count("*").alias("stems"),
            F.min("uses").alias("stem_uses"),
            F.min(F.struct("key_uses", "key")).alias("rarest"),
        )
        .filter(F.col("stems") == F.size("tokens"))
        .select("tokens", "rarest.*", "stem_uses")
    )
    matches = _match_rules(_repartition_baskets(baskets), indexed_candidates)
    counts = matches.groupBy(indexed_candidates.columns).agg(
        F.sum("uses").alias("uses"), F.sum("hits").alias("hits")
    )
    return counts.filter("uses < stem_uses").drop("stem_uses")


def _repartition_baskets(baskets: DataFrame) -> DataFrame:
    """Repartition for parallelism: baskets are small but costly to process, so size-based splits give too few tasks."""
    return baskets.repartition(baskets.sparkSession.sparkContext.defaultParallelism)


def _match_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join rows to rules on the index ``key``, keeping pairs where ``tokens`` is a subset of the ``own`` column."""
    candidates = join_skewed(df.withColumn("key", F.explode("own")), rules, "key")
    return candidates.filter(
        F.forall("tokens", lambda token: F.array_contains("own", token))
    )


def _match_longest_listed_rule(urls: DataFrame, listed_rules: DataFrame) -> DataFrame:
    domain = F.translate("host", _UPPER, _UPPER.lower())
    rules = stored(
        listed_rules.select(
            domain.alias("domain"), F.col("path").alias("prefix"), "verdict"
        ).dropna()
    )
    max_depth = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    domains = F.transform(
        F.sequence(F.lit(1), F.lit(max_depth)),
        lambda num_labels: _host_suffix(F.col("host"), num_labels),
    )
    candidates = urls.select(
        "row", "path", F.explode(F.array_distinct(domains)).alias("domain")
    )
    matches = join_skewed(candidates, rules, "domain").filter(
        F.col("path").startswith(F.col("prefix"))
    )
    rule = F.concat("domain", "prefix")
    rank = F.struct(
        F.length(rule).alias("length"),
        F.length("domain").alias("depth"),
        "verdict",
        rule.alias("rule"),
    )
    return matches.groupBy("row").agg(F.max(rank).alias("listed"))


def _host_suffix(host: Column, num_labels: Column) -> Column:
    return F.call_function("substring_index", host, F.lit("."), -num_labels)
