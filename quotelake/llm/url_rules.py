"""URL filtering with manual site rules, falling back to rules mined from labelled URLs."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Literal

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_join,
    array_remove,
    array_union,
    arrays_overlap,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    forall,
    inline,
    lit,
    lower,
    md5,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from quotelake.functions.columns import ColumnOrName
from quotelake.llm.expressions import ascii_lower, find_all_matches, null_as_empty
from quotelake.llm.rows import pack_rows, unpack_rows
from quotelake.operators.joins import lookup_join
from quotelake.scratch import materialize, materialize_with_metrics

# Hostname keywords that indicate gambling, pills, pornography, piracy, spam or advertising.
UNWANTED_TOPICS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "warez",
    "xxx",
)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_TOKEN_PATTERN = r"\p{L}{2,}"


@dataclass(frozen=True)
class SiteRule:
    """An allow or block rule for a host and its subdomains, limited to paths with the prefix ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The concatenated host and path. When several rules match, the longest name takes precedence."""
        return self.host + self.path


@dataclass(frozen=True)
class MiningConfig:
    """Thresholds for mining rules from frequent itemsets of URL tokens."""

    min_support: float = 0.01
    """Minimum fraction of unwanted URLs that a rule must match."""
    min_count: int = 2
    """Minimum number of unwanted URLs that a rule must match."""
    min_confidence: float = 0.9
    """Minimum fraction of a rule's labelled matches that must be unwanted."""
    max_basket: int = 8
    """Maximum number of tokens per URL passed to FP-growth. Limits its cost without affecting the results."""


def url_host(url: ColumnOrName) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return ascii_lower(regexp_extract(null_as_empty(url), _HOST_AND_PATH_PATTERN, 1))


def url_path(url: ColumnOrName) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(null_as_empty(url), _HOST_AND_PATH_PATTERN, 2)


def url_tokens(url: ColumnOrName) -> Column:
    """Return the sorted, distinct host and path tokens, prefixed by source, e.g. ``host:shop`` and ``path:en``."""

    def tokenize(part: Column, prefix: str) -> Column:
        return transform(
            find_all_matches(lower(part), _TOKEN_PATTERN),
            lambda word: concat(lit(prefix), word),
        )

    return sort_array(
        array_union(tokenize(url_host(url), "host:"), tokenize(url_path(url), "path:"))
    )


def label_by_topic(
    pages: DataFrame, topics: Sequence[str] = UNWANTED_TOPICS
) -> DataFrame:
    """Weakly label an unlabelled crawl: a ``url`` is ``unwanted`` if any of its host tokens is in ``topics``."""
    matches_topic = arrays_overlap(
        find_all_matches(url_host("url"), _TOKEN_PATTERN), lit(list(topics))
    )
    return pages.select("url", matches_topic.alias("unwanted"))


def mine_rules(labelled: DataFrame, config: MiningConfig = MiningConfig()) -> DataFrame:
    """Mine rules (``tokens``, ``support`` count, ``confidence``) from rows of ``url`` and boolean ``unwanted``.

    FP-growth finds the frequent token itemsets among unwanted URLs. Its output is exponential in the tokens per URL,
    so URLs with more than ``max_basket`` frequent tokens are truncated for it and also mined level-wise, ensuring no
    rule is missed. Each itemset is then counted over all labelled URLs. Low-confidence itemsets and supersets of other
    rules are pruned. Each rule is indexed by its rarest token, the ``index_token``.

    Unlabelled rows are ignored, and duplicate rows count once per occurrence. The result is empty if there are no
    unwanted URLs.
    """
    urls = labelled.filter(col("unwanted").isNotNull()).select(
        url_tokens("url").alias("basket"), "unwanted"
    )
    baskets = urls.groupBy("basket").agg(
        count("*").alias("urls"), count_if("unwanted").alias("unwanted")
    )
    baskets, metrics = materialize_with_metrics(
        _with_basket_id(baskets), "baskets", unwanted=F.sum("unwanted")
    )
    is_frequent = col("support") >= max(
        config.min_count, config.min_support * (metrics["unwanted"] or 0)
    )
    is_confident = col("confidence") >= config.min_confidence

    frequent_tokens = materialize(_find_frequent_tokens(baskets, is_frequent), "tokens")
    transactions = materialize(
        _build_transactions(baskets, frequent_tokens), "itemised"
    )
    long_baskets = transactions.filter(F.size("items") > config.max_basket)
    itemsets = reduce(
        DataFrame.union,
        _mine_levelwise(
            long_baskets, baskets, frequent_tokens, is_frequent, is_confident
        ),
        _mine_with_fp_growth(urls.filter("unwanted"), transactions, config),
    )
    scored = _compute_support_and_confidence(
        baskets,
        materialize(_with_index_token(itemsets, frequent_tokens), "combinations"),
    )
    rules = materialize(scored.filter(is_frequent & is_confident).drop("urls"), "rules")

    rule_matches = _match_rules(
        _with_basket_id(rules.select(col("tokens").alias("basket"))), rules
    )
    supersets = rule_matches.filter(F.size("basket") > F.size("tokens")).select(
        col("basket").alias("tokens")
    )
    return materialize(rules.join(supersets, "tokens", "left_anti"), "rules")


def filter_urls(
    pages: DataFrame, mined_rules: DataFrame, site_rules: Sequence[SiteRule] = ()
) -> DataFrame:
    """Add the ``host`` and ``path`` of each page's ``url``, and a ``verdict`` of allow or block.

    The longest matching site rule takes precedence and is reported in ``rule``; ties go to the first listed. If none
    matches, a page is blocked if it contains all tokens of a rule from ``mine_rules``. The best mined match, ranked by
    confidence then support, is reported in ``mined_tokens`` and ``mined_confidence``, even if a site rule overrides it.

    A null URL, or one without ``://``, has an empty host and path and is allowed. Duplicate rows get the same verdict,
    and empty input produces empty output.
    """
    parsed = _with_basket_id(
        pack_rows(
            pages, host=url_host("url"), path=url_path("url"), basket=url_tokens("url")
        )
    )
    # Pages on the same site usually share their tokens, so deduplicate baskets before matching.
    matches = _match_rules(parsed.select("basket_id", "basket").distinct(), mined_rules)
    best_matches = matches.groupBy("basket_id").agg(
        F.max(struct("confidence", "support", "tokens")).alias("mined")
    )
    with_rules = lookup_join(parsed, best_matches, ["basket_id"]).withColumn(
        "site", _match_site_rule(site_rules)
    )

    mined_verdict = when(col("mined").isNull(), "allow").otherwise("block")
    output_columns = {
        "rule": col("site.name"),
        "verdict": coalesce("site.verdict", mined_verdict),
        "mined_tokens": col("mined.tokens"),
        "mined_confidence": col("mined.confidence"),
    }
    return unpack_rows(
        with_rules.withColumns(output_columns), "host", "path", *output_columns
    )


def _match_site_rule(site_rules: Sequence[SiteRule]) -> Column:
    host, path = col("host"), col("path")
    matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(site_rules, key=lambda rule: -len(rule.name))
    ]
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))


def _with_basket_id(baskets: DataFrame) -> DataFrame:
    """Add a compact ``basket_id`` hash, avoiding the quadratic cost of copying the basket to every exploded token."""
    return baskets.withColumn("basket_id", unhex(md5(array_join("basket", " "))))


def _match_rules(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each ``basket`` to every rule whose ``tokens`` it contains, using an inverted index on ``index_token``."""
    probes = baskets.select("basket_id", explode("basket").alias("index_token"))
    by_basket = lookup_join(probes, rules, ["index_token"], "inner").groupBy(
        "basket_id"
    )
    candidates = by_basket.agg(collect_list(struct(*rules.columns)).alias("rules"))

    def matches_basket(rule: Column) -> Column:
        remaining_tokens = array_remove(rule["tokens"], rule["index_token"])
        return forall(remaining_tokens, lambda token: array_contains("basket", token))

    return baskets.join(candidates, "basket_id").select(
        *baskets.columns, inline(F.filter("rules", matches_basket))
    )


def _compute_support_and_confidence(
    baskets: DataFrame, itemsets: DataFrame
) -> DataFrame:
    """Compute each itemset's count of matching labelled ``urls``, its ``support`` and its ``confidence``."""
    by_itemset = _match_rules(baskets, itemsets).groupBy("tokens", "index_token")
    counts = by_itemset.agg(
        F.sum("urls").alias("urls"), F.sum("unwanted").alias("support")
    )
    return counts.withColumn("confidence", col("support") / col("urls"))


def _find_frequent_tokens(baskets: DataFrame, is_frequent: Column) -> DataFrame:
    """Return each frequent ``token`` with its counts and its representative token, ``leader``.

    Tokens that occur in exactly the same URLs are equivalent, and the smallest represents the group.
    """
    by_token = baskets.withColumn("token", explode("basket")).groupBy("token")
    basket_set_hash = bit_xor(xxhash64("basket_id")).alias("holders")
    counts = by_token.agg(
        F.sum("urls").alias("urls"), F.sum("unwanted").alias("support"), basket_set_hash
    )
    equivalence_window = Window.partitionBy("holders", "urls")
    return (
        counts.filter(is_frequent)
        .withColumn("leader", F.min("token").over(equivalence_window))
        .drop("holders")
    )


def _build_transactions(baskets: DataFrame, frequent_tokens: DataFrame) -> DataFrame:
    """Collect each unwanted basket's frequent ``items`` and representatives (``leaders``), by descending confidence."""
    basket_tokens = baskets.filter("unwanted > 0").select(
        "basket_id", explode("basket").alias("token")
    )
    item = struct(-col("support") / col("urls"), "token", "leader")
    by_basket = lookup_join(basket_tokens, frequent_tokens, ["token"], "inner").groupBy(
        "basket_id"
    )
    ranked = by_basket.agg(sort_array(collect_list(item)).alias("ranked"))
    representatives = F.filter("ranked", lambda x: x["token"] == x["leader"])
    return ranked.select(
        "basket_id",
        col("ranked.token").alias("items"),
        representatives["token"].alias("leaders"),
    )


def _mine_with_fp_growth(
    unwanted_urls: DataFrame, transactions: DataFrame, config: MiningConfig
) -> DataFrame:
    """Run FP-growth and return the ``tokens`` of each frequent itemset."""
    items = transactions.select(
        "basket_id", F.slice("items", 1, config.max_basket).alias("items")
    )
    url_transactions = materialize(
        lookup_join(
            _with_basket_id(unwanted_urls), items, ["basket_id"], "inner"
        ).select("items"),
        "items",
    )
    model = FPGrowth(itemsCol="items", minSupport=config.min_support).fit(
        url_transactions
    )
    return model.freqItemsets.select(col("items").alias("tokens"))


def _mine_levelwise(
    long_baskets: DataFrame,
    baskets: DataFrame,
    frequent_tokens: DataFrame,
    is_frequent: Column,
    is_confident: Column,
) -> Iterator[DataFrame]:
    """Yield the ``tokens`` of the high-confidence itemsets in long baskets, one DataFrame per itemset size.

    An itemset is extended while it is frequent, is below the confidence threshold, and matches fewer URLs than it did
    without its last token. This holds for every proper prefix of a rule. The search uses only representative tokens,
    which are expanded to their equivalents once an itemset reaches the threshold.
    """
    frontier = long_baskets.select(
        array().cast("array<string>").alias("tokens"),
        col("leaders").alias("rest"),
        lit(None).cast("long").alias("urls"),
    )
    size = 0
    while not frontier.isEmpty():
        size += 1
        extended = frontier.select(
            "*", posexplode("rest").alias("place", "token")
        ).select(
            array_append("tokens", col("token")).alias("tokens"),
            F.slice("rest", col("place") + 2, F.size("rest")).alias("rest"),
            col("urls").alias("urls_before"),
        )
        candidates = extended.select(
            "tokens", col("tokens")[0].alias("index_token")
        ).distinct()
        scored = materialize(
            _compute_support_and_confidence(baskets, candidates).filter(is_frequent),
            "measured",
        )
        yield _expand_equivalent_tokens(
            scored.filter(is_confident), frequent_tokens, size
        )

        low_confidence = lookup_join(
            extended, scored.filter(~is_confident), ["tokens"], "inner"
        )
        can_extend = (F.size("rest") > 0) & ~col("urls").eqNullSafe(col("urls_before"))
        frontier = materialize(
            low_confidence.filter(can_extend).select(*frontier.columns).distinct(),
            "growing",
        )


def _expand_equivalent_tokens(
    itemsets: DataFrame, frequent_tokens: DataFrame, size: int
) -> DataFrame:
    """Expand itemsets of ``size`` representative tokens into all combinations of their equivalent tokens.

    Each iteration substitutes the first token and rotates it to the end.
    """
    equivalents = frequent_tokens.select("leader", "token")
    for _ in range(size):
        expanded = lookup_join(
            itemsets.withColumn("leader", col("tokens")[0]),
            equivalents,
            ["leader"],
            "inner",
        )
        itemsets = expanded.select(
            array_append(F.slice("tokens", 2, size), col("token")).alias("tokens")
        )
    return itemsets


def _with_index_token(itemsets: DataFrame, frequent_tokens: DataFrame) -> DataFrame:
    """Deduplicate itemsets by their sorted ``tokens`` and add the rarest token as ``index_token``."""
    exploded = itemsets.select(
        sort_array("tokens").alias("tokens"), explode("tokens").alias("token")
    )
    rarest = F.min(struct("urls", "token"))["token"]
    return (
        lookup_join(exploded, frequent_tokens, ["token"], "inner")
        .groupBy("tokens")
        .agg(rarest.alias("index_token"))
    )
