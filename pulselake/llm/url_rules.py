"""URL filtering with allow/block lists and association rules mined from labelled URLs by FP-growth.

A mined rule is a set of URL tokens, such as {host:casino, path:bonus}, whose matching URLs are mostly labelled bad.
Rules are joined to URLs through an inverted index keyed by each rule's rarest token. No Python runs on the
executors.

FP-growth enumerates every frequent subset of a basket, which is too expensive for long baskets. Baskets are therefore
reduced in two lossless ways: tokens that are already single-token rules are dropped, and tokens that always co-occur
are merged into one item. If any basket is still too long, a level-wise Apriori search is used instead, extending only
the itemsets that can still produce a rule.
"""

import math
from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulselake.llm import urls
from pulselake.llm.frames import enrich_from_lookup, bind_once, null_to_empty, words
from pulselake.session import get_shuffle_partitions, materialize_as_parquet

# Basket item representing the bad label. It cannot collide with a token, since every token contains a colon.
_BAD_LABEL = "bad"


def tokenize_url(url: Column | str) -> Column:
    """Return the distinct words of a URL, each prefixed with its component (host, path or query)."""

    def prefix_words(name: str, part: Column) -> Column:
        return F.transform(words(part), lambda word: F.concat(F.lit(f"{name}:"), word))

    parts = (
        prefix_words("host", urls.extract_host(url)),
        prefix_words("path", urls.path(url)),
        prefix_words("query", urls.query(url)),
    )
    return F.array_distinct(F.concat(*parts))


def create_rules_df(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a few (verdict, host, path) rules. Read long lists from a file with these columns."""
    rows = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    return spark.range(1).select(
        F.inline(
            rows.cast("array<struct<verdict: string, host: string, path: string>>")
        )
    )


def mine_rules(
    labelled_df: DataFrame,
    *,
    min_support: float = 0.002,
    min_count: int = 10,
    min_confidence: float = 0.8,
    basket_tokens: int = 12,
) -> DataFrame:
    """Mine block rules from all rows of `labelled_df` (url, is_bad). Returns rule, anchor, support and confidence.

    A rule must match at least `min_count` bad rows and a `min_support` fraction of all bad rows, and at least
    `min_confidence` of the rows it matches must be bad. Supersets of other rules are pruned. All tokens of a URL are
    considered. `basket_tokens` is the maximum basket size for FP-growth; it selects the algorithm and never affects
    the result.

    Rows with a null label are dropped, duplicate rows are each counted, and a null URL has no tokens. Other columns
    are ignored, and empty input produces no rules.
    """
    examples = materialize_as_parquet(
        labelled_df.select(tokenize_url("url").alias("tokens"), "is_bad")
        .filter("is_bad IS NOT NULL")
        .withColumn("example", F.monotonically_increasing_id())
    )
    min_support_count = max(
        min_count, math.ceil(min_support * examples.filter("is_bad").count()), 1
    )
    is_strong = (F.col("support") >= min_support_count) & (
        F.col("confidence") >= min_confidence
    )
    metrics = F.count_if("is_bad").alias("support"), (
        F.count_if("is_bad") / F.count("*")
    ).alias("confidence")

    postings = examples.select("example", "is_bad", F.explode("tokens").alias("token"))
    # Tokens that occur in the same examples get the same 128-bit digest of the example IDs.
    digest = F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "example")) for seed in (1, 2))
    ).alias("digest")
    frequent_tokens = materialize_as_parquet(
        postings.groupBy("token")
        .agg(*metrics, digest)
        .filter(F.col("support") >= min_support_count)
    )
    token_items = materialize_as_parquet(
        _merge_equivalent_tokens(frequent_tokens.filter(~is_strong))
    )
    baskets = materialize_as_parquet(_build_baskets(postings, token_items))
    if _max_array_size(baskets, "items") <= basket_tokens:
        multi_item_rules = _drop_superset_rules(
            materialize_as_parquet(
                _mine_frequent_itemsets(baskets, min_support_count).filter(is_strong)
            ),
            frequent_tokens,
        )
    else:
        multi_item_rules = _mine_rules_apriori(
            baskets, min_support_count, min_confidence
        )
    single_token_rules = frequent_tokens.filter(is_strong).select(
        F.array("token").alias("rule"), "support", "confidence"
    )
    return materialize_as_parquet(
        _with_anchor_token(
            single_token_rules.unionByName(
                _expand_items_to_tokens(
                    materialize_as_parquet(multi_item_rules), token_items
                )
            ),
            frequent_tokens,
        )
    )


def classify_urls(
    df: DataFrame, listed_rules: DataFrame, mined_rules: DataFrame
) -> DataFrame:
    """Add host, path, rule, mined_rule, confidence and verdict (allow or block) to `df`, based on its `url` column.

    A listed rule (verdict, host, path) matches its host and all subdomains when its path is a prefix of the URL's.
    The longest match wins, and ties go to block. A URL that matches no listed rule is blocked if it contains all
    tokens of a mined rule. The matching mined rule with the highest confidence is reported.

    A null or malformed URL has an empty host and path and is allowed. Long URLs are not truncated. All rows are kept,
    including duplicates, and empty input produces empty output. Existing columns with these names are overwritten.
    """
    distinct_urls = df.select(null_to_empty("url").alias("key")).distinct()
    listed_matches = _find_longest_listed_match(distinct_urls, listed_rules)
    mined_matches = (
        _join_matching_rules(
            distinct_urls.withColumn("tokens", tokenize_url("key")), mined_rules
        )
        .groupBy("key")
        .agg(F.max(F.struct("confidence", "rule")).alias("mined"))
    )

    def build_verdict_columns(lookup_row: Column) -> dict[str, Column]:
        mined_verdict = F.when(lookup_row["mined"].isNull(), "allow").otherwise("block")
        return {
            "host": urls.extract_host("url"),
            "path": urls.path("url"),
            "rule": lookup_row["listed"]["rule"],
            "mined_rule": F.array_join(lookup_row["mined"]["rule"], " "),
            "confidence": lookup_row["mined"]["confidence"],
            "verdict": F.coalesce(lookup_row["listed"]["verdict"], mined_verdict),
        }

    return enrich_from_lookup(
        df,
        null_to_empty("url"),
        materialize_as_parquet(listed_matches.join(mined_matches, "key", "full")),
        build_verdict_columns,
    )


def _max_array_size(df: DataFrame, array_col: str) -> int:
    return df.agg(F.max(F.size(array_col))).first()[0] or 0


def _merge_equivalent_tokens(tokens: DataFrame) -> DataFrame:
    """Map each token to its canonical `item`: the smallest token that occurs in exactly the same examples."""
    join_keys = ["digest", "support", "confidence"]
    return tokens.join(
        tokens.groupBy(join_keys).agg(F.min("token").alias("item")), join_keys
    ).select("token", "item")


def _build_baskets(postings: DataFrame, token_items: DataFrame) -> DataFrame:
    """Build one basket per example, with its label and sorted items."""
    grouped = postings.join(token_items.filter("token = item"), "token").groupBy(
        "example", "is_bad"
    )
    return grouped.agg(F.sort_array(F.collect_list("item")).alias("items")).drop(
        "example"
    )


def _mine_frequent_itemsets(baskets: DataFrame, min_support_count: int) -> DataFrame:
    """Return itemsets found in at least `min_support_count` baskets, as rules with their support and confidence."""
    label = F.when(F.col("is_bad"), F.lit([_BAD_LABEL])).otherwise(F.array())
    baskets = baskets.select(F.concat(label, "items").alias("items"))
    basket_count = baskets.count()
    if basket_count < min_support_count:
        itemsets = baskets.withColumn("freq", F.lit(1)).filter(F.lit(False))
    else:
        # Subtract 0.5 because FP-growth rounds minSupport * basket_count up to an integer count.
        min_support = (min_support_count - 0.5) / basket_count
        num_partitions = get_shuffle_partitions(baskets.sparkSession)
        itemsets = (
            FPGrowth(minSupport=min_support, numPartitions=num_partitions)
            .fit(baskets)
            .freqItemsets
        )
    support = F.max(F.when(F.array_contains("items", _BAD_LABEL), F.col("freq")))
    rule = F.sort_array(F.array_remove("items", _BAD_LABEL)).alias("rule")
    rules = itemsets.groupBy(rule).agg(
        support.alias("support"), (support / F.max("freq")).alias("confidence")
    )
    return rules.filter("size(rule) > 0")


def _mine_rules_apriori(
    baskets: DataFrame, min_support_count: int, min_confidence: float
) -> DataFrame:
    """Mine minimal rules level by level from baskets of any length. No single item may be a rule by itself.

    An itemset is not extended once it is infrequent or qualifies as a rule. It is also pruned if removing one of its
    items leaves the number of matching good rows unchanged, since any rule built from it would be at least as
    confident without that item; or if no basket containing it reaches `min_confidence`, since a rule's confidence is
    bounded by the highest confidence among its baskets.
    """
    confidence = F.col("support") / (F.col("support") + F.col("good"))
    is_confident = confidence >= min_confidence
    agg_exprs = (
        F.sum("support").alias("support"),
        F.sum("good").alias("good"),
        F.max("best").alias("best"),
    )
    is_candidate = (F.col("support") >= min_support_count) & (
        F.col("best") >= min_confidence
    )
    distinct_baskets = materialize_as_parquet(
        baskets.groupBy("items")
        .agg(
            F.count_if("is_bad").alias("support"),
            F.count_if(~F.col("is_bad")).alias("good"),
        )
        .withColumns({"best": confidence, "basket": F.monotonically_increasing_id()})
    )
    basket_itemsets = distinct_baskets.withColumn(
        "rule", F.explode(F.transform("items", lambda item: F.array(item)))
    ).drop("items")
    frontier = materialize_as_parquet(
        basket_itemsets.groupBy("rule").agg(*agg_exprs).filter(is_candidate)
    )
    rules = frontier.limit(0)
    while not frontier.isEmpty():
        basket_itemsets = _generate_candidate_itemsets(
            materialize_as_parquet(basket_itemsets.join(frontier, "rule", "left_semi"))
        )
        candidates = materialize_as_parquet(
            basket_itemsets.groupBy("rule")
            .agg(*agg_exprs)
            .filter(is_candidate)
            .withColumn("shorter", _explode_immediate_subsets())
            .join(
                frontier.selectExpr("rule AS shorter", "good AS good_of_shorter"),
                "shorter",
            )
            .filter("good < good_of_shorter")
            .groupBy(*frontier.columns)
            .count()
            .filter(F.col("count") == F.size("rule"))
            .drop("count")
        )
        rules = rules.unionByName(candidates.filter(is_confident))
        frontier = candidates.filter(~is_confident)
    return rules.select("rule", "support", confidence.alias("confidence"))


def _generate_candidate_itemsets(basket_itemsets: DataFrame) -> DataFrame:
    """Within each basket, merge every pair of sorted itemsets that differ only in their last item."""
    split_cols = {
        "stem": F.slice("rule", 1, F.size("rule") - 1),
        "item": F.element_at("rule", -1),
    }
    # The self-join fans out, so even a small input needs many partitions.
    partitioned = basket_itemsets.withColumns(split_cols).repartition(
        get_shuffle_partitions(basket_itemsets.sparkSession), "basket", "stem"
    )
    pairs = partitioned.join(
        partitioned.selectExpr("basket", "stem", "item AS added"), ["basket", "stem"]
    ).filter("item < added")
    return pairs.withColumn("rule", F.array_append("rule", F.col("added"))).select(
        *basket_itemsets.columns
    )


def _explode_immediate_subsets() -> Column:
    return F.explode(F.transform("rule", lambda token: F.array_remove("rule", token)))


def _expand_items_to_tokens(rules: DataFrame, token_items: DataFrame) -> DataFrame:
    """Expand each rule into the Cartesian product of its items' tokens."""
    expanded = rules.withColumn("tokens", F.array().cast("array<string>"))
    for position in range(_max_array_size(rules, "rule")):
        joined = expanded.withColumn("item", F.get("rule", position)).join(
            token_items, "item", "left"
        )
        expanded = joined.withColumn(
            "tokens", F.array_append("tokens", F.col("token"))
        ).drop("item", "token")
    return expanded.select(
        F.sort_array(F.array_compact("tokens")).alias("rule"), "support", "confidence"
    )


def _with_anchor_token(rules: DataFrame, frequent_tokens: DataFrame) -> DataFrame:
    """Add each rule's rarest token as the `anchor` column."""
    return (
        rules.withColumn("token", F.explode("rule"))
        .join(
            frequent_tokens.selectExpr("token", "support / confidence AS holders"),
            "token",
        )
        .groupBy("rule", "support", "confidence")
        .agg(F.min(F.struct("holders", "token"))["token"].alias("anchor"))
        .select("rule", "anchor", "support", "confidence")
    )


def _drop_superset_rules(rules: DataFrame, frequent_tokens: DataFrame) -> DataFrame:
    rules = materialize_as_parquet(
        _with_anchor_token(_drop_immediate_superset_rules(rules), frequent_tokens)
    )
    supersets = _join_matching_rules(
        rules.select(F.col("rule").alias("tokens")), rules
    ).filter("tokens != rule")
    return rules.join(
        supersets.select(F.col("tokens").alias("rule")), "rule", "left_anti"
    ).drop("anchor")


def _drop_immediate_superset_rules(rules: DataFrame) -> DataFrame:
    """Drop rules that extend another by one item. This cheaply removes most supersets before the full self-join."""
    subset = _explode_immediate_subsets().alias("shorter")
    supersets = rules.select("rule", subset).join(
        rules.selectExpr("rule AS shorter"), "shorter", "left_semi"
    )
    return rules.join(supersets.select("rule"), "rule", "left_anti")


def _join_matching_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to the rules that are subsets of its `tokens`, using the anchor token as the join key."""
    # Explode with only a hash of the token array, so a URL with many tokens is not copied once per token.
    df = df.withColumn("holder", F.xxhash64("tokens"))
    candidates = (
        df.select("holder", F.explode_outer("tokens").alias("anchor"))
        .join(rules, "anchor")
        .groupBy("holder")
        .agg(F.collect_set(F.struct(*rules.columns)).alias("rules"))
    )
    matches = F.filter(
        "rules",
        lambda candidate: F.forall(
            candidate["rule"], lambda token: F.array_contains("tokens", token)
        ),
    )
    return df.join(candidates, "holder").select(*df.columns, F.inline(matches))


def _find_longest_listed_match(
    distinct_urls: DataFrame, listed_rules: DataFrame
) -> DataFrame:
    rules = listed_rules.select(
        "verdict",
        F.lower("host").alias("domain"),
        null_to_empty("path").alias("prefix"),
    ).dropna()
    max_depth = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    domains = bind_once(
        urls.extract_host("key"),
        lambda host: F.array(
            *(F.substring_index(host, ".", -n) for n in range(1, max_depth + 1))
        ),
    )
    rule = F.concat("domain", "prefix")
    return (
        distinct_urls.select(
            "key",
            urls.path("key").alias("path"),
            F.explode(F.array_distinct(domains)).alias("domain"),
        )
        .join(rules, "domain")
        .filter(F.startswith("path", "prefix"))
        .groupBy("key")
        .agg(
            F.max(
                F.struct(F.length(rule).alias("length"), "verdict", rule.alias("rule"))
            ).alias("listed")
        )
    )
