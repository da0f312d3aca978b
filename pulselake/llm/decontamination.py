"""Find benchmark items inside documents using size-partitioned MinHash containment search.

Jaccard similarity cannot detect a short item in a long document, so the search estimates containment: the fraction of
an item's bottom-k MinHash signature that occurs among the document's hashes. The signature parameters depend on the
size of the shingle set, so items are partitioned by size. Each partition has

- a signature length, greater than the number of shingles that a match for its largest item may lack at the threshold,
  so that there are no false negatives;
- a hash upper bound (`ceiling`), the largest hash in its signatures, above which document hashes need no lookup;
- a minimum size (`least_size`), below which a document cannot contain any of its items.

An item with fewer words than the shingle width becomes a single narrower shingle. Such items get one partition per
width, and documents are also shingled at each width that occurs.

A common shingle shared by many items, such as "which of the following is", would pair each of them with every document
that uses it. Common shingles therefore rank last, and enter a signature only if the item has too few others.

Candidate pairs are then verified against the exact shingles. No Python runs on the executors.
"""

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from pulselake.llm.frames import bind_once, row_join_key, bloom_anti_join, words
from pulselake.operators.keyed import fits_broadcast, bloom_prefilter
from pulselake.session import materialize_as_parquet

# Ratio of the largest item size in a partition to the smallest.
_PARTITION_RATIO = 1.5
# Signature values beyond those that a true match may lack. A candidate needs at least this many hits.
_EXTRA_SIGNATURE_VALUES = 2
# A shingle that occurs in more than this many items is considered common.
_COMMON_SHINGLE_ITEM_THRESHOLD = 8
# Approximate maximum number of candidate items verified each time a document is shingled.
_ITEMS_PER_BLOCK = 256


def find_contamination(
    docs: DataFrame, items: DataFrame, *, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return every pair from `docs` (doc_id, text) and `items` (item_id, text) where the document contains the item.

    A document contains an item if it has at least `threshold` of the item's distinct word shingles, ignoring case and
    punctuation. Returns doc_id, item_id, item_shingles, shared_shingles and containment.

    An item with fewer than `shingle_words` words is a single shingle, and matches every document that has those words
    consecutively. Text that is null or has no words matches nothing. Duplicate rows produce one pair, null IDs are
    preserved, and other columns are ignored. Long texts are not truncated, and empty input returns no pairs.
    """
    return _find_matches(docs, items, shingle_words, threshold).select(
        F.col("key.id").alias("doc_id"),
        "item_id",
        "item_shingles",
        "shared_shingles",
        (F.col("shared_shingles") / F.col("item_shingles")).alias("containment"),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, *, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Drop the rows of `docs` that `find_contamination` matches to any item. Other rows are returned unchanged."""
    return bloom_anti_join(
        docs, row_join_key(), _find_matches(docs, items, shingle_words, threshold)
    )


def _find_matches(
    docs: DataFrame, items: DataFrame, width: int, threshold: float
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    keyed_docs = docs.select(row_join_key().alias("key"), "text")
    signatures = materialize_as_parquet(_build_item_signatures(items, width, threshold))
    partition_stats = (
        signatures.groupBy("width", "partition")
        .agg(
            F.min("min_shared").alias("least_size"),
            F.max(F.array_max("signature")).alias("ceiling"),
            F.sum(F.size("signature")).alias("postings"),
            F.count("*").alias("item_count"),
        )
        .collect()
    )
    widths = sorted({row.width for row in partition_stats}) or [width]
    candidates = materialize_as_parquet(
        _find_candidate_pairs(keyed_docs, signatures, partition_stats, widths)
    )
    block_count = max(
        math.ceil(sum(row.item_count for row in partition_stats) / _ITEMS_PER_BLOCK), 1
    )
    return _verify_candidates(keyed_docs, candidates, signatures, block_count, widths)


def _build_item_signatures(items: DataFrame, width: int, threshold: float) -> DataFrame:
    def compute_min_shared(size: Column) -> Column:
        # The epsilon stops floating-point error from rounding a product such as 0.8 * 15 up to 13.
        return F.greatest(F.ceil(size * threshold - 1e-9), F.lit(1))

    size = F.size("shingles")
    partition = F.ceil(F.log(_PARTITION_RATIO, size))
    max_size = F.greatest(F.floor(F.pow(_PARTITION_RATIO, partition)), size)
    signature_length = (
        max_size - compute_min_shared(max_size) + _EXTRA_SIGNATURE_VALUES
    ).cast("int")
    distinct_items = items.select(
        row_join_key("item_id").alias("item"), "text"
    ).distinct()
    return (
        distinct_items.join(_rank_shingle_hashes(distinct_items, width), "item")
        .withColumn(
            "shingles", F.array_distinct(_build_shingles("text", width, _join_words))
        )
        .select(
            "item",
            "shingles",
            F.least(F.size(words("text")), F.lit(width)).alias("width"),
            partition.alias("partition"),
            compute_min_shared(size).alias("min_shared"),
            F.slice("hashes", 1, signature_length).alias("signature"),
        )
        .withColumn("min_hits", F.size("signature") - (size - F.col("min_shared")))
    )


def _rank_shingle_hashes(items: DataFrame, width: int) -> DataFrame:
    """Return each non-empty item's shingle `hashes` in ascending order, with common shingles last, rarest first."""
    item_hashes = items.select(
        "item",
        F.explode(F.array_distinct(_build_shingles("text", width, F.xxhash64))).alias(
            "value"
        ),
    )
    common_hashes = (
        item_hashes.groupBy("value")
        .agg(F.count("*").alias("holders"))
        .filter(F.col("holders") > _COMMON_SHINGLE_ITEM_THRESHOLD)
    )
    ranked = F.sort_array(
        F.collect_list(F.struct(F.coalesce("holders", F.lit(0)), "value"))
    )
    return (
        item_hashes.join(common_hashes, "value", "left")
        .groupBy("item")
        .agg(ranked["value"].alias("hashes"))
    )


def _find_candidate_pairs(
    keyed_docs: DataFrame,
    signatures: DataFrame,
    partition_stats: list[Row],
    widths: list[int],
) -> DataFrame:
    """Return the (key, item) pairs where the document contains at least `min_hits` of the item's signature values."""

    def build_sketch(width: int, hashes: Column) -> Column:
        upper_bounds = [
            F.when(F.size(hashes) >= row.least_size, row.ceiling)
            for row in partition_stats
            if row.width == width
        ]
        upper_bound = F.array_max(F.array(*upper_bounds).cast("array<long>"))
        return bind_once(
            upper_bound,
            lambda max_hash: F.array_distinct(
                F.filter(hashes, lambda value: value <= max_hash)
            ),
        )

    sketches = (
        bind_once(
            _build_shingles("text", width, F.xxhash64), partial(build_sketch, width)
        )
        for width in widths
    )
    probes = keyed_docs.select("key", F.explode(F.concat(*sketches)).alias("value"))
    inverted_index = signatures.select(
        F.explode("signature").alias("value"), "item", "min_hits"
    )
    posting_count = sum(row.postings for row in partition_stats)
    if fits_broadcast(inverted_index, posting_count):
        inverted_index = F.broadcast(inverted_index)
    else:
        probes = bloom_prefilter(
            probes, F.col("value"), inverted_index.select("value"), posting_count
        )
    hit_counts = (
        probes.join(inverted_index, "value").groupBy("key", "item", "min_hits").count()
    )
    return hit_counts.filter(F.col("count") >= F.col("min_hits")).select("key", "item")


def _verify_candidates(
    keyed_docs: DataFrame,
    candidates: DataFrame,
    signatures: DataFrame,
    block_count: int,
    widths: list[int],
) -> DataFrame:
    candidate_docs = bloom_prefilter(
        keyed_docs, F.col("key"), candidates.select("key"), candidates.count()
    )
    item_blocks = (
        candidates.join(signatures, "item")
        .groupBy("key", F.pmod(F.xxhash64("item"), F.lit(block_count)))
        .agg(
            F.collect_list(F.struct("item.id", "min_shared", "shingles")).alias("items")
        )
    )

    def compute_overlaps(shared_shingles: Column) -> Column:
        return F.transform(
            "items",
            lambda item: F.struct(
                item["id"].alias("item_id"),
                item["min_shared"].alias("min_shared"),
                F.size(item["shingles"]).alias("item_shingles"),
                F.size(F.array_intersect(shared_shingles, item["shingles"])).alias(
                    "shared_shingles"
                ),
            ),
        )

    doc_shingles = F.concat(
        *(_build_shingles("text", width, _join_words) for width in widths)
    )
    matched_shingles = F.array_intersect(doc_shingles, F.flatten("items.shingles"))
    pairs = candidate_docs.join(item_blocks, "key").select(
        "key", F.inline(bind_once(matched_shingles, compute_overlaps))
    )
    return pairs.filter("shared_shingles >= min_shared").distinct()


def _build_shingles(
    text_col: str, width: int, combine: Callable[..., Column]
) -> Column:
    """Apply `combine` to each sliding window of `width` words. Shorter texts are padded with nulls."""

    def combine_windows(word_array: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(word_array) - width, F.lit(0)))
        shingles = F.transform(
            starts,
            lambda start: combine(
                *(F.get(word_array, start + i) for i in range(width))
            ),
        )
        return F.when(F.size(word_array) > 0, shingles).otherwise(F.array())

    return bind_once(words(text_col), combine_windows)


def _join_words(*shingle_words: Column) -> Column:
    return F.concat_ws(" ", *shingle_words)
