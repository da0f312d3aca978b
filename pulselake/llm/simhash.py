"""Near-duplicate detection with SimHash (Charikar, 2002), using vantage-point trees to find all similar fingerprints.

Only fingerprints are shuffled. `fingerprint_links` builds edges between similar fingerprints, and `components` groups
them into connected components.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulselake.llm.batches import iter_texts
from pulselake.llm.components import find_connected_components
from pulselake.llm.fingerprint_links import build_fingerprint_edges
from pulselake.llm.frames import row_join_key, encode_utf8, bloom_anti_join
from pulselake.operators.keyed import first_per_key
from pulselake.session import materialize_as_parquet

_SEED = 42


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of the full text. Each bit is set if over half of the shingles' XXH64 hashes set it.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Repeated shingles count once per occurrence. A
    text with fewer than `shingle_words` words is a single shingle, and a null or blank text has fingerprint 0.
    """

    def compute_fingerprint(text: bytes) -> bytes:
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
        )
        hashes = b"".join([xxhash.xxh64_digest(shingle, _SEED) for shingle in shingles])
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
        return np.packbits(bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2).tobytes()

    @F.arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(map(compute_fingerprint, iter_texts(texts))), ">i8"
            ).astype(np.int64)
        )

    return fingerprint_udf(encode_utf8(text))


def find_near_duplicate_groups(
    docs_df: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    task_rows: int = 500_000,
) -> DataFrame:
    """Return doc_id, fingerprint and component_id for each row of `docs_df` (doc_id, text).

    Fingerprints within a Hamming distance of `max_distance` are linked, and component_id is the smallest doc_id in the
    connected component. The search is exact, so no link is missed. Each task holds at most about twice `task_rows`
    fingerprints.

    Null and blank texts share fingerprint 0 and are linked like any other. Duplicate rows are preserved. component_id
    is null only if every id in the component is null. Long texts are not truncated. Other columns are ignored, and
    empty input produces empty output.
    """
    members_df = _assign_components(docs_df, shingle_words, max_distance, task_rows)
    component_ids_df = materialize_as_parquet(
        members_df.groupBy("root").agg(F.min("key.id").alias("component_id"))
    )
    return members_df.join(component_ids_df, "root").select(
        F.col("key.id").alias("doc_id"), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    task_rows: int = 500_000,
) -> DataFrame:
    """Keep exactly one unchanged row, with the smallest doc_id, per group found by `find_near_duplicate_groups`."""
    key_counts_df = (
        _assign_components(docs_df, shingle_words, max_distance, task_rows)
        .groupBy("root", "key")
        .count()
    )
    min_key = F.min(F.struct(F.isnull("key.id"), "key", "count"))
    canonical_keys_df = materialize_as_parquet(
        key_counts_df.groupBy("root")
        .agg(min_key.alias("first"))
        .select("first.key", "first.count")
    )
    retained_df = bloom_anti_join(
        docs_df,
        row_join_key(),
        key_counts_df.join(canonical_keys_df, "key", "left_anti"),
    )
    if canonical_keys_df.filter("count > 1").isEmpty():
        return retained_df
    keyed_df = retained_df.select(
        row_join_key().alias("key"), F.struct("*").alias("row")
    ).withColumn("rank", F.hash(F.to_json("row")))
    return first_per_key(keyed_df, ["key"], ["rank"]).select("row.*")


def _assign_components(
    docs_df: DataFrame, shingle_words: int, max_distance: int, task_rows: int
) -> DataFrame:
    """Return each row's join key, its fingerprint, and the root fingerprint of its connected component."""
    fingerprints_df = materialize_as_parquet(
        docs_df.select(
            row_join_key().alias("key"),
            simhash("text", shingle_words).alias("fingerprint"),
        )
    )
    roots_df = find_connected_components(
        build_fingerprint_edges(fingerprints_df, max_distance, task_rows), task_rows
    )
    joined_df = fingerprints_df.join(
        roots_df, fingerprints_df["fingerprint"] == roots_df["node"], "left"
    )
    return joined_df.select(
        "key", "fingerprint", F.coalesce("root", "fingerprint").alias("root")
    )
