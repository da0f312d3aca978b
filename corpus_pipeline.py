"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. Results are materialized as Parquet in shared storage, so losing
an executor recomputes at most part of one stage. All stages except the last return the `documents` schema.

Every stage processes texts without truncation and returns an empty table for empty input. The first four stages
pass extra columns through unchanged, regardless of their names or nulls. Rows with a null id are processed normally
but rank last when breaking ties. Duplicate rows are retained until the near-duplicate stage deduplicates them.

    spark-submit corpus_pipeline.py /data/corpus /data/sequences
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulselake.llm.decontamination import drop_contaminated
from pulselake.llm.line_dedup import deduplicate_lines
from pulselake.llm.packing import pack_pieces
from pulselake.llm.queries import (
    SEQUENCE_TOKENS,
    read_table,
    train_severity_model,
    build_token_pieces,
)
from pulselake.llm.simhash import drop_near_duplicates
from pulselake.llm.toxicity import drop_toxic
from pulselake.session import (
    build_session,
    repartition_small_scan,
    materialize_as_parquet,
)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on `labels`. Null and empty texts are kept."""
    return drop_toxic(docs, train_severity_model(spark, docs, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that appear in an earlier document and recompute n_chars. Rows left empty are kept."""
    return deduplicate_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest doc_id per near-duplicate group. Null and wordless texts form one group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from `benchmark`. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document piece with its token ids and sequence position. An empty text yields only the EOS token."""
    return pack_pieces(build_token_pieces(docs), SEQUENCE_TOKENS).pieces


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all `STAGES` to the `documents` table in `sf_dir`."""
    docs = repartition_small_scan(read_table(spark, sf_dir, "documents"))
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, de-duplicate, decontaminate and pack a corpus."
    )
    parser.add_argument(
        "corpus",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus).write.parquet(arguments.output)


if __name__ == "__main__":
    main()
