"""Helpers for building small test corpora. All text is synthetic."""

import re
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import make_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key row note value item items count rank root node fingerprint chunks position positions line_hash n_lines "
    "n_dropped partition length offset sequence_id piece all grade is_toxic toxicity_score has hash host path rule "
    "verdict tokens payload sha1 owner place is_whole segment"
).split()


def random_text(seed: int, word_count: int) -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices("aeioubdgklmnrstéß", k=rng.randint(2, 7)))
        for _ in range(word_count)
    )


def make_documents_df(spark, rows: list[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from (doc_id, text) pairs."""
    return table(spark, "doc_id long, text string", rows)


def table(spark, ddl: str, rows: list[tuple]) -> DataFrame:
    column_names = re.findall(r"(?:^|, )(\w+) ", ddl)
    return make_df(
        spark, ddl, [dict(zip(column_names, row)) for row in rows]
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit(f"own {name}")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(tuple(row) for row in df.select(*columns or "*").collect())


def sort_rows(rows) -> list:
    return sorted(rows, key=repr)


def read_parquet_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\n "),
    (4, random_text(4, 30)),
    (4, random_text(4, 30)),
    (5, random_text(5, 30)),
    (5, random_text(55, 30)),
    (None, random_text(6, 30)),
    (None, None),
    (7, "\n".join(random_text(seed, 20) for seed in range(100, 2100))),
    (-8, "Ünïcödé 😀 \x00 text, <|endoftext|> ends"),
]
