import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pulselake.session import materialize_as_parquet
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    random_text,
    table,
    collect_sorted_tuples,
    with_conflicting_columns,
)

QUESTION = random_text(900, 30)
PASSAGE = random_text(901, 60)
ORIGINAL = random_text(902, 3000)
# "zorchface" is a synthetic toxic term.
LABELLED_DOCUMENTS = [
    (n, random_text(5000 + n, 30) + " zorchface" * (n % 4 == 0))
    for n in range(100, 200)
]
INJECTED_DOCUMENTS = [
    (20, f"Zorchface! {random_text(20, 40)}\n{PASSAGE}"),
    (21, f"{random_text(21, 40)}\n{PASSAGE}"),
    (22, f"{PASSAGE}\n{random_text(22, 40)}"),
    (23, ORIGINAL),
    (24, ORIGINAL + " again"),
    (25, ORIGINAL),
    (26, f"{random_text(26, 200)} {QUESTION} {random_text(27, 200)}"),
]


@pytest.fixture
def corpus(spark, tmp_path) -> str:
    labels_df = table(
        spark,
        "doc_id long, toxic int",
        [(n, int(n % 4 == 0)) for n, _ in LABELLED_DOCUMENTS] + [(1, None)],
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    table(spark, "item_id long, text string", [(1, QUESTION), (2, None)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def make_pipeline_input_df(spark, rows):
    docs_df = make_documents_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    return with_conflicting_columns(
        docs_df.withColumn("lang", F.lit(None).cast("string"))
    )


def test_each_stage_removes_only_its_target_content(spark, corpus):
    docs_df = source_df = make_pipeline_input_df(
        spark, EDGE_CASE_DOCUMENTS + INJECTED_DOCUMENTS + LABELLED_DOCUMENTS
    )
    removed_ids_by_stage, texts_by_stage = {}, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, materialize_as_parquet(
            stage(spark, docs_df, corpus)
        )
        assert docs_df.dtypes == source_df.dtypes
        assert set(collect_sorted_tuples(docs_df, *CONFLICTING_COLUMN_NAMES)) == {
            tuple(f"own {name}" for name in CONFLICTING_COLUMN_NAMES)
        }
        assert docs_df.filter("NOT n_chars <=> length(text)").isEmpty()
        removed_ids_by_stage[name] = [
            doc_id
            for (doc_id,) in collect_sorted_tuples(
                input_df.select("doc_id").exceptAll(docs_df.select("doc_id"))
            )
        ]
        texts_by_stage[name] = dict(collect_sorted_tuples(docs_df, "doc_id", "text"))

    assert removed_ids_by_stage == {
        "toxicity": [*range(100, 200, 4), 20],
        "line_dedup": [],
        "simhash_near_dedup": [2, 24, 25, 3, 4, None],
        "benchmark_decontamination": [26],
    }
    # The toxicity stage drops document 20, so document 21 has the first occurrence of the passage.
    assert [texts_by_stage["line_dedup"][n] for n in (21, 22, 25)] == [
        INJECTED_DOCUMENTS[1][1],
        random_text(22, 40),
        "",
    ]
    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, corpus)
    assert collect_sorted_tuples(
        pieces_df.filter("piece = 0"), "doc_id"
    ) == collect_sorted_tuples(docs_df, "doc_id")


def test_pipeline_handles_empty_corpus(spark, corpus):
    make_pipeline_input_df(spark, []).write.parquet(f"{corpus}/documents.parquet")
    result_df = corpus_pipeline.run(spark, corpus)
    assert result_df.isEmpty() and {"doc_id", "ids", "sequence_id", "offset"} <= set(
        result_df.columns
    )
