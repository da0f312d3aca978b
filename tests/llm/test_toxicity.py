import math
from random import Random

import pytest
from pyspark.sql import functions as F

from pulselake.llm.queries import ESCALATION_THRESHOLDS, read_table, toxicity_grades
from pulselake.llm.toxicity import (
    SeverityModel,
    drop_toxic,
    fit_severity,
    score_severity,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    random_text,
    table,
    collect_sorted_tuples,
    with_conflicting_columns,
)

GRADES_DDL = "doc_id long, grade int"
# Synthetic insults by severity grade: mild (1), strong (2) and severe (3).
INSULTS_BY_GRADE = {
    1: ["fizzwit", "quibbler"],
    2: ["zorchface", "wuzzock"],
    3: ["xyphax", "vexxor"],
}


def make_graded_text(seed: int) -> tuple[str, int]:
    rng = Random(seed)
    grade = rng.choice([0, 0, 0, 1, 2, 3])
    insult = rng.choice(INSULTS_BY_GRADE[grade]).capitalize() + "!" if grade else ""
    return f"{random_text(seed, 20)} {insult} {random_text(-seed, 10)}", grade


@pytest.fixture(scope="module")
def model(spark) -> SeverityModel:
    examples = {seed: make_graded_text(seed) for seed in range(100, 700)}
    docs_df = make_documents_df(
        spark,
        EDGE_CASE_DOCUMENTS + [(seed, text) for seed, (text, _) in examples.items()],
    )
    grades = [
        (1, 0),
        (2, None),
        (4, 0),
        (4, 0),
        (None, 3),
        *((seed, grade) for seed, (_, grade) in examples.items()),
    ]
    return fit_severity(
        with_conflicting_columns(docs_df),
        with_conflicting_columns(table(spark, GRADES_DDL, grades)),
    )


def test_predicts_grades_for_unseen_texts(spark, model):
    test_examples = {seed: make_graded_text(seed) for seed in range(1000, 1200)}
    scored_rows = score_severity(
        make_documents_df(
            spark, [(seed, text) for seed, (text, _) in test_examples.items()]
        ),
        model,
    ).collect()
    assert (
        list(model.thresholds) == sorted(model.thresholds)
        and len(model.thresholds) == 3
    )
    for row in scored_rows:
        grade = test_examples[row.doc_id][1]
        assert (row.grade, row.is_toxic) == (grade, grade > 0)
        assert row.expected_severity == pytest.approx(grade, abs=0.2)


def test_expected_severity_sums_cumulative_probabilities(spark):
    manual_model = SeverityModel({"fizzwit": 1.0, "zorc*": 2.0}, (1.0, 4.0))
    scored_df = score_severity(
        make_documents_df(spark, [(1, "Fizzwit, fizzwit"), (2, "fizzwit zorching")]),
        manual_model,
    )
    at_threshold, above_threshold = scored_df.orderBy("doc_id").collect()
    assert (
        at_threshold.toxic_probability,
        at_threshold.grade,
        at_threshold.is_toxic,
    ) == (0.5, 1, True)
    assert above_threshold.expected_severity == pytest.approx(
        1 / (1 + math.exp(-2)) + 1 / (1 + math.exp(1))
    )


def test_score_includes_short_words_long_stems_and_shared_stems(spark):
    manual_model = SeverityModel(
        {"xy": 1.0, "zörc*": 2.0, "zörc**": 4.0, "wuzzock*": 8.0}, (1.0,)
    )
    expected_scores = {
        "xy": 1,
        "xyz zör wuzzoc": 0,
        "Zörch zörch": 2,
        "zörch and zörching": 6,
        "XY, wuzzocks": 9,
    }
    scored_df = score_severity(
        make_documents_df(spark, list(enumerate(expected_scores))), manual_model
    )
    assert (
        dict(collect_sorted_tuples(scored_df, "text", "toxicity_score"))
        == expected_scores
    )


def test_drop_toxic_keeps_edge_case_rows_and_drops_long_text_ending_in_insult(
    spark, model
):
    clean_df = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_DOCUMENTS))
    toxic_df = with_conflicting_columns(
        make_documents_df(spark, [(None, random_text(9, 50_000) + " xyphax")])
    )
    assert collect_sorted_tuples(
        drop_toxic(clean_df.union(toxic_df), model)
    ) == collect_sorted_tuples(clean_df)


@pytest.mark.parametrize("grades", [[], [(4, 0), (5, 0)], [(4, 1)]])
def test_empty_or_single_class_training_set_predicts_non_toxic(spark, grades):
    docs_df = make_documents_df(spark, EDGE_CASE_DOCUMENTS)
    model = fit_severity(docs_df, table(spark, GRADES_DDL, grades))
    assert set(
        collect_sorted_tuples(
            score_severity(docs_df, model), "is_toxic", "expected_severity", "grade"
        )
    ) == {(False, 0.0, 0)}
    assert score_severity(make_documents_df(spark, []), model).count() == 0


def test_held_out_recall_and_precision_on_labelled_corpus(spark, data_root):
    docs_df, labels_df = (
        read_table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    is_held_out = F.pmod(F.hash("doc_id"), F.lit(4)) == 0
    train_grades_df = labels_df.filter(~is_held_out).withColumnRenamed("toxic", "grade")
    model = fit_severity(
        docs_df.repartition(8), train_grades_df, escalate_at=ESCALATION_THRESHOLDS
    )
    outcomes = collect_sorted_tuples(
        score_severity(docs_df.join(labels_df.filter(is_held_out), "doc_id"), model),
        "toxic",
        "is_toxic",
    )
    tp, fn, fp = (
        outcomes.count(outcome) for outcome in [(1, True), (1, False), (0, True)]
    )
    # With 3,000 training labels, some toxic terms are too rare to learn.
    assert tp / (tp + fn) >= 0.9 and tp / (tp + fp) >= 0.95


def test_toxicity_grades_scores_every_document(spark, tiny):
    assert collect_sorted_tuples(
        toxicity_grades(spark, tiny), "doc_id"
    ) == collect_sorted_tuples(read_table(spark, tiny, "documents"), "doc_id")
