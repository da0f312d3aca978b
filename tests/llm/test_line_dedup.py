from random import Random

import pyarrow.parquet as pq
import pytest

from pulselake.llm.line_dedup import LineRuns, drop_repeated_lines, deduplicate_lines
from pulselake.llm.queries import repeated_line_report
from pulselake.llm.queries_sql import LINE_DEDUP_SQL
from pulselake.sources.folders import Folder
from tests.llm.support import (
    make_documents_df,
    sort_rows,
    get_executed_plan,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, run_sql


def make_overlapping_documents(doc_ids: range) -> list[tuple[int, str]]:
    return [
        (
            doc_id,
            "\n".join(
                f"line number {line}"
                for line in [0, *Random(doc_id).choices(range(400), k=6)]
            ),
        )
        for doc_id in doc_ids
    ]


def reference_line_dedup(rows: list[tuple[int, str]]) -> list[tuple[int, str]]:
    seen_lines, deduped_rows = set(), []
    for doc_id, text in rows:
        deduped_rows.append(
            (
                doc_id,
                "\n".join(line for line in text.split("\n") if line not in seen_lines),
            )
        )
        seen_lines.update(text.split("\n"))
    return deduped_rows


def test_handles_edge_case_rows(spark):
    many_lines = [f"one of many lines, {n}" for n in range(30_000)]
    short_lines = "short\n" + "é" * 9
    cases = [
        (1, f"A shared line\n{short_lines}\nA shared line\nÉcole du soir", None, 5, 0),
        (
            2,
            f" \ta SHARED line\r\n{short_lines}\nécole du soir\n",
            f"{short_lines}\nécole du soir\n",
            5,
            1,
        ),
        (3, "a shared line\na shared line", "", 2, 2),
        (3, "a shared line\na shared line", "", 2, 2),
        (4, "0123456789\n\xa0a shared line", None, 2, 0),
        (4, "a shared line\n0123456789", "0123456789", 2, 1),
        (None, "0123456789\nonly without an id", "only without an id", 2, 1),
        (None, "only without an id", None, 1, 0),
        (5, None, None, 1, 0),
        (6, "", None, 1, 0),
        (-7, "\n".join(many_lines[::2]), None, 15_000, 0),
        (8, "\n".join(many_lines), "\n".join(many_lines[1::2]), 30_000, 15_000),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [case[:2] for case in cases])
    )
    expected = [
        (doc_id, text if deduped_text is None else deduped_text, *counts)
        for doc_id, text, deduped_text, *counts in cases
    ]
    assert collect_sorted_tuples(
        drop_repeated_lines(docs_df), "doc_id", "text", "n_lines", "n_dropped"
    ) == sort_rows(expected)
    expected_df = with_conflicting_columns(
        make_documents_df(spark, [row[:2] for row in expected])
    )
    assert collect_sorted_tuples(
        deduplicate_lines(docs_df, batches=1)
    ) == collect_sorted_tuples(expected_df)


def test_incremental_loads_deduplicate_against_compacted_runs_idempotently(
    spark, tmp_path
):
    runs = LineRuns(Folder(spark, str(tmp_path)), buckets=3, fan_in=2)
    first_load = make_overlapping_documents(range(100, 160))
    second_load = make_overlapping_documents(range(60))
    expected = reference_line_dedup(first_load + second_load)

    def run_dedup(rows, first_batch: int) -> list[tuple]:
        return collect_sorted_tuples(
            deduplicate_lines(
                make_documents_df(spark, rows),
                batches=3,
                runs=runs,
                first_batch=first_batch,
            )
        )

    assert run_dedup(first_load, 0) == sort_rows(expected[:60])
    assert (
        run_dedup(second_load, runs.batch_count())
        == run_dedup(second_load, 3)
        == sort_rows(expected[60:])
    )
    assert runs.live_spans(7) == [range(0, 4), range(4, 6), range(6, 7)]
    buckets = [
        pq.read_table(file)["line_hash"].to_pylist()
        for file in (tmp_path / "run-0-4").glob("*.parquet")
    ]
    assert len(buckets) == 3 and all(
        hashes == sorted(set(hashes)) for hashes in buckets
    )
    assert not [
        entry
        for entry in spark.catalog.listTables()
        if entry.name.startswith("line_run_")
    ]
    with pytest.raises(ValueError, match="has not been added"):
        run_dedup(second_load, 7)


def test_batch_join_does_not_shuffle_bucketed_runs(spark, tmp_path, monkeypatch):
    def capture_plan_and_write(runs: LineRuns, span: range, entries_df) -> None:
        plans.append(get_executed_plan(entries_df))
        original_write(runs, span, entries_df)

    plans, original_write = [], LineRuns._write
    monkeypatch.setattr(LineRuns, "_write", capture_plan_and_write)
    docs_df = make_documents_df(spark, make_overlapping_documents(range(30)))
    drop_repeated_lines(
        docs_df, batches=3, runs=LineRuns(Folder(spark, str(tmp_path)), buckets=8)
    )
    assert plans[2].count("SortMergeJoin") == plans[2].count("Bucketed: true") == 2
    assert plans[2].count("Exchange") == plans[0].count("Exchange")


def test_handles_empty_input(spark):
    assert drop_repeated_lines(make_documents_df(spark, [])).count() == 0


def test_repeated_line_report_matches_reference_sql(spark, small):
    assert_rows_equal(
        repeated_line_report(spark, small), run_sql(small, LINE_DEDUP_SQL)
    )
