import zlib
from collections import defaultdict
from itertools import accumulate, pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pulselake.llm import tokens
from pulselake.llm.bins import best_fit_decreasing, lower_bound
from pulselake.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from pulselake.llm.queries import TOKENIZER_FILE, packing_plan
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    sort_rows,
    random_text,
    read_parquet_rows,
    table,
    collect_sorted_tuples,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *" \n\t\r.,'sA7é😀<\xa0\x85\x1c\u2003\u3000…",
    "  ",
    "\n\n",
    "'ll",
    " the",
    "<|endoftext|>",
]


def encode_texts(encoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.value.encode(pa.array(["skipped", *texts], pa.binary())[1:])
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


def reference_chunks(tokenizer, rows, capacity: int) -> list[tuple]:
    pieces = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for piece_index, (start, end) in enumerate(
            pairwise([0, *range(len(ids), 0, -capacity)[::-1]])
        ):
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    end - start,
                    np.array(ids[start:end], "<u4").tobytes(),
                )
            )
    return pieces


def validate_and_count_sequences(packed_df, capacity: int) -> int:
    """Assert that each sequence is contiguous and within capacity, then return the number of sequences."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in packed_df.select(
        "sequence_id", "offset", "length"
    ).collect():
        sequences[sequence_id].append((offset, length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert (
            list(offsets) == [0, *accumulate(lengths[:-1])] and sum(lengths) <= capacity
        )
    return len(sequences)


def optimal_bin_count(
    lengths: list[int], capacity: int, loads: tuple[int, ...] = ()
) -> int:
    if not lengths:
        return len(loads)
    first, *rest = lengths
    choices = [
        (*loads[:n], load + first, *loads[n + 1 :])
        for n, load in enumerate(loads)
        if load + first <= capacity
    ]
    return min(
        optimal_bin_count(rest, capacity, choice)
        for choice in [*choices, (*loads, first)]
    )


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join)
        | st.text(max_size=20),
        max_size=6,
    )
)
def test_per_word_encoding_matches_tokenizer(encoder, tokenizer, texts):
    assert encode_texts(encoder, texts) == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_word_cache_overflow_preserves_token_ids(spark, tokenizer, monkeypatch):
    monkeypatch.setattr(tokens, "_CACHE_BYTES", 1000)
    small_cache_encoder = tokens.broadcast_encoder(spark, TOKENIZER_FILE)
    for text in (random_text(seed % 3, 600) for seed in range(7)):
        assert encode_texts(small_cache_encoder, [text]) == [tokenizer.encode(text).ids]


def test_other_tokenizer_types_fall_back_to_full_text_encoding(spark):
    first, second, empty = encode_texts(
        tokens.broadcast_encoder(spark, "word_bpe_49k.json"), ["A  Cat.", "a cat .", ""]
    )
    assert first == second and len(first) == 3 and empty == []


@settings(deadline=None)
@given(st.integers(1, 30), st.data())
def test_lower_bound_never_exceeds_optimal_bin_count(capacity, data):
    lengths = data.draw(st.lists(st.integers(1, capacity), min_size=1, max_size=7))
    bins = best_fit_decreasing(np.array(lengths), capacity)
    assert np.bincount(bins, lengths).max() <= capacity
    assert (
        -(-sum(lengths) // capacity)
        <= lower_bound(np.array(lengths), capacity)
        <= optimal_bin_count(lengths, capacity)
    )


def test_lower_bound_is_tighter_than_total_length_bound():
    assert lower_bound(np.array([34] * 30), 100) == 15
    assert lower_bound(np.array([70] * 10 + [35] * 10), 100) == 15


def test_best_fit_selects_fullest_bin_that_fits():
    assert best_fit_decreasing(np.array([1, 4, 5, 7]), 10).tolist() == [1, 1, 1, 0]


def test_exchanges_between_suboptimal_partitions_reduce_sequence_count(spark):
    rng = Random(3)
    pieces_df = table(
        spark,
        "doc_id long, length long",
        [(n, rng.randint(15, 99)) for n in range(1500)],
    )
    baseline, exchanged = (
        pack_pieces(pieces_df, 100, partition_pieces=100, max_exchanges=limit)
        for limit in (0, 3)
    )
    assert baseline.certificates.filter("sequences > lower_bound").count() > 1
    assert validate_and_count_sequences(
        exchanged.pieces, 100
    ) < validate_and_count_sequences(baseline.pieces, 100)
    assert collect_sorted_tuples(
        exchanged.pieces, "doc_id", "length"
    ) == collect_sorted_tuples(pieces_df)
    certificates = exchanged.certificates.collect()
    assert sum(row.sequences for row in certificates) == validate_and_count_sequences(
        exchanged.pieces, 100
    )
    assert all(row.lower_bound <= row.sequences for row in certificates)
    assert set(
        baseline.certificates.filter("sequences = lower_bound").collect()
    ) <= set(certificates)


def test_splitting_packing_and_assembly_preserve_edge_case_rows(
    spark, encoder, tokenizer
):
    pieces_df = tokenize_and_split(
        with_conflicting_columns(make_documents_df(spark, EDGE_CASE_DOCUMENTS)),
        encoder,
        64,
        2,
    )
    packed_df = pack_pieces(with_conflicting_columns(pieces_df), 64).pieces
    expected = sort_rows(
        (*piece, "own row")
        for piece in reference_chunks(tokenizer, EDGE_CASE_DOCUMENTS, 64)
    )
    assert (
        collect_sorted_tuples(
            packed_df, "doc_id", "piece", "start", "length", "ids", "row"
        )
        == expected
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == validate_and_count_sequences(packed_df, 64)
    assert all(
        sequences[row.sequence_id].startswith(row.ids, 4 * row.offset)
        for row in packed_df.collect()
    )


def test_piece_exceeding_capacity_raises(spark):
    with pytest.raises(Exception, match="out of range"):
        pack_pieces(table(spark, "length long", [(11,)]), 10)


def test_empty_input_produces_no_pieces(spark, encoder):
    assert (
        pack_pieces(
            tokenize_and_split(make_documents_df(spark, []), encoder, 64, 2), 64
        ).pieces.count()
        == 0
    )


def test_packing_plan_packs_all_pieces_near_optimally(spark, tiny, tokenizer):
    pieces = reference_chunks(
        tokenizer,
        [(row["doc_id"], row["text"]) for row in read_parquet_rows(tiny, "documents")],
        1024,
    )
    plan_df = packing_plan(spark, tiny)
    expected = sort_rows((*piece[:4], zlib.crc32(piece[4])) for piece in pieces)
    assert (
        collect_sorted_tuples(
            plan_df, "doc_id", "piece", "start", "length", "ids_crc32"
        )
        == expected
    )
    assert (
        validate_and_count_sequences(plan_df, 1024)
        <= lower_bound(np.array([piece[3] for piece in pieces]), 1024) + 1
    )
