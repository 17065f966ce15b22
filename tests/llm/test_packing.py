"""Tests for tokenizing documents into pieces and packing the pieces into sequences."""

import math
import os
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from retailcast.llm.packing import assemble_sequences, pack_best_fit, pack_pieces
from retailcast.llm.queries import packed_pieces
from retailcast.llm.tokenizing import DEFAULT_TOKENIZER, tokenize_into_pieces
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_random_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, table

# Fragments that may tokenize differently in the middle of a text than at its boundaries.
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u2028\u3000.,'!-1٣²aZéſ×日\u0301\U0001f600\0",
    *["  ", " ", " ", "'s", "'ll", "word", " the", "...", "<|endoftext|>"],
]


def make_pieces_df(spark, lengths):
    rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    return spark.createDataFrame(rows, "doc_id long, piece int, length long")


def count_sequences(packed: pd.DataFrame, max_tokens: int) -> int:
    """Assert that every sequence is contiguous and within `max_tokens`, then return the count."""
    ordered = packed.sort_values(["sequence_id", "offset"])
    end_offsets = ordered.groupby("sequence_id").length.cumsum()
    assert (
        end_offsets - ordered.length == ordered.offset
    ).all() and end_offsets.max() <= max_tokens
    return ordered.sequence_id.nunique()


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_piece_token_ids_match_reference_tokenizer(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    rng = random.Random(0)
    rows = [(n, "".join(rng.choices(FRAGMENTS, k=n % 60))) for n in range(10, 3000)]
    rows += [*EDGE_CASE_ROWS, (8, generate_random_text(0, 30_000))]
    expected = Counter()
    for doc_id, text, *_ in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for piece_index, stop in enumerate(
            range(len(token_ids) % 16 or 16, len(token_ids) + 1, 16)
        ):
            piece_tokens = np.array(token_ids[max(stop - 16, 0) : stop], "<u4")
            expected[
                doc_id,
                piece_index,
                stop - len(piece_tokens),
                len(piece_tokens),
                piece_tokens.tobytes(),
            ] += 1
    docs = add_conflicting_columns(documents(spark, rows), "piece", "length")
    assert (
        Counter(map(tuple, tokenize_into_pieces(docs, 16, 2, path).collect()))
        == expected
    )


def test_all_null_input_yields_only_eos_tokens(spark):
    pieces = tokenize_into_pieces(documents(spark, [(1, None)]), 16, 2)
    assert pieces.collect() == [(1, 0, 0, 1, b"\2\0\0\0")]


def test_best_fit_selects_fullest_bin_with_capacity():
    assert pack_best_fit([5, 7, 3, 5, 10, 1], 10) == (
        [0, 1, 1, 0, 4, 5],
        [0, 0, 7, 5, 0, 0],
    )


def test_underfilled_bins_merge_across_all_levels(spark):
    packed = table(
        pack_pieces(make_pieces_df(spark, [1] * 64), 64, group_size=4, fan_in=2)
    )
    assert len(packed) == 64 and count_sequences(packed, 64) == 1


def test_merging_terminates_when_pieces_cannot_be_combined(spark):
    packed = table(pack_pieces(make_pieces_df(spark, [60] * 50), 100, group_size=8))
    assert count_sequences(packed, 100) == 50


def test_multi_group_packing_is_efficient_and_independent_of_partitioning(spark):
    rng = random.Random(1)
    lengths = [min(1 + int(rng.expovariate(1 / 250)), 1024) for _ in range(6000)]
    single_partition, multi_partition = (
        table(
            pack_pieces(
                make_pieces_df(spark, lengths).repartition(n), 1024, group_size=500
            )
        )
        for n in (1, 9)
    )
    assert_same_rows(single_partition, multi_partition)
    assert count_sequences(single_partition, 1024) <= 1.005 * sum(lengths) / 1024


def test_sample_document_packing_is_near_optimal(spark, sample_dir):
    packed = table(packed_pieces(spark, sample_dir))
    assert count_sequences(packed, 1024) <= 1.01 * math.ceil(packed.length.sum() / 1024)


def test_packs_duplicate_rows_and_leaves_invalid_lengths_unassigned(spark):
    rows = [(1, 0, 5)] * 3 + [(None, None, 5), (2, 0, None), (3, 0, 0), (4, 0, 11)]
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, length long")
    packed = table(
        pack_pieces(add_conflicting_columns(pieces, "row", "bin", "item", "offset"), 10)
    )
    assert sorted(packed[packed.sequence_id.isna()].doc_id) == [2, 3, 4]
    assert count_sequences(packed[packed.length == 5], 10) == 2 and set(packed.bin) == {
        "mine"
    }


def test_assembled_sequences_contain_pieces_at_assigned_offsets(spark):
    docs = documents(spark, [(n, generate_random_text(n, n)) for n in range(40)])
    packed = pack_pieces(tokenize_into_pieces(docs, 64, 2), 64)
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    for piece in packed.collect():
        sequence = sequences[piece.sequence_id]
        assert sequence.token_ids[4 * piece.offset :].startswith(piece.token_ids)
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id
        assert len(sequence.token_ids) == 4 * sequence.n_tokens
