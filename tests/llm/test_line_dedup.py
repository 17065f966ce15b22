"""Tests for perfect hashing and the line deduplication built on it."""

import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from retailcast.llm import line_dedup
from retailcast.llm.line_dedup import (
    MAX_BROADCAST_BYTES,
    build_line_index,
    drop_repeated_lines,
)
from retailcast.llm.perfect_hash import PerfectHash
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    lower_ascii,
    generate_random_text,
    add_conflicting_columns,
)

PARAMETRIZE_BROADCAST_LIMIT = pytest.mark.parametrize(
    "limit", [MAX_BROADCAST_BYTES, -1], ids=["broadcast", "routed"]
)


@settings(deadline=None)
@given(st.sets(st.integers(0, 2**64 - 1)))
def test_perfect_hash_maps_each_key_to_unique_slot(keys):
    keys = np.array(list(keys), np.uint64)
    assert sorted(PerfectHash.build(keys).slots(keys)) == list(range(len(keys)))


def test_perfect_hash_is_compact_and_rejects_duplicate_keys():
    keys = np.arange(100_000, dtype=np.uint64)
    perfect_hash = PerfectHash.build(keys)
    assert perfect_hash.bits.nbytes * 8 < 4 * len(keys)
    assert perfect_hash.slots(keys + len(keys)).max() < len(keys)
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(keys // 2)


def key_of(line: str) -> str:
    return lower_ascii(line.strip(" \t\n\x0b\x0c\r"))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    line_pool = [
        *generate_random_text(0, 1600, 4).split("\n"),
        "é" * 19,
        "é" * 20,
        "É" * 20,
        "\u00a0" + "x" * 20,
        "",
    ]

    def sample_line() -> str:
        line = rng.choice(line_pool if rng.random() < 0.8 else line_pool[-6:])
        return rng.choice([line, line.title(), f" \t{line}\r"])

    doc_ids = [*range(10, 160), 10, 10, None]
    generated_rows = [
        (doc_id, "\n".join(sample_line() for _ in range(8))) for doc_id in doc_ids
    ]
    return [
        *EDGE_CASE_ROWS,
        *generated_rows,
        *generated_rows[:3],
        (8, generate_random_text(0, 200_000, 4)),
    ]


@PARAMETRIZE_BROADCAST_LIMIT
@pytest.mark.parametrize("min_documents", [3, 5])
def test_dropped_lines_match_brute_force(
    spark, monkeypatch, rows, min_documents, limit
):
    monkeypatch.setattr(line_dedup, "_PROBES_PER_GROUP", 1000)
    doc_ids_by_key = defaultdict(set)
    for doc_id, text, *_ in rows:
        for key in map(key_of, (text or "").split("\n")):
            doc_ids_by_key[key] |= {doc_id} - {None} if len(key) >= 20 else set()
    docs = add_conflicting_columns(
        documents(spark, rows), "line", "shard", "result", "dropped", "n_lines"
    )
    index = build_line_index(docs, lines_per_shard=20)
    results = drop_repeated_lines(docs, index, min_documents, limit).collect()
    assert (
        len(results) == len(rows)
        and index.n_shards > 10
        and any(row.n_dropped for row in results)
    )
    for row in results:
        lines = (row.text or "").split("\n")
        expected_lines = [
            line
            for line in lines
            if len(doc_ids := doc_ids_by_key[key_of(line)]) < min_documents
            or max(doc_ids) == row.doc_id
        ]
        assert (row.n_lines, row.n_dropped) == (
            len(lines),
            len(lines) - len(expected_lines),
        )
        assert row.kept_text == "\n".join(expected_lines) and row.result == "mine"


@PARAMETRIZE_BROADCAST_LIMIT
def test_empty_index_drops_no_lines(spark, limit):
    index = build_line_index(documents(spark, []))
    results = drop_repeated_lines(
        documents(spark, EDGE_CASE_ROWS), index, 2, limit
    ).collect()
    assert [row.kept_text for row in results] == [row.text or "" for row in results]


def test_small_index_lookup_does_not_shuffle_documents(spark, rows):
    docs = documents(spark, rows[:-1])
    result = drop_repeated_lines(docs, build_line_index(docs))
    assert "Exchange" not in result._jdf.queryExecution().executedPlan().toString()
