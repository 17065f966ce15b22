"""Tests for the corpus pipeline stages, from raw documents to packed sequences."""

import zlib
from collections import Counter

import pytest

import corpus_pipeline
from retailcast.llm.packing import assemble_sequences
from retailcast.llm.queries import build_sequence_layout
from retailcast.llm.tables import DOCUMENT_COLUMNS
from retailcast.llm.tokenizing import ID_BYTES
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_random_text,
    add_conflicting_columns,
)

CONFLICTING_COLUMNS = (
    "kept",
    "clean_text",
    "kept_text",
    "n_copies",
    "copy_no",
    "size",
    "length",
    "piece",
)
STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    quote = "a sentence that three documents quote"
    rows = [
        (n, f"{generate_random_text(n, 100)}\nCookie notice", "a") for n in range(30)
    ]
    rows += [(n, f"{generate_random_text(n, 100)}\n{quote}", "b") for n in (30, 31, 32)]
    rows += [
        (40, generate_random_text(40, 100), "b"),
        (41, generate_random_text(40, 102), "b"),
        (42, "too short", "b"),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).collect()
    filtered, line_deduped, near_deduped, mixed = (
        spark.read.parquet(str(tmp_path / "out" / name)).collect()
        for name in list(STAGES)[:-1]
    )

    expected = {n: text.removesuffix("\nCookie notice") for n, text, _ in rows[:-1]}
    assert {row.doc_id: row.text for row in filtered} == expected
    expected |= {n: generate_random_text(n, 100) for n in (30, 31)}
    assert {row.doc_id: row.text for row in line_deduped} == expected
    assert {row.doc_id for row in near_deduped} == expected.keys() - {41}
    assert Counter(row.source for row in mixed) == {"a": 22, "b": 12}
    assert all(
        row.n_chars == len(row.text) and row.text == expected[row.doc_id]
        for row in mixed
    )
    assert Counter(row.doc_id for row in packed) == Counter(row.doc_id for row in mixed)


def test_packed_sequences_match_layout_checksums(spark):
    docs = documents(
        spark, [(0, generate_random_text(0, 600)), (1, "a short text"), (2, None)]
    )
    packed = STAGES["packing"](spark, docs, "")
    layout = build_sequence_layout(docs)
    sequences = {
        row.sequence_id: row.token_ids for row in assemble_sequences(packed).collect()
    }
    assert packed.drop("token_ids").columns == layout.columns and len(sequences) > 1
    for piece in layout.collect():
        token_bytes = sequences[piece.sequence_id][piece.offset * ID_BYTES :][
            : piece.length * ID_BYTES
        ]
        assert zlib.crc32(token_bytes) == piece.ids_crc32


@pytest.mark.parametrize(
    "name, n_rows",
    {
        "quality_rules": 1,
        "line_dedup": 14,
        "near_dedup": 13,
        "source_mix": 40,
        "packing": 14,
    }.items(),
)
def test_stage_handles_edge_case_rows_and_extra_columns(spark, name, n_rows):
    docs = add_conflicting_columns(
        documents(
            spark, [*EDGE_CASE_ROWS, (8, generate_random_text(0, 50_000), "long")]
        ),
        *CONFLICTING_COLUMNS,
    )
    result = STAGES[name](spark, docs, "")
    if name == "packing":
        result = result.filter("piece = 0")
    else:
        assert result.dtypes == docs.select(*DOCUMENT_COLUMNS).dtypes
    assert len(result.collect()) == n_rows


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_empty_input(spark, name):
    assert STAGES[name](spark, documents(spark, []), "").collect() == []
