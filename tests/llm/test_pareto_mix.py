"""Tests for per-source target allocation and Pareto sampling."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from retailcast.llm.pareto_mix import (
    cycling_weights,
    mix_sources,
    named_weights,
    repeat_copies,
)
from retailcast.llm.queries import source_mix
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    add_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, table

CYCLING_WEIGHTS = cycling_weights([1, 2, 3])


def make_ten_word_documents(spark, counts_by_source: dict):
    sources = [
        source for source, count in counts_by_source.items() for _ in range(count)
    ]
    return documents(
        spark, [(n, "word " * 10, source) for n, source in enumerate(sources)]
    )


def test_excess_from_capped_sources_is_fully_redistributed(spark):
    docs = make_ten_word_documents(spark, {"B": 80, "a": 11, "é": 1, None: 8})
    mixed = (
        table(mix_sources(docs, CYCLING_WEIGHTS))
        .fillna({"source": "none"})
        .groupby("source")
    )
    expected = {"B": 400, "a": 330, "é": 30, "none": 240}
    assert mixed.target.first().to_dict() == pytest.approx(expected)
    assert mixed.taken.sum().to_dict() == expected
    assert mixed.n_copies.max().to_dict() == {"B": 1, "a": 3, "é": 3, "none": 3}


def test_downsampled_mix_respects_named_weights(spark):
    docs = make_ten_word_documents(spark, {"books": 8, None: 50, "spam": 22})
    mixed = repeat_copies(
        mix_sources(docs, named_weights({"books": 1, None: 3}), share=0.5)
    )
    assert dict(mixed.groupBy("source").count().collect()) == {"books": 10, None: 30}


def test_sample_sources_meet_targets_within_tolerance(spark, sample_dir):
    mixed = table(source_mix(spark, sample_dir))
    assert (mixed.n_copies - mixed.target // mixed.source_size).isin([0, 1]).all()
    sources = mixed.groupby("source_size")
    assert sources.target.first().sum() == pytest.approx(mixed["size"].sum())
    assert list(sources.taken.sum()) == pytest.approx(
        list(sources.target.first()), rel=0.02
    )


def test_sampling_rates_match_inclusion_probabilities(spark):
    docs = make_ten_word_documents(spark, {"web": 9000}).withColumn(
        "score", F.col("doc_id") % 3 / 2
    )
    mixed = table(mix_sources(docs, CYCLING_WEIGHTS, share=0.4, preference="score"))
    assert mixed.n_copies.sum() == 3600
    by_score = mixed.groupby("score")
    assert list(by_score.inclusion.first()) == pytest.approx([0.28, 0.4, 0.52])
    assert list(by_score.n_copies.mean()) == pytest.approx([0.28, 0.4, 0.52], abs=0.025)


def test_sampling_selects_lowest_odds_ratios(spark):
    docs = make_ten_word_documents(spark, {"web": 200}).withColumns(
        {"score": F.col("doc_id") / 200, "hash": F.xxhash64(F.lit(7), "doc_id", "text")}
    )
    mixed = table(
        mix_sources(docs, CYCLING_WEIGHTS, share=1.25, preference="score", seed=7)
    )
    uniform_draw = mixed["hash"].to_numpy().astype(np.uint64) / 2.0**64
    odds_ratio = (uniform_draw / (1 - uniform_draw)) / (
        mixed.inclusion / (1 - mixed.inclusion)
    )
    assert list(mixed.n_copies) == list(1 + (odds_ratio.rank() <= 50))


def test_mix_is_independent_of_partitioning(spark):
    rng = random.Random(0)
    rows = [(n, "w " * rng.randrange(300), rng.choice("aabc")) for n in range(600)]
    single_partition, multi_partition = (
        mix_sources(documents(spark, rows).repartition(n), CYCLING_WEIGHTS)
        for n in (1, 7)
    )
    assert_same_rows(table(single_partition), table(multi_partition), tolerance=0)


def test_assigns_copy_count_to_every_edge_case_row(spark):
    rows = [*EDGE_CASE_ROWS, (8, "word " * 200_000, "long"), (9, "", "only empty")]
    docs = add_conflicting_columns(
        documents(spark, rows), "band", "draw", "weight", "fraction", "size"
    )
    results = mix_sources(docs, CYCLING_WEIGHTS).collect()
    assert (
        len(results) == len(rows)
        and len({row for row in results if row.doc_id == 6}) == 1
    )
    for row in results:
        assert row.size == len(split_words(row.text)) and row.band == "mine"
        assert 0 <= row.n_copies <= 3 and row.taken == row.n_copies * row.size
        assert row.target <= 3 * row.source_size
