"""Tests for text statistics, boilerplate removal and document quality filtering."""

import re
from collections import Counter

from retailcast.llm.quality import STATISTICS, QualityRules, apply_quality_rules
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_random_text,
    add_conflicting_columns,
    split_words,
)

STRICT_RULES = QualityRules(max_line_documents=2)


def compute_reference_metrics(text: str | None) -> list[int]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    return [
        len(words),
        len("".join(words)),
        len(symbols),
        len(lines) - len({*lines}),
        len(repeated_positions),
    ]


def collect_quality_results(spark, rows, rules=STRICT_RULES) -> dict:
    return {
        row.doc_id: row
        for row in apply_quality_rules(documents(spark, rows), rules).collect()
    }


def test_statistics_match_brute_force_on_edge_cases_and_long_texts(spark):
    texts = [
        "a a a",
        "a a a a",
        "a b c x a b c y a b",
        "x\n \nx\n \nx ",
        generate_random_text(1, 60_000) * 2,
    ]
    rows = [*EDGE_CASE_ROWS, *((8, text) for text in texts)]
    results = apply_quality_rules(documents(spark, rows)).collect()
    assert len(results) == len(rows)
    for row in results:
        assert [row[name] for name in STATISTICS] == compute_reference_metrics(row.text)
        assert row.base_failed and not row.kept and row.clean_text == row.text


def test_base_rule_thresholds_are_inclusive(spark):
    def make_text_with_repeat(n_unique_words: int) -> str:
        return "\n".join(
            [
                generate_random_text(1, 25),
                generate_random_text(2, n_unique_words),
                generate_random_text(1, 25),
            ]
        )

    results = collect_quality_results(
        spark,
        enumerate(
            [
                generate_random_text(3, 49),
                generate_random_text(4, 50),
                make_text_with_repeat(49),
                make_text_with_repeat(50),
            ]
        ),
    )
    assert [results[doc_id].kept for doc_id in range(4)] == [False, True, False, True]


def test_boilerplate_threshold_applies_per_host(spark):
    notices = ["Updated 12 May", "  UPDATED 3\tmay ", "updated  2024 may"]
    rows = [
        (n, f"{notices[n]}\n{generate_random_text(n, 60)}\n\n{notices[n]}", None)
        for n in range(3)
    ]
    rows += [
        (n, f"{notices[0]}\n{generate_random_text(n, 60)}", "other") for n in (3, 4)
    ]
    results = collect_quality_results(spark, rows)
    for doc_id, text, host in rows:
        row = results[doc_id]
        expected = (
            (text, 0, 0) if host else (generate_random_text(doc_id, 60) + "\n", 2, 6)
        )
        assert (
            row.kept
            and (row.clean_text, row.n_removed_lines, row.n_removed_words) == expected
        )


def test_small_host_boilerplate_is_removed_by_relative_document_frequency(spark):
    rows = [
        (
            n,
            generate_random_text(n, 60)
            + "\nShare this" * (n < 5)
            + "\nPrint" * (n < 4),
        )
        for n in range(20)
    ]
    results = collect_quality_results(spark, rows, QualityRules())
    assert results[0].clean_text == generate_random_text(0, 60) + "\nPrint"


def test_rejects_mostly_boilerplate_documents(spark):
    results = collect_quality_results(
        spark,
        [
            (n, f"{generate_random_text(0, 70)}\n{generate_random_text(n, n)}")
            for n in (29, 30, 300)
        ],
    )
    assert [(results[n].depleted, results[n].kept) for n in (29, 30)] == [
        (True, False),
        (False, True),
    ]


def test_duplicate_documents_are_not_treated_as_boilerplate(spark):
    results = collect_quality_results(
        spark, [(n, generate_random_text(0, 60)) for n in range(10)]
    )
    assert all(row.kept and row.clean_text == row.text for row in results.values())


def test_preserves_extra_columns_and_overwrites_conflicting_output_columns(spark):
    docs = add_conflicting_columns(
        documents(spark, [(1, generate_random_text(1, 60))]),
        "host",
        "line",
        "removed",
        "KEPT",
    )
    (row,) = apply_quality_rules(docs).collect()
    assert (row.host, row.removed, row["a.b c"], row.kept) == (
        "mine",
        "mine",
        "mine",
        True,
    )
