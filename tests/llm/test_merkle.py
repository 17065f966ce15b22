"""Tests for Merkle tree fingerprints and change detection."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from retailcast.llm.merkle import (
    build_tree,
    find_changed_documents,
    compare_trees,
    with_fingerprints,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_random_text,
    add_conflicting_columns,
)

TEXTS = st.text("ab# é\n", max_size=12)
LINES = st.lists(
    st.sampled_from(["a\n", "bb\n", "# c\n", "dddd\n", "é\n", "ff\n\n"]), max_size=30
)


@settings(deadline=None)
@given(TEXTS, TEXTS)
def test_root_hashes_match_iff_texts_are_equal(left, right):
    assert (build_tree(left)["root"] == build_tree(right)["root"]) == (left == right)
    assert build_tree(left)["root"] != build_tree(left + "\n")["root"]


@settings(deadline=None)
@given(LINES, LINES)
def test_tree_similarity_matches_brute_force_paragraph_comparison(old_lines, new_lines):
    shared_chars = sum(map(len, (Counter(old_lines) & Counter(new_lines)).elements()))
    total_chars = sum(map(len, old_lines + new_lines))
    diff = compare_trees(build_tree("".join(old_lines)), build_tree("".join(new_lines)))
    assert diff["likeness"] == pytest.approx(
        2 * shared_chars / total_chars if total_chars else 1
    )


def test_insertion_changes_only_surrounding_sections():
    lines = generate_random_text(0, 100_000).splitlines(keepends=True)
    old_tree = build_tree("".join(lines))
    new_tree = build_tree("".join([*lines[:3], "é!\n", *lines[3:]]))
    assert (
        len(old_tree["sections"]) > 1000
        and len({*old_tree["sections"]} - {*new_tree["sections"]}) <= 1
    )
    diff = compare_trees(old_tree, new_tree)
    assert (diff["removed"], diff["added"]) == ([], [{"start": 210, "end": 213}])


@pytest.mark.parametrize("separator", [". ", "。", " "])
def test_locates_edit_within_long_line(separator):
    line = generate_random_text(0, 1000).replace("\n", separator)
    diff = compare_trees(build_tree(line), build_tree(f"{line[:3000]}é{line[3000:]}"))
    (removed,) = diff["removed"]
    assert 2800 < removed["start"] <= 3000 <= removed["end"] < 3200
    assert diff["likeness"] > 0.95


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([*"a.!。 \t\n", generate_random_text(0, 40, 40)]), max_size=12
    ).map("".join)
)
def test_leaves_cover_entire_text(text):
    assert [0, *build_tree(text)["leaf_ends"]][-1] == len(text)


def test_with_fingerprints_adds_root_hash_to_every_row(spark):
    results = with_fingerprints(
        add_conflicting_columns(documents(spark, EDGE_CASE_ROWS), "tree", "root")
    ).collect()
    assert [row.fingerprint for row in results] == [
        build_tree(r[1] or "")["root"] for r in EDGE_CASE_ROWS
    ]
    assert with_fingerprints(documents(spark, [])).collect() == []


def test_snapshot_diff_does_not_require_text_column(spark):
    old_rows = [(1, "a\nb\nc\nd"), (2, "same"), (3, None), (4, "gone"), (None, "x")]
    new_rows = [
        (1, "a\nBB\nCC\nd"),
        (1, "a\nBB\nCC\nd"),
        (2, "same"),
        (3, "new"),
        (None, "y"),
    ]
    snapshots = (
        with_fingerprints(documents(spark, rows)).drop("text")
        for rows in (old_rows, new_rows)
    )
    assert sorted(find_changed_documents(*snapshots).collect()) == [
        (1, 6 / 16, [(2, 6)], [(2, 8)]),
        (3, 0, [], [(0, 3)]),
    ]
