"""Fingerprint texts with Merkle trees: equal roots mean equal texts, and subtrees locate edits.

Leaves are sentences; long sentences are split further at word boundaries chosen by each word's
checksum. A paragraph is a line plus any trailing blank lines. A section is a run of paragraphs that
ends before a heading or at a boundary chosen by the paragraph's digest. This chunking is
content-defined, so an insertion leaves the other sections unchanged.
"""

import hashlib
import re
import zlib
from collections import Counter
from collections.abc import Iterable
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from retailcast.llm.batches import configure_arrow_batch_size, iter_slices
from retailcast.llm.frames import stash_input_columns, restore_input_columns

_MEAN_SECTION_PARAGRAPHS = 4
_LONG_SENTENCE_CHARS = 200
_MEAN_LEAF_WORDS = 8
_DIGEST_BYTES = 16
_PARAGRAPH = re.compile(r"[^\n]+\n*|\n+")
_SENTENCE = re.compile(r"[^.!?。！？]+[.!?。！？]*\s*|[.!?。！？]+\s*")
_WORD = re.compile(r"\S+\s*")
_HEADING = re.compile(r"#{1,6} ")
# Domain separation: a distinct prefix byte per level stops text colliding with a list of digests.
_LEAF = b"\0"
_SECTION = b"\1"
_ROOT = b"\2"
_LEAVES = b"\3"

# End offsets are in paragraphs for ``section_ends``, leaves for ``paragraph_ends``, and code points
# for ``leaf_ends``. ``leaves`` holds the concatenated leaf digests.
_TREE_TYPE = pa.struct(
    {
        "root": pa.string(),
        "sections": pa.list_(pa.binary()),
        "section_ends": pa.list_(pa.int32()),
        "paragraphs": pa.list_(pa.binary()),
        "paragraph_ends": pa.list_(pa.int32()),
        "leaves": pa.binary(),
        "leaf_ends": pa.list_(pa.int32()),
    }
)
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_DIFF_TYPE = pa.struct(
    {"likeness": pa.float64(), "removed": _SPANS_TYPE, "added": _SPANS_TYPE}
)
_TREE_BATCH_SIZE = 500


def _split_into_leaves(paragraph: str) -> list[str]:
    chunks = []
    for sentence in _SENTENCE.findall(paragraph):
        if len(sentence) <= _LONG_SENTENCE_CHARS:
            chunks.append(sentence)
            continue
        words = _WORD.finditer(sentence)
        bounds = {
            word.end()
            for word in words
            if not zlib.crc32(word[0].encode()) % _MEAN_LEAF_WORDS
        }
        chunks += (
            sentence[start:end]
            for start, end in pairwise(sorted({0, *bounds, len(sentence)}))
        )
    return chunks


def _digest(prefix: bytes, content: bytes) -> bytes:
    return hashlib.sha256(prefix + content).digest()[:_DIGEST_BYTES]


def build_tree(text: str) -> dict:
    """Build a text's Merkle tree bottom-up. A single-leaf paragraph reuses its leaf's digest."""
    lines = _PARAGRAPH.findall(text)
    leaves = []
    lengths = []
    paragraphs = []
    paragraph_ends = []
    for chunks in map(_split_into_leaves, lines):
        digests = [_digest(_LEAF, chunk.encode()) for chunk in chunks]
        leaves += digests
        lengths += map(len, chunks)
        paragraphs.append(
            digests[0] if len(digests) == 1 else _digest(_LEAVES, b"".join(digests))
        )
        paragraph_ends.append(len(leaves))
    section_ends = [
        end
        for end, paragraph in enumerate(paragraphs, 1)
        if end == len(paragraphs)
        or paragraph[0] % _MEAN_SECTION_PARAGRAPHS == 0
        or _HEADING.match(lines[end])
    ]
    sections = [
        _digest(_SECTION, b"".join(paragraphs[start:end]))
        for start, end in pairwise([0, *section_ends])
    ]
    return {
        "root": hashlib.sha256(_ROOT + b"".join(sections)).hexdigest(),
        "sections": sections,
        "section_ends": section_ends,
        "paragraphs": paragraphs,
        "paragraph_ends": paragraph_ends,
        "leaves": b"".join(leaves),
        "leaf_ends": list(accumulate(lengths)),
    }


def _unmatched_positions(
    digests: dict[int, bytes], other_digests: Iterable[bytes]
) -> list[int]:
    """Return the positions in the multiset difference of ``digests`` and ``other_digests``."""
    remaining, unmatched = Counter(other_digests), []
    for position, digest in digests.items():
        remaining[digest] -= 1
        if remaining[digest] < 0:
            unmatched.append(position)
    return unmatched


def _paragraphs_in_changed_sections(tree: dict, other: dict) -> dict[int, bytes]:
    bounds = [0, *tree["section_ends"]]
    return {
        position: tree["paragraphs"][position]
        for section in _unmatched_positions(
            dict(enumerate(tree["sections"])), other["sections"]
        )
        for position in range(bounds[section], bounds[section + 1])
    }


def _get_leaf_digests(tree: dict, paragraph_positions: list[int]) -> dict[int, bytes]:
    bounds = [0, *tree["paragraph_ends"]]
    leaves = tree["leaves"]
    return {
        position: leaves[position * _DIGEST_BYTES : (position + 1) * _DIGEST_BYTES]
        for paragraph in paragraph_positions
        for position in range(bounds[paragraph], bounds[paragraph + 1])
    }


def _leaves_to_spans(tree: dict, leaf_positions: list[int]) -> list[dict[str, int]]:
    bounds, spans = [0, *tree["leaf_ends"]], []
    for position in leaf_positions:
        if spans and spans[-1]["end"] == bounds[position]:
            spans[-1]["end"] = bounds[position + 1]
        else:
            spans.append({"start": bounds[position], "end": bounds[position + 1]})
    return spans


def compare_trees(old: dict, new: dict) -> dict:
    """Diff two trees top-down, descending into the sections, paragraphs and leaves that differ."""
    if old["root"] == new["root"]:
        return {"likeness": 1.0, "removed": [], "added": []}
    old_paragraphs = _paragraphs_in_changed_sections(old, new)
    new_paragraphs = _paragraphs_in_changed_sections(new, old)
    old_leaves = _get_leaf_digests(
        old, _unmatched_positions(old_paragraphs, new_paragraphs.values())
    )
    new_leaves = _get_leaf_digests(
        new, _unmatched_positions(new_paragraphs, old_paragraphs.values())
    )
    removed = _leaves_to_spans(
        old, _unmatched_positions(old_leaves, new_leaves.values())
    )
    added = _leaves_to_spans(new, _unmatched_positions(new_leaves, old_leaves.values()))
    changed_chars = sum(span["end"] - span["start"] for span in removed + added)
    total_chars = sum(old["leaf_ends"][-1:] + new["leaf_ends"][-1:])
    return {
        "likeness": 1 - changed_chars / total_chars,
        "removed": removed,
        "added": added,
    }


def merkle_tree(text: Column | str) -> Column:
    """Return a text's Merkle tree as a struct whose ``root`` is its fingerprint.

    A null text is treated as empty.
    """

    def build_batch(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array(map(build_tree, texts.to_pylist()), _TREE_TYPE)
                for texts in iter_slices(batch)
            ]
        )

    return F.arrow_udf(build_batch, from_arrow_type(_TREE_TYPE))(text)


def diff_trees(old: Column | str, new: Column | str) -> Column:
    """Diff two ``merkle_tree`` columns without reading the original texts.

    Returns the spans ``removed`` from the old text and ``added`` to the new, as half-open code
    point ranges, and ``likeness``: the fraction of both texts outside those spans (1 if both are
    empty). Repeated paragraphs and leaves are matched one-to-one, earliest first. Moving one
    changes the root but does not count as an edit.
    """

    def diff_batch(old_trees: pa.Array, new_trees: pa.Array) -> pa.Array:
        diffs = []
        for start in range(0, len(old_trees), _TREE_BATCH_SIZE):
            slices = (
                trees.slice(start, _TREE_BATCH_SIZE).to_pylist()
                for trees in (old_trees, new_trees)
            )
            diffs += map(compare_trees, *slices)
        return pa.array(diffs, _DIFF_TYPE)

    return F.arrow_udf(diff_batch, from_arrow_type(_DIFF_TYPE))(old, new)


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """Add the ``fingerprint`` and ``tree`` of each full ``text``, without a shuffle.

    A null text is treated as empty. Only ``text`` is used, so duplicate rows get identical results.
    """
    configure_arrow_batch_size(docs.sparkSession)
    work_df = stash_input_columns(docs, tree=merkle_tree("text"))
    return restore_input_columns(
        work_df, docs, fingerprint=F.col("tree.root"), tree=F.col("tree")
    )


def find_changed_documents(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare two fingerprinted corpus snapshots by ``doc_id``, without reading any text.

    Returns ``doc_id`` and the ``diff_trees`` fields for each document that appears in both
    snapshots with different fingerprints. Rows with a null id are excluded. For duplicate ids, the
    row with the greatest fingerprint is used.
    """

    def get_trees(snapshot: DataFrame, alias: str) -> DataFrame:
        return snapshot.groupBy("doc_id").agg(
            F.max_by("tree", "fingerprint").alias(alias)
        )

    return (
        get_trees(old, "old")
        .join(get_trees(new, "new"), "doc_id")
        .where(F.col("old.root") != F.col("new.root"))
        .select("doc_id", diff_trees("old", "new").alias("difference"))
        .select("doc_id", "difference.*")
    )
