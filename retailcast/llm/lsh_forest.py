"""Group near-duplicate documents with a MinHash LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree is one sort order of the signatures. A document's candidates in a tree are the neighbours
with the longest common prefix, so the search depth adapts to the local density of documents. Every
edge is verified against the full shingle sets.

The cost is linear in the size of a duplicate group. Documents with identical shingle sets are
indexed once, and pairs that are already connected are skipped. If a bucket is too large for the
neighbour search to cover and spans several components, an exact search finds the remaining pairs.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailcast.llm.batches import configure_arrow_batch_size
from retailcast.llm.components import connected_components, with_component
from retailcast.llm.frames import (
    null_safe_join,
    stash_input_columns,
    materialize,
    restore_input_columns,
)
from retailcast.llm.perfect_hash import mix64
from retailcast.llm.prefix_filter import find_cross_component_candidates
from retailcast.llm.shingles import are_similar, shingle_sets, shingle_hashes
from retailcast.runtime import broadcast_if_small

# Below its root, a tree branches on a few bits of each subsequent MinHash value.
_PATH_LEVELS = 10
_BITS_PER_LEVEL = 6
_REGION_ROWS_PER_TASK = 512
_N_TOP_CANDIDATES = 2
# Prune a candidate pair if its signature match count is more than this many standard deviations
# below the count expected at the similarity threshold.
_TOLERANCE = 5


@dataclass(frozen=True)
class LshForest:
    """Similarity threshold and LSH forest parameters for near-duplicate detection.

    Texts are linked if their ``shingle_words``-word shingle sets have a Jaccard similarity of at
    least ``min_percent`` percent. A *region* is an LSH bucket: the documents that share a tree's
    first ``min_depth`` values. A pair with similarity s shares no bucket with probability
    (1 - s ** min_depth) ** n_trees, which by default is three in a million at the threshold.
    """

    shingle_words: int = 5
    min_percent: int = 80
    n_trees: int = 24
    min_depth: int = 4
    n_neighbours: int = 3
    seed: int = 42

    @property
    def n_hashes(self) -> int:
        """The number of MinHash values in a signature."""
        return self.n_trees * self.min_depth

    @property
    def min_agreement(self) -> float:
        """The minimum number of matching signature values for a pair to be verified."""
        similarity = self.min_percent / 100
        stddev = math.sqrt(self.n_hashes * similarity * (1 - similarity))
        return self.n_hashes * similarity - _TOLERANCE * stddev


def _min_hashes(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    signature = np.full(len(multipliers), np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(shingles), 2048):
        permuted = multipliers[:, None] * shingles[start : start + 2048].astype(
            np.uint32
        )
        np.minimum(signature, permuted.min(axis=1), out=signature)
    return signature


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _signature(text: Column, forest: LshForest) -> Column:
    """Compute a text's shingle count, shingle set digest, per-tree buckets and paths, and sketch.

    The sketch holds one byte of each MinHash value. Tree t reads the signature starting at index
    ``t * min_depth`` and wraps around at the end.
    """
    multipliers = np.random.default_rng(forest.seed).integers(
        1 << 32, size=forest.n_hashes
    )
    multipliers = multipliers.astype(np.uint32) | 1
    tree_offsets = np.arange(forest.n_trees) * forest.min_depth

    def compute_signatures(texts: pa.Array) -> pa.Array:
        sizes, digests, signatures = [], [], []
        for shingles in shingle_sets(texts, forest.shingle_words):
            sizes.append(len(shingles))
            digests.append(xxhash.xxh3_128_digest(shingles.tobytes()))
            signatures.append(_min_hashes(shingles, multipliers))
        hashes = mix64(np.array(signatures, np.uint64))
        buckets = np.tile(tree_offsets.astype(np.uint64), (len(texts), 1))
        paths = np.zeros_like(buckets)
        for level in range(forest.min_depth + _PATH_LEVELS):
            level_hashes = hashes[:, (tree_offsets + level) % forest.n_hashes]
            if level < forest.min_depth:
                buckets = mix64(buckets ^ level_hashes)
            else:
                paths = (paths << _BITS_PER_LEVEL) | (
                    level_hashes >> (64 - _BITS_PER_LEVEL)
                )
        fields = {
            "n_shingles": pa.array(sizes, pa.int64()),
            "digest": pa.array(digests, pa.binary()),
            "regions": _matrix_to_list_array(buckets.astype(np.int64)),
            "paths": _matrix_to_list_array(paths.astype(np.int64)),
            "sketch": _matrix_to_list_array(hashes.astype(np.int8)),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    return F.arrow_udf(
        compute_signatures,
        "struct<n_shingles: long, digest: binary, regions: array<long>, paths: array<long>,"
        " sketch: array<byte>>",
    )(text)


def _tree_entries(nodes: DataFrame) -> DataFrame:
    """Return one row per node and tree, excluding singleton buckets."""
    entries = nodes.select("node", F.inline(F.arrays_zip("regions", "paths"))).toDF(
        "node", "region", "path"
    )
    sizes = entries.groupBy("region").agg(F.count("*").alias("region_size"))
    return null_safe_join(
        entries, sizes.filter(F.col("region_size") > 1), ["region"], "inner"
    )


def _common_prefix_depth(path: Column, other: Column) -> Column:
    """Return the common prefix length of two paths, in levels below the bucket."""
    suffix_bits = F.when(path == other, 0).otherwise(
        F.length(F.bin(path.bitwiseXOR(other)))
    )
    return _PATH_LEVELS - F.ceil(suffix_bits / _BITS_PER_LEVEL)


def prefix_neighbours(entries: DataFrame, n_neighbours: int) -> DataFrame:
    """Pair each entry's ``node`` with the ``other`` nodes of greatest common prefix ``depth``.

    This is equivalent to ascending from the entry's leaf until the subtree contains
    ``n_neighbours`` other nodes or covers the bucket. Sorted by path, those nodes are all within
    ``n_neighbours`` rows of the entry. Very large buckets are salted, differently in each tree.
    """
    salt = F.pmod(
        F.xxhash64("region", "node"),
        F.ceil(F.col("region_size") / _REGION_ROWS_PER_TASK),
    )
    path_window = Window.partitionBy("region", salt).orderBy("path", "node")
    nearby = F.collect_list(F.struct("node", "path")).over(
        path_window.rowsBetween(-n_neighbours, n_neighbours)
    )
    scored = F.transform(
        F.filter("nearby", lambda entry: entry.node != F.col("node")),
        lambda entry: F.struct(
            _common_prefix_depth(F.col("path"), entry.path).alias("depth"),
            (-F.abs(F.col("path") - entry.path)).alias("closeness"),
            entry.node.alias("other"),
        ),
    )
    nearest = F.slice(F.sort_array(scored, asc=False), 1, n_neighbours)
    return (
        entries.withColumn("nearby", nearby)
        .select("node", F.inline(nearest))
        .drop("closeness")
    )


def _find_candidate_pairs(
    entries: DataFrame, nodes: DataFrame, forest: LshForest
) -> DataFrame:
    """Find candidate pairs ``a`` < ``b``; ``first_choice`` flags either node's top candidates."""
    sketches = nodes.select("node", "n_shingles", "sketch")
    pairs = (
        prefix_neighbours(entries, forest.n_neighbours)
        .select("node", "other")
        .distinct()
        .join(sketches.toDF("other", "other_n_shingles", "other_sketch"), "other")
        .join(sketches, "node")
    )
    size_cols = ("n_shingles", "other_n_shingles")
    matches = F.zip_with("sketch", "other_sketch", lambda left, right: left == right)
    agreement_window = Window.partitionBy("node").orderBy(F.desc("agreement"), "other")
    return (
        pairs.filter(
            F.least(*size_cols) * 100 >= F.greatest(*size_cols) * forest.min_percent
        )
        .select(
            "node", "other", F.size(F.array_remove(matches, False)).alias("agreement")
        )
        .withColumn("choice", F.row_number().over(agreement_window))
        .filter(F.col("agreement") >= forest.min_agreement)
        .groupBy(
            F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")
        )
        .agg((F.min("choice") <= _N_TOP_CANDIDATES).alias("first_choice"))
    )


def _distinct_nodes(df: DataFrame) -> DataFrame:
    """Return the distinct nodes of ``df``, broadcast if small so filtering avoids a shuffle."""
    nodes = materialize(df.select("node").distinct(), "node-list")
    return broadcast_if_small(nodes, nodes.count())


def _filter_by_nodes(df: DataFrame, nodes: DataFrame) -> DataFrame:
    return df.join(_distinct_nodes(nodes), "node", "left_semi")


def _pair_endpoints(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("node"))


def _verify_pairs(pairs: DataFrame, texts: DataFrame, forest: LshForest) -> DataFrame:
    pair_texts = _filter_by_nodes(texts, _pair_endpoints(pairs))
    is_similar = are_similar(
        F.col("text_a"), F.col("text_b"), forest.shingle_words, forest.min_percent
    )
    return (
        pairs.join(pair_texts.toDF("a", "text_a"), "a")
        .join(pair_texts.toDF("b", "text_b"), "b")
        .filter(is_similar)
        .select("a", "b")
    )


def _find_unresolved_members(
    dense_entries: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the entries of dense buckets that span more than one component."""
    members = with_component(
        dense_entries.select("node", "region"), components, "node", "component"
    )
    unresolved_buckets = (
        members.groupBy("region")
        .agg((F.min("component") < F.max("component")).alias("divided"))
        .filter("divided")
    )
    return null_safe_join(dense_entries, unresolved_buckets, ["region"], "left_semi")


def _find_components(
    texts: DataFrame, signatures: DataFrame, forest: LshForest
) -> DataFrame:
    eligible = signatures.filter(F.col("node").isNotNull() & (F.col("n_shingles") > 0))
    signature_cols = ("n_shingles", "regions", "paths", "sketch")
    nodes = materialize(
        eligible.groupBy("digest").agg(
            F.min("node").alias("node"),
            *(F.first(name).alias(name) for name in signature_cols)
        ),
        "distinct-sets",
    )
    duplicate_edges = null_safe_join(
        eligible.select("digest", F.col("node").alias("b")),
        nodes.select("digest", F.col("node").alias("a")),
        ["digest"],
    ).select("a", "b")

    entries = materialize(_tree_entries(nodes), "forest")
    dense_entries = entries.filter(F.col("region_size") > forest.n_neighbours + 1)
    candidates = materialize(
        _find_candidate_pairs(entries, nodes, forest), "candidates"
    )
    top_candidates = candidates.filter("first_choice")
    # Outside dense buckets the neighbour relation is symmetric, so every node with a candidate
    # appears in top_candidates.
    candidate_nodes = _pair_endpoints(top_candidates).union(
        dense_entries.select("node")
    )
    texts = materialize(
        _filter_by_nodes(texts, candidate_nodes).distinct(), "candidate-texts"
    )

    top_edges = _verify_pairs(top_candidates, texts, forest)
    initial_components = connected_components(duplicate_edges.union(top_edges))

    unverified = with_component(
        candidates.filter(~F.col("first_choice")),
        initial_components,
        "a",
        "a_component",
    )
    unverified = with_component(unverified, initial_components, "b", "b_component")
    unverified = unverified.filter(F.col("a_component") != F.col("b_component")).select(
        "a", "b"
    )
    unresolved_sets = with_component(
        _filter_by_nodes(
            texts, _find_unresolved_members(dense_entries, initial_components)
        ),
        initial_components,
        "node",
        "component",
    ).select(
        "node",
        "component",
        shingle_hashes(F.col("text"), forest.shingle_words).alias("shingles"),
    )
    remaining = unverified.union(
        find_cross_component_candidates(unresolved_sets, forest.min_percent)
    ).distinct()
    extra_edges = _verify_pairs(
        materialize(remaining, "remaining-candidates"), texts, forest
    )
    return connected_components(initial_components.toDF("a", "b").union(extra_edges))


def _find_near_duplicates(
    docs: DataFrame, forest: LshForest
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the documents with working columns, their signatures, and their components."""
    configure_arrow_batch_size(docs.sparkSession)
    work_df = stash_input_columns(
        docs,
        node=F.col("doc_id").cast("long"),
        text=F.col("text"),
        version=F.xxhash64("text"),
    )
    hashed_df = work_df.withColumn("signature", _signature(F.col("text"), forest))
    signatures = materialize(
        hashed_df.select("node", "version", "signature.*"), "signatures"
    )
    return (
        work_df,
        signatures,
        _find_components(work_df.select("node", "text"), signatures, forest),
    )


def group_near_duplicates(
    docs: DataFrame, forest: LshForest = LshForest()
) -> DataFrame:
    """Group documents into connected components by ``text`` similarity.

    Adds ``n_shingles``, ``component_id`` (the group's smallest ``doc_id``) and ``kept`` (whether
    ``doc_id`` equals ``component_id``). Words are split on ASCII whitespace, with A-Z lowercased.

    Texts are compared without truncation, and the threshold is inclusive. Texts that are null or
    have no words are never linked. Neither are rows with a null id, which are kept with a null
    component. Rows that share an id count as one document, linked through any of their texts; each
    still gets its own output row.
    """
    work_df, signatures, components = _find_near_duplicates(docs, forest)
    assignments = with_component(
        signatures.select("node", "version", "n_shingles").distinct(),
        components,
        "node",
        "component",
    )
    return restore_input_columns(
        null_safe_join(work_df, assignments, ["node", "version"]),
        docs,
        n_shingles=F.col("n_shingles"),
        component_id=F.col("component"),
        kept=F.col("component").eqNullSafe(F.col("node")),
    )


def drop_near_duplicates(docs: DataFrame, forest: LshForest = LshForest()) -> DataFrame:
    """Return only the rows that ``group_near_duplicates`` would mark as ``kept``.

    Rows with the same id and text are deduplicated. Texts are shuffled only if there are too many
    dropped ids to broadcast.
    """
    work_df, signatures, components = _find_near_duplicates(docs, forest)
    duplicate_ids = (
        signatures.groupBy("node", "version")
        .count()
        .filter(F.col("count") > 1)
        .select("node")
    )
    duplicate_ids = _distinct_nodes(duplicate_ids.join(components, "node", "left_anti"))
    excluded_ids = _distinct_nodes(components.select("node").union(duplicate_ids))
    result_df = null_safe_join(work_df, excluded_ids, ["node"], "left_anti")
    if not duplicate_ids.isEmpty():
        deduplicated_df = null_safe_join(
            work_df, duplicate_ids, ["node"], "left_semi"
        ).dropDuplicates(["node", "version"])
        result_df = result_df.unionByName(deduplicated_df)
    return restore_input_columns(result_df, docs)
