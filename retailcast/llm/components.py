"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations is logarithmic in component size. Each step is an aggregation and a join
that adaptive query execution can split, so no task needs all the edges of a node.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailcast.llm.frames import null_safe_join, materialize

_EDGES_PER_CONTRACTION = 1 << 20


def _edges_to_stars(edges: pa.Table) -> pa.RecordBatch:
    endpoints = np.concatenate([edges["node"].to_numpy(), edges["parent"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    src, dst = node_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    is_child = nodes[root] != nodes
    return pa.record_batch({"node": nodes[is_child], "parent": nodes[root[is_child]]})


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges into stars in bounded chunks, preserving connectivity."""
    pending = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= _EDGES_PER_CONTRACTION:
            yield _edges_to_stars(pa.Table.from_batches(pending))
            pending = []
    if pending:
        yield _edges_to_stars(pa.Table.from_batches(pending))


def _contract_and_materialize(edges: DataFrame) -> DataFrame:
    # Larger partitions contract more edges, so coalesce to one partition per core.
    # Materialize first, or each coalesced task would also hold the buffers of many joins at once.
    coalesced = materialize(edges, "edges").coalesce(
        edges.sparkSession.sparkContext.defaultParallelism
    )
    return materialize(
        coalesced.mapInArrow(_contract_edges, "node long, parent long"), "components"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's smallest parent, if it has one."""
    min_parents = edges.groupBy("node").agg(F.min("parent")).toDF("parent", "lowest")
    return null_safe_join(edges, min_parents, ["parent"]).select(
        "node", F.coalesce("lowest", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to the node's smallest parent."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("lowest"))
    child = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return null_safe_join(edges, min_parents, ["node"]).select(
        child.alias("node"), F.col("lowest").alias("parent")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has exactly one parent after adding a self-loop to each parent."""
    parents = edges.union(edges.select("parent", "parent")).groupBy("node")
    return (
        parents.agg((F.min("parent") < F.max("parent")).alias("torn"))
        .filter("torn")
        .count()
        == 0
    )


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Find the connected components of ``input_edges`` (columns ``a`` and ``b``).

    Returns one row per connected ``node``, with the smallest reachable node as its ``component``.
    The smallest node of each component is omitted.
    """
    edges = _contract_and_materialize(
        input_edges.filter(F.col("a") != F.col("b")).select(
            F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")
        )
    )
    while not _is_star_forest(edges):
        edges = _contract_and_materialize(_small_star(_large_star(edges)))
    return edges.distinct().withColumnRenamed("parent", "component")


def with_component(
    df: DataFrame, components: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Add the component id of ``node_col`` as ``output_col``. Isolated nodes use their own id."""
    joined = null_safe_join(df, components.toDF(node_col, "_component"), [node_col])
    return joined.withColumn(output_col, F.coalesce("_component", node_col)).drop(
        "_component"
    )
