"""Connected components for graphs whose edges never cross tenants.

A tenant with few enough edges is processed in a single task. Larger graphs are contracted with
joins and aggregations until they fit: each node is mapped to the member of its neighbourhood with
the lowest random rank. Each iteration removes a constant fraction of the nodes, regardless of graph
diameter (Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020).
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluiceway.operators.joins import join_by_size, join_salted
from sluiceway.workspace import checkpoint_eagerly, materialize_to_parquet

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Compute connected components from undirected edges ``(fi_id, a, b)``. Nulls are not allowed.

    Returns one row per ``node`` with its ``component``, identified by the smallest node, and the
    component's ``size``. Use a self-loop to include an isolated node. If ``edges_per_task`` is 0,
    every tenant's graph is contracted until no edges remain.
    """
    small_df, large_df = _split_by_size(edges.select("fi_id", "a", "b"), edges_per_task)
    small_result_df = _find_roots_per_tenant(small_df)
    if large_df is None:
        return small_result_df

    roots_df = materialize_to_parquet(
        _find_roots(materialize_to_parquet(large_df, "edges"), edges_per_task, seed=0),
        "roots",
    )
    components_df = roots_df.groupBy("fi_id", "root").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return small_result_df.unionByName(
        join_salted(roots_df, components_df, ["fi_id", "root"]).drop("root")
    )


def _split_by_size(
    edges: DataFrame, edges_per_task: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the edges of tenants that fit in one task, and the remaining edges or ``None``."""
    if not edges_per_task:
        return edges.limit(0), None if edges.isEmpty() else edges
    counts_df = edges.groupBy("fi_id").count()
    large_tenants_df = checkpoint_eagerly(
        counts_df.filter(F.col("count") > edges_per_task).select("fi_id")
    )
    if large_tenants_df.isEmpty():
        return edges, None
    return (
        join_by_size(edges, large_tenants_df, ["fi_id"], "left_anti"),
        join_by_size(edges, large_tenants_df, ["fi_id"], "left_semi"),
    )


def _find_roots(edges: DataFrame, edges_per_task: int, seed: int) -> DataFrame:
    """Map each ``node`` to a ``root`` that uniquely identifies its component."""
    parents = materialize_to_parquet(_choose_parents(edges, seed), "parents")
    small_df, large_df = _split_by_size(
        materialize_to_parquet(_contract_edges(edges, parents), "edges"), edges_per_task
    )
    parent_roots_df = _find_roots_per_tenant(small_df).select(
        "fi_id", "node", F.col("component").alias("root")
    )
    if large_df is not None:
        parent_roots_df = parent_roots_df.unionByName(
            _find_roots(large_df, edges_per_task, seed + 1)
        )
    return join_salted(
        parents,
        parent_roots_df.withColumnRenamed("node", "parent"),
        ["fi_id", "parent"],
        "left",
    ).select("fi_id", "node", F.coalesce("root", "parent").alias("root"))


def _choose_parents(edges: DataFrame, seed: int) -> DataFrame:
    """Choose the lowest-ranked member of each node's neighbourhood as its parent.

    Ranks are hashes rather than random numbers, so task retries are deterministic.
    """
    ranked_endpoints = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("rank"),
            F.col(endpoint).alias("parent"),
        )
        for endpoint in ("a", "b")
    ]
    return (
        edges.withColumn("lowest", F.least(*ranked_endpoints))
        .select("fi_id", "lowest", F.explode(F.array("a", "b")).alias("node"))
        .groupBy("fi_id", "node")
        .agg(F.min("lowest")["parent"].alias("parent"))
    )


def _contract_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Replace each endpoint with its parent, dropping self-loops and duplicate edges."""
    joined_df = edges
    for endpoint in ("a", "b"):
        lookup_df = parents.withColumnsRenamed(
            {"node": endpoint, "parent": f"parent_{endpoint}"}
        )
        joined_df = join_salted(
            joined_df, lookup_df, ["fi_id", endpoint], keys_from=edges
        )
    parent_cols = ("parent_a", "parent_b")
    return (
        joined_df.select(
            "fi_id",
            F.least(*parent_cols).alias("a"),
            F.greatest(*parent_cols).alias("b"),
        )
        .filter(F.col("a") != F.col("b"))
        .distinct()
    )


def _find_roots_per_tenant(edges: DataFrame) -> DataFrame:
    node_type = edges.schema["a"].dataType.simpleString()
    schema = f"fi_id bigint, node {node_type}, component {node_type}, size bigint"
    return edges.groupBy("fi_id").applyInArrow(_solve_tenant, schema)


def min_reachable_nodes(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest node index reachable from each node via the edges ``(a, b)``."""
    root = np.arange(num_nodes)
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, root[root]):
            root = root[root]
        roots_differ = root[a] != root[b]
        a = root[a[roots_differ]]
        b = root[b[roots_differ]]
    return root


def _solve_tenant(edges: pa.Table) -> pa.Table:
    """Run union-find on nodes indexed in sorted order, so each root is its component's minimum."""
    nodes = pc.unique(pa.chunked_array(edges["a"].chunks + edges["b"].chunks)).sort()
    a, b = (pc.index_in(edges[endpoint], nodes).to_numpy() for endpoint in ("a", "b"))
    root = min_reachable_nodes(a, b, len(nodes))
    return pa.table(
        {
            "fi_id": pa.repeat(edges["fi_id"][0], len(nodes)),
            "node": nodes,
            "component": nodes.take(root),
            "size": np.bincount(root)[root],
        }
    )
