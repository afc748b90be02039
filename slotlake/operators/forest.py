"""Compute roots, depths and subtree sums in a forest whose paths may be millions of nodes long.

A forest is a DataFrame with a non-negative bigint ``id`` and a ``parent`` that is null or the id
of another row. Nodes are partitioned into chunks by id range, which bounds each task's input
regardless of tree shape. Each task applies path compression within its chunk. This leaves a much
smaller forest of *boundary nodes*, the nodes at which paths enter a chunk, which is resolved by
pointer jumping: self-joins that double the distance covered on each iteration.

Results are correct for any id assignment. When parent ids closely precede their children's, as
with blocks in slot order, there is only about one boundary node per chunk.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif, struct

from slotlake.functions.clock import floor_to
from slotlake.operators.joins import salted_join
from slotlake.session import materialize

CHUNK_SIZE = 65_536
_NO_PARENT = -1

ColumnArrays = dict[str, np.ndarray]


def find_roots(nodes: DataFrame, chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """Return each node's ``id``, the ``root`` of its tree and its ``depth`` (0 for a root)."""
    paths = _compute_paths_within_chunks(nodes.select("id", "parent"), chunk_size)
    if _has_unresolved_paths(paths):
        boundary_ids = paths.filter(col("exit").isNotNull()).select(
            col("exit").alias("id")
        )
        boundary_nodes = materialize(
            paths.join(boundary_ids.distinct(), "id", "left_semi")
        )
        while _has_unresolved_paths(boundary_nodes):
            boundary_nodes = materialize(_extend_paths(boundary_nodes, boundary_nodes))
        paths = _extend_paths(paths, boundary_nodes)
    return paths.select("id", col("top").alias("root"), col("steps").alias("depth"))


def compute_subtree_sums(nodes: DataFrame, chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """Return each node's ``id``, bigint ``weight`` and subtree ``total``, including itself."""
    paths = _compute_paths_within_chunks(
        nodes.select("id", "parent", "weight"), chunk_size
    )
    if _has_unresolved_paths(paths):
        paths = paths.join(_sum_cross_chunk_weights(paths), "id", "left").fillna(
            0, ["inflow"]
        )
    else:
        paths = paths.withColumn("inflow", lit(0).cast("bigint"))

    def sum_chunk_subtrees(
        columns: ColumnArrays, parent_idx: np.ndarray
    ) -> ColumnArrays:
        total = columns["weight"] + columns["inflow"]
        ancestor_idx = parent_idx.copy()
        while (active_idx := np.flatnonzero(ancestor_idx >= 0)).size:
            np.add.at(total, ancestor_idx[active_idx], total[active_idx])
            ancestor_idx[active_idx] = ancestor_idx[ancestor_idx[active_idx]]
        return {"total": total}

    weighted = paths.select("id", "parent", "weight", "inflow")
    return _apply_per_chunk(weighted, chunk_size, sum_chunk_subtrees, ["total"]).select(
        "id", "weight", "total"
    )


def _compute_paths_within_chunks(nodes: DataFrame, chunk_size: int) -> DataFrame:
    """Add ``top`` (highest in-chunk ancestor), ``steps`` (its distance) and ``exit`` (its parent)."""

    def compress_paths(columns: ColumnArrays, parent_idx: np.ndarray) -> ColumnArrays:
        top_idx = np.where(parent_idx >= 0, parent_idx, np.arange(len(parent_idx)))
        steps = (parent_idx >= 0).astype(np.int64)
        while steps[top_idx].any():
            steps = steps + steps[top_idx]
            top_idx = top_idx[top_idx]
        return {
            "top": columns["id"][top_idx],
            "steps": steps,
            "exit": columns["parent"][top_idx],
        }

    paths = _apply_per_chunk(
        nodes, chunk_size, compress_paths, ["top", "steps", "exit"]
    )
    return materialize(paths.withColumn("exit", nullif("exit", lit(_NO_PARENT))))


def _apply_per_chunk(
    nodes: DataFrame,
    chunk_size: int,
    func: Callable[[ColumnArrays, np.ndarray], ColumnArrays],
    new_cols: list[str],
) -> DataFrame:
    """Apply ``func`` to each chunk's columns and parent row indices (-1 if not in the chunk)."""

    def process_chunk(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        columns = {name: table[name].to_numpy() for name in table.column_names}
        candidate_idx = np.minimum(
            np.searchsorted(columns["id"], columns["parent"]), len(table) - 1
        )
        parent_idx = np.where(
            columns["id"][candidate_idx] == columns["parent"], candidate_idx, -1
        )
        return pa.table(columns | func(columns, parent_idx))

    schema = ", ".join(f"`{name}` bigint" for name in [*nodes.columns, *new_cols])
    filled = nodes.fillna(_NO_PARENT, ["parent"])
    return filled.groupBy(floor_to("id", chunk_size)).applyInArrow(
        process_chunk, schema
    )


def _has_unresolved_paths(paths: DataFrame) -> bool:
    return not paths.filter(col("exit").isNotNull()).isEmpty()


def _join_boundary_nodes(paths: DataFrame, boundary_nodes: DataFrame) -> DataFrame:
    """Add ``onward``, a struct holding the boundary node that each path's ``exit`` refers to."""
    lookup = boundary_nodes.select(struct("*").alias("onward")).withColumn(
        "exit", col("onward.id")
    )
    return salted_join(paths, lookup, ["exit"], ["id"])


def _extend_paths(paths: DataFrame, boundary_nodes: DataFrame) -> DataFrame:
    return _join_boundary_nodes(paths, boundary_nodes).select(
        "id",
        coalesce("onward.top", "top").alias("top"),
        (col("steps") + coalesce(col("onward.steps") + 1, lit(0))).alias("steps"),
        "onward.exit",
    )


def _sum_cross_chunk_weights(paths: DataFrame) -> DataFrame:
    """For each boundary node, sum the weights of the subtrees attached to it from other chunks."""

    def sum_by_exit(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
        cross_chunk = df.filter(col("exit").isNotNull())
        return cross_chunk.groupBy(col("exit").alias("id")).agg(
            F.sum(value_col).alias(output_col)
        )

    boundary_nodes = paths.select("id", "exit").join(
        sum_by_exit(paths, "weight", "inflow"), "id"
    )
    boundary_nodes = materialize(boundary_nodes)
    while _has_unresolved_paths(boundary_nodes):
        propagated = (
            _join_boundary_nodes(boundary_nodes, boundary_nodes)
            .join(sum_by_exit(boundary_nodes, "inflow", "farther"), "id", "left")
            .withColumn("inflow", col("inflow") + coalesce("farther", lit(0)))
        )
        boundary_nodes = materialize(propagated.select("id", "onward.exit", "inflow"))
    return boundary_nodes.select("id", "inflow")
