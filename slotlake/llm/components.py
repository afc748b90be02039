"""Distributed connected components for graphs too large for a single machine."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotlake.llm.frames import Store
from slotlake.operators.joins import salted_join

CHUNK_EDGES = 2_000_000


def connected_components(
    edges: DataFrame, checkpoint: Store, chunk: int = CHUNK_EDGES
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` must have two non-null bigint columns. Each iteration contracts every partition's
    edges into star graphs, about ``chunk`` edges at a time. It then points each node at its
    grandparent (pointer jumping) and rewires the node's other edges to their endpoints' parents.
    The edge count never grows, and path lengths halve with each iteration.
    """
    while True:
        stars = checkpoint(
            edges.mapInArrow(
                partial(_contract_partition_edges, chunk), "node bigint, root bigint"
            )
        )
        parents = stars.groupBy("node").agg(F.min("root").alias("parent"))
        joined_df = salted_join(stars, parents, ["node"], ["root"], salts=2)
        joined_df = salted_join(
            joined_df, parents.toDF("root", "above"), ["root"], ["node"], salts=2
        )
        if joined_df.filter("root != parent OR above IS NOT NULL").count() == 0:
            return stars
        edges = joined_df.selectExpr(
            "IF(root = parent, node, parent) a", "coalesce(above, root) b"
        )
        edges = edges.filter("a != b").distinct()


def _contract_partition_edges(
    chunk: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer: list[np.ndarray] = []
    for batch in batches:
        for start in range(0, batch.num_rows, chunk):
            buffer.append(
                np.stack([col.to_numpy() for col in batch.slice(start, chunk).columns])
            )
            if sum(part.shape[1] for part in buffer) >= chunk:
                yield _contract_to_stars(np.hstack(buffer))
                buffer = []
    if buffer:
        yield _contract_to_stars(np.hstack(buffer))


def _contract_to_stars(edges: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
    leaves = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.record_batch({"node": nodes[leaves], "root": nodes[root[leaves]]})
