"""Connected components of graphs with integer vertex ids."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from tickflow.operators.components import connected_components

EDGES_SCHEMA = "id long, other long"
_EDGES_PER_TASK = 1_000_000


def with_component_roots(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``root``, the minimum ``id`` in each node's connected component. ``edges`` should be materialized.

    Each partition is first contracted to star graphs locally, which avoids most distributed iterations.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            yield to_star_edges(
                *(
                    column.to_numpy()
                    for column in pa.Table.from_batches(batches).columns
                )
            )

    star_edges = edges.repartition(edges.count() // _EDGES_PER_TASK + 1).mapInArrow(
        contract_partition, EDGES_SCHEMA
    )
    roots = connected_components(star_edges).toDF("id", "root")
    return nodes.join(roots, "id", "left").withColumn("root", coalesce("root", "id"))


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Return an ``EDGES_SCHEMA`` batch with one edge from each non-root id to its component's root."""
    ids, inverse = np.unique(np.stack([src, dst]), return_inverse=True)
    roots = ids[_connected_components(len(ids), *inverse.reshape(2, -1))]
    return pa.record_batch({"id": ids[ids != roots], "other": roots[ids != roots]})


def _connected_components(
    n_vertices: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each vertex with the smallest vertex in its connected component."""
    roots = np.arange(n_vertices)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
