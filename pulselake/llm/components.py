"""Connected components of a graph with 64-bit integer node IDs."""

from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.llm.batches import chunk_by_size
from pulselake.session import materialize_as_parquet

EDGE_SCHEMA = "node long, root long"
_EDGE_BATCH_SIZE = 1 << 20


def build_spanning_forest(
    nodes: np.ndarray, edge_blocks: Iterable[np.ndarray]
) -> pa.Table:
    """Run union-find over sorted, distinct `nodes`, linking each non-root node to the smallest in its component."""
    roots = np.arange(len(nodes))
    for blocks in chunk_by_size(
        edge_blocks, lambda edges: edges.shape[1], _EDGE_BATCH_SIZE
    ):
        endpoints = roots[np.searchsorted(nodes, np.concatenate(blocks, axis=1))]
        while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
            np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(grandparents := roots[roots], roots):
                roots = grandparents
            endpoints = roots[endpoints]
    is_non_root = roots != np.arange(len(nodes))
    return pa.table(
        {
            "node": nodes[is_non_root].view(np.int64),
            "root": nodes[roots[is_non_root]].view(np.int64),
        }
    )


def find_connected_components(edges: DataFrame, max_task_edges: int) -> DataFrame:
    """Map the nodes of `edges` (node, root) to one root per component. Nodes absent from the result are their own root.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). While there are more than `max_task_edges` edges,
    each node is merged into the lowest-hashed node among itself and its neighbours, which shrinks the graph by a
    constant fraction. A single task then solves the remaining graph, and roots are propagated back through the merges.
    """
    edges, merges = materialize_as_parquet(edges), []
    for iteration in count():
        if edges.count() <= max_task_edges:
            break
        min_endpoint = F.least(
            *(
                F.struct(F.xxhash64(F.lit(iteration), col), F.col(col).alias("id"))
                for col in ("node", "root")
            )
        )
        endpoints = edges.select(
            F.explode(F.array("node", "root")).alias("source"),
            min_endpoint.alias("first"),
        )
        merges.append(
            materialize_as_parquet(
                endpoints.groupBy("source").agg(F.min("first")["id"].alias("target"))
            )
        )
        edges = materialize_as_parquet(_contract_edges(edges, merges[-1]))

    roots = materialize_as_parquet(
        edges.repartition(1).mapInArrow(_find_local_components, EDGE_SCHEMA)
    )
    for merge_map in reversed(merges):
        joined = merge_map.join(roots, merge_map["target"] == roots["node"], "left")
        roots = materialize_as_parquet(
            joined.select(
                F.col("source").alias("node"),
                F.coalesce("root", "target").alias("root"),
            )
        )
    return roots


def _contract_edges(edges: DataFrame, merge_map: DataFrame) -> DataFrame:
    for col in ("node", "root"):
        edges = (
            edges.join(merge_map.toDF(col, "target"), col)
            .drop(col)
            .withColumnRenamed("target", col)
        )
    canonical_edges = edges.select(
        F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")
    )
    return canonical_edges.filter("node != root").distinct()


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if edge_blocks := [
        np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()])
        for batch in batches
    ]:
        yield from build_spanning_forest(
            np.unique(np.concatenate(edge_blocks, axis=1)), edge_blocks
        ).to_batches()
