"""Connected components for graphs of any diameter."""

from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.operators.skew import group_limit, lookup_join
from gustline.session import checkpoint_to_shared_folder


def with_component(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `component`, the representative node of the connected component containing `node`.

    Nodes are bigints, and `edges` has the columns `a` and `b`. In each iteration, every task
    contracts its local edges, and only edges between the resulting components remain. The graph
    shrinks by at least a constant factor in expectation, and much faster when nearby ids are
    connected. Range partitioning spreads the edges of a high-degree node across tasks.
    """
    contractions = []
    for seed in count():
        node_labels = checkpoint_to_shared_folder(_contract_edges(edges, seed))
        parent = F.array_min("labels")
        contractions.append(node_labels.select("node", parent.alias("component")))
        boundary_nodes = node_labels.where(F.size("labels") > 1)
        if boundary_nodes.isEmpty():
            break
        contracted_edges = boundary_nodes.select(
            parent.alias("a"), F.explode("labels").alias("b")
        )
        edges = contracted_edges.where(F.col("a") != F.col("b")).distinct()

    resolved = contractions.pop()
    for fine_level in reversed(
        [df.withColumn("component", F.col("node")), *contractions]
    ):
        coarse_level = resolved.select(
            F.col("node").alias("component"), F.col("component").alias("_to")
        )
        joined = lookup_join(fine_level, coarse_level, ["component"])
        resolved = joined.withColumn("component", F.coalesce("_to", "component")).drop(
            "_to"
        )
    return resolved


def _contract_edges(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node's local component `labels`, at most one per chunk of edges."""
    chunk_size = group_limit(edges.sparkSession)

    def label_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in _iter_chunks(batches, chunk_size):
            yield label_components(chunk.to_numpy(), seed)

    forward = F.struct("a", "b")
    backward = F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    symmetric_edges = edges.select(F.inline(F.array(forward, backward)))
    sorted_edges = symmetric_edges.repartitionByRange("a", "b").sortWithinPartitions(
        "a", "b"
    )
    labelled = sorted_edges.mapInPandas(label_chunks, "node bigint, label bigint")
    return labelled.groupBy("node").agg(F.collect_set("label").alias("labels"))


def _iter_chunks(
    batches: Iterable[pd.DataFrame], chunk_size: int
) -> Iterator[pd.DataFrame]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= chunk_size:
            yield pd.concat(buffer)
            buffer = []
    if buffer:
        yield pd.concat(buffer)


def label_components(edges: np.ndarray, seed: int) -> pd.DataFrame:
    """Label each connected component with one of its nodes, chosen pseudorandomly from `seed`."""
    priorities = pd.util.hash_array(edges.ravel() ^ seed)
    _, first_indices, endpoints = np.unique(
        priorities, return_index=True, return_inverse=True
    )
    nodes = edges.ravel()[first_indices]
    endpoints = endpoints.reshape(-1, 2)
    parent = np.arange(len(nodes))
    while len(endpoints):
        np.minimum.at(parent, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
    return pd.DataFrame({"node": nodes, "label": nodes[parent]})
