"""Distributed connected components over an edge list."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.llm.joins import aggregate_by_key
from kerbflow.operators.reuse import checkpointed
from kerbflow.sinks.output import OutputFolder

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges_df: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root ``doc_id`` to ``component_id``, the minimum ID (root) of its component.

    ``edges_df`` has two ID columns. Each task contracts its edges into stars. Overlapping stars
    are then merged by alternating large-star and small-star steps (Kiveris et al., 2014), so the
    iteration count is logarithmic in path length. No task has to load an entire component.
    """
    edges_df = checkpointed(edges_df.toDF("doc_id", "component_id"))
    n_partitions = math.ceil(max(edges_df.count(), 1) / links_per_task)
    stars_df = checkpointed(
        _contract_edges(edges_df.repartition(n_partitions), links_per_task)
    )
    while not (unresolved_df := _find_unresolved_nodes(stars_df)).isEmpty():
        reparented_df = stars_df.join(
            unresolved_df, F.col("component_id") == F.col("id"), "left"
        ).select("doc_id", F.coalesce("least", "component_id").alias("component_id"))
        merged_df = _contract_edges(
            reparented_df.repartition(n_partitions, "doc_id"), links_per_task
        )
        # Write and re-read: a checkpoint would keep Spark's size estimate, which each pass squares.
        stars_df = OutputFolder.of(edges_df.sparkSession, None).stored(
            "stars", merged_df
        )
    return stars_df


def _find_unresolved_nodes(stars_df: DataFrame) -> DataFrame:
    """Return leaf nodes that also belong to another star, with their minimum parent ID."""
    endpoints_df = stars_df.select(
        F.stack(F.lit(2), "doc_id", "component_id", "component_id", F.lit(None)).alias(
            "id", "up"
        )
    )
    return aggregate_by_key(
        endpoints_df,
        "id",
        F.min("up").alias("least"),
        F.count("*").alias("links"),
        having="least IS NOT NULL AND links > 1",
    )


def _contract_edges(edges_df: DataFrame, max_edges: int) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(
                np.stack([column.to_numpy() for column in batch.columns], axis=1)
            )
            if sum(map(len, buffer)) >= 2 * max_edges:
                yield _local_components(np.concatenate(buffer))
                buffer = []
        if buffer:
            yield _local_components(np.concatenate(buffer))

    sorted_df = edges_df.sortWithinPartitions("doc_id", "component_id")
    return sorted_df.mapInArrow(contract_partition, "doc_id long, component_id long")


def _local_components(edges: np.ndarray) -> pa.RecordBatch:
    """Map each non-root node to the minimum ID reachable through the given edges."""
    node_ids, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(-1, 2)
    parents = np.arange(len(node_ids))
    while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
        np.minimum.at(parents, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
    is_non_root = parents != np.arange(len(node_ids))
    return pa.record_batch(
        {
            "doc_id": node_ids[is_non_root],
            "component_id": node_ids[parents[is_non_root]],
        }
    )
