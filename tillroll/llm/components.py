"""Distributed connected components for graphs too large for one machine."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, pmod, xxhash64

from tillroll.plans.joins import join_lookup
from tillroll.plans.staging import stage


def connected_components(
    edges_df: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edges_df`` is a materialized edge list with two non-null id columns. Root nodes get no row.

    Each iteration contracts partitions of ``links_per_task`` edges into stars, then repoints each
    edge to its root's root (pointer jumping). Edges are first partitioned by both endpoints, then by
    the larger endpoint once each node has at most one such edge per partition. This prevents
    high-degree nodes from causing skew.
    """
    edges_df = edges_df.toDF("node", "root")
    partition_keys = ["node", "root"]
    edge_count = edges_df.count()
    while True:
        num_partitions = max(1, math.ceil(edge_count / links_per_task))
        partitioned_df = edges_df.withColumn(
            "portion", pmod(xxhash64(*partition_keys), lit(num_partitions))
        )
        stars_df = stage(
            partitioned_df.groupBy("portion").applyInArrow(
                _contract_edges, "node long, root long"
            )
        )
        if num_partitions == 1:
            return stars_df
        min_roots_df = stage(
            stars_df.groupBy("node").agg(F.min("root")).toDF("root", "above")
        )
        ancestors_df = stage(join_lookup(stars_df, min_roots_df, ["root"], "left"))
        edge_count, unresolved_count = ancestors_df.agg(
            count("*"), count("above")
        ).first()
        if not unresolved_count and edge_count == min_roots_df.count():
            return stars_df
        edges_df = ancestors_df.select("node", coalesce("above", "root").alias("root"))
        partition_keys = ["node"]


def _contract_edges(edges: pa.Table) -> pa.Table:
    endpoints = np.concatenate([edges["node"].to_numpy(), edges["root"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    left, right = node_indices.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (left != right).any():
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        left, right = parent[left], parent[right]
    is_non_root = parent != np.arange(len(nodes))
    return pa.table({"node": nodes[is_non_root], "root": nodes[parent[is_non_root]]})
