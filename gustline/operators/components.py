"""Connected components by iterative graph contraction.

Each iteration covers the graph with connected sets, labels each set with one of its nodes (the
root) and links the roots of overlapping sets. The contracted graph has the same components and is
smaller by a constant factor, so even long chains take a logarithmic number of iterations. See
Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local Contractions" (2018).
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.operators.joins import skew_join
from gustline.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

_MAX_EDGES_IN_MEMORY = 2_000_000


def connected_components(
    edges_df: DataFrame, locality_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``node`` and ``component`` for every node with an edge to another node.

    Args:
        edges_df: Undirected edges between the 64-bit node IDs ``one`` and ``other``.
        locality_cols: Sort columns that tend to co-locate connected edges. Each partition's
            components are first computed in memory, so good locality reduces shuffling.
    """
    edges_df = edges_df.filter(F.col("one") != F.col("other"))
    if locality_cols:
        edges_df = edges_df.repartitionByRange(
            *locality_cols, "one"
        ).sortWithinPartitions(*locality_cols)
    sets_df = edges_df.select("one", "other").mapInArrow(
        _find_partition_components, "node bigint, root bigint"
    )

    mappings = []
    while True:
        sets_df = materialize(sets_df)
        mapping_df = sets_df.groupBy("node").agg(F.min("root").alias("component"))
        mappings.append(mapping_df)
        overlaps_df = skew_join(sets_df, mapping_df, ["node"]).filter(
            F.col("root") != F.col("component")
        )
        edges_df = materialize(
            overlaps_df.select("root", "component").distinct().toDF("one", "other")
        )
        if edges_df.isEmpty():
            break
        sets_df = _build_neighbour_sets(edges_df, seed=len(mappings))

    labels_df = mappings.pop()
    for mapping_df in reversed(mappings):
        merged_df = skew_join(
            mapping_df, labels_df.toDF("component", "merged"), ["component"], "left"
        )
        labels_df = materialize(
            merged_df.select(
                "node", F.coalesce("merged", "component").alias("component")
            )
        )
    return labels_df


def _build_neighbour_sets(edges_df: DataFrame, seed: int) -> DataFrame:
    """Group each node and its neighbours into a set rooted at the member with the lowest hash."""
    endpoints = F.array("one", "other")
    stars_df = edges_df.select(
        F.explode(endpoints).alias("centre"), endpoints.alias("ends")
    ).select("centre", F.explode("ends").alias("node"))
    priority = F.struct(F.xxhash64("node", F.lit(seed)), "node")
    roots_df = stars_df.groupBy("centre").agg(F.min_by("node", priority).alias("root"))
    return (
        skew_join(stars_df.distinct(), roots_df, ["centre"])
        .select("node", "root")
        .distinct()
    )


def _find_partition_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        num_edges += batch.num_rows
        if num_edges >= _MAX_EDGES_IN_MEMORY:
            yield _union_find(np.hstack(buffer))
            buffer, num_edges = [], 0
    if num_edges:
        yield _union_find(np.hstack(buffer))


def _union_find(edges: np.ndarray) -> pa.RecordBatch:
    """Find the components of a 2 x n edge array using union-find with path compression."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.record_batch({"node": nodes, "root": nodes[parent]})
