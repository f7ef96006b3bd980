"""Candidate generation that preserves connectivity without enumerating all pairs in an LSH bucket.

The first pass compares each text with its anchor, the most typical text in any of its buckets. This
links most of a duplicate cluster, however large, while shuffling each member once. Each anchor's
members are then split into core (linked to the anchor) and non-core (not linked) groups.

The second pass compares only unresolved pairs: those within a non-core group, and those across
groups that share a bucket. Groups are compared block by block, and a text is included only if the
other group shares one of its buckets and has weights that make a match possible.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.llm.dedup.tiles import link_tile
from gustline.operators.joins import skew_join
from gustline.session import materialize

# Target number of shingles per block, including a fixed overhead for each text.
BLOCK_SHINGLES = 600_000
_PER_TEXT_OVERHEAD = 150


def build_near_duplicate_edges(vectors: DataFrame, cutoff: float) -> DataFrame:
    """Build ``node`` to ``root`` edges from the materialized output of ``build_shingle_vectors``.

    They give the same connected components as all pairs that share a bucket and meet the cutoff.
    """
    entries = _shared_buckets(vectors)
    anchors = entries.groupBy("node", "size").agg(
        F.max("leader")["node"].alias("anchor")
    )
    anchor_members = _assign_blocks(materialize(anchors), "anchor")
    anchor_edges = _verify(_build_anchor_tiles(anchor_members), vectors, cutoff)

    anchor_matches = anchor_edges.distinct().selectExpr(
        "node", "root AS anchor", "true AS hit"
    )
    in_core = F.col("hit").isNotNull() | (F.col("node") == F.col("anchor"))
    node_groups = anchor_members.join(
        anchor_matches, ["node", "anchor"], "left"
    ).select("node", "size", F.struct("anchor", in_core.alias("core")).alias("side"))
    remaining_edges = _verify(
        _build_candidate_tiles(
            entries, _assign_blocks(materialize(node_groups), "side")
        ),
        vectors,
        cutoff,
    )
    return anchor_edges.union(remaining_edges)


def _shared_buckets(vectors: DataFrame) -> DataFrame:
    """Return one row per text and non-singleton ``bucket``, with that bucket's ``leader``."""
    entries = vectors.select(
        "node",
        "size",
        "private",
        "slack",
        "typicality",
        F.explode("buckets").alias("bucket"),
    )
    buckets = entries.groupBy("bucket").agg(
        F.max(F.struct("typicality", "node")).alias("leader"),
        F.count("*").alias("texts"),
    )
    leaders = buckets.filter("texts > 1").drop("texts")
    return materialize(skew_join(entries.drop("typicality"), leaders, ["bucket"]))


def _assign_blocks(nodes: DataFrame, group: str) -> DataFrame:
    """Hash-partition each group, adding its size-based ``blocks`` count and each text's ``block``."""
    total_size = F.sum(F.col("size") + _PER_TEXT_OVERHEAD)
    block_counts = nodes.groupBy(group).agg(
        F.ceil(total_size / BLOCK_SHINGLES).alias("blocks")
    )
    joined = skew_join(nodes, block_counts, [group])
    return materialize(joined.withColumn("block", F.pmod(F.xxhash64("node"), "blocks")))


def _build_anchor_tiles(anchor_members: DataFrame) -> DataFrame:
    """Build one tile per block of an anchor's members, including the anchor in each."""
    tile_nodes = anchor_members.select(
        "anchor", "block", F.explode(F.array("node", "anchor")).alias("node")
    )
    return tile_nodes.distinct().select(
        F.xxhash64("anchor", "block").alias("tile"),
        "node",
        F.col("node").alias("known"),
        (F.col("node") == F.col("anchor")).alias("leads"),
    )


def _build_candidate_tiles(entries: DataFrame, node_groups: DataFrame) -> DataFrame:
    """Build a tile of candidate texts for each pair of blocks that may still contain a match."""
    members = entries.drop("size", "leader").join(node_groups, "node")
    group_bounds = members.groupBy(
        "bucket", F.col("side").alias("other"), F.col("blocks").alias("other_blocks")
    ).agg(F.min("private").alias("least_private"), F.max("slack").alias("most_slack"))
    candidates = (
        skew_join(members, group_bounds, ["bucket"], keys_like=entries)
        .filter("side != other OR NOT side.core")
        .filter("least_private <= slack AND private <= most_slack")
        .select("node", "side", "block", "other", "other_blocks")
        .distinct()
        .withColumn(
            "other_block", F.explode(F.sequence(F.lit(0), F.col("other_blocks") - 1))
        )
    )
    block_ids = F.xxhash64("side", "block"), F.xxhash64("other", "other_block")
    return candidates.select(
        F.xxhash64(F.least(*block_ids), F.greatest(*block_ids)).alias("tile"),
        "node",
        F.when(F.col("side.core"), F.col("side.anchor"))
        .otherwise(F.col("node"))
        .alias("known"),
        F.lit(False).alias("leads"),
    )


def _verify(tiles: DataFrame, vectors: DataFrame, cutoff: float) -> DataFrame:
    def find_edges(tile: pa.Table) -> pa.Table:
        return link_tile(tile, cutoff)

    features = vectors.select(
        "node", "shingles", "weights", "size", "private", "buckets"
    )
    grouped_tiles = tiles.join(features, "node").groupBy("tile")
    return materialize(
        grouped_tiles.applyInArrow(find_edges, "node bigint, root bigint")
    )
