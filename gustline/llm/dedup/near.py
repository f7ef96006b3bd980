"""Near deduplication: weighted MinHash LSH over TF-IDF shingles, verified by weighted Jaccard."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.llm.corpus import doc_id, repeat_rows, text_digest, text_or_empty
from gustline.llm.dedup.keepers import elect_keepers
from gustline.llm.dedup.links import build_near_duplicate_edges
from gustline.llm.dedup.shingles import build_shingle_vectors
from gustline.llm.dedup.similarity import Similarity
from gustline.operators.components import connected_components
from gustline.operators.joins import skew_join
from gustline.session import (
    materialize,
    materialize_with_cleanup,
    eager_shuffle_cleanup,
)

CHUNK_BYTES = 6_000_000
# Fixed overhead per text when sizing chunks, counted even for empty texts.
_BYTES_PER_TEXT = 64


def find_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size``, ``kept`` and the text ``digest`` per row.

    A class is a cluster (connected component) of near duplicates. Exactly one row is kept per
    cluster, even if rows repeat: the one with the largest ``doc_id``, which becomes the
    ``class_id``. Null ids sort lowest, and ties are broken by digest. Identical texts always share
    a cluster and count once towards shingle frequencies. Null text is treated as empty, and all
    texts without words form one cluster. Texts are never truncated. An empty corpus returns no
    rows, and other columns are ignored.

    Args:
        chunk_bytes: Bytes of text a task vectorizes at once. Memory use is about twenty times this.
    """
    with eager_shuffle_cleanup(docs.sparkSession):
        return materialize_with_cleanup(
            lambda: _cluster_documents(docs, similarity, chunk_bytes)
        )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, with all their columns."""
    canonical_rows = find_near_duplicates(docs, similarity, chunk_bytes).filter("kept")
    copy_counts = canonical_rows.select(
        F.struct("doc_id", "digest").alias("key"), F.lit(1).alias("copies")
    )
    return repeat_rows(docs, F.struct(doc_id(), text_digest()), copy_counts)


def _cluster_documents(
    docs: DataFrame, similarity: Similarity, chunk_bytes: int
) -> DataFrame:
    row_id = F.monotonically_increasing_id().alias("row")
    size_bytes = (F.octet_length(text_or_empty()) + _BYTES_PER_TEXT).alias("bytes")
    rows = materialize(docs.select(row_id, doc_id(), text_digest(), size_bytes))
    distinct_texts = rows.select("digest", "bytes").distinct()
    num_texts, total_bytes = distinct_texts.agg(
        F.count("*"), F.zeroifnull(F.sum("bytes"))
    ).first()
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_chunks = max(total_bytes // chunk_bytes + 1, num_partitions)

    vectors = materialize(
        build_shingle_vectors(docs, similarity, num_texts, num_chunks)
    )
    components = connected_components(
        build_near_duplicate_edges(vectors, similarity.cutoff).toDF("one", "other")
    )
    digest_components = (
        vectors.select("digest", "node").join(components, "node").drop("node")
    )
    cluster_key = F.coalesce(F.unhex(F.hex("component")), "digest").alias("family")
    members = skew_join(rows, digest_components, ["digest"], "left").select(
        "row", "doc_id", F.col("digest").alias("tie"), cluster_key
    )
    return elect_keepers(materialize(members), "family").select(
        "doc_id",
        F.col("keep_id").alias("class_id"),
        F.col("group_size").alias("class_size"),
        "kept",
        F.col("tie").alias("digest"),
    )
