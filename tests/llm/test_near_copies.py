"""Tests for near-duplicate detection against brute-force pairwise weighted Jaccard similarity."""

import math
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from gustline.llm import queries
from gustline.llm.corpus import read_corpus_table
from gustline.llm.dedup import links
from gustline.llm.dedup.near import drop_near_duplicates, find_near_duplicates
from gustline.llm.dedup.shingles import build_shingle_vectors
from gustline.llm.dedup.similarity import Similarity, WeightedSampler, mix64
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    create_corpus_df,
    replace_words,
    generate_prose,
    read_stored_documents,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows


def brute_force_clusters(texts: list[str], idf_floor: float = 0.75) -> dict[str, str]:
    """Map each text to a representative member of its near-duplicate cluster."""
    counts, inverted_index = {}, defaultdict(list)
    for text in dict.fromkeys(texts):
        words = text.lower().encode().split()
        counts[text] = Counter(
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        )
        for shingle in counts[text]:
            inverted_index[shingle].append(text)

    def idf(doc_freq: int) -> float:
        return 1 + math.log((1 + len(counts)) / (1 + doc_freq))

    idfs = {
        s: max(idf(len(inverted_index[s])), idf_floor * idf(1)) for s in inverted_index
    }
    weights = {
        text: {s: (1 + math.log(count)) * idfs[s] for s, count in counts[text].items()}
        for text in counts
    }
    totals = {text: sum(weights[text].values()) for text in counts}
    labels = {text: text for text in counts}
    for left, right in {
        pair for group in inverted_index.values() for pair in combinations(group, 2)
    }:
        shared = weights[left].keys() & weights[right].keys()
        intersection = sum(min(weights[left][s], weights[right][s]) for s in shared)
        if intersection >= (0.8 - 1e-9) * (totals[left] + totals[right] - intersection):
            old, new = labels[left], labels[right]
            labels = {
                text: new if label == old else label for text, label in labels.items()
            }
    return labels


def expected_clusters(documents: list[tuple], **options) -> list[tuple]:
    labels = brute_force_clusters([text or "" for _, text, *_ in documents], **options)
    clusters = defaultdict(list)
    for doc_id, text, *_ in documents:
        clusters[labels[text or ""]].append(doc_id)
    ranked = [
        sorted(ids, key=lambda n: (n is None, -(n or 0))) for ids in clusters.values()
    ]
    return [
        (n, ids[0], len(ids), rank == 0) for ids in ranked for rank, n in enumerate(ids)
    ]


def generate_near_duplicates() -> list[str]:
    """Generate variants at many distances, an edit chain, pairs, repeats and unrelated texts."""
    base = generate_prose(150, 0)
    chain = [generate_prose(200, 1)]
    for step in range(25):
        chain.append(replace_words(chain[-1], 3, step))
    variants = [replace_words(base, 1 + seed % 7, seed) for seed in range(160)]
    subvariants = [
        replace_words(text, 1, 1000 + seed) for seed, text in enumerate(variants[::3])
    ]
    pairs = [
        replace_words(generate_prose(100, n // 2), n % 2 * (1 + n % 5), n)
        for n in range(20, 60)
    ]
    repetitive = [
        f"{generate_prose(40, 70)} " + "la di da di do " * repeats
        for repeats in (1, 2, 3, 9, 200)
    ]
    return [base] * 30 + variants + subvariants + chain + pairs + repetitive


@pytest.mark.parametrize("scale", [0.01, 1.0, 50.0])
def test_sample_collision_rate_matches_weighted_jaccard(scale):
    rng = np.random.default_rng(1)
    sampler = WeightedSampler(Similarity(bands=400))
    shingles = mix64(np.arange(1, 1300, dtype=np.uint64))
    left = scale * rng.gamma(1, size=len(shingles))
    for sigma in (0.05, 0.5, 3):
        right = left * rng.lognormal(0, sigma, len(shingles))
        intersection = np.minimum(left, right)[100:].sum()
        expected = intersection / (left.sum() + right[100:].sum() - intersection)
        collisions = sampler.samples(shingles, left) == sampler.samples(
            shingles[100:], right[100:]
        )
        assert collisions.mean() == pytest.approx(expected, abs=0.035)


def test_clusters_match_brute_force(spark, any_corpus):
    clusters_df = queries.near_copy_classes(spark, any_corpus)
    assert_same_rows(
        collect_sorted_rows(clusters_df),
        expected_clusters(read_stored_documents(any_corpus)),
    )


@pytest.mark.parametrize("idf_floor", [0.75, 0])
def test_finds_duplicates_across_blocks_and_chunks(
    spark, no_broadcast, monkeypatch, idf_floor
):
    monkeypatch.setattr(links, "BLOCK_SHINGLES", 4000)
    texts = generate_near_duplicates()
    clusters_df = find_near_duplicates(
        create_corpus_df(spark, texts), Similarity(idf_floor=idf_floor), 30_000
    )
    expected = expected_clusters(list(enumerate(texts)), idf_floor=idf_floor)
    assert len({size for _, _, size, _ in expected}) > 3
    assert collect_sorted_rows(clusters_df.drop("digest")) == sorted(expected)


def test_finds_large_cluster_with_minimal_row_replication(spark, monkeypatch):
    def verify_spy(tiles, *args):
        tile_sizes.extend(
            size for _, size in collect_sorted_rows(tiles.groupBy("tile").count())
        )
        return original_verify(tiles, *args)

    tile_sizes = []
    original_verify = links._verify
    base = generate_prose(120, 0)
    monkeypatch.setattr(links, "BLOCK_SHINGLES", 30_000)
    monkeypatch.setattr(links, "_verify", verify_spy)
    texts = {base, *(replace_words(base, 1, seed) for seed in range(3000))}
    clusters_df = find_near_duplicates(create_corpus_df(spark, texts))
    assert set(collect_sorted_rows(clusters_df, "class_size")) == {(len(texts),)}
    assert max(tile_sizes) < 200 and sum(tile_sizes) < 1.1 * len(texts)


def test_shingle_vectors_exclude_low_overlap_texts(spark):
    passage = generate_prose(60, 0)
    texts = [f"{generate_prose(100, seed)}\n{passage}" for seed in range(1, 20)] + [
        passage
    ]
    vectors = build_shingle_vectors(
        create_corpus_df(spark, texts), Similarity(), len(texts), chunks=4
    )
    assert collect_sorted_rows(vectors, "size", "private") == [(56, 0.0)]


def test_drop_near_duplicates_keeps_one_unchanged_row_per_cluster(spark, odd):
    docs = read_corpus_table(spark, odd)
    dropped = [
        EDGE_CASE_DOCUMENTS[0],
        (3, None, "web"),
        (4, "", "web"),
        (None, None, None),
    ]
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert_same_rows(
        collect_sorted_rows(deduped_df),
        [
            (*row, *CLASHING_COLUMNS)
            for row in EDGE_CASE_DOCUMENTS
            if row not in dropped
        ],
    )
