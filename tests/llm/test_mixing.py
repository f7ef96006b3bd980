"""Tests that apportionment matches its definition and that data mixes meet their targets."""

import re
from collections import Counter, defaultdict
from dataclasses import replace
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gustline.llm import queries
from gustline.llm.apportionment import allocate_capped_budget, allocate_sainte_lague
from gustline.llm.corpus import read_corpus_table
from gustline.llm.mixing import MixRecipe, mix_documents, plan_mix
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    read_stored_documents,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows

SKEWED_DOCUMENTS = [
    (n, "w " * (1 + n * 7 % 90), "aabc"[n % 4] if n % 25 else None) for n in range(600)
]
RECIPE = MixRecipe(
    {"a": 1, "b": 2, None: 5}, 0.8, most_epochs=3, block_size=50, shard_size=2000
)


def reference_targets(sizes: list[int]) -> list[float]:
    """Compute the standard recipe's targets, redistributing excess until none exceeds its cap."""
    weights, capped = dict(zip(range(len(sizes)), [3, 1, 2] * len(sizes))), {}
    while True:
        remaining_budget = Fraction(3, 2) * sum(sizes) - sum(capped.values())
        shares = {
            i: remaining_budget * weight / sum(weights.values())
            for i, weight in weights.items()
        }
        newly_capped = {i: 2 * sizes[i] for i in shares if shares[i] > 2 * sizes[i]}
        if not newly_capped:
            return [float((shares | capped)[i]) for i in range(len(sizes))]
        capped |= newly_capped
        weights = {i: weight for i, weight in weights.items() if i not in newly_capped}


def test_sainte_lague_matches_known_examples():
    assert allocate_sainte_lague(7, [53, 24, 23], [7] * 3) == [3, 2, 2]
    assert allocate_sainte_lague(8, [100, 80, 30, 20], [8] * 4) == [3, 3, 1, 1]
    assert allocate_sainte_lague(6 * 10**12, [3, 1, 2], [10**13] * 3) == [
        3 * 10**12,
        10**12,
        2 * 10**12,
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.tuples(st.integers(0, 30), st.integers(0, 40)), max_size=6),
    st.integers(0, 90),
)
def test_sainte_lague_matches_sequential_allocation(sources, num_blocks):
    weights = [source[0] for source in sources]
    caps = [source[1] for source in sources]
    allocated = [0] * len(sources)
    for _ in range(num_blocks):
        if eligible := [
            i
            for i, (weight, cap) in enumerate(sources)
            if weight and allocated[i] < cap
        ]:
            allocated[
                max(eligible, key=lambda i: Fraction(weights[i], 2 * allocated[i] + 1))
            ] += 1
    assert allocate_sainte_lague(num_blocks, weights, caps) == allocated


def test_excess_is_redistributed_until_no_target_exceeds_cap():
    assert allocate_capped_budget(120, [3, 1, 2, 0], [10, 100, 50, 9]) == [
        10,
        60,
        50,
        0,
    ]
    assert allocate_capped_budget(120, [1, 1], [10, 0]) == [10, 0]


def test_each_source_meets_target_within_tolerance(spark, any_corpus):
    doc_sizes = [
        (doc_id, len(re.findall(r"[^ \t-\r]+", text or "")), source)
        for doc_id, text, source in read_stored_documents(any_corpus)
    ]
    sources = sorted(
        {row[2] for row in doc_sizes}, key=lambda source: (source is None, source)
    )
    source_sizes = {
        source: sum(size for _, size, doc_source in doc_sizes if doc_source == source)
        for source in sources
    }
    targets = dict(zip(sources, reference_targets(list(source_sizes.values()))))

    mixed = collect_sorted_rows(queries.mixed_words(spark, any_corpus))
    expected = [
        (doc_id, size, source_sizes[source], targets[source])
        for doc_id, size, source in doc_sizes
    ]
    assert_same_rows([row[:4] for row in mixed], expected)
    assert all(
        0 <= sampled_words <= 2 * size for _, size, _, _, sampled_words, _ in mixed
    )
    for source, target in targets.items():
        source_rows = [
            (size, sampled_words)
            for _, size, _, _, sampled_words, doc_source in mixed
            if doc_source == source
        ]
        assert sum(sampled_words for _, sampled_words in source_rows) == pytest.approx(
            target, rel=0.003, abs=1
        )
        assert (
            sum(sampled_words % size > 0 for size, sampled_words in source_rows if size)
            <= 1
        )


def test_shards_match_quotas_and_use_each_word_once_per_epoch(spark):
    mix = plan_mix(create_documents_df(spark, SKEWED_DOCUMENTS), RECIPE)
    spans = collect_sorted_rows(
        mix.spans, "doc_id", "epoch", "start", "length", "shard", "source"
    )
    words_by_shard_source = Counter()
    next_offsets = Counter()
    words_by_doc = Counter()
    for doc_id, epoch, start, length, shard, source in spans:
        assert start == next_offsets[doc_id, epoch]
        next_offsets[doc_id, epoch] += length
        words_by_doc[doc_id] += length
        words_by_shard_source[shard, source] += length
    assert words_by_doc == Counter(
        dict(collect_sorted_rows(mix.documents, "doc_id", "taken"))
    )

    quotas = collect_sorted_rows(mix.quotas, "shard", "source", "blocks")
    assert words_by_shard_source == {
        (shard, source): 50 * blocks for shard, source, blocks in quotas
    }
    targets = dict(collect_sorted_rows(mix.documents, "source", "target"))
    shards = defaultdict(dict)
    for shard, source, blocks in quotas:
        shards[shard][source] = blocks
    assert targets.pop("c") == 0 and len(shards) > 5
    expected_blocks = {
        source: 40 * target / sum(targets.values())
        for source, target in targets.items()
    }
    for blocks in list(shards.values())[:-1]:
        assert sum(blocks.values()) == 40 and blocks == pytest.approx(
            expected_blocks, abs=1.5
        )


def test_sampling_depends_on_seed_not_row_order_or_partitioning(spark):
    def collect_sampled_words(docs, recipe):
        return collect_sorted_rows(plan_mix(docs, recipe).documents, "doc_id", "taken")

    baseline = collect_sampled_words(
        create_documents_df(spark, SKEWED_DOCUMENTS), RECIPE
    )
    assert (
        collect_sampled_words(
            create_documents_df(spark, SKEWED_DOCUMENTS[::-1]).repartition(7), RECIPE
        )
        == baseline
    )
    assert (
        collect_sampled_words(
            create_documents_df(spark, SKEWED_DOCUMENTS), replace(RECIPE, seed=1)
        )
        != baseline
    )


def test_mixing_many_duplicate_rows_is_independent_of_partitioning(spark):
    rows = [*SKEWED_DOCUMENTS, *[(None, "five words in each copy", "copies")] * 300]
    volume = 2253 / sum(len(text.split()) for _, text, _ in rows)
    recipe = MixRecipe(
        {"copies": 1}, volume, most_epochs=2, block_size=1, shard_size=700
    )
    for num_partitions in (1, 7):
        mix = plan_mix(
            create_documents_df(spark, rows).repartition(num_partitions), recipe
        )
        sample_size_counts = Counter(collect_sorted_rows(mix.documents, "taken"))
        assert sample_size_counts == {
            (0,): len(SKEWED_DOCUMENTS),
            (5,): 149,
            (8,): 1,
            (10,): 150,
        }


def test_whole_documents_are_dropped_or_repeated_as_planned(spark):
    docs = create_documents_df(spark, SKEWED_DOCUMENTS)
    planned = collect_sorted_rows(
        plan_mix(docs, RECIPE).documents, "doc_id", "size", "taken"
    )
    expected = Counter(
        {
            SKEWED_DOCUMENTS[doc_id]: int(sampled_words / size + 0.5)
            for doc_id, size, sampled_words in planned
        }
    )
    assert set(expected.values()) == {0, 1, 2, 3}
    assert Counter(collect_sorted_rows(mix_documents(docs, RECIPE))) == expected


def test_two_full_epochs_emit_each_non_blank_document_twice(spark, odd):
    docs = read_corpus_table(spark, odd)
    mixed = mix_documents(docs, MixRecipe([1], volume=2, most_epochs=2))
    assert mixed.dtypes == docs.dtypes
    assert_same_rows(
        collect_sorted_rows(mixed),
        [
            (*row, *CLASHING_COLUMNS)
            for row in EDGE_CASE_DOCUMENTS * 2
            if (row[1] or "").strip()
        ],
    )


def test_rejects_too_many_sources_and_invalid_recipes(spark, monkeypatch):
    monkeypatch.setattr("gustline.llm.mixing.MOST_SOURCES", 3)
    with pytest.raises(ValueError, match="at most 3 sources"):
        plan_mix(create_documents_df(spark, SKEWED_DOCUMENTS), RECIPE)
    for invalid_fields in ({"weights": []}, {"weights": {"a": -1}}, {"block_size": 0}):
        with pytest.raises(ValueError):
            replace(RECIPE, **invalid_fields)
