"""Tests for exact deduplication, covering each candidate refinement stage."""

import random

import pytest
from pyspark.sql import functions as F

from gustline.llm import queries
from gustline.llm.corpus import read_corpus_table
from gustline.llm.dedup import exact
from gustline.llm.dedup.exact import (
    BLOOM_FILTER_WORDS,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from gustline.llm.dedup.keepers import elect_keepers
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    create_corpus_df,
    create_documents_df,
    generate_prose,
)
from tests.support.compare import (
    assert_matches_reference_sql,
    assert_same_rows,
    collect_sorted_rows,
)


def test_duplicate_groups_match_reference_sql(spark, any_corpus):
    assert_matches_reference_sql(
        queries.exact_copy_groups(spark, any_corpus), "exact_copy_groups", any_corpus
    )


@pytest.mark.parametrize("filter_words", [BLOOM_FILTER_WORDS, 1])
def test_handles_shared_prefixes_and_hot_key(spark, no_broadcast, filter_words):
    rng = random.Random(0)
    prefix = generate_prose(60, 0)
    texts = [prefix] * 300 + [
        prefix + rng.choice(["é", "é", "ab", "aB", " "]) for _ in range(40)
    ]
    texts += [str(rng.randrange(400)) for _ in range(500)]
    docs = create_corpus_df(spark, texts).withColumn(
        "tags", F.create_map(F.lit("a"), F.lit(1))
    )
    max_id_by_text = {text: doc_id for doc_id, text in enumerate(texts)}
    expected = [
        (
            doc_id,
            max_id_by_text[text],
            texts.count(text),
            max_id_by_text[text] == doc_id,
        )
        for doc_id, text in enumerate(texts)
    ]
    annotated = find_exact_duplicates(docs, filter_words=filter_words)
    assert (
        collect_sorted_rows(annotated, "doc_id", "keep_id", "group_size", "kept")
        == expected
    )
    deduplicated = drop_exact_duplicates(docs, filter_words=filter_words)
    assert dict(collect_sorted_rows(deduplicated, "text", "doc_id")) == max_id_by_text


def test_only_duplicate_candidates_are_fully_hashed(spark, monkeypatch):
    def spy(hashed, group):
        hashed_ids.extend(collect_sorted_rows(hashed, "doc_id"))
        return elect_keepers(hashed, group)

    hashed_ids = []
    monkeypatch.setattr(exact, "elect_keepers", spy)
    texts = [
        "abcd1",
        "abcd2",
        "abcd2",
        "abXd2",
        "abcd22",
        *(f"{n}!" for n in range(1000, 1020)),
    ]
    find_exact_duplicates(create_corpus_df(spark, texts), prefix_chars=4)
    assert hashed_ids == [(0,), (1,), (2,)]


def test_find_and_drop_break_ties_consistently_on_other_columns(spark):
    docs = create_documents_df(
        spark, [(7, "same", source) for source in ("a", "b", "b", None, "c")]
    )
    (canonical_row,) = collect_sorted_rows(
        find_exact_duplicates(docs).filter("kept"), "source"
    )
    assert collect_sorted_rows(
        drop_exact_duplicates(docs.repartition(2)), "source"
    ) == [canonical_row]


def test_deduplication_preserves_schema_and_row_values(spark, odd):
    docs = read_corpus_table(spark, odd)
    dropped = [EDGE_CASE_DOCUMENTS[0], (3, None, "web"), (None, None, None)]
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert_same_rows(
        collect_sorted_rows(deduplicated),
        [
            (*row, *CLASHING_COLUMNS)
            for row in EDGE_CASE_DOCUMENTS
            if row not in dropped
        ],
    )
    canonical_docs = find_exact_duplicates(docs).filter("kept")
    assert collect_sorted_rows(
        canonical_docs, "doc_id", "source", "a.b"
    ) == collect_sorted_rows(deduplicated, "doc_id", "source", "a.b")
