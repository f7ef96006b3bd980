"""End-to-end pipeline tests on a corpus with injected data quality issues."""

import zlib
from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from gustline.llm.corpus import read_corpus_table
from gustline.llm.tokens.vocabulary import resolve_tokenizer_path
from tests.llm.corpora import to_arrow_table, replace_words, generate_prose, write_table
from tests.support.compare import collect_sorted_rows


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, work):
    passage = generate_prose(60, 99)
    clean = [f"{generate_prose(150 + seed, seed)}\n{passage}" for seed in range(60)]
    # Synthetic low-quality documents.
    low_quality = ["buy now " * 50, clean[0].upper(), "short", None]
    texts = [
        *low_quality,
        clean[1],
        clean[1],
        replace_words(clean[2], 2, 0),
        replace_words(clean[2], 1, 1),
        *clean,
    ]
    documents = [(doc_id, text, "abc"[doc_id % 3]) for doc_id, text in enumerate(texts)]
    data_dir = write_table(tmp_path, "documents", to_arrow_table(documents))
    pieces = corpus_pipeline.run(spark, data_dir, work)

    def read_stage_output(stage: str) -> list[tuple]:
        return collect_sorted_rows(spark.read.parquet(f"{work}/{stage}"))

    assert read_stage_output("quality_rules") == documents[4:]
    assert read_stage_output("exact_dedup") == documents[6:]
    assert read_stage_output("near_dedup") == documents[8:]
    mixed = read_stage_output("mixing")
    assert set(mixed) < set(documents[8:]) and max(Counter(mixed).values()) == 2
    source_counts = Counter(source for *_, source in mixed)
    assert source_counts == pytest.approx({"a": 40, "b": 50 / 3, "c": 100 / 3}, abs=2)

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    remaining_tokens = Counter()
    for doc_id, text, _ in mixed:
        remaining_tokens[doc_id] += len(tokenizer.encode(text).ids) + 1
    for doc_id, length, ids, checksum in collect_sorted_rows(
        pieces, "doc_id", "length", "ids", "ids_crc32"
    ):
        assert len(ids) == 4 * length and zlib.crc32(ids) == checksum
        remaining_tokens[doc_id] -= length
    assert set(remaining_tokens.values()) == {0}


def test_handles_edge_case_rows_and_resumes_after_failure(
    spark, odd, work, monkeypatch
):
    def failing_stage(*_):
        raise OSError("The cluster is gone")

    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*stages[:2], (stages[2][0], failing_stage)]
    )
    with pytest.raises(OSError):
        corpus_pipeline.run(spark, odd, work)
    completed_stages = [(name, failing_stage) for name, _ in stages[:2]]
    monkeypatch.setattr(corpus_pipeline, "STAGES", [*completed_stages, *stages[2:]])
    pieces = corpus_pipeline.run(spark, odd, work)

    assert {doc_id for (doc_id,) in collect_sorted_rows(pieces, "doc_id")} == {
        None,
        -(2**63),
        1,
        2,
        8,
        2**63 - 1,
    }
    for name, _ in stages[:-1]:
        assert (
            spark.read.parquet(f"{work}/{name}").dtypes
            == read_corpus_table(spark, odd).dtypes
        )


def test_empty_corpus_produces_no_pieces(spark, empty):
    assert corpus_pipeline.run(spark, empty).isEmpty()
