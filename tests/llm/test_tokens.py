"""Tests for token encoding, counting and storage against reference tokenizers on full texts."""

import json
import zlib
from collections import Counter
from functools import cache
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from gustline.llm import queries
from gustline.llm.tokens.counting import PieceCounter, count_merges, count_tokens
from gustline.llm.tokens.shards import (
    read_id_range,
    read_token_shards,
    write_token_shards,
)
from gustline.llm.tokens.vocabulary import (
    Encoder,
    WordCache,
    ids_to_bytes,
    resolve_tokenizer_path,
)
from tests.llm.corpora import create_corpus_df, generate_prose, read_stored_documents
from tests.support.compare import assert_same_rows, collect_sorted_rows

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
FRAGMENTS = [
    *" " * 8,
    *"\n\t\r\x0b\x1c\x85\xa0 ᠎́▁'.,;!1½×÷\u3000aZéßİΣ漢🙂",
    *"the The 's 'll 'T <|endoftext|> <|startoftext|> <s> <0x0A>".split(),
    " " * 17,
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=30).map(
    "".join
)


@cache
def load_reference_tokenizer(name: str) -> Tokenizer | SentencePieceProcessor:
    path = resolve_tokenizer_path(name)
    return (
        Tokenizer.from_file(path)
        if name != PIECES
        else SentencePieceProcessor(model_file=path)
    )


@cache
def load_custom_tokenizer(name: str) -> Encoder | PieceCounter:
    return (Encoder if name != PIECES else PieceCounter)(
        Path(resolve_tokenizer_path(name)).read_bytes()
    )


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return (
        load_reference_tokenizer(name).encode(text or "", add_special_tokens=False).ids
    )


@pytest.mark.parametrize("name", [WORDS, BYTES])
@settings(deadline=None, max_examples=600)
@given(st.lists(TEXTS, min_size=1))
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    assert load_custom_tokenizer(name).works_by_words
    expected = [ids_to_bytes(*reference_token_ids(name, text)) for text in texts]
    assert (
        load_custom_tokenizer(name).encode(pa.array(["before", *texts])[1:]) == expected
    )


def test_unrecognized_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(Path(resolve_tokenizer_path(BYTES)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    encoder = Encoder(json.dumps(config).encode())
    text = "One, two and three."
    assert not encoder.works_by_words
    assert encoder.encode(pa.array([text])) == [
        ids_to_bytes(*reference_token_ids(BYTES, " " + text))
    ]


def test_full_word_cache_retains_earliest_entries():
    length_cache = WordCache(len, capacity=8)
    assert [length_cache["x" * size] for size in range(40)] == list(range(40))
    assert len(length_cache) <= 8 and "x" in length_cache


def test_merges_apply_by_lowest_rank_then_leftmost():
    assert count_merges("abcd", {"bc": 1, "ab": 2, "cd": 3}) == 1
    assert count_merges("abcd", {"ab": 1, "bc": 2, "cd": 3, "abcd": 4}) == 3
    assert count_merges("aaab", {"aa": 1, "ab": 2}) == 2
    assert count_merges("", {}) == 0


@settings(deadline=None, max_examples=600)
@given(st.lists(TEXTS, min_size=1))
def test_piece_counter_matches_sentencepiece(texts):
    assert load_custom_tokenizer(PIECES).count(texts).tolist() == [
        len(load_reference_tokenizer(PIECES).encode(text)) for text in texts
    ]


def test_counts_tokens_for_every_row(spark, any_corpus):
    texts = [
        (doc_id, text or "") for doc_id, text, _ in read_stored_documents(any_corpus)
    ]
    sizes = [
        (doc_id, len(text.encode()), len(load_reference_tokenizer(PIECES).encode(text)))
        for doc_id, text in texts
    ]
    expected = [(*row, row[-1] > 4096) for row in sizes]
    assert_same_rows(
        collect_sorted_rows(queries.token_counts(spark, any_corpus)), expected
    )


def test_invalid_utf8_counts_as_replacement_characters(spark):
    # The text deliberately contains invalid UTF-8.
    docs = spark.range(1).select(
        F.col("id").alias("doc_id"), F.lit(b"a\xffb").alias("text")
    )
    counts = count_tokens(docs, resolve_tokenizer_path(PIECES))
    assert collect_sorted_rows(counts) == [
        (0, 5, len(load_reference_tokenizer(PIECES).encode("a�b")))
    ]


def test_shards_round_trip_all_rows_in_doc_id_order(spark, any_corpus):
    stored_df = queries.stored_token_ids(spark, any_corpus)
    rows = collect_sorted_rows(stored_df, "start", "doc_id", "n_tokens", "ids_crc32")
    encoded = [
        (doc_id, [*reference_token_ids(WORDS, text), 2])
        for doc_id, text, _ in read_stored_documents(any_corpus)
    ]
    expected = [
        (doc_id, len(ids), zlib.crc32(ids_to_bytes(*ids))) for doc_id, ids in encoded
    ]
    assert Counter(row[1:] for row in rows) == Counter(expected)
    assert [row[0] for row in rows] == [
        *accumulate((row[2] for row in rows), initial=0)
    ][:-1]
    sort_keys = [(row[1] is not None, row[1] or 0) for row in rows]
    assert sort_keys == sorted(sort_keys)


def test_read_id_range_spans_frames(spark, tmp_path):
    text = generate_prose(12_000, 0)
    output_dir = tmp_path / "with blank"
    ids = [*reference_token_ids(WORDS, text), 2] * 60
    docs = create_corpus_df(spark, [text] * 60)
    manifest = write_token_shards(
        docs, str(output_dir), resolve_tokenizer_path(WORDS), 2, shards=1
    )
    ((name, *totals),) = collect_sorted_rows(manifest)
    assert totals == [60, len(ids), 0]
    assert (output_dir / name).stat().st_size < 2.3 * len(ids)
    for start, stop in [
        (0, 5),
        (1023, len(ids) - 7),
        (len(ids) - 1, len(ids) + 9),
        (9, 9),
    ]:
        assert (
            read_id_range((output_dir / name).as_uri(), start, stop).tolist()
            == ids[start:stop]
        )


def test_rejects_existing_output_and_corrupt_shard(spark, tmp_path):
    docs = create_corpus_df(spark, [generate_prose(200, 0)])
    write_token_shards(docs, str(tmp_path), resolve_tokenizer_path(WORDS), 2)
    with pytest.raises(FileExistsError):
        write_token_shards(docs, str(tmp_path), resolve_tokenizer_path(WORDS), 2)
    (shard,) = tmp_path.glob("*.s8b")
    content = bytearray(shard.read_bytes())
    content[400] ^= 1
    shard.write_bytes(content)
    with pytest.raises(PythonException, match="damaged"):
        read_token_shards(spark, str(tmp_path)).collect()
