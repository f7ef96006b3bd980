"""Tests for the quality rule ledger: metrics against brute force, policies and ablations."""

import random
import re
from collections import Counter
from functools import reduce
from operator import and_, or_

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from gustline.llm import queries
from gustline.llm.corpus import read_corpus_table
from gustline.llm.quality.rules import (
    RULES,
    STANDARD_POLICY,
    STRICT_POLICY,
    Policy,
    Rule,
    apply_policy,
    build_ledger,
    drop_rejected,
    evaluate_rules,
    compute_rule_ablations,
    write_ledger,
)
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    create_corpus_df,
    generate_prose,
)
from tests.support.compare import (
    assert_matches_reference_sql,
    assert_same_rows,
    collect_sorted_rows,
)

CLEAN_TEXT = generate_prose(108, 0)
# Synthetic texts that each fail exactly one rule.
FAULTY_TEXTS = {
    "repeated_phrases": f"{CLEAN_TEXT} {CLEAN_TEXT[20:200]}",
    "many_symbols": CLEAN_TEXT.replace(". ", "### "),
    "repeated_lines": CLEAN_TEXT + f"\n{'ab' * 200} cd" * 2,
    "stuttering": re.sub(r"(\S+) ", r"\1 \1 ", CLEAN_TEXT),
    "shouting": CLEAN_TEXT.upper(),
    "few_letters": " ".join(map(str, range(100, 200))),
    "odd_word_length": " ".join(word * 9 for word in CLEAN_TEXT.split()),
    "broken_encoding": CLEAN_TEXT.replace("a", "�"),
    "bullet_list": "- " + CLEAN_TEXT.replace("\n", "\n- "),
    "teasers": CLEAN_TEXT.replace("\n", "..\n"),
    "brief": generate_prose(49, 0),
    "many_equal_lines": f"\n{CLEAN_TEXT}\n".replace("\n", "\nMenu\n"),
}


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    texts = [CLEAN_TEXT, *FAULTY_TEXTS.values(), "too short", "LOUD ## SHORT"]
    return write_ledger(
        create_corpus_df(spark, texts), str(tmp_path_factory.mktemp("rules") / "ledger")
    )


def reference_metrics(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "b ", "a\n", "\r\n", "\t", "🙂<", "\xa0"]
    texts = ["".join(rng.choices(fragments, k=size)) for size in range(150)]
    texts += [
        "a " * 5,
        "a " * 6,
        "a " * 20_000,
        *(text for _, text, _ in EDGE_CASE_DOCUMENTS),
    ]
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    metrics = collect_sorted_rows(
        build_ledger(create_corpus_df(spark, texts)), "doc_id", *columns
    )
    assert metrics == [
        (doc_id, *reference_metrics(text or "")) for doc_id, text in enumerate(texts)
    ]


def test_hash_collisions_do_not_count_as_repeated_ngrams(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda first, *_: F.length(first))
    texts = [CLEAN_TEXT, FAULTY_TEXTS["repeated_phrases"]]
    metrics = collect_sorted_rows(
        build_ledger(create_corpus_df(spark, texts)), "doc_id", "n_repeat_words"
    )
    assert metrics == [(0, 0), (1, reference_metrics(texts[1])[-1])]


def test_verdicts_match_reference_sql(spark, any_corpus):
    assert_matches_reference_sql(
        queries.quality_verdicts(spark, any_corpus), "quality_verdicts", any_corpus
    )


def test_each_violation_sets_only_its_rule_bit(ledger):
    bits = {rule.name: 1 << rule.bit for rule in RULES}
    masks = [mask for _, mask in collect_sorted_rows(ledger, "doc_id", "failed_rules")]
    assert masks[:-1] == [
        0,
        *map(bits.get, FAULTY_TEXTS),
        bits["too_short"] | bits["brief"],
    ]


def test_apply_policy_requires_only_stored_bitmasks(ledger):
    standard_df = apply_policy(
        ledger.select("doc_id", "failed_rules", "evaluated_rules")
    )
    assert collect_sorted_rows(
        standard_df.filter("kept"), "doc_id", "policy_version"
    ) == [(0, 2), (11, 2), (12, 2)]
    strict_df = apply_policy(standard_df, STRICT_POLICY)
    assert collect_sorted_rows(
        strict_df.filter("kept"), "doc_id", "policy_version"
    ) == [(0, 3)]


def test_evaluates_new_rule_from_stored_metrics(ledger):
    one_line = Rule(62, "one_line", "n_lines = 1")
    policy = Policy(4, [one_line])
    with pytest.raises(SparkRuntimeException, match="lacks a rule of policy 4"):
        apply_policy(ledger, policy).collect()
    rejected_df = apply_policy(
        evaluate_rules(ledger, [*RULES, one_line]), policy
    ).filter("NOT kept")
    assert collect_sorted_rows(rejected_df, "doc_id") == [(6,), (7,), (13,), (14,)]
    with pytest.raises(ValueError, match="bit of its own"):
        evaluate_rules(ledger, [*RULES, Rule(0, "twin", "true")])


def test_ablations_match_toggling_each_rule(ledger):
    rows = collect_sorted_rows(ledger, "failed_rules", "n_words")
    policy_mask = STANDARD_POLICY.mask
    expected = []
    for rule in RULES:
        bit = 1 << rule.bit
        failing = [mask for mask, _ in rows if mask & bit]
        flipped_sizes = [
            n_words
            for mask, n_words in rows
            if bool(mask & policy_mask) != bool(mask & (policy_mask ^ bit))
        ]
        stats = (
            bool(policy_mask & bit),
            len(failing),
            len(flipped_sizes),
            sum(flipped_sizes),
        )
        expected.append(
            (rule.name, *stats, reduce(and_, failing), reduce(or_, failing))
        )
    assert collect_sorted_rows(compute_rule_ablations(ledger)) == sorted(expected)
    assert {
        row[2:] for row in collect_sorted_rows(compute_rule_ablations(ledger.limit(0)))
    } == {(0,) * 5}


def test_drop_rejected_preserves_schema_and_accepted_rows(spark, odd):
    docs = read_corpus_table(spark, odd)
    expected = [
        (*row, *CLASHING_COLUMNS)
        for row in EDGE_CASE_DOCUMENTS
        if row[1] and row[0] not in (5, 6, 7, 9)
    ]
    assert drop_rejected(docs).dtypes == docs.dtypes
    assert_same_rows(collect_sorted_rows(drop_rejected(docs)), expected)
