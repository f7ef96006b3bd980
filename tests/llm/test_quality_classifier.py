"""Tests for the line quality model: inference against brute force, and held-out accuracy."""

import zlib
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from gustline.llm import queries
from gustline.llm.quality.chain import ChainModel, fit_chain, negative_log_likelihood
from gustline.llm.quality.classifier import fit_line_model, score_documents
from gustline.llm.quality.lines import NUM_FEATURES, extract_line_features
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    to_arrow_table,
    create_corpus_df,
    generate_prose,
    read_stored_documents,
    write_table,
)
from tests.support.compare import collect_sorted_rows

RNG = np.random.default_rng(0)
LENGTHS = np.array([3, 0, 1, 6, 2, 0])
SAMPLE = RNG.normal(size=(12, 3))
LABELS = RNG.integers(0, 2, 12)
PARAMETERS = RNG.normal(size=4)


def generate_low_quality_text(words: int, seed: int) -> str:
    """Generate test prose deliberately corrupted with symbols."""
    return generate_prose(words, seed).replace(" ", "### ")


def labelling_probabilities(features: np.ndarray) -> dict[tuple, float]:
    """Return the probability of every possible label sequence for one chain."""
    *weights, agreement = PARAMETERS
    scores = {
        labels: np.exp(
            features @ weights @ labels + agreement * (np.diff(labels) == 0).sum()
        )
        for labels in product((0, 1), repeat=len(features))
    }
    return {labels: score / sum(scores.values()) for labels, score in scores.items()}


def split_chains(values: np.ndarray) -> list[np.ndarray]:
    return [chain for chain in np.split(values, np.cumsum(LENGTHS)) if len(chain)]


@pytest.fixture(scope="module")
def labelled(spark):
    texts = [
        (generate_prose if doc_id % 3 else generate_low_quality_text)(
            20 + 3 * doc_id, doc_id
        )
        for doc_id in range(90)
    ]
    labels = spark.range(90).selectExpr("id AS doc_id", "int(id % 3 > 0) AS quality")
    return create_corpus_df(spark, texts), labels


def test_marginals_match_brute_force():
    expected = [
        sum(
            np.array(labels) * prob
            for labels, prob in labelling_probabilities(chain).items()
        )
        for chain in split_chains(SAMPLE)
    ]
    model = ChainModel(tuple(PARAMETERS[:-1]), PARAMETERS[-1])
    assert model.marginals(SAMPLE, LENGTHS) == pytest.approx(np.concatenate(expected))


def test_negative_log_likelihood_and_gradient_match_reference():
    def loss(parameters: np.ndarray) -> float:
        return negative_log_likelihood(parameters, SAMPLE, LABELS, LENGTHS)[0]

    nll, gradient = negative_log_likelihood(PARAMETERS, SAMPLE, LABELS, LENGTHS)
    probs = [
        labelling_probabilities(features)[tuple(labels)]
        for features, labels in zip(split_chains(SAMPLE), split_chains(LABELS))
    ]
    assert nll == pytest.approx(-np.log(probs).sum())
    finite_diffs = [
        (loss(PARAMETERS + h) - loss(PARAMETERS - h)) / 2e-6 for h in np.eye(4) / 1e6
    ]
    assert gradient == pytest.approx(finite_diffs, abs=1e-6)


def test_fit_chain_converges_to_optimum():
    model = fit_chain(SAMPLE, LABELS, LENGTHS, penalty=0.5)
    fitted_parameters = np.array([*model.weights, model.agreement])
    _, gradient = negative_log_likelihood(fitted_parameters, SAMPLE, LABELS, LENGTHS)
    assert gradient + 0.5 * fitted_parameters == pytest.approx(0, abs=1e-3)


def test_line_features_include_adjacent_lines_within_document_only():
    lines = extract_line_features(["One two.\n \nTHREE!\n4 4", "", "five"])
    assert lines.per_text.tolist() == [3, 0, 1] and lines.sizes.tolist() == [8, 6, 3, 4]
    assert lines.features.shape == (4, NUM_FEATURES)
    current, lag, lead = np.split(lines.features[:, :-1], 3, axis=1)
    assert (lag == current[[0, 0, 1, 3]]).all() and (
        lead == current[[1, 2, 2, 3]]
    ).all()


def test_document_score_is_length_weighted_mean_of_line_scores(spark, labelled):
    model = fit_line_model(*labelled)
    good = generate_prose(180, 100)
    bad = generate_low_quality_text(108, 101)
    ((_, score, line_scores),) = score_documents(
        create_corpus_df(spark, [f"{good}\n{bad}"]), model
    ).collect()
    line_lengths = [len(line) for line in f"{good}\n{bad}".split("\n")]
    assert [round(line_score) for line_score in line_scores] == [1] * 5 + [0] * 3
    assert score == pytest.approx(np.average(line_scores, weights=line_lengths))


def test_training_sample_respects_size_limits(labelled, monkeypatch):
    monkeypatch.setattr(
        "gustline.llm.quality.classifier.fit_chain", lambda rows, *_: len(rows)
    )
    assert 3 <= fit_line_model(*labelled, most_documents=3) <= 3 * 8
    assert 50 - 8 < fit_line_model(*labelled, most_lines=50) <= 50


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, recorded, tmp_path
):
    labels = pq.read_table(f"{recorded}/labels.parquet").select(["doc_id", "quality"])
    true_labels = dict(zip(*labels.to_pydict().values()))
    held_out = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    scored = collect_sorted_rows(queries.quality_scores(spark, recorded))
    assert {
        doc_id for doc_id, is_held_out, *_ in scored if is_held_out
    } & true_labels.keys() == held_out
    for label in (0, 1):
        correct = [
            pred == label
            for n, _, _, pred in scored
            if n in held_out and true_labels[n] == label
        ]
        assert np.mean(correct) >= 0.9

    flipped = [
        quality ^ (doc_id in held_out) for doc_id, quality in true_labels.items()
    ]
    write_table(tmp_path, "labels", labels.set_column(1, "quality", [flipped]))
    flipped_dir = write_table(
        tmp_path, "documents", to_arrow_table(read_stored_documents(recorded))
    )
    rescored = collect_sorted_rows(queries.quality_scores(spark, flipped_dir))
    assert [row[2] for row in rescored] == pytest.approx(
        [row[2] for row in scored], abs=1e-6
    )


def test_scores_all_edge_case_rows(spark, odd):
    scored = collect_sorted_rows(queries.quality_scores(spark, odd))
    assert len(scored) == len(EDGE_CASE_DOCUMENTS)
    assert all(
        0 <= score <= 1 and pred == (score >= 0.3) for _, _, score, pred in scored
    )
    assert [doc_id for doc_id, _, score, _ in scored if score == 0] == [None, 3, 4, 5]
    assert {is_held_out for doc_id, is_held_out, *_ in scored if doc_id is None} == {
        False
    }


def test_scores_are_one_half_without_training_labels(spark, labelled, empty):
    docs, labels = labelled
    scores = score_documents(docs, fit_line_model(docs, labels.limit(0)))
    assert set(collect_sorted_rows(scores, "score")) == {(0.5,)}
    assert queries.quality_scores(spark, empty).isEmpty()
