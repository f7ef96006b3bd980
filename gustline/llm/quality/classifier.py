"""Document quality scoring with a conditional random field that labels each line good or bad."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gustline.llm.corpus import doc_id, valid_utf8_text
from gustline.llm.quality.chain import ChainModel, fit_chain
from gustline.llm.quality.lines import NUM_FEATURES, extract_line_features
from gustline.llm.workers import split_batches
from gustline.session import materialize, scratch_tables, register_pickle_by_value

register_pickle_by_value(__name__)

_TRAINING_CHAIN_LINES = 64


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    most_documents: int = 10_000,
    most_lines: int = 100_000,
    penalty: float = 0.1,
    seed: int = 0,
) -> ChainModel:
    """Fit a line-level CRF on ``labels``, which map ``doc_id`` to a ``quality`` of 1 (good) or 0.

    Each line inherits its document's label. Documents are concatenated in a seeded order, so the
    model also sees label transitions within a chain and learns how to weight neighbouring lines.

    Labels containing a null and IDs with conflicting labels are dropped. Duplicate rows count once.
    If no usable labels remain, the model scores every line 0.5.

    Args:
        most_documents: The maximum number of whole documents in the seeded training sample, which
            is collected and fitted on the driver.
        most_lines: The maximum total number of lines in the sample. A line takes about 400 bytes.
        penalty: The L2 regularization strength.
    """
    with scratch_tables():
        sample = _sample_training_data(
            docs, labels, most_documents, most_lines, seed
        ).toArrow()
    sample = sample.sort_by("draw")
    features = np.frombuffer(b"".join(sample["features"].to_pylist())).reshape(
        -1, NUM_FEATURES
    )
    line_labels = np.repeat(sample["quality"].to_numpy(), sample["lines"].to_numpy())
    chain_lengths = np.bincount(np.arange(len(features)) // _TRAINING_CHAIN_LINES)
    return fit_chain(features, line_labels, chain_lengths, penalty)


def score_documents(docs: DataFrame, model: ChainModel) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``line_scores`` for every row, without a shuffle.

    A line's score is its probability of being good, given the full, untruncated text. The document
    score is the mean line score, weighted by line length. Blank lines are skipped, and a blank or
    null text scores 0. Scores depend only on the text, so duplicate rows get the same score and
    other columns are ignored. An empty corpus yields no rows.
    """
    return docs.select(doc_id(), valid_utf8_text()).mapInArrow(
        partial(_score_batches, model),
        "doc_id bigint, score double, line_scores array<double>",
    )


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, most_documents: int, most_lines: int, seed: int
) -> DataFrame:
    quality = F.col("quality").cast("int")
    valid_labels = (
        labels.filter(F.col("doc_id").isNotNull() & quality.isin(0, 1))
        .groupBy(doc_id())
        .agg(F.min(quality).alias("quality"), F.max(quality).alias("best"))
        .filter("quality = best")
    )
    sampled_labels = valid_labels.orderBy(
        F.xxhash64(F.lit(seed), "doc_id"), "doc_id"
    ).limit(most_documents)
    texts = docs.select(doc_id(), valid_utf8_text()).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    keyed = texts.select(
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"), "quality", "text"
    )
    featurized = materialize(
        keyed.distinct().mapInArrow(
            _featurize_batches,
            "draw bigint, quality int, lines bigint, features binary",
        )
    )
    line_counts = featurized.select("draw", "lines").filter(
        F.col("lines") <= most_lines
    )
    cumulative_lines = F.sum("lines").over(Window.orderBy("draw"))
    candidates = (
        line_counts.orderBy("draw")
        .limit(most_documents)
        .withColumn("so_far", cumulative_lines)
    )
    within_budget = candidates.filter(F.col("so_far") <= most_lines)
    return featurized.join(F.broadcast(within_budget), "draw", "left_semi")


def _featurize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        lines = extract_line_features(batch["text"].to_pylist())
        features_per_text = np.split(lines.features, np.cumsum(lines.per_text)[:-1])
        yield pa.record_batch(
            {
                "draw": batch["draw"],
                "quality": batch["quality"],
                "lines": lines.per_text,
                "features": [features.tobytes() for features in features_per_text],
            }
        )


def _score_batches(
    model: ChainModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        lines = extract_line_features(batch["text"].to_pylist())
        line_scores = model.marginals(lines.features, lines.per_text)
        text_ids = np.repeat(np.arange(batch.num_rows), lines.per_text)
        weighted_sums = np.bincount(text_ids, line_scores * lines.sizes, batch.num_rows)
        total_chars = np.bincount(text_ids, lines.sizes, batch.num_rows)
        offsets = np.append(0, np.cumsum(lines.per_text))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "score": weighted_sums / np.maximum(total_chars, 1),
                "line_scores": pa.ListArray.from_arrays(offsets, line_scores),
            }
        )
