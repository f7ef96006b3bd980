"""Queries that run each operator with production parameters on the full tables in a data folder.

Tokenizer files are resolved relative to ``TOKENIZER_DIR``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.corpus import read_corpus_table, text_or_empty
from gustline.llm.dedup.exact import find_exact_duplicates
from gustline.llm.dedup.near import find_near_duplicates
from gustline.llm.mixing import MixRecipe, plan_mix
from gustline.llm.quality.classifier import fit_line_model, score_documents
from gustline.llm.quality.rules import BASE_POLICY, apply_policy, write_ledger
from gustline.llm.secret_scan import BASE_DETECTORS, scan_secrets
from gustline.llm.tokens.counting import count_tokens
from gustline.llm.tokens.packing import pack_documents, sequence_pieces
from gustline.llm.tokens.shards import read_token_shards, write_token_shards
from gustline.llm.tokens.vocabulary import resolve_tokenizer_path
from gustline.session import resolve_work_folder

TRAINING_RECIPE = MixRecipe(weights=(3, 1, 2), volume=1.5, most_epochs=2)
CONTEXT_TOKENS = 4096
MIN_QUALITY_SCORE = 0.3
NUM_FOLDS = 5


def stored_token_ids(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the corpus as Simple-8b shards, then read them back and summarize each document."""
    folder = f"{resolve_work_folder(spark, work_dir)}/token_shards"
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json")
    write_token_shards(
        read_corpus_table(spark, data_dir), folder, tokenizer_path, end_id=2
    )
    return read_token_shards(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts of likely live secrets and copied examples.

    Each source is treated as an owner and each document as a repository. ``spans`` lists all
    findings as ``kind:start:end``, and ``base_sha256`` hashes that list for the base detectors.
    """

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    def count_findings(field: str, value: str) -> Column:
        return F.size(filter_findings(field, value)).cast("bigint").alias(f"n_{value}")

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda x: F.concat_ws(":", x.kind, x.start, x.end)
        )
        return F.array_join(spans, ",")

    base_kinds = [detector.kind for detector in BASE_DETECTORS]
    scan = scan_secrets(
        read_corpus_table(spark, data_dir), repository="doc_id", owner="source"
    )
    return scan.documents.select(
        "doc_id",
        *(count_findings("kind", kind) for kind in base_kinds),
        F.sha2(format_spans(filter_findings("kind", *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("findings")).alias("spans"),
        count_findings("verdict", "owner_specific"),
        count_findings("verdict", "copied_example"),
    )


def quality_verdicts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the quality rule ledger and apply the base and standard policies to it."""
    folder = f"{resolve_work_folder(spark, work_dir)}/rule_ledger"
    return apply_policy(
        write_ledger(read_corpus_table(spark, data_dir), folder)
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        BASE_POLICY.rejects().alias("base_failed"),
        "kept",
        "failed_rules",
        "policy_version",
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, the id to keep and the text's SHA-256."""
    docs = read_corpus_table(spark, data_dir)
    hashed_docs = docs.select(
        "doc_id", "text", F.sha2(text_or_empty(), 256).alias("text_sha256")
    )
    return find_exact_duplicates(hashed_docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates using five-word shingles and a similarity threshold of 0.8."""
    return find_near_duplicates(read_corpus_table(spark, data_dir)).drop("digest")


def mixed_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that ``TRAINING_RECIPE`` samples from each document."""
    mix = plan_mix(read_corpus_table(spark, data_dir), TRAINING_RECIPE)
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def training_pieces(docs: DataFrame) -> DataFrame:
    """Pack a corpus into sequences of 1024 byte-level BPE tokens and return one row per piece."""
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json")
    return sequence_pieces(
        pack_documents(docs, tokenizer_path, end_id=0, capacity=1024)
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return training_pieces(read_corpus_table(spark, data_dir)).drop("ids")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    counts = count_tokens(
        read_corpus_table(spark, data_dir),
        resolve_tokenizer_path("piece_bpe_32k.model"),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier with one id-based fold held out, and score every document."""
    fold = F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS
    docs = read_corpus_table(spark, data_dir)
    model = fit_line_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(fold != 0)
    )
    return score_documents(docs, model).select(
        "doc_id",
        fold.eqNullSafe(0).alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )
