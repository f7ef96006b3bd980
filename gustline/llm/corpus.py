"""Shared helpers for reading documents and joining operator results back to the input rows.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text``. Both may be duplicated or null.
Operators alias the columns they need and pack any passthrough columns into one struct, so input
columns cannot collide with intermediate ones.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.operators.rows import top_n_per_key
from gustline.sources.tables import table_path

WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``pages`` table with all its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def doc_id() -> Column:
    """Return the document id as a 64-bit integer."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    """Return the document text, replacing null with an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def valid_utf8_text() -> Column:
    """Return ``text_or_empty`` with invalid UTF-8 replaced by U+FFFD so Python can decode it."""
    return F.make_valid_utf8(text_or_empty()).alias("text")


def text_digest() -> Column:
    """Return the 32-byte SHA-256 digest of the full document text."""
    return F.unhex(F.sha2(text_or_empty(), 256)).alias("digest")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating the value once even if the body or its lambdas reuse it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def columns_except(df: DataFrame, *excluded: str) -> list[Column]:
    """Return all columns not in ``excluded``, quoting names to allow special characters."""
    column_names = (name for name in df.columns if name.lower() not in excluded)
    return [F.col("`" + name.replace("`", "``") + "`") for name in column_names]


def tie_breaker(docs: DataFrame) -> Column:
    """Hash the non-text columns to break ties between rows with the same id and text."""
    return F.xxhash64(F.struct(*columns_except(docs, "text")).cast("string")).alias(
        "tie"
    )


def repeat_rows(docs: DataFrame, key: Column, counts: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each ``key`` in ``counts``, repeated ``copies`` times.

    The texts are shuffled once, after map-side deduplication by key.
    """
    keyed = docs.select(key.alias("key"), tie_breaker(docs), F.struct("*").alias("row"))
    deduplicated = top_n_per_key(keyed, ["key"], ["tie"], 1, "place").join(
        counts, "key"
    )
    copies = F.explode(F.array_repeat(F.lit(True), F.col("copies").cast("int")))
    return deduplicated.select("row", copies).select("row.*")
