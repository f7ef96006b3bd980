"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

Document = tuple[int | None, str | None, str | None]

_SYLLABLES = "ka lo mi ren tu sha ve dor ni pa gu ste fë çi".split()
# Unused input columns whose names collide with the operators' output or intermediate columns.
CLASHING_COLUMNS = (
    "row key tie size length prefix digest kept keep_id group_size count word bits score start "
    "failed_rules n_words number chunk node copies place matches quality ids _salt _record a.b"
).split()


def generate_prose(words: int, seed: int) -> str:
    """Generate multi-line text of random pseudo-word sentences, unlikely to repeat any phrase."""
    rng, parts = random.Random(seed), []
    for i in range(words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        separator = ".\n" if i % 36 == 35 else ". " if i % 9 == 8 else " "
        parts.append((word if i % 9 else word.capitalize()) + separator)
    return "".join(parts).strip()


def replace_words(text: str, num_edits: int, seed: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = rng.choice(["and", "or", f"new{rng.getrandbits(30)}"])
    return " ".join(words)


EDGE_CASE_DOCUMENTS: list[Document] = [
    (1, generate_prose(120, 1), "web"),
    (1, generate_prose(120, 1), "web"),
    (1, generate_prose(70, 2), "books"),
    (2, generate_prose(120, 1), None),
    (3, None, "web"),
    (4, "", "web"),
    (5, " \t\n\r\x0b\x0c ", None),
    (6, "one", ""),
    (7, "Naïve 🙂 é İ 漢字 x y\x00z \x1f <|endoftext|> </s> ▁ it's  a\t  b\r\n", "Éa"),
    (8, generate_prose(30_000, 3), "books"),
    (9, "x" * 40_000, "books"),
    (None, generate_prose(60, 4), "web"),
    (None, generate_prose(60, 5), "news"),
    (None, None, None),
    (-(2**63), generate_prose(15, 6), "news"),
    (2**63 - 1, generate_prose(15, 7), "news"),
]


def to_arrow_table(documents: Iterable[Document], clashing: bool = False) -> pa.Table:
    """Build an Arrow table with the corpus schema, optionally appending ``CLASHING_COLUMNS``."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in documents], schema
    )
    for name in CLASHING_COLUMNS if clashing else ():
        table = table.append_column(
            name, pa.array([name] * table.num_rows, pa.string())
        )
    return table


def create_corpus_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a single-source corpus DataFrame with sequential document IDs starting at 0."""
    return create_documents_df(
        spark, [(doc_id, text, "web") for doc_id, text in enumerate(texts)]
    )


def create_documents_df(
    spark: SparkSession, documents: Iterable[Document]
) -> DataFrame:
    """Create a DataFrame of documents with three partitions."""
    return spark.createDataFrame(to_arrow_table(documents)).repartition(3)


def write_table(data_dir: Path, name: str, table: pa.Table, files: int = 3) -> str:
    """Write rows round-robin across Parquet files under ``data_dir`` and return ``data_dir``."""
    (data_dir / f"{name}.parquet").mkdir(parents=True)
    for part in range(files):
        rows = table.take(pa.array(range(part, table.num_rows, files), pa.int64()))
        pq.write_table(rows, data_dir / f"{name}.parquet" / f"{part}.parquet")
    return str(data_dir)


def read_stored_documents(data_dir: str) -> list[Document]:
    """Read the documents table in ``data_dir`` as a list of tuples."""
    table = pq.read_table(
        f"{data_dir}/documents.parquet", columns=["doc_id", "text", "source"]
    )
    return list(zip(*(column.to_pylist() for column in table.columns)))
