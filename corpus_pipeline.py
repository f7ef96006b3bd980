"""From raw documents to training sequences: filter, deduplicate twice, mix and pack.

Each stage writes its output to Parquet for the next stage to read. Losing an executor therefore
recomputes at most part of one stage, and an interrupted run resumes after its last completed stage.

    spark-submit corpus_pipeline.py DATA_FOLDER WORK_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from gustline.llm.corpus import read_corpus_table
from gustline.llm.dedup.exact import drop_exact_duplicates
from gustline.llm.dedup.near import drop_near_duplicates
from gustline.llm.mixing import mix_documents
from gustline.llm.quality.rules import drop_rejected
from gustline.llm.queries import TRAINING_RECIPE, training_pieces
from gustline.session import (
    build_session,
    eager_shuffle_cleanup,
    scratch_tables,
    resolve_work_folder,
)
from gustline.sources import files


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the standard quality policy, including null and empty ones."""
    return drop_rejected(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts and repeated rows, keeping one row with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep only the row with the largest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents so each source, including null, meets its target."""
    return mix_documents(docs, TRAINING_RECIPE)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including repeats, and return each segment with its ids and position."""
    return training_pieces(docs)


STAGES = [
    ("quality_rules", filter_by_rules),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage writes to its own subdirectory of ``work_dir`` and is skipped if that already exists.
    ``work_dir`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    output_dir = resolve_work_folder(spark, work_dir)
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        if not files.exists(spark, f"{output_dir}/{name}"):
            with scratch_tables(), eager_shuffle_cleanup(spark):
                files.write_once(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline on the directories given on the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("work", help="where the stages write and resume from")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.data, options.work)


if __name__ == "__main__":
    main()
