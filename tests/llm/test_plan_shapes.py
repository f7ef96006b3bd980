"""Query plan tests: what each operator shuffles and which operators avoid Python execution."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from gustline.llm import queries
from gustline.llm.corpus import read_corpus_table
from gustline.llm.dedup.shingles import build_shingle_vectors
from gustline.llm.dedup.similarity import Similarity
from gustline.llm.quality.rules import drop_rejected


@pytest.fixture
def plans_of(spark, odd, capsys):
    """Return a function that captures the plans of a query and its intermediate writes."""

    def capture_plans(query) -> str:
        def explain_and_write(writer: DataFrameWriter, path: str) -> None:
            writer._df.explain("formatted")
            original_parquet(writer, path)

        original_parquet = DataFrameWriter.parquet
        with patch.object(DataFrameWriter, "parquet", explain_and_write):
            query(spark, odd).explain("formatted")
        return capsys.readouterr().out

    return capture_plans


def get_executed_plan(df: DataFrame) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]


@pytest.mark.parametrize(
    "query",
    [queries.document_secrets, queries.quality_verdicts, queries.exact_copy_groups],
)
def test_plan_has_no_python_operators_or_text_shuffle(plans_of, query):
    plans = plans_of(query)
    assert not re.search("Python|Pandas|Arrow|RDD", plans)
    assert not re.search(r"\) Exchange\nInput .*\btext#", plans)


@pytest.mark.parametrize(
    "query", [queries.quality_verdicts, queries.token_counts, queries.packed_pieces]
)
def test_plan_has_no_shuffle(plans_of, query):
    plans = plans_of(query)
    assert "Exchange" not in plans
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plans


def test_drop_rejected_splits_each_text_once(spark, odd):
    plan = get_executed_plan(drop_rejected(read_corpus_table(spark, odd)))
    assert plan.count("split(") == 1


def test_shingle_passes_share_one_scan(spark, odd):
    plan = get_executed_plan(
        build_shingle_vectors(read_corpus_table(spark, odd), Similarity(), 12, chunks=3)
    )
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan
