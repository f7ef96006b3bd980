"""Data folder fixtures for the corpora that every operator must handle."""

import pyarrow as pa
import pytest

from tests.llm.corpora import EDGE_CASE_DOCUMENTS, to_arrow_table, write_table


@pytest.fixture(scope="session")
def odd(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write an edge-case corpus.

    Covers nulls in every column, empty and very long texts, ties, duplicates and column name collisions.
    """
    data_dir = tmp_path_factory.mktemp("odd")
    labels = {
        "doc_id": [1, 1, 2, 2, 3, 6, 8, 9, None],
        "quality": [1, 1, 0, 1, 0, None, 1, 0, 1],
    }
    write_table(data_dir, "labels", pa.table(labels | {"text": ["unused"] * 9}))
    return write_table(
        data_dir, "documents", to_arrow_table(EDGE_CASE_DOCUMENTS, clashing=True)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write empty documents and labels tables."""
    data_dir = tmp_path_factory.mktemp("empty")
    labels = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}).empty_table()
    write_table(data_dir, "labels", labels, files=1)
    return write_table(data_dir, "documents", to_arrow_table([]), files=1)


@pytest.fixture(params=["odd", "empty", "recorded"])
def any_corpus(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the edge-case, empty and recorded corpora."""
    return request.getfixturevalue(request.param)
