"""Tests for the mail, weather and cell store clients. All hosts and credentials are fake."""

import io
import smtplib
import urllib.error
from functools import partial
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import PythonException

from gustline.session import register_pickle_by_value
from gustline.sources.external_store import write_cells
from gustline.sources.tables import read_table
from gustline.sources.weather_service import http_get

register_pickle_by_value(__name__)


class FailingWriter:
    def __init__(self, marker_path: Path) -> None:
        self._closed = marker_path

    def put(self, cells) -> None:
        raise OSError("The store is full")

    def close(self) -> None:
        self._closed.touch()


@pytest.fixture
def smtp():
    with patch("smtplib.SMTP") as client:
        yield client


def test_http_get_returns_status_and_body_on_http_error():
    http_error = urllib.error.HTTPError("", 429, "", {}, io.BytesIO(b"Slow \xff"))
    with patch("urllib.request.urlopen", side_effect=http_error) as mock_urlopen:
        assert http_get({"url": "https://wind.example/?q=a"}, {"Key": "k"}) == (
            429,
            "Slow �",
        )
    assert mock_urlopen.call_args.args[0].headers == {"Key": "k"}


def test_store_connection_is_closed_after_failure(spark, awkward, tmp_path):
    cells_df = read_table(spark, awkward, "wind_cells")
    with pytest.raises(PythonException, match="The store is full"):
        write_cells(cells_df, partial(FailingWriter, tmp_path / "closed"))
    assert (tmp_path / "closed").exists()
