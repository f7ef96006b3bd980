"""Tests for consuming cells into a configured external key-value store."""

from pathlib import Path

import pytest

from gustline import cli
from gustline.session import register_pickle_by_value
from gustline.settings import Settings
from gustline.sources.external_store import FolderWriter, read_folder_store
from gustline.streaming import consume_to_external_store
from tests.support.compare import collect_sorted_rows
from tests.support.tables import at, make_message, payload

register_pickle_by_value(__name__)

CELLS = [("7|a", "cf", "wind_mph", "12.0"), ("|b", "cf", "wind_mph", "NaN")]


class FailingStore(FolderWriter):
    """Writer that fails on every put and creates a marker file when closed."""

    def put(self, cells) -> None:
        raise OSError("The store is full")

    def close(self) -> None:
        Path(self._folder, "_closed").touch()


@pytest.fixture
def topic(data) -> str:
    station_payloads = [
        (7, payload(3.0, "a")),
        (7, payload(12, "a")),
        (None, payload("NaN", "b")),
    ]
    station_payloads += [(8, payload(None, "c")), (8, payload(1.0, None))]
    rows = [
        make_message(n, at(10), content, station_id)
        for n, (station_id, content) in enumerate(station_payloads)
    ]
    return data.add("wind_messages", rows)


def test_config_file_sets_writer_address_and_table(spark, topic, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_, **__: spark)
    writer = "gustline.sources.external_store:FolderWriter"
    address = tmp_path / "keyed store"
    config_path = tmp_path / "gustline.toml"
    config_path.write_text(
        f'[mirror]\nwriter = "{writer}"\naddress = "{address.as_uri()}"\ntable = "t"'
    )
    options = {
        "data": topic,
        "work": tmp_path / "work",
        "config": config_path,
        "output": tmp_path / "out",
    }
    cli.main(
        [
            "consume_to_external_store",
            *(f"--{name}={value}" for name, value in options.items()),
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out")) == CELLS
    stored_df = read_folder_store(spark, f"{address}/t")
    assert collect_sorted_rows(stored_df, "store_key", "cell_value") == [
        (b"7|a", b"12.0"),
        (b"|b", b"NaN"),
    ]


def test_older_message_from_lagging_partition_does_not_overwrite_cell(
    spark, data, topic, work
):
    consume_to_external_store(spark, topic, work)
    data.add(
        "wind_messages",
        [make_message(0, at(9), payload(1.0, "a"), station=7, partition=1)],
    )
    assert collect_sorted_rows(consume_to_external_store(spark, topic, work)) == CELLS
    assert (
        collect_sorted_rows(
            consume_to_external_store(spark, topic, work, Settings(group="again"))
        )
        == CELLS
    )
