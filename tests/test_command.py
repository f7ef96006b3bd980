"""Tests for the CLI, the configuration file and the shared folder."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from gustline import cli
from gustline.catalog import JOBS
from gustline.config import load_config
from gustline.session import materialize, scratch_tables, get_shared_folder
from gustline.sources.external_store import read_folder_store
from tests.support.compare import collect_sorted_rows
from tests.support.tables import make_reading


@pytest.fixture
def config(tmp_path):
    def write_config(text: str) -> str:
        (tmp_path / "gustline.toml").write_text(text)
        return str(tmp_path / "gustline.toml")

    return write_config


def test_cli_option_overrides_config_file(spark, data, work, config, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_, **__: spark)
    data_dir = data.add(
        "wind_history", [make_reading(1, 9.0, "a"), make_reading(1, 15.0, "b")]
    )
    options = {
        "--data": data_dir,
        "--work": work,
        "--config": config("[settings]\nthreshold_mph = 20.0"),
        "--threshold-mph": "10",
        "--output": f"{work}/result",
    }
    cli.main(
        ["reflag_history", *(f"{name}={value}" for name, value in options.items())]
    )
    assert collect_sorted_rows(spark.read.parquet(f"{work}/result")) == [
        (1, 9.0, "a", 1, 0)
    ]


def test_config_file_can_specify_external_key_value_store(
    spark, data, work, config, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda *_, **__: spark)
    put = {
        "station_id": 4,
        "row_key": b"t",
        "cell_family": "cf",
        "qualifier": "wind_mph",
    }
    data_dir = data.add("wind_cells", [put | {"put_seq": 1, "cell_value": b"8.0"}])
    store_uri = Path(work, "external").as_uri()
    writer = "gustline.sources.external_store:FolderWriter"
    config_path = config(f'[mirror]\nwriter = "{writer}"\naddress = "{store_uri}"')
    cli.main(
        [
            "export_cells_to_store",
            "--data",
            data_dir,
            "--work",
            work,
            "--config",
            config_path,
        ]
    )
    assert collect_sorted_rows(read_folder_store(spark, store_uri)) == [
        (b"4|t", "cf", "wind_mph", b"8.0")
    ]


def test_secrets_are_read_from_environment(config, monkeypatch):
    # The key and the mail server are dummy values.
    monkeypatch.setenv("WEATHER_KEY", "sesame")
    text = '[settings.headers]\nKey = "${WEATHER_KEY}"\n[mail]\nhost = "m.example"\nsender = "a@b"'
    loaded_config = load_config(config(text))
    assert loaded_config.settings.headers == {"Key": "sesame"}
    assert loaded_config.notifier.host == "m.example"
    assert "sesame" not in repr(loaded_config)


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("[setting]", "Unknown sections"),
        ("[settings]\nthreshold = 3", "Wrong entries"),
        ('[mirror]\nwriter = "no_such_module:Writer"', "Wrong entries"),
        ("[settings]\ntrigger_seconds = 0", "at least 1"),
        ('[settings]\nzone = "${NO_SUCH_VARIABLE}"', "is not set"),
    ],
)
def test_invalid_config_exits_with_error_message(config, capsys, text, complaint):
    with pytest.raises(SystemExit):
        cli.main(["wind_rose", "--config", config(text)])
    assert complaint in capsys.readouterr().err


def test_documentation_lists_every_job():
    job_docs = Path(__file__).parents[1].joinpath("docs", "jobs.md").read_text()
    assert [name for name in JOBS if f"`{name}`" not in job_docs] == []


def test_materialize_writes_to_shared_folder(spark):
    (file_path,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file_path


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    scratch_dir = Path(get_shared_folder(spark), "gustline")
    paths_before = set(scratch_dir.iterdir())
    with scratch_tables():
        assert materialize(outer_df).count() == 3
    assert set(scratch_dir.iterdir()) == paths_before


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
