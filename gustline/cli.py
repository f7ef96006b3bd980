"""The ``gustline`` command-line interface, with one subcommand per job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame

from gustline.catalog import JOBS
from gustline.config import Config, load_config
from gustline.session import build_session, scratch_tables
from gustline.settings import DEFAULTS

# Settings exposed as CLI options, which take precedence over the configuration file.
_SETTING_OPTIONS = {
    "topic": (str, "kafka://SERVERS/NAME or a folder"),
    "group": (str, "the name of the saved progress; a new one replays the topic"),
    "history_table": (str, "the catalog table to append to"),
    "cell_table": (str, "the folder of the keyed store"),
    "threshold_mph": (float, "wind above this is high"),
    "zone": (str, "the time zone of the producers' clock"),
    "endpoint": (str, "the address of the weather service"),
    "poll_seconds": (int, "the time between polling cycles"),
    "trigger_seconds": (int, "the time between micro-batches"),
    "recipient": (str, "who gets the alerts"),
    "preview_rows": (int, "how many rows of each batch to print"),
    "preview_batches": (int, "how many of a backlog's last batches to print"),
    "batch_limit": (int, "about how many messages of a backlog are handled at once"),
    "idle_seconds": (
        int,
        "how much longer than a slot a silent partition is waited for",
    ),
}
# Job parameters annotated with one of these types are exposed as CLI options.
_OPTION_KWARGS_BY_TYPE: dict[Any, dict[str, Any]] = {
    int: {"type": int},
    float: {"type": float},
    str: {"type": str},
    datetime: {"type": datetime.fromisoformat},
    Sequence[float]: {"type": float, "nargs": "+"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, using each job's docstring as its help text."""
    parser = argparse.ArgumentParser(
        "gustline", description="Wind monitoring on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
            argument_default=argparse.SUPPRESS,
        )
        _add_options(subparser, job)
    return parser


def _add_options(
    subparser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    def to_flag(name: str) -> str:
        return f"--{name.replace('_', '-')}"

    parameters = inspect.signature(job).parameters
    subparser.add_argument(
        "--data", dest="data_dir", default=".", help="the folder of input tables"
    )
    if "work_dir" in parameters:
        subparser.add_argument(
            "--work",
            dest="work_dir",
            required=True,
            help="where the job writes and resumes from",
        )
    subparser.add_argument(
        "--config", help="a TOML file of settings, mail server and Spark options"
    )
    subparser.add_argument(
        "--output", help="a new folder for the result, which is otherwise shown"
    )
    for name, parameter in parameters.items():
        if (
            parameter.annotation in _OPTION_KWARGS_BY_TYPE
            and parameter.default is not parameter.empty
        ):
            option_kwargs = _OPTION_KWARGS_BY_TYPE[parameter.annotation]
            subparser.add_argument(
                to_flag(name), help=f"default: {parameter.default}", **option_kwargs
            )
    if "settings" in parameters:
        settings_group = subparser.add_argument_group("settings, which all jobs share")
        settings_group.add_argument(
            "--live", action="store_true", help="follow a stream until stopped"
        )
        for name, (option_type, description) in _SETTING_OPTIONS.items():
            default = getattr(DEFAULTS, name)
            help_text = (
                description
                if default is None
                else f"{description} (default: {default})"
            )
            settings_group.add_argument(to_flag(name), type=option_type, help=help_text)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job given on the command line, and write or show its result."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    try:
        config = load_config(options["config"]) if "config" in options else Config()
        overrides = {
            name: options[name]
            for name in ("live", *_SETTING_OPTIONS)
            if name in options
        }
        settings = replace(config.settings, **overrides)
    except (OSError, ValueError) as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("gustline").setLevel(logging.INFO)
    job = JOBS[options["job"]]
    all_kwargs = options | {
        "settings": settings,
        "notifier": config.notifier,
        "mirror": config.mirror,
    }
    job_kwargs = {
        name: all_kwargs[name]
        for name in inspect.signature(job).parameters
        if name in all_kwargs
    }
    with scratch_tables():
        result = job(
            build_session(f"gustline {options['job']}", config=config.spark),
            **job_kwargs,
        )
        if "output" in options:
            result.write.parquet(options["output"])
        else:
            result.show(truncate=False)
