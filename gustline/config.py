"""TOML configuration for settings, the mail server, the keyed store and Spark options."""

import os
import pkgutil
import tomllib
from dataclasses import dataclass, field
from functools import partial
from string import Template
from typing import Any

from gustline.settings import DEFAULTS, Settings
from gustline.sources.external_store import WriterFactory
from gustline.sources.notifiers import Notifier, SmtpNotifier

_SECTIONS = {"settings", "mail", "mirror", "spark"}


@dataclass(frozen=True)
class Config:
    """Configuration for a deployment.

    Attributes:
        settings: Job settings from the ``[settings]`` section.
        notifier: Built from ``[mail]``, which holds the ``SmtpNotifier`` fields. If the section is
            missing, no mail is sent.
        mirror: Built from ``[mirror]``, where ``writer`` names a ``CellWriter`` as
            ``module:Class``. The remaining entries are passed to its constructor.
        spark: Spark configuration properties from ``[spark]``, written as quoted keys.
    """

    settings: Settings = DEFAULTS
    notifier: Notifier | None = None
    mirror: WriterFactory | None = None
    spark: dict[str, str] = field(default_factory=dict)


def load_config(path: str) -> Config:
    """Load a config file, expanding ``${NAME}`` environment variables to keep secrets out of it."""
    with open(path, "rb") as file:
        sections = _expand_env_vars(tomllib.load(file))
    if unknown := sections.keys() - _SECTIONS:
        raise ValueError(f"Unknown sections in {path}: {', '.join(sorted(unknown))}")
    try:
        notifier = SmtpNotifier(**sections["mail"]) if "mail" in sections else None
        mirror = (
            _build_connector(**sections["mirror"]) if "mirror" in sections else None
        )
        settings = Settings(**sections.get("settings", {}))
    except (TypeError, ImportError, AttributeError) as error:
        raise ValueError(f"Wrong entries in {path}: {error}") from error
    return Config(settings, notifier, mirror, sections.get("spark", {}))


def _build_connector(writer: str, **kwargs: Any) -> WriterFactory:
    return partial(pkgutil.resolve_name(writer), **kwargs)


def _expand_env_vars(value: Any) -> Any:
    if isinstance(value, dict):
        return {key: _expand_env_vars(item) for key, item in value.items()}
    if not isinstance(value, str):
        return value
    try:
        return Template(value).substitute(os.environ)
    except KeyError as missing_var:
        raise ValueError(f"The environment variable {missing_var} is not set") from None
