"""Registry of all jobs, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from gustline import plans, stages, streaming

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name)
    for package in (streaming, plans, stages)
    for name in package.__all__
}
