"""Preview the latest rows of the history."""

from pyspark.sql import DataFrame, SparkSession

from gustline.session import materialize
from gustline.settings import DEFAULTS, Settings
from gustline.sources.history import open_history_view

_NEWEST_FIRST = """local_time DESC NULLS LAST, station_id NULLS LAST,
    wind_mph DESC NULLS LAST, is_alert DESC NULLS LAST"""


def preview_newest_readings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Print and return the latest history rows, sorting times as strings to match the consumers."""
    latest = spark.sql(
        f"""
        SELECT row_number() OVER (ORDER BY {_NEWEST_FIRST}) AS line_no, *
        FROM (SELECT * FROM IDENTIFIER(:history) ORDER BY {_NEWEST_FIRST} LIMIT :lines)
        """,
        args={
            "history": open_history_view(spark, data_dir).name,
            "lines": settings.preview_rows,
        },
    )
    preview = materialize(latest).orderBy("line_no")
    preview.show(settings.preview_rows, truncate=False)
    return preview
