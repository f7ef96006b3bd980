"""Build the weather API request URLs that the producer polls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.documents import build_request_url
from gustline.settings import DEFAULTS, Settings
from gustline.sources.tables import read_table


def build_request_urls(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the weather request URL for each station's city, or null if the city is missing."""
    url = build_request_url(F.col("city"), settings.endpoint)
    return read_table(spark, data_dir, "stations").select(
        "station_id", url.alias("url")
    )
