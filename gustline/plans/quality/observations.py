"""Check archived observations for missing fields, out-of-range values and inconsistent units."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.numbers import nan_to_null
from gustline.functions.wind import KPH_PER_MPH, is_plausible_wind
from gustline.operators.polls import VALID_RANGES
from gustline.session import resolve_work_folder
from gustline.sources.folders import publish
from gustline.sources.tables import read_table

UNIT_TOLERANCE = 0.25


def violated_rules() -> Column:
    """Return the names of the rules an observation violates. Rules that evaluate to null pass."""

    def get_value(name: str) -> Column:
        return nan_to_null(F.col(f"obs_current.{name}"))

    def is_out_of_range(name: str) -> Column:
        return ~get_value(name).between(*VALID_RANGES[name])

    wind = get_value("wind_mph")
    rules = {
        "no_location": F.col("obs_location").isNull(),
        "no_wind": wind.isNull(),
        "wind_range": ~is_plausible_wind(wind),
        "degree_range": is_out_of_range("wind_degree"),
        "humidity_range": is_out_of_range("humidity"),
        "pressure_range": is_out_of_range("pressure_mb"),
        "wind_units": F.abs(get_value("wind_kph") - KPH_PER_MPH * wind)
        > UNIT_TOLERANCE,
        "temp_units": F.abs(get_value("temp_f") - (1.8 * get_value("temp_c") + 32))
        > UNIT_TOLERANCE,
        "gust_below_wind": get_value("gust_mph") < wind,
    }
    return F.array_compact(
        F.array(*(F.when(violated, name) for name, violated in rules.items()))
    )


def validate_observations(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Split the archive into clean and quarantine tables, and return one row per rule violation."""
    output_dir = resolve_work_folder(spark, work_dir)
    checked_df = read_table(spark, data_dir, "observations").withColumn(
        "broken_rules", violated_rules()
    )
    is_valid = F.size("broken_rules") == 0
    valid_df = checked_df.filter(is_valid).drop("broken_rules")
    invalid_df = checked_df.filter(~is_valid)
    publish(valid_df.dropDuplicates(["poll_id"]), f"{output_dir}/clean")
    quarantine_df = publish(
        invalid_df.dropDuplicates(["poll_id"]), f"{output_dir}/quarantine"
    )
    return quarantine_df.select(
        "poll_id", "station_id", F.explode("broken_rules").alias("rule_name")
    )
