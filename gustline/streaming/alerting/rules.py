"""Route alerts to recipients using rules that specify a station, threshold and validity period."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gustline.functions.clock import MINUTE, time_bucket_index
from gustline.operators.joins import skew_join
from gustline.operators.messages import ARRIVAL_ORDER, get_wind_readings
from gustline.operators.rows import first_per_key
from gustline.session import materialize, resolve_work_folder
from gustline.settings import DEFAULTS, Settings
from gustline.sources.folders import DatePartitionedFolder
from gustline.sources.history import with_key_day
from gustline.sources.tables import read_table
from gustline.streaming.subscription import subscribe

# For stations with more rules than this, prune both rules and readings before joining them.
SMALL_RULE_SET_SIZE = 16

_STATION_MINUTE_KEY = ("station_id", "minute")
_KEY = ("recipient", "station_id", "local_time")
_OUTBOX_SCHEMA = """recipient string, station_id bigint, local_time string, wind_mph double,
    broker_ts timestamp, rule_id bigint, key_day date"""


def route_alerts(
    readings: DataFrame, rules: DataFrame, default_mph: float
) -> DataFrame:
    """Return one alert per recipient, station and local time, from the first matching reading."""
    rules = rules.withColumns(
        {
            "recipient": F.lower(F.trim("recipient")),
            "threshold_mph": F.coalesce("threshold_mph", F.lit(default_mph)),
        }
    )
    hot_stations = (
        rules.groupBy("station_id")
        .count()
        .filter(F.col("count") > SMALL_RULE_SET_SIZE)
        .drop("count")
    )
    if hot_stations.isEmpty():
        matches = _match_rules(readings, rules, ["station_id"])
    else:
        hot_stations = materialize(hot_stations)
        non_hot_rules = skew_join(rules, hot_stations, ["station_id"], "left_anti")
        hot_readings = skew_join(readings, hot_stations, ["station_id"], "left_semi")
        candidates = materialize(_get_candidate_readings(hot_readings, rules))
        matches = _match_rules(readings, non_hot_rules, ["station_id"]).unionByName(
            _match_rules(
                candidates,
                _get_candidate_rules_by_minute(rules, candidates),
                _STATION_MINUTE_KEY,
            )
        )
    return first_per_key(matches, _KEY, [*ARRIVAL_ORDER, "rule_id"])


def _is_rule_active(start_ts: Column, end_ts: Column) -> Column:
    """Check whether a rule's validity period overlaps the range ``[start_ts, end_ts]``."""
    valid_to = F.col("valid_to")
    return (F.col("valid_from") <= end_ts) & (valid_to.isNull() | (start_ts < valid_to))


def _match_rules(
    readings: DataFrame, rules: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    arrival_ts = F.col("broker_ts")
    return (
        skew_join(readings, rules, join_keys)
        .filter(
            _is_rule_active(arrival_ts, arrival_ts)
            & (F.col("wind_mph") > F.col("threshold_mph"))
        )
        .select(*_KEY, "wind_mph", *ARRIVAL_ORDER, "rule_id")
    )


def _get_candidate_readings(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Keep only readings that could be a rule's first match, and add their ``minute`` bucket.

    Within a second in which no rule starts, these are the readings that set a new running maximum
    wind speed.
    """
    start_second = F.unix_seconds("valid_from").alias("second")
    rule_starts = rules.select(
        "station_id", start_second, F.lit(True).alias("begins")
    ).distinct()
    timestamped = readings.withColumn("second", F.unix_seconds("broker_ts"))
    with_rule_starts = skew_join(
        timestamped, rule_starts, ["station_id", "second"], "left"
    ).withColumn("moment", F.when(F.col("begins"), F.col("broker_ts")))
    partition_keys = ["station_id", "local_time", "second", "moment"]
    running_max_wind = F.max("wind_mph").over(
        Window.partitionBy(*partition_keys).orderBy(*ARRIVAL_ORDER)
    )
    return (
        first_per_key(with_rule_starts, [*partition_keys, "wind_mph"], ARRIVAL_ORDER)
        .withColumn("leads", F.col("wind_mph") == running_max_wind)
        .filter("leads")
        .select(
            *readings.columns,
            time_bucket_index(F.col("broker_ts"), MINUTE).alias("minute"),
        )
    )


def _get_candidate_rules_by_minute(rules: DataFrame, readings: DataFrame) -> DataFrame:
    """For each minute with readings, keep only rules that could be a reading's lowest-ID match.

    Nearly all rules active in a minute are active for the whole minute. Among a recipient's such
    rules, one is needed only if its ID is lower than that of every rule with a lower threshold.
    """
    start_ts, end_ts = F.col("first"), F.col("last")
    minute_stats = readings.groupBy(*_STATION_MINUTE_KEY).agg(
        F.min("broker_ts").alias("first"),
        F.max("broker_ts").alias("last"),
        F.max("wind_mph").alias("peak_mph"),
    )
    # The join fans each minute out to many rows, so repartition this small input across all tasks.
    repartitioned = minute_stats.repartition(
        rules.sparkSession.sparkContext.defaultParallelism, "minute"
    )
    partition_keys = [*_STATION_MINUTE_KEY, "recipient", "valid_from", "valid_to"]
    running_min_id = F.min("rule_id").over(
        Window.partitionBy(*partition_keys).orderBy("threshold_mph")
    )
    return materialize(
        skew_join(repartitioned, rules, ["station_id"])
        .filter(
            _is_rule_active(start_ts, end_ts)
            & (F.col("peak_mph") > F.col("threshold_mph"))
        )
        .withColumn("valid_from", F.greatest("valid_from", start_ts))
        .withColumn("valid_to", F.when(F.col("valid_to") <= end_ts, F.col("valid_to")))
        .groupBy(*partition_keys, "threshold_mph")
        .agg(F.min("rule_id").alias("rule_id"))
        .withColumn("needed", F.col("rule_id") == running_min_id)
        .filter("needed")
    )


def route_alerts_by_rule(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Evaluate each reading against its station's rules and alert each matching recipient once.

    Rules are reloaded for every micro-batch, so changes need no restart. Returns the outbox.
    """
    work_path = resolve_work_folder(spark, work_dir)
    outbox = DatePartitionedFolder(
        spark, f"{work_path}/outbox", _OUTBOX_SCHEMA, _KEY, "key_day", "local_time"
    )
    source = subscribe(spark, data_dir, work_path, settings)

    def apply_rules(readings: DataFrame) -> DataFrame:
        rules = read_table(spark, data_dir, "alert_rules")
        return with_key_day(route_alerts(readings, rules, settings.threshold_mph))

    timestamped = get_wind_readings(source.messages()).filter(
        F.col("local_time").isNotNull()
    )
    source.job(
        timestamped,
        lambda batch: outbox.insert_missing(batch.rows),
        condense=apply_rules,
    ).run()
    return outbox.read().drop("key_day")
