"""Tests for sliding windows over inputs too large for a few tasks."""

from pyspark.sql import functions as F

from gustline import streaming
from tests.support.compare import assert_matches_reference_sql
from tests.support.tables import at, format_london_time, make_message, payload


def test_sliding_window_partitioning_scales_with_data_size(
    spark, data, configured, no_broadcast
):
    # Inflate Spark's file size estimates by a factor of 1000.
    configured({"spark.sql.sources.fileCompressionFactor": "1000"})
    timestamps = [at(200 * offset) for offset in range(1000)]
    rows = [
        make_message(n, ts, payload(n % 23 / 2, format_london_time(ts)), n % 7)
        for n, ts in enumerate(timestamps)
    ]
    windows_df = streaming.stream_sliding_wind(spark, data.add("wind_messages", rows))
    partition_sizes_df = windows_df.groupBy(F.spark_partition_id()).count()
    total_rows, max_partition_rows = partition_sizes_df.agg(
        F.sum("count"), F.max("count")
    ).first()
    assert max_partition_rows < total_rows / 6
    assert_matches_reference_sql(windows_df, "stream_sliding_wind", data.path)
