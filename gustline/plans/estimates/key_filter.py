"""Check incoming keys against a Bloom filter built from the history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.operators.bloom import BloomFilter
from gustline.operators.messages import decode
from gustline.session import resolve_work_folder
from gustline.settings import DEFAULTS, Settings
from gustline.sources.folders import publish
from gustline.sources.history import HISTORY_KEY
from gustline.sources.tables import read_table
from gustline.sources.topics import read_messages


def approx_stored_key_filter(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Flag the keys on the topic that may exist in the history, using a persisted Bloom filter.

    There are no false negatives, and nearly all new keys are identified without a lookup.
    """
    key_hash = F.xxhash64(*HISTORY_KEY)
    history = read_table(spark, data_dir, "wind_history").dropna(subset="local_time")
    bloom_filter = BloomFilter.build(history, key_hash)
    saved_filter = BloomFilter(
        publish(
            bloom_filter.table, f"{resolve_work_folder(spark, work_dir)}/key_filter"
        )
    )

    incoming = decode(read_messages(spark, data_dir, settings)).dropna(
        subset="local_time"
    )
    return saved_filter.probe(
        incoming.select(*HISTORY_KEY).distinct(), key_hash, "maybe_stored"
    )
