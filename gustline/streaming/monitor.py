"""End-to-end pipeline: the producer and both consumers, connected only through the topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.operators.rows import union_all
from gustline.session import resolve_work_folder
from gustline.settings import DEFAULTS, Settings
from gustline.sources.cell_store import CellStore
from gustline.sources.history import HistoryTable
from gustline.sources.notifiers import Notifier
from gustline.sources.outbox import Outbox
from gustline.sources.tables import stream_table, table_path
from gustline.sources.topics import open_output_topic
from gustline.streaming.consumers.cells import create_cells_consumer
from gustline.streaming.consumers.history import history_consumer
from gustline.streaming.jobs import run_available_now, run_continuously
from gustline.streaming.producers.responses import create_producer
from gustline.streaming.subscription import Subscription


def monitor_end_to_end(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: Settings = DEFAULTS,
    notifier: Notifier | None = None,
) -> DataFrame:
    """Run the pipeline from weather responses to alerts, history and cells.

    Each of the three jobs has its own checkpoint. Any topic or store not configured in the settings
    starts empty in the work folder, which batch jobs can then use as their data folder.
    Returns a per-station summary of the stores.
    """
    work_folder = resolve_work_folder(spark, work_dir)
    topic = open_output_topic(spark, work_folder, settings)
    outbox = Outbox(spark, work_folder, notifier)
    history = HistoryTable.open(
        spark, table_path(work_folder, "wind_history"), settings.history_table
    )
    cells = CellStore(
        spark, settings.cell_table or table_path(work_folder, "wind_cells")
    )

    responses = stream_table(spark, data_dir, "poll_responses")
    producer = create_producer(responses, topic, f"{work_folder}/producer", settings)
    consumers = [
        history_consumer(
            Subscription(topic, f"{work_folder}/table_consumer", settings),
            history,
            outbox,
        ),
        create_cells_consumer(
            Subscription(topic, f"{work_folder}/keyed_consumer", settings),
            cells,
            outbox,
        ),
    ]
    if settings.live:
        run_continuously(producer, *consumers)
    else:
        run_available_now(producer)
        run_available_now(*consumers)
    return count_rows_per_station(
        topic.read(), outbox.alerts.read(), history.read(), cells.visible()
    )


def count_rows_per_station(
    messages: DataFrame, alerts: DataFrame, history: DataFrame, cells: DataFrame
) -> DataFrame:
    """Count each station's rows in the four stores."""
    cell_wind = F.col("cell_value").cast("string").try_cast("double")
    entries = union_all(
        [
            messages.select("station_id", F.lit("topic").alias("store")),
            alerts.select("station_id", F.lit("outbox").alias("store")),
            history.select("station_id", F.lit("history").alias("store"), "is_alert"),
            cells.select(
                "station_id",
                F.lit("cells").alias("store"),
                cell_wind.alias("cell_wind"),
            ),
        ]
    )
    store = F.col("store")
    return entries.groupBy("station_id").agg(
        F.count_if(store == "topic").alias("messages"),
        F.count_if(store == "outbox").alias("alerts"),
        F.count_if(store == "history").alias("history_rows"),
        F.count_if(F.col("is_alert") == 1).alias("flagged_rows"),
        F.count_if(store == "cells").alias("cells"),
        F.sum("cell_wind").alias("cell_wind_sum"),
    )
