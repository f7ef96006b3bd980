"""Resume the history consumer from offsets it committed to a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.operators.messages import MESSAGE_ID_COLUMNS, decode_and_flag_messages
from gustline.session import resolve_work_folder
from gustline.settings import DEFAULTS, Settings
from gustline.sources.commits import CommitLog
from gustline.sources.history import HISTORY_COLUMNS, open_history
from gustline.sources.tables import read_table
from gustline.streaming.jobs import MicroBatch
from gustline.streaming.subscription import subscribe


def resume_history_consumer(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: Settings = DEFAULTS,
    consumer: str = "history",
) -> DataFrame:
    """Consume the topic into a copy of the history table, starting from the committed offsets.

    Offsets are committed only after the write. Stored rows include the consumer name and their
    offset, so reprocessing is idempotent if the job stops between the write and the commit.
    Returns the appended messages.
    """
    work_path = resolve_work_folder(spark, work_dir)
    history = open_history(spark, data_dir, work_path, settings)
    commit_log = CommitLog(spark, f"{work_path}/offset_commits", consumer)
    commit_log.seed(read_table(spark, data_dir, "offset_commits"))
    source = subscribe(spark, data_dir, work_path, settings)

    def write_and_commit(batch: MicroBatch) -> None:
        history.append_new(batch.rows, run_id=consumer)
        commit_log.commit(batch.rows, batch.token)

    unprocessed = decode_and_flag_messages(
        commit_log.unread(source.messages()), settings
    )
    source.job(unprocessed, write_and_commit, condense=source.without_repeats).run()
    return (
        history.read()
        .filter(F.col("run_id") == consumer)
        .select(*MESSAGE_ID_COLUMNS, *HISTORY_COLUMNS)
    )
