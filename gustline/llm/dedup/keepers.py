"""Selection of the canonical row to keep from each duplicate group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.operators.joins import skew_join


def elect_keepers(df: DataFrame, group_key: str) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and a ``kept`` flag that is true for one row per group.

    The kept row has the largest ``doc_id`` (nulls lowest), then the largest ``tie``, then the
    largest ``row``, which must be unique. Map-side aggregation shuffles one row per group per task,
    and skewed groups are salted when the canonical row is joined back.
    """
    groups = df.groupBy(group_key).agg(
        F.max(F.struct("doc_id", "tie", "row")).alias("keeper"),
        F.count("*").alias("group_size"),
    )
    return skew_join(df, groups, [group_key]).select(
        *df.columns,
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keeper.row")).alias("kept"),
    )
