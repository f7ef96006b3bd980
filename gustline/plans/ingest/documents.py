"""Parse full weather documents from the response table or from saved files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.clock import to_utc_date
from gustline.functions.documents import parse_document
from gustline.functions.json_text import parse_objects
from gustline.operators.polls import POLL_COLUMNS
from gustline.operators.rows import deduplicate_rows, with_struct_fields
from gustline.schemas import DOCUMENT_FIELDS, iter_leaf_fields
from gustline.session import cached, resolve_work_folder
from gustline.sources.folders import publish
from gustline.sources.tables import read_table


def document_columns() -> list[Column]:
    """Return columns that flatten a parsed document, such as ``location_name`` and ``wind_mph``."""
    return [
        F.col(path).alias(path.removeprefix("current.").replace(".", "_"))
        for path, _ in iter_leaf_fields(DOCUMENT_FIELDS)
    ]


def parse_observations(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Parse responses into a typed table with one column per document field.

    A body that is not a single complete JSON object yields nulls. The table is partitioned by
    UTC date.
    """
    responses = read_table(spark, data_dir, "poll_responses").select(
        *POLL_COLUMNS, "http_status", "body"
    )
    parsed = with_struct_fields(
        deduplicate_rows(responses), parse_document(F.col("body"))
    ).select(
        *POLL_COLUMNS,
        "http_status",
        *document_columns(),
        to_utc_date(F.col("polled_at")).alias("poll_day"),
    )
    return publish(
        parsed, f"{resolve_work_folder(spark, work_dir)}/typed", ["poll_day"]
    ).drop("poll_day")


def load_saved_responses(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load saved responses from the JSON Lines files in ``data_dir`` using the document schema.

    Arrays are exploded into one row per document, and blank lines are skipped. Any other line that
    is not a complete object yields a corrupt row, and its raw text is quarantined. Spark's JSON
    reader is avoided because it also marks a line corrupt when a single field has the wrong type.
    """
    work_path = resolve_work_folder(spark, work_dir)
    line = F.col("line")
    is_corrupt = F.col("documents").isNull()
    lines = spark.read.text(data_dir).toDF("line").filter(line.rlike(r"\S"))
    parsed = lines.withColumn("documents", parse_objects(line, DOCUMENT_FIELDS))
    with cached(parsed.withColumn("line", F.when(is_corrupt, line))) as df:
        publish(df.filter(is_corrupt).select("line"), f"{work_path}/quarantine")
        exploded = df.filter(is_corrupt | (F.size("documents") > 0)).select(
            F.inline_outer("documents"), is_corrupt.alias("is_corrupt")
        )
        documents = publish(exploded, f"{work_path}/documents")
    return documents.select(
        F.col("location.name").alias("city"),
        "location.localtime_epoch",
        "current.wind_mph",
        "is_corrupt",
    )
