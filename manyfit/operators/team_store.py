"""Storage for each team's current predictions, as a Parquet table with one partition per team and dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from manyfit.functions.scores import is_valid
from manyfit.operators.boards import submission_order, get_latest_valid_predictions
from manyfit.operators.partitioning import build_lookup_table
from manyfit.sources.prediction_files import PROBABILITY_COL
from manyfit.sources.stored_tables import read_or_empty, replace_partitions

_SCHEMA = f"team string, dataset string, row_no bigint, submission_id bigint, {PROBABILITY_COL} double, submitted_at timestamp"


def read_team_predictions(spark: SparkSession, path: str) -> DataFrame:
    return read_or_empty(spark, path, _SCHEMA).drop("owner")


def merge_submissions(path: str, submissions: DataFrame, uploads: DataFrame) -> None:
    """Overwrite each (team, dataset) partition with the latest submission that has valid predictions for it.

    Only the affected partitions are rewritten. Submissions older than the stored one are ignored, so merges are
    idempotent and order-independent.
    """
    partition_keys = ["team", "dataset"]
    submitted_datasets = (
        uploads.filter(is_valid(F.col(PROBABILITY_COL)))
        .select("submission_id", "dataset")
        .distinct()
    )
    incoming = (
        submitted_datasets.join(submissions, "submission_id")
        .groupBy(*partition_keys)
        .agg(F.max(submission_order()).alias("offered"))
    )
    stored = (
        read_team_predictions(uploads.sparkSession, path)
        .groupBy(*partition_keys)
        .agg(F.max(submission_order()).alias("stored"))
    )
    updates = build_lookup_table(
        incoming.join(stored, partition_keys, "left")
        .filter("stored IS NULL OR offered >= stored")
        .select(*partition_keys, "offered.*")
    )
    join_keys = ["submission_id", "dataset"]
    predictions = (
        get_latest_valid_predictions(uploads.join(updates, join_keys, "left_semi"))
        .join(updates, join_keys)
        .drop("sent_at")
    )
    # Team and dataset names are free text, so use their hash as the partition directory name.
    replace_partitions(
        predictions.withColumn("owner", F.sha1(F.to_json(F.array(*partition_keys)))),
        path,
        "owner",
    )
