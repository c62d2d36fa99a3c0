"""Ingest raw dataset folders, and write and validate prediction files.

Plans write their output under `output_dir`, which defaults to a new directory in shared storage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from manyfit.operators import ingestion
from manyfit.operators.boards import Competition
from manyfit.operators.ensembles import DEPTHWISE, pivot_scores
from manyfit.operators.team_store import merge_submissions, read_team_predictions
from manyfit.sources.datasets import ROW_KEYS, TEST, Datasets, in_split
from manyfit.sources.folders import LABEL_FILE, TEST_FILE, TRAIN_FILE, FolderTree
from manyfit.sources.outputs import Output
from manyfit.sources.prediction_files import (
    PREDICTION_FILE,
    PROBABILITY_COL,
    read_predictions,
)
from manyfit.sources.tables import read_table


def discover_dataset_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dataset folders in processing order and flag which files each one contains."""
    return ingestion.list_folders(FolderTree.read(spark, data_dir))


def read_csv_cells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read all feature files into one long-format table with record positions, and report unreadable files."""
    tree = FolderTree.read(spark, data_dir)
    parsed = tree.parse(TRAIN_FILE, TEST_FILE)
    unreadable = ingestion.unreadable_files(tree, parsed, TRAIN_FILE, TEST_FILE)
    Output.at(spark, output_dir).report("unreadable_files", unreadable)
    return ingestion.feature_cells(parsed)


def infer_csv_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each feature file and flag type mismatches between training and test files."""
    return ingestion.column_types(
        FolderTree.read(spark, data_dir).parse(TRAIN_FILE, TEST_FILE)
    )


def attach_labels_by_position(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join training records to labels by position, and report folders with mismatched record counts."""
    parsed = FolderTree.read(spark, data_dir).parse(TRAIN_FILE, LABEL_FILE)
    mismatches = ingestion.record_counts(parsed).filter(
        "n_train IS DISTINCT FROM n_labels"
    )
    Output.at(spark, output_dir).report("count_mismatches", mismatches)
    return ingestion.attach_labels(parsed)


def ingest_folders_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load valid folders into tables, quarantine invalid ones, and return each folder's status and sizes.

    `output_dir` can then be used as the `data_dir` of any training job.
    """
    result = ingestion.ingest(FolderTree.read(spark, data_dir))
    result.write(Output.at(spark, output_dir).root)
    return result.folders


def find_unfinished_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return which folders have valid predictions after an interrupted run, and why the others need rescoring."""
    tree = FolderTree.read(spark, data_dir)
    return ingestion.prediction_states(tree, tree.parse(TEST_FILE, PREDICTION_FILE))


def write_prediction_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = DEPTHWISE,
) -> DataFrame:
    """Write a model's saved test scores to one prediction file per dataset, then read back and return the contents."""
    test_rows = Datasets.read(spark, data_dir).rows.filter(in_split(TEST))
    scores = pivot_scores(read_table(spark, data_dir, "member_scores"), [model])
    predictions = test_rows.join(scores, ROW_KEYS, "left").withColumnRenamed(
        f"p_{model}", PROBABILITY_COL
    )
    return read_predictions(
        spark, Output.at(spark, output_dir).predictions(predictions)
    )


def replace_team_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert submissions in two batches split at the median timestamp, and return each team's latest predictions."""
    competition = Competition.read(spark, data_dir)
    path = Output.at(spark, output_dir).path("team_predictions")
    cutoff = competition.submissions.agg(
        F.percentile_approx("submitted_at", 0.5)
    ).scalar()
    for batch_filter in (
        F.col("submitted_at") <= cutoff,
        F.col("submitted_at") > cutoff,
    ):
        merge_submissions(
            path, competition.submissions.filter(batch_filter), competition.uploads
        )
    return read_team_predictions(spark, path).drop("submitted_at")
