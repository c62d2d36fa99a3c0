"""Input table schemas and readers. Each table is a Parquet file or directory at `<data_dir>/<name>.parquet`."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from manyfit.storage import Folder

SCHEMAS = {
    "dataset_headers": "dataset string, column_names array<string>, declared_categorical array<string>",
    "feature_rows": "dataset string, split string, row_no bigint, cells array<string>",
    "label_rows": "dataset string, split string, row_no bigint, label int, board string",
    "csv_files": "file_path string, file_text string, modified_at timestamp",
    "contest_files": "file_path string, file_text string, modified_at timestamp",
    "contest_labels": "dataset string, line_no bigint, label int, board string",
    "member_scores": "dataset string, split string, row_no bigint, model string, score double",
    "submissions": (
        "submission_id bigint, team string, model string, num_handler string, cat_handler string, "
        "native_categories boolean, submitted_at timestamp"
    ),
    "submission_scores": (
        "submission_id bigint, dataset string, row_no bigint, y_predict_proba double, sent_at timestamp"
    ),
    "search_runs": (
        "search_id bigint, dataset string, model string, n_folds int, candidates array<string>, started_at timestamp"
    ),
    "search_trials": "search_id bigint, candidate int, fold int, score double, finished_at timestamp",
    "boost_rounds": "fit_id bigint, dataset string, metric string, round_no int, metric_value double",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int | Literal["all"] | None = None,
) -> DataFrame:
    """Read a table as a file stream. `files_per_batch` defaults to four per core; 'all' removes the limit."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch != "all":
        reader = reader.option(
            "maxFilesPerTrigger",
            files_per_batch or 4 * spark.sparkContext.defaultParallelism,
        )
    if Folder(spark, data_dir).has_file(f"{name}.parquet"):
        # File streams monitor directories, so read a single-file table from its parent with a glob filter.
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(str(data_dir))
    return reader.parquet(table_path(data_dir, name))
