"""One `y_predict.csv` per dataset: a header, then one probability per test row, in the order of the test rows."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from manyfit.functions.scores import nullify_invalid
from manyfit.sources.text_lines import read_numbered_lines
from manyfit.storage import Folder, materialize

PROBABILITY_COL = "y_predict_proba"
PREDICTION_FILE = "y_predict.csv"

_MAX_PARALLEL_FILES = 8

# Matches names that are invalid as directory names or could be mistaken for an escaped name.
_UNSAFE_NAME_PATTERN = r"\A\.{0,2}\z|\A~|[/:\x00-\x1F]"


def publish_predictions(predictions: DataFrame, root: str) -> set[str]:
    """Write `row_no` and the probability as `<tree>/<dataset>/y_predict.csv`, and return the folders written to.

    A row without a valid probability becomes an empty quoted field, so later lines keep their place. Tasks sort and
    render stretches of the lines side by side. A file's stretches are then joined, and it replaces its predecessor
    only when it is complete. Nothing else in the tree is touched.
    """
    field = F.coalesce(
        nullify_invalid(F.col(PROBABILITY_COL)).cast("string"), F.lit('""')
    )
    lines = materialize(predictions.select("dataset", "row_no", field.alias("line")))
    datasets = lines.select("dataset").distinct()
    # Headers have a null row number, so they sort first.
    lines = lines.unionByName(
        datasets.withColumn("line", F.lit(PROBABILITY_COL)), allowMissingColumns=True
    )
    lines = lines.select(F.md5("dataset").alias("key"), "row_no", "line")
    sorted_df = (
        lines.repartitionByRange("key", "row_no")
        .sortWithinPartitions("key", "row_no")
        .drop("row_no")
    )

    folder = Folder(predictions.sparkSession, root)
    with folder.scratch("_staging") as staging, ThreadPoolExecutor(
        _MAX_PARALLEL_FILES
    ) as pool:
        sorted_df.write.options(maxRecordsPerFile=0, compression="none").partitionBy(
            "key"
        ).text(f"{root}/{staging}")

        def commit(dataset: str, key: str) -> str:
            parts = [file.path for file in folder.files(f"{staging}/key={key}")]
            merged = folder.concatenate(
                sorted(
                    parts,
                    key=lambda path: int(path.rpartition("/part-")[2].split("-")[0]),
                )
            )
            folder.publish(merged, f"{dataset}/{PREDICTION_FILE}")
            return dataset

        return set(
            pool.map(
                lambda row: commit(*row),
                datasets.select("dataset", F.md5("dataset")).toLocalIterator(),
            )
        )


def write_predictions(predictions: DataFrame, path: str) -> None:
    """Publish predictions to a directory dedicated to one job, replacing all predictions from previous runs.

    Stale files with no new predictions are truncated to their header. Dataset names that are unsafe as directory
    names are escaped as `~<hex>`.
    """
    dataset = F.col("dataset")
    output = Folder(predictions.sparkSession, path)
    safe_name = F.when(
        dataset.rlike(_UNSAFE_NAME_PATTERN), F.concat(F.lit("~"), F.hex(dataset))
    ).otherwise(dataset)
    existing_dirs = set(output.subfolders())
    for stale_dir in existing_dirs - publish_predictions(
        predictions.withColumn("dataset", safe_name), path
    ):
        if output.has_file(f"{stale_dir}/{PREDICTION_FILE}"):
            output.write_text(f"{stale_dir}/{PREDICTION_FILE}", f"{PROBABILITY_COL}\n")


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read prediction files as `dataset`, `line_no` (zero-based, excluding the header) and the probability."""
    lines = read_numbered_lines(spark, path, [PREDICTION_FILE]).filter("line_no > 0")
    return lines.selectExpr(
        "IF(startswith(folder, '~'), string(unhex(substr(folder, 2))), folder) AS dataset",
        "line_no - 1 AS line_no",
        f"try_cast(line AS double) AS {PROBABILITY_COL}",
    )
