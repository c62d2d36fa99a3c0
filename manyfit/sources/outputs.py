"""The output directory for a job's predictions, tables and reports."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from manyfit.sources.prediction_files import write_predictions
from manyfit.storage import new_temp_path

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Output:
    """An output directory with one subdirectory per result. Overwriting one result does not affect the others."""

    root: str

    @classmethod
    def at(cls, spark: SparkSession, output_dir: str | None) -> "Output":
        """Use `output_dir` as the root, defaulting to a new temporary directory on the cluster's shared storage."""
        root = output_dir or new_temp_path(spark, "output")
        log.info("writing to %s", root)
        return cls(root)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def predictions(self, predictions: DataFrame) -> str:
        """Write one prediction file per dataset and return the predictions directory."""
        write_predictions(predictions, self.path("predictions"))
        return self.path("predictions")

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Write `df` as Parquet and return a DataFrame that reads the written files."""
        df.write.mode("overwrite").parquet(self.path(name))
        return df.sparkSession.read.schema(df.schema).parquet(self.path(name))

    def report(self, name: str, df: DataFrame) -> None:
        """Write `df` as a human-readable JSON Lines report."""
        df.write.mode("overwrite").json(
            self.path(f"reports/{name}"), ignoreNullFields=False
        )
