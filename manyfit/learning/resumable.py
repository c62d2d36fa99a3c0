"""A training run that saves predictions as datasets finish and can resume after an interruption."""

import uuid
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from manyfit.learning.models import FULL_BUDGET, Budget, ModelSpec
from manyfit.learning.problems import FittedPreparation, assign_roles, labelled_rows
from manyfit.learning.results import select_test_scores
from manyfit.learning.tuning import Study
from manyfit.operators.ordering import with_positions
from manyfit.operators.partitioning import (
    build_lookup_table,
    build_lookup_table_with_metrics,
)
from manyfit.sources.datasets import TEST, Datasets, in_split
from manyfit.sources.prediction_files import PROBABILITY_COL
from manyfit.sources.stored_tables import read_or_empty


@dataclass(frozen=True)
class ResumableRun:
    """Tracks progress in two append-only tables under `path`: `predictions` and the `finished` commit log.

    A dataset is committed to `finished`, along with its `save_id`, only after its predictions are written.
    Rows from an interrupted write are never committed, so they are ignored and their dataset is retrained.
    """

    spark: SparkSession
    path: str

    def finished(self) -> DataFrame:
        return read_or_empty(
            self.spark,
            f"{self.path}/finished",
            "dataset string, save_id string, attempt int",
        )

    def predictions(self) -> DataFrame:
        """Return the committed predictions, with the `attempt` that wrote them."""
        schema = (
            f"dataset string, row_no bigint, {PROBABILITY_COL} double, save_id string"
        )
        saved = read_or_empty(self.spark, f"{self.path}/predictions", schema)
        return saved.join(
            build_lookup_table(self.finished()), ["dataset", "save_id"]
        ).drop("save_id")

    def attempt(
        self,
        datasets: Datasets,
        preparation: FittedPreparation,
        spec: ModelSpec,
        seed: int,
        budget: Budget = FULL_BUDGET,
        datasets_per_save: int = 32,
        stop_after_saves: int | None = None,
    ) -> None:
        """Train, score and save the unfinished datasets, in at least two batches unless only one dataset remains.

        A batch holds up to `datasets_per_save` datasets that share Spark passes. They finish together and are
        committed before the next batch starts, so an interruption never loses a completed batch. Only datasets
        scheduled for this attempt are preprocessed.
        """
        finished, history = build_lookup_table_with_metrics(
            self.finished(), "coalesce(max(attempt), 0) AS n_attempts"
        )
        pending = replace(
            datasets, headers=datasets.headers.join(finished, "dataset", "left_anti")
        )
        scorable = (
            assign_roles(labelled_rows(pending), seed)
            .filter(in_split(TEST))
            .select("dataset")
            .distinct()
        )

        save_no = F.expr(
            f"position DIV least(ceil(group_size / 2), {datasets_per_save:d})"
        )
        queue = with_positions(scorable, [], ["dataset"])
        queue, metrics = build_lookup_table_with_metrics(
            queue.withColumn("save_no", save_no), "nvl(max(save_no) + 1, 0) AS n"
        )
        batches = range(metrics["n"])[:stop_after_saves]
        scheduled_headers = datasets.headers.join(
            queue.filter(F.col("save_no") < len(batches)), "dataset", "left_semi"
        )
        examples = Study.prepare(
            replace(datasets, headers=scheduled_headers), preparation, [spec], seed
        ).examples
        for batch_no in batches:
            batch = queue.filter(F.col("save_no") == batch_no)
            study = Study(
                replace(
                    examples, rows=examples.rows.join(batch, "dataset", "left_semi")
                ),
                [spec],
                budget,
            )
            save_id = F.lit(uuid.uuid4().hex).alias("save_id")
            select_test_scores(study.scores()).select("*", save_id).write.mode(
                "append"
            ).parquet(f"{self.path}/predictions")
            commits = batch.select(
                "dataset", save_id, F.lit(history["n_attempts"] + 1).alias("attempt")
            )
            commits.write.mode("append").parquet(f"{self.path}/finished")
