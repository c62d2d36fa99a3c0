"""Leaderboard scoring of uploaded predictions against the hidden test labels.

The test rows are randomly split in half. The public leaderboard uses one half while submissions are open; the private
leaderboard uses the other half and determines the final ranking.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from manyfit.functions.scores import is_valid, nullify_invalid
from manyfit.operators.metrics import auc, macro_average
from manyfit.operators.partitioning import (
    build_lookup_table,
    build_lookup_table_with_metrics,
    spread,
)
from manyfit.sources.datasets import TEST, in_split, labelled
from manyfit.sources.prediction_files import PROBABILITY_COL
from manyfit.sources.tables import read_table

PUBLIC, PRIVATE = "public", "private"
BOARDS = (PUBLIC, PRIVATE)
PREDICTION = ["submission_id", "dataset", "row_no"]

# Leaderboard scores are displayed, and therefore ranked, at this many decimal places.
BOARD_DECIMALS = 6

_SUBMISSIONS_PER_BLOCK = 1024


def round_for_display(score: Column | str) -> Column:
    return F.round(score, BOARD_DECIMALS)


def board_rank(score: str, within: Sequence[str] = ()) -> Column:
    """Rank by rounded score, descending; a null score gets a null rank. Expects one row per submission or team."""
    window = Window.partitionBy(*within).orderBy(
        round_for_display(score).desc_nulls_last()
    )
    return F.when(F.col(score).isNotNull(), F.rank().over(window))


def submission_order() -> Column:
    """Return the chronological sort key for submissions, with `submission_id` as the tiebreaker."""
    return F.struct("submitted_at", "submission_id")


def get_latest_submissions(submissions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest `submission_id` and the count `n_submissions` for each group."""
    return submissions.groupBy(*keys).agg(
        F.max(submission_order())["submission_id"].alias("submission_id"),
        F.count("*").alias("n_submissions"),
    )


def get_latest_valid_predictions(uploads: DataFrame, *extra_keys: str) -> DataFrame:
    """Deduplicate uploads to the latest valid value for each prediction, breaking ties by the highest value."""
    latest = F.max(F.struct("sent_at", PROBABILITY_COL))
    return (
        uploads.filter(is_valid(F.col(PROBABILITY_COL)))
        .groupBy(*PREDICTION, *extra_keys)
        .agg(
            latest[PROBABILITY_COL].alias(PROBABILITY_COL),
            latest["sent_at"].alias("sent_at"),
        )
    )


def join_test_labels(predictions: DataFrame, label_rows: DataFrame) -> DataFrame:
    """Join predictions to labelled test rows, adding `label` and `board` and renaming the probability to `score`."""
    test_labels = labelled(label_rows, TEST).drop("split")
    return predictions.withColumnRenamed(PROBABILITY_COL, "score").join(
        test_labels, ["dataset", "row_no"]
    )


@dataclass(frozen=True)
class Competition:
    """The tables `submissions`, `submission_scores` (the uploads) and `label_rows`."""

    submissions: DataFrame
    uploads: DataFrame
    label_rows: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Competition":
        uploads = spread(read_table(spark, data_dir, "submission_scores"), *PREDICTION)
        return cls(
            read_table(spark, data_dir, "submissions"),
            uploads,
            read_table(spark, data_dir, "label_rows"),
        )

    def graded(self, submissions: DataFrame) -> DataFrame:
        """Return these submissions' latest valid predictions with labels. Other uploads are dropped before any shuffle."""
        submission_ids = build_lookup_table(submissions.select("submission_id"))
        return join_test_labels(
            get_latest_valid_predictions(
                self.uploads.join(submission_ids, "submission_id", "left_semi")
            ),
            self.label_rows,
        )

    def dataset_aucs(self, submissions: DataFrame, *boards: str) -> DataFrame:
        board_predictions = self.graded(submissions).filter(
            F.col("board").isin(*boards)
        )
        return auc(board_predictions, ["submission_id", "board", "dataset"])

    def board_scores(self, submissions: DataFrame, *boards: str) -> DataFrame:
        """Return one row per submission and `board`, with `mean_auc` over the `n_datasets` that have an AUC there."""
        scores = macro_average(
            self.dataset_aucs(submissions, *boards), ["submission_id", "board"]
        )
        entries = submissions.withColumn("board", F.explode(F.lit(list(boards))))
        return entries.join(scores, ["submission_id", "board"], "left").fillna(
            0, ["n_datasets"]
        )

    def check_uploads(self) -> DataFrame:
        """Validate the uploads for each submission and dataset against the expected test rows."""
        expected = self.label_rows.filter(in_split(TEST)).selectExpr(
            "dataset", "row_no", "true AS expected"
        )
        probability = nullify_invalid(F.col(PROBABILITY_COL))
        predictions = self.uploads.groupBy(*PREDICTION).agg(
            F.count("*").alias("n_sent"),
            F.count(probability).alias("n_valid"),
            (F.min(probability) < F.max(probability)).alias("conflicting"),
        )
        received_counts = (
            predictions.join(expected, ["dataset", "row_no"], "left")
            .groupBy("submission_id", "dataset")
            .agg(
                F.expr("sum(n_sent) AS n_received"),
                F.expr("sum(n_sent - n_valid) AS n_invalid"),
                F.expr("count_if(expected AND n_valid > 0) AS n_covered"),
                F.expr("count_if(expected IS NULL) AS n_unexpected"),
                F.expr("count_if(conflicting) AS n_conflicting"),
            )
        )
        expected_counts = expected.groupBy("dataset").agg(
            F.count("*").alias("n_expected")
        )
        return (
            received_counts.join(
                _expected_submission_datasets(self.submissions, expected_counts),
                ["submission_id", "dataset"],
                "full",
            )
            .join(expected_counts, "dataset", "left")
            .join(
                self.submissions.selectExpr("submission_id", "true AS listed"),
                "submission_id",
                "left",
            )
            .fillna(0)
            .selectExpr(
                "submission_id",
                "dataset",
                "listed IS TRUE AS listed",
                "n_expected",
                "n_received",
                "n_invalid",
                "n_expected - n_covered AS n_missing",
                "n_unexpected",
                "n_conflicting",
                "listed IS TRUE AND n_covered = n_expected AND n_unexpected = 0 AS accepted",
            )
        )


def _expected_submission_datasets(
    submissions: DataFrame, datasets: DataFrame
) -> DataFrame:
    """Cross join submissions with datasets, hash-bucketing the submissions so that no task has to hold them all."""
    submission_ids = submissions.select("submission_id").dropna()
    submission_ids, metrics = build_lookup_table_with_metrics(
        submission_ids, f"count(*) DIV {_SUBMISSIONS_PER_BLOCK} + 1 AS n_blocks"
    )
    return (
        datasets.selectExpr(
            "dataset", f"explode(sequence(0L, {metrics['n_blocks'] - 1})) AS block"
        )
        .join(
            submission_ids.selectExpr(
                "*", f"pmod(xxhash64(submission_id), {metrics['n_blocks']}) AS block"
            ),
            "block",
        )
        .selectExpr("submission_id", "dataset", "true AS owed")
    )
