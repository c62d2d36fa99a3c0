"""Streaming jobs. Each call processes all available files of its input table and returns the stored result.

Calling again with the same `output_dir` resumes from the checkpoint, whether the last run finished or was interrupted.
"""

from pyspark.sql import DataFrame, SparkSession

from manyfit.learning import models
from manyfit.learning.models import FULL_BUDGET, Budget
from manyfit.learning.problems import FittedPreparation
from manyfit.learning.scorer import Scorer, fit_scorer
from manyfit.operators.splits import SEED
from manyfit.sources.datasets import Datasets
from manyfit.sources.outputs import Output
from manyfit.sources.tables import read_table, stream_table
from manyfit.streaming.features import FeatureStatistics, ScoreTable
from manyfit.streaming.uploads import PredictionTable, PublicBoard
from manyfit.streaming.votes import VoteTable


def stream_public_board(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the public leaderboard as prediction batches, corrections and late uploads arrive."""
    submissions, label_rows = (
        read_table(spark, data_dir, name) for name in ("submissions", "label_rows")
    )
    leaderboard = PublicBoard(
        Output.at(spark, output_dir).path("live_board"), submissions, label_rows
    )
    leaderboard.follow(_stream_uploads(spark, data_dir)).awaitTermination()
    return leaderboard.standings()


def stream_prediction_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming predictions into a table of latest values, and quarantine invalid records."""
    table = PredictionTable(
        spark, Output.at(spark, output_dir).path("live_predictions")
    )
    table.follow(_stream_uploads(spark, data_dir)).awaitTermination()
    return table.current()


def stream_feature_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the statistics for mean imputation, standardisation and min-max scaling as feature rows arrive."""
    headers = read_table(spark, data_dir, "dataset_headers")
    statistics = FeatureStatistics(
        Output.at(spark, output_dir).path("live_statistics"), headers
    )
    statistics.follow(stream_table(spark, data_dir, "feature_rows")).awaitTermination()
    return statistics.current()


def stream_model_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    budget: Budget = FULL_BUDGET,
    seed: int = SEED,
) -> DataFrame:
    """Score incoming test rows with each dataset's saved preprocessor and boosted trees, fitted on the first call."""
    datasets = Datasets.read(spark, data_dir)
    output = Output.at(spark, output_dir)
    scorer_path = output.path("scorer")
    if not Scorer.is_stored(spark, scorer_path):
        scorer, _ = fit_scorer(
            datasets, FittedPreparation(), models.boosted_trees_spec(seed), seed, budget
        )
        scorer.save(scorer_path)
    score_table = ScoreTable(output.path("live_scores"), datasets.headers)
    score_table.follow(
        stream_table(spark, data_dir, "feature_rows"), Scorer.load(spark, scorer_path)
    ).awaitTermination()
    return score_table.current()


def stream_soft_vote(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit one soft-voting prediction per test row as soon as the scores of both ensemble members have arrived."""
    vote_table = VoteTable(spark, Output.at(spark, output_dir).path("live_votes"))
    vote_table.follow(stream_table(spark, data_dir, "member_scores")).awaitTermination()
    return vote_table.current()


def _stream_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all pending uploads as a single micro-batch to avoid rewriting the same partitions repeatedly."""
    return stream_table(spark, data_dir, "submission_scores", files_per_batch="all")
