"""Clean and reshape base model probabilities for voting, stacking and evaluation."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from manyfit.functions.scores import is_valid, nullify_invalid
from manyfit.operators.partitioning import spread
from manyfit.sources.datasets import (
    ROW_KEYS,
    TEST,
    TRAIN,
    in_split,
    labelled,
    with_training_labels,
)
from manyfit.sources.tables import read_table

NET = "net"
DEPTHWISE = "depthwise"
LEAFWISE = "leafwise"
SYMMETRIC = "symmetric"
FOREST, STACK = "forest", "stack"
BASE_MODELS = (NET, DEPTHWISE, LEAFWISE, SYMMETRIC)
VOTING_MODELS = (DEPTHWISE, SYMMETRIC)


def score_columns(models: Sequence[str]) -> list[str]:
    return [f"p_{model}" for model in models]


def pivot_scores(
    scores: DataFrame, models: Sequence[str], keys: Sequence[str] = ROW_KEYS
) -> DataFrame:
    """Pivot the scores of `models` to one row per key, with `p_<model>` null where a score is missing or invalid."""
    model = F.col("model")
    score = nullify_invalid(F.col("score"))
    columns = (
        F.max(F.when(model == name, score)).alias(f"p_{name}") for name in models
    )
    return scores.filter(model.isin(*models)).groupBy(*keys).agg(*columns)


@dataclass(frozen=True)
class SavedScores:
    """The `member_scores` table and its labels. Invalid scores are treated as missing, and rows are deduplicated."""

    scores: DataFrame
    label_rows: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "SavedScores":
        scores = spread(read_table(spark, data_dir, "member_scores"), *ROW_KEYS)
        return cls(
            scores.filter(in_split(TRAIN, TEST)),
            read_table(spark, data_dir, "label_rows"),
        )

    def usable(self, *splits: str) -> DataFrame:
        return self.scores.filter(
            in_split(*splits) & is_valid(F.col("score"))
        ).distinct()

    def graded(self, *splits: str) -> DataFrame:
        """Return each model's `score` joined with the `label`, for the labelled rows of `splits`."""
        return self.usable(*splits).join(labelled(self.label_rows, *splits), ROW_KEYS)

    def graded_together(self, models: Sequence[str], split: str) -> DataFrame:
        """Return pivoted scores for the labelled rows of `split` that have a valid score from all of `models`."""
        return (
            pivot_scores(self.scores, models)
            .dropna()
            .join(labelled(self.label_rows, split), ROW_KEYS)
        )

    def meta_features(self, models: Sequence[str] = BASE_MODELS) -> DataFrame:
        """Return pivoted scores, a `complete` flag for rows with no missing scores, and the `label` of training rows."""
        is_complete = F.expr(
            " AND ".join(f"{column} IS NOT NULL" for column in score_columns(models))
        )
        return with_training_labels(
            pivot_scores(self.scores, models).withColumn("complete", is_complete),
            self.label_rows,
        )
