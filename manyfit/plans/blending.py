"""Ensemble the saved probabilities of base models by voting and stacking."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from manyfit.functions.scores import round_for_comparison, soft_vote
from manyfit.learning.logistic import fit_logistic
from manyfit.operators.ensembles import (
    BASE_MODELS,
    VOTING_MODELS,
    SavedScores,
    score_columns,
    pivot_scores,
)
from manyfit.operators.metrics import auc
from manyfit.sources.datasets import ROW_KEYS, TEST, TRAIN
from manyfit.storage import materialize


def soft_vote_scores(
    spark: SparkSession, data_dir: str, weights: dict[str, float] | None = None
) -> DataFrame:
    """Return the weighted mean of the member probabilities per row, or null if any member's score is missing.

    `weights` maps each member model to its weight. By default, two boosted tree models are weighted equally.
    """
    weights = weights or dict.fromkeys(VOTING_MODELS, 1.0)
    member_cols = score_columns(list(weights))
    return pivot_scores(SavedScores.read(spark, data_dir).scores, list(weights)).select(
        *ROW_KEYS,
        sum(F.isnotnull(col_name).cast("int") for col_name in member_cols).alias(
            "n_members"
        ),
        soft_vote(dict(zip(member_cols, weights.values()))).alias("y_predict_proba"),
    )


def meta_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stacking input: one probability column for each of the four base models, plus training labels."""
    return SavedScores.read(spark, data_dir).meta_features()


def vote_weight_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search the first voting member's weight in steps of 0.1, returning validation AUCs and flagging the best."""
    first_col, second_col = score_columns(VOTING_MODELS)
    tenths = F.col("tenths")
    votes = (
        SavedScores.read(spark, data_dir)
        .graded_together(VOTING_MODELS, TRAIN)
        .withColumn("tenths", F.expr("explode(sequence(0, 10))"))
        .withColumn(
            "score",
            round_for_comparison(
                soft_vote({first_col: tenths, second_col: 10 - tenths})
            ),
        )
    )
    rank_window = Window.partitionBy("dataset").orderBy(
        round_for_comparison(F.col("auc")).desc(), "tenths"
    )
    is_best = F.col("auc").isNotNull() & (F.row_number().over(rank_window) == 1)
    return auc(votes, ["dataset", "tenths"]).select(
        "dataset", "tenths", "auc", is_best.alias("is_best")
    )


def vote_versus_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test AUC of the equal-weight vote and of each member, plus the vote's gain over the best member."""
    member_cols = score_columns(VOTING_MODELS)
    rows = SavedScores.read(spark, data_dir).graded_together(VOTING_MODELS, TEST)
    rows = rows.withColumn(
        "p_vote", round_for_comparison(soft_vote(dict.fromkeys(member_cols, 1.0)))
    )
    aucs = auc(
        rows.unpivot(["dataset", "label"], [*member_cols, "p_vote"], "source", "score"),
        ["dataset", "source"],
    )
    comparison = aucs.groupBy("dataset").agg(
        F.expr("max(n_positive + n_negative) AS n_rows"),
        *(
            F.expr(f"max(IF(source = 'p_{name}', auc, NULL)) AS auc_{name}")
            for name in (*VOTING_MODELS, "vote")
        ),
    )
    return comparison.withColumn(
        "gain",
        F.col("auc_vote") - F.greatest(*(f"auc_{name}" for name in VOTING_MODELS)),
    )


def logistic_stacker_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression on the four base probabilities per dataset, as a cheap, interpretable stacker."""
    feature_cols = score_columns(BASE_MODELS)
    rows = (
        SavedScores.read(spark, data_dir)
        .graded_together(BASE_MODELS, TRAIN)
        .select("dataset", "label", *feature_cols)
    )
    stackers = fit_logistic(materialize(rows), feature_cols)
    names = ["intercept", *(f"w_{model}" for model in BASE_MODELS)]
    coefficients = (
        F.col("coefficients")[index].alias(name) for index, name in enumerate(names)
    )
    return stackers.select("dataset", "n_rows", *coefficients, "log_loss")
