"""Experiments that train several variants together and compare them on the labelled test rows.

Each variant is a view of the same datasets, so all of them share the same Spark jobs. The test probabilities
are saved first; test labels are read only to evaluate the saved predictions.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from manyfit.learning import models
from manyfit.learning.models import FULL_BUDGET, Budget
from manyfit.learning.problems import HandledPreparation
from manyfit.learning.results import report_aucs, report_study
from manyfit.learning.shards import PROBLEM
from manyfit.learning.stacking import meta_features, stack
from manyfit.learning.tuning import Study
from manyfit.operators.boards import PUBLIC, board_rank, join_test_labels
from manyfit.operators.handlers import (
    HANDLER_SWEEP,
    NATIVE,
    STANDARDIZED_ONEHOT,
    PASSTHROUGH_HANDLERS,
    Handlers,
)
from manyfit.operators.kinds import CATEGORICAL, infer_kinds_from_first_row, has_kind
from manyfit.operators.metrics import auc, macro_average
from manyfit.operators.splits import SEED, STACKING_SEED
from manyfit.sources.datasets import TEST, Datasets, in_split
from manyfit.sources.outputs import Output
from manyfit.sources.prediction_files import PROBABILITY_COL
from manyfit.storage import materialize


def handler_sweep_trial(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    budget: Budget = FULL_BUDGET,
    seed: int = STACKING_SEED,
) -> DataFrame:
    """Compute the stacked model's test AUC on every trainable dataset for each of the nine handler pairs."""
    datasets = Datasets.read(spark, data_dir)
    output = Output.at(spark, output_dir)
    study = Study.prepare(
        datasets,
        HandledPreparation(HANDLER_SWEEP),
        models.tuned_base_models(seed),
        seed,
        budget,
    )
    report_study(output, study, models.stacker_spec(seed))
    scores = stack(meta_features(study.scores(in_sample=True)), seed, budget)
    return _compute_test_aucs(datasets, output, study, scores).select(
        *_parse_view_handlers(), "dataset", "n_test", "test_auc"
    )


def native_category_trial(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    budget: Budget = FULL_BUDGET,
    seed: int = SEED,
) -> DataFrame:
    """Compare the test AUC of the same boosted trees with category codes treated as native categoricals or as numbers."""
    datasets = Datasets.read(spark, data_dir)
    output = Output.at(spark, output_dir)
    native_handlers = Handlers(categorical=NATIVE)
    spec = models.boosted_trees_spec(seed, trees=100, rate=0.1)
    study = Study.prepare(
        datasets,
        HandledPreparation([PASSTHROUGH_HANDLERS, native_handlers]),
        [spec],
        seed,
        budget,
    )
    report_study(output, study)

    categorical_counts = (
        infer_kinds_from_first_row(datasets)
        .filter(has_kind(CATEGORICAL))
        .groupBy("dataset")
        .agg(F.count("*").alias("n_coded"))
    )
    is_native = F.col("view") == native_handlers.name
    return (
        _compute_test_aucs(datasets, output, study, study.scores())
        .join(categorical_counts, "dataset", "left")
        .select(
            "dataset",
            is_native.alias("native_categories"),
            F.coalesce(F.when(is_native, F.col("n_coded")), F.lit(0))
            .cast("int")
            .alias("n_declared"),
            "n_test",
            "test_auc",
        )
    )


def model_family_trial(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    budget: Budget = FULL_BUDGET,
    seed: int = SEED,
) -> DataFrame:
    """Score and rank all six model families on the public leaderboard, with and without preprocessing.

    `delta` is the AUC gain from standardisation and one-hot encoding over the same family's passthrough baseline.
    """
    datasets = Datasets.read(spark, data_dir)
    output = Output.at(spark, output_dir)
    specs = [*models.tuned_base_models(seed), models.forest(seed)]
    study = Study.prepare(
        datasets,
        HandledPreparation([PASSTHROUGH_HANDLERS, STANDARDIZED_ONEHOT]),
        specs,
        seed,
        budget,
    )
    report_study(output, study, models.stacker_spec(seed))
    base_scores = materialize(study.scores(in_sample=True))
    labelled_scores = _save_and_evaluate(
        datasets,
        output,
        base_scores.unionByName(stack(meta_features(base_scores), seed, budget)),
    )

    variant_keys = ["model", "view", "board"]
    aucs = materialize(
        auc(
            labelled_scores.filter(F.col("board") == PUBLIC), [*variant_keys, "dataset"]
        )
    )
    report_aucs(output, "public_auc", aucs, variant_keys)
    baseline_auc = F.expr(
        f"max(IF(view = '{PASSTHROUGH_HANDLERS.name}', mean_auc, NULL)) OVER (PARTITION BY model)"
    )
    return macro_average(aucs, variant_keys).select(
        "model",
        *_parse_view_handlers(),
        "n_datasets",
        F.col("mean_auc").alias("public_auc"),
        (F.col("mean_auc") - baseline_auc).alias("delta"),
        board_rank("mean_auc", ["board"]).alias("board_rank"),
    )


def _save_and_evaluate(
    datasets: Datasets, output: Output, scores: DataFrame
) -> DataFrame:
    probabilities = scores.filter(in_split(TEST)).select(
        *PROBLEM, "model", "row_no", F.col("score").alias(PROBABILITY_COL)
    )
    return join_test_labels(
        output.table("test_probabilities", probabilities), datasets.label_rows
    )


def _compute_test_aucs(
    datasets: Datasets, output: Output, study: Study, scores: DataFrame
) -> DataFrame:
    """Return `n_test` and `test_auc` for every problem in the study, including those without labelled test rows."""
    aucs = materialize(auc(_save_and_evaluate(datasets, output, scores), PROBLEM))
    report_aucs(output, "test_auc", aucs, ["view"])
    return study.problems.join(aucs, PROBLEM, "left").selectExpr(
        *PROBLEM, "coalesce(n_positive + n_negative, 0) AS n_test", "auc AS test_auc"
    )


def _parse_view_handlers() -> list[Column]:
    return [
        F.split("view", "/")[position].alias(name)
        for position, name in enumerate(("num_handler", "cat_handler"))
    ]
