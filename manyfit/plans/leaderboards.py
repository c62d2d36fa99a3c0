"""Validate, score, rank and compare competition submissions."""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from manyfit.functions.scores import nullify_invalid
from manyfit.operators.boards import (
    BOARDS,
    PRIVATE,
    PUBLIC,
    Competition,
    board_rank,
    get_latest_submissions,
    round_for_display,
)
from manyfit.operators.ensembles import STACK
from manyfit.operators.handlers import (
    HANDLER_SWEEP,
    STANDARDIZED_ONEHOT,
    PASSTHROUGH_HANDLERS,
    Handlers,
)
from manyfit.operators.metrics import auc
from manyfit.sources.outputs import Output
from manyfit.sources.prediction_files import PROBABILITY_COL
from manyfit.storage import materialize

_HANDLER_COLS = ["num_handler", "cat_handler"]


def leaderboard_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score and rank every submission on the public and private leaderboards.

    The leaderboards are written as separate tables so the public one can be published on its own. Invalid
    probabilities are ignored, and their count per submission is written to a report.
    """
    competition = Competition.read(spark, data_dir)
    output = Output.at(spark, output_dir)
    invalid = competition.uploads.filter(
        nullify_invalid(F.col(PROBABILITY_COL)).isNull()
    )
    output.report(
        "invalid_values",
        invalid.groupBy("submission_id").agg(F.count("*").alias("n_invalid")),
    )

    scores = competition.board_scores(
        competition.submissions.select("submission_id", "team"), *BOARDS
    )
    ranked = materialize(
        scores.withColumn("board_rank", board_rank("mean_auc", ["board"]))
    )
    for board in BOARDS:
        output.table(f"{board}_board", ranked.filter(F.col("board") == board))
    return ranked


def validate_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, unexpected, invalid and conflicting values per submission and dataset, and flag acceptance."""
    return Competition.read(spark, data_dir).check_uploads()


def board_auc_by_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the public, private and overall test AUC per submission and dataset."""
    competition = Competition.read(spark, data_dir)
    scopes = F.array_compact(
        F.array(F.lit("overall"), F.when(F.col("board").isin(*BOARDS), F.col("board")))
    )
    labeled_scores = competition.graded(competition.submissions).withColumn(
        "scope", F.explode(scopes)
    )
    aucs = auc(labeled_scores, ["submission_id", "dataset", "scope"])
    return aucs.groupBy("submission_id", "dataset").agg(
        F.expr("max(n_positive + n_negative) AS n_rows"),
        *(
            _value_where("auc", F.col("scope") == scope).alias(f"{scope}_auc")
            for scope in (*BOARDS, "overall")
        ),
    )


def team_rank_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank teams by their best public submission and compute its rank change on the private leaderboard."""
    competition = Competition.read(spark, data_dir)
    scores = (
        competition.board_scores(competition.submissions, *BOARDS)
        .groupBy("team", "submitted_at", "submission_id")
        .agg(
            *(
                _value_where("mean_auc", F.col("board") == board).alias(f"{board}_auc")
                for board in BOARDS
            )
        )
    )
    sort_key = F.struct(
        -round_for_display("public_auc"),
        "submitted_at",
        "submission_id",
        "public_auc",
        "private_auc",
    )
    team_ranks = (
        scores.filter("public_auc IS NOT NULL")
        .groupBy("team")
        .agg(F.min(sort_key).alias("best"))
        .selectExpr(
            "team",
            "best.submission_id",
            f"best.public_auc AS {PUBLIC}",
            f"best.private_auc AS {PRIVATE}",
        )
        .unpivot(["team", "submission_id"], list(BOARDS), "board", "auc")
        .withColumn("rank", board_rank("auc", ["board"]))
    )
    pivot_aggs = (
        _value_where(metric, F.col("board") == board).alias(f"{board}_{metric}")
        for metric, board in product(("auc", "rank"), BOARDS)
    )
    ranked = team_ranks.groupBy("team", "submission_id").agg(*pivot_aggs)
    return ranked.withColumn("places_gained", F.expr("public_rank - private_rank"))


def model_handler_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare public AUC per team and model: no preprocessing versus standardization with one-hot encoding."""
    competition = Competition.read(spark, data_dir)
    candidates = competition.submissions.filter(
        "model IS NOT NULL AND native_categories IS NOT TRUE"
    ).filter(
        _matches_handlers(PASSTHROUGH_HANDLERS) | _matches_handlers(STANDARDIZED_ONEHOT)
    )
    scores = competition.board_scores(
        get_latest_submissions(candidates, ["team", "model", *_HANDLER_COLS]), PUBLIC
    )
    baseline_auc = _value_where("mean_auc", _matches_handlers(PASSTHROUGH_HANDLERS))
    preprocessed_auc = _value_where("mean_auc", _matches_handlers(STANDARDIZED_ONEHOT))
    return scores.groupBy("team", "model").agg(
        baseline_auc.alias("auc_unprepared"),
        preprocessed_auc.alias("auc_prepared"),
        (preprocessed_auc - baseline_auc).alias("delta"),
        F.sum("n_submissions").cast("int").alias("n_submissions"),
    )


def handler_sweep_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the public AUC of each team's stacked model across the grid of numeric and categorical handlers."""
    competition = Competition.read(spark, data_dir)
    stack_submissions = competition.submissions.filter(F.col("model") == STACK)
    pairs = (
        F.struct(F.lit(pair.numeric), F.lit(pair.categorical)) for pair in HANDLER_SWEEP
    )
    grid = (
        stack_submissions.select("team")
        .distinct()
        .select("team", F.inline(F.array(*pairs)).alias(*_HANDLER_COLS))
    )
    grid_submissions = grid.join(
        get_latest_submissions(stack_submissions, ["team", *_HANDLER_COLS]),
        ["team", *_HANDLER_COLS],
        "left",
    )
    baseline_auc = _value_where(
        "mean_auc", _matches_handlers(PASSTHROUGH_HANDLERS)
    ).over(Window.partitionBy("team"))
    return competition.board_scores(grid_submissions, PUBLIC).select(
        "team",
        *_HANDLER_COLS,
        "submission_id",
        F.col("mean_auc").alias("public_auc"),
        (F.col("mean_auc") - baseline_auc).alias("delta"),
        board_rank("mean_auc", ["team"]).alias("pair_rank"),
    )


def native_category_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare public AUC per dataset for submissions that differ only in using native categorical support."""
    competition = Competition.read(spark, data_dir)
    config_keys = ["team", "model", *_HANDLER_COLS]
    variant_keys = [*config_keys, "native_categories"]
    paired_submissions = (
        get_latest_submissions(
            competition.submissions.dropna(subset=variant_keys), variant_keys
        )
        .withColumn("n_variants", F.count("*").over(Window.partitionBy(*config_keys)))
        .filter("n_variants = 2")
    )
    aucs = competition.dataset_aucs(paired_submissions, PUBLIC).join(
        paired_submissions, "submission_id"
    )
    native_auc = _value_where("auc", F.col("native_categories"))
    baseline_auc = _value_where("auc", ~F.col("native_categories"))
    return aucs.groupBy(*config_keys, "dataset").agg(
        native_auc.alias("auc_with"),
        baseline_auc.alias("auc_without"),
        (native_auc - baseline_auc).alias("delta"),
    )


def _matches_handlers(handlers: Handlers) -> Column:
    return (F.col("num_handler") == handlers.numeric) & (
        F.col("cat_handler") == handlers.categorical
    )


def _value_where(column: str, condition: Column) -> Column:
    """Return an aggregate that selects `column` from the group's single row matching `condition`."""
    return F.max(F.when(condition, F.col(column)))
