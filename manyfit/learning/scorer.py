"""Persist each dataset's preprocessor and trees as a single model artifact for scoring raw rows later."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from manyfit.learning.boosting import score_trees
from manyfit.learning.models import FULL_BUDGET, Budget, ModelSpec
from manyfit.learning.problems import (
    MAIN_VIEW,
    FittedPreparation,
    assign_roles,
    labelled_rows,
)
from manyfit.learning.results import select_test_scores
from manyfit.learning.shards import Shards
from manyfit.learning.tuning import Study, fold_schemes
from manyfit.operators.partitioning import build_lookup_table
from manyfit.operators.preprocessor import Preprocessor
from manyfit.sources.datasets import TRAIN, Datasets, in_split
from manyfit.storage import Folder


@dataclass(frozen=True)
class Scorer:
    """The fitted imputation and scaling parameters and the trained `trees` for every dataset."""

    preprocessor: Preprocessor
    trees: DataFrame

    def save(self, path: str) -> None:
        """Save the scorer as Parquet tables. The trees are written last, so their presence marks a complete save."""
        self.preprocessor.save(f"{path}/preprocessor")
        self.trees.write.mode("overwrite").parquet(f"{path}/trees")

    @staticmethod
    def is_stored(spark: SparkSession, path: str) -> bool:
        return Folder(spark, path).has_file("trees/_SUCCESS")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scorer":
        return cls(
            Preprocessor.load(spark, f"{path}/preprocessor"),
            spark.read.parquet(f"{path}/trees"),
        )

    def predict(self, test_rows: DataFrame) -> DataFrame:
        """Return the probability for each test row without refitting, or null if its dataset has no model."""
        row_counts = test_rows.groupBy("dataset").agg(
            F.expr("count(*) AS split_size"), F.lit(MAIN_VIEW).alias("view")
        )
        examples = self.preprocessor.model_inputs(
            test_rows.join(build_lookup_table(row_counts), "dataset")
        ).selectExpr(
            "*",
            "int(NULL) AS label",
            "false AS holdout",
            "CAST(array() AS array<int>) AS folds",
        )
        scores = score_trees(Shards.deal(examples), self.trees, "all")
        return test_rows.select("dataset", "row_no").join(
            select_test_scores(scores), ["dataset", "row_no"], "left"
        )


def fit_scorer(
    datasets: Datasets,
    preparation: FittedPreparation,
    spec: ModelSpec,
    seed: int,
    budget: Budget = FULL_BUDGET,
    holdout: bool = False,
) -> tuple[Scorer, Study]:
    """Fit trees on each trainable dataset's labelled training rows, optionally excluding a stratified holdout."""
    train_rows = labelled_rows(datasets).filter(in_split(TRAIN))
    assigned = assign_roles(
        train_rows, seed, fold_schemes([spec]), "stratified" if holdout else None
    )
    preprocessor, examples = preparation.fit(datasets, assigned)
    study = Study(examples, [spec], budget)
    return Scorer(preprocessor, study.final_trees), study
