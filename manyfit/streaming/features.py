"""Compute running statistics on streaming feature rows and score them with saved models."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from manyfit.functions.scaling import summary_stats
from manyfit.learning.scorer import Scorer
from manyfit.operators.kinds import cell_counts
from manyfit.operators.partitioning import spread
from manyfit.sources.datasets import (
    ROW_KEYS,
    TEST,
    conform_rows,
    explode_cells,
    in_split,
)
from manyfit.sources.prediction_files import PROBABILITY_COL
from manyfit.sources.stored_tables import read_or_empty
from manyfit.streaming import batches

_STATISTICS_SCHEMA = (
    "dataset string, split string, col_no int, n_missing bigint, n_numbers bigint, n_texts bigint, "
    "mean_value double, std_value double, min_value double, max_value double"
)


@dataclass(frozen=True)
class FeatureStatistics:
    """Cell counts and summary statistics per dataset, split and feature, written under `path` after every batch.

    The streaming state holds one small record per feature and split, regardless of the number of rows processed.
    """

    path: str
    headers: DataFrame

    def follow(
        self, feature_rows: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        cells = explode_cells(conform_rows(feature_rows, self.headers))
        agg_df = cells.groupBy("dataset", "split", "col_no").agg(
            *cell_counts(), summary_stats("number").alias("stats")
        )
        statistics = agg_df.selectExpr(
            "* EXCEPT (stats)",
            "stats.mean AS mean_value",
            "stats.std AS std_value",
            "stats.low AS min_value",
            "stats.high AS max_value",
        )
        return batches.start(statistics, self._store, self.path, every, mode="complete")

    def current(self) -> DataFrame:
        return read_or_empty(
            self.headers.sparkSession, f"{self.path}/statistics", _STATISTICS_SCHEMA
        )

    def _store(self, statistics: DataFrame, batch_no: int) -> None:
        statistics.write.mode("overwrite").parquet(f"{self.path}/statistics")


@dataclass(frozen=True)
class ScoreTable:
    """Predicted probabilities for streaming test rows, appended under `path`. Each row is scored independently."""

    path: str
    headers: DataFrame

    def follow(
        self, feature_rows: DataFrame, scorer: Scorer, every: str | None = None
    ) -> StreamingQuery:
        def append_scores(test_rows: DataFrame, batch_no: int) -> None:
            conformed_df = conform_rows(spread(test_rows, *ROW_KEYS), self.headers)
            batches.append_batch(
                f"{self.path}/scores", scorer.predict(conformed_df), batch_no
            )

        return batches.start(
            feature_rows.filter(in_split(TEST)), append_scores, self.path, every
        )

    def current(self) -> DataFrame:
        schema = f"dataset string, row_no bigint, {PROBABILITY_COL} double"
        return batches.read_appended(
            self.headers.sparkSession, f"{self.path}/scores", schema
        )
