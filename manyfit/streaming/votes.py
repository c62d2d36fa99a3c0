"""Aggregate streaming ensemble member scores into one soft vote per test row."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from manyfit.functions.scores import is_valid, soft_vote
from manyfit.operators.ensembles import VOTING_MODELS, score_columns
from manyfit.session import changed_settings
from manyfit.sources.datasets import TEST, in_split
from manyfit.sources.prediction_files import PROBABILITY_COL
from manyfit.streaming import batches

_MEMBER_SCORE_COLS = score_columns(VOTING_MODELS)
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
}


@dataclass(frozen=True)
class VoteTable:
    """Soft votes appended under `path`. Each is emitted in the batch where its last missing member score arrives.

    Member scores and duplicates can arrive arbitrarily late, so the state store retains one small record per row.
    State is partitioned by row and stored in RocksDB, on disk rather than on the heap.
    """

    spark: SparkSession
    path: str

    def follow(
        self, member_scores: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        valid_df = member_scores.filter(
            in_split(TEST)
            & F.col("model").isin(*VOTING_MODELS)
            & is_valid(F.col("score"))
        )
        # current_timestamp() returns the micro-batch timestamp, which stays the same on replay.
        timestamped_df = valid_df.withColumn("batch_time", F.current_timestamp())
        first_seen_sql = ", ".join(
            f"min(IF(model = '{model}', batch_time, NULL))" for model in VOTING_MODELS
        )
        pivoted_df = timestamped_df.groupBy("dataset", "row_no").agg(
            *(
                F.expr(f"max(IF(model = '{model}', score, NULL)) AS p_{model}")
                for model in VOTING_MODELS
            ),
            F.expr(f"greatest({first_seen_sql}) = max(batch_time) AS has_new_member"),
        )
        completed_df = (
            pivoted_df.filter("has_new_member").drop("has_new_member").dropna()
        )
        votes = completed_df.withColumn(
            PROBABILITY_COL, soft_vote(dict.fromkeys(_MEMBER_SCORE_COLS, 1.0))
        )
        with changed_settings(self.spark, _ROCKSDB_STATE_CONF):
            return batches.start(
                votes,
                partial(batches.append_batch, f"{self.path}/votes"),
                self.path,
                every,
                "update",
            )

    def current(self) -> DataFrame:
        score_ddl = ", ".join(
            f"{name} double" for name in (*_MEMBER_SCORE_COLS, PROBABILITY_COL)
        )
        return batches.read_appended(
            self.spark,
            f"{self.path}/votes",
            f"dataset string, row_no bigint, {score_ddl}",
        )
