"""Upsert streaming predictions into a table and update the public leaderboard.

Arbitrarily late data is accepted, so there is no watermark. Predictions are stored in a table instead of streaming
state, and each batch rewrites only the affected partitions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from manyfit.functions.scores import nullify_invalid
from manyfit.operators.boards import (
    PUBLIC,
    board_rank,
    join_test_labels,
    get_latest_valid_predictions,
)
from manyfit.operators.metrics import auc, macro_average
from manyfit.operators.ordering import ROW_SLICE_EXPR, SLICE_COL
from manyfit.operators.partitioning import build_lookup_table
from manyfit.sources.datasets import TEST, labelled
from manyfit.sources.prediction_files import PROBABILITY_COL
from manyfit.sources.stored_tables import read_or_empty, replace_partitions
from manyfit.sources.tables import SCHEMAS
from manyfit.storage import Folder, scratch_folder
from manyfit.streaming import batches

_UPLOAD_SCHEMA = SCHEMAS["submission_scores"]
_STORED_SCHEMA = f"{_UPLOAD_SCHEMA}, part string"
_UPLOAD = ["submission_id", "dataset"]


@dataclass(frozen=True)
class PredictionTable:
    """The latest valid value of each prediction, stored under `path`.

    The table is partitioned by submission, dataset hash bucket (`dataset_groups` buckets) and range of
    `rows_per_part` row numbers. More buckets make updates cheaper and files smaller.
    """

    spark: SparkSession
    path: str
    dataset_groups: int = 4
    rows_per_part: int = 2**20

    def follow(self, uploads: DataFrame, every: str | None = None) -> StreamingQuery:
        return batches.start(uploads, self._absorb, self.path, every)

    def current(self) -> DataFrame:
        return self._stored().drop("part")

    def quarantined(self) -> DataFrame:
        return batches.read_appended(
            self.spark, f"{self.path}/quarantine", _UPLOAD_SCHEMA
        )

    def merge(self, uploads: DataFrame, batch_no: int) -> None:
        """Upsert the valid rows of a batch.

        Partition overwrites are not atomic, so the merged data is staged first. If staging already completed, a
        replay republishes the staged data instead of merging with a table that may be partially overwritten.
        """
        staging_dir = f"staged/batch_no={batch_no}"
        folder = Folder(self.spark, self.path)
        if not (folder.has("staged/_SUCCESS") and folder.has(staging_dir)):
            partition_key = F.concat_ws(
                "_", self._group(), F.expr(f"row_no DIV {self.rows_per_part}")
            )
            existing_df = self._stored()
            if not existing_df.isEmpty():
                affected_partitions = uploads.agg(F.collect_set(partition_key)).first()[
                    0
                ]
                uploads = uploads.unionByName(
                    existing_df.filter(F.col("part").isin(affected_partitions)).drop(
                        "part"
                    )
                )
            # Duplicates are rare, so partial aggregation before the shuffle would sort every row twice for no gain.
            # Adjacent rows go to the same shuffle partition, which improves compression.
            df = uploads.withColumn(SLICE_COL, F.expr(ROW_SLICE_EXPR)).repartition(
                *_UPLOAD, SLICE_COL
            )
            merged_df = (
                get_latest_valid_predictions(df, SLICE_COL)
                .drop(SLICE_COL)
                .withColumn("part", partition_key)
            )
            writer = merged_df.withColumn(
                "batch_no", F.lit(batch_no)
            ).write.partitionBy("batch_no")
            writer.option("partitionOverwriteMode", "static").mode("overwrite").parquet(
                f"{self.path}/staged"
            )
        staged_df = read_or_empty(
            self.spark, f"{self.path}/{staging_dir}", _STORED_SCHEMA
        )
        replace_partitions(staged_df, f"{self.path}/current", "part")

    def current_of(self, upload_keys: DataFrame) -> DataFrame:
        """Return the current predictions for the given (submission, dataset) pairs, using partition pruning."""
        buckets = upload_keys.agg(F.collect_set(self._group())).first()[0]
        pruned_df = self._stored().filter(
            F.substring_index("part", "_", 2).isin(buckets)
        )
        return pruned_df.join(upload_keys, _UPLOAD, "left_semi").drop("part")

    def _group(self) -> Column:
        return F.expr(
            f"concat_ws('_', submission_id, pmod(xxhash64(dataset), {self.dataset_groups}))"
        )

    def _absorb(self, uploads: DataFrame, batch_no: int) -> None:
        batches.append_batch(
            f"{self.path}/quarantine",
            uploads.filter(nullify_invalid(F.col(PROBABILITY_COL)).isNull()),
            batch_no,
        )
        self.merge(uploads, batch_no)

    def _stored(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.path}/current", _STORED_SCHEMA)


@dataclass(frozen=True)
class PublicBoard:
    """The public leaderboard, written to `<path>/board` after every batch.

    Only predictions for public rows are stored. Each batch rescores only the (submission, dataset) pairs it contains.
    """

    path: str
    submissions: DataFrame
    label_rows: DataFrame

    def follow(self, uploads: DataFrame, every: str | None = None) -> StreamingQuery:
        return batches.start(uploads, self._absorb, self.path, every)

    def standings(self) -> DataFrame:
        """Return every entry in `submissions` with its scored row count (`n_rows`), `mean_auc` and `board_rank`."""
        schema = "submission_id bigint, dataset string, n_rows bigint, auc double, batch_no bigint"
        history = read_or_empty(
            self.submissions.sparkSession, f"{self.path}/aucs", schema
        )
        aucs = history.groupBy(*_UPLOAD).agg(
            *(F.max_by(name, "batch_no").alias(name) for name in ("n_rows", "auc"))
        )
        scores = macro_average(aucs, ["submission_id"], F.sum("n_rows").alias("n_rows"))
        entries = self.submissions.join(scores, "submission_id", "left").fillna(
            0, ["n_rows"]
        )
        return entries.select(
            "submission_id",
            "team",
            "n_rows",
            "mean_auc",
            board_rank("mean_auc").alias("board_rank"),
        )

    def _absorb(self, uploads: DataFrame, batch_no: int) -> None:
        spark = self.submissions.sparkSession
        table = PredictionTable(spark, self.path)
        public_labels = labelled(self.label_rows, TEST).filter(F.col("board") == PUBLIC)
        # Stage the batch as Parquet, which is much smaller than a checkpoint and is deleted after the merge.
        with scratch_folder(spark, "public-uploads") as temp_dir:
            uploads.join(
                public_labels, ["dataset", "row_no"], "left_semi"
            ).write.parquet(temp_dir)
            uploads = spark.read.schema(_UPLOAD_SCHEMA).parquet(temp_dir)
            table.merge(uploads, batch_no)
            affected_df = table.current_of(
                build_lookup_table(uploads.select(*_UPLOAD).distinct())
            )
        aucs = auc(join_test_labels(affected_df, public_labels), _UPLOAD).selectExpr(
            *_UPLOAD, "n_positive + n_negative AS n_rows", "auc"
        )
        batches.append_batch(f"{self.path}/aucs", aucs, batch_no)
        self.standings().write.mode("overwrite").parquet(f"{self.path}/board")
