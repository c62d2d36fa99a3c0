"""Streaming results must match batch results across micro-batches, a restart, and a batch replay after a crash."""

from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from manyfit.learning.models import Budget
from manyfit.learning.scorer import Scorer
from manyfit.plans import streams, streams_sql
from manyfit.sources.datasets import Datasets
from manyfit.sources.tables import SCHEMAS
from manyfit.streaming import uploads
from manyfit.streaming.uploads import PredictionTable
from tests import awkward_tables, learnable_tables
from tests.support import arrow_table, as_tuples, assert_same_table, run_sql


def run_with_lost_commit(spark, plan, tables: dict, source_table: str, folder: Path):
    """Stream the source table in two parts, deleting the first batch's commit between runs to force a replay."""
    source_dir = folder / "input" / f"{source_table}.parquet"
    source_dir.mkdir(parents=True)
    for name in SCHEMAS.keys() - {source_table}:
        pq.write_table(
            arrow_table(name, tables.get(name, [])),
            folder / "input" / f"{name}.parquet",
        )
    for part in range(2):
        pq.write_table(
            arrow_table(source_table, tables[source_table][part::2]),
            source_dir / f"part-{part}.parquet",
        )
        for commit in list(folder.glob("output/*/progress/commits/*")):
            commit.unlink()
        result = plan(spark, str(folder / "input"), str(folder / "output"))
    assert len(list(folder.glob("output/*/progress/commits/[01]"))) == 2
    return result


@pytest.mark.parametrize(
    "plan, streamed",
    [
        (streams.stream_public_board, "submission_scores"),
        (streams.stream_prediction_upsert, "submission_scores"),
        (streams.stream_feature_statistics, "feature_rows"),
        (streams.stream_soft_vote, "member_scores"),
    ],
)
def test_stream_recovers_from_crash(spark, awkward_dir, tmp_path, plan, streamed):
    result = run_with_lost_commit(
        spark, plan, awkward_tables.build_tables(), streamed, tmp_path
    )
    expected = run_sql(awkward_dir, getattr(streams_sql, plan.__name__.upper()))
    assert_same_table(result.toArrow(), expected)

    if plan is streams.stream_public_board:
        assert_same_table(pq.read_table(tmp_path / "output/live_board/board"), expected)
    if plan is streams.stream_soft_vote:
        # Expect a single stateful operator, backed by the RocksDB state store.
        assert {
            path.parts[-3]
            for path in tmp_path.glob("output/*/progress/state/*/*/*.zip")
        } == {"0"}
    if plan is streams.stream_prediction_upsert:
        invalid = run_sql(
            awkward_dir,
            "FROM submission_scores WHERE (y_predict_proba BETWEEN 0 AND 1) IS NOT TRUE",
        )
        assert (
            PredictionTable(spark, f"{tmp_path}/output/live_predictions")
            .quarantined()
            .count()
            == invalid.num_rows
        )


def test_streaming_scoring_matches_batch_scoring(spark, learnable_dir, tmp_path):
    plan = partial(streams.stream_model_scoring, budget=Budget(trees=2))
    result = run_with_lost_commit(
        spark, plan, learnable_tables.build(), "feature_rows", tmp_path
    )
    test_df = Datasets.read(spark, learnable_dir).rows.filter("split = 'test'")
    expected = Scorer.load(spark, f"{tmp_path}/output/scorer").predict(test_df)
    assert sorted(result.collect()) == sorted(expected.collect())


def test_merge_retry_loses_no_rows_after_failed_partition_overwrite(
    spark, tmp_path, monkeypatch
):
    table = PredictionTable(spark, str(tmp_path))
    sent_at = awkward_tables.at(0)
    first_df, second_df = (
        spark.createDataFrame([(1, "d", n, 0.5, sent_at)], SCHEMAS["submission_scores"])
        for n in (1, 2)
    )
    table.merge(first_df, 0)

    def delete_partition_files_and_fail(*_):
        for path in list(tmp_path.glob("current/*/part-*")):
            path.unlink()
        raise OSError(
            "stopped between removing the old files and moving in the new ones"
        )

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(uploads, "replace_partitions", delete_partition_files_and_fail)
        table.merge(second_df, 1)
    table.merge(second_df, 1)
    assert sorted(row.row_no for row in table.current().collect()) == [1, 2]


def test_single_update_rewrites_one_partition_and_rescores_one_dataset(spark, tmp_path):
    keys = [(f"set {n}", row_no) for n in range(6) for row_no in (0, 1, 2**30)]
    tables = {
        "submissions": [
            (submission_id, "team", None, None, None, None, awkward_tables.at(0))
            for submission_id in (1, 2)
        ],
        "label_rows": [
            (dataset, "test", row_no, row_no % 2, "public") for dataset, row_no in keys
        ],
    }
    for name, rows in tables.items():
        pq.write_table(arrow_table(name, rows), tmp_path / f"{name}.parquet")
    (tmp_path / "submission_scores.parquet").mkdir()
    initial_rows = [
        (submission_id, *key, float(key[1] % 2), awkward_tables.at(0))
        for submission_id in (1, 2)
        for key in keys
    ]
    files_by_run = []
    for part, rows in enumerate(
        [initial_rows, [(2, "set 3", 1, 0.0, awkward_tables.at(1))]]
    ):
        pq.write_table(
            arrow_table("submission_scores", rows),
            tmp_path / f"submission_scores.parquet/{part}.parquet",
        )
        leaderboard_df = streams.stream_public_board(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        files_by_run.append(set(tmp_path.glob("out/live_board/current/*/part-*")))

    assert (
        len({path.parent for path in files_by_run[0] ^ files_by_run[1]})
        == 1
        < len({path.parent for path in files_by_run[0]}) / 4
    )
    assert as_tuples(pq.read_table(tmp_path / "out/live_board/aucs/batch_no=1")) == [
        (2, "set 3", 3, 0.5)
    ]
    assert dict(leaderboard_df.select("submission_id", "mean_auc").collect()) == {
        1: 1.0,
        2: pytest.approx(5.5 / 6),
    }


def run_with_file_backlog(spark, plan, folder: Path):
    """Run a plan on a backlog exceeding the default per-batch file limit. The last file updates the first row."""
    n_files = 4 * spark.sparkContext.defaultParallelism + 1
    tables = {
        "submissions": [(1, "team", None, None, None, None, awkward_tables.at(0))],
        "label_rows": [
            ("d", "test", row_no, row_no % 2, "public") for row_no in range(n_files)
        ],
    }
    for name, rows in tables.items():
        pq.write_table(arrow_table(name, rows), folder / f"{name}.parquet")
    (folder / "submission_scores.parquet").mkdir()
    for part in range(n_files):
        row = (
            1,
            "d",
            part % (n_files - 1),
            float(part % 2 or part == 0),
            awkward_tables.at(int(part > 0)),
        )
        pq.write_table(
            arrow_table("submission_scores", [row]),
            folder / f"submission_scores.parquet/{part}.parquet",
        )
    return plan(spark, str(folder), str(folder / "out")), n_files - 1


def test_leaderboard_merges_and_scores_backlog_in_one_batch(spark, tmp_path):
    leaderboard_df, n_rows = run_with_file_backlog(
        spark, streams.stream_public_board, tmp_path
    )
    assert leaderboard_df.select("n_rows", "mean_auc").collect() == [(n_rows, 1.0)]
    assert len(list(tmp_path.glob("out/live_board/aucs/batch_no=*"))) == 1


def test_upsert_writes_backlog_in_one_batch(spark, tmp_path):
    current_df, n_rows = run_with_file_backlog(
        spark, streams.stream_prediction_upsert, tmp_path
    )
    assert sorted(current_df.select("row_no", "y_predict_proba").collect()) == [
        (n, n % 2) for n in range(n_rows)
    ]
    assert [
        path.name for path in tmp_path.glob("out/live_predictions/staged/batch_no=*")
    ] == ["batch_no=0"]
