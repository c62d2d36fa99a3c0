import random

from pyspark.sql import functions as F

from manyfit.operators.boards import Competition
from manyfit.operators.team_store import merge_submissions, read_team_predictions
from manyfit.plans.files_sql import REPLACE_TEAM_PREDICTIONS
from manyfit.sources.prediction_files import (
    publish_predictions,
    read_predictions,
    write_predictions,
)
from tests.support import assert_same_table, run_sql

SCHEMA = "dataset string, row_no bigint, y_predict_proba double"


def read_visible_files(folder) -> dict[str, bytes]:
    files = (
        path
        for path in folder.rglob("*")
        if path.is_file() and path.name[0] not in "._"
    )
    return {str(path.relative_to(folder)): path.read_bytes() for path in files}


def test_write_sorts_by_row_number_and_overwrites_only_predictions(spark, tmp_path):
    (tmp_path / "Set 1").mkdir()
    (tmp_path / "Set 1/X_test.csv").write_text("a")
    write_predictions(
        spark.createDataFrame([("old", 0, 0.1), ("Set 1", 9, 0.9)], SCHEMA),
        str(tmp_path),
    )
    rows = [
        ("Set 1", 2**40, 0.25),
        ("Set 1", 7, float("nan")),
        ("Set 1", 3, 1.0),
        ("Set 1", 70_000, None),
    ]
    write_predictions(spark.createDataFrame(rows, SCHEMA), str(tmp_path))
    assert read_visible_files(tmp_path) == {
        "Set 1/X_test.csv": b"a",
        "Set 1/y_predict.csv": b'y_predict_proba\n1.0\n""\n""\n0.25\n',
        "old/y_predict.csv": b"y_predict_proba\n",
    }
    assert sorted(path.name for path in tmp_path.iterdir()) == ["Set 1", "old"]


def test_special_dataset_names_round_trip_with_one_file_each(spark, settings, tmp_path):
    rng = random.Random(1)
    names = [
        "",
        "..",
        "_hidden",
        "a/b",
        "é*",
        "~61",
        "x@3",
        "%20",
        "plain-1.0",
        "a:b",
        ".[x]",
    ]
    rows = [
        (name, row_no, rng.random() ** 20) for name in names for row_no in range(250)
    ]
    # Use enough shuffle partitions that every file is concatenated from several parts.
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": 25,
        }
    )
    write_predictions(
        spark.createDataFrame(rows, SCHEMA).repartition(5), str(tmp_path / "out")
    )

    assert (
        len(read_visible_files(tmp_path / "out"))
        == len(read_visible_files(tmp_path))
        == len(names)
    )
    settings({"spark.sql.files.maxPartitionBytes": 1500})
    assert sorted(read_predictions(spark, str(tmp_path / "out")).collect()) == sorted(
        rows
    )


def test_publish_writes_only_to_matching_input_folders(spark, tmp_path):
    trained = ["données", "sales(2024)", "_hidden", "~x"]
    others = ["rejected", ".unrelated"]
    for name in trained + others:
        (tmp_path / name).mkdir()
        (tmp_path / name / "y_predict.csv").write_text("old")
    publish_predictions(
        spark.createDataFrame([(name, 0, 0.5) for name in trained], SCHEMA),
        str(tmp_path),
    )
    files = {
        path.parent.name: path.read_text() for path in tmp_path.glob("*/y_predict.csv")
    }
    assert files == dict.fromkeys(trained, "y_predict_proba\n0.5\n") | dict.fromkeys(
        others, "old"
    )
    assert len(list(tmp_path.rglob("*"))) == 2 * len(files)


def test_team_merges_are_commutative_idempotent_and_preserve_other_partitions(
    spark, awkward_dir, tmp_path
):
    competition = Competition.read(spark, awkward_dir)
    path = str(tmp_path / "store")
    for batch in (1, 0):
        merge_submissions(
            path,
            competition.submissions.filter(F.col("submission_id") % 2 == batch),
            competition.uploads,
        )
    files_before = set(read_visible_files(tmp_path))

    merge_submissions(
        path, competition.submissions.filter("team = 'owls'"), competition.uploads
    )
    stored_df = read_team_predictions(spark, path).drop("submitted_at")
    assert_same_table(
        stored_df.toArrow(), run_sql(awkward_dir, REPLACE_TEAM_PREDICTIONS)
    )
    n_rewritten = len(files_before - set(read_visible_files(tmp_path)))
    assert (
        n_rewritten
        == stored_df.filter("team = 'owls'").select("dataset").distinct().count()
    )
