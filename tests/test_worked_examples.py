"""Small tables with hand-computed expected results, one for each family of exact plans."""

import json
from math import nan

import pyarrow.parquet as pq
import pytest

from manyfit.plans import (
    files,
    leaderboards,
)
from tests.awkward_tables import at
from tests.support import as_tuples, assert_same_rows, write_tables

TRAINING_ROWS = [
    ["0.5", "10", "b", "1e200"],
    ["NA", "9", "a", "3e200"],
    ["0.5", "10.0", "b", "1e200"],
    ["6.5", "9", "", "3e200"],
]
LABELS = [1, 0, 0, 1]
SCORES = [0.8, 0.4, 0.2, 0.4]
PREDICTIONS = "y_predict_proba\n0.8\n0.4\n0.2\n0.4"

TABLES = {
    "dataset_headers": [("d", ["x", "code", "text", "huge"], ["code"])],
    "feature_rows": [
        *(("d", "train", *row) for row in enumerate(TRAINING_ROWS)),
        ("d", "test", 0, ["12.5", "?", "c"]),
    ],
    "label_rows": [
        *(("d", "train", i, label, None) for i, label in enumerate(LABELS)),
        *(("d", "test", i, label, "public") for i, label in enumerate(LABELS)),
    ],
    "member_scores": [
        *(("d", "train", i, "net", score) for i, score in enumerate(SCORES)),
        ("d", "test", 0, "depthwise", 0.25),
        ("d", "test", 0, "symmetric", 0.75),
    ],
    "submissions": [
        (sub_id, team, None, None, None, None, at(sub_id))
        for sub_id, team in ((1, "owls"), (2, "larks"))
    ],
    "submission_scores": [
        *(
            (sub_id, "d", i, score, at(0))
            for sub_id in (1, 2)
            for i, score in enumerate(SCORES)
        ),
        (2, "d", 3, 0.9, at(1)),
        (2, "d", 0, nan, at(2)),
    ],
    "boost_rounds": [
        (1, "d", "logloss", *point)
        for point in [(0, 0.7), (1, 0.5), (2, 0.5), (11, 0.6), (12, 0.1)]
    ],
    "csv_files": [
        ("f/X_train.csv", "a\n1\n2", at(0)),
        ("f/y_train.csv", "y\n1", at(0)),
    ],
    "contest_files": [
        *(
            (f"{folder}/X_test.csv", "a\n1\n1\n2\n3", at(1))
            for folder in ("good", "cut", "bad", "none")
        ),
        *(
            (f"{folder}/y_predict.csv", PREDICTIONS, at(0))
            for folder in ("good", "stray")
        ),
        ("cut/y_predict.csv", PREDICTIONS[:-4], at(0)),
        ("bad/y_predict.csv", f"{PREDICTIONS}e9", at(0)),
    ],
    "contest_labels": [
        (folder, i, label, "public")
        for folder in ("good", "cut")
        for i, label in enumerate(LABELS)
    ],
}

# The mean of x is 2.5, and its standard deviation after imputation is sqrt(6).
STANDARDIZED_X = [value / 6**0.5 for value in (-2, 0, -2, 4, 10)]
UNSCORED_STATUSES = {
    "cut": "incomplete",
    "bad": "invalid",
    "none": "absent",
    "stray": "no_test",
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("worked"), TABLES)


def read_report(output_dir, report_name: str) -> list[dict]:
    part_files = output_dir.glob(f"reports/{report_name}/part-*")
    return [
        json.loads(line)
        for part_file in part_files
        for line in part_file.read_text().splitlines()
    ]


def test_writes_both_leaderboards_and_invalid_values_report(spark, data_dir, tmp_path):
    leaderboards.leaderboard_job(spark, data_dir, str(tmp_path))
    public, private = (
        as_tuples(pq.read_table(tmp_path / f"{board}_board"))
        for board in ("public", "private")
    )
    assert_same_rows(
        public, [(1, "public", "owls", 1, 0.875, 2), (2, "public", "larks", 1, 1.0, 1)]
    )
    assert_same_rows(
        private,
        [(1, "private", "owls", 0, None, None), (2, "private", "larks", 0, None, None)],
    )
    assert read_report(tmp_path, "invalid_values") == [
        {"submission_id": 2, "n_invalid": 1}
    ]


def test_reports_count_mismatch_when_dataset_has_too_few_labels(
    spark, data_dir, tmp_path
):
    assert files.attach_labels_by_position(spark, data_dir, str(tmp_path)).count() == 0
    assert read_report(tmp_path, "count_mismatches") == [
        {"dataset": "f", "n_train": 2, "n_labels": 1}
    ]
