"""Compare the raw CSV folder plans with a character-level reference parser."""

import math
import os
import random
import re
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from manyfit.functions.cells import BOOLEAN_STRINGS, NULL_STRINGS
from manyfit.plans import files
from tests import awkward_tables
from tests.support import as_tuples, assert_same_rows, computed_ahead, write_tables

SPLITS = {"X_train.csv": "train", "X_test.csv": "test"}
INPUTS = ("X_train.csv", "y_train.csv", "X_test.csv")


def parse(text: str | None) -> tuple[list, list] | None:
    """Parse CSV text into a header and null-padded records, or return None if it is unreadable."""
    if text is None:
        return None
    records = []
    fields = []
    field = ""
    state = "start"
    for token in [*re.findall(r"\r\n|.", text.removeprefix("\ufeff"), re.DOTALL), "\n"]:
        if state == "quoted":
            field, state = (field, "closed") if token == '"' else (field + token, state)
        elif token == '"' and state != "plain":
            field = field + '"' * (state == "closed")
            state = "quoted"
        elif token in (",", "\n", "\r\n"):
            if token == ",":
                fields.append(field)
            elif fields or state != "start":
                records.append([*fields, field])
                fields = []
            field, state = "", "start"
        elif state == "closed":
            return None
        else:
            field, state = field + token, "plain"
    if state == "quoted" or not records or max(map(len, records)) > len(records[0]):
        return None
    header, *body = records
    padded = (record + [""] * (len(header) - len(record)) for record in body)
    return header, [
        [None if cell in NULL_STRINGS else cell for cell in record] for record in padded
    ]


def number(cell: str | None) -> float | None:
    if cell and re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", cell.strip(" ")
    ):
        return float(cell) if math.isfinite(float(cell)) else None
    return None


def label(record: list) -> int | None:
    return {0: 0, 1: 1}.get(number(record[0]))


def infer_column_type(cells: list) -> str:
    non_null = [cell for cell in cells if cell is not None]
    if not cells:
        return "text"
    if all(
        re.fullmatch(r" *[+-]?[0-9]+ *", cell or "") and -(2**63) <= int(cell) < 2**63
        for cell in cells
    ):
        return "integer"
    if all(number(cell) is not None for cell in non_null):
        return "float"
    return "boolean" if all(cell in BOOLEAN_STRINGS for cell in cells) else "text"


def expected_cells(parsed: dict, times: dict):
    for name, split in SPLITS.items():
        header, records = parsed.get(name) or ([], [])
        for row_no, record in enumerate(records):
            yield from (
                (split, row_no, col_no, header[col_no], cell)
                for col_no, cell in enumerate(record)
            )


def expected_schemas(parsed: dict, times: dict):
    columns = {
        (split, col_no): (feature, [record[col_no] for record in parsed[name][1]])
        for name, split in SPLITS.items()
        if parsed.get(name)
        for col_no, feature in enumerate(parsed[name][0])
    }
    types = {
        key: (feature, infer_column_type(cells))
        for key, (feature, cells) in columns.items()
    }
    for (split, col_no), (feature, cells) in columns.items():
        matches = (
            types.get(("train", col_no)) == types.get(("test", col_no))
            if all(map(parsed.get, SPLITS))
            else None
        )
        yield split, col_no, feature, cells.count(None), infer_column_type(
            cells
        ), matches


def expected_labels(parsed: dict, times: dict):
    train = parsed.get("X_train.csv")
    labels = parsed.get("y_train.csv")
    if train and labels and len(train[1]) == len(labels[1]):
        yield from (
            (row_no, cells, label(y_row))
            for row_no, (cells, y_row) in enumerate(zip(train[1], labels[1]))
        )


def expected_status(parsed: dict, times: dict):
    train, labels, test = map(parsed.get, INPUTS)
    failure_checks = {
        "missing_file": lambda: not set(INPUTS) <= set(parsed),
        "unreadable": lambda: None in (train, labels, test),
        "header_mismatch": lambda: train[0] != test[0],
        "count_mismatch": lambda: len(train[1]) != len(labels[1]),
        "bad_label": lambda: None in map(label, labels[1]),
        "no_rows": lambda: not (train[1] and test[1]),
    }
    if status := next(
        (status for status, applies in failure_checks.items() if applies()), None
    ):
        yield status, None, None, None, None, None
    else:
        n_missing = sum(record.count(None) for record in train[1] + test[1])
        yield "ok", len(train[0]), len(train[1]), len(test[1]), sum(
            map(label, labels[1])
        ), n_missing


def expected_state(parsed: dict, times: dict):
    test = parsed.get("X_test.csv")
    predictions = parsed.get("y_predict.csv")
    scores = [number(record[0]) for record in predictions[1]] if predictions else [None]
    failure_checks = {
        "absent": lambda: "y_predict.csv" not in parsed,
        "invalid": lambda: any(x is None or not 0 <= x <= 1 for x in scores)
        or predictions[0] != ["y_predict_proba"],
        "incomplete": lambda: len(scores) != len(test[1]),
        "stale": lambda: any(
            times["y_predict.csv"] < times[name] for name in INPUTS if name in times
        ),
    }
    if test:
        state = next(
            (state for state, applies in failure_checks.items() if applies()), "done"
        )
        yield len(test[1]), len(scores) if predictions else None, state


EXPECTED = {
    files.read_csv_cells: expected_cells,
    files.infer_csv_schemas: expected_schemas,
    files.attach_labels_by_position: expected_labels,
    files.ingest_folders_job: expected_status,
    files.find_unfinished_folders: expected_state,
}


def read_folders(data_dir: str) -> dict[str, tuple[dict, dict]]:
    folders = defaultdict(lambda: ({}, {}))
    for path, text, modified_at in as_tuples(
        pq.read_table(f"{data_dir}/csv_files.parquet")
    ):
        if "/" in path:
            dataset, name = path.split("/", 1)
            folders[dataset][0][name], folders[dataset][1][name] = (
                parse(text),
                modified_at,
            )
    return folders


def expected_rows(plan, data_dir: str) -> list[tuple]:
    return [
        (dataset, *row)
        for dataset, folder in read_folders(data_dir).items()
        for row in EXPECTED[plan](*folder)
    ]


@pytest.mark.parametrize("plan", EXPECTED)
def test_plan_matches_reference_parser(spark, data_dirs, plan):
    with computed_ahead(
        lambda data_dir: plan(spark, data_dir).toArrow(), zip(data_dirs.values())
    ) as get_result:
        for data_dir in data_dirs.values():
            assert_same_rows(
                as_tuples(get_result(data_dir)), expected_rows(plan, data_dir)
            )


def test_directory_source_matches_parquet_archive(spark, settings, tmp_path):
    rng = random.Random(3)
    long_csv = "a,b\r\n" + "".join(
        rng.choice([f"{n},x\n", f'{n},"x\n"",\n"\r\n', "\n"]) for n in range(3000)
    )
    entries = awkward_tables.csv_files(rng)
    for folder, labels in (
        ("_hidden", "y\n1"),
        (".dot [1]", "y\n0"),
        ("é=1 5%", "y\n1"),
        ("empty labels", ""),
    ):
        entries += [
            (f"{folder}/{name}", text, entries[0][2])
            for name, text in zip(INPUTS, ("a\n1", labels, "a\n2"))
        ]
    entries.append(("long/X_train.csv", long_csv, awkward_tables.at(0)))
    root = tmp_path / "raw tree"
    for path, text, modified_at in entries:
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes((text or "").encode())
        os.utime(root / path, (modified_at.timestamp(),) * 2)
    archive = write_tables(tmp_path / "archive", {"csv_files": entries})

    settings(
        {
            "spark.sql.files.maxPartitionBytes": 3000,
            "spark.sql.files.openCostInBytes": 0,
        }
    )
    for plan in (
        files.read_csv_cells,
        files.ingest_folders_job,
        files.find_unfinished_folders,
    ):
        assert_same_rows(
            as_tuples(plan(spark, str(root)).toArrow()), expected_rows(plan, archive)
        )
    assert_same_rows(
        *(
            files.discover_dataset_folders(spark, source).collect()
            for source in (str(root), archive)
        )
    )


def test_large_fields_and_files_are_not_truncated(spark, tmp_path):
    long_field = 'say ""hi"",\n' * 50_000
    text = f'a,b\n1,"{long_field}"\n' + "2,3\n" * 100_000
    data_dir = write_tables(
        tmp_path, {"csv_files": [("big/X_test.csv", text, awkward_tables.at(0))]}
    )
    summary = (
        files.read_csv_cells(spark, data_dir)
        .selectExpr("count(*)", "max(row_no)", "max(length(cell))")
        .first()
    )
    assert tuple(summary) == (200_002, 100_000, len(long_field.replace('""', '"')))


def test_ingestion_writes_tables_idempotently(spark, awkward_dir, tmp_path: Path):
    for _ in range(2):
        folders = files.ingest_folders_job(spark, awkward_dir, str(tmp_path)).toPandas()
    accepted = folders[folders["status"] == "ok"]

    def read_output(name: str) -> list[tuple]:
        return as_tuples(pq.read_table(tmp_path / f"{name}.parquet"))

    parsed = {
        dataset: read_folders(awkward_dir)[dataset][0]
        for dataset in accepted["dataset"]
    }
    assert_same_rows(
        read_output("dataset_headers"),
        [(name, csvs["X_train.csv"][0], None) for name, csvs in parsed.items()],
    )
    assert_same_rows(
        read_output("feature_rows"),
        [
            (dataset, split, *record)
            for dataset, csvs in parsed.items()
            for name, split in SPLITS.items()
            for record in enumerate(csvs[name][1])
        ],
    )
    assert_same_rows(
        read_output("label_rows"),
        [
            (dataset, "train", row_no, label(record), None)
            for dataset, csvs in parsed.items()
            for row_no, record in enumerate(csvs["y_train.csv"][1])
        ],
    )
    assert len(read_output("quarantine")) == len(folders) - len(accepted)


def test_unreadable_files_are_reported(spark, awkward_dir, tmp_path):
    files.read_csv_cells(spark, awkward_dir, str(tmp_path))
    unreadable = [
        (dataset, name)
        for dataset, (parsed, _) in read_folders(awkward_dir).items()
        for name in SPLITS
        if name in parsed and parsed[name] is None
    ]
    assert_same_rows(
        spark.read.json(f"{tmp_path}/reports/unreadable_files").collect(), unreadable
    )
