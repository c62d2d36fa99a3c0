from unittest.mock import patch

from manyfit.functions.cells import number
from manyfit.learning.problems import FittedPreparation, assign_roles, labelled_rows
from manyfit.operators.preprocessor import Preprocessor
from manyfit.sources.datasets import ROW_KEYS, Datasets
from manyfit.storage import materialize


def test_prepared_examples_reuse_parsed_numbers_and_match_raw_row_inputs(
    spark, learnable_dir, capsys
):
    datasets = Datasets.read(spark, learnable_dir)
    roles_df = assign_roles(labelled_rows(datasets), 1)
    preprocessor, examples = FittedPreparation(fill="mean", declared=True).fit(
        datasets, roles_df
    )
    examples.rows.explain()
    assert "cell_numbers" in capsys.readouterr().out

    expected_df = preprocessor.model_inputs(roles_df)
    assert examples.rows.columns == expected_df.columns
    actual, expected = (
        [row.inputs for row in df.orderBy(*ROW_KEYS).collect()]
        for df in (examples.rows, expected_df)
    )
    assert actual and actual == expected


def test_cell_counts_do_not_use_kind_as_shuffle_key(spark, learnable_dir, capsys):
    with patch(
        "manyfit.operators.preprocessor.materialize", wraps=materialize
    ) as materialize_spy:
        Preprocessor.fit_datasets(Datasets.read(spark, learnable_dir))
    materialize_spy.call_args.args[0].explain()
    plan_lines = capsys.readouterr().out.splitlines()
    shuffles = [
        line
        for line in plan_lines
        if "Exchange hashpartitioning" in line and "col_no#" in line
    ]
    assert shuffles and not any("kind#" in line for line in shuffles)


def test_long_digit_strings_are_checked_for_overflow(spark):
    expected = {
        "-1.5": -1.5,
        "7.": 7.0,
        "9" * 300: 1e300,
        "9" * 308: 1e308,
        "9" * 309: None,
        "1e999": None,
        "1d": None,
    }
    cells_df = spark.createDataFrame([(text,) for text in expected], "cell string")
    assert dict(cells_df.select("cell", number(cells_df["cell"])).collect()) == expected
