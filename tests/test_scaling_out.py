"""Tests for the operators that distribute skewed groups and large lookup tables across partitions."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from manyfit.operators.metrics import auc
from manyfit.operators.ordering import (
    SLICE_COL,
    with_range_slices,
    with_running_aggregates,
)
from manyfit.operators.partitioning import build_lookup_table
from manyfit.operators.quantiles import exact_medians
from manyfit.plans import handling, handling_sql, preparation, preparation_sql
from manyfit.session import BROADCAST_BYTES
from tests.support import assert_same_table, pairwise_auc, run_sql

NO_BROADCASTS = {
    BROADCAST_BYTES.setting: -1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture
def skewed(settings) -> pd.DataFrame:
    """Return skewed data with one hot key and scores clustered in a very narrow range."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = np.random.default_rng(0)
    rows = pd.DataFrame(
        {"key": rng.choice(["hot"] * 8 + ["a", "b"], 4000), "id": rng.permutation(4000)}
    )
    return rows.assign(
        score=0.5 + rng.integers(0, 900, 4000) * 1e-13, label=rng.integers(0, 2, 4000)
    )


def test_hot_key_is_split_into_balanced_slices(spark, skewed):
    sliced = with_range_slices(
        spark.createDataFrame(skewed), ["key"], ["score"]
    ).toPandas()
    assert sliced[SLICE_COL].value_counts().max() < len(skewed) / 4


@pytest.mark.parametrize("slice_by", [None, "id DIV 100"])
def test_running_aggregates_accumulate_across_slices(spark, skewed, slice_by):
    result = with_running_aggregates(
        spark.createDataFrame(skewed),
        ["key"],
        ["id"],
        {"ones": "label"},
        {"low": "score"},
        slice_by,
    )
    for _, rows in result.toPandas().sort_values("id").groupby("key"):
        assert list(rows["ones_before"]) == list(rows["label"].cumsum() - rows["label"])
        assert list(rows["low_before"])[1:] == list(rows["score"].cummin())[:-1]
        assert set(zip(rows["ones_total"], rows["low_total"])) == {
            (rows["label"].sum(), rows["score"].min())
        }


def test_auc_across_slices_matches_pairwise_auc(spark, skewed):
    result = {
        row.key: (row.auc, row.hard_auc)
        for row in auc(spark.createDataFrame(skewed), ["key"], True).collect()
    }
    for key, rows in skewed.groupby("key"):
        expected = [
            pairwise_auc(rows["label"], scores)
            for scores in (rows["score"], 1.0 * (rows["score"] > 0.5))
        ]
        assert result[key] == pytest.approx(expected, abs=1e-12)


def test_medians_across_slices_are_exact(spark, skewed):
    result = exact_medians(
        spark.createDataFrame(skewed),
        ["key"],
        "id",
        {"every": "true", "ones": "label = 1"},
    )
    groups = skewed.groupby("key")
    expected = [
        (key, rows["id"].median(), rows.query("label == 1")["id"].median())
        for key, rows in groups
    ]
    assert sorted(result.collect()) == expected


def test_lookup_uses_broadcast_below_threshold_and_skew_join_above(
    spark, settings, capsys
):
    lookup_df = spark.range(100).selectExpr(
        "id AS key", "array(repeat('x', 1000)) AS texts"
    )
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, id % 100, 0) AS key", "md5(string(id)) AS cell"
    )

    def get_executed_plan() -> str:
        joined_df = skewed_df.join(build_lookup_table(lookup_df), "key", "left").agg(
            F.max("cell"), F.count("texts")
        )
        joined_df.collect()
        joined_df.explain()
        return capsys.readouterr().out

    assert "BroadcastHashJoin" in get_executed_plan()
    settings(
        {
            BROADCAST_BYTES.setting: 100_000,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        }
    )
    assert "SortMergeJoin(skew=true)" in get_executed_plan()


@pytest.mark.parametrize(
    "plan, sql",
    [
        pytest.param(
            preparation.assemble_feature_vectors,
            preparation_sql.ASSEMBLE_FEATURE_VECTORS,
            id="fitted",
        ),
        pytest.param(
            handling.preprocess_all_datasets,
            handling_sql.PREPROCESS_ALL_DATASETS,
            id="handled",
        ),
    ],
)
def test_preparation_matches_sql_with_broadcast_disabled(
    spark, settings, awkward_dir, plan, sql
):
    settings(NO_BROADCASTS)
    assert_same_table(plan(spark, awkward_dir).toArrow(), run_sql(awkward_dir, sql))
