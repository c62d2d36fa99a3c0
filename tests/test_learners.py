"""Test tree and neural network models on synthetic data, using brute-force references and holdout rows."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from manyfit.learning import boosting, models, network
from manyfit.learning.models import Folds, ModelSpec
from manyfit.learning.problems import Examples
from manyfit.learning.settings import NetSettings, TreeSettings
from manyfit.learning.shards import AS_CATEGORY, AS_ONEHOT, sigmoid
from manyfit.learning.tuning import Study
from manyfit.session import SHARD_CELLS
from tests.support import pairwise_auc

RNG = np.random.default_rng(0)
INPUTS = np.where(RNG.random((600, 3)) < 0.1, np.nan, RNG.integers(6, size=(600, 3)))
LABELS = (
    np.nan_to_num(INPUTS[:, 0], nan=5) * (INPUTS[:, 1] > 1) + RNG.logistic(size=600) > 2
).astype(int)
HOLDOUT = np.arange(600) % 5 == 0
FOLD = np.arange(600) % 3


def examples(
    spark, inputs=INPUTS, labels=LABELS, encodings: dict[str, int] | None = None
) -> Examples:
    """Build training examples with one view per encoding of the first feature."""
    inputs = pa.array(inputs.tolist(), from_pandas=True)
    columns = {
        "row_no": np.arange(len(labels)),
        "label": labels.astype(np.int32),
        "inputs": inputs,
    }
    df = spark.createDataFrame(pa.table(columns)).selectExpr(
        "*",
        "'d' AS dataset",
        f"explode(array({', '.join(map(repr, encodings or ['main']))})) AS view",
        "'train' AS split",
        f"{len(labels)} AS split_size",
        "row_no % 5 = 0 AS holdout",
        "array(IF(holdout, -1, int(row_no % 3))) AS folds",
    )
    encoding_rows = [
        ("d", view, 0, encoding) for view, encoding in (encodings or {}).items()
    ]
    schema = "dataset string, view string, input_no int, encoding int"
    return Examples(
        df, spark.createDataFrame(encoding_rows, schema) if encoding_rows else None
    )


def collect_scores(study: Study, in_sample: bool = True) -> pd.DataFrame:
    return (
        study.scores(in_sample)
        .toPandas()
        .pivot(index="row_no", columns=["view", "model"], values="score")
    )


def reference_boosting(settings: TreeSettings, train_mask: np.ndarray) -> np.ndarray:
    """Return boosted tree scores, searching every threshold and missing-value direction at each node."""

    def soft_threshold(grad_sum: float) -> float:
        return np.sign(grad_sum) * max(abs(grad_sum) - settings.l1, 0)

    def fit_subtree(node: np.ndarray, depth: int) -> np.ndarray:
        def score(mask: np.ndarray) -> float:
            return soft_threshold(g[mask].sum()) ** 2 / (h[mask].sum() + settings.l2)

        splits = [
            node & (np.nan_to_num(x, nan=fill) <= t)
            for x in INPUTS.T
            for t in range(-1, 6)
            for fill in (-1, 6)
        ]
        splits = [
            left
            for left in splits
            if min(h[left].sum(), h[node & ~left].sum()) >= settings.min_leaf_weight
        ]
        best_left = max(
            splits, key=lambda left: score(left) + score(node & ~left), default=node
        )
        if (
            depth
            and score(best_left) + score(node & ~best_left) - score(node)
            > settings.split_penalty
        ):
            return fit_subtree(best_left, depth - 1) + fit_subtree(
                node & ~best_left, depth - 1
            )
        return (
            node
            * -settings.rate
            * soft_threshold(g[node].sum())
            / (h[node].sum() + settings.l2)
        )

    margins = np.full(
        len(LABELS), np.log(LABELS[train_mask].mean() / (1 - LABELS[train_mask].mean()))
    )
    for _ in range(settings.trees):
        g, h = train_mask * (sigmoid(margins) - LABELS), train_mask * sigmoid(
            margins
        ) * sigmoid(-margins)
        margins += fit_subtree(np.ones(len(LABELS), bool), settings.depth)
    return sigmoid(margins)


def test_boosting_scores_and_fold_aucs_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(boosting, "_TREES_PER_LAP", 2)
    settings = TreeSettings(
        trees=3,
        depth=2,
        rate=0.4,
        l1=0.5,
        l2=2.0,
        min_leaf_weight=8.0,
        split_penalty=1.0,
    )
    study = Study(examples(spark), [ModelSpec("trees", settings, folds=Folds(3))])
    actual = collect_scores(study)["main", "trees"].to_numpy()
    assert actual[~HOLDOUT] == pytest.approx(
        reference_boosting(settings, ~HOLDOUT)[~HOLDOUT], abs=1e-5
    )

    masks = [~HOLDOUT & (FOLD == fold) for fold in range(3)]
    expected = [
        pairwise_auc(LABELS[mask], reference_boosting(settings, ~HOLDOUT & ~mask)[mask])
        for mask in masks
    ]
    assert study.candidates.first().fold_aucs == pytest.approx(expected, abs=0.02)


def test_sharding_does_not_change_scores(spark, settings):
    tree_params = {
        "trees": 3,
        "depth": 2,
        "row_share": 0.7,
        "column_share": 0.9,
        "bagging_temperature": 0.5,
    }
    specs = [
        models.boosted_trees_spec(1, split_noise=0.5, **tree_params),
        models.forest(1, trees=10, depth=3),
        models.network_spec(1, passes=6, step=0.01),
    ]
    data = examples(spark, encodings={"native": AS_CATEGORY})
    baseline = collect_scores(Study(data, specs))
    settings({SHARD_CELLS.setting: 5_000})
    study = Study(data, specs)
    assert study.shards.problems.first().n_shards > 10
    pd.testing.assert_frame_equal(
        collect_scores(study), baseline, rtol=0, atol=1e-9, check_like=True
    )
    assert all(
        pairwise_auc(LABELS[HOLDOUT], baseline[model][HOLDOUT]) > 0.7
        for model in baseline
    )


def test_forest_and_boosting_in_one_study_match_separate_studies(spark):
    specs = [
        models.boosted_trees_spec(1, trees=1, depth=1),
        models.forest(1, trees=2, depth=1),
    ]
    expected = pd.concat(
        [collect_scores(Study(examples(spark), [spec])) for spec in specs], axis=1
    )
    pd.testing.assert_frame_equal(
        collect_scores(Study(examples(spark), specs)),
        expected,
        check_exact=True,
        check_like=True,
    )


def test_models_learn_high_cardinality_categorical_feature(spark):
    categories = RNG.integers(300, size=12_000)
    labels = RNG.integers(2, size=300)[categories]
    data = examples(spark, categories[:, None] * 1e9, labels, {"native": AS_CATEGORY})
    scores = collect_scores(
        Study(
            data,
            [
                models.boosted_trees_spec(1, trees=1, depth=2),
                models.network_spec(1, passes=5),
            ],
        ),
        False,
    )
    assert all(pairwise_auc(labels[::5], scores[model]) > 0.95 for model in scores)


def test_onehot_split_isolates_rarest_category(spark):
    categories = np.append(np.arange(9_000) % 299, [299] * 10)
    data = examples(
        spark, categories[:, None] * 1.0, categories == 299, {"onehot": AS_ONEHOT}
    )
    trees_df = Study(
        data, [models.boosted_trees_spec(1, trees=1, depth=1, min_leaf_weight=1e-3)]
    ).final_trees
    assert trees_df.where("tree = 0").first().categories == [299.0]


def test_leaf_limit_keeps_highest_gain_splits(spark):
    specs = [
        models.boosted_trees_spec(1, name, trees=1, depth=3, leaves=n)
        for name, n in (("free", None), ("cut", 3))
    ]
    trees_df = Study(
        examples(spark, labels=np.nansum(INPUTS, axis=1) > 7), specs
    ).final_trees
    gains = trees_df.where("tree = 0").toPandas().set_index(["model", "node"])["gain"]
    assert sorted(gains["cut"].index) == [1, gains["free"][[2, 3]].idxmax()]


def test_early_stopping_uses_exact_holdout_auc_and_keeps_best_iteration(
    spark, monkeypatch
):
    monkeypatch.setattr(boosting, "_TREES_PER_LAP", 4)
    spec = models.symmetric_search(
        1, trees=1_000, depth=2, rate=1.0, overlap=True, stop_on="auc", patience=2
    )
    study = Study(examples(spark), [replace(spec, candidates=[{}], folds=None)])
    aucs = -study.curves.toPandas().set_index("tree").sort_index()["holdout_loss"]
    assert list(aucs.index) == list(range(aucs.idxmax() + 3))
    assert pairwise_auc(
        LABELS[HOLDOUT], collect_scores(study, False).squeeze()
    ) == pytest.approx(aucs.max())


def test_network_gradients_match_finite_differences():
    settings = NetSettings(hidden=(3, 2), dropout=0.0)
    n_dense = 3 * 3 + 4 * 2 + 3
    weights = RNG.normal(size=n_dense + 5 * 3)
    input_specs = [[(1, 2.0), (2, 3.0)], *([(0, float(code))] for code in range(5))]
    input_specs = [
        [{"input_no": i, "centre": centre, "scale": 1.0} for i, centre in specs]
        for specs in input_specs
    ]

    def build_parts(values: np.ndarray) -> pa.Table:
        part_weights = [values[:n_dense], *values[n_dense:].reshape(5, 3)]
        return pa.table(
            {
                "problem": [1] * 6,
                "part": range(6),
                "reads": input_specs,
                "weights": part_weights,
            }
        )

    def compute_loss(values: np.ndarray) -> float:
        predicted = network._Network(build_parts(values), INPUTS, settings).forward(
            [1.0, 1.0]
        )[1]
        return -np.log(np.where(LABELS, predicted, 1 - predicted)).sum()

    rows = pa.table(
        {"row_no": np.arange(len(LABELS)), "label": LABELS, "inputs": list(INPUTS)}
    )
    actual = np.concatenate(
        network._compute_gradients(rows, build_parts(weights), settings, 1)["gradient"]
    )
    deltas = 1e-6 * np.eye(weights.size)
    assert actual == pytest.approx(
        [
            (compute_loss(weights + d) - compute_loss(weights - d)) / 2e-6
            for d in deltas
        ],
        abs=1e-3,
    )
