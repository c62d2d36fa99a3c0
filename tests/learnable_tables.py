"""Small synthetic datasets: some with labels correlated with their features, others with no learnable signal."""

import numpy as np
import pandas as pd

from tests.support import arrow_table

# Train and test row counts per dataset.
DATASET_SIZES = {
    "numbers": (400, 150),
    "coded & text": (300, 150),
    "noise": (300, 150),
    "blank": (40, 5),
    "no columns": (40, 5),
    "no test": (60, 0),
    "nine positives": (60, 10),
    "only test": (0, 4),
}
LEARNABLE = ["numbers", "coded & text"]
UNTRAINABLE = ["nine positives", "only test"]
TRAINABLE = [name for name in DATASET_SIZES if name not in UNTRAINABLE]


def build(
    names=tuple(DATASET_SIZES), flip_test_labels: bool = False
) -> dict[str, list[tuple]]:
    tables = {
        "dataset_headers": [],
        "feature_rows": [],
        "label_rows": [],
        "member_scores": [],
    }
    for name in names:
        rng = np.random.default_rng(list(name.encode()))
        tables["dataset_headers"].append(
            (name, [] if name == "no columns" else list("abcde"), ["b"])
        )
        for split, size in zip(("train", "test"), DATASET_SIZES[name]):
            rows = [_generate_row(name, position, rng) for position in range(size)]
            # Duplicate the first five rows under new row numbers.
            for position, (cells, label, signal) in enumerate(rows + rows[:5]):
                key = (name, split, 3 * position + 1)
                output_label = (
                    1 - label if flip_test_labels and split == "test" else label
                )
                board = ("public", "private")[position % 2] if split == "test" else None
                tables["feature_rows"].append(
                    (*key, cells[:2] if position % 37 == 36 else cells)
                )
                tables["label_rows"].append(
                    (*key, {20: None, 21: 7}.get(position, output_label), board)
                )
                for model in ("net", "depthwise", "leafwise", "symmetric"):
                    score = 1 / (1 + np.exp(-signal - rng.normal()))
                    tables["member_scores"].append(
                        (*key, model, np.nan if rng.random() < 0.01 else score)
                    )
    return tables


def build_pandas_table(table_name: str) -> pd.DataFrame:
    return arrow_table(table_name, build()[table_name]).to_pandas()


def _generate_row(
    name: str, position: int, rng: np.random.Generator
) -> tuple[list, int, float]:
    x, code = rng.normal(), int(rng.integers(4))
    signal = 2.5 * x + 2 * (code % 2) - 1 if name in LEARNABLE else 0.0
    label = (
        int(10 <= position < 19)
        if name == "nine positives"
        else int(signal + rng.logistic() > 0)
    )
    cells = [
        f"{1e9 + x:.3f}",
        str(code),
        rng.choice(["1.5", "2.5", "NA"]),
        "7",
        "1e300" if position == 8 else "0.5",
    ]
    if name == "coded & text":
        cells[2:] = [
            f"id{rng.integers(200)}",
            rng.choice(["True", "False"]),
            rng.choice(["north", "south", ""]),
        ]
    return ([""] * 5 if name == "blank" else cells), label, signal
