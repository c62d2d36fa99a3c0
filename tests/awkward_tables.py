"""Small input tables covering edge cases. All data is synthetic, including the malformed records."""

import random
from datetime import UTC, datetime, timedelta
from math import inf, nan

EDGE_CASE_CELLS = [
    *(None, "", "NA", "n/a", "nan", "None", "#N/A N/A", "-1.#IND", "na", " NA", " "),
    *(
        "1",
        "1.0",
        "01",
        " 2 ",
        "+3.",
        ".5",
        "-0",
        "0",
        "1e3",
        "1E-3",
        "16777217",
        "1e39",
    ),
    *("1e999", "Infinity", "1d", "0x1", "1\n", "\t1", "1,5", "٣"),
    *("True", "false", "a", "A", "a ", "é", "e\u0301", "\uffff", "😀", "10", "9"),
]
EDGE_CASE_SCORES = [None, nan, inf, -0.1, 1.5, 0.0, 1.0, 0.5, 0.5, 1e-20]


def build_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    headers, features = _generate_features(rng)
    keys = [row[:3] for row in features]
    labels = [
        (
            *key,
            0 if key[0] == "codes" else rng.choice([0, 1] * 6 + [None, 2]),
            _board(rng, key[1]),
        )
        for key in [
            *keys,
            ("mixed", "train", 10**6),
            ("no rows", "train", 3),
            ("mixed", "test", 10**6),
        ]
        if rng.random() < 0.95
    ]
    tables = {
        "dataset_headers": headers,
        "feature_rows": features,
        "label_rows": labels,
        "csv_files": csv_files(rng),
        "member_scores": _generate_member_scores(rng, keys),
        **_generate_submissions(rng, [key for key in keys if key[1] == "test"]),
        **_generate_training_logs(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def at(minutes: int) -> datetime:
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(minutes=minutes)


def _board(rng: random.Random, split: str) -> str | None:
    return (
        rng.choice(["public", "private"] * 4 + [None, "overall"])
        if split == "test"
        else None
    )


def _random_score(rng: random.Random) -> float | None:
    return (
        rng.choice(EDGE_CASE_SCORES)
        if rng.random() < 0.15
        else round(rng.random(), rng.choice([1, 4]))
    )


def _generate_features(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    def sample_from(*values):
        return lambda split: rng.choice(values)

    columns = {
        "mixed": [
            (
                "x",
                lambda split: rng.choice(
                    [f"{rng.gauss(split == 'test', 1):.2f}"] * 5 + ["NA"]
                ),
            ),
            ("x", sample_from(*EDGE_CASE_CELLS)),
            (None, sample_from("3", "3.0", "-0", "0", "")),
            ("flag", sample_from("True", "false")),
            ("gappy flag", sample_from("True", "FALSE", None)),
            ("blank", lambda split: "" if split == "train" else "4"),
            (
                "constant",
                lambda split: rng.choice(
                    ["0.1", "NULL"] if split == "train" else ["0.1", "0.7", "oops"]
                ),
            ),
            ("offset", lambda split: f"{1e8 + rng.random():.3f}"),
            ("id", lambda split: f"k{rng.randrange(500)}"),
            ("x_a", lambda split: "1.5" if split == "train" else "none of them"),
        ],
        "codes": [
            ("c", sample_from("1", "16777217", "16777216", "1e39")),
            ("d", sample_from("7")),
        ],
        "Mixed": [
            ("tie", sample_from("b", "a", "NA", "NA")),
            ("n", sample_from("1", "2", "4", "9")),
        ],
        "a/b é": [("only flag", sample_from("True"))],
        "no columns": [],
        "no rows": [("v", sample_from("1"))],
        "only test": [("v", sample_from("1", "b"))],
        "only train": [("v", sample_from("1.5", "2"))],
        "unlisted": [("v", sample_from("1"))],
    }
    sizes = {
        "mixed": (150, 60),
        "no rows": (0, 0),
        "only test": (0, 5),
        "only train": (1, 0),
    }
    declared = {
        "mixed": ["", "flag", "blank", None, "nothing"],
        "Mixed": ["N"],
        "codes": [],
    }
    headers = [
        (name, [c[0] for c in cols], declared.get(name))
        for name, cols in columns.items()
        if name != "unlisted"
    ]
    rows = []
    for dataset, cols in columns.items():
        for split, size in zip(
            ("train", "test", "Train"), (*sizes.get(dataset, (12, 9)), 2)
        ):
            for row_no in rng.sample(range(1, 100_000), size):
                cells = [sampler(split) for _, sampler in cols]
                if dataset == "mixed" and rng.random() < 0.1:
                    cells = rng.choice([cells[:6], [*cells, "surplus"]])
                rows.append((dataset, split, row_no, cells))
    return headers, rows


def csv_files(rng: random.Random) -> list[tuple]:
    """Generate valid dataset directories, directories with one defect each, and fuzzed CSV files."""
    valid = {
        "X_train.csv": '\ufeff"a,b",a,a\r\n1,"x""y",True\r\n\r\n"",NA\n2.5,"two\n\nlines\r\n",false',
        "y_train.csv": "y\n1.0\n\n 0\n1\n",
        "X_test.csv": '"a,b",a,a\n9223372036854775808,5"6,\r\r\n7,z,TRUE\n',
        "y_predict.csv": 'y_predict_proba\n0\n"1e-1"\n',
    }
    defects = [
        *(
            {name: text}
            for name in valid
            for text in (None, "", "\n\n", "a\n1,2", 'a\n"1', 'a\n"1"x', "h\n")
        ),
        *(
            {"y_train.csv": text}
            for text in (
                "y\n1\n0\n",
                "y\n1\n0\n2\n",
                'y\n1\n0\n""\n',
                "y,z\n1,a\n0,b\n-0\n",
            )
        ),
        *(
            {"y_predict.csv": f"y_predict_proba\n{text}"}
            for text in ("", "0.5", "0.5\nnan", "0.5\n1.01", '1\n""')
        ),
        {"X_test.csv": '"a,b",a,a\n'},
        {"X_train.csv": '"a,b",a,a', "y_train.csv": "y"},
        {
            "X_train.csv": "i,f,b,t\n+1,1e2,TRUE,2024-01-01\n -2 ,3,true,x\n3,4,False,y",
            "X_test.csv": "i,f,b\n1,,True",
        },
    ]
    folders = {f"sound_{i}": valid for i in range(8)}
    folders |= {f"Defect {i}": valid | defect for i, defect in enumerate(defects)}
    folders |= {
        f"without+{name}": {other: valid[other] for other in valid if other != name}
        for name in valid
    }
    folders["nested"] = {f"deep/{name}": text for name, text in valid.items()} | {
        "x_test.csv": "a\n1"
    }
    fragments = [
        "a",
        "1",
        ",",
        ",",
        "\n",
        "\n",
        "\r\n",
        '"',
        '""',
        '"q"',
        '"\n"',
        '",\n,"',
        "\rb",
        "é",
    ]
    for i in range(150):
        texts = (
            "p,q,r,s\n" + "".join(rng.choices(fragments, k=rng.randrange(12)))
            for _ in range(2)
        )
        folders[f"noise{i}"] = dict(zip(("X_train.csv", "X_test.csv"), texts))
    files = [
        (f"{folder}/{name}", text)
        for folder, contents in folders.items()
        for name, text in contents.items()
    ]
    return [
        (path, text, at(rng.randrange(2)))
        for path, text in [*files, ("stray.csv", "a\n1")]
    ]


def _generate_member_scores(rng: random.Random, keys: list[tuple]) -> list[tuple]:
    models = ("net", "depthwise", "leafwise", "symmetric", "Net")
    rows = [
        (*key, model, 0.25 if key[0] == "Mixed" else _random_score(rng))
        for key in [*keys, ("mixed", "test", 0)]
        for model in models
        if rng.random() < 0.95
    ]
    return rows + rng.sample(rows, 100)


def _generate_submissions(
    rng: random.Random, test_keys: list[tuple]
) -> dict[str, list[tuple]]:
    handler_pairs = (
        [("none", "none")] * 3
        + [("standardize", "onehot")] * 2
        + [("minmax", "onehot"), (None, "none")]
    )
    submissions = [
        (
            2**40 + i,
            rng.choice(["owls", "owls", "Owls", "a/=b", ""]),
            rng.choice(["stack", "stack", "net", None]),
            *rng.choice(handler_pairs),
            rng.choice([True, False, None]),
            at(rng.randrange(6)),
        )
        for i in range(40)
    ]
    scores = []
    for i in range(3, 42):
        # Pairs of consecutive submissions share a seed to produce leaderboard ties.
        pair_rng = random.Random(i // 2)
        skipped_dataset = pair_rng.choice(["Mixed", "codes", "mixed", None])
        for dataset, _, row_no in [
            *test_keys,
            ("MIXED", "test", 1),
            ("mixed", "test", -1),
        ]:
            n_uploads = (
                0
                if dataset == skipped_dataset
                else pair_rng.choice([0, 2, 3] + [1] * 12)
            )
            scores += [
                (
                    2**40 + i,
                    dataset,
                    row_no,
                    _random_score(pair_rng),
                    at(pair_rng.randrange(2)),
                )
                for _ in range(n_uploads)
            ]
    return {"submissions": submissions, "submission_scores": scores + scores[::9]}


def _generate_training_logs(rng: random.Random) -> dict[str, list[tuple]]:
    configs = [
        (3, ["{}", None, '{"a": 1}', "{}"]),
        (1, ["{}"] * 9),
        (0, ["{}"]),
        (-2, ["{}"]),
        (2, []),
        (2, ["{}"]),
    ]
    runs = [
        (i, "mixed", "net", n_folds, candidates, at(0))
        for i, (n_folds, candidates) in enumerate(configs)
    ]
    trials = [
        (
            search_id,
            candidate,
            fold,
            rng.choice([0.1, 0.2, 0.3] * 3 + EDGE_CASE_SCORES[:5]),
            at(rng.randrange(3)),
        )
        for search_id in (0, 1, 2, 3, 4, 99)
        for candidate in range(-1, 10)
        for fold in range(-1, 4)
        for _ in range(rng.choice([0, 1, 2, 3, 3]))
    ]
    curves = [
        (
            fit_id,
            "mixed",
            metric,
            step * stride,
            rng.choice([round(rng.random(), 1)] * 8 + [None, nan, -inf]),
        )
        for fit_id, stride in enumerate([1, 1, 1, 3, 9, 10, 49, 5000])
        for metric in ("logloss", "auc", "AUC")
        for step in range(rng.choice([1, 8, 70]))
    ]
    curves += [
        (50, "mixed", "logloss", step, abs(4090 - step) / 5000)
        for step in range(0, 9000, 5)
    ]
    return {
        "search_runs": runs,
        "search_trials": trials + trials[::7],
        "boost_rounds": curves + curves[::5],
    }
