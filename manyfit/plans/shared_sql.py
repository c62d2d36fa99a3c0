"""Common table expressions for the `*_sql` modules.

Those modules state, in plain DuckDB SQL over views named like the input tables, what each exact plan returns.
They use the simplest formulation, with no regard for scale, and the tests compare the plans with them.
"""

# NaN is ruled out by name: DuckDB skips a range test that a file's statistics satisfy, and those leave NaN out.
VALID_SCORE = "score BETWEEN 0 AND 1 AND NOT isnan(score)"
VALID_UPLOAD = "y_predict_proba BETWEEN 0 AND 1 AND NOT isnan(y_predict_proba)"

ROWS = """
records AS (
    SELECT dataset, split, row_no, cells
    FROM feature_rows JOIN dataset_headers USING (dataset)
    WHERE split IN ('train', 'test')
)"""

CELLS_CTE = rf"""{ROWS},
features AS (
    SELECT dataset, col_no::INT AS col_no, coalesce(column_names[col_no + 1], '') AS feature, declared_categorical
    FROM (SELECT *, unnest(range(len(column_names))) AS col_no FROM dataset_headers)
),
texts AS (
    SELECT dataset, split, row_no, col_no, feature,
           CASE WHEN cells[col_no + 1] NOT IN (
               '', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#NA', '#N/A',
               '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
           ) THEN cells[col_no + 1] END AS txt
    FROM records JOIN features USING (dataset)
),
cells AS (
    SELECT *,
           CASE WHEN regexp_full_match(trim(txt, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(try_cast(txt AS DOUBLE)) THEN try_cast(txt AS DOUBLE) END AS x
    FROM texts
)"""

KINDS_CTE = f"""{CELLS_CTE},
kinds AS (
    SELECT dataset, col_no, feature,
           count(row_no) - count(txt) AS n_missing,
           count(x) AS n_numbers,
           count(txt) - count(x) AS n_texts,
           count(DISTINCT txt) AS n_distinct,
           count(DISTINCT x + 0.0) AS n_distinct_numbers,
           CASE WHEN count(txt) = 0 THEN 'empty'
                WHEN count(x) = count(txt) THEN 'numeric'
                WHEN count(*) FILTER (txt IN ('True', 'TRUE', 'true', 'False', 'FALSE', 'false')) = count(*)
                    THEN 'boolean'
                ELSE 'categorical' END AS kind
    FROM features LEFT JOIN (FROM cells WHERE split = 'train') USING (dataset, col_no, feature)
    GROUP BY dataset, col_no, feature
),
typed AS (
    SELECT cells.*, kind, CASE WHEN split = 'train' THEN x END AS train_x
    FROM cells JOIN kinds USING (dataset, col_no)
)"""

FIRST_ROW_KINDS_CTE = f"""{CELLS_CTE},
first_kinds AS (
    SELECT dataset, col_no, feature, txt AS first_cell, x = floor(x) AS is_coded,
           CASE WHEN txt IS NULL OR x <> floor(x) THEN 'numeric' ELSE 'categorical' END AS kind
    FROM features LEFT JOIN (
        FROM cells WHERE split = 'train' QUALIFY row_no = min(row_no) OVER (PARTITION BY dataset)
    ) USING (dataset, col_no, feature)
)"""

LABELS_CTE = """
answers AS (FROM label_rows WHERE label IN (0, 1) AND split IN ('train', 'test'))"""

SCORES_CTE = f"""{LABELS_CTE},
scores AS (SELECT DISTINCT * FROM member_scores WHERE {VALID_SCORE}),
graded AS (FROM scores JOIN answers USING (dataset, split, row_no))"""

LATEST_PREDICTIONS_CTE = f"""
standing AS (
    FROM submission_scores WHERE {VALID_UPLOAD}
    QUALIFY row_number() OVER (
        PARTITION BY submission_id, dataset, row_no ORDER BY sent_at DESC, y_predict_proba DESC
    ) = 1
)"""


def build_auc_subquery(rows: str, keys: str) -> str:
    """A subquery with the AUC of `score` against `label` per group, by the rank-sum formula."""
    return f"""(
    SELECT {keys}, n_positive, n_negative, n_positive + n_negative AS n_rows,
           (rank_sum - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc
    FROM (
        SELECT {keys}, count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative,
               sum(label * mid_rank) AS rank_sum
        FROM (
            SELECT *, rank() OVER (PARTITION BY {keys} ORDER BY score)
                      + (count(*) OVER (PARTITION BY {keys}, score) - 1) / 2 AS mid_rank
            FROM {rows}
        )
        GROUP BY {keys}
    )
)"""


def build_ordered_folds_subquery(k: int) -> str:
    """A subquery with each labelled training row's `fold`: a class's rows are matched with its sorted places."""
    return f"""(
    WITH training AS (
        SELECT dataset, row_no, label,
               first_value(label) OVER (PARTITION BY dataset ORDER BY row_no) AS leader,
               row_number() OVER (PARTITION BY dataset, label ORDER BY row_no) AS nth
        FROM answers WHERE split = 'train'
    ),
    places AS (
        SELECT dataset, label,
               (row_number() OVER (PARTITION BY dataset ORDER BY label <> leader, row_no) - 1) % {k} AS fold
        FROM training
    )
    SELECT dataset, row_no, label, fold::INT AS fold
    FROM training
    JOIN (SELECT *, row_number() OVER (PARTITION BY dataset, label ORDER BY fold) AS nth FROM places)
    USING (dataset, label, nth)
)"""
