"""DuckDB reference queries for the profiling plans."""

from manyfit.plans.shared_sql import FIRST_ROW_KINDS_CTE, KINDS_CTE, LABELS_CTE

LOAD_LABELLED_CELLS = f"""WITH {KINDS_CTE}, {LABELS_CTE}
SELECT dataset, split, row_no, col_no, feature, kind,
       CASE WHEN kind = 'numeric' THEN x END AS num,
       CASE WHEN kind = 'categorical' THEN txt END AS cat,
       CASE WHEN split = 'train' THEN label END AS label
FROM typed LEFT JOIN answers USING (dataset, split, row_no)
"""

PROFILE_FEATURE_KINDS = f"""WITH {KINDS_CTE}
SELECT * EXCLUDE (n_distinct_numbers), kind IN ('numeric', 'categorical') AS used FROM kinds
"""

DECLARED_FEATURE_KINDS = f"""WITH {KINDS_CTE},
stated AS (
    SELECT * EXCLUDE (kind), kind AS inferred_kind,
           coalesce(list_contains(declared_categorical, feature), false) AS declared
    FROM kinds JOIN features USING (dataset, col_no, feature)
)
SELECT dataset, col_no, feature, declared, inferred_kind,
       CASE WHEN declared AND inferred_kind <> 'empty' THEN 'categorical' ELSE inferred_kind END AS kind,
       CASE WHEN kind = 'numeric' THEN 1
            WHEN kind <> 'categorical' THEN 0
            WHEN inferred_kind = 'numeric' THEN n_distinct_numbers
            ELSE n_distinct END AS n_inputs
FROM stated
"""

FIRST_ROW_FEATURE_KINDS = f"""WITH {FIRST_ROW_KINDS_CTE}
SELECT *, (kind = 'categorical' AND n_fractional > 0)
          OR (kind = 'numeric' AND n_fractional = 0 AND n_whole > 0) AS contradicted
FROM (
    SELECT dataset, col_no, feature, first_cell, kind,
           count(*) FILTER (x = floor(x)) AS n_whole, count(*) FILTER (x <> floor(x)) AS n_fractional
    FROM first_kinds LEFT JOIN (FROM cells WHERE split = 'train') USING (dataset, col_no, feature)
    GROUP BY ALL
)
"""

DATASET_SUMMARY = f"""WITH {KINDS_CTE}, {LABELS_CTE},
by_kind AS (
    SELECT dataset, count(kind) AS n_features, sum(n_missing) AS n_missing,
           (count(*) FILTER (kind = 'numeric'))::INT AS n_numeric,
           (count(*) FILTER (kind = 'categorical'))::INT AS n_categorical,
           (count(*) FILTER (kind IN ('boolean', 'empty')))::INT AS n_dropped
    FROM dataset_headers LEFT JOIN kinds USING (dataset) GROUP BY dataset
),
by_row AS (
    SELECT dataset, count(*) FILTER (split = 'train') AS n_train, count(*) FILTER (split = 'test') AS n_test,
           count(*) FILTER (split = 'train' AND label = 1) AS n_positive,
           count(*) FILTER (split = 'train' AND label = 0) AS n_negative
    FROM dataset_headers LEFT JOIN records USING (dataset) LEFT JOIN answers USING (dataset, split, row_no)
    GROUP BY dataset
),
orphans AS (
    SELECT dataset, count(*) AS n FROM label_rows ANTI JOIN records USING (dataset, split, row_no)
    WHERE split = 'train' GROUP BY dataset
)
SELECT dataset, n_train, n_test, n_numeric, n_categorical, n_dropped,
       n_missing / nullif(n_train * n_features, 0) AS missing_share,
       n_positive, n_negative, n_train - n_positive - n_negative AS n_unlabelled,
       coalesce(n, 0) AS n_orphan_labels, n_positive >= 10 AND n_negative >= 10 AS trainable
FROM by_kind JOIN by_row USING (dataset) LEFT JOIN orphans USING (dataset)
"""

SPLIT_FEATURE_BLOCKS = f"""WITH {KINDS_CTE}
SELECT dataset, split, row_no,
       coalesce(list(x ORDER BY col_no) FILTER (kind = 'numeric'), []) AS numeric_block,
       coalesce(list(txt ORDER BY col_no) FILTER (kind = 'categorical'), []) AS categorical_block
FROM records LEFT JOIN typed USING (dataset, split, row_no)
GROUP BY dataset, split, row_no
"""
