"""DuckDB reference queries for the file plans that do not require CSV parsing."""

from manyfit.plans.shared_sql import ROWS, SCORES_CTE, LATEST_PREDICTIONS_CTE

DISCOVER_DATASET_FOLDERS = """
SELECT dataset, row_number() OVER (ORDER BY dataset) - 1 AS folder_no, count(*) AS n_files,
       coalesce(sum(strlen(file_text)), 0)::BIGINT AS n_bytes,
       bool_or(file_path = dataset || '/X_train.csv') AS has_train,
       bool_or(file_path = dataset || '/y_train.csv') AS has_labels,
       bool_or(file_path = dataset || '/X_test.csv') AS has_test,
       bool_or(file_path = dataset || '/y_predict.csv') AS has_prediction
FROM (SELECT *, split_part(file_path, '/', 1) AS dataset FROM csv_files WHERE contains(file_path, '/'))
GROUP BY dataset
"""

WRITE_PREDICTION_FILES = f"""WITH {ROWS}, {SCORES_CTE}
SELECT dataset, row_number() OVER (PARTITION BY dataset ORDER BY row_no) - 1 AS line_no, score AS y_predict_proba
FROM records LEFT JOIN (FROM scores WHERE model = 'depthwise') USING (dataset, split, row_no)
WHERE split = 'test'
"""

REPLACE_TEAM_PREDICTIONS = f"""WITH {LATEST_PREDICTIONS_CTE}
SELECT team, dataset, row_no, submission_id, y_predict_proba FROM standing JOIN submissions USING (submission_id)
QUALIFY rank() OVER (PARTITION BY team, dataset ORDER BY submitted_at DESC, submission_id DESC) = 1
"""
