"""DuckDB reference queries for the results of the streaming plans once all input has been processed."""

from manyfit.plans.leaderboards_sql import BOARD_SCORES_CTE
from manyfit.plans.shared_sql import CELLS_CTE, SCORES_CTE, LATEST_PREDICTIONS_CTE

STREAM_PUBLIC_BOARD = f"""WITH {BOARD_SCORES_CTE}
SELECT submission_id, team, n_rows, mean_auc, board_rank FROM boards WHERE board = 'public'
"""

STREAM_PREDICTION_UPSERT = f"WITH {LATEST_PREDICTIONS_CTE} FROM standing"

STREAM_FEATURE_STATISTICS = f"""WITH {CELLS_CTE}
SELECT dataset, split, col_no, count(*) - count(txt) AS n_missing, count(x) AS n_numbers,
       count(txt) - count(x) AS n_texts, favg(x) AS mean_value, stddev_pop(x) AS std_value,
       min(x) AS min_value, max(x) AS max_value
FROM cells GROUP BY dataset, split, col_no
"""

STREAM_SOFT_VOTE = f"""WITH {SCORES_CTE}
SELECT dataset, row_no, a.score AS p_depthwise, b.score AS p_symmetric, (a.score + b.score) / 2 AS y_predict_proba
FROM scores a JOIN scores b USING (dataset, split, row_no)
WHERE split = 'test' AND a.model = 'depthwise' AND b.model = 'symmetric'
"""
