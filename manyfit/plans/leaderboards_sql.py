"""DuckDB reference queries for the leaderboard plans."""

from manyfit.plans.shared_sql import (
    LABELS_CTE,
    LATEST_PREDICTIONS_CTE,
    VALID_UPLOAD,
    build_auc_subquery,
)

BOARD_SCORES_CTE = f"""{LABELS_CTE}, {LATEST_PREDICTIONS_CTE},
matched AS (
    SELECT submission_id, dataset, board, label, y_predict_proba AS score
    FROM standing JOIN answers USING (dataset, row_no) JOIN submissions USING (submission_id) WHERE split = 'test'
),
aucs AS {build_auc_subquery("matched", "submission_id, dataset, board")},
boards AS (
    SELECT submission_id, board, team, count(auc) AS n_datasets, avg(auc) AS mean_auc,
           CASE WHEN avg(auc) IS NOT NULL
                THEN rank() OVER (PARTITION BY board ORDER BY round(avg(auc), 6) DESC NULLS LAST)::INT END
               AS board_rank,
           coalesce(sum(n_rows), 0)::BIGINT AS n_rows
    FROM (SELECT *, unnest(['public', 'private']) AS board FROM submissions) LEFT JOIN aucs USING (submission_id, board)
    GROUP BY submission_id, board, team
),
public_scores AS (SELECT submission_id, mean_auc AS public_auc FROM boards WHERE board = 'public')"""

_LATEST_SUBMISSION_EXPR = "first(submission_id ORDER BY submitted_at DESC, submission_id DESC) AS submission_id"

LEADERBOARD_JOB = f"WITH {BOARD_SCORES_CTE} SELECT * EXCLUDE (n_rows) FROM boards"

VALIDATE_SUBMISSIONS = f"""
WITH expected AS (SELECT dataset, row_no FROM label_rows WHERE split = 'test'),
uploads AS (SELECT *, CASE WHEN {VALID_UPLOAD} THEN y_predict_proba END AS p FROM submission_scores),
pairs AS (
    SELECT submission_id, unnest((SELECT list(DISTINCT dataset) FROM expected)) AS dataset FROM submissions
    UNION SELECT submission_id, dataset FROM uploads
),
owed AS (SELECT *, true AS is_expected FROM pairs JOIN expected USING (dataset)),
sent AS (
    SELECT submission_id, dataset, row_no, count(*) AS n_sent, count(p) AS n_valid, count(DISTINCT p) AS n_values
    FROM uploads GROUP BY ALL
)
SELECT *, listed AND n_missing = 0 AND n_unexpected = 0 AS accepted
FROM (
    SELECT submission_id, dataset, team IS NOT NULL AS listed, count(is_expected) AS n_expected,
           coalesce(sum(n_sent), 0)::BIGINT AS n_received,
           coalesce(sum(n_sent - n_valid), 0)::BIGINT AS n_invalid,
           count(*) FILTER (is_expected AND coalesce(n_valid, 0) = 0) AS n_missing,
           count(*) FILTER (is_expected IS NULL) AS n_unexpected, count(*) FILTER (n_values > 1) AS n_conflicting
    FROM owed FULL JOIN sent USING (submission_id, dataset, row_no) LEFT JOIN submissions USING (submission_id)
    GROUP BY ALL
)
"""

BOARD_AUC_BY_DATASET = f"""WITH {BOARD_SCORES_CTE}
SELECT submission_id, dataset, whole.n_rows, max(aucs.auc) FILTER (board = 'public') AS public_auc,
       max(aucs.auc) FILTER (board = 'private') AS private_auc, whole.auc AS overall_auc
FROM {build_auc_subquery("matched", "submission_id, dataset")} whole JOIN aucs USING (submission_id, dataset)
GROUP BY ALL
"""

TEAM_RANK_SHIFT = f"""WITH {BOARD_SCORES_CTE},
chosen AS (
    SELECT team, submission_id, public_auc, mean_auc AS private_auc
    FROM submissions JOIN public_scores USING (submission_id) JOIN boards USING (submission_id, team)
    WHERE board = 'private' AND public_auc IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY team ORDER BY round(public_auc, 6) DESC, submitted_at, submission_id) = 1
)
SELECT *, rank() OVER (ORDER BY round(public_auc, 6) DESC)::INT AS public_rank,
       CASE WHEN private_auc IS NOT NULL THEN rank() OVER (ORDER BY round(private_auc, 6) DESC NULLS LAST)::INT END
           AS private_rank,
       public_rank - private_rank AS places_gained
FROM chosen
"""

MODEL_HANDLER_COMPARISON = f"""WITH {BOARD_SCORES_CTE},
latest AS (
    SELECT team, model, num_handler, {_LATEST_SUBMISSION_EXPR}, count(*) AS n FROM submissions
    WHERE model IS NOT NULL AND NOT coalesce(native_categories, false)
      AND (num_handler = 'none' AND cat_handler = 'none' OR num_handler = 'standardize' AND cat_handler = 'onehot')
    GROUP BY team, model, num_handler
)
SELECT team, model, max(public_auc) FILTER (num_handler = 'none') AS auc_unprepared,
       max(public_auc) FILTER (num_handler = 'standardize') AS auc_prepared,
       auc_prepared - auc_unprepared AS delta, sum(n)::INT AS n_submissions
FROM latest JOIN public_scores USING (submission_id) GROUP BY team, model
"""

HANDLER_SWEEP_REPORT = f"""WITH {BOARD_SCORES_CTE},
latest AS (
    SELECT team, num_handler, cat_handler, {_LATEST_SUBMISSION_EXPR} FROM submissions WHERE model = 'stack'
    GROUP BY team, num_handler, cat_handler
),
grid AS (
    SELECT *, unnest(['none', 'minmax', 'onehot']) AS cat_handler
    FROM (SELECT DISTINCT team, unnest(['none', 'standardize', 'minmax']) AS num_handler FROM latest)
)
SELECT *,
       public_auc - max(public_auc) FILTER (num_handler = 'none' AND cat_handler = 'none') OVER (PARTITION BY team)
           AS delta,
       CASE WHEN public_auc IS NOT NULL
            THEN rank() OVER (PARTITION BY team ORDER BY round(public_auc, 6) DESC NULLS LAST)::INT END AS pair_rank
FROM grid LEFT JOIN latest USING (team, num_handler, cat_handler) LEFT JOIN public_scores USING (submission_id)
"""

NATIVE_CATEGORY_DELTA = f"""WITH {BOARD_SCORES_CTE},
latest AS (
    SELECT team, model, num_handler, cat_handler, native_categories, {_LATEST_SUBMISSION_EXPR} FROM submissions
    WHERE model IS NOT NULL AND num_handler IS NOT NULL AND cat_handler IS NOT NULL AND native_categories IS NOT NULL
    GROUP BY team, model, num_handler, cat_handler, native_categories
    QUALIFY count(*) OVER (PARTITION BY team, model, num_handler, cat_handler) = 2
)
SELECT team, model, num_handler, cat_handler, dataset, max(auc) FILTER (native_categories) AS auc_with,
       max(auc) FILTER (NOT native_categories) AS auc_without, auc_with - auc_without AS delta
FROM latest JOIN aucs USING (submission_id) WHERE board = 'public'
GROUP BY team, model, num_handler, cat_handler, dataset
"""
