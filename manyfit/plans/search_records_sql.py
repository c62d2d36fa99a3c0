"""DuckDB reference queries for the hyperparameter search plans."""

from manyfit.plans.shared_sql import LABELS_CTE

_FITS_CTE = """
entries AS (
    SELECT *, candidates[candidate + 1] AS params
    FROM (SELECT *, unnest(range(len(candidates)))::INT AS candidate FROM search_runs)
),
fits AS (
    SELECT search_id, candidate, fold, dataset, params, count(DISTINCT finished_at)::INT AS n_attempts,
           first(score ORDER BY finished_at DESC, score DESC) FILTER (score BETWEEN 0 AND 1) AS standing
    FROM (SELECT *, unnest(range(n_folds))::INT AS fold FROM entries)
    LEFT JOIN search_trials USING (search_id, candidate, fold)
    GROUP BY search_id, candidate, fold, dataset, params
),
means AS (
    SELECT search_id, candidate, count(standing)::INT AS n_scored,
           CASE WHEN n_scored = n_folds THEN avg(standing) END AS mean_score,
           CASE WHEN n_scored = n_folds THEN stddev_pop(standing) END AS std_score
    FROM entries LEFT JOIN fits USING (search_id, candidate) GROUP BY search_id, candidate, n_folds
)"""

EXPAND_SEARCH_GRID = f"""WITH {LABELS_CTE},
sizes AS (SELECT dataset, count(*) AS n FROM answers WHERE split = 'train' GROUP BY dataset),
fits AS (
    SELECT dataset, n, (i // 5)::INT AS candidate, (i % 5)::INT AS fold, n // 5 + (i % 5 < n % 5)::INT AS n_held
    FROM (SELECT *, unnest(range(405)) AS i FROM sizes)
)
SELECT dataset, candidate, fold, (candidate // 27)::DOUBLE AS lambda_l1, (candidate // 9 % 3)::DOUBLE AS lambda_l2,
       [0.01, 0.05, 0.1][candidate // 3 % 3 + 1]::DOUBLE AS learning_rate,
       [15, 30, 50][candidate % 3 + 1] AS num_leaves, n - n_held AS n_fit, n_held
FROM fits
"""

RANK_SEARCH_CANDIDATES = f"""WITH {_FITS_CTE}
SELECT *, CASE WHEN mean_score IS NOT NULL
               THEN rank() OVER (PARTITION BY search_id ORDER BY round(mean_score, 9) DESC NULLS LAST)::INT END
          AS candidate_rank
FROM means
"""

BEST_SEARCH_CANDIDATES = f"""WITH {_FITS_CTE},
winners AS (
    SELECT *, count(*) OVER (PARTITION BY search_id) AS n FROM means WHERE mean_score IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY round(mean_score, 9) DESC, candidate) = 1
)
SELECT search_id, dataset, model, coalesce(n, 0)::INT AS n_complete, candidate AS best_candidate,
       mean_score AS best_score, candidates[candidate + 1] AS best_params
FROM search_runs LEFT JOIN winners USING (search_id)
"""

RESUME_STOPPED_SEARCHES = f"""WITH {_FITS_CTE}
SELECT search_id, candidate, fold, dataset, params,
       CASE WHEN n_attempts > 0 THEN 'failed' ELSE 'not_run' END AS reason, n_attempts
FROM fits WHERE standing IS NULL
"""

EARLY_STOPPING_ROUNDS = """
WITH points AS (
    SELECT DISTINCT *, CASE metric WHEN 'auc' THEN -metric_value ELSE metric_value END AS loss
    FROM boost_rounds WHERE metric IN ('logloss', 'auc') AND isfinite(metric_value)
),
marked AS (
    SELECT *, coalesce(loss < min(loss) OVER earlier, true) AS improves FROM points
    WINDOW earlier AS (
        PARTITION BY dataset, fit_id, metric ORDER BY round_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
),
tracked AS (
    SELECT *, max(round_no) FILTER (improves) OVER so_far AS best_round,
           arg_max(metric_value, round_no) FILTER (improves) OVER so_far AS best_value,
           CASE WHEN round_no - best_round >= CASE metric WHEN 'auc' THEN 50 ELSE 10 END THEN round_no END AS stop_round
    FROM marked WINDOW so_far AS (PARTITION BY dataset, fit_id, metric ORDER BY round_no)
)
SELECT dataset, fit_id, metric, stop_round, best_round, best_value FROM tracked
QUALIFY row_number() OVER (PARTITION BY dataset, fit_id, metric ORDER BY stop_round NULLS LAST, round_no DESC) = 1
"""
