"""DuckDB reference queries for the evaluation plans."""

from manyfit.plans.shared_sql import (
    SCORES_CTE,
    build_auc_subquery,
    build_ordered_folds_subquery,
)

_AUCS_CTE = f"""{SCORES_CTE},
aucs AS {build_auc_subquery("graded", "dataset, model, split")}"""

VALIDATION_AUC = f"""WITH {_AUCS_CTE}
SELECT dataset, model, n_positive, n_negative, auc FROM aucs WHERE split = 'train'
"""

HARD_LABEL_AUC = f"""WITH {SCORES_CTE}
SELECT dataset, model,
       count(*) FILTER (score > 0.5 AND label = 1) AS tp, count(*) FILTER (score > 0.5 AND label = 0) AS fp,
       count(*) FILTER (score <= 0.5 AND label = 0) AS tn, count(*) FILTER (score <= 0.5 AND label = 1) AS fn,
       (tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2 AS hard_auc
FROM graded WHERE split = 'train' GROUP BY dataset, model
"""

VALIDATION_LOG_LOSS = f"""WITH {SCORES_CTE}
SELECT dataset, model, count(*) AS n_rows, count(*) FILTER (q < 1e-15) AS n_clipped,
       avg(-ln(greatest(q, 1e-15))) AS log_loss
FROM (SELECT *, CASE WHEN label = 1 THEN score ELSE 1 - score END AS q FROM graded WHERE split = 'train')
GROUP BY dataset, model
"""

MACRO_AVERAGE_AUC = f"""WITH {_AUCS_CTE}
SELECT model, count(auc) AS n_datasets, avg(auc) AS mean_auc,
       first(dataset ORDER BY round(auc, 9), dataset) FILTER (auc IS NOT NULL) AS worst_dataset,
       first(auc ORDER BY round(auc, 9), dataset) FILTER (auc IS NOT NULL) AS worst_auc
FROM aucs WHERE split = 'train' GROUP BY model
"""

CROSS_VALIDATED_AUC = f"""WITH {SCORES_CTE},
in_folds AS (FROM scores JOIN {build_ordered_folds_subquery(5)} USING (dataset, row_no) WHERE split = 'train')
SELECT dataset, model, fold, n_rows, auc, avg(auc) OVER (PARTITION BY dataset, model) AS cv_auc
FROM {build_auc_subquery("in_folds", "dataset, model, fold")}
"""

BEST_MODEL_PER_DATASET = f"""WITH {_AUCS_CTE},
chosen AS (
    SELECT dataset, model, auc AS validation_auc FROM aucs WHERE split = 'train' AND auc IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY round(auc, 9) DESC, model) = 1
),
tested AS (SELECT dataset, model, auc AS test_auc FROM aucs WHERE split = 'test')
FROM chosen
LEFT JOIN tested USING (dataset, model)
LEFT JOIN (SELECT dataset, max(test_auc) AS best_test_auc FROM tested GROUP BY dataset) USING (dataset)
"""
