"""DuckDB reference query for the deterministic splitting plan."""

from manyfit.plans.shared_sql import LABELS_CTE, build_ordered_folds_subquery

ORDERED_STRATIFIED_FOLDS = f"""WITH {LABELS_CTE}
SELECT dataset, row_no, label, three.fold AS fold_of_3, five.fold AS fold_of_5
FROM {build_ordered_folds_subquery(3)} three JOIN {build_ordered_folds_subquery(5)} five USING (dataset, row_no, label)
"""
