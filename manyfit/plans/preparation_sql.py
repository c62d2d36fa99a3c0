"""DuckDB reference queries for the preprocessing plans."""

from manyfit.plans.shared_sql import KINDS_CTE, LABELS_CTE, build_ordered_folds_subquery

_FEATURE_WINDOW = "WINDOW w AS (PARTITION BY dataset, col_no)"

_VOCABULARY_CTE = f"""{KINDS_CTE},
vocabulary AS (
    SELECT dataset, col_no, txt AS category,
           (row_number() OVER (PARTITION BY dataset, col_no ORDER BY txt) - 1)::INT AS category_no,
           (row_number() OVER (PARTITION BY dataset ORDER BY col_no, txt) - 1)::INT AS slot,
           feature || '_' || txt AS output_name, count(*) AS n_rows
    FROM typed WHERE kind = 'categorical' AND split = 'train' AND txt IS NOT NULL
    GROUP BY dataset, col_no, feature, txt
),
modes AS (
    SELECT dataset, col_no, first(category ORDER BY n_rows DESC, category) AS fill_text, count(*)::INT AS arity
    FROM vocabulary GROUP BY ALL
),
coded AS (
    FROM (SELECT *, coalesce(txt, fill_text) AS category FROM cells JOIN modes USING (dataset, col_no))
    LEFT JOIN vocabulary USING (dataset, col_no, category)
)"""


def _build_scaling_cte(impute_agg: str) -> str:
    return f"""
filled_numbers AS (
    SELECT *, {impute_agg}(train_x) OVER w AS fill_number, coalesce(x, fill_number) AS filled,
           CASE WHEN split = 'train' THEN filled END AS seen
    FROM typed WHERE kind = 'numeric' {_FEATURE_WINDOW}
),
scaled_numbers AS (
    SELECT *, favg(seen) OVER w AS centre,
           CASE WHEN min(seen) OVER w = max(seen) OVER w THEN 1 ELSE stddev_pop(seen) OVER w END AS divisor,
           (filled - centre) / divisor AS scaled
    FROM filled_numbers {_FEATURE_WINDOW}
)"""


IMPUTE_MEAN = f"""WITH {KINDS_CTE}, {_build_scaling_cte("favg")}
SELECT dataset, split, row_no, col_no, filled, x IS NULL AS was_missing FROM filled_numbers
"""

IMPUTE_MEDIAN = f"""WITH {KINDS_CTE}, {_build_scaling_cte("median")}
SELECT dataset, split, row_no, col_no, filled, x IS NULL AS was_missing FROM filled_numbers
"""

IMPUTE_MODE = f"""WITH {_VOCABULARY_CTE}
SELECT dataset, split, row_no, col_no, category AS filled, txt IS NULL AS was_missing FROM coded
"""

STANDARDIZE_NUMERIC = f"""WITH {KINDS_CTE}, {_build_scaling_cte("favg")}
SELECT dataset, split, row_no, col_no, scaled FROM scaled_numbers
"""

MINMAX_NUMERIC = f"""WITH {KINDS_CTE}
SELECT dataset, split, row_no, col_no,
       coalesce((x - min(train_x) OVER w) / nullif(max(train_x) OVER w - min(train_x) OVER w, 0), x - x) AS scaled
FROM typed WHERE kind = 'numeric' {_FEATURE_WINDOW}
"""

ONEHOT_VOCABULARY = f"WITH {_VOCABULARY_CTE} FROM vocabulary"

ONEHOT_ENCODE = f"""WITH {_VOCABULARY_CTE}
SELECT dataset, split, row_no, coalesce(sum(arity), 0)::INT AS n_slots,
       coalesce(list(slot ORDER BY slot) FILTER (slot IS NOT NULL), []) AS hot_slots,
       (count(col_no) - count(slot))::INT AS n_unseen
FROM records LEFT JOIN coded USING (dataset, split, row_no)
GROUP BY dataset, split, row_no
"""

INDEX_CATEGORIES = f"""WITH {_VOCABULARY_CTE},
inputs AS (
    SELECT dataset, col_no, (row_number() OVER (PARTITION BY dataset ORDER BY kind DESC, col_no) - 1)::INT AS input_no
    FROM kinds WHERE kind IN ('numeric', 'categorical')
)
SELECT dataset, split, row_no, col_no, input_no, coalesce(category_no, arity) AS category_no, arity
FROM coded JOIN inputs USING (dataset, col_no)
"""

ASSEMBLE_FEATURE_VECTORS = f"""WITH {_VOCABULARY_CTE}, {_build_scaling_cte("median")},
offsets AS (SELECT dataset, count(*) FILTER (kind = 'numeric') AS n_numeric FROM kinds GROUP BY dataset),
pieces AS (
    SELECT dataset, split, row_no, 1 AS width, dense_rank() OVER (PARTITION BY dataset ORDER BY col_no) - 1 AS slot,
           scaled AS entry
    FROM scaled_numbers
    UNION ALL
    SELECT dataset, split, row_no, arity, n_numeric + slot, 1 FROM coded JOIN offsets USING (dataset)
)
SELECT dataset, split, row_no, coalesce(sum(width), 0)::INT AS n_slots,
       coalesce(list(slot::INT ORDER BY slot) FILTER (slot IS NOT NULL), []) AS slots,
       coalesce(list(entry ORDER BY slot) FILTER (slot IS NOT NULL), []) AS entries
FROM records LEFT JOIN pieces USING (dataset, split, row_no)
GROUP BY dataset, split, row_no
"""

FIT_PREPROCESSOR = f"""WITH {_VOCABULARY_CTE}, {_build_scaling_cte("median")}
SELECT *, (sum(n_slots) OVER (PARTITION BY dataset ORDER BY kind DESC, col_no) - n_slots)::INT AS first_slot
FROM (
    SELECT DISTINCT dataset, col_no, kind, fill_number, centre, divisor, NULL::VARCHAR AS fill_text, 1 AS n_slots
    FROM scaled_numbers
    UNION ALL
    SELECT dataset, col_no, 'categorical', NULL, NULL, NULL, fill_text, arity FROM modes
)
"""

FIT_SCOPE_GAP = f"""WITH {KINDS_CTE},
ranges AS (
    SELECT *, min(train_x) OVER w AS train_min, max(train_x) OVER w AS train_max,
           min(x) FILTER (split = 'test') OVER w AS test_min, max(x) FILTER (split = 'test') OVER w AS test_max
    FROM typed WHERE kind = 'numeric' {_FEATURE_WINDOW}
),
gaps AS (
    SELECT *, abs(coalesce((x - train_min) / nullif(train_max - train_min, 0), 0)
                  - coalesce((x - test_min) / nullif(test_max - test_min, 0), 0)) AS gap
    FROM ranges WHERE split = 'test' AND x IS NOT NULL
)
SELECT dataset, col_no, train_min, train_max, test_min, test_max, avg(gap) AS mean_gap, max(gap) AS max_gap,
       count(*) FILTER (x < train_min OR x > train_max) AS n_outside
FROM gaps GROUP BY ALL
"""

FOLD_FIT_STATISTICS = f"""WITH {KINDS_CTE}, {LABELS_CTE},
wanted AS (SELECT dataset, col_no, unnest([0, 1, 2, 3, 4]) AS fold FROM kinds WHERE kind = 'numeric'),
numbers AS (FROM cells JOIN {build_ordered_folds_subquery(5)} USING (dataset, row_no) WHERE split = 'train')
SELECT w.*, count(x) AS n_values, favg(x) AS fit_mean, median(x) AS fit_median, stddev_pop(x) AS fit_std
FROM wanted w LEFT JOIN numbers n ON n.dataset = w.dataset AND n.col_no = w.col_no AND n.fold <> w.fold
GROUP BY ALL
"""
