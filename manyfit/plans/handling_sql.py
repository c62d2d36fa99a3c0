"""DuckDB reference queries for the handler plans."""

from manyfit.plans.shared_sql import FIRST_ROW_KINDS_CTE

_COLUMN_LAYOUT_CTE = f"""{FIRST_ROW_KINDS_CTE},
outputs AS (
    SELECT dataset, feature AS output_name, col_no, NULL::VARCHAR AS category, true AS in_train, true AS in_test
    FROM first_kinds WHERE kind = 'numeric'
    UNION ALL
    SELECT dataset, feature || '_' || coalesce(txt, 'nan'), col_no, coalesce(txt, 'nan'),
           bool_or(split = 'train'), bool_or(split = 'test')
    FROM cells JOIN first_kinds USING (dataset, col_no, feature) WHERE kind = 'categorical' GROUP BY ALL
),
layout AS (
    SELECT dataset, (row_number() OVER (PARTITION BY dataset ORDER BY output_name, col_no) - 1)::INT AS slot,
           * EXCLUDE (dataset)
    FROM outputs
)"""


def _build_split_scaling_cte(value_expr: str, feature_filter: str) -> str:
    return f"""
scaled AS (
    SELECT dataset, split, row_no, col_no, v,
           CASE WHEN min(v) OVER w = max(v) OVER w THEN 0 ELSE (filled - mean) / stddev_pop(filled) OVER w END
               AS standardized,
           coalesce((v - min(v) OVER w) / nullif(max(v) OVER w - min(v) OVER w, 0), v - v) AS minmax
    FROM (
        SELECT *, favg(v) OVER (PARTITION BY dataset, split, col_no) AS mean, coalesce(v, mean) AS filled
        FROM (SELECT *, {value_expr} AS v FROM cells JOIN first_kinds USING (dataset, col_no, feature) WHERE {feature_filter})
    )
    WINDOW w AS (PARTITION BY dataset, split, col_no)
)"""


_SCALED_NUMERIC_CTE = _build_split_scaling_cte("x", "kind = 'numeric'")
_SCALED_CODES_CTE = _build_split_scaling_cte(
    "CASE WHEN isfinite(try_cast(x AS FLOAT)) THEN try_cast(x AS FLOAT)::DOUBLE END",
    "is_coded",
)

NUMERIC_HANDLERS_PER_SPLIT = f"""WITH {FIRST_ROW_KINDS_CTE}, {_SCALED_NUMERIC_CTE}
SELECT dataset, split, row_no, col_no, v AS unscaled, standardized, minmax FROM scaled
"""

SCALE_CODED_CATEGORIES = f"""WITH {FIRST_ROW_KINDS_CTE}, {_SCALED_CODES_CTE}
SELECT dataset, split, row_no, col_no, v::FLOAT AS code, minmax, standardized FROM scaled
"""

ALIGN_ONEHOT_COLUMNS = f"WITH {_COLUMN_LAYOUT_CTE} FROM layout"

PREPROCESS_ALL_DATASETS = f"""WITH {_COLUMN_LAYOUT_CTE}, {_SCALED_NUMERIC_CTE},
pieces AS (
    SELECT dataset, split, row_no, slot, coalesce(standardized, 0) AS entry
    FROM scaled JOIN layout USING (dataset, col_no)
    UNION ALL
    SELECT dataset, split, row_no, slot, 1
    FROM (SELECT *, coalesce(txt, 'nan') AS category FROM cells) JOIN layout USING (dataset, col_no, category)
),
widths AS (SELECT dataset, count(*) AS width FROM layout GROUP BY dataset)
SELECT dataset, split, row_no, coalesce(max(width), 0)::INT AS n_slots,
       coalesce(list(slot ORDER BY slot) FILTER (slot IS NOT NULL), []) AS slots,
       coalesce(list(entry ORDER BY slot) FILTER (slot IS NOT NULL), []) AS entries
FROM records LEFT JOIN pieces USING (dataset, split, row_no) LEFT JOIN widths USING (dataset)
GROUP BY dataset, split, row_no
"""
