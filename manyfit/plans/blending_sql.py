"""DuckDB reference queries for the voting plans."""

from manyfit.plans.shared_sql import (
    LABELS_CTE,
    SCORES_CTE,
    VALID_SCORE,
    build_auc_subquery,
)

_SCORE_PAIRS_CTE = f"""{SCORES_CTE},
pairs AS (
    SELECT dataset, split, label, a.score AS depthwise, b.score AS oblivious
    FROM graded a JOIN scores b USING (dataset, split, row_no)
    WHERE a.model = 'depthwise' AND b.model = 'symmetric'
)"""

SOFT_VOTE_SCORES = f"""
SELECT dataset, split, row_no, (count(*) FILTER ({VALID_SCORE}))::INT AS n_members,
       CASE WHEN n_members = 2 THEN sum(score) / 2 END AS y_predict_proba
FROM (SELECT DISTINCT * FROM member_scores)
WHERE model IN ('depthwise', 'symmetric') AND split IN ('train', 'test')
GROUP BY dataset, split, row_no
"""

META_FEATURE_TABLE = f"""WITH {LABELS_CTE},
wide AS (
    SELECT dataset, split, row_no,
           max(p) FILTER (model = 'net') AS p_net, max(p) FILTER (model = 'depthwise') AS p_depthwise,
           max(p) FILTER (model = 'leafwise') AS p_leafwise, max(p) FILTER (model = 'symmetric') AS p_symmetric,
           count(DISTINCT model) FILTER (p IS NOT NULL) = 4 AS complete
    FROM (SELECT *, CASE WHEN {VALID_SCORE} THEN score END AS p FROM member_scores)
    WHERE model IN ('net', 'depthwise', 'leafwise', 'symmetric') AND split IN ('train', 'test')
    GROUP BY dataset, split, row_no
)
SELECT wide.*, CASE WHEN split = 'train' THEN label END AS label
FROM wide LEFT JOIN answers USING (dataset, split, row_no)
"""

VOTE_WEIGHT_SEARCH = f"""WITH {_SCORE_PAIRS_CTE},
votes AS (
    SELECT *, round((tenths * depthwise + (10 - tenths) * oblivious) / 10, 9) AS score
    FROM (SELECT *, unnest(range(11))::INT AS tenths FROM pairs WHERE split = 'train')
)
SELECT dataset, tenths, auc,
       auc IS NOT NULL AND row_number() OVER (PARTITION BY dataset ORDER BY round(auc, 9) DESC, tenths) = 1 AS is_best
FROM {build_auc_subquery("votes", "dataset, tenths")}
"""

VOTE_VERSUS_MEMBERS = f"""WITH {_SCORE_PAIRS_CTE},
sources AS (
    SELECT dataset, label, unnest([0, 1, 2]) AS source,
           unnest([depthwise, oblivious, round((depthwise + oblivious) / 2, 9)]) AS score
    FROM pairs WHERE split = 'test'
)
SELECT dataset, n_rows, max(auc) FILTER (source = 0) AS auc_depthwise, max(auc) FILTER (source = 1) AS auc_symmetric,
       max(auc) FILTER (source = 2) AS auc_vote, auc_vote - greatest(auc_depthwise, auc_symmetric) AS gain
FROM {build_auc_subquery("sources", "dataset, source")} GROUP BY dataset, n_rows
"""
