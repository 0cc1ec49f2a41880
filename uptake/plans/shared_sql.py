"""SQL fragments shared by the DuckDB reference queries in the ``*_sql`` modules.

The reference queries define each job's expected output and are written for clarity rather than scale. The tests
compare the Spark results against them. Each input table must be registered as a view of the same name.
"""

from __future__ import annotations

from collections.abc import Sequence

from uptake.plans.presets import FLAG_JOB, LABEL_JOB
from uptake.sources.schemas import MODEL_COLUMNS

LABEL_FEATURES = [name for name in MODEL_COLUMNS if name not in LABEL_JOB.table.dropped]
FLAG_FEATURES = [name for name in MODEL_COLUMNS if name not in FLAG_JOB.table.dropped]

BRAND = """CASE WHEN term_brand IS NULL THEN '未知品牌'
    WHEN term_brand IN (SELECT brand_name FROM kept_brands) THEN term_brand ELSE '小品牌' END"""
CLASS = "CASE WHEN regexp_full_match(label, ' *[+-]?[0-9]+ *') THEN try_cast(trim(label) AS INTEGER) END"
NEWFLAG = "CASE WHEN flag > 0 THEN 0 WHEN flag = 0 THEN 1 END"

LABELED = f"(SELECT * REPLACE ({CLASS} AS label), {BRAND} AS brand FROM vip_labeled)"
FLAGGED = f"(SELECT *, {NEWFLAG} AS newflag, {BRAND} AS brand FROM vip_flagged)"
FEED = f"(SELECT *, {BRAND} AS brand FROM subscriber_feed)"
FEED_RECORDS = (
    f"(SELECT * FROM {FEED} QUALIFY row_number() OVER (PARTITION BY feed_id) = 1)"
)
VALID_SCORES = "(SELECT * FROM score_log WHERE probability BETWEEN 0 AND 1 AND NOT isnan(probability))"
LABELED_SCORES = f"(SELECT * FROM {VALID_SCORES} WHERE label IN (0, 1))"

PRECISION_RECALL = "tp / nullif(tp + fp, 0) AS precision_value, tp / nullif(tp + fn, 0) AS recall_value"


def bucket(salt: str) -> str:
    return f"(('0x' || substr(md5('{salt}|' || mbl_no), 1, 8))::BIGINT % 1000000)"


def zero_filled(expr: str) -> str:
    return f"(CASE WHEN {expr} IS NULL OR isnan({expr}::DOUBLE) THEN 0e0 ELSE {expr} + 0e0 END)"


def unpivot_features(source: str, columns: Sequence[str], id_columns: str = "") -> str:
    """Unpivot to long format: `id_columns`, ``feature``, 0-based index ``place``, ``raw`` and zero-filled ``val``."""
    values = ", ".join(f"{name}::DOUBLE" for name in columns)
    return f"""(SELECT *, {zero_filled("raw")} AS val FROM (
        SELECT unnest({list(columns)}) AS feature, unnest(range({len(columns)})) AS place,
            unnest([{values}]) AS raw, {id_columns}
        FROM {source}))"""


def outcome_counts(label: str, predicted_positive: str) -> str:
    return f"""count(*) FILTER ({label} = 1 AND {predicted_positive}) AS tp,
        count(*) FILTER ({label} = 0 AND {predicted_positive}) AS fp,
        count(*) FILTER ({label} = 0 AND NOT {predicted_positive}) AS tn,
        count(*) FILTER ({label} = 1 AND NOT {predicted_positive}) AS fn"""


def auc(source: str, group_by: str, score: str, label: str) -> str:
    """Build a subquery that computes ``auc`` per group with the rank-sum formula, over rows labeled 0 or 1."""
    return f"""(SELECT {group_by},
            (sum(mid_rank * y) - sum(y) * (sum(y) + 1) / 2) / nullif(sum(y) * sum(1 - y), 0) AS auc
        FROM (SELECT {group_by}, {label} AS y, rank() OVER (PARTITION BY {group_by} ORDER BY {score})
                + (count(*) OVER (PARTITION BY {group_by}, {score}) - 1) / 2 AS mid_rank
            FROM {source} WHERE {label} IN (0, 1))
        GROUP BY {group_by})"""


def scoring_ctes(source: str) -> str:
    """Build the CTEs that score each row of `source` by traversing the saved trees for its ``model_name``.

    ``walk`` contains every node that a row visits, ``leaves`` the leaves it reaches, and ``scored`` the input
    rows with ``row_id``, ``margin`` and ``probability`` added.
    """
    return f"""WITH RECURSIVE
    numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_id, * FROM {source}),
    row_values AS MATERIALIZED (SELECT row_id, feature, val FROM {unpivot_features("numbered", MODEL_COLUMNS, "row_id")}
        WHERE val <> 0),
    tree_nodes AS MATERIALIZED (SELECT model_name, round_no, unnest(nodes, max_depth := 2) FROM saved_trees),
    walk AS (
        SELECT row_id, brand, model_name, round_no, 0 AS node_no, -1 AS parent_no
        FROM numbered JOIN saved_trees USING (model_name)
        UNION ALL
        SELECT w.row_id, w.brand, w.model_name, w.round_no,
            CASE WHEN if(n.feature = 'brand', list_contains(n.left_brands, w.brand),
                coalesce(v.val, 0) < n.threshold) THEN n.left_no ELSE n.right_no END, w.node_no
        FROM walk w JOIN tree_nodes n USING (model_name, round_no, node_no)
        LEFT JOIN row_values v ON v.row_id = w.row_id AND v.feature = n.feature
        WHERE n.left_no >= 0),
    leaves AS (SELECT row_id, round_no, node_value
        FROM walk JOIN tree_nodes USING (model_name, round_no, node_no) WHERE left_no < 0),
    scored AS (SELECT *, 1 / (1 + exp(-margin)) AS probability
        FROM numbered JOIN (SELECT row_id, sum(node_value) AS margin FROM leaves GROUP BY row_id) USING (row_id))"""


def for_model(model_name: str, source: str, condition: str = "true") -> str:
    """Build the input for `scoring_ctes`: filter `source` by `condition` and tag each row with `model_name`."""
    return f"(SELECT '{model_name}' AS model_name, * FROM {source} WHERE {condition})"
