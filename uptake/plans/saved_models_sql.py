"""DuckDB reference queries for the deterministic reports on the saved models."""

from uptake.plans.shared_sql import (
    FEED_RECORDS,
    FLAGGED,
    LABELED,
    PRECISION_RECALL,
    auc,
    for_model,
    outcome_counts,
    scoring_ctes,
)

_LABEL_ROWS = for_model("label_model", LABELED, "label IN (0, 1)")
_FLAG_ROWS = for_model(
    "flag_model", f"(SELECT *, newflag AS label FROM {FLAGGED})", "label IN (0, 1)"
)
_BOTH_JOBS = f"({_LABEL_ROWS} UNION ALL BY NAME {_FLAG_ROWS})"

_STAGED = """staged AS (
    SELECT model_name, round_no, label, sum(node_value) OVER (PARTITION BY row_id ORDER BY round_no) AS margin
    FROM leaves JOIN numbered USING (row_id))"""

SAVED_FLAG_MODEL_REPORT = f"""
{scoring_ctes(for_model("flag_model", FLAGGED))}
SELECT truth_column, {outcome_counts("truth", "margin > 0")}, {PRECISION_RECALL}
FROM (SELECT margin, unnest(['is_fins_face_rec', 'newflag']) AS truth_column,
    unnest([coalesce(is_fins_face_rec, 0), newflag]) AS truth FROM scored)
GROUP BY truth_column"""

SAVED_MODEL_IMPORTANCE = """
SELECT model_name, feature, count(*) AS split_count, avg(gain) AS mean_gain, sum(gain) AS total_gain,
    sum(gain) / nullif(sum(sum(gain)) OVER (PARTITION BY model_name), 0) AS gain_share,
    (row_number() OVER (PARTITION BY model_name ORDER BY sum(gain) DESC, feature))::INTEGER AS gain_rank
FROM (SELECT model_name, unnest(nodes, max_depth := 2) FROM saved_trees)
WHERE left_no >= 0 GROUP BY model_name, feature"""

STAGED_AUC = f"""
{scoring_ctes(_LABEL_ROWS)}, {_STAGED}
SELECT * FROM {auc("staged", "round_no", "margin", "label")}
JOIN (SELECT round_no, avg(ln(1 + exp(margin * (1 - 2 * label)))) AS log_loss FROM staged GROUP BY round_no)
USING (round_no)"""

EARLY_STOPPING_ROUND = f"""
{scoring_ctes(_BOTH_JOBS)}, {_STAGED},
curve AS MATERIALIZED {auc("staged", "model_name, round_no", "margin", "label")},
progress AS (
    SELECT a.model_name, first(b.round_no ORDER BY b.auc DESC, b.round_no) AS best_round,
        a.round_no AS stop_round, max(b.auc) AS best_auc,
        a.round_no < max(a.round_no) OVER (PARTITION BY a.model_name) AS stopped_early
    FROM curve a JOIN curve b ON a.model_name = b.model_name AND b.round_no <= a.round_no
    GROUP BY a.model_name, a.round_no)
SELECT * FROM (SELECT DISTINCT model_name FROM saved_trees) LEFT JOIN (
    SELECT * FROM progress WHERE best_auc IS NOT NULL AND (stop_round - best_round >= 20 OR NOT stopped_early)
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY stop_round) = 1) USING (model_name)"""

DOWNSAMPLING_CORRECTION = f"""
{scoring_ctes(_BOTH_JOBS)}
SELECT model_name, count(*) AS n_rows, avg(label) AS observed_rate, avg(probability) AS mean_raw,
    avg(1 / (1 + exp(-corrected))) AS mean_corrected, avg(ln(1 + exp(margin * (1 - 2 * label)))) AS log_loss_raw,
    avg(ln(1 + exp(corrected * (1 - 2 * label)))) AS log_loss_corrected
FROM (SELECT *, margin + if(model_name = 'label_model', ln(0.3), -ln(0.02)) AS corrected FROM scored)
GROUP BY model_name"""

SCORE_REASONS = f"""
{scoring_ctes(for_model("label_model", FEED_RECORDS))},
credits AS (
    SELECT feed_id, parent.feature, sum(child.node_value - parent.node_value) AS contribution
    FROM walk JOIN tree_nodes child USING (model_name, round_no, node_no)
    JOIN tree_nodes parent ON parent.model_name = walk.model_name AND parent.round_no = walk.round_no
        AND parent.node_no = walk.parent_no
    JOIN numbered USING (row_id)
    GROUP BY feed_id, parent.feature HAVING contribution <> 0)
SELECT feed_id,
    (row_number() OVER (PARTITION BY feed_id ORDER BY abs(contribution) DESC, feature))::INTEGER AS reason_rank,
    feature, contribution
FROM credits QUALIFY reason_rank <= 3"""

_VARIANTS = " UNION ALL ".join(
    f"""SELECT * REPLACE (grid_value AS {feature}), '{feature}' AS varied
    FROM (SELECT *, unnest(generate_series(0, {max_value}, {step}))::DOUBLE AS grid_value FROM {LABELED})"""
    for feature, max_value, step in (
        ("usr_star_cd", 7, 1),
        ("term_use_dur", 60, 6),
        ("cm_arpu", 300, 25),
    )
)

PARTIAL_DEPENDENCE = f"""
{scoring_ctes(for_model("label_model", f"({_VARIANTS})"))}
SELECT varied AS feature, grid_value, avg(probability) AS mean_probability,
    count(*) FILTER (margin > 0) AS n_predicted_1
FROM scored GROUP BY ALL"""
