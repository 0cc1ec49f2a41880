"""DuckDB reference queries for the results of the score log streaming jobs."""

from uptake.plans.shared_sql import PRECISION_RECALL, VALID_SCORES, outcome_counts

_ENTRIES = f"(SELECT DISTINCT * FROM {VALID_SCORES})"

DAILY_CONFUSION = f"""
SELECT model_name, scored_at::DATE AS score_day, {outcome_counts("label", "probability > 0.5")}, {PRECISION_RECALL}
FROM {_ENTRIES} WHERE label IN (0, 1) GROUP BY model_name, score_day"""

PROSPECT_STATE = f"""
SELECT model_name, mbl_no, score_id, scored_at, probability, lag(probability) OVER in_order AS previous_probability,
    probability > 0.5 AND coalesce(previous_probability <= 0.5, true) AS became_prospect
FROM {_ENTRIES} WHERE mbl_no IS NOT NULL
WINDOW in_order AS (PARTITION BY model_name, mbl_no ORDER BY scored_at, score_id)
QUALIFY lead(score_id) OVER in_order IS NULL"""

MODEL_DISAGREEMENT = f"""
SELECT request_id, a.score_id AS champion_score_id, b.score_id AS challenger_score_id,
    a.probability AS champion_probability, b.probability AS challenger_probability
FROM {_ENTRIES} a JOIN {_ENTRIES} b USING (request_id)
WHERE a.model_name = 'champion' AND b.model_name = 'challenger' AND (a.probability > 0.5) <> (b.probability > 0.5)
    AND abs(epoch_us(a.logged_at) - epoch_us(b.logged_at)) <= 86400000000"""
