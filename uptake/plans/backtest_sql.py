"""DuckDB reference query for the backtest."""

from uptake.plans.shared_sql import (
    FEED_RECORDS,
    LABELED_SCORES,
    for_model,
    scoring_ctes,
)

SAVED_MODEL_BACKTEST = f"""
{scoring_ctes(for_model("label_model", FEED_RECORDS))},
requests AS (SELECT * FROM {LABELED_SCORES} WHERE model_name = 'champion'
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY score_id DESC) = 1)
SELECT r.request_id, r.mbl_no, r.scored_at, r.label, r.probability AS logged_probability,
    s.feed_id, s.probability AS replay_probability
FROM requests r LEFT JOIN scored s
    ON s.mbl_no = r.mbl_no AND s.snapshot_at <= r.scored_at AND s.loaded_at <= r.scored_at
QUALIFY row_number() OVER (PARTITION BY r.request_id ORDER BY s.snapshot_at DESC, s.feed_id DESC) = 1"""
