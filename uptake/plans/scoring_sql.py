"""DuckDB reference queries for the batch scoring jobs."""

from uptake.plans.shared_sql import (
    FEED,
    FEED_RECORDS,
    LABELED,
    bucket,
    for_model,
    scoring_ctes,
)

_CURRENT_SNAPSHOTS = f"""(
    SELECT *, min(loaded_at) OVER (PARTITION BY mbl_no) AS first_loaded_at FROM {FEED} WHERE mbl_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY mbl_no ORDER BY snapshot_at DESC, feed_id DESC) = 1)"""

_FEED_FOR_EVERY_MODEL = f"""(
    SELECT *, unnest((SELECT list(DISTINCT model_name) FROM saved_trees)) AS model_name FROM {FEED})"""

SCORED_ROWS_EXPORT = f"""
{scoring_ctes(_FEED_FOR_EVERY_MODEL)}
SELECT feed_id, mbl_no, model_name, margin, probability, (margin > 0)::DOUBLE AS prediction FROM scored"""

SUBMISSION_EXTRACT = f"""
{scoring_ctes(for_model("label_model", LABELED, f"{bucket('888888')} >= 800000"))}
SELECT mbl_no, 1 - probability AS probability_0, probability AS probability_1 FROM scored"""

TOP_PROSPECTS_PER_CITY = f"""
{scoring_ctes(for_model("label_model", _CURRENT_SNAPSHOTS, "city_cd IS NOT NULL"))}
SELECT city_cd, (row_number() OVER (PARTITION BY city_cd ORDER BY margin DESC, mbl_no))::INTEGER AS city_rank,
    mbl_no, probability
FROM scored QUALIFY city_rank <= 20"""

SUBSCRIBER_SCORE_RANKING = f"""
{scoring_ctes(for_model("label_model", LABELED))}
SELECT mbl_no, probability, row_number() OVER (ORDER BY margin DESC, mbl_no) AS score_rank,
    (100 * (score_rank - 1) // count(*) OVER () + 1)::INTEGER AS top_percent
FROM scored"""

CURRENT_SCORE_UPSERT = f"""
{scoring_ctes(for_model("label_model", _CURRENT_SNAPSHOTS))}
SELECT mbl_no, feed_id, snapshot_at, probability, first_loaded_at FROM scored"""

MONTHLY_SCORE_BACKFILL = f"""
{scoring_ctes(for_model("flag_model", FEED_RECORDS))}
SELECT date_trunc('month', snapshot_at)::DATE AS month_start, count(*) AS n_records,
    count(DISTINCT mbl_no) AS n_subscribers, count(*) FILTER (margin <= 0) AS n_predicted_0,
    avg(probability) AS mean_probability
FROM scored GROUP BY ALL"""
