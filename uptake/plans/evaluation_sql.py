"""DuckDB reference queries for the exact reports on the score log."""

from uptake.plans.shared_sql import (
    LABELED_SCORES,
    LABELED,
    PRECISION_RECALL,
    VALID_SCORES,
    auc,
    outcome_counts,
)

_OUTCOMES = outcome_counts("label", "probability > 0.5")
_MODELS = "(SELECT DISTINCT model_name FROM score_log)"
_BAND = "least(floor(10 * probability), 9)::INTEGER"

_THRESHOLD_COUNTS = f"""(
    SELECT model_name, probability AS threshold, label,
        (sum(label) OVER higher)::BIGINT AS tp, (sum(1 - label) OVER higher)::BIGINT AS fp,
        (sum(label) OVER own)::BIGINT AS ones, (sum(1 - label) OVER own)::BIGINT AS zeros
    FROM {LABELED_SCORES}
    WINDOW own AS (PARTITION BY model_name), higher AS (PARTITION BY model_name ORDER BY probability DESC))"""

CONFUSION_MATRIX = f"""
SELECT model_name, label, nullif(count(*) FILTER (probability <= 0.5), 0) AS pred_0,
    nullif(count(*) FILTER (probability > 0.5), 0) AS pred_1
FROM {VALID_SCORES} GROUP BY model_name, label"""

PRECISION_AND_RECALL = f"""
SELECT model_name, {_OUTCOMES}, {PRECISION_RECALL}
FROM {_MODELS} LEFT JOIN {LABELED_SCORES} USING (model_name) GROUP BY model_name"""

AUC_BY_MODEL = f"""
SELECT model_name, count(*) FILTER (label = 1) AS n_class_1, count(*) FILTER (label = 0) AS n_class_0,
    max(auc) AS auc, avg(tp / (tp + fp)) FILTER (label = 1) AS average_precision
FROM {_MODELS} LEFT JOIN {_THRESHOLD_COUNTS} USING (model_name)
LEFT JOIN {auc(LABELED_SCORES, "model_name", "probability", "label")} USING (model_name)
GROUP BY model_name"""

ROC_PR_CURVE = f"""
SELECT DISTINCT model_name, threshold, tp, fp, tp / nullif(ones, 0) AS recall_value,
    fp / nullif(zeros, 0) AS false_positive_rate, tp / (tp + fp) AS precision_value
FROM {_THRESHOLD_COUNTS}"""

BEST_THRESHOLD = f"""
SELECT model_name, criterion, threshold,
    if(criterion = 'f1', 2 * tp / (tp + fp + ones), (tp * zeros - fp * ones) / (ones * zeros)) AS merit,
    tp, fp, ones - tp AS fn
FROM (SELECT *, unnest(['f1', 'separation']) AS criterion FROM {_THRESHOLD_COUNTS} WHERE ones > 0 AND zeros > 0)
QUALIFY row_number() OVER (PARTITION BY model_name, criterion ORDER BY merit DESC, threshold DESC) = 1"""

DECILE_LIFT = f"""
SELECT *, n_class_1 / n_rows / nullif(sum(n_class_1) OVER own / sum(n_rows) OVER own, 0) AS lift,
    sum(n_class_1) OVER (PARTITION BY model_name ORDER BY decile) / nullif(sum(n_class_1) OVER own, 0) AS captured
FROM (SELECT model_name, (10 * (r - 1) // n + 1)::INTEGER AS decile, count(*) AS n_rows,
        sum(label)::BIGINT AS n_class_1, min(probability) AS min_probability
    FROM (SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY probability DESC, score_id) AS r,
        count(*) OVER (PARTITION BY model_name) AS n FROM {LABELED_SCORES})
    GROUP BY ALL)
WINDOW own AS (PARTITION BY model_name)"""

CALIBRATION_TABLE = f"""
SELECT model_name, {_BAND} AS band, count(*) AS n_rows, avg(probability) AS mean_probability,
    avg(label) AS observed_rate, avg((probability - label) ** 2) AS brier
FROM {LABELED_SCORES} GROUP BY ALL"""

CITY_MODEL_QUALITY = f"""
SELECT c.model_name, c.city_cd, n_rows, auc, {PRECISION_RECALL}
FROM (SELECT model_name, city_cd, count(*) AS n_rows, {_OUTCOMES} FROM {LABELED_SCORES} GROUP BY ALL) c
JOIN {auc(LABELED_SCORES, "model_name, city_cd", "probability", "label")} a
    ON a.model_name = c.model_name AND a.city_cd IS NOT DISTINCT FROM c.city_cd"""

ROLLING_AUC = f"""
WITH pooled AS (
    SELECT model_name, end_day, probability, label
    FROM (SELECT DISTINCT model_name, scored_at::DATE AS end_day FROM {LABELED_SCORES})
    JOIN {LABELED_SCORES} USING (model_name) WHERE scored_at::DATE BETWEEN end_day - 6 AND end_day)
SELECT * FROM (SELECT model_name, end_day, count(*) AS n_rows FROM pooled GROUP BY ALL)
JOIN {auc("pooled", "model_name, end_day", "probability", "label")} USING (model_name, end_day)"""

SCORE_DRIFT = f"""
WITH bands AS (SELECT model_name, date_trunc('month', scored_at)::DATE AS month_start, {_BAND} AS band,
    count(*) AS n FROM {VALID_SCORES} GROUP BY ALL),
months AS (SELECT model_name, month_start, sum(n)::BIGINT AS n_rows FROM bands GROUP BY ALL),
shares AS (SELECT *, (coalesce(n, 0) + 5e-1) / (n_rows + 5) AS a
    FROM (SELECT *, unnest(range(10)) AS band FROM months) LEFT JOIN bands USING (model_name, month_start, band))
SELECT model_name, month_start, n_rows, sum((a - b) * ln(a / b)) AS psi
FROM (SELECT *, first_value(a) OVER (PARTITION BY model_name, band ORDER BY month_start) AS b FROM shares)
GROUP BY ALL"""

CHAMPION_CHALLENGER_COMPARISON = f"""
WITH latest AS (SELECT *, (probability > 0.5) = (label = 1) AS is_right FROM {LABELED_SCORES}
    QUALIFY row_number() OVER (PARTITION BY model_name, request_id ORDER BY score_id DESC) = 1),
pairs AS (
    SELECT date_trunc('month', a.scored_at)::DATE AS month_start, label, a.probability AS old_score,
        b.probability AS new_score, a.is_right AS old_right, b.is_right AS new_right
    FROM latest a JOIN latest b USING (request_id, label)
    WHERE a.model_name = 'champion' AND b.model_name = 'challenger')
SELECT month_start, count(*) FILTER (old_right AND new_right) AS both_right,
    count(*) FILTER (old_right AND NOT new_right) AS only_champion,
    count(*) FILTER (NOT old_right AND new_right) AS only_challenger,
    count(*) FILTER (NOT old_right AND NOT new_right) AS both_wrong,
    max(a.auc) AS auc_champion, max(b.auc) AS auc_challenger
FROM pairs JOIN {auc("pairs", "month_start", "old_score", "label")} a USING (month_start)
JOIN {auc("pairs", "month_start", "new_score", "label")} b USING (month_start)
GROUP BY month_start"""

SUBMISSION_EVALUATION = f"""
WITH submitted AS (
    SELECT model_name, probability, t.label, t.mbl_no AS known
    FROM (SELECT * FROM {VALID_SCORES} WHERE mbl_no IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY model_name, mbl_no ORDER BY scored_at DESC, score_id DESC) = 1) s
    LEFT JOIN {LABELED} t ON s.mbl_no = t.mbl_no)
SELECT model_name, count(*) AS n_submitted, count(*) FILTER (known IS NULL) AS n_unknown,
    count(*) FILTER (label IN (0, 1)) AS n_judged,
    (SELECT count(*) FROM {LABELED} WHERE label IN (0, 1)) - n_judged AS n_missing, max(auc) AS auc
FROM submitted LEFT JOIN {auc("submitted", "model_name", "probability", "label")} USING (model_name)
GROUP BY model_name"""
