"""DuckDB reference queries for the audits."""

from uptake.plans.shared_sql import (
    BRAND,
    CLASS,
    FEED_RECORDS,
    FLAG_FEATURES,
    FLAGGED,
    LABEL_FEATURES,
    LABELED,
    NEWFLAG,
    auc,
    unpivot_features,
)
from uptake.sources.schemas import APPS, MODEL_COLUMNS

LABEL_AUDIT = f"""
SELECT job, raw_value, class_value, count(*) AS n_rows, coalesce(class_value IN (0, 1), false) AS trainable
FROM (SELECT 'label' AS job, label AS raw_value, {CLASS} AS class_value FROM vip_labeled
    UNION ALL SELECT 'flag', flag::VARCHAR, {NEWFLAG} FROM vip_flagged)
GROUP BY job, raw_value, class_value"""

REPEATED_SUBSCRIBER_AUDIT = """
SELECT mbl_no, sum(copies)::BIGINT AS n_rows, count(*) AS n_versions,
    count(*) FILTER (flag > 0) > 0 AND count(*) FILTER (flag = 0) > 0 AS label_conflict
FROM (SELECT *, count(*) AS copies FROM vip_flagged GROUP BY ALL)
GROUP BY mbl_no HAVING sum(copies) > 1"""

_NORMALIZED_NAME = "translate(trim({}, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

BRAND_MAPPING_REPORT = f"""
SELECT term_brand, {BRAND} AS brand, n_labeled, n_flagged,
    coalesce(term_brand NOT IN (SELECT brand_name FROM kept_brands)
        AND {_NORMALIZED_NAME.format("term_brand")} IN (SELECT {_NORMALIZED_NAME.format("brand_name")} FROM kept_brands),
        false) AS near_miss
FROM (SELECT term_brand, count(*) FILTER (job = 1) AS n_labeled, count(*) FILTER (job = 2) AS n_flagged
    FROM (SELECT term_brand, 1 AS job FROM vip_labeled UNION ALL SELECT term_brand, 2 FROM vip_flagged)
    GROUP BY term_brand)"""

BRAND_KEEP_LIST_REFRESH = """
SELECT coalesce(term_brand, k.brand_name) AS brand_name, coalesce(n, 0) AS n_subscribers, brand_rank,
    CASE WHEN k.brand_name IS NULL THEN 'add' WHEN brand_rank <= 50 THEN 'keep' ELSE 'remove' END AS verdict
FROM (SELECT term_brand, count(DISTINCT mbl_no) AS n, row_number() OVER (ORDER BY n DESC, term_brand) AS brand_rank
    FROM subscriber_feed WHERE term_brand <> '' GROUP BY term_brand HAVING n > 0)
FULL JOIN kept_brands k ON term_brand = k.brand_name
WHERE brand_rank <= 50 OR k.brand_name IS NOT NULL"""

FEATURE_PROFILE = f"""
SELECT feature, count(*) FILTER (raw IS NULL) AS n_null, count(*) FILTER (isnan(raw)) AS n_nan,
    count(*) FILTER (raw = 0) AS n_zero, min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value,
    stddev_samp(x) AS stddev_value, avg(val) AS filled_mean
FROM (SELECT *, CASE WHEN NOT isnan(raw) THEN raw END AS x FROM {unpivot_features("vip_labeled", MODEL_COLUMNS)})
GROUP BY feature"""

SPARSE_APP_DROP_LIST = f"""
SELECT (place + 1)::INTEGER AS app_no, count(*) FILTER (val > 0) AS n_users, n_users / count(*) AS user_share,
    avg(label) FILTER (val > 0 AND label IN (0, 1)) AS class_1_rate, 100 * n_users < count(*) AS propose_drop,
    NOT list_contains({LABEL_FEATURES}, feature) AS dropped_now
FROM {unpivot_features(LABELED, [f"app{app}" for app in APPS], "label")}
GROUP BY place, feature"""

SINGLE_FEATURE_AUC = f"""
SELECT feature, auc, coalesce(auc > 9e-1 OR auc < 1e-1, false) AS leak_suspect
FROM {auc(unpivot_features(FLAGGED, [*FLAG_FEATURES, "is_fins_face_rec"], "newflag"), "feature", "val", "newflag")}"""

REDUNDANT_FEATURE_PAIRS = f"""
WITH centered AS (
    SELECT feature, place, list(deviation ORDER BY mbl_no) AS deviations
    FROM (SELECT *, val - avg(val) OVER (PARTITION BY place) AS deviation
        FROM {unpivot_features("vip_labeled", LABEL_FEATURES, "mbl_no")})
    GROUP BY feature, place HAVING min(val) < max(val))
SELECT a.feature AS feature_a, b.feature AS feature_b,
    list_cosine_similarity(a.deviations, b.deviations) AS correlation
FROM centered a JOIN centered b ON a.place < b.place
WHERE abs(correlation) >= 9e-1"""

FEATURE_DRIFT = f"""
WITH training AS MATERIALIZED (SELECT feature, val FROM {unpivot_features("vip_labeled", LABEL_FEATURES)}),
cuts AS (
    SELECT feature, list_distinct([ordered[ceil(k * len(ordered) / 10)::BIGINT] FOR k IN range(1, 10)]) AS cuts
    FROM (SELECT feature, list(val ORDER BY val) AS ordered FROM training GROUP BY feature)),
records AS (SELECT *, date_trunc('month', snapshot_at)::DATE AS month_start FROM {FEED_RECORDS}),
old AS (SELECT feature, len([c FOR c IN cuts IF c < val]) AS bin, count(*) AS n_old
    FROM training JOIN cuts USING (feature) GROUP BY ALL),
recent AS (SELECT feature, month_start, len([c FOR c IN cuts IF c < val]) AS bin, count(*) AS n_new
    FROM {unpivot_features("records", LABEL_FEATURES, "month_start")} JOIN cuts USING (feature) GROUP BY ALL),
sizes AS (SELECT feature, month_start, sum(n_new)::BIGINT AS n_records FROM recent GROUP BY ALL),
shares AS (
    SELECT feature, month_start, n_records, (coalesce(n_new, 0) + 5e-1) / (n_records + bins / 2) AS a,
        (coalesce(n_old, 0) + 5e-1) / ((SELECT count(*) FROM vip_labeled) + bins / 2) AS b
    FROM (SELECT feature, len(cuts) + 1 AS bins, unnest(range(len(cuts) + 1)) AS bin FROM cuts)
    JOIN sizes USING (feature) LEFT JOIN old USING (feature, bin)
    LEFT JOIN recent USING (feature, month_start, bin))
SELECT feature, month_start, n_records, sum((a - b) * ln(a / b)) AS psi FROM shares GROUP BY ALL"""
