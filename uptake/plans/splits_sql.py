"""DuckDB reference queries for the hash-based splits."""

from uptake.plans.shared_sql import FLAGGED, LABELED, bucket

_IS_TEST = f"{bucket('888888')} >= 800000"
_LABEL_SAMPLE_FILTER = f"(label = 1 OR label = 0 AND {bucket('keep-888888')} < 300000)"
_FLAG_SAMPLE_FILTER = (
    f"(newflag = 0 OR newflag = 1 AND {bucket('keep-888888')} < 20000)"
)

KEYED_SPLIT = f"""
SELECT mbl_no, {bucket("888888")} AS split_bucket,
    CASE WHEN {_IS_TEST} THEN 'test' WHEN {bucket("49")} < 300000 THEN 'fit' ELSE 'validation' END AS subset
FROM vip_flagged"""

CLASS_BALANCE_BY_STAGE = f"""
SELECT job, class_value, count(*) AS n_all, count(*) FILTER ({_IS_TEST}) AS n_test, n_all - n_test AS n_train,
    count(*) FILTER (is_kept AND NOT {_IS_TEST}) AS n_kept
FROM (SELECT 'label' AS job, mbl_no, label AS class_value, {_LABEL_SAMPLE_FILTER} AS is_kept FROM {LABELED}
    UNION ALL SELECT 'flag', mbl_no, newflag, {_FLAG_SAMPLE_FILTER} FROM {FLAGGED})
GROUP BY job, class_value"""

TRAINING_SET_EXPORT = f"""
SELECT mbl_no, if({_IS_TEST}, 'test', 'train') AS subset, label, brand
FROM {LABELED} WHERE {_IS_TEST} OR {_LABEL_SAMPLE_FILTER}"""
