"""DuckDB reference queries for the feature encoding jobs."""

from collections.abc import Sequence

from uptake.plans.presets import FLAG_JOB
from uptake.plans.shared_sql import (
    FEED_RECORDS,
    FLAG_FEATURES,
    FLAGGED,
    LABEL_FEATURES,
    LABELED,
    unpivot_features,
)
from uptake.sources.schemas import CODE_COLUMNS


def _filled_columns(columns: Sequence[str]) -> str:
    return ", ".join(
        f"if({name} IS NULL OR isnan({name}), 0, {name}) AS {name}" for name in columns
    )


def _brand_indexes(relation: str) -> str:
    return f"""(SELECT brand, count(*) AS n_rows,
        (row_number() OVER (ORDER BY count(*) DESC, brand) - 1)::DOUBLE AS brand_index FROM {relation} GROUP BY brand)"""


def _unpivot_vector_features(
    relation: str,
    fit_relation: str,
    features: Sequence[str],
    passthrough_cols: str = "",
) -> str:
    indexed_relation = f"""(SELECT * REPLACE (coalesce(brand_index, -1) AS brand_index)
        FROM {relation} LEFT JOIN {_brand_indexes(fit_relation)} USING (brand))"""
    return unpivot_features(
        indexed_relation, [*features, "brand_index"], passthrough_cols
    )


def _category_maps(relation: str, features: Sequence[str], predicate: str) -> str:
    return f"""(SELECT feature, val, count(*) OVER (PARTITION BY feature) AS n_values,
            (row_number() OVER (PARTITION BY feature ORDER BY val <> 0, val) - 1)::INTEGER AS category_index
        FROM (SELECT DISTINCT feature, val FROM {_unpivot_vector_features(relation, relation, features)}) QUALIFY {predicate})"""


def _dictionaries(relation: str, columns: Sequence[str]) -> str:
    return f"""(SELECT feature, val, count(*) AS n_rows,
            row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, val) - 1 AS category_index
        FROM {unpivot_features(relation, columns)} GROUP BY feature, val)"""


LABEL_MODEL_TABLE = (
    f"SELECT mbl_no, label, brand, {_filled_columns(LABEL_FEATURES)} FROM {LABELED}"
)

FLAG_MODEL_TABLE = f"""
SELECT mbl_no, newflag, brand, {_filled_columns(["is_fins_face_rec", *FLAG_FEATURES])} FROM {FLAGGED}"""

BRAND_INDEX_DICTIONARY = f"SELECT * FROM {_brand_indexes(LABELED)}"

DECLARED_CATEGORY_DICTIONARIES = f"""
SELECT feature, val AS feature_value, n_rows, category_index
FROM {_dictionaries("vip_flagged", FLAG_JOB.declared_categories)}"""

DECLARED_CATEGORY_ENCODING = f"""
SELECT mbl_no,
    {", ".join(f"(max(category_index) FILTER (feature = '{name}'))::DOUBLE AS {name}_index" for name in CODE_COLUMNS)},
    max(brand_index) AS brand_index
FROM {unpivot_features(LABELED, CODE_COLUMNS, "mbl_no, brand")} JOIN {_dictionaries("vip_labeled", CODE_COLUMNS)} USING (feature, val)
JOIN {_brand_indexes(LABELED)} USING (brand)
GROUP BY mbl_no"""

LOW_CARDINALITY_MAPS = f"""
SELECT 'label' AS job, feature, val AS feature_value, category_index
FROM {_category_maps(LABELED, LABEL_FEATURES, "n_values <= 10")}
UNION ALL
SELECT 'flag', feature, val, category_index FROM {_category_maps(FLAGGED, FLAG_FEATURES, "n_values <= 100")}"""

LABEL_FEATURE_VECTORS = f"""
SELECT mbl_no, label, list(val ORDER BY place) AS features,
    list(coalesce(category_index, val) ORDER BY place) AS indexed_features
FROM {_unpivot_vector_features(LABELED, LABELED, LABEL_FEATURES, "mbl_no, label")}
LEFT JOIN {_category_maps(LABELED, LABEL_FEATURES, "n_values <= 10")} USING (feature, val)
GROUP BY mbl_no, label"""

FLAG_SPARSE_VECTORS = f"""
WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_id, * FROM {FLAGGED})
SELECT mbl_no, newflag, coalesce(list(place::INTEGER ORDER BY place) FILTER (entry <> 0), []) AS positions,
    coalesce(list(entry ORDER BY place) FILTER (entry <> 0), []) AS entries
FROM (SELECT *, coalesce(category_index, val) AS entry
    FROM {_unpivot_vector_features("numbered", "numbered", FLAG_FEATURES, "row_id, mbl_no, newflag")}
    LEFT JOIN {_category_maps("numbered", FLAG_FEATURES, "n_values <= 100")} USING (feature, val))
GROUP BY row_id, mbl_no, newflag"""

FEED_ENCODING_UNSEEN = f"""
WITH maps AS MATERIALIZED {_category_maps(LABELED, LABEL_FEATURES, "n_values <= 10 OR feature = 'brand_index'")}
SELECT feed_id, list(coalesce(category_index, n_known, val) ORDER BY place) AS indexed_features,
    (count(*) FILTER (n_known IS NOT NULL AND category_index IS NULL))::INTEGER AS n_unseen
FROM {_unpivot_vector_features(FEED_RECORDS, LABELED, LABEL_FEATURES, "feed_id")}
LEFT JOIN (SELECT DISTINCT feature, n_values AS n_known FROM maps) USING (feature)
LEFT JOIN maps USING (feature, val)
GROUP BY feed_id"""
