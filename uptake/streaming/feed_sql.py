"""DuckDB reference queries for the results of the feed streaming jobs."""

from uptake.plans.shared_sql import FEED_RECORDS, for_model, scoring_ctes
from uptake.sources.schemas import AMOUNT_COLUMNS

FEED_SCORING = f"""
{scoring_ctes(for_model("label_model", FEED_RECORDS, "mbl_no IS NOT NULL"))}
SELECT feed_id, mbl_no, snapshot_at, probability, (margin > 0)::DOUBLE AS prediction FROM scored"""

FEED_HEALTH = f"""
SELECT snapshot_at::DATE AS snapshot_day, count(*) AS n_rows, count(*) - count(mbl_no) AS n_no_number,
    count(*) FILTER (loaded_at > snapshot_at + INTERVAL 24 HOURS) AS n_late,
    count(*) - count(term_brand) AS n_unknown_brand, count(term_brand) - count(brand_name) AS n_minor_brand,
    {" + ".join(f"count(*) FILTER ({name} IS NULL OR isnan({name}))" for name in AMOUNT_COLUMNS)} AS n_filled_amounts
FROM subscriber_feed LEFT JOIN kept_brands ON term_brand = brand_name
GROUP BY snapshot_day"""
