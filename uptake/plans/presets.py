"""Configuration presets for the label and flag propensity jobs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Any

from uptake.functions.cleaning import class_from_count, class_from_label
from uptake.operators.prepare import TableSpec
from uptake.operators.sampling import SamplingSettings
from uptake.sources.schemas import (
    AMOUNT_COLUMNS,
    CODE_COLUMNS,
    DESCRIPTIVE_COLUMNS,
    IDENTITY_CHECK,
    app_counter_columns,
)
from uptake.trees.settings import BoostingSettings


@dataclass(frozen=True)
class JobSettings:
    """Configuration for a propensity job.

    category_limit: features with at most this many distinct values are indexed before training, one bin per value.
    declared_categories: numeric columns declared categorical by the table's owners, regardless of cardinality.
    fit_encoders_on_test_rows: whether to include holdout features (never labels) when fitting the encoders.
    """

    table: TableSpec
    sampling: SamplingSettings
    boosting: BoostingSettings
    category_limit: int
    declared_categories: tuple[str, ...] = ()
    fit_encoders_on_test_rows: bool = True

    def updated(self, overrides: Mapping[str, Any]) -> JobSettings:
        """Return a copy with `overrides` applied.

        Keys prefixed with ``table.`` or ``sampling.`` update that section. Keys that are not job-level settings
        are forwarded to the trainer, which reports any it does not recognise.
        """
        settings = self
        for key, value in overrides.items():
            section, _, field_name = key.rpartition(".")
            if section in ("table", "sampling"):
                settings = replace(
                    settings,
                    **{
                        section: replace(
                            getattr(settings, section), **{field_name: value}
                        )
                    },
                )
            elif key in ("category_limit", "fit_encoders_on_test_rows"):
                settings = replace(settings, **{key: value})
            else:
                settings = replace(
                    settings, boosting=settings.boosting.updated({key: value})
                )
        return settings


# Exclude both jobs' outcome columns to prevent target leakage if one appears in the other job's table.
_OUTCOME_COLUMNS = ("label", "flag", "newflag", IDENTITY_CHECK)

# "is_cunt" is a descriptive column present in only some table exports.
_NON_FEATURE_COLUMNS = (*DESCRIPTIVE_COLUMNS, "is_cunt", *_OUTCOME_COLUMNS)

# Apps whose two counter columns are dropped, per job.
_LABEL_DROPPED_APPS = (
    1,
    13,
    22,
    23,
    30,
    37,
    38,
    40,
    43,
    44,
    45,
    55,
    59,
    60,
    61,
    71,
    72,
    74,
    75,
    76,
    77,
    79,
    80,
    85,
    86,
    88,
)
_FLAG_DROPPED_APPS = (
    6,
    10,
    11,
    18,
    22,
    30,
    34,
    36,
    37,
    38,
    40,
    42,
    44,
    47,
    53,
    61,
    62,
    63,
    66,
    68,
    73,
)

# Predicts offer acceptance. About 20% of subscribers accept, so the negative class is downsampled to 30%.
LABEL_JOB = JobSettings(
    table=TableSpec(
        label="label",
        label_source="label",
        label_rule=class_from_label,
        dropped=(*_NON_FEATURE_COLUMNS, *app_counter_columns(_LABEL_DROPPED_APPS)),
    ),
    sampling=SamplingSettings(class_shares={1: 1.0, 0: 0.3}, fit_share=0.3),
    boosting=BoostingSettings(
        rounds=300,
        max_depth=10,
        learning_rate=0.1,
        l2=1.0,
        growth="gain",
        feature_share=0.7,
        patience=20,
        stop_metric="auc",
    ),
    category_limit=10,
    declared_categories=CODE_COLUMNS,
)

# Predicts who passes all identity checks (newflag 1). Nearly all do, so the positive class is downsampled to 2%.
FLAG_JOB = JobSettings(
    table=TableSpec(
        label="newflag",
        label_source="flag",
        label_rule=class_from_count,
        dropped=(
            *_NON_FEATURE_COLUMNS,
            "cm_sms_use_cnt",
            *app_counter_columns(_FLAG_DROPPED_APPS),
        ),
    ),
    sampling=SamplingSettings(class_shares={0: 1.0, 1: 0.02}, fit_share=0.8),
    boosting=BoostingSettings(
        rounds=300,
        max_depth=9,
        learning_rate=0.1,
        l2=1.0,
        max_bins=100,
        growth="gain",
        feature_share=0.5,
        one_side=True,
        patience=20,
        stop_metric="log_loss",
    ),
    category_limit=100,
    declared_categories=CODE_COLUMNS
    + tuple(name for name in AMOUNT_COLUMNS if name != "cm_sms_use_cnt"),
)

# For jobs that train many models or retrain often: much cheaper, with nearly the same model quality.
QUICK_BOOSTING = BoostingSettings(
    rounds=30, max_depth=4, learning_rate=0.2, min_child_weight=3.0
)
