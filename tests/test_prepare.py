"""Tests for the cleaning expressions and the model table. The dirty values are synthetic."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from uptake.functions.cleaning import (
    MINOR_BRAND,
    UNKNOWN_BRAND,
    class_from_count,
    class_from_label,
    normalize_brand,
)
from uptake.operators.prepare import fill_with_zero, build_model_table
from uptake.plans.inputs import Inputs
from uptake.plans.presets import FLAG_JOB, LABEL_JOB
from uptake.sources.schemas import FEED_SCHEMA, MODEL_COLUMNS, SCORE_LOG_SCHEMA
from uptake.sources.tables import create_local_table


def evaluate(spark, expression, data_type, values):
    df = create_local_table(spark, [(value,) for value in values], f"raw {data_type}")
    return [result for (result,) in df.select(expression(col("raw"))).collect()]


def test_brand_is_kept_only_on_exact_match(spark):
    brands = evaluate(
        spark,
        lambda raw: normalize_brand(raw, ["x"]),
        "string",
        [None, "x", "", "X", "x "],
    )
    assert brands == [UNKNOWN_BRAND, "x", MINOR_BRAND, MINOR_BRAND, MINOR_BRAND]


def test_empty_allowlist_maps_all_brands_to_placeholders(spark):
    assert evaluate(
        spark, lambda raw: normalize_brand(raw, []), "string", [None, "x"]
    ) == [UNKNOWN_BRAND, MINOR_BRAND]


def test_string_label_must_parse_as_int(spark):
    expected = {
        "1": 1,
        " 0 ": 0,
        "+1": 1,
        "-1": -1,
        "007": 7,
        "1.0": None,
        "\t1": None,
        "1\n": None,
        "１": None,
    }
    expected |= {"": None, "x": None, "99999999999": None, None: None}
    assert evaluate(spark, class_from_label, "string", expected) == list(
        expected.values()
    )


def test_numeric_and_boolean_labels_are_cast(spark):
    assert evaluate(
        spark, class_from_label, "double", [1.0, 0.0, float("nan"), 1e30]
    ) == [1, 0, None, None]
    assert evaluate(spark, class_from_label, "boolean", [True, False, None]) == [
        1,
        0,
        None,
    ]


def test_zero_count_maps_to_class_one(spark):
    assert evaluate(spark, class_from_count, "int", [3, 0, -1, None]) == [
        0,
        1,
        None,
        None,
    ]


def test_fill_with_zero_preserves_types_and_other_columns(spark):
    schema = "a int, `b.c` double, d float, e decimal(6, 2), untouched double"
    df = create_local_table(
        spark,
        [(None, float("nan"), None, None, None), (4, -0.0, 1.5, Decimal(2), 1.0)],
        schema,
    )
    filled_df = fill_with_zero(df, ["a", "b.c", "d", "e"])
    assert filled_df.dtypes == df.dtypes
    assert [repr(tuple(row)) for row in filled_df.collect()] == [
        "(0, 0.0, 0.0, Decimal('0.00'), None)",
        "(4, 0.0, 1.5, Decimal('2.00'), 1.0)",
    ]


def test_model_table_keeps_null_label_and_includes_new_columns(spark):
    schema = "mbl_no bigint, age int, term_brand string, brand_new double, app1 int, app2 int, label string"
    df = build_model_table(
        create_local_table(spark, [(1, 30, "x", None, 5, None, "yes")], schema),
        LABEL_JOB.table,
        ["x"],
    )
    assert df.first().asDict() == {
        "mbl_no": 1,
        "label": None,
        "brand": "x",
        "brand_new": 0.0,
        "app2": 0,
    }


@pytest.mark.parametrize("job", [LABEL_JOB, FLAG_JOB])
def test_features_exclude_target_columns_of_both_jobs(spark, job):
    schema = "mbl_no bigint, term_brand string, label int, flag int, newflag int, is_fins_face_rec int, cm_arpu double"
    assert job.table.features(create_local_table(spark, [], schema)) == ("cm_arpu",)


def test_error_lists_all_non_numeric_features(spark):
    df = create_local_table(
        spark, [], "mbl_no bigint, label string, note string, cm_arpu double, seen date"
    )
    with pytest.raises(
        ValueError, match=r"not numeric: note \(string\), seen \(date\)"
    ):
        LABEL_JOB.table.features(df)


def test_drop_lists_leave_expected_features_in_column_order(spark, tiny_dir):
    inputs = Inputs(spark, tiny_dir)
    assert (
        len(MODEL_COLUMNS),
        len(inputs.label_features),
        len(inputs.flag_features),
    ) == (229, 177, 186)
    assert tuple(inputs.feed.columns[-229:]) == MODEL_COLUMNS
    assert (len(LABEL_JOB.declared_categories), len(FLAG_JOB.declared_categories)) == (
        30,
        52,
    )


@pytest.mark.parametrize(
    ("table", "schema"),
    [("subscriber_feed", FEED_SCHEMA), ("score_log", SCORE_LOG_SCHEMA)],
    ids=["feed", "log"],
)
def test_declared_schemas_match_tables(spark, tiny_dir, table, schema):
    assert dict(create_local_table(spark, [], schema).dtypes) == dict(
        Inputs(spark, tiny_dir).table(table).dtypes
    )
