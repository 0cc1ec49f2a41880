"""Prepare raw subscriber data for modelling: derive the label, normalise the brand, select and zero-fill features."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import BooleanType, NumericType

from uptake.functions.cleaning import BRAND, normalize_brand, fill_zero_sql
from uptake.functions.sql import quoted
from uptake.sources.schemas import KEY, RAW_BRAND


@dataclass(frozen=True)
class TableSpec:
    """The roles of a table's columns.

    `dropped` is a denylist: every column that is not on it and has no other role is a feature, so a new
    source column is included in the model without a code change. Names missing from the table are ignored.
    """

    label: str
    label_source: str
    label_rule: Callable[[Column], Column]
    dropped: tuple[str, ...] = ()
    key: str = KEY
    raw_brand: str = RAW_BRAND

    def features(self, df: DataFrame) -> tuple[str, ...]:
        """Return the feature columns of `df` in schema order, after validating that all are numeric."""
        excluded = {
            self.key,
            self.label,
            self.label_source,
            self.raw_brand,
            BRAND,
            *self.dropped,
        }
        features = tuple(name for name in df.columns if name not in excluded)
        require_numeric(df, features)
        return features

    def class_column(self) -> Column:
        """Return the class label expression, which is null where the raw value maps to no class."""
        return self.label_rule(col(self.label_source))

    def with_label(self, df: DataFrame) -> DataFrame:
        require_columns(df, [self.key, self.label_source])
        return df.withColumn(self.label, self.class_column())


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Fail fast with a ValueError listing any missing columns."""
    present = set(df.columns)
    if missing := [name for name in columns if name not in present]:
        raise ValueError(f"input lacks columns: {', '.join(missing)}")


def require_numeric(df: DataFrame, features: Sequence[str]) -> None:
    """Fail fast with a ValueError listing any missing or non-numeric features. Booleans count as numeric."""
    require_columns(df, features)
    types = {field.name: field.dataType for field in df.schema}
    if non_numeric := [
        name
        for name in features
        if not isinstance(types[name], (NumericType, BooleanType))
    ]:
        details = ", ".join(
            f"{name} ({types[name].simpleString()})" for name in non_numeric
        )
        raise ValueError(f"features are not numeric: {details}")


def fill_with_zero(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace null and NaN with 0 in `columns`, using one projection that preserves names, order and types."""
    fill_cols = set(columns)
    return df.selectExpr(
        *(
            (
                f"{fill_zero_sql(field)} as {quoted(field.name)}"
                if field.name in fill_cols
                else quoted(field.name)
            )
            for field in df.schema
        )
    )


def build_model_table(
    df: DataFrame,
    spec: TableSpec,
    allowed_brands: Sequence[str],
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Select the key, label and normalised brand, followed by `passthrough_cols` and the features, both zero-filled."""
    features = spec.features(df.drop(*passthrough_cols))
    label = spec.class_column().alias(spec.label)
    brand = normalize_brand(col(spec.raw_brand), allowed_brands).alias(BRAND)
    fill_cols = [*passthrough_cols, *features]
    return fill_with_zero(
        df.select(spec.key, label, brand, *map(quoted, fill_cols)), fill_cols
    )
