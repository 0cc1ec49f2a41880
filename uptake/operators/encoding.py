"""The encoders of a model: feature order, brand numbering and numbering of few-valued features."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_position,
    col,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    size,
)

from uptake.functions.arrays import to_sparse_coo
from uptake.functions.cleaning import (
    BRAND,
    MINOR_BRAND,
    UNKNOWN_BRAND,
    normalize_brand,
    fill_zero_sql,
)
from uptake.functions.sql import (
    double_array,
    double_array_literal_sql,
    quoted,
    string_array_literal,
)
from uptake.operators.batches import map_batches
from uptake.operators.ordering import get_top_rows
from uptake.operators.prepare import require_columns, require_numeric
from uptake.sources.schemas import RAW_BRAND


def find_low_cardinality_features(
    df: DataFrame, features: Sequence[str], limit: int
) -> dict[str, list[float]]:
    """The filled values of each feature that has at most `limit`: zero first, then the others ascending.

    Zero comes first so that numbering leaves a sparse row sparse. The result is exact for the whole table, yet no task
    keeps or sends more than ``limit + 1`` values of a feature, as that shows it has too many.
    """

    def lowest_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = [np.zeros(0) for _ in features]
        for batch in batches:
            seen = _merge_distinct_values(batch["values"], seen, limit)
        yield pa.record_batch(
            {"seen": pa.array([seen], pa.list_(pa.list_(pa.float64())))}
        )

    rows = df.select(double_array(map(quoted, features)).alias("values"))
    values = (
        map_batches(rows, lowest_values, "seen array<array<double>>")
        .select(posexplode("seen").alias("position", "values"))
        .select("position", explode("values").alias("value"))
    )
    lowest = get_top_rows(values.distinct(), ["position"], ["value"], limit + 1)
    listed = lowest.groupBy("position").agg(collect_list("value").alias("values"))
    return {
        features[position]: sorted(values, key=lambda value: (value != 0, value))
        for position, values in sorted(listed.filter(size("values") <= limit).collect())
    }


def _merge_distinct_values(
    arrays: pa.ListArray, seen: Sequence[np.ndarray], limit: int
) -> list[np.ndarray]:
    """The values `seen` at each position, extended by those in `arrays` unless they are more than `limit` already."""
    _, positions, values = to_sparse_coo(arrays)
    is_open = np.array([len(own) <= limit for own in seen], bool)
    wanted = np.flatnonzero(is_open[positions])
    positions = positions[wanted]
    values = values[wanted]
    extended = list(seen)
    for position in np.flatnonzero(is_open):
        filled = values[positions == position]
        zero = np.zeros(int(len(filled) < len(arrays)))
        extended[position] = np.unique(np.concatenate([seen[position], filled, zero]))[
            : limit + 1
        ]
    return extended


@dataclass(frozen=True)
class FeatureEncoder:
    """Turns raw subscriber columns into the numbers that a model reads, with built-in expressions only.

    `brands` and the lists in `known_values` are numbered by position; a value that fitting never saw gets the
    next free number. An encoder that was not fitted passes all values through. Its size is bounded by the
    keep list and the category limit, whatever the size of the table.
    """

    features: Sequence[str]
    kept_brands: Sequence[str]
    raw_brand: str = RAW_BRAND
    brands: Sequence[str] = ()
    known_values: Mapping[str, Sequence[float]] = field(default_factory=dict)

    def fit(self, df: DataFrame, category_limit: int) -> FeatureEncoder:
        """Number the brands by frequency, and the values of features that have at most `category_limit`."""
        self.check(df)
        return replace(
            self.fit_brands(df),
            known_values=find_low_cardinality_features(
                df, self.features, category_limit
            ),
        )

    def fit_brands(self, df: DataFrame) -> FeatureEncoder:
        """Number the brands only."""
        return replace(self, brands=[brand for brand, _ in self.brand_counts(df)])

    def brand_counts(self, df: DataFrame) -> list[tuple[str, int]]:
        """Rows per normalised brand, most frequent first and ties by name: the keep list plus two at most."""
        counts = df.groupBy(self.brand()).count().collect()
        return sorted(map(tuple, counts), key=lambda pair: (-pair[1], pair[0]))

    def possible_brands(self) -> list[str]:
        """Every name that normalising can give, starting with the numbered ones in their order."""
        return list(
            dict.fromkeys(
                [*self.brands, *sorted(self.kept_brands), UNKNOWN_BRAND, MINOR_BRAND]
            )
        )

    def check(self, df: DataFrame) -> None:
        """Refuse input that lacks a column or has a feature that is not numeric."""
        require_columns(df, [*self.features, self.raw_brand])
        require_numeric(df, self.features)

    @property
    def vector_names(self) -> list[str]:
        """What each position of a vector holds."""
        return [*self.features, f"{BRAND}_index"]

    def brand(self) -> Column:
        return normalize_brand(col(self.raw_brand), self.kept_brands).alias(BRAND)

    def brand_index(self) -> Column:
        place = array_position(string_array_literal(self.brands), self.brand())
        return pmod(place - 1, lit(len(self.brands) + 1)).cast("double")

    def model_values(self, df: DataFrame, features: Sequence[str]) -> Column:
        """An array of the named features, numbered where that applies. The others may be null or NaN."""
        numbered = self._numbered_sql(df)
        return double_array(numbered.get(name, quoted(name)) for name in features)

    def raw_vector(self, df: DataFrame) -> Column:
        """The filled features, then the brand's number."""
        return array_append(
            double_array(self._filled_sql(df).values()), self.brand_index()
        )

    def indexed_vector(self, df: DataFrame) -> Column:
        """Like `raw_vector`, with the few-valued features numbered."""
        values = self._filled_sql(df) | self._numbered_sql(df)
        return array_append(double_array(values.values()), self.brand_index())

    def unseen_count(self, indexed_vector: str) -> Column:
        """How many positions of the named indexed vector hold a value that fitting never saw."""
        known = [*map(self.known_values.get, self.features), self.brands]
        tests = ", ".join(
            f"{quoted(indexed_vector)}[{position}] = {len(values)}"
            for position, values in enumerate(known)
            if values is not None
        )
        return expr(f"size(array_remove(array({tests}), false))")

    def _filled_sql(self, df: DataFrame) -> dict[str, str]:
        fields = {column.name: column for column in df.schema}
        return {name: fill_zero_sql(fields[name]) for name in self.features}

    def _numbered_sql(self, df: DataFrame) -> dict[str, str]:
        # array_position gives 0 for an unseen value, which the modulo turns into the next free number.
        filled = self._filled_sql(df)
        return {
            name: f"pmod(array_position({double_array_literal_sql(known)}, double({filled[name]})) - 1, {len(known) + 1})"
            for name, known in self.known_values.items()
        }
