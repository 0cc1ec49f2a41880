"""Document keys and helpers for joining results computed on narrow tables back to the full documents.

A document table has ``doc_id``, ``text`` and any additional columns. Ids may be null or non-unique, so the document
key combines the id with a hash of the text. Rows that match on both are duplicates of the same document.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    element_at,
    isnotnull,
    isnull,
    length,
    struct,
    xxhash64,
)

from uptake.operators.ordering import get_top_rows

DOC_KEY = "doc"
DOC_KEY_TYPE = "struct<no_id: boolean, doc_id: bigint, text_hash: bigint>"
_ROW = "row"


def doc_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def document_key() -> Column:
    """Build the `DOC_KEY` column, which is never null and sorts by id with null ids last."""
    text_hash = xxhash64(col("text").cast("string"))
    return struct(
        isnull("doc_id").alias("no_id"), doc_id(), text_hash.alias("text_hash")
    ).alias(DOC_KEY)


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select `DOC_KEY` and ``text`` for rows with non-null text.

    Computing the key in the same select as an explode would rehash the text for every exploded row.
    """
    return docs.filter(isnotnull("text")).select(
        document_key(), col("text").cast("string").alias("text")
    )


def packed(docs: DataFrame, **extra_columns: Column) -> DataFrame:
    """Pack each row into one opaque column, alongside `DOC_KEY` and `extra_columns`.

    This avoids name collisions between input and extra columns. Spark cannot prune columns inside the packed value,
    so all joins on `DOC_KEY` within a query reuse a single shuffle of the texts.
    """
    aliased_columns = [column.alias(name) for name, column in extra_columns.items()]
    return docs.select(document_key(), array(struct("*")).alias(_ROW), *aliased_columns)


def original_column(name: str) -> Column:
    """Extract an input column from a `packed` row."""
    return element_at(_ROW, 1).getField(name)


def unpacked(
    packed_docs: DataFrame, outputs: Mapping[str, Column] | None = None
) -> DataFrame:
    """Restore the input columns of `packed` rows and append `outputs`, replacing inputs with the same name."""
    names = packed_docs.schema[_ROW].dataType.elementType.names
    columns = {name.lower(): original_column(name).alias(name) for name in names}
    columns |= {name: column.alias(name) for name, column in (outputs or {}).items()}
    return packed_docs.select(*columns.values())


def updated_text_columns(docs: DataFrame, text: Column) -> dict[str, Column]:
    """Return output columns that replace ``text`` and recompute ``n_chars`` if `docs` has it."""
    outputs = {"text": text}
    if "n_chars" in docs.columns:
        outputs["n_chars"] = length(text).cast("bigint")
    return outputs


def exclude_documents(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `DOC_KEY` is not in `excluded_keys`."""
    return unpacked(
        packed(docs).join(excluded_keys.select(DOC_KEY), DOC_KEY, "left_anti")
    )


def exclude_and_deduplicate(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Filter like `exclude_documents`, and deduplicate to one row per document key."""
    deduplicated = get_top_rows(
        packed(docs), [DOC_KEY], [xxhash64(col(_ROW).cast("string"))], 1
    )
    return unpacked(
        deduplicated.join(excluded_keys.select(DOC_KEY), DOC_KEY, "left_anti")
    )
