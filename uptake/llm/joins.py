"""Lookup joins that handle skewed join keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

from uptake.sources.storage import truncate_lineage

# Tables passed to `lookup_join` have fixed-width rows under 200 bytes, so this limits a broadcast to 20 MB.
MAX_BROADCAST_ROWS = 100_000
_SALT = "_salt"


def salted_join(
    rows: DataFrame, table: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join `rows` to `table` on `key`, salting with a hash of `salt_by` to spread skewed keys across tasks.

    `table` must have one row per key. Each is replicated only for the salts that occur with its key, so rare keys add
    no overhead. `rows` is read twice; persist it first if it is expensive to compute. Null keys never match.
    """
    n_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = rows.withColumn(_SALT, pmod(xxhash64(salt_by), lit(n_salts)))
    replicated = salted.select(key, _SALT).distinct().join(table, key)
    return salted.join(replicated, [key, _SALT], how).drop(_SALT)


def lookup_join(rows: DataFrame, table: DataFrame, key: str, salt_by: str) -> DataFrame:
    """Left join a fixed-width lookup table. Broadcast it if its row count is small, otherwise use `salted_join`."""
    table = truncate_lineage(table)
    if table.count() <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(table), key, "left")
    return salted_join(rows, table, key, salt_by, "left")
