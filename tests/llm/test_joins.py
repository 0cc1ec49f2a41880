"""Test the salted join on skewed data where a third of the rows share one join key."""

from collections import Counter

from pyspark.sql.functions import spark_partition_id

from tests.support import configured
from uptake.llm.joins import salted_join


def test_salted_join_spreads_hot_key_across_partitions_and_joins_each_row_once(spark):
    skewed_df = spark.range(9000).selectExpr(
        "id", "if(id % 3 = 0, 0, nullif(id, 1)) as key"
    )
    lookup_df = spark.range(0, 9000, 2).selectExpr("id as key", "-id as name")
    with configured(
        spark,
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        joined = (
            salted_join(skewed_df, lookup_df, "key", "id", "left")
            .withColumn("task", spark_partition_id())
            .collect()
        )
    assert sorted(row.id for row in joined) == list(range(9000))
    assert all(
        row.name == (-row.key if row.key is not None and row.key % 2 == 0 else None)
        for row in joined
    )
    assert max(Counter(row.task for row in joined).values()) < 3 * 9000 / 32
