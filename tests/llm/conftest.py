from collections.abc import Iterator

import pytest

from tests.support import configured


@pytest.fixture(scope="package", autouse=True)
def three_partitions(spark) -> Iterator[None]:
    """Use three partitions to exercise partition boundaries while keeping multi-stage operators fast."""
    with configured(
        spark,
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.leafNodeDefaultParallelism": "3",
        },
    ):
        yield
