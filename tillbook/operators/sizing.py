"""Size partitions by row count.

Spark sizes partitions by compressed bytes. Keys and payloads with highly repetitive text expand
tenfold or more in a sort, so steps that sort such rows set an explicit partition count instead.
"""

import math

from pyspark.sql import DataFrame

ROWS_PER_TASK = 1 << 18


def estimate_num_partitions(*tables: DataFrame) -> int | None:
    """Estimate a partition count for materialized tables; None if one task can sort all rows."""
    required_partitions = math.ceil(
        sum(table.count() for table in tables) / ROWS_PER_TASK
    )
    # Joins ignore a partition count below the session's shuffle partition setting.
    min_partitions = int(
        tables[0].sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return max(required_partitions, min_partitions) if required_partitions > 1 else None


def repartition_by_keys(df: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """Hash-partition by ``keys`` into ``tasks`` partitions; a no-op if ``tasks`` is not set."""
    return df.repartition(tasks, *keys) if tasks else df
