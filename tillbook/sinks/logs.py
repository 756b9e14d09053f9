"""Append-only tables with unique keys."""

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tillbook.operators import sizing
from tillbook.operators.relational import skew_safe_join
from tillbook.storage import exists, materialize

NUM_SHARDS = 256


@dataclass(frozen=True)
class KeyLog:
    """An append-only table at ``path``, hash-partitioned into `NUM_SHARDS` shards.

    ``stem`` extracts the shard key: a value shared by keys logged at about the same time, such as
    their file or day. It must depend only on the key, so each key maps to exactly one shard.
    """

    path: str
    key: str
    stem: Callable[[Column], Column]

    def _shard(self) -> Column:
        return pmod(xxhash64(self.stem(col(self.key))), lit(NUM_SHARDS))

    def _sizes(self, df: DataFrame) -> dict[int, int]:
        """Return the row count of each non-empty shard."""
        return dict(df.groupBy(self._shard()).count().collect())

    def _unlogged(self, df: DataFrame, shards: Iterable[int]) -> DataFrame:
        spark, key = df.sparkSession, self.key
        paths = [
            path
            for shard in shards
            if exists(spark, path := f"{self.path}/shard={shard}")
        ]
        if not paths:
            return df
        min_key, max_key = df.agg(F.min(key), F.max(key)).first()
        logged_df = spark.read.schema(df.select(key).schema).parquet(*paths)
        in_range_df = logged_df.filter(col(key).between(min_key, max_key))
        return skew_safe_join(df, in_range_df, [key], "left_anti").select(df.columns)

    def _in_even_tasks(self, df: DataFrame, shard_sizes: dict[int, int]) -> DataFrame:
        """Repartition evenly over contiguous shard ranges so that each task writes few files."""
        total_rows = sum(shard_sizes.values())
        if total_rows <= sizing.ROWS_PER_TASK:
            return df
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(math.ceil(total_rows / sizing.ROWS_PER_TASK), parallelism)
        offsets = lit(
            [0, *accumulate(shard_sizes.get(shard, 0) for shard in range(NUM_SHARDS))]
        )
        shard = col("shard").cast("int")
        key_hash = xxhash64(self.key, shard)
        position = offsets[shard] + pmod(key_hash, offsets[shard + 1] - offsets[shard])
        return df.repartitionById(
            num_partitions, (position * num_partitions / total_rows).cast("int")
        )

    def unlogged(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the log.

        The input is computed once. Only the shards it maps to are listed, and the scan is limited
        to its key range.
        """
        if not exists(df.sparkSession, self.path):
            return df
        df = materialize(df)
        return self._unlogged(df, self._sizes(df))

    def append(self, df: DataFrame, *, saved: bool = False) -> None:
        """Append the rows whose key is not yet in the log. ``df`` must have one row per key.

        The input is read twice, so it is materialized unless it comes straight from a ``saved``
        table. A partitioned write sorts each task's rows, so the rows per task are bounded.
        """
        df = df if saved else materialize(df)
        shard_sizes = self._sizes(df)
        new_df = self._unlogged(df, shard_sizes)
        if len(shard_sizes) == 1:
            new_df.write.mode("append").parquet(f"{self.path}/shard={min(shard_sizes)}")
        else:
            new_df = self._in_even_tasks(
                new_df.withColumn("shard", self._shard()), shard_sizes
            )
            new_df.write.mode("append").partitionBy("shard").parquet(self.path)
