"""Reader for the ERP invoice ledger, over JDBC or from a Parquet export."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.frames import conform_to_schema
from tillbook.schemas import LEDGER_ENTRIES_SCHEMA


def read_ledger(
    spark: SparkSession, source: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Read ledger entries from a ``jdbc:`` URL or a Parquet path.

    ``options`` are passed to the Spark reader. For JDBC, set ``dbtable`` to a table or subquery
    with the ``ledger_entries`` columns. The read should also be partitioned with
    ``partitionColumn``, ``lowerBound``, ``upperBound`` and ``numPartitions``.
    """
    options = options or {}
    if source.startswith("jdbc:"):
        return conform_to_schema(
            spark.read.load(format="jdbc", url=source, **options), LEDGER_ENTRIES_SCHEMA
        )
    return spark.read.load(
        source, format="parquet", schema=LEDGER_ENTRIES_SCHEMA, **options
    )
