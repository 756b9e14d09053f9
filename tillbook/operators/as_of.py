"""As-of join: match each row to the latest row of another table at or before its timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, xxhash64

from tillbook.operators.frames import named
from tillbook.operators.running import with_preceding_aggregate


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    *,
    time: str,
    order: Sequence[str],
    name: str,
    tasks: int | None = None,
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its ``time``.

    The first column in ``order`` is the right side's timestamp; the rest break ties. The match is
    added as column ``name``, a struct of the right row without its join keys, or null if there is
    no match. The lookback is unbounded, and null keys and timestamps never match.

    No candidate pairs are generated. Both sides are unioned into one evenly range-partitioned
    timeline, so a hot key spans many tasks and each partition receives only the last right row
    preceding it. ``tasks`` sets the number of partitions; by default Spark chooses it.
    """
    fields = [
        *order,
        *(column for column in right.columns if column not in (*keys, *order)),
    ]
    right_events = right.dropna(subset=[*keys, order[0]]).select(
        *keys, *named(_time=col(order[0]), _asks=lit(False), _offer=struct(*fields))
    )
    left_events = left.select(
        *keys, *named(_time=col(time), _asks=lit(True), _row=struct("*"))
    )
    # The hash lets many rows with the same key and timestamp be split across range partitions.
    timeline = right_events.unionByName(
        left_events, allowMissingColumns=True
    ).withColumn("_lot", xxhash64("_offer", "_row"))
    matched = with_preceding_aggregate(
        timeline.withColumnRenamed("_offer", name),
        name,
        col(name),
        order=["_time", "_asks", "_lot"],
        groups=keys,
        combine=F.max,
        tasks=tasks,
    )
    return matched.filter("_asks").select("_row.*", name)
