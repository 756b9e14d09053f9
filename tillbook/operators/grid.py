"""A many-to-many join that distributes a skewed key's output pairs evenly across all tasks.

Adaptive query execution splits a join by input size, so it cannot detect that a few megabytes
under one key will produce billions of pairs. This join partitions such a key's pairs into a grid.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    concat_ws,
    count_if,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sqrt,
    xxhash64,
)

from tillbook.operators.frames import named, quoted
from tillbook.operators.relational import skew_safe_join
from tillbook.storage import materialize

# Keys with fewer pairs than this are joined without a grid.
_SKEW_PAIR_THRESHOLD = 1 << 12
# Cells are hash-partitioned, so each task needs many of them to balance the load.
_CELLS_PER_TASK = 64
# Minimum rows per cell side, which keeps the replicated row count well below the pair count.
_MIN_CELL_SIDE = 16


def _build_grids(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tasks: int
) -> DataFrame:
    """Assign each skewed key a ``_grid`` id and dimensions that give roughly square cells."""
    tagged = left.select(*keys, lit(True).alias("_is_left"))
    tagged = tagged.union(right.select(*keys, lit(False)))
    counts = named(_left=count_if("_is_left"), _right=count_if(~col("_is_left")))
    pairs = col("_left").cast("double") * col("_right")
    cells = lit(_CELLS_PER_TASK * tasks)
    side = greatest(sqrt(pairs / cells), lit(_MIN_CELL_SIDE))
    rows, columns = (
        least(ceil(col(count) / side), cells) for count in ("_left", "_right")
    )
    skewed_keys = (
        tagged.groupBy(*keys).agg(*counts).filter(pairs >= _SKEW_PAIR_THRESHOLD)
    )
    grid_cols = named(_grid=monotonically_increasing_id(), _rows=rows, _columns=columns)
    return materialize(skewed_keys.select(*keys, *grid_cols))


def _replicate_to_cells(
    df: DataFrame,
    grids: DataFrame,
    keys: Sequence[str],
    tasks: int,
    hash_dim: str,
    copy_dim: str,
) -> DataFrame:
    """Hash each row to one position along ``hash_dim`` and replicate it along ``copy_dim``."""
    hashed = df.withColumn("_lot", xxhash64(*map(quoted, df.columns)))
    # The join puts all of a key's rows in one task, so repartition before replicating them.
    repartitioned = skew_safe_join(hashed, grids, keys).repartition(tasks, "_lot")
    cells = repartitioned.withColumn(hash_dim, pmod("_lot", hash_dim) + 1).withColumn(
        copy_dim, explode(sequence(lit(1), copy_dim))
    )
    # A single join key and an explicit partition count stop Spark from reshuffling or coalescing.
    cells = cells.withColumn("_cell", concat_ws(",", "_grid", "_rows", "_columns"))
    return cells.drop("_lot", "_grid", "_rows", "_columns").repartition(tasks, "_cell")


def grid_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an ``inner`` or ``left`` equi-join on keys that may be skewed on both sides.

    A left row goes to one row of its key's grid and a right row to one column, so each pair is
    produced in exactly one cell. Rows are assigned by content hash, which is deterministic across
    task retries; identical rows stay together. Both sides are read up to three times.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a grid join is inner or left, not {how}")
    tasks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grids = _build_grids(left, right, keys, tasks)
    if grids.isEmpty():
        return skew_safe_join(left, right, keys, how)
    unskewed_inputs = (
        skew_safe_join(df, grids, keys, "left_anti") for df in (left, right)
    )
    unskewed_joined = skew_safe_join(*unskewed_inputs, keys, how)
    left_cells = _replicate_to_cells(left, grids, keys, tasks, "_rows", "_columns")
    right_cells = _replicate_to_cells(right, grids, keys, tasks, "_columns", "_rows")
    skewed_joined = left_cells.hint("merge").join(right_cells.drop(*keys), "_cell")
    return unskewed_joined.unionByName(skewed_joined.drop("_cell"))
