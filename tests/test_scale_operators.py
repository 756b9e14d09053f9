"""Tests for generic operators: parity with pure Python and behavior on skewed keys."""

import random
from collections import Counter
from itertools import pairwise
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, spark_partition_id, when

from tests.measures import NO_BROADCAST_CONF, measured
from tests.shop import values
from tillbook.operators.as_of import as_of_join
from tillbook.operators.bloom import filter_bloom_matches
from tillbook.operators.graphs import connected_components, find_roots
from tillbook.operators.grid import grid_join
from tillbook.operators.migration import join_addresses
from tillbook.operators.relational import first_per_key, last_per_key, skew_safe_join
from tillbook.operators.running import with_preceding_aggregate, with_row_number
from tillbook.plans.costs.reports import gross_margin_by_style
from tillbook.plans.payments.monthly import invoice_comparison


def executed_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    )


def make_skewed_df(spark, num_rows):
    """Return a DataFrame in which two thirds of the rows have key 0."""
    df = spark.range(0, num_rows, numPartitions=8)
    return df.withColumn("key", when(col("id") % 3 > 0, 0).otherwise(col("id")))


def test_first_and_last_per_key_preserve_nulls(spark):
    df = spark.createDataFrame(
        [(None, 1, "a"), (None, 2, None)], "key int, seq int, text string"
    )
    assert values(first_per_key(df, ["key"], ["seq"]), "seq", "text") == [(1, "a")]
    last_df = last_per_key(df, ["key"], ["seq"], rows_seen=F.count("*"))
    assert values(last_df, "seq", "text", "rows_seen") == [(2, None, 2)]


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_skew_safe_join_splits_hot_key_between_aggregations(spark, configure, how):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
    )
    df = make_skewed_df(spark, 30_000)
    counts_df = df.groupBy("key").count().filter("key % 2 = 0")
    baseline_df, skew_safe_df = df.join(counts_df, "key", how), skew_safe_join(
        df, counts_df, ["key"], how
    )
    baseline_df, skew_safe_df = (
        j.groupBy("key").agg(*map(F.sum, j.columns))
        for j in (baseline_df, skew_safe_df)
    )
    assert "skew=true" not in executed_plan(baseline_df)
    assert "skew=true" in executed_plan(skew_safe_df)
    assert sorted(skew_safe_df.collect()) == sorted(baseline_df.collect())


def test_skew_safe_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="id"):
        skew_safe_join(
            spark.range(1), spark.range(1).select(col("id").cast("int")), ["id"]
        )


def test_running_totals_match_python_reference(spark, many_partitions):
    rng = random.Random(0)
    groups = [None, "hot", "hot", "hot", "a", "z"]
    rows = [(rng.choice(groups), i, rng.choice([None, -2, 5])) for i in range(400)]
    expected, running_totals = {}, {}
    for group, i, amount in reversed(rows):
        expected[i] = running_totals.get(group)
        if amount is not None:
            running_totals[group] = running_totals.get(group, 0) + amount
    df = spark.createDataFrame(rows, "group string, at int, amount int")
    totals_df = with_preceding_aggregate(
        df, "sum", col("amount"), groups=["group"], order=[desc("at")]
    )
    assert dict(values(totals_df, "at", "sum")) == expected


def test_row_number_distributes_skewed_group_across_tasks(
    spark, configure, many_partitions
):
    configure({"spark.sql.shuffle.partitions": "16"})
    numbered_df = with_row_number(
        make_skewed_df(spark, 3_000), "number", groups=["key"], order=["id"]
    )
    rows = numbered_df.withColumn("task", spark_partition_id()).collect()
    hot_key_rows = [row for row in rows if row.key == 0]
    assert [row.number for row in sorted(hot_key_rows)] == list(range(1, 2_002))
    assert len({row.task for row in hot_key_rows}) > 4


def test_find_roots_resolves_long_chains(spark):
    edges_df = spark.range(1, 1_000).select(
        col("id").alias("node"), expr("id - 1 AS parent")
    )
    roots = values(find_roots(edges_df), "node", "root", "depth")
    assert roots == [(node, 0, node) for node in range(1, 1_000)]


def test_connected_components_on_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges = [*pairwise(chain), *((999, leaf) for leaf in range(900, 999)), (500, 500)]
    components_df = connected_components(spark.createDataFrame(edges, "a int, b int"))
    expected = dict.fromkeys(range(1, 200), 0) | dict.fromkeys(range(901, 1_000), 900)
    assert values(components_df, "node", "component") == sorted(expected.items())


@pytest.mark.parametrize(
    ("job", "table", "scans"),
    [
        (gross_margin_by_style, "shop_orders", 2),
        (invoice_comparison, "balance_txns", 1),
    ],
)
def test_jobs_avoid_redundant_scans_of_large_tables(
    spark, data_root, configure, job, table, scans
):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    spy_kwargs = {"autospec": True, "side_effect": DataFrameWriter.parquet}
    with mock.patch.object(DataFrameWriter, "parquet", **spy_kwargs) as parquet_spy:
        result_df = job(spark, str(data_root / "sf0.001"))
    dfs = [result_df, *(call.args[0]._df for call in parquet_spy.call_args_list)]
    plans = "".join(df._jdf.queryExecution().sparkPlan().toString() for df in dfs)
    assert plans.count(f"{table}.parquet") == scans


def test_join_addresses_cross_joins_rows_with_null_ids(spark):
    lines_df = spark.createDataFrame(
        [(seq, None) for seq in range(100)], "seq long, entity_id string"
    )
    lines_df = lines_df.coalesce(1)
    rows = join_addresses(
        lines_df, lines_df.withColumn("city", col("seq") + 1)
    ).collect()
    expected = [(seq, number, number) for seq in range(100) for number in range(1, 101)]
    assert sorted((row.order_seq, row.address_no, row.city) for row in rows) == expected


@pytest.mark.parametrize("sizes", [(1_000, 1_000), (20, 20_000), (20_000, 20)], ids=str)
def test_hot_key_join_output_per_task_is_below_twice_the_average(
    spark, configure, tmp_path, sizes
):
    configure(NO_BROADCAST_CONF | {"spark.sql.shuffle.partitions": "16"})
    input_dfs = (
        spark.range(size).selectExpr("id seq", "string(NULL) entity_id")
        for size in sizes
    )
    with measured(spark) as metrics:
        join_addresses(*input_dfs).write.parquet(str(tmp_path / "pairs"))
    pairs_df = spark.read.parquet(str(tmp_path / "pairs"))
    expected_count = sizes[0] * sizes[1]
    assert pairs_df.count() == pairs_df.distinct().count() == expected_count
    output_counts = metrics.by_task("Output", "Records Written")
    shuffle_counts = metrics.by_task("Shuffle Write", "Shuffle Records Written")
    assert max(output_counts + shuffle_counts) < 2 * expected_count / 16


@pytest.mark.parametrize("how", ["inner", "left"])
def test_grid_join_matches_builtin_join(spark, how):
    rng = random.Random(1)
    keys = [None, 0, 0, 0, 1, 1, *range(2, 6)]
    left_df, right_df = (
        spark.createDataFrame(
            [(rng.choice(keys), rng.randrange(40)) for _ in range(400)]
            + [(unmatched_key, 0)],
            f"key int, {value_col} int",
        )
        for value_col, unmatched_key in (("a", 8), ("b", 9))
    )
    actual_df = grid_join(left_df, right_df, ["key"], how)
    expected_df = left_df.join(right_df, "key", how)
    assert Counter(actual_df.collect()) == Counter(expected_df.collect())


@pytest.mark.parametrize(
    ("address_bits", "most_others"), [(21, 2), (8, 3_000), (1, 100_000)]
)
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, address_bits, most_others
):
    keys_df = spark.range(0, 100_000, 100)
    matched_ids = values(
        filter_bloom_matches(spark.range(100_000), "id", keys_df, address_bits), "id"
    )
    assert (
        set(matched_ids) >= set(range(0, 100_000, 100))
        and len(matched_ids) <= 1_000 + most_others
    )


def test_as_of_join_matches_python_reference(spark, many_partitions):
    rng = random.Random(2)
    keys = [None, "hot", "hot", "hot", "a"]
    times = [None, *range(30)]
    left_rows, right_rows = (
        [(rng.choice(keys), rng.choice(times), i) for i in range(count)]
        for count in (300, 100)
    )
    left_df = spark.createDataFrame(left_rows, "key string, time int, ask int")
    right_df = spark.createDataFrame(right_rows, "key string, since int, offer int")
    joined_df = as_of_join(
        left_df, right_df, ["key"], time="time", order=["since", "offer"], name="last"
    )
    assert joined_df.count() == len(left_rows)
    for key, time, _, latest_match in joined_df.collect():
        candidates = [row for row in right_rows if None not in (*row, time)]
        assert latest_match == max(
            (r[1:] for r in candidates if r[0] == key and r[1] <= time), default=None
        )


def test_as_of_join_distributes_single_key_and_time_across_tasks(
    spark, configure, many_partitions
):
    configure({"spark.sql.shuffle.partitions": "16"})
    df = spark.range(16_000).selectExpr("0 AS key", "0 AS time", "id")
    with measured(spark) as metrics:
        joined_df = as_of_join(
            df, df, ["key"], time="time", order=["time", "id"], name="last"
        )
        assert joined_df.filter("last.id = 15999").count() == 16_000
    assert metrics.most_rows_fetched < 32_000 / 3
