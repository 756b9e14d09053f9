"""Tests that a table is prefiltered before a join only when its size justifies the cost."""

import pytest
from pyspark.sql.functions import expr

from tests.measures import NO_BROADCAST_CONF, measured
from tests.shop import values
from tillbook.operators.bloom import prefilter_by_keys
from tillbook.session import is_broadcastable
from tillbook.storage import materialize

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture(scope="module")
def wide(spark):
    """Return a materialized DataFrame of about 600 kB, nearly all in one column."""
    return materialize(
        spark.range(10_000).withColumn("filler", expr("sha2(string(id), 256)"))
    )


def test_size_estimate_uses_full_source_size_without_running_a_job(
    spark, configure, wide
):
    configure({BROADCAST_THRESHOLD_KEY: "300k"})
    with measured(spark) as metrics:
        assert not is_broadcastable(wide.filter("id = 1").select("id"))
    assert metrics.tasks == []


def test_size_estimate_sums_all_sources(configure, wide):
    configure({BROADCAST_THRESHOLD_KEY: "1m"})
    assert is_broadcastable(wide) and not is_broadcastable(wide.union(wide).union(wide))


def test_not_broadcastable_when_size_is_unknown(spark):
    assert not is_broadcastable(
        spark.createDataFrame(spark.sparkContext.parallelize([(1,)]), "id long")
    )


def test_not_broadcastable_when_broadcast_is_disabled(spark, configure):
    configure(NO_BROADCAST_CONF)
    assert not is_broadcastable(spark.range(1))


@pytest.mark.parametrize(
    ("limit", "passed"), [("1m", range(10_000)), ("300k", range(3))]
)
def test_prefilter_applies_only_above_broadcast_threshold(
    spark, configure, wide, limit, passed
):
    configure({BROADCAST_THRESHOLD_KEY: limit})
    assert set(values(prefilter_by_keys(wide, "id", spark.range(3)), "id")) == set(
        passed
    )
