"""Tests that multi-step jobs return the same rows when shuffle and cached data are lost after each step."""

import pytest

from askmill.registry import JOBS
from tests.support import assert_survives_executor_loss, simulate_executor_loss


def test_executor_loss_forces_recomputation_of_shuffled_and_cached_data(spark):
    call_count = spark.sparkContext.accumulator(0)

    def count_calls(batches):
        call_count.add(1)
        return batches

    df = (
        spark.range(10, numPartitions=1)
        .mapInArrow(count_calls, "id long")
        .repartition(2, "id")
        .persist()
    )
    assert (df.count(), df.count(), call_count.value) == (10, 10, 1)
    simulate_executor_loss(spark)
    assert (df.count(), call_count.value) == (10, 2)
    df.unpersist()


@pytest.mark.parametrize(
    "name", ["hops_from_top_authors", "user_components", "user_view_ranking"]
)
def test_executor_loss_does_not_change_results(spark, samples, name):
    assert_survives_executor_loss(spark, JOBS[name], str(samples / "sf0.001"))
