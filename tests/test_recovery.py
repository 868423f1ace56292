"""Test that recomputing shuffle output after executor loss produces the same rows."""

from concurrent.futures import ThreadPoolExecutor, wait

import pytest

from tallyhouse.plans import changes, tracks
from tests.test_queries import check

# Spark aborts a stage after four consecutive failed attempts.
NUM_FAILURES = 3


@pytest.mark.parametrize("query", [tracks.tracks_load, changes.products_replay])
def test_ids_and_salts_are_stable_after_shuffle_output_loss(
    spark, odd_dir, tight_limits, query
):
    map_output_tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    executor_id = spark.conf.get("spark.executor.id")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(check, spark, query, odd_dir)
        for _ in range(NUM_FAILURES):
            wait([future], timeout=1.2)
            map_output_tracker.removeOutputsOnExecutor(executor_id)
        future.result()
