"""Test that results stay correct when all shuffle outputs and cached blocks are lost mid-job."""

from concurrent.futures import ThreadPoolExecutor, wait

import pytest

from tests.comparison import assert_matches_reference_sql
from wattweave.cli import QUERIES

# Spark aborts a stage after four consecutive failed attempts.
MAX_EXECUTOR_LOSSES = 3


def simulate_executor_loss(spark):
    """Remove all shuffle outputs and cached blocks, as Spark does when an executor is lost."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(java_context.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "name", ["pv_savings_report", "ingest_telemetry_stream", "cadence_compliance"]
)
def test_job_recovers_from_executor_loss(spark, messy_dir, name):
    tracker = spark.sparkContext.statusTracker()
    n_losses = 0

    def has_active_shuffle_job():
        jobs = map(tracker.getJobInfo, tracker.getActiveJobsIds())
        return any(job and len(job.stageIds) > 1 for job in jobs)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(lambda: QUERIES[name](spark, messy_dir).toArrow())
        while n_losses < MAX_EXECUTOR_LOSSES and not wait([future], timeout=0.01).done:
            if has_active_shuffle_job():
                simulate_executor_loss(spark)
                n_losses += 1
                wait([future], timeout=1.5)
    assert n_losses > 0
    assert_matches_reference_sql(name, future.result(), messy_dir)
