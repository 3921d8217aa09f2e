"""Fault injection helpers that simulate executor loss in a local Spark session."""

import threading
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from tests.helpers import assert_rows, rows


def assert_recovers_from_shuffle_loss(spark, query, *args, max_attempts=10):
    """Assert that a query returns the same rows after stage retries. Runs that trigger no retry do not count."""
    expected = rows(query(spark, *args))
    for _ in range(max_attempts):
        with _inject_shuffle_loss(spark) as retried_jobs:
            assert_rows(query(spark, *args), expected)
        if retried_jobs:
            return
    raise AssertionError("No loss made a stage run again.")


@contextmanager
def _inject_shuffle_loss(spark, spared_jobs=4):
    """Unregister all shuffle output while jobs are running, causing fetch failures and upstream stage retries.

    After a job retries a stage, the next `spared_jobs` jobs are skipped. On exit, the yielded list holds
    the IDs of the targeted jobs that retried a stage.
    """
    sc = spark.sparkContext
    stop_event = threading.Event()
    map_output_tracker = sc._jsc.sc().env().mapOutputTracker()
    status_tracker = sc.statusTracker()
    executor_id = sc.getConf().get("spark.executor.id")
    targeted_jobs = []
    retried_jobs = []

    def has_stage_retry(job_id):
        stages = map(
            status_tracker.getStageInfo, status_tracker.getJobInfo(job_id).stageIds
        )
        return any(stage and stage.currentAttemptId for stage in stages)

    def inject_failures():
        while not stop_event.wait(0.005):
            latest_job = max(status_tracker.getActiveJobsIds(), default=-1)
            last_target = max(targeted_jobs, default=-1)
            if latest_job > last_target and not (
                targeted_jobs
                and latest_job <= last_target + spared_jobs
                and has_stage_retry(last_target)
            ):
                map_output_tracker.removeOutputsOnExecutor(executor_id)
                targeted_jobs.append(latest_job)

    with _force_multiple_task_waves(spark), ThreadPoolExecutor(1) as pool:
        injection_future = pool.submit(inject_failures)
        try:
            yield retried_jobs
        finally:
            stop_event.set()
    injection_future.result()
    retried_jobs.extend(filter(has_stage_retry, targeted_jobs))


@contextmanager
def _force_multiple_task_waves(spark):
    """Run more tasks than cores, so that some read the original shuffle output and others the recomputed output."""
    overrides = {
        "spark.sql.shuffle.partitions": str(3 * spark.sparkContext.defaultParallelism),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    original_conf = {key: spark.conf.get(key) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
