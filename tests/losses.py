"""Simulate the loss of all executors by discarding a running session's shuffle output and cached blocks."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import SparkSession

_POLL_SECONDS = 0.05


def simulate_executor_loss(spark: SparkSession) -> None:
    """Mark this host's shuffle output as lost in the scheduler and evict cached blocks without unpersisting."""
    java_context = spark.sparkContext._jsc
    block_manager = java_context.sc().env().blockManager()
    java_context.sc().dagScheduler().workerRemoved(
        "worker", block_manager.blockManagerId().host(), "lost by a test"
    )
    for rdd_id in java_context.getPersistentRDDs().keySet().toArray():
        block_manager.master().removeRdd(rdd_id, True)


@contextmanager
def losing_executors(spark: SparkSession) -> Iterator[None]:
    """Repeatedly simulate executor loss within the context, then assert that at least one stage was retried.

    Each loss waits for the Spark jobs affected by the previous one to finish, so none exhausts its retry limit.
    """
    tracker = spark.sparkContext.statusTracker()
    stop_event = Event()

    def was_retried(job_id: int) -> bool:
        job = tracker.getJobInfo(job_id)
        return any(
            stage and stage.currentAttemptId
            for stage in map(tracker.getStageInfo, job.stageIds if job else ())
        )

    def inject_failures() -> bool:
        affected_jobs, retry_observed = set(), False
        while not stop_event.wait(_POLL_SECONDS):
            if (
                active_jobs := set(tracker.getActiveJobsIds())
            ) and active_jobs.isdisjoint(affected_jobs):
                simulate_executor_loss(spark)
                retry_observed = retry_observed or any(map(was_retried, affected_jobs))
                affected_jobs = active_jobs
        return retry_observed or any(map(was_retried, affected_jobs))

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield
        finally:
            stop_event.set()
    assert future.result(), "no stage had to run again"
