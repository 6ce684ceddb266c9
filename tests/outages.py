"""Simulate executor loss by dropping a running job's shuffle output."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from threading import Event

from py4j.protocol import Py4JJavaError


@contextmanager
def losing_shuffles(spark):
    """Unregister each shuffle's map output once, as soon as it is fully written."""
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    stop_event, dropped_ids = Event(), set()

    def get_shuffle_ids():
        return set(map(int, tracker.shuffleStatuses().keys().mkString(" ").split()))

    def drop_completed_shuffles(preexisting_ids):
        while not stop_event.wait(0.01):
            for shuffle_id in get_shuffle_ids() - preexisting_ids - dropped_ids:
                # Spark may clean up a shuffle between any two of these calls.
                with suppress(Py4JJavaError):
                    if tracker.findMissingPartitions(shuffle_id).get().isEmpty():
                        tracker.unregisterAllMapAndMergeOutput(shuffle_id)
                        dropped_ids.add(shuffle_id)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_completed_shuffles, get_shuffle_ids())
        try:
            yield
        finally:
            stop_event.set()
    future.result()
    assert dropped_ids, "The job ended before any shuffle was lost."
