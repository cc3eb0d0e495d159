"""Test that results are unchanged when shuffle output is lost, as on executor failure."""

import random
import threading
from contextlib import contextmanager

import pytest

from cleanmart.queries import cleaning
from tests import brute_force as brute
from tests.helpers import assert_same_rows

LOSSES_PER_SECOND = 8
MAX_LOSSES = 60


@contextmanager
def losing_shuffle_output(spark):
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = threading.Event()

    def remove_shuffle_outputs():
        for _ in range(MAX_LOSSES):
            if stop_event.wait(random.expovariate(LOSSES_PER_SECOND)):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    thread = threading.Thread(target=remove_shuffle_outputs)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


def get_retried_stages(spark):
    tracker = spark.sparkContext.statusTracker()
    jobs = filter(
        None, map(tracker.getJobInfo, sorted(tracker.getJobIdsForGroup())[-100:])
    )
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    return [stage for stage in stages if stage.currentAttemptId > 0]


def test_cleaning_and_row_numbering_tolerate_shuffle_loss(spark, odd_dir):
    input_tables = ("web_orders", "catalog_orders", "product_master")
    expected = brute.integrate(*(brute.table(odd_dir, name) for name in input_tables))
    for _ in range(5):
        with losing_shuffle_output(spark):
            result_df = cleaning.integrate_orders(spark, odd_dir)
        assert_same_rows(result_df, expected)
        if get_retried_stages(spark):
            return
    pytest.skip("no loss happened to hit a running stage")
