"""Tests that results are unchanged when shuffle output is lost mid-job and recomputed."""

import random
import threading
from contextlib import contextmanager

from billwright.plans import analytics, equivalent_sql, invoicing, maintenance, reports
from billwright.session import MIN_SLICE_ROWS
from tests.support import assert_same_rows, records, settings

MANY_TASKS_CONF = {
    MIN_SLICE_ROWS: 20,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def losing_shuffle_output(spark, losses=100):
    """Simulate losing the only executor by unregistering its map outputs at random intervals."""
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = threading.Event()
    rng = random.Random(5)

    def remove_map_outputs():
        for _ in range(losses):
            if not stop_event.wait(rng.expovariate(10)):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    fault_injector = threading.Thread(target=remove_map_outputs)
    fault_injector.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_injector.join()


def test_numbering_and_running_totals_are_stable_after_shuffle_loss(
    spark, shop, events
):
    for job in (
        invoicing.create_invoices,
        maintenance.create_customers,
        reports.invoices_by_date,
        analytics.customer_statements,
    ):
        with settings(spark, MANY_TASKS_CONF), losing_shuffle_output(spark):
            result = records(job(spark, shop.dir))
        assert_same_rows(result, shop.sql(equivalent_sql()[job.__name__]))

    assert events.fetch_failures() > 0
