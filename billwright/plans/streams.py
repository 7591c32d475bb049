"""Streaming jobs that process all available data and then stop.

With a `landing_dir`, a job resumes from its checkpoint and processes newly arrived files. Without
one it runs a backfill: the stored input rows are delivered in several batches, and the job is
stopped and resumed between them.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from billwright.functions.money import STANDARD_TARIFF, Tariff
from billwright.schemas import INVOICES
from billwright.sources.ledgers import INVOICE_OUTCOMES
from billwright.sources.store import Store
from billwright.streaming import jobs, landing
from billwright.streaming.runner import StreamJob

BACKFILL_DELIVERIES = 3


def stream_invoicing(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    landing_dir: str | None = None,
    tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Bill a stream of purchase requests and return the created invoices."""
    store = Store(spark, input_dir, output_dir)
    store.require("customers", "products", "invoices")
    job = partial(jobs.invoicing, tariff=tariff)
    _catch_up(store, job, {"invoice_requests": "request_id"}, landing_dir)
    created = store[INVOICE_OUTCOMES].filter("status = 'CREATED'")
    return created.select("request_id", *INVOICES.columns)


def stream_request_monitor(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    landing_dir: str | None = None,
) -> DataFrame:
    """Count streamed purchase requests, duplicates, malformed baskets and blocked buyers hourly."""
    store = Store(spark, input_dir, output_dir)
    store.require("customers")
    _catch_up(
        store, jobs.request_monitor, {"invoice_requests": "request_id"}, landing_dir
    )
    return store[jobs.HOURLY_REQUESTS]


def stream_customer_spend(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    landing_dir: str | None = None,
) -> DataFrame:
    """Incrementally update each customer's invoice count and spend from a stream of invoices."""
    store = Store(spark, input_dir, output_dir)
    store.require("customers")
    _catch_up(store, jobs.customer_spend, {"invoices": "invoice_id"}, landing_dir)
    return store[jobs.CUSTOMER_TOTALS]


def stream_product_updates(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    landing_dir: str | None = None,
) -> DataFrame:
    """Apply partial updates to the catalogue, handling late, out-of-order and duplicate events."""
    store = Store(spark, input_dir, output_dir)
    store.require("products")
    _catch_up(
        store, jobs.product_updates, {"change_requests": "requested_at"}, landing_dir
    )
    return store[jobs.CURRENT_PRODUCTS]


def stream_invoice_copy(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    landing_dir: str | None = None,
) -> DataFrame:
    """Build invoice documents from streams of headers and lines, and return the new ones."""
    store = Store(spark, input_dir, output_dir)
    store.require("customers", "products", "invoice_docs")
    arrival_order = {"invoices": "invoice_id", "invoice_lines": "invoice_id"}
    _catch_up(store, jobs.invoice_copy, arrival_order, landing_dir)
    return store["invoice_docs"].join(
        store.input["invoice_docs"], "invoice_id", "left_anti"
    )


def _catch_up(
    store: Store,
    job: Callable[..., StreamJob],
    arrival_order: Mapping[str, str],
    landing_dir: str | None,
) -> None:
    def process_available_files(source_dir: str) -> None:
        streams = [
            landing.read_stream(store.spark, source_dir, table)
            for table in arrival_order
        ]
        job(store, *streams).drain()

    if landing_dir is not None:
        process_available_files(landing_dir)
        return
    backfill_dir = f"{store.folder}/_backfill"
    for _ in landing.backfill(
        store.input, arrival_order, backfill_dir, BACKFILL_DELIVERIES
    ):
        process_available_files(backfill_dir)
