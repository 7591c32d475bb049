"""Streaming job definitions. Each accepts any streaming source and writes incrementally.

No job uses a watermark, so late invoices and calls are never dropped. Aggregations keyed on master
data use Spark's state store. State that grows with the stream, such as processed ids, is stored in
published tables, and each micro-batch reads only the id ranges it covers.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, isnotnull, lit, struct

from billwright.functions.money import STANDARD_TARIFF, Tariff, or_zero
from billwright.operators import maintenance, monitoring, nesting
from billwright.plans.invoicing_runs import bill
from billwright.schemas import CUSTOMERS, INVOICES, PRODUCTS
from billwright.sources import ledgers
from billwright.sources.releases import Release
from billwright.sources.scratch import materialize
from billwright.sources.store import Append, Replace, Store, Upsert
from billwright.streaming.runner import StreamJob

CUSTOMER_TOTALS = "customer_totals"
CURRENT_PRODUCTS = "current_products"
HOURLY_REQUESTS = "hourly_requests"
MONITORED_REQUESTS = "monitored_requests"
RECEIVED_INVOICE_PARTS = "received_invoice_parts"


def invoicing(
    store: Store, requests: DataFrame, tariff: Tariff = STANDARD_TARIFF
) -> StreamJob:
    """Deduplicate and bill incoming requests. Stock and invoice numbers persist across batches."""
    initial_last_id = ledgers.last_id(store, INVOICES)

    def stage_batch(batch_df: DataFrame) -> Release:
        pending_df = ledgers.filter_unprocessed_calls(
            store, batch_df, ledgers.INVOICE_OUTCOMES
        )
        saved_last_id = store.counter(ledgers.last_id_counter(INVOICES))
        last_id = (
            initial_last_id
            if saved_last_id is None
            else max(saved_last_id, initial_last_id)
        )
        changes, counters = bill(
            store, pending_df, last_id, tariff, rewrite_catalogue=False
        )
        return store.stage(changes, counters, copy_input=False)

    return StreamJob("invoicing", store, requests, stage_batch)


def customer_spend(store: Store, invoices: DataFrame) -> StreamJob:
    """Maintain each customer's invoice count, spend and last invoice date in `customer_totals`."""
    running_totals_df = invoices.groupBy("customer_id").agg(
        count("*").alias("invoice_count"),
        F.sum("gross_total").alias("total_spent"),
        F.max("invoice_date").alias("last_invoice_date"),
    )

    def build_totals(updates_df: DataFrame, how: str) -> DataFrame:
        joined_df = store["customers"].join(updates_df, "customer_id", how)
        return joined_df.select(
            "customer_id",
            "first_name",
            "last_name",
            coalesce("invoice_count", lit(0)).alias("invoice_count"),
            or_zero("total_spent").alias("total_spent"),
            "last_invoice_date",
        )

    def stage_batch(batch_df: DataFrame) -> Release:
        if CUSTOMER_TOTALS not in store:
            return store.stage(
                {CUSTOMER_TOTALS: Replace(build_totals(batch_df, "left"))}
            )
        return store.stage(
            {CUSTOMER_TOTALS: Upsert(build_totals(batch_df, "inner"), CUSTOMERS.key)}
        )

    return StreamJob(
        "customer_spend", store, running_totals_df, stage_batch, output_mode="update"
    )


def product_updates(store: Store, calls: DataFrame) -> StreamJob:
    """Maintain the catalogue in `current_products`, tolerating out-of-order and duplicate updates.

    Each field takes its value from the highest request id that sets it, so a late call may be
    applied to one field but already be superseded for another.
    """
    latest_df = maintenance.latest_values(
        PRODUCTS, calls.filter("call_name = 'update_product'")
    )

    def merge_updates(updates_df: DataFrame, how: str) -> DataFrame:
        merged_df = maintenance.overwrite_values(
            PRODUCTS, store["products"], updates_df, how
        )
        return merged_df.select(*PRODUCTS.columns, "last_request_id")

    def stage_batch(batch_df: DataFrame) -> Release:
        if CURRENT_PRODUCTS not in store:
            return store.stage(
                {CURRENT_PRODUCTS: Replace(merge_updates(batch_df, "left"))}
            )
        return store.stage(
            {CURRENT_PRODUCTS: Upsert(merge_updates(batch_df, "inner"), PRODUCTS.key)}
        )

    return StreamJob(
        "product_updates", store, latest_df, stage_batch, output_mode="update"
    )


def request_monitor(store: Store, requests: DataFrame) -> StreamJob:
    """Maintain hourly counts of requests, redeliveries and errors in `hourly_requests`.

    The table has only one row per hour, so each batch overwrites it in full.
    """

    def stage_batch(batch_df: DataFrame) -> Release:
        new_df = ledgers.filter_unprocessed_calls(store, batch_df, MONITORED_REQUESTS)
        prior_df = store[HOURLY_REQUESTS] if HOURLY_REQUESTS in store else None
        counts_df = monitoring.hourly_counts(
            batch_df, new_df, store["customers"], prior_df
        )
        ledger_append = Append(new_df.select("request_id"))
        return store.stage(
            {HOURLY_REQUESTS: Replace(counts_df), MONITORED_REQUESTS: ledger_append}
        )

    return StreamJob("request_monitor", store, requests, stage_batch)


def invoice_copy(store: Store, invoices: DataFrame, lines: DataFrame) -> StreamJob:
    """Upsert invoices into `invoice_docs` as their headers and lines arrive, in either order.

    Incoming records are appended to `received_invoice_parts`, from which each batch rebuilds the
    affected documents. Documents that this job did not create are never modified.
    """
    headers_df = invoices.select("invoice_id", struct("*").alias("header"))
    items_df = lines.select("invoice_id", struct("*").alias("line"))
    is_header = isnotnull("header")

    def stage_batch(batch_df: DataFrame) -> Release:
        in_range = ledgers.in_id_ranges(batch_df, "invoice_id")
        external_df = store["invoice_docs"].filter(in_range)
        parts_df = batch_df.withColumn("is_new", lit(True))
        if RECEIVED_INVOICE_PARTS in store:
            prior_df = store[RECEIVED_INVOICE_PARTS].filter(in_range)
            external_df = external_df.join(
                prior_df.filter(is_header), "invoice_id", "left_anti"
            )
            affected_df = prior_df.join(
                batch_df.select("invoice_id").distinct(), "invoice_id", "left_semi"
            )
            parts_df = parts_df.unionByName(
                affected_df.withColumn("is_new", lit(False))
            )
        parts_df = materialize(parts_df.join(external_df, "invoice_id", "left_anti"))

        documents_df = nesting.nest_invoices(
            parts_df.filter(is_header).select("header.*"),
            parts_df.filter(~is_header).select("line.*"),
            store["customers"],
            store["products"],
        )
        changes = {
            "invoice_docs": Upsert(documents_df, INVOICES.key),
            RECEIVED_INVOICE_PARTS: Append(parts_df.filter("is_new").drop("is_new")),
        }
        return store.stage(changes, copy_input=False)

    stream_df = headers_df.unionByName(items_df, allowMissingColumns=True)
    return StreamJob("invoice_copy", store, stream_df, stage_batch)
