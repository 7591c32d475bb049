"""Invoicing jobs, from parsing baskets to publishing a full run."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from billwright.functions.money import STANDARD_TARIFF, Tariff
from billwright.operators import baskets, invoicing, numbering, pricing
from billwright.plans.invoicing_runs import HOLD_COUNTER, bill, released_products
from billwright.schemas import INVOICES, PRODUCTS
from billwright.sources.ledgers import (
    INVOICE_OUTCOMES,
    STOCK_HOLDS,
    last_id,
    pending_calls,
    filter_unprocessed_calls,
)
from billwright.sources.scratch import scratch_scope
from billwright.sources.store import Replace, Store
from billwright.sources.tables import Tables, distinct_calls

FIRST_RUN_CUTOFF = datetime(2026, 2, 15, tzinfo=timezone.utc)

_BILLING_TABLES = (
    "invoice_requests",
    "customers",
    "products",
    "invoices",
    "invoice_lines",
)


def build_requests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Convert stored invoices back into JSON purchase requests for repeat orders or replay."""
    tables = Tables(spark, input_dir)
    return baskets.build_requests(tables["invoices"], tables["invoice_lines"])


def parse_items(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse the requests' JSON baskets into typed item rows."""
    return baskets.parse_items(
        distinct_calls(Tables(spark, input_dir)["invoice_requests"])
    )


def consolidate_items(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sum the quantities of each product within each basket."""
    items = baskets.consolidate_items(parse_items(spark, input_dir))
    return items.filter(isnotnull("product_id")).drop("missing_field")


def number_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign invoice line numbers to the products in each basket."""
    lines = pricing.number_lines(consolidate_items(spark, input_dir))
    return lines.select("request_id", "line_no", "product_id", "quantity")


def price_lines(
    spark: SparkSession, input_dir: str, *, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Price the sellable lines of each basket, applying volume discounts."""
    products = Tables(spark, input_dir)["products"]
    return pricing.price_lines(consolidate_items(spark, input_dir), products, tariff)


def total_invoices(
    spark: SparkSession, input_dir: str, *, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Compute each request's net total, VAT and gross total without allocating stock."""
    return pricing.total_invoices(price_lines(spark, input_dir, tariff=tariff), tariff)


def validate_requests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Validate purchase requests and report the first failed check for each."""
    tables = Tables(spark, input_dir)
    requests = distinct_calls(tables["invoice_requests"])
    return invoicing.validate_requests(
        requests, tables["customers"], tables["products"]
    )


def allocate_stock(spark: SparkSession, input_dir: str) -> DataFrame:
    """Allocate stock to valid requests in FIFO order, with no partial fulfilment."""
    tables = Tables(spark, input_dir)
    requests = distinct_calls(tables["invoice_requests"])
    return invoicing.allocate_stock(requests, tables["customers"], tables["products"])


def assign_ids(
    spark: SparkSession, input_dir: str, *, last_ticket: int = 0
) -> DataFrame:
    """Assign purchase requests gapless ticket numbers after `last_ticket`, in request order."""
    requests = distinct_calls(
        Tables(spark, input_dir)["invoice_requests"].select("request_id")
    )
    return numbering.assign_ids(requests, ["request_id"], "ticket_no", last_ticket)[0]


def create_invoices(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    tariff: Tariff = STANDARD_TARIFF,
    requested_before: datetime | None = None,
) -> DataFrame:
    """Bill the purchase requests that have no outcome yet, and return all saved outcomes.

    Publishes `invoices`, `invoice_lines`, `products`, `invoice_outcomes` and `rejected_requests`.
    A later run on the same output resumes from this run's closing stock and last invoice id.
    """
    store = Store(spark, input_dir, output_dir)
    store.require(*_BILLING_TABLES)
    _bill_pending(store, tariff, requested_before)
    return store[INVOICE_OUTCOMES].select("request_id", "status", *INVOICES.columns)


def append_invoice_lines(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Bill the pending requests and return the stored lines with the new ones appended."""
    store = Store(spark, input_dir, output_dir)
    store.require(*_BILLING_TABLES)
    _bill_pending(store, tariff)
    return store["invoice_lines"]


def decrement_stock(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Decrement stock for the pending requests and report closing stock and unfulfilled demand.

    Publishes `products` with the closing stock. No invoice is issued, so the units are also
    recorded in `stock_holds` to prevent a rerun or a later billing run from deducting them again.
    """
    store = Store(spark, input_dir, output_dir)
    store.require("invoice_requests", "customers", "products")
    requests = pending_calls(store, "invoice_requests")
    products = released_products(store)
    decisions = invoicing.decide_requests(
        requests, store["customers"], products, tariff
    )
    closing_stock = invoicing.compute_closing_stock(products, decisions)
    holds = closing_stock.filter("units_sold > 0").selectExpr(
        "product_id", "units_sold AS units_held"
    )
    store.publish(
        {
            "products": Replace(closing_stock.select(*PRODUCTS.columns)),
            STOCK_HOLDS: Replace(holds),
        },
        {HOLD_COUNTER: 1},
    )
    return closing_stock.selectExpr(
        "product_id",
        "opening_stock",
        "units_sold",
        "stock AS closing_stock",
        "refused_quantity",
    )


def resume_invoicing(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    tariff: Tariff = STANDARD_TARIFF,
    requested_before: datetime = FIRST_RUN_CUTOFF,
) -> DataFrame:
    """Simulate failure recovery: bill in two runs, interrupting and restarting the second.

    The first run processes requests made before `requested_before`. The second is aborted
    mid-write, with its invoices and stock staged but not its lines and outcomes. It is then
    restarted from the state in the output directory.
    """
    store = Store(spark, input_dir, output_dir)
    store.require(*_BILLING_TABLES)
    _bill_pending(store, tariff, requested_before)

    with scratch_scope(spark):
        requests = pending_calls(store, "invoice_requests")
        changes, _ = bill(store, requests, last_id(store, INVOICES), tariff)
        store.stage({name: changes[name] for name in ("invoices", "products")})

    restarted_store = Store(spark, input_dir, store.folder)
    _bill_pending(restarted_store, tariff)
    outcomes = restarted_store[INVOICE_OUTCOMES]
    return outcomes.select(
        "request_id", "run_no", "status", "invoice_id", "gross_total"
    )


def _bill_pending(
    store: Store, tariff: Tariff, requested_before: datetime | None = None
) -> None:
    request_log = store["invoice_requests"]
    if requested_before is not None:
        request_log = request_log.filter(col("requested_at") < requested_before)
    requests = filter_unprocessed_calls(store, request_log, INVOICE_OUTCOMES)
    if INVOICE_OUTCOMES in store and requests.isEmpty():
        return
    with scratch_scope(store.spark):
        store.publish(*bill(store, requests, last_id(store, INVOICES), tariff))
