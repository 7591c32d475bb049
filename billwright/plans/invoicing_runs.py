"""Shared logic for a single invoicing run against a store.

Batch and streaming invoicing both use this module and share one outcome ledger, so either can
resume where the other stopped.

Decrementing stock before billing updates `products` and records the units in `stock_holds`. The
next job to process those requests releases the holds first, so units are never deducted twice.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from billwright.functions.money import Tariff
from billwright.operators.invoicing import InvoicingRun, create_invoices
from billwright.operators.joins import clear_output_partitioning
from billwright.schemas import INVOICES, PRODUCTS
from billwright.sources.ledgers import INVOICE_OUTCOMES, STOCK_HOLDS, last_id_counter
from billwright.sources.store import Append, Change, Replace, Store, Upsert

RUN_COUNTER = "invoicing_runs"
HOLD_COUNTER = "stock_is_held"


def released_products(store: Store) -> DataFrame:
    """Return the products with any units held for pending requests added back to stock."""
    if not store.counter(HOLD_COUNTER):
        return store["products"]
    stock = (col("stock") + coalesce("units_held", lit(0))).cast("int")
    with_holds = store["products"].join(store[STOCK_HOLDS], "product_id", "left")
    return clear_output_partitioning(
        with_holds.withColumn("stock", stock).select(*PRODUCTS.columns)
    )


def bill(
    store: Store,
    requests: DataFrame,
    last_invoice_id: int,
    tariff: Tariff,
    rewrite_catalogue: bool = True,
) -> tuple[dict[str, Change], dict[str, int]]:
    """Bill the requests and return the changes and counters to publish together.

    Small, frequent runs pass `rewrite_catalogue=False` to upsert only the products that sold.
    """
    products = released_products(store)
    run = create_invoices(
        requests, store["customers"], products, last_invoice_id, tariff
    )
    return build_run_changes(store, requests, run, rewrite_catalogue)


def build_run_changes(
    store: Store, requests: DataFrame, run: InvoicingRun, rewrite_catalogue: bool = True
) -> tuple[dict[str, Change], dict[str, int]]:
    """Build the changes and counters for a run based on `released_products`."""
    run_no = (store.counter(RUN_COUNTER) or 0) + 1
    if rewrite_catalogue or store.counter(HOLD_COUNTER):
        stock_change = Replace(run.products.select(*PRODUCTS.columns))
    else:
        stock_change = Upsert(
            run.products.filter("units_sold > 0").select(*PRODUCTS.columns),
            PRODUCTS.key,
        )
    rejected = run.outcomes.filter("status != 'CREATED'").select("request_id", "status")
    changes = {
        "invoices": Append(run.invoices),
        "invoice_lines": Append(run.lines),
        "products": stock_change,
        INVOICE_OUTCOMES: Append(run.outcomes.withColumn("run_no", lit(run_no))),
        "rejected_requests": Append(requests.join(rejected, "request_id")),
    }
    counters = {last_id_counter(INVOICES): run.last_invoice_id, RUN_COUNTER: run_no}
    if store.counter(HOLD_COUNTER):
        changes[STOCK_HOLDS], counters[HOLD_COUNTER] = (
            Replace(store[STOCK_HOLDS].limit(0)),
            0,
        )
    return changes, counters
