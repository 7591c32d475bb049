"""Replay sales and maintenance calls in event order, using point-in-time state for each sale.

Sales do not affect prices, newly assigned ids or a customer's active flag, so each request is first
quoted as of its position in the timeline. A call that sets a product's stock starts a new lot. Lots
are allocated as separate products, with the same first come, first served rule as plain invoicing.

Deletes and sales form the only circular dependency. A customer without invoices is removed by their
first delete unless a sale precedes it, in which case they can never be deleted. The first pass
assumes that every customer with a valid request before the delete is retained. Stock is reallocated
only if that assumption was wrong for a customer with later requests. Each pass resolves at least
the earliest such customer, and reads only the claims on lots that may run out.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    isnotnull,
    lit,
    max_by,
    monotonically_increasing_id,
    when,
)

from billwright.functions.arrays import unnest
from billwright.functions.money import Tariff
from billwright.operators import baskets, invoicing, maintenance, stock
from billwright.operators.joins import (
    first_calls,
    join_summary,
    anti_join,
    union_all,
    union_allow_missing_columns,
    with_match_flag,
)
from billwright.operators.numbering import assign_ids
from billwright.operators.timeline import Timeline
from billwright.schemas import CUSTOMERS, INVOICES, PHONES, PRODUCTS, Table
from billwright.session import run_concurrently
from billwright.sources.scratch import materialize

SALE_CALL = "create_invoice"
CHANGE_CALLS = (*maintenance.CUSTOMER_CALLS, *maintenance.PRODUCT_CALLS)


@dataclass(frozen=True)
class ShopReplayResult:
    """The result of replaying a call log. `sales` has the new invoices and the final catalogue."""

    outcomes: DataFrame
    sales: invoicing.InvoicingRun
    customers: DataFrame
    phones: DataFrame
    last_ids: dict[Table, int]
    last_call_no: int


def with_call_times(calls: DataFrame, log: DataFrame) -> DataFrame:
    """Add `called_at`, the running maximum of `requested_at`, which preserves the log's order."""
    times = log.groupBy("request_id").agg(F.max("requested_at").alias("requested_at"))
    times = materialize(times.withColumn("log", lit(0)))
    timeline = Timeline.fit(times, "log", ["request_id"])
    times = timeline.with_preceding(times, highest={"called_at": col("requested_at")})
    called_at = greatest("called_at", "requested_at").alias("called_at")
    return calls.join(times.select("request_id", called_at), "request_id")


def replay_calls(
    tables: Mapping[Table, DataFrame],
    requests: DataFrame,
    changes: DataFrame,
    last_ids: Mapping[Table, int],
    last_call_no: int,
    tariff: Tariff,
) -> ShopReplayResult:
    """Apply purchase requests and `CHANGE_CALLS` in `called_at` order, with changes first on ties.

    Each outcome has the call's sequence number as `call_no` and the status its standalone job would
    return. Accepted calls also have the affected row's `entity_id` and, for sales, the totals.
    """
    spark = requests.sparkSession
    calls = union_allow_missing_columns(
        [changes, requests.withColumn("call_name", lit(SALE_CALL))]
    )
    calls = calls.withColumn("is_sale", col("call_name") == SALE_CALL)
    order_by = ["called_at", "is_sale", "request_id"]
    calls, last_call_no = assign_ids(calls, order_by, "call_no", last_call_no)

    def filter_calls(*call_names: str) -> DataFrame:
        """Filter by call name and set `request_id`, which the operators sort by, to `call_no`."""
        return calls.filter(col("call_name").isin(*call_names)).withColumn(
            "request_id", calls.call_no
        )

    sales = filter_calls(SALE_CALL)
    customer_calls = filter_calls(*maintenance.CUSTOMER_CALLS)
    product_calls = filter_calls(*maintenance.PRODUCT_CALLS)
    customer_states, versions, product_result = run_concurrently(
        spark,
        [
            partial(
                _visits, tables[CUSTOMERS], customer_calls, sales, last_ids[CUSTOMERS]
            ),
            partial(
                _product_versions, tables[PRODUCTS], product_calls, last_ids[PRODUCTS]
            ),
            partial(
                maintenance.maintain_products,
                tables[PRODUCTS],
                product_calls,
                last_ids[PRODUCTS],
            ),
        ],
    )
    deletes = first_calls(
        customer_states.filter("NOT is_sale AND is_known"), "customer_id"
    )
    deletes = anti_join(deletes, tables[INVOICES], "customer_id")
    resolved = _resolve_quote_statuses(
        _quote_sales(sales, customer_states, versions, tariff), deletes
    )
    original_ids = calls.filter("is_sale").select("call_no", "request_id")
    final_quotes = resolved.withColumnRenamed("request_id", "call_no").join(
        original_ids, "call_no"
    )
    final_quotes = materialize(final_quotes.drop("call_no"))

    accepted_quotes = final_quotes.filter("status = 'CREATED'")
    invoiced_customers = union_all(
        df.select("customer_id") for df in (tables[INVOICES], accepted_quotes)
    )
    maintain = partial(
        maintenance.maintain_customers,
        tables[CUSTOMERS],
        invoiced_customers,
        customer_calls,
    )
    invoicing_run, (customer_result, deleted_customers) = run_concurrently(
        spark,
        [
            partial(
                invoicing.issue_invoices,
                final_quotes,
                product_result.rows,
                last_ids[INVOICES],
            ),
            partial(maintain, last_ids[CUSTOMERS]),
        ],
    )
    change_outcomes = [
        customer_result.outcomes.withColumnRenamed("customer_id", "entity_id"),
        product_result.outcomes.withColumnRenamed("product_id", "entity_id"),
    ]
    return ShopReplayResult(
        outcomes=_outcomes(calls, union_all(change_outcomes), invoicing_run.outcomes),
        sales=replace(
            invoicing_run,
            products=_compute_closing_stock(
                product_result.rows, versions, accepted_quotes
            ),
        ),
        customers=customer_result.rows,
        phones=maintenance.exclude_deleted_rows(tables[PHONES], deleted_customers),
        last_ids={CUSTOMERS: customer_result.last_id, PRODUCTS: product_result.last_id},
        last_call_no=last_call_no,
    )


def _versions(
    table: Table,
    existing_rows: DataFrame,
    calls: DataFrame,
    last_id: int,
    fields: Sequence[str],
) -> DataFrame:
    """Return a version of `fields` for each stored row (at `request_id` 0) and each valid call.

    `is_known` is set only for stored or created rows. An update that precedes the create of its id
    is harmless, because a create sets all required fields.
    """
    actions = maintenance.as_actions(table, calls)
    created, _ = maintenance.create_rows(
        table, actions.filter("action = 'create'"), last_id
    )
    initial_versions = union_allow_missing_columns(
        [existing_rows.withColumn("request_id", lit(0)), created]
    )
    is_update = col("action").isin("update", "deactivate")
    is_valid = maintenance.update_status(table, exists=lit(True)) == "UPDATED"
    values = maintenance.get_assigned_values(table, col("action"))
    updates = actions.filter(is_update & is_valid).withColumns(values)
    versions = [initial_versions.withColumn("is_known", lit(True)), updates]
    columns = [table.id, "request_id", "is_known", *fields]
    return (
        union_allow_missing_columns(versions)
        .filter(isnotnull(table.id))
        .select(*columns)
    )


def _join_as_of(probes: DataFrame, versions: DataFrame, key: str) -> DataFrame:
    """As-of join each probe row to the latest preceding non-null value of each versioned field."""
    fields = {
        name: col(name) for name in versions.columns if name not in (key, "request_id")
    }
    events = materialize(
        union_allow_missing_columns(
            [probes.withColumn("is_probe", lit(True)), versions]
        )
    )
    history = Timeline.fit(events, key, ["request_id"]).with_preceding(
        events, latest=fields
    )
    return history.filter("is_probe").drop("is_probe")


def _visits(
    customers: DataFrame, calls: DataFrame, sales: DataFrame, last_id: int
) -> DataFrame:
    """Look up `is_known` and `active` as of each sale and delete, ignoring earlier deletes."""
    probes = sales.unionByName(calls.filter("call_name = 'delete_customer'"))
    probes = probes.select("request_id", "customer_id", "is_sale")
    versions = _versions(CUSTOMERS, customers, calls, last_id, ["active"])
    return materialize(_join_as_of(probes, versions, "customer_id"))


def _product_versions(products: DataFrame, calls: DataFrame, last_id: int) -> DataFrame:
    """Build the price and stock history, materialized so that the generated lot ids are stable."""
    versions = _versions(PRODUCTS, products, calls, last_id, ["price", "stock"])
    lot = when(isnotnull("stock"), monotonically_increasing_id())
    return materialize(
        versions.withColumnRenamed("price", "unit_price").withColumn("lot", lot)
    )


def _quote_sales(
    sales: DataFrame, customer_states: DataFrame, versions: DataFrame, tariff: Tariff
) -> DataFrame:
    ineligible = customer_states.filter("(is_known AND active) IS NOT TRUE")
    sales = sales.select("request_id", "requested_at", "customer_id", "items_json")
    sales = with_match_flag(sales, ineligible, "request_id", "is_barred")
    items = _join_as_of(
        baskets.consolidate_items(baskets.shred_baskets(sales)), versions, "product_id"
    )
    items = items.withColumn("unit_price", when(col("is_known"), col("unit_price")))
    return invoicing.quote_items(items, tariff, carried=["lot"])


def _resolve_quote_statuses(quotes: DataFrame, deletes: DataFrame) -> DataFrame:
    """Resolve each quote's final status, given the first delete of each uninvoiced customer."""
    quotes = materialize(quotes)
    claims = invoicing.stock_claims(quotes, stock_key="lot")
    affected_quotes = join_summary(
        quotes, deletes.toDF("customer_id", "delete_no"), "customer_id", "inner"
    )
    is_late = (col("request_id") > col("delete_no")).alias("is_late")
    affected_quotes = affected_quotes.select(
        "request_id", "customer_id", "status", "too_large", is_late
    )
    affected_quotes = materialize(affected_quotes)
    after_delete = affected_quotes.filter(
        "is_late AND status NOT IN ('MALFORMED_JSON', 'EMPTY_BASKET')"
    )
    before_delete = affected_quotes.filter(
        "NOT is_late AND status = 'VALID' AND NOT too_large"
    )

    def find_retained_customers(sales: DataFrame) -> DataFrame:
        return materialize(
            sales.select("customer_id").intersect(after_delete.select("customer_id"))
        )

    retained = find_retained_customers(before_delete)
    while True:
        orphaned = materialize(
            after_delete.join(retained, "customer_id", "left_anti").select("request_id")
        )
        active_claims = materialize(claims.join(orphaned, "request_id", "left_anti"))
        shortages = stock.serve_claims(active_claims)
        previous = retained
        retained = find_retained_customers(
            before_delete.join(shortages, "request_id", "left_anti")
        )
        if previous.subtract(retained).union(retained.subtract(previous)).isEmpty():
            break
    status = when(col("is_orphaned"), "INVALID_CUSTOMER").otherwise(col("status"))
    quotes = with_match_flag(quotes, orphaned, "request_id", "is_orphaned")
    quotes = quotes.withColumn("status", status).drop("is_orphaned")
    return invoicing.decide_quotes(quotes, shortages)


def _compute_closing_stock(
    products: DataFrame, versions: DataFrame, accepted_quotes: DataFrame
) -> DataFrame:
    """Subtract from each product's stock the units sold since that stock was last set."""
    lots = versions.filter("lot IS NOT NULL").groupBy("product_id")
    latest_lots = lots.agg(max_by("lot", "request_id").alias("lot")).select("lot")
    sold_lines = unnest(
        accepted_quotes, "lines", ["product_id", "quantity", "lot"], carried=[]
    )
    return stock.decrement_stock(
        products, join_summary(sold_lines, latest_lots, "lot", "left_semi")
    )


def _outcomes(
    calls: DataFrame, change_outcomes: DataFrame, sale_outcomes: DataFrame
) -> DataFrame:
    call_columns = ["call_name", "request_id", "call_no"]
    change_outcomes = change_outcomes.withColumnRenamed("request_id", "call_no")
    changes = (
        calls.filter("NOT is_sale")
        .select(*call_columns)
        .join(change_outcomes, "call_no")
    )
    sales = (
        calls.filter("is_sale").select(*call_columns).join(sale_outcomes, "request_id")
    )
    entity_id = when(
        col("status").isin(*maintenance.ACCEPTED_STATUSES), col("entity_id")
    )
    return union_allow_missing_columns(
        [changes, sales.withColumnRenamed("invoice_id", "entity_id")]
    ).select(
        *call_columns,
        "status",
        entity_id.alias("entity_id"),
        "net_total",
        "vat",
        "gross_total"
    )
