"""Create invoices from purchase requests, as if processed sequentially in id order.

A request has a unique `request_id`, `requested_at`, `customer_id` and `items_json`. It gets the
first matching status below, and only CREATED modifies any data:

- MALFORMED_JSON: the basket text is not valid JSON
- EMPTY_BASKET: the basket is missing, `[]` or `{}`
- INVALID_CUSTOMER: the customer is null, unknown or inactive
- NO_VALID_ITEMS: the basket is not an array
- INVALID_ITEM: an element is missing a key, or a product id or summed quantity is invalid
- NON_POSITIVE_QUANTITY: a product's quantities sum to zero or less
- UNKNOWN_PRODUCT: a product is not in the catalogue
- INSUFFICIENT_STOCK: a product's quantity exceeds the stock remaining after earlier invoices
- AMOUNT_OVERFLOW: a subtotal or total is too large to be stored
- CREATED
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bool_or,
    col,
    collect_list,
    inline,
    isnotnull,
    isnull,
    posexplode,
    sort_array,
    struct,
    when,
)

from billwright.functions.arrays import unnest
from billwright.functions.dates import utc_day
from billwright.functions.money import STANDARD_TARIFF, Tariff, or_zero, overflows
from billwright.operators import baskets, pricing, stock
from billwright.operators.joins import with_match_flag
from billwright.operators.numbering import assign_ids
from billwright.schemas import AMOUNT, INVOICE_LINES, INVOICES
from billwright.sources.scratch import materialize

_TOTAL_COLUMNS = ("net_total", "vat", "gross_total")
_STOCK_FIELDS = ("product_id", "quantity", "stock")


@dataclass(frozen=True)
class InvoicingRun:
    """The result of processing a batch of requests.

    `outcomes` has every request's status and, if CREATED, its invoice header. `invoices` and
    `lines` hold only the new rows. `products` is the full catalogue, with `units_sold`.
    """

    outcomes: DataFrame
    invoices: DataFrame
    lines: DataFrame
    products: DataFrame
    last_invoice_id: int


def quote_requests(
    requests: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Validate and price each request independently. Requests that pass get the status VALID.

    The priced `lines` stay nested in their request, sorted by ascending product id, to avoid a
    downstream join. Their size is bounded by the request's own payload. If `too_large` is set,
    the overflowing amounts are null.
    """
    items = baskets.consolidate_items(
        baskets.shred_baskets(flag_ineligible_customers(requests, customers))
    )
    catalogue = products.select("product_id", col("price").alias("unit_price"), "stock")
    return quote_items(items.join(catalogue, "product_id", "left"), tariff)


def quote_items(
    items: DataFrame, tariff: Tariff, carried: Sequence[str] = ()
) -> DataFrame:
    """Build quotes from consolidated items enriched with `stock` and, if known, `unit_price`.

    The `carried` item columns are passed through as additional fields of each line.
    """
    lines = pricing.with_line_amounts(items, tariff)
    subtotal = col("subtotal")
    amounts = [
        "unit_price",
        "discount_pct",
        subtotal.try_cast(AMOUNT).alias("subtotal"),
    ]
    line_struct = struct(*_STOCK_FIELDS, *amounts, *carried)
    is_invalid = col("missing_field") | isnull("product_id") | isnull("quantity")
    request_columns = [
        "request_id",
        "requested_at",
        "customer_id",
        "is_barred",
        "basket_fault",
    ]
    request_totals = lines.groupBy(*request_columns).agg(
        bool_or(is_invalid).alias("has_invalid_item"),
        F.min("quantity").alias("least_quantity"),
        bool_or(isnull("unit_price")).alias("has_unknown_product"),
        bool_or(overflows(subtotal)).alias("has_large_line"),
        F.sum(subtotal).alias("net_total"),
        sort_array(collect_list(line_struct)).alias("lines"),
    )

    basket_error = col("basket_fault")
    status = (
        when(basket_error.isin("MALFORMED_JSON", "EMPTY_BASKET"), basket_error)
        .when(col("is_barred"), "INVALID_CUSTOMER")
        .when(basket_error.isNotNull(), basket_error)
        .when(col("has_invalid_item"), "INVALID_ITEM")
        .when(col("least_quantity") <= 0, "NON_POSITIVE_QUANTITY")
        .when(col("has_unknown_product"), "UNKNOWN_PRODUCT")
        .otherwise("VALID")
    )
    return pricing.with_vat(request_totals, tariff).select(
        "request_id",
        status.alias("status"),
        "customer_id",
        utc_day("requested_at").alias("invoice_date"),
        *(col(name).try_cast(AMOUNT).alias(name) for name in _TOTAL_COLUMNS),
        (col("has_large_line") | overflows(col("gross_total"))).alias("too_large"),
        "lines",
    )


def flag_ineligible_customers(requests: DataFrame, customers: DataFrame) -> DataFrame:
    """Add `is_barred`: whether the customer is null, unknown or inactive.

    Only the id columns go through the customer join, so baskets stay partitioned by request.
    """
    ineligible = requests.join(customers.filter("active"), "customer_id", "left_anti")
    return with_match_flag(requests, ineligible, "request_id", "is_barred")


def validate_requests(
    requests: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return each request's first validation failure, or VALID. Stock and prices are not checked."""
    return quote_requests(requests, customers, products).select("request_id", "status")


def allocate_stock(
    requests: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return whether each valid request is filled and, if not, its lowest short product id."""
    valid = quote_requests(requests, customers, products).filter("status = 'VALID'")
    orders = materialize(
        valid.select("request_id", *(f"lines.{name}" for name in _STOCK_FIELDS))
    )
    lines = orders.select("request_id", inline(arrays_zip(*_STOCK_FIELDS)))
    return orders.join(stock.find_shortages(lines), "request_id", "left").select(
        "request_id", isnull("short_product_id").alias("accepted"), "short_product_id"
    )


def decide_requests(
    requests: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Quote the requests, allocate stock and return the quotes with their final status."""
    quotes = materialize(quote_requests(requests, customers, products, tariff))
    return decide_quotes(quotes, stock.serve_claims(stock_claims(quotes)))


def stock_claims(quotes: DataFrame, stock_key: str = "product_id") -> DataFrame:
    """Return the contested claims of VALID quotes. Lines with the same `stock_key` share stock."""
    fields = [stock_key, "quantity", "stock"]
    lines = unnest(
        quotes.filter("status = 'VALID'"), "lines", fields, ["request_id", "too_large"]
    )
    lines = lines.withColumnRenamed(stock_key, "product_id")
    return stock.contested_claims(lines, takes_stock=~col("too_large"))


def decide_quotes(quotes: DataFrame, shortages: DataFrame) -> DataFrame:
    """Assign each VALID quote its final status based on stock shortages and amount overflow."""
    is_valid = col("status") == "VALID"
    has_overflow = col("too_large")
    status = (
        when(~is_valid, col("status"))
        .when(isnotnull("short_product_id"), "INSUFFICIENT_STOCK")
        .when(has_overflow, "AMOUNT_OVERFLOW")
        .otherwise("CREATED")
    )
    return (
        quotes.join(shortages, "request_id", "left")
        .withColumn("status", status)
        .drop("short_product_id", "too_large")
    )


def create_invoices(
    requests: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    last_invoice_id: int,
    tariff: Tariff = STANDARD_TARIFF,
) -> InvoicingRun:
    """Process the requests and assign the new invoices consecutive ids after `last_invoice_id`."""
    decided = decide_requests(requests, customers, products, tariff)
    return issue_invoices(decided, products, last_invoice_id)


def issue_invoices(
    decided: DataFrame, products: DataFrame, last_invoice_id: int
) -> InvoicingRun:
    """Build numbered invoices and invoice lines from the quotes with status CREATED."""
    is_created = col("status") == "CREATED"
    decided = decided.withColumn("lines", when(is_created, col("lines")))
    numbered, last_invoice_id = assign_ids(
        decided, ["request_id"], "invoice_id", last_invoice_id, eligible=is_created
    )
    header_columns = [
        when(is_created, col(name)).alias(name) for name in INVOICES.columns
    ]
    created = numbered.filter(is_created)
    lines = (
        created.select("invoice_id", posexplode("lines").alias("place", "line"))
        .select("invoice_id", (col("place") + 1).alias("line_no"), "line.*")
        .select(*INVOICE_LINES.columns)
    )
    sold_items = unnest(created, "lines", ["product_id", "quantity"], carried=[])
    return InvoicingRun(
        outcomes=numbered.select("request_id", "status", *header_columns),
        invoices=created.select(*INVOICES.columns),
        lines=lines,
        products=stock.decrement_stock(products, sold_items),
        last_invoice_id=last_invoice_id,
    )


def compute_closing_stock(products: DataFrame, decided: DataFrame) -> DataFrame:
    """Return the catalogue with each product's closing stock, sales and unfulfilled demand."""
    lines = unnest(decided, "lines", ["product_id", "quantity"], carried=["status"])
    unfulfilled_demand = (
        lines.filter("status = 'INSUFFICIENT_STOCK'")
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("refused_quantity"))
    )
    opening_stock = products.withColumn("opening_stock", col("stock"))
    return (
        stock.decrement_stock(opening_stock, lines.filter("status = 'CREATED'"))
        .join(unfulfilled_demand, "product_id", "left")
        .withColumn("refused_quantity", or_zero("refused_quantity"))
    )
