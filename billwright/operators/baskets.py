"""Serialize invoice lines to JSON baskets and parse baskets into typed items.

A basket is an array of objects with the keys `product_id` and `quantity`. Either number may be
quoted. A value of the wrong type is parsed as null.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    struct,
    to_json,
    when,
)

from billwright.functions import json_values as J
from billwright.functions.arrays import collect_ordered_list
from billwright.schemas import ID, QUANTITY

ITEM_KEYS = ("product_id", "quantity")
ITEM_COLUMNS = ("item_no", *ITEM_KEYS, "missing_field")


def build_requests(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Build one purchase request per invoice, with its lines as a JSON basket in line order."""
    items = collect_ordered_list(struct(*ITEM_KEYS), ["line_no"])
    baskets = lines.groupBy("invoice_id").agg(to_json(items).alias("items_json"))
    return invoices.join(baskets, "invoice_id", "left").select(
        col("invoice_id").alias("request_id"),
        "customer_id",
        "invoice_date",
        coalesce("items_json", lit("[]")).alias("items_json"),
    )


def shred_baskets(requests: DataFrame) -> DataFrame:
    """Explode `items_json` into one row per element, with `basket_fault` and the `ITEM_COLUMNS`.

    A request without elements keeps one row, with the reason in `basket_fault`: MALFORMED_JSON,
    EMPTY_BASKET, or NO_VALID_ITEMS for any other non-array JSON.
    """
    passthrough_columns = [name for name in requests.columns if name != "items_json"]
    is_empty = to_json(J.unpack("basket", J.VARIANT_TYPE)).isin("[]", "{}")
    error_code = (
        when(array_size("elements") > 0, None)
        .when(isnull("items_json") | is_empty, "EMPTY_BASKET")
        .when(isnull("basket"), "MALFORMED_JSON")
        .otherwise("NO_VALID_ITEMS")
    )
    return (
        J.with_parsed_json(requests, "items_json", "basket")
        .withColumn("elements", J.unpack("basket", J.array_schema(ITEM_KEYS)))
        .select(*passthrough_columns, error_code.alias("basket_fault"), "elements")
        .select(
            *passthrough_columns,
            "basket_fault",
            posexplode_outer("elements").alias("place", "element"),
        )
        .withColumns({key: J.unquote_number(f"element.{key}") for key in ITEM_KEYS})
        .select(
            *passthrough_columns,
            "basket_fault",
            (col("place") + 1).alias("item_no"),
            J.read_as("product_id", ID).alias("product_id"),
            J.read_as("quantity", QUANTITY).alias("quantity"),
            (isnull("element.product_id") | isnull("element.quantity")).alias(
                "missing_field"
            ),
        )
    )


def parse_items(requests: DataFrame) -> DataFrame:
    """Return one row per basket element. `missing_field` flags absent keys, not explicit nulls."""
    items = shred_baskets(requests.select("request_id", "items_json"))
    return items.filter(isnotnull("item_no")).select("request_id", *ITEM_COLUMNS)


def consolidate_items(items: DataFrame) -> DataFrame:
    """Aggregate each basket's items by product, preserving the request columns.

    `quantity` is the sum of the non-null quantities, or null if there are none or it overflows.
    """
    request_columns = [name for name in items.columns if name not in ITEM_COLUMNS]
    return items.groupBy(*request_columns, "product_id").agg(
        F.sum("quantity").try_cast(QUANTITY).alias("quantity"),
        count("item_no").alias("item_count"),
        bool_or("missing_field").alias("missing_field"),
    )
