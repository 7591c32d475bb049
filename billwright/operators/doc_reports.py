"""The twelve reports over the document collections.

They are not aliases of the relational reports. Invoice documents embed names and brands as of the
sale date, string comparisons are exact, and results stay nested.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    explode,
    inline,
    isnotnull,
    min_by,
    struct,
)

from billwright.functions.arrays import unnest
from billwright.operators.joins import anti_join, with_match_count
from billwright.operators.numbering import with_row_numbers


def customers_with_phones(customer_docs: DataFrame) -> DataFrame:
    """Return one row per customer, including customers without phones."""
    return customer_docs.drop("extras")


def phones_by_name(
    customer_docs: DataFrame, first_name: str, last_name: str
) -> DataFrame:
    """Return one row per customer with the given name, even if their `phones` array is empty."""
    matches_name = (col("first_name") == first_name) & (col("last_name") == last_name)
    return customer_docs.filter(matches_name).select("customer_id", "phones")


def unwind_phones(customer_docs: DataFrame) -> DataFrame:
    """Return one row per embedded phone, including duplicates."""
    return customer_docs.select(
        "customer_id", "first_name", "last_name", "address", "active", inline("phones")
    )


def customers_with_invoices(invoice_docs: DataFrame) -> DataFrame:
    """Return each invoiced customer id with the name from its lowest-id invoice."""
    return (
        invoice_docs.groupBy("customer.customer_id")
        .agg(min_by("customer", "invoice_id").alias("snapshot"))
        .select("customer_id", "snapshot.first_name", "snapshot.last_name")
    )


def customers_without_invoices(
    customer_docs: DataFrame, invoice_docs: DataFrame
) -> DataFrame:
    """Return the full documents of customers with no invoices, matching on id rather than name."""
    return anti_join(
        customer_docs, invoice_docs.select("customer.customer_id"), "customer_id"
    )


def invoice_counts(customer_docs: DataFrame, invoice_docs: DataFrame) -> DataFrame:
    """Return each full customer document with the number of invoices that embed its id."""
    invoiced_ids = invoice_docs.select("customer.customer_id")
    return with_match_count(customer_docs, invoiced_ids, "customer_id", "invoice_count")


def invoices_by_name(
    invoice_docs: DataFrame, first_name: str, last_name: str
) -> DataFrame:
    """Return the invoices issued under the given name, regardless of the customer's current name."""
    return invoice_docs.filter(
        (col("customer.first_name") == first_name)
        & (col("customer.last_name") == last_name)
    )


def invoiced_products(invoice_docs: DataFrame) -> DataFrame:
    """Return each sold product id with a brand and name from its lowest-id invoice."""
    return (
        unnest(
            invoice_docs,
            "items",
            ["product_id", "brand", "product_name"],
            ["invoice_id"],
        )
        .groupBy("product_id")
        .agg(F.min(struct("invoice_id", "brand", "product_name")).alias("snapshot"))
        .select("product_id", "snapshot.brand", "snapshot.product_name")
    )


def invoices_by_brand(invoice_docs: DataFrame, brand: str) -> DataFrame:
    """Return the invoices that contain an item of the given brand, each with all its items."""
    return invoice_docs.filter(array_contains("items.brand", brand))


def item_brands(invoice_docs: DataFrame) -> DataFrame:
    """Return one row per invoice and distinct item brand, without a shuffle."""
    brands = explode(array_distinct("items.brand")).alias("brand")
    return invoice_docs.select(brands, "invoice_date", "invoice_id").filter(
        isnotnull("brand")
    )


def customer_spend(invoice_docs: DataFrame) -> DataFrame:
    """Sum spend by id and invoiced name. A renamed customer has two rows, an uninvoiced one none."""
    return invoice_docs.groupBy(
        "customer.customer_id", "customer.first_name", "customer.last_name"
    ).agg(F.sum("gross_total").alias("total_spent"))


def invoices_by_date(invoice_docs: DataFrame) -> DataFrame:
    """Return all invoices sorted by timestamp, then id, with their row number as `row_no`."""
    return with_row_numbers(invoice_docs, ["invoice_date", "invoice_id"], "row_no")


def uninvoiced_products(product_docs: DataFrame, invoice_docs: DataFrame) -> DataFrame:
    """Return the full documents of products whose id is not on any invoice item."""
    sold_ids = invoice_docs.select(explode("items.product_id").alias("product_id"))
    return anti_join(product_docs, sold_ids, "product_id")
