"""The twelve reports over the relational tables.

Reports use current names and brands, compared ignoring case, accents and trailing spaces. No report
filters on `active`. Invoices and lines are reduced to one row per key before being joined to the
master data, so a high-volume customer or product does not skew the join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwright.functions.money import or_zero
from billwright.functions.text import collated
from billwright.operators.joins import semi_join, anti_join, with_match_count
from billwright.operators.numbering import with_row_numbers


def customers_with_phones(customers: DataFrame, phones: DataFrame) -> DataFrame:
    """Return one row per phone of a known customer, excluding customers without a phone."""
    return customers.join(phones, "customer_id")


def phones_by_name(
    customers: DataFrame, phones: DataFrame, first_name: str, last_name: str
) -> DataFrame:
    """Return the phones of all customers with the given name, including inactive customers."""
    return phones.join(
        _filter_by_name(customers, first_name, last_name), "customer_id", "left_semi"
    )


def phones_with_customer(phones: DataFrame, customers: DataFrame) -> DataFrame:
    """Return all phones with their customer's columns, which are null if no customer matches."""
    joined = phones.join(customers, "customer_id", "left")
    return joined.select("area_code", "phone_number", "phone_type", *customers.columns)


def customers_with_invoices(customers: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return one row per customer with at least one invoice."""
    return semi_join(customers, invoices, "customer_id")


def customers_without_invoices(customers: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return customers with no invoices. An invoice without lines still counts as an invoice."""
    return anti_join(customers, invoices, "customer_id")


def invoice_counts(customers: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return all customers with their `invoice_count`, which is 0 if they have no invoices."""
    return with_match_count(customers, invoices, "customer_id", "invoice_count")


def invoices_by_name(
    invoices: DataFrame, customers: DataFrame, first_name: str, last_name: str
) -> DataFrame:
    """Return the invoices of all customers whose current name matches."""
    matching_customers = _filter_by_name(customers, first_name, last_name)
    return invoices.join(matching_customers, "customer_id", "left_semi").select(
        *invoices.columns
    )


def invoiced_products(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the current records of products that appear on at least one invoice line."""
    return semi_join(products, lines, "product_id")


def invoices_by_brand(
    invoices: DataFrame, lines: DataFrame, products: DataFrame, brand: str
) -> DataFrame:
    """Return one header per invoice that has at least one line for the given brand."""
    brand_products = products.filter(collated("brand") == brand)
    return semi_join(
        invoices, lines.join(brand_products, "product_id", "left_semi"), "invoice_id"
    )


def customer_spend(customers: DataFrame, invoices: DataFrame) -> DataFrame:
    """Sum the stored gross totals per customer, returning 0.00 for customers with no invoices."""
    spend = invoices.groupBy("customer_id").agg(F.sum("gross_total").alias("spent"))
    return customers.join(spend, "customer_id", "left").select(
        "customer_id", "first_name", "last_name", or_zero("spent").alias("total_spent")
    )


def invoices_by_date(invoices: DataFrame) -> DataFrame:
    """Return all invoices sorted by date, then id, with the row number in `row_no`."""
    return with_row_numbers(invoices, ["invoice_date", "invoice_id"], "row_no")


def uninvoiced_products(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Return products that do not appear on any invoice line, regardless of stock."""
    return anti_join(products, lines, "product_id")


def _filter_by_name(customers: DataFrame, first_name: str, last_name: str) -> DataFrame:
    return customers.filter(
        (collated("first_name") == first_name) & (collated("last_name") == last_name)
    )
