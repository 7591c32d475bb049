"""Jobs for the twelve relational reports, run individually or together."""

from pyspark.sql import DataFrame, SparkSession

from billwright.operators import reports
from billwright.plans.report_runs import BRAND, BUYER, PHONE_OWNER, write_reports
from billwright.schemas import RELATIONAL_TABLES
from billwright.sources.store import Store
from billwright.sources.tables import Tables
from billwright.sources.views import register_temp_view


def customers_with_phones(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return customers with their phones, one row per phone."""
    tables = Tables(spark, input_dir)
    return reports.customers_with_phones(tables["customers"], tables["phones"])


def phones_by_name(
    spark: SparkSession, input_dir: str, *, phone_owner: tuple[str, str] = PHONE_OWNER
) -> DataFrame:
    """Return phones filtered by customer name (case- and accent-insensitive)."""
    tables = Tables(spark, input_dir)
    return reports.phones_by_name(tables["customers"], tables["phones"], *phone_owner)


def phones_with_customer(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return every phone with its customer's data."""
    tables = Tables(spark, input_dir)
    return reports.phones_with_customer(tables["phones"], tables["customers"])


def customers_with_invoices(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return customers with at least one invoice."""
    tables = Tables(spark, input_dir)
    return reports.customers_with_invoices(tables["customers"], tables["invoices"])


def customers_without_invoices(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return customers with no invoices."""
    tables = Tables(spark, input_dir)
    return reports.customers_without_invoices(tables["customers"], tables["invoices"])


def invoice_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return every customer with their invoice count."""
    tables = Tables(spark, input_dir)
    return reports.invoice_counts(tables["customers"], tables["invoices"])


def invoices_by_name(
    spark: SparkSession, input_dir: str, *, buyer: tuple[str, str] = BUYER
) -> DataFrame:
    """Return invoices filtered by the customer's current name (case- and accent-insensitive)."""
    tables = Tables(spark, input_dir)
    return reports.invoices_by_name(tables["invoices"], tables["customers"], *buyer)


def invoiced_products(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return products that were sold at least once."""
    tables = Tables(spark, input_dir)
    return reports.invoiced_products(tables["products"], tables["invoice_lines"])


def invoices_by_brand(
    spark: SparkSession, input_dir: str, *, brand: str = BRAND
) -> DataFrame:
    """Return invoices containing a product whose current brand matches `brand`."""
    tables = Tables(spark, input_dir)
    return reports.invoices_by_brand(
        tables["invoices"], tables["invoice_lines"], tables["products"], brand
    )


def customer_spend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each customer's name and total spend including VAT."""
    tables = Tables(spark, input_dir)
    return reports.customer_spend(tables["customers"], tables["invoices"])


def invoices_by_date(spark: SparkSession, input_dir: str) -> DataFrame:
    """Register and return the view `invoices_by_date`: all invoices sorted by date."""
    invoices = Tables(spark, input_dir)["invoices"]
    return register_temp_view(reports.invoices_by_date(invoices), "invoices_by_date")


def uninvoiced_products(spark: SparkSession, input_dir: str) -> DataFrame:
    """Register and return the view `uninvoiced_products`: products that were never sold."""
    tables = Tables(spark, input_dir)
    uninvoiced = reports.uninvoiced_products(
        tables["products"], tables["invoice_lines"]
    )
    return register_temp_view(uninvoiced, "uninvoiced_products")


def run_relational_reports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    phone_owner: tuple[str, str] = PHONE_OWNER,
    buyer: tuple[str, str] = BUYER,
    brand: str = BRAND,
) -> DataFrame:
    """Write all twelve relational reports as Parquet and return their row counts."""
    store = Store(spark, input_dir, output_dir)
    store.require(*(table.name for table in RELATIONAL_TABLES))
    customers = store["customers"]
    phones = store["phones"]
    products = store["products"]
    invoices = store["invoices"]
    lines = store["invoice_lines"]
    results = {
        "customers_with_phones": reports.customers_with_phones(customers, phones),
        "phones_by_name": reports.phones_by_name(customers, phones, *phone_owner),
        "phones_with_customer": reports.phones_with_customer(phones, customers),
        "customers_with_invoices": reports.customers_with_invoices(customers, invoices),
        "customers_without_invoices": reports.customers_without_invoices(
            customers, invoices
        ),
        "invoice_counts": reports.invoice_counts(customers, invoices),
        "invoices_by_name": reports.invoices_by_name(invoices, customers, *buyer),
        "invoiced_products": reports.invoiced_products(products, lines),
        "invoices_by_brand": reports.invoices_by_brand(
            invoices, lines, products, brand
        ),
        "customer_spend": reports.customer_spend(customers, invoices),
    }
    views = {
        "invoices_by_date": reports.invoices_by_date(invoices),
        "uninvoiced_products": reports.uninvoiced_products(products, lines),
    }
    results |= {name: register_temp_view(df, name) for name, df in views.items()}
    return write_reports(store, results, "parquet")
