"""Jobs for the twelve document reports, run individually or together."""

from pyspark.sql import DataFrame, SparkSession

from billwright.operators import doc_reports as reports
from billwright.plans.report_runs import BRAND, BUYER, PHONE_OWNER, write_reports
from billwright.schemas import COLLECTIONS
from billwright.sources.store import Store
from billwright.sources.tables import Tables
from billwright.sources.views import register_temp_view


def doc_customers_with_phones(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return customer documents with their embedded phones."""
    return reports.customers_with_phones(Tables(spark, input_dir)["customer_docs"])


def doc_phones_by_name(
    spark: SparkSession, input_dir: str, *, phone_owner: tuple[str, str] = PHONE_OWNER
) -> DataFrame:
    """Return the embedded phones of customer documents that exactly match the given name."""
    return reports.phones_by_name(
        Tables(spark, input_dir)["customer_docs"], *phone_owner
    )


def doc_unwind_phones(spark: SparkSession, input_dir: str) -> DataFrame:
    """Explode embedded phones into one row per phone, with the customer's fields."""
    return reports.unwind_phones(Tables(spark, input_dir)["customer_docs"])


def doc_customers_with_invoices(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the customers in invoice documents, each with a name they were invoiced under."""
    return reports.customers_with_invoices(Tables(spark, input_dir)["invoice_docs"])


def doc_customers_without_invoices(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return customer documents whose id does not appear in any invoice document."""
    tables = Tables(spark, input_dir)
    return reports.customers_without_invoices(
        tables["customer_docs"], tables["invoice_docs"]
    )


def doc_invoice_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return every customer document with its invoice document count."""
    tables = Tables(spark, input_dir)
    return reports.invoice_counts(tables["customer_docs"], tables["invoice_docs"])


def doc_invoices_by_name(
    spark: SparkSession, input_dir: str, *, buyer: tuple[str, str] = BUYER
) -> DataFrame:
    """Return invoice documents whose customer name exactly matches the given name."""
    return reports.invoices_by_name(Tables(spark, input_dir)["invoice_docs"], *buyer)


def doc_invoiced_products(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the products in invoice documents, each with a brand and name it was sold under."""
    return reports.invoiced_products(Tables(spark, input_dir)["invoice_docs"])


def doc_invoices_by_brand(
    spark: SparkSession, input_dir: str, *, brand: str = BRAND
) -> DataFrame:
    """Return invoice documents with an item whose brand at sale time exactly matches `brand`."""
    return reports.invoices_by_brand(Tables(spark, input_dir)["invoice_docs"], brand)


def doc_customer_spend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return total spend including VAT, grouped by customer id and invoiced name."""
    return reports.customer_spend(Tables(spark, input_dir)["invoice_docs"])


def doc_invoices_by_date(spark: SparkSession, input_dir: str) -> DataFrame:
    """Register and return the view `doc_invoices_by_date`: invoice documents sorted by date."""
    invoice_docs = Tables(spark, input_dir)["invoice_docs"]
    return register_temp_view(
        reports.invoices_by_date(invoice_docs), "doc_invoices_by_date"
    )


def doc_uninvoiced_products(spark: SparkSession, input_dir: str) -> DataFrame:
    """Register and return the view `doc_uninvoiced_products`: product documents never invoiced."""
    tables = Tables(spark, input_dir)
    uninvoiced = reports.uninvoiced_products(
        tables["product_docs"], tables["invoice_docs"]
    )
    return register_temp_view(uninvoiced, "doc_uninvoiced_products")


def run_document_reports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    phone_owner: tuple[str, str] = PHONE_OWNER,
    buyer: tuple[str, str] = BUYER,
    brand: str = BRAND,
) -> DataFrame:
    """Write all twelve document reports as JSON Lines and return their row counts."""
    store = Store(spark, input_dir, output_dir)
    store.require(*(collection.name for collection in COLLECTIONS))
    customers, products, invoices = (
        store[collection.name] for collection in COLLECTIONS
    )
    results = {
        "doc_customers_with_phones": reports.customers_with_phones(customers),
        "doc_phones_by_name": reports.phones_by_name(customers, *phone_owner),
        "doc_unwind_phones": reports.unwind_phones(customers),
        "doc_customers_with_invoices": reports.customers_with_invoices(invoices),
        "doc_customers_without_invoices": reports.customers_without_invoices(
            customers, invoices
        ),
        "doc_invoice_counts": reports.invoice_counts(customers, invoices),
        "doc_invoices_by_name": reports.invoices_by_name(invoices, *buyer),
        "doc_invoiced_products": reports.invoiced_products(invoices),
        "doc_invoices_by_brand": reports.invoices_by_brand(invoices, brand),
        "doc_customer_spend": reports.customer_spend(invoices),
    }
    views = {
        "doc_invoices_by_date": reports.invoices_by_date(invoices),
        "doc_uninvoiced_products": reports.uninvoiced_products(products, invoices),
    }
    results |= {name: register_temp_view(df, name) for name, df in views.items()}
    return write_reports(store, results, "json")
