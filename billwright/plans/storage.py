"""Data access jobs: lookups, SQL views, exports and file layout."""

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from billwright.functions.text import collated
from billwright.operators import lookups
from billwright.operators.doc_reports import invoices_by_brand, item_brands
from billwright.operators.joins import union_all
from billwright.plans import doc_reports, reports
from billwright.plans.report_runs import BRAND
from billwright.session import run_concurrently
from billwright.sources import search_index
from billwright.sources.layout import (
    MONTH,
    clustered,
    clustered_by_month,
    month_of_invoice,
    read_months,
)
from billwright.sources.store import Append, Replace, Store
from billwright.sources.tables import Tables

VIEWS = (
    reports.invoices_by_date,
    reports.uninvoiced_products,
    doc_reports.doc_invoices_by_date,
    doc_reports.doc_uninvoiced_products,
)

# Counter that records the size in bytes of the collection `item_brands` was built from.
_INDEXED_BYTES_COUNTER = "item_brands_source_bytes"


def lookup_by_key(spark: SparkSession, input_dir: str) -> DataFrame:
    """Look up the products referenced by change requests and flag those that do not exist."""
    tables = Tables(spark, input_dir)
    return lookups.lookup_by_key(
        tables["products"], tables["change_requests"], "product_id"
    )


def lookup_nested(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each customer document with all of its invoice documents as a nested array."""
    customers, invoices = _customers_and_invoices(Tables(spark, input_dir))
    return lookups.lookup_with_children(
        customers, invoices, "customer_id", ["invoice_id"], "invoices"
    )


def lookup_nested_pages(
    spark: SparkSession, input_dir: str, *, page_size: int = 100
) -> DataFrame:
    """Paginate each customer's invoice documents, for accounts too large to fit in one row."""
    customers, invoices = _customers_and_invoices(Tables(spark, input_dir))
    return lookups.lookup_pages(
        customers, invoices, "customer_id", ["invoice_id"], "invoices", page_size
    )


def register_views(spark: SparkSession, input_dir: str) -> DataFrame:
    """Register the four reports as SQL views and return the row count of each."""
    run_concurrently(spark, [partial(view, spark, input_dir) for view in VIEWS])
    count_query = (
        "SELECT :name AS view_name, count(*) AS row_count FROM IDENTIFIER(:name)"
    )
    return union_all(spark.sql(count_query, {"name": view.__name__}) for view in VIEWS)


def write_table(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    table: str = "invoice_docs",
    mode: str = "rebuild",
    file_format: str = "json",
) -> DataFrame:
    """Export a table as JSON Lines or Parquet, then read back and return the exported data.

    The export is named `<table>_export`. Mode `rebuild` overwrites it and `append` appends to it.
    """
    write_modes = {"rebuild": Replace, "append": Append}
    if mode not in write_modes:
        raise ValueError(f"mode must be 'append' or 'rebuild', not {mode!r}")
    store = Store(spark, input_dir, output_dir)
    store.require(table)
    store.publish({f"{table}_export": write_modes[mode](store[table], file_format)})
    return store[f"{table}_export"]


def write_clustered(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster the tables of both stores for lookups by date, customer, name, brand and product.

    Each table is read from the output if a job has modified it there, and otherwise from the current
    input. Returns the row count, id range and file count of the written data per table and month.
    """
    store = Store(spark, input_dir, output_dir)
    layouts = {
        "invoices": (clustered_by_month, ["customer_id", "invoice_id"]),
        "invoice_docs": (clustered_by_month, ["customer.customer_id", "invoice_id"]),
        "invoice_lines": (clustered, ["product_id", "invoice_id", "line_no"]),
        "products": (clustered, [collated("brand"), "brand", "product_id"]),
        "product_docs": (clustered, ["brand", "product_id"]),
        "customer_docs": (clustered, ["first_name", "last_name", "customer_id"]),
    }
    unmodified_tables = [name for name in layouts if not store.has_changed(name)]
    store.start_over(*unmodified_tables)
    store.require(*layouts)
    store.publish(
        {
            name: replace(
                layout_fn(store[name], sort_keys), is_copy=name in unmodified_tables
            )
            for name, (layout_fn, sort_keys) in layouts.items()
        }
    )

    def read_layout_metadata(name: str) -> DataFrame:
        written_df = store.last_written(name)
        return written_df.select(
            lit(name).alias("table_name"),
            (
                MONTH
                if MONTH in written_df.columns
                else lit(None).cast("date").alias(MONTH)
            ),
            col(written_df.columns[0]).alias("id"),
            "_metadata.file_name",
        )

    return (
        union_all(map(read_layout_metadata, layouts))
        .groupBy("table_name", MONTH)
        .agg(
            count("*").alias("row_count"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
            count_distinct("file_name").alias("file_count"),
        )
    )


def index_item_brands(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and return `item_brands`, a secondary index from brand to invoice documents.

    A document can have several brands, so no sort order of the collection supports a brand lookup.
    The index is sorted by brand and date, so a filter on them reads only the matching row groups.
    """
    store = Store(spark, input_dir, output_dir)
    _publish_index(store)
    return store["item_brands"]


def lookup_by_brand(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    brand: str = BRAND,
) -> DataFrame:
    """Find invoice documents containing an item of the given brand, using the `item_brands` index.

    The index is rebuilt first if the collection's size has changed. If `write_clustered` has
    partitioned the collection, only the month partitions the index lists for the brand are read.
    """
    store = Store(spark, input_dir, output_dir)
    if store.counter(_INDEXED_BYTES_COUNTER) != store.stored_bytes("invoice_docs"):
        _publish_index(store)
    index_entries = store["item_brands"].filter(col("brand") == brand)
    months = index_entries.select(month_of_invoice(index_entries)).distinct().collect()
    return invoices_by_brand(
        read_months(store, "invoice_docs", [month for (month,) in months]), brand
    )


def search_invoices(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    first_day: str = "2025-02-15",
    last_day: str = "2025-05-14",
    customer_id: int = 2,
    brand: str = BRAND,
) -> DataFrame:
    """Search both stores by period, by customer, by brand, and by brand within the period.

    The searches use the search index in the output, which is rebuilt only if a source has changed.
    """
    period = date.fromisoformat(first_day), date.fromisoformat(last_day)
    store = Store(spark, input_dir, output_dir)
    search_index.refresh(store)
    find = partial(search_index.find_invoices, store)
    search_results = {
        "PERIOD": find(period),
        "CUSTOMER": find(customer_id=customer_id),
        "BRAND": find(brand=brand),
        "BRAND_IN_PERIOD": find(period, brand=brand),
    }
    return union_all(
        result_df.select(
            "store_name", lit(name).alias("search_name"), *result_df.columns[1:]
        )
        for name, result_df in search_results.items()
    )


def _publish_index(store: Store) -> None:
    store.require("invoice_docs")
    index_entries = item_brands(store["invoice_docs"])
    index = clustered(index_entries, sort_by=index_entries.columns)
    store.publish(
        {"item_brands": index},
        {_INDEXED_BYTES_COUNTER: store.stored_bytes("invoice_docs")},
    )


def _customers_and_invoices(tables: Tables) -> tuple[DataFrame, DataFrame]:
    customers = tables["customer_docs"].select("customer_id", "first_name", "last_name")
    invoices = tables["invoice_docs"].select(
        "customer.customer_id", "invoice_id", "invoice_date", "gross_total"
    )
    return customers, invoices
