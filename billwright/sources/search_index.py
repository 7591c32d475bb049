"""An index for searching the invoices of both stores by date range, customer and brand.

`search_headers` has one row per invoice, and `search_brands` one per invoice and brand. Both are
partitioned by month, sorted by customer or brand respectively, and contain all result columns. Date
filters therefore prune partitions, customer and brand filters skip row groups, and searches never
scan invoice lines or items.

Brands in the relational store are case- and accent-insensitive, but Parquet statistics are not. Its
index entries therefore use one canonical spelling per brand, looked up in `search_spellings`.
"""

from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    bit_xor,
    col,
    explode,
    lit,
    xxhash64,
)

from billwright.functions.dates import utc_day
from billwright.functions.text import collated
from billwright.operators.joins import join_summary, union_all
from billwright.sources.layout import clustered_by_month, read_months
from billwright.sources.scratch import materialize
from billwright.sources.store import Replace, Store
from billwright.sources.tables import Tables

HEADERS = "search_headers"
BRANDS = "search_brands"
SPELLINGS = "search_spellings"

_SOURCE_TABLES = ("invoices", "invoice_lines", "products", "invoice_docs")
_SOURCE_VERSION_COUNTER = "search_source_version"
_ENTRY_COLUMNS = (
    "store_name",
    "invoice_id",
    "invoice_date",
    "customer_id",
    "gross_total",
)


def refresh(store: Store) -> None:
    """Build and publish the index, unless the source files are unchanged since the last build."""
    store.require(*_SOURCE_TABLES)
    version = _compute_source_version(store)
    if store.counter(_SOURCE_VERSION_COUNTER) != version:
        store.publish(
            _build_index_tables(*(store[name] for name in _SOURCE_TABLES)),
            {_SOURCE_VERSION_COUNTER: version},
        )


def find_invoices(
    tables: Tables,
    period: tuple[date, date] | None = None,
    customer_id: int | None = None,
    brand: str | None = None,
) -> DataFrame:
    """Return the invoices from both stores that match all given filters. `period` is inclusive.

    `brand` matches the product's current brand in the TABLES store, and the exact brand recorded
    on the item in the DOCUMENTS store.
    """
    index_name = HEADERS if brand is None else BRANDS
    if period is None:
        matches = tables[index_name]
    else:
        matches = read_months(tables, index_name, _months(*period))
        matches = matches.filter(col("invoice_date").between(*period))
    if customer_id is not None:
        matches = matches.filter(col("customer_id") == customer_id)
    if brand is not None:
        canonical_brands = tables[SPELLINGS].filter(collated("brand") == brand).take(1)
        has_canonical_brand = col("brand").isin([row.brand for row in canonical_brands])
        matches = matches.filter(
            ((col("store_name") == "TABLES") & has_canonical_brand)
            | ((col("store_name") == "DOCUMENTS") & (col("brand") == brand))
        )
    return matches.select(*_ENTRY_COLUMNS).withColumnRenamed(
        "invoice_date", "invoice_day"
    )


def _build_index_tables(
    invoices: DataFrame, lines: DataFrame, products: DataFrame, documents: DataFrame
) -> dict[str, Replace]:
    invoices = invoices.withColumn("store_name", lit("TABLES"))
    documents = documents.withColumns(
        {
            "store_name": lit("DOCUMENTS"),
            "invoice_date": utc_day("invoice_date"),
            "customer_id": col("customer.customer_id"),
        }
    )
    products = products.select(
        "product_id", "brand", collated("brand").alias("brand_key")
    )
    canonical_brands = products.groupBy("brand_key").agg(F.min("brand").alias("brand"))
    product_brands = join_summary(
        products.drop("brand"), canonical_brands, "brand_key", "inner"
    )
    line_brands = join_summary(lines, product_brands, "product_id", "inner").select(
        "invoice_id", "brand"
    )
    # Materialize first, because range partitioning scans its input twice.
    invoice_brands = materialize(
        line_brands.distinct()
        .join(invoices, "invoice_id")
        .select(*_ENTRY_COLUMNS, "brand")
    )
    item_brand = explode(array_distinct(array_compact("items.brand"))).alias("brand")
    brands = invoice_brands.unionByName(documents.select(*_ENTRY_COLUMNS, item_brand))
    headers = union_all(df.select(*_ENTRY_COLUMNS) for df in (invoices, documents))
    return {
        HEADERS: clustered_by_month(headers, ["customer_id", "invoice_id"]),
        BRANDS: clustered_by_month(brands, ["brand", "invoice_id"]),
        SPELLINGS: Replace(canonical_brands.select("brand")),
    }


def _months(start_date: date, end_date: date) -> list[date]:
    start_month, end_month = (
        12 * day.year + day.month - 1 for day in (start_date, end_date)
    )
    return [date(n // 12, n % 12 + 1, 1) for n in range(start_month, end_month + 1)]


def _compute_source_version(tables: Tables) -> int:
    """Hash the source files' paths, sizes and modification times without reading their contents."""
    paths = [
        unquote(path) for name in _SOURCE_TABLES for path in tables[name].inputFiles()
    ]
    files_df = tables.spark.read.load(paths, "binaryFile")
    return (
        files_df.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[0]
        or 0
    )
