"""Reconcile the relational tables with their document copy and classify the discrepancies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    explode,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from billwright.functions.arrays import distinct_elements, unnest
from billwright.functions.conditions import true_condition_names
from billwright.functions.dates import utc_day
from billwright.functions.money import or_zero
from billwright.schemas import AMOUNT_SUM

_LINE_VALUE_COLUMNS = [
    "line_no",
    "product_id",
    "quantity",
    "unit_price",
    "discount_pct",
    "subtotal",
]


def reconcile_invoice_stores(
    invoices: DataFrame, lines: DataFrame, invoice_docs: DataFrame
) -> DataFrame:
    """Return one row per invoice and type of mismatch between its table rows and its document.

    The types are ONLY_IN_TABLES, ONLY_IN_DOCUMENTS, DATE, CUSTOMER, TOTALS and LINES. Lines and
    items are compared using signed counts, which avoids collecting all lines of an invoice.
    """
    items = unnest(invoice_docs, "items", _LINE_VALUE_COLUMNS, carried=["invoice_id"])
    line_mismatches = (
        lines.withColumn("side", lit(1))
        .unionByName(items.withColumn("side", lit(-1)))
        .groupBy("invoice_id", *_LINE_VALUE_COLUMNS)
        .agg(F.sum("side").alias("balance"))
        .filter("balance != 0")
        .groupBy("invoice_id")
        .agg(lit(True).alias("lines_differ"))
    )

    totals = struct("net_total", "vat", "gross_total").alias("totals")
    table_header = struct(col("invoice_date").alias("day"), "customer_id", totals)
    doc_header = struct(
        utc_day("invoice_date").alias("day"), "customer.customer_id", totals
    )
    row, doc = col("row"), col("doc")
    in_both = row.isNotNull() & doc.isNotNull()
    differences = {
        "ONLY_IN_TABLES": doc.isNull(),
        "ONLY_IN_DOCUMENTS": row.isNull(),
        "DATE": row["day"] != doc["day"],
        "CUSTOMER": in_both & ~row["customer_id"].eqNullSafe(doc["customer_id"]),
        "TOTALS": row["totals"] != doc["totals"],
        "LINES": in_both & col("lines_differ"),
    }
    return (
        invoices.select("invoice_id", table_header.alias("row"))
        .join(line_mismatches, "invoice_id", "left")
        .join(
            invoice_docs.select("invoice_id", doc_header.alias("doc")),
            "invoice_id",
            "full",
        )
        .select(
            "invoice_id", explode(true_condition_names(differences)).alias("difference")
        )
    )


def compare_customer_spend(invoices: DataFrame, invoice_docs: DataFrame) -> DataFrame:
    """Compare spend per customer id across both stores, accounting for unpublished invoices."""
    published = invoice_docs.select("invoice_id", lit(True).alias("is_published"))
    table_spend = invoices.join(published, "invoice_id", "left").select(
        "customer_id",
        col("gross_total").alias("table_spend"),
        when(isnull("is_published"), col("gross_total")).alias("unpublished"),
    )
    doc_spend_by_name = (
        invoice_docs.groupBy(
            "customer.customer_id", "customer.first_name", "customer.last_name"
        )
        .agg(F.sum("gross_total").alias("doc_spend"))
        .select("customer_id", "doc_spend")
    )
    amount_cols = ["table_spend", "doc_spend", "unpublished"]
    return (
        table_spend.unionByName(doc_spend_by_name, allowMissingColumns=True)
        .groupBy("customer_id")
        .agg(
            *(or_zero(F.sum(name)).alias(name) for name in amount_cols),
            count("doc_spend").alias("name_variants"),
        )
        .withColumn(
            "unexplained",
            expr("table_spend - doc_spend - unpublished").cast(AMOUNT_SUM),
        )
        .select("customer_id", *amount_cols, "unexplained", "name_variants")
    )


def detect_snapshot_drift(invoice_docs: DataFrame, products: DataFrame) -> DataFrame:
    """Find product snapshots whose brand or name differs from the current catalogue.

    Items are deduplicated within each document and then aggregated per snapshot, so the catalogue
    is joined to one row per snapshot instead of one per sale.
    """
    snapshot_cols = ["product_id", "sold_brand", "sold_name"]
    snapshots = (
        invoice_docs.select(
            utc_day("invoice_date").alias("day"),
            col("items.product_id"),
            col("items.brand").alias("sold_brand"),
            col("items.product_name").alias("sold_name"),
        )
        .select("day", inline(distinct_elements(arrays_zip(*snapshot_cols))))
        .groupBy(*snapshot_cols)
        .agg(
            count("*").alias("invoice_count"),
            F.min("day").alias("first_sold"),
            F.max("day").alias("last_sold"),
        )
    )
    current_cols = ["current_brand", "current_name"]
    catalogue = products.select("product_id", "brand", "product_name").toDF(
        "product_id", *current_cols
    )
    return (
        snapshots.join(catalogue, "product_id")
        .filter("NOT (sold_brand <=> current_brand AND sold_name <=> current_name)")
        .select(
            *snapshot_cols, *current_cols, "invoice_count", "first_sold", "last_sold"
        )
    )
