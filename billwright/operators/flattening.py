"""Flatten documents into relational rows, to restore data that exists only in the document store."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, posexplode, struct, to_json

from billwright.functions.dates import utc_day
from billwright.operators.joins import union_all
from billwright.operators.numbering import assign_ids
from billwright.schemas import (
    CUSTOMERS,
    INVOICE_LINES,
    INVOICES,
    PHONES,
    PRODUCTS,
    Table,
)


def stage_documents(
    customer_docs: DataFrame,
    product_docs: DataFrame,
    invoice_docs: DataFrame,
    already_staged: DataFrame,
    last_row_id: int,
) -> DataFrame:
    """Build one staging row per document, embedded phone and item, with ids after `last_row_id`.

    Rows in `already_staged` are excluded. No validation or cleansing happens here. Documents have
    fewer constraints than the tables do, and the loader quarantines the rows that violate one.
    """

    def explode_array(documents: DataFrame, key: str, array_column: str) -> DataFrame:
        exploded = documents.select(
            key, posexplode(array_column).alias("place", "element")
        )
        return exploded.select(key, "place", "element.*")

    rows_by_table = {
        CUSTOMERS: customer_docs,
        PHONES: explode_array(customer_docs, "customer_id", "phones"),
        PRODUCTS: product_docs,
        INVOICES: invoice_docs.withColumns(
            {
                "invoice_date": utc_day("invoice_date"),
                "customer_id": col("customer.customer_id"),
            }
        ),
        INVOICE_LINES: explode_array(invoice_docs, "invoice_id", "items"),
    }
    staged = union_all(
        _to_staging_rows(table, df) for table, df in rows_by_table.items()
    )
    existing_rows = already_staged.select("row_json", "target_table").distinct()
    staged = staged.join(existing_rows, existing_rows.columns, "left_anti")
    numbered, _ = assign_ids(
        staged, ["owner_id", "target_table", "place"], "row_id", last_row_id
    )
    return numbered.select("row_id", "target_table", "row_json")


def _to_staging_rows(table: Table, df: DataFrame) -> DataFrame:
    values = struct(
        *(col(f.name).cast(f.offered_type).alias(f.name) for f in table.fields)
    )
    return df.select(
        col(table.id).alias("owner_id"),
        lit(table.name).alias("target_table"),
        col("place") if "place" in df.columns else lit(0).alias("place"),
        to_json(values, {"ignoreNullFields": "false"}).alias("row_json"),
    )
