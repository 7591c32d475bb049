"""Build denormalized reporting documents from the relational tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    isnull,
    sort_array,
    struct,
    when,
)

from billwright.functions.dates import utc_midnight
from billwright.schemas import CUSTOMER_SNAPSHOT, EMBEDDED_PHONE, ITEM_SNAPSHOT


def nest_customers(customers: DataFrame, phones: DataFrame) -> DataFrame:
    """Embed each customer's phones as an array sorted by area code and number; empty if none."""
    phone_struct = struct(*(field.name for field in EMBEDDED_PHONE))
    phone_array = sort_array(collect_list(phone_struct)).alias("phones")
    nested = customers.join(
        phones.groupBy("customer_id").agg(phone_array), "customer_id", "left"
    )
    return nested.withColumn("phones", coalesce("phones", array()))


def merge_documents(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Upsert `source` documents into `target`, preserving each target document's `extras`.

    `merge_result` is INSERTED, UPDATED, UNCHANGED, or KEPT for a target document absent from the
    source. Comparison is null-safe and ignores array order, but not duplicate elements.
    """
    fields = [name for name in source.columns if name != key]
    array_fields = {
        name for name, data_type in source.dtypes if data_type.startswith("array")
    }
    new = source.select(key, struct(*fields).alias("new"))
    old = target.select(key, struct(*fields).alias("old"), "extras")
    new_content, old_content = (
        struct(
            *(
                sort_array(f"{side}.{f}") if f in array_fields else f"{side}.{f}"
                for f in fields
            )
        )
        for side in ("new", "old")
    )
    merge_result = (
        when(isnull("old"), "INSERTED")
        .when(isnull("new"), "KEPT")
        .when(new_content == old_content, "UNCHANGED")
        .otherwise("UPDATED")
    )
    merged = new.join(old, key, "full").withColumn("document", coalesce("new", "old"))
    extras = coalesce("extras", array()).alias("extras")
    return merged.select(key, "document.*", extras, merge_result.alias("merge_result"))


def nest_invoices(
    invoices: DataFrame, lines: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Build one document per invoice, snapshotting current customer and product names and brands.

    Pass only invoices that have no document yet: rebuilding one would overwrite its historical
    snapshot. If a customer or product is missing, only its snapshot fields are null.
    """
    items = (
        lines.join(invoices, "invoice_id", "left_semi")
        .join(
            products.select("product_id", "brand", "product_name"), "product_id", "left"
        )
        .groupBy("invoice_id")
        .agg(sort_array(collect_list(struct(*ITEM_SNAPSHOT.names))).alias("items"))
    )
    return (
        invoices.join(customers, "customer_id", "left")
        .join(items, "invoice_id", "left")
        .select(
            "invoice_id",
            utc_midnight("invoice_date").alias("invoice_date"),
            struct(*CUSTOMER_SNAPSHOT.names).alias("customer"),
            coalesce("items", array()).alias("items"),
            "net_total",
            "vat",
            "gross_total",
        )
    )
