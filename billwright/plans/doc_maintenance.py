"""Jobs that update the document collections from `doc_requests` or the relational tables.

Jobs that apply calls process only those without a row in `doc_outcomes`, and write rejected
documents and patches to `doc_quarantine` with their raw text. Jobs that report per-call results
append them to the `<job>_results` table, so a rerun returns the same output.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from billwright.operators import doc_maintenance, doc_paths, documents, nesting
from billwright.operators.doc_maintenance import MaintainedDocuments
from billwright.schemas import CUSTOMER_DOCS, INVOICE_DOCS, PRODUCT_DOCS, Table
from billwright.session import run_concurrently
from billwright.sources.ledgers import (
    DOC_OUTCOMES,
    ledger_entries,
    pending_calls,
    results_table_name,
)
from billwright.sources.store import Append, Change, Replace, Store

DOC_QUARANTINE = "doc_quarantine"


def doc_create_customers(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert valid customer documents with their supplied ids, unless the id already exists."""
    store = Store(spark, input_dir, output_dir)
    changes, outcomes = _insert_documents(store, "create_customer", "INSERTED")
    results = outcomes.select("request_id", "status", "customer_id")
    return _publish(store, "doc_create_customers", changes, results)


def doc_create_products(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert valid product documents with their supplied ids, unless the id already exists."""
    store = Store(spark, input_dir, output_dir)
    changes, outcomes = _insert_documents(store, "create_product", "INSERTED")
    results = outcomes.select("request_id", "status", "product_id")
    return _publish(store, "doc_create_products", changes, results)


def load_documents(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load raw JSON invoices into the typed collection; return loaded documents and rejections."""
    store = Store(spark, input_dir, output_dir)
    changes, outcomes = _insert_documents(store, "create_invoice", "LOADED")
    is_loaded = col("status") == "LOADED"
    document_columns = [
        when(is_loaded, col(name)).alias(name) for name in INVOICE_DOCS.columns
    ]
    results = outcomes.select("request_id", "status", *document_columns)
    return _publish(store, "load_documents", changes, results)


def doc_update_customers(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update customer document fields; report whether each call matched and modified a document."""
    store = Store(spark, input_dir, output_dir)
    merged = _merge_document_calls(
        store, doc_maintenance.update_documents, CUSTOMER_DOCS, "update_customer"
    )
    return _publish(store, "doc_update_customers", *merged)


def doc_update_products(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update product document fields; report whether each call matched and modified a document."""
    store = Store(spark, input_dir, output_dir)
    merged = _merge_document_calls(
        store, doc_maintenance.update_documents, PRODUCT_DOCS, "update_product"
    )
    return _publish(store, "doc_update_products", *merged)


def doc_set_nested_fields(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply customer and product patches whose keys are paths, such as `phones.0.phone_type`."""
    store = Store(spark, input_dir, output_dir)
    store.require("doc_requests", "customer_docs", "product_docs")

    def apply_patches(collection: Table, call_name: str) -> tuple[DataFrame, DataFrame]:
        calls = pending_calls(store, "doc_requests", call_name)
        patched, patch_outcomes = doc_paths.set_paths(
            collection, store[collection.name], calls
        )
        patch_outcomes = patch_outcomes.withColumnRenamed(collection.id, "target_id")
        return patched, patch_outcomes.select("*", "document.*").drop("document")

    update_calls = {CUSTOMER_DOCS: "update_customer", PRODUCT_DOCS: "update_product"}
    (customers, customer_outcomes), (products, product_outcomes) = run_concurrently(
        spark, [partial(apply_patches, *args) for args in update_calls.items()]
    )
    outcomes = customer_outcomes.unionByName(product_outcomes, allowMissingColumns=True)
    rejected = outcomes.filter("status NOT IN ('UNCHANGED', 'MODIFIED')")
    changes = {
        "customer_docs": Replace(customers),
        "product_docs": Replace(products),
        DOC_OUTCOMES: ledger_entries(outcomes, "target_id"),
        DOC_QUARANTINE: _quarantine_entries(rejected),
    }
    results = outcomes.select(
        "request_id", "call_name", "target_id", "status", "phones", "extras"
    )
    return _publish(store, "doc_set_nested_fields", changes, results)


def doc_deactivate_customers(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deactivate customer documents; report whether each call matched and modified a document."""
    store = Store(spark, input_dir, output_dir)
    return _retire_customers(
        store, doc_maintenance.deactivate_documents, "deactivate_customer"
    )


def doc_delete_customers(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete customer documents; their invoices do not block deletion and keep their snapshots."""
    store = Store(spark, input_dir, output_dir)
    return _retire_customers(store, doc_maintenance.delete_documents, "delete_customer")


def doc_maintain_customers(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply a mixed log of calls to customer documents and return the updated collection."""
    store = Store(spark, input_dir, output_dir)
    call_names = (
        "create_customer",
        "update_customer",
        "deactivate_customer",
        "delete_customer",
    )
    changes, _ = _merge_document_calls(
        store, doc_maintenance.maintain_documents, CUSTOMER_DOCS, *call_names
    )
    store.publish(changes)
    return store["customer_docs"]


def doc_maintain_products(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply a mixed log of calls to product documents and return the updated collection."""
    store = Store(spark, input_dir, output_dir)
    call_names = ("create_product", "update_product")
    changes, _ = _merge_document_calls(
        store, doc_maintenance.maintain_documents, PRODUCT_DOCS, *call_names
    )
    store.publish(changes)
    return store["product_docs"]


def nest_customers(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the customer documents from the tables, with each customer's phones embedded."""
    store = Store(spark, input_dir, output_dir)
    store.require("customers", "phones", "customer_docs")
    source_docs = nesting.nest_customers(store["customers"], store["phones"])
    return _refresh_collection(store, CUSTOMER_DOCS, source_docs)


def refresh_product_docs(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the product documents with the catalogue's current brands, prices and stock."""
    store = Store(spark, input_dir, output_dir)
    store.require("products", "product_docs")
    return _refresh_collection(store, PRODUCT_DOCS, store["products"])


def nest_invoices(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the invoices that have no document yet, and return the new documents."""
    store = Store(spark, input_dir, output_dir)
    store.require("invoices", "invoice_lines", "customers", "products", "invoice_docs")
    unpublished = store["invoices"].join(
        store["invoice_docs"], "invoice_id", "left_anti"
    )
    new_docs = nesting.nest_invoices(
        unpublished, store["invoice_lines"], store["customers"], store["products"]
    )
    store.publish({"invoice_docs": Append(new_docs)})
    return store.last_written("invoice_docs")


def _insert_documents(
    store: Store, call_name: str, success_status: str
) -> tuple[dict[str, Change], DataFrame]:
    collection = documents.CREATE_CALLS[call_name]
    store.require("doc_requests", collection.name)
    calls = pending_calls(store, "doc_requests", call_name)
    outcomes = documents.insert_documents(
        collection, store[collection.name], calls, success_status
    )
    is_inserted = col("status") == success_status
    changes = {
        collection.name: Append(
            outcomes.filter(is_inserted).select(*collection.columns)
        ),
        DOC_OUTCOMES: ledger_entries(outcomes, collection.id),
        DOC_QUARANTINE: _quarantine_entries(outcomes.filter(~is_inserted)),
    }
    return changes, outcomes


def _merge_document_calls(
    store: Store,
    apply_calls: Callable[..., MaintainedDocuments],
    collection: Table,
    *call_names: str,
) -> tuple[dict[str, Change], DataFrame]:
    store.require("doc_requests", collection.name)
    calls = pending_calls(store, "doc_requests", *call_names)
    result = apply_calls(collection, store[collection.name], calls)
    changes = {
        collection.name: Replace(result.documents),
        DOC_OUTCOMES: ledger_entries(result.outcomes, collection.id),
        DOC_QUARANTINE: _quarantine_entries(result.refused),
    }
    return changes, result.outcomes


def _retire_customers(
    store: Store,
    apply_calls: Callable[..., tuple[DataFrame, DataFrame]],
    call_name: str,
) -> DataFrame:
    store.require("doc_requests", "customer_docs")
    calls = pending_calls(store, "doc_requests", call_name)
    remaining_docs, outcomes = apply_calls(CUSTOMER_DOCS, store["customer_docs"], calls)
    changes = {
        "customer_docs": Replace(remaining_docs),
        DOC_OUTCOMES: ledger_entries(outcomes, "customer_id"),
    }
    return _publish(store, f"doc_{call_name}s", changes, outcomes)


def _refresh_collection(
    store: Store, collection: Table, source_docs: DataFrame
) -> DataFrame:
    merged = nesting.merge_documents(store[collection.name], source_docs, collection.id)
    store.publish({collection.name: Replace(merged.select(*collection.columns))})
    return merged


def _quarantine_entries(rejected: DataFrame) -> Append:
    return Append(rejected.select("request_id", "call_name", "status", "doc_json"))


def _publish(
    store: Store, job_name: str, changes: Mapping[str, Change], results: DataFrame
) -> DataFrame:
    store.publish({**changes, results_table_name(job_name): Append(results)})
    return store[results_table_name(job_name)]
