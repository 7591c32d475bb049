"""Jobs that apply `change_requests` to the relational tables.

Each job processes the calls of its own types that have no row in `change_outcomes` yet, and
publishes the changed tables together with those outcomes. Per-call results are appended to the
table `<job>_results`, so a rerun returns the same output.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from billwright.operators import change_log, maintenance, rekeying
from billwright.operators.joins import union_all, with_match_count
from billwright.schemas import CUSTOMERS, INVOICES, PRODUCTS, RELATIONAL_TABLES, Table
from billwright.session import run_concurrently
from billwright.sources.ledgers import (
    CHANGE_OUTCOMES,
    STOCK_HOLDS,
    last_id,
    last_id_counter,
    ledger_entries,
    pending_calls,
    results_table_name,
)
from billwright.sources.scratch import materialize
from billwright.sources.store import Append, Change, Replace, Store


def create_customers(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert customers with sequential ids; return each new row or its rejection reason."""
    return _create(Store(spark, input_dir, output_dir), CUSTOMERS, "create_customer")


def create_products(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert products with sequential ids; return each new row or its rejection reason."""
    return _create(Store(spark, input_dir, output_dir), PRODUCTS, "create_product")


def update_customers(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply partial customer updates; return the row's state after each call."""
    return _update(Store(spark, input_dir, output_dir), CUSTOMERS, "update_customer")


def update_products(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply partial product updates; return the row's state after each call."""
    return _update(Store(spark, input_dir, output_dir), PRODUCTS, "update_product")


def deactivate_customers(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Soft-delete customers, blocking new invoices but keeping their rows, phones and history."""
    store = Store(spark, input_dir, output_dir)
    store.require("change_requests", "customers")
    calls = pending_calls(store, "change_requests", "deactivate_customer")
    customers, outcomes = maintenance.deactivate_customers(store["customers"], calls)
    changes = {"customers": Replace(customers)}
    return _publish(store, "deactivate_customers", outcomes, "customer_id", changes)


def delete_customers(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete customers and cascade to their phones; reject deletes of customers with invoices."""
    store = Store(spark, input_dir, output_dir)
    store.require("change_requests", "customers", "phones", "invoices")
    customers = store["customers"]
    phones = store["phones"]
    calls = pending_calls(store, "change_requests", "delete_customer")
    deleted, outcomes = maintenance.delete_rows(
        CUSTOMERS, customers, calls, store["invoices"], "HAS_INVOICES"
    )
    changes = {
        "customers": Replace(maintenance.exclude_deleted_rows(customers, deleted)),
        "phones": Replace(maintenance.exclude_deleted_rows(phones, deleted)),
    }
    phone_counts = with_match_count(deleted, phones, "customer_id", "phones")
    phone_counts = phone_counts.selectExpr("deleted_by AS request_id", "phones")
    results = outcomes.join(phone_counts, "request_id", "left").selectExpr(
        "request_id", "status", "customer_id", "coalesce(phones, 0) AS phones_deleted"
    )
    last_ids = _last_ids(store, CUSTOMERS)
    return _publish(
        store, "delete_customers", results, "customer_id", changes, last_ids
    )


def delete_restricted(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete products and invoices; reject deletes of rows referenced by an invoice line."""
    store = Store(spark, input_dir, output_dir)
    store.require("change_requests", "products", "invoices", "invoice_lines")
    lines = store["invoice_lines"]
    changes = {}
    outcome_dfs = []
    for call_name, table in {
        "delete_product": PRODUCTS,
        "delete_invoice": INVOICES,
    }.items():
        df = store[table.name]
        calls = pending_calls(store, "change_requests", call_name)
        deleted, outcomes = maintenance.delete_rows(
            table, df, calls, lines, "REFERENCED"
        )
        changes[table.name] = Replace(maintenance.exclude_deleted_rows(df, deleted))
        outcome_dfs.append(outcomes.withColumnRenamed(table.id, "target_id"))
    results = union_all(outcome_dfs).withColumnRenamed(
        "blocking_rows", "blocking_lines"
    )
    last_ids = _last_ids(store, PRODUCTS, INVOICES)
    return _publish(store, "delete_restricted", results, "target_id", changes, last_ids)


def cascade_key_updates(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update customer, product and invoice ids and cascade to child rows; reject ids in use."""
    store = Store(spark, input_dir, output_dir)
    store.require("change_requests", *(table.name for table in RELATIONAL_TABLES))
    tables = {table: store[table.name] for table in RELATIONAL_TABLES}
    calls = pending_calls(store, "change_requests", *rekeying.REKEY_CALLS)
    rekeys = rekeying.decide_rekeys(tables, calls)
    changes = _build_rekey_changes(store, rekeying.apply_rekeys(tables, rekeys), rekeys)
    results = rekeying.with_child_rows(tables, rekeys)
    last_ids = _last_ids(store, *rekeying.REKEY_CALLS.values())
    return _publish(store, "cascade_key_updates", results, "old_id", changes, last_ids)


def maintain_customers(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply a mixed log of customer calls and return the resulting customers."""
    store = Store(spark, input_dir, output_dir)
    store.require("change_requests", "customers", "phones", "invoices")
    calls = pending_calls(store, "change_requests", *maintenance.CUSTOMER_CALLS)
    result, deleted = maintenance.maintain_customers(
        store["customers"], store["invoices"], calls, last_id(store, CUSTOMERS)
    )
    changes = {
        "customers": Replace(result.rows),
        "phones": Replace(maintenance.exclude_deleted_rows(store["phones"], deleted)),
    }
    last_ids = {last_id_counter(CUSTOMERS): result.last_id}
    _publish(
        store, "maintain_customers", result.outcomes, "customer_id", changes, last_ids
    )
    return with_match_count(
        store["customers"], store["phones"], "customer_id", "phone_count"
    )


def maintain_products(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply a mixed log of product calls and return the catalogue; past invoices do not change."""
    store = Store(spark, input_dir, output_dir)
    store.require("change_requests", "products")
    calls = pending_calls(store, "change_requests", *maintenance.PRODUCT_CALLS)
    result = maintenance.maintain_products(
        store["products"], calls, last_id(store, PRODUCTS)
    )
    changes = {"products": Replace(result.rows)}
    last_ids = {last_id_counter(PRODUCTS): result.last_id}
    results = _publish(
        store, "maintain_products", result.outcomes, "product_id", changes, last_ids
    )
    updates = results.filter("status = 'UPDATED'")
    return with_match_count(store["products"], updates, "product_id", "applied_updates")


def apply_change_log(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply all call types to the five tables in one global order; return each outcome and row."""
    store = Store(spark, input_dir, output_dir)
    store.require("change_requests", *(table.name for table in RELATIONAL_TABLES))
    tables = {table: store[table.name] for table in RELATIONAL_TABLES}
    calls = materialize(pending_calls(store, "change_requests"))
    initial_last_ids = dict(
        zip(change_log.CALLS, _last_ids(store, *change_log.CALLS).values())
    )
    result = change_log.apply_change_log(tables, calls, initial_last_ids)
    last_ids = {
        last_id_counter(table): max_id for table, max_id in result.last_ids.items()
    }
    changes = _build_rekey_changes(store, result.tables, result.rekeys)
    return _publish(
        store, "apply_change_log", result.outcomes, "entity_id", changes, last_ids
    )


def _build_rekey_changes(
    store: Store, tables: Mapping[Table, DataFrame], rekeys: DataFrame
) -> dict[str, Change]:
    """Build a `Replace` change for each table and remap stock holds to the new product ids."""
    changes = {table.name: Replace(df) for table, df in tables.items()}
    if STOCK_HOLDS in store:
        holds = rekeying.with_final_ids(store[STOCK_HOLDS], rekeys, "rekey_product")
        changes[STOCK_HOLDS] = Replace(holds)
    return changes


def _create(store: Store, table: Table, call_name: str) -> DataFrame:
    store.require("change_requests", table.name)
    calls = pending_calls(store, "change_requests", call_name)
    outcomes, last_issued_id = maintenance.create_rows(
        table, calls, last_id(store, table)
    )
    created = outcomes.filter(col("status") == "CREATED").select(*table.columns)
    changes = {table.name: Append(created)}
    last_ids = {last_id_counter(table): last_issued_id}
    return _publish(store, f"{call_name}s", outcomes, table.id, changes, last_ids)


def _update(store: Store, table: Table, call_name: str) -> DataFrame:
    store.require("change_requests", table.name)
    calls = pending_calls(store, "change_requests", call_name)
    updated, outcomes = maintenance.update_rows(table, store[table.name], calls)
    return _publish(
        store, f"{call_name}s", outcomes, table.id, {table.name: Replace(updated)}
    )


def _publish(
    store: Store,
    job_name: str,
    results: DataFrame,
    target: str,
    changes: Mapping[str, Change],
    counters: Mapping[str, int] | None = None,
) -> DataFrame:
    """Publish the changes and the calls' outcomes; return the results of all the job's runs."""
    results_table = results_table_name(job_name)
    outcome_changes = {
        CHANGE_OUTCOMES: ledger_entries(results, target),
        results_table: Append(results),
    }
    store.publish({**changes, **outcome_changes}, counters)
    return store[results_table]


def _last_ids(store: Store, *tables: Table) -> dict[str, int]:
    """Return the last-id counters to save with deletes and rekeys so freed ids are not reused."""
    ids = run_concurrently(
        store.spark, [partial(last_id, store, table) for table in tables]
    )
    return dict(zip(map(last_id_counter, tables), ids))
