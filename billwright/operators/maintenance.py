"""Bulk maintenance of relational rows, with the result of making the calls one by one.

Calls have a unique `request_id` that orders them, a `call_name`, and their arguments in columns
named like the table's. A refused call gets a status and changes nothing; the rest of the batch
goes on. In an update a null argument keeps the current value, so nothing can be cleared.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    length,
    lit,
    max_by,
    struct,
    substring_index,
    when,
)

from billwright.functions.conditions import any_of, select_by_name
from billwright.operators.joins import (
    first_calls,
    clear_output_partitioning,
    join_summary,
    with_match_flag,
)
from billwright.operators.numbering import assign_ids
from billwright.operators.timeline import Timeline
from billwright.schemas import CUSTOMERS, ID, PRODUCTS, Table
from billwright.sources.scratch import materialize

CUSTOMER_CALLS = (
    "create_customer",
    "update_customer",
    "deactivate_customer",
    "delete_customer",
)
PRODUCT_CALLS = ("create_product", "update_product")
ACCEPTED_STATUSES = ("CREATED", "UPDATED", "DEACTIVATED", "DELETED", "REKEYED")


@dataclass(frozen=True)
class MaintenanceResult:
    """A table after a mixed log, the outcome of each call, and the last id issued."""

    rows: DataFrame
    outcomes: DataFrame
    last_id: int


def create_rows(table: Table, calls: DataFrame, last_id: int) -> tuple[DataFrame, int]:
    """Each call's status and, if CREATED, its new row; and the last id issued.

    Refusals are TOO_LONG, MISSING_VALUE and BAD_VALUE, in that order, and use up no id.
    """
    is_created = col("status") == "CREATED"
    values = [
        when(is_created, value).alias(name)
        for name, value in _new_values(table).items()
    ]
    screened = calls.withColumn("status", create_status(table))
    screened = screened.select("request_id", "status", *values)
    numbered, last_id = assign_ids(
        screened, ["request_id"], table.id, last_id, is_created
    )
    return numbered.select("request_id", "status", *table.columns), last_id


def update_rows(
    table: Table, rows: DataFrame, calls: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """The updated table, and each call's status with the row as it stood right after the call.

    Refusals are TOO_LONG, NOT_FOUND and BAD_VALUE, in that order.
    """
    names = [field.name for field in table.attributes]
    given = {f.name: col(f.name).cast(f.type) for f in table.attributes}
    accepted = {
        f"earlier_{name}": when(_is_valid_update(table), given[name]) for name in names
    }
    history = Timeline.fit(calls, table.id, ["request_id"]).with_preceding(
        calls, latest=accepted
    )

    is_updated = col("status") == "UPDATED"
    after_call = [
        when(
            is_updated, coalesce(given[name], f"earlier_{name}", f"stored.{name}")
        ).alias(name)
        for name in names
    ]
    outcomes = materialize(
        history.join(
            rows.select(table.id, struct(*names).alias("stored")), table.id, "left"
        )
        .withColumn("status", update_status(table, exists=isnotnull("stored")))
        .select("request_id", "status", table.id, *after_call)
    )

    row = struct(*table.columns)
    last_state = max_by(row, "request_id").alias("last_state")
    updated = outcomes.filter(is_updated).groupBy(table.id).agg(last_state)
    merged = rows.join(updated, table.id, "left").select(
        coalesce("last_state", row).alias("row")
    )
    return merged.select("row.*"), outcomes


def latest_values(table: Table, updates: DataFrame) -> DataFrame:
    """Fold the acceptable updates of each id into one, in an aggregation that also streams.

    Each `new_<column>` comes from the highest request id that gives the column a value.
    """
    newest = [
        max_by(f.name, when(isnotnull(f.name), col("request_id"))).alias(
            f"new_{f.name}"
        )
        for f in table.attributes
    ]
    acceptable = updates.filter(_is_valid_update(table) & isnotnull(table.id))
    return acceptable.groupBy(table.id).agg(
        *newest, F.max("request_id").alias("last_request_id")
    )


def overwrite_values(
    table: Table, rows: DataFrame, latest: DataFrame, how: str = "left"
) -> DataFrame:
    """Merge `latest_values` into the rows; an inner join gives only the rows that were updated."""
    values = [
        coalesce(col(f"new_{f.name}").cast(f.type), f.name).alias(f.name)
        for f in table.attributes
    ]
    return rows.join(latest, table.id, how).select(table.id, *values, "last_request_id")


def deactivate_customers(
    customers: DataFrame, calls: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """The customers with those named set inactive, and each call's status and resulting row."""
    named = calls.select("customer_id").distinct()
    deactivated = (
        with_match_flag(customers, named, "customer_id", "is_named")
        .withColumn("active", col("active") & ~col("is_named"))
        .drop("is_named")
    )
    outcomes = (
        calls.select("request_id", "customer_id")
        .join(customers.withColumn("active", lit(False)), "customer_id", "left")
        .withColumn(
            "status", when(isnull("active"), "NOT_FOUND").otherwise("DEACTIVATED")
        )
        .select("request_id", "status", *CUSTOMERS.columns)
    )
    return deactivated, outcomes


def delete_rows(
    table: Table,
    rows: DataFrame,
    calls: DataFrame,
    blockers: DataFrame,
    blocked_status: str,
) -> tuple[DataFrame, DataFrame]:
    """The deleted ids, and each call's status with the number of its `blocking_rows`.

    A row gets `blocked_status` while any of `blockers` carries its id. Otherwise the first call has
    it DELETED, and for later calls it is NOT_FOUND.
    """
    attempts = first_calls(calls, table.id).join(rows, table.id, "left_semi")
    attempts = _check_attempts(table, attempts, blockers)
    status = (
        when(col("request_id") == col("deleted_by"), "DELETED")
        .when(isnotnull("blocking_rows"), blocked_status)
        .otherwise("NOT_FOUND")
    )
    outcomes = calls.join(attempts, table.id, "left").select(
        "request_id",
        "call_name",
        table.id,
        status.alias("status"),
        coalesce("blocking_rows", lit(0)).alias("blocking_rows"),
    )
    return attempts.select(table.id, "deleted_by").dropna(), outcomes


def exclude_deleted_rows(rows: DataFrame, deleted_ids: DataFrame) -> DataFrame:
    """What is left of a table, or of a child that cascades. The ids are in the first column."""
    return rows.join(deleted_ids, deleted_ids.columns[0], "left_anti").select(
        *rows.columns
    )


def maintain_products(
    products: DataFrame, calls: DataFrame, last_id: int
) -> MaintenanceResult:
    """Apply a mixed log of create and update calls."""
    calls = materialize(as_actions(PRODUCTS, calls))
    every_product, last_id = _apply_creates(PRODUCTS, products, calls, last_id)
    never_deleted = every_product.withColumn("deleted_by", lit(None).cast(ID))
    return MaintenanceResult(
        *_apply_within_lifetimes(PRODUCTS, never_deleted, calls), last_id
    )


def maintain_customers(
    customers: DataFrame, invoices: DataFrame, calls: DataFrame, last_id: int
) -> tuple[MaintenanceResult, DataFrame]:
    """Apply a mixed log of create, update, deactivate and delete calls; also give the deleted ids.

    Ids are never reused, so a row exists for one interval of the log. Creates fix its start,
    deletes its end, and the updates in between fold into one aggregate. No call is replayed.
    """
    key = CUSTOMERS.id
    calls = materialize(as_actions(CUSTOMERS, calls))
    everyone, last_id = _apply_creates(CUSTOMERS, customers, calls, last_id)
    deletes = calls.filter("action = 'delete'").join(
        everyone.select(key, "created_by"), key
    )
    attempts = first_calls(
        clear_output_partitioning(deletes), key, eligible=_is_after_creation()
    )
    deleted = (
        _check_attempts(CUSTOMERS, attempts, invoices)
        .select(key, "deleted_by")
        .dropna()
    )
    rows, outcomes = _apply_within_lifetimes(
        CUSTOMERS, everyone.join(deleted, key, "left"), calls
    )
    return MaintenanceResult(rows, outcomes, last_id), deleted


def _apply_creates(
    table: Table, rows: DataFrame, calls: DataFrame, last_id: int
) -> tuple[DataFrame, int]:
    """All rows, the new ones with the call that they were `created_by`, and the last id issued."""
    accepted = calls.filter(
        (col("action") == "create") & (create_status(table) == "CREATED")
    )
    values = [value.alias(name) for name, value in _new_values(table).items()]
    new_rows = accepted.select(col("request_id").alias("created_by"), *values)
    created, last_id = assign_ids(new_rows, ["created_by"], table.id, last_id)
    return rows.unionByName(created, allowMissingColumns=True), last_id


def _apply_within_lifetimes(
    table: Table, rows: DataFrame, calls: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """The final rows and all outcomes, given the `created_by` and `deleted_by` of each row."""
    lifetimes = rows.select(
        table.id, "created_by", "deleted_by", lit(True).alias("is_known")
    )
    is_before_deletion = isnull("deleted_by") | (col("request_id") < col("deleted_by"))
    exists = isnotnull("is_known") & _is_after_creation() & is_before_deletion
    status = _mixed_status(table, exists).alias("status")
    is_create = col("action") == "create"
    decided = join_summary(calls.filter(~is_create), lifetimes, table.id)
    decided = clear_output_partitioning(decided.select(*calls.columns, status))

    latest = latest_values(
        table, decided.filter("status IN ('UPDATED', 'DEACTIVATED')")
    )
    final = overwrite_values(table, rows.filter(isnull("deleted_by")), latest)
    new_ids = rows.select(col("created_by").alias("request_id"), table.id).dropna()
    creates = calls.filter(is_create).select(
        "request_id", create_status(table).alias("status")
    )
    creates = creates.join(new_ids, "request_id", "left")
    outcomes = creates.unionByName(decided.select(*creates.columns))
    return final.drop("last_request_id"), outcomes


def _is_after_creation() -> Column:
    return isnull("created_by") | (col("request_id") > col("created_by"))


def as_actions(table: Table, calls: DataFrame) -> DataFrame:
    """The calls with their `action`. A deactivation has the arguments of the equivalent update."""
    action = substring_index("call_name", "_", 1)
    arguments = [
        when(action == "deactivate", 0 if f.name == "active" else None)
        .otherwise(col(f.name))
        .alias(f.name)
        for f in table.attributes
    ]
    return calls.select("request_id", action.alias("action"), table.id, *arguments)


def get_assigned_values(table: Table, action: Column) -> dict[str, Column]:
    """The value that an accepted call of any action gives each field; null if it gives none."""
    of_create = _new_values(table)
    return {
        f.name: when(action == "create", of_create[f.name])
        .when(action == "update", col(f.name).cast(f.type))
        .when(action == "deactivate", False if f.name == "active" else None)
        for f in table.attributes
    }


def _new_values(table: Table) -> dict[str, Column]:
    return {
        f.name: coalesce(f.name, lit(f.default)).cast(f.type) for f in table.attributes
    }


def _check_attempts(
    table: Table, attempts: DataFrame, blockers: DataFrame
) -> DataFrame:
    """For the first call to delete each row: either `blocking_rows` or `deleted_by`."""
    blocking = blockers.groupBy(table.id).agg(count("*").alias("blocking_rows"))
    deleted_by = when(isnull("blocking_rows"), col("request_id")).alias("deleted_by")
    checked = attempts.join(blocking, table.id, "left")
    return materialize(checked.select(table.id, "blocking_rows", deleted_by))


def _mixed_status(table: Table, exists: Column) -> Column:
    deletion = when(col("request_id") == col("deleted_by"), "DELETED")
    by_action = {
        "update": update_status(table, exists),
        "deactivate": when(exists, "DEACTIVATED").otherwise("NOT_FOUND"),
        "delete": deletion.when(exists, "HAS_INVOICES").otherwise("NOT_FOUND"),
    }
    return select_by_name("action", by_action)


def create_status(table: Table) -> Column:
    """The status of a create call, which depends on its arguments alone."""
    required = [
        f.name for f in table.attributes if not f.nullable and f.default is None
    ]
    return (
        when(_too_long(table), "TOO_LONG")
        .when(any_of(map(isnull, required)), "MISSING_VALUE")
        .when(_bad_value(table), "BAD_VALUE")
        .otherwise("CREATED")
    )


def update_status(table: Table, exists: Column) -> Column:
    """The status of an update call, given whether its row exists at that moment."""
    return (
        when(_too_long(table), "TOO_LONG")
        .when(~exists, "NOT_FOUND")
        .when(_bad_value(table), "BAD_VALUE")
        .otherwise("UPDATED")
    )


def _is_valid_update(table: Table) -> Column:
    return ~(_too_long(table) | _bad_value(table))


def _too_long(table: Table) -> Column:
    return any_of(length(f.name) > f.max_length for f in table.fields if f.max_length)


def _bad_value(table: Table) -> Column:
    return any_of(~f.check(col(f.name)) for f in table.fields if f.check)
