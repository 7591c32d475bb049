"""Apply a mixed log of maintenance calls, with the same result as sequential execution.

Calls of different types depend on each other only through ids. The log is therefore first replayed
as key moves, which resolves the target row of each call. Invoices are resolved before customers,
because deleting a customer's last invoice unblocks that customer. Rows are then created, updated
and deleted under their original id, and rekeyed at the end.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnull,
    lit,
    max_by,
    struct,
    substring_index,
    when,
)

from billwright.functions.conditions import select_by_name
from billwright.operators import maintenance, rekeying
from billwright.operators.joins import (
    count_children,
    join_summary,
    union_all,
    union_allow_missing_columns,
)
from billwright.operators.timeline import Timeline
from billwright.schemas import (
    CHILD_TABLES,
    CUSTOMERS,
    INVOICE_LINES,
    INVOICES,
    PHONES,
    PRODUCTS,
    Table,
)
from billwright.session import run_concurrently
from billwright.sources.scratch import materialize

CALLS = {
    CUSTOMERS: (*maintenance.CUSTOMER_CALLS, "rekey_customer"),
    PRODUCTS: (*maintenance.PRODUCT_CALLS, "delete_product", "rekey_product"),
    INVOICES: ("delete_invoice", "rekey_invoice"),
}

_ID_SPACES = {table: call for call, table in rekeying.REKEY_CALLS.items()}
_UPDATABLE_COLUMNS = {
    CUSTOMERS: CUSTOMERS.attributes,
    PRODUCTS: PRODUCTS.attributes,
    INVOICES: [],
}
_OUTCOME_COLUMNS = ("request_id", "call_name", "status")


@dataclass(frozen=True)
class ChangeLogResult:
    """The five updated tables, the call outcomes, the rekeys and each table's id high-water mark."""

    tables: dict[Table, DataFrame]
    outcomes: DataFrame
    rekeys: DataFrame
    last_ids: dict[Table, int]


def apply_change_log(
    stored: Mapping[Table, DataFrame], calls: DataFrame, last_ids: Mapping[Table, int]
) -> ChangeLogResult:
    """Apply the calls, given the id high-water mark of each table in `CALLS`.

    Each call type uses the statuses of its standalone job; any other name gets UNKNOWN_CALL. A
    create is assigned the next id above the high-water mark, which includes ids assigned by rekeys.
    If the 64-bit id range is exhausted, it is rejected as KEY_IN_USE. The outcome of an accepted
    call is a snapshot of its row right after the call, or just before deletion, with its
    `entity_id` and its `child_rows` count.
    """
    spark = calls.sparkSession

    def resolve_moves(table: Table, references: DataFrame) -> DataFrame:
        id_space = lit(_ID_SPACES[table]).alias("call_name")
        key = col(table.id).alias("id")
        referenced_ids = references.groupBy(id_space, key).agg(
            F.max("until").alias("until")
        )
        stored_ids = stored[table].select(id_space, key)
        return rekeying.decide_moves(
            _moves(table, calls), stored_ids, referenced_ids, last_ids[table]
        )

    no_expiry = lit(rekeying.MAX_ID)
    lines = stored[INVOICE_LINES].withColumn("until", no_expiry)
    line_parents = (PRODUCTS, INVOICES)
    resolved_moves = dict(
        zip(
            line_parents,
            run_concurrently(
                spark, [partial(resolve_moves, t, lines) for t in line_parents]
            ),
        )
    )
    invoices = stored[INVOICES].join(
        _deleted_ids(INVOICES, resolved_moves[INVOICES]), "invoice_id", "left"
    )
    referenced_until = coalesce("request_id", no_expiry)
    resolved_moves[CUSTOMERS] = resolve_moves(
        CUSTOMERS, invoices.withColumn("until", referenced_until)
    )
    deleted_invoices = invoices.selectExpr(
        "customer_id AS stored_id", "request_id"
    ).dropna()

    def build_outcomes(table: Table) -> tuple[DataFrame, int]:
        table_calls = _with_statuses(table, calls, resolved_moves[table])
        deleted_children = (
            deleted_invoices if table is CUSTOMERS else deleted_invoices.limit(0)
        )
        snapshots = _snapshots_after_calls(
            table, stored, table_calls.filter("stored_id IS NOT NULL"), deleted_children
        )
        (max_id,) = snapshots.agg(
            greatest(F.max("entity_id"), lit(last_ids[table]))
        ).first()
        return (
            union_allow_missing_columns(
                [
                    snapshots,
                    table_calls.filter("stored_id IS NULL").select(*_OUTCOME_COLUMNS),
                ]
            ),
            max_id,
        )

    results = dict(
        zip(
            CALLS,
            run_concurrently(
                spark, [partial(build_outcomes, table) for table in CALLS]
            ),
        )
    )
    tables = dict(stored)
    for table in (CUSTOMERS, PRODUCTS):
        tables[table] = _with_last_values(table, stored[table], results[table][0])
    for table, parent in (*zip(CALLS, CALLS), (PHONES, CUSTOMERS)):
        deleted = _deleted_ids(parent, resolved_moves[parent])
        tables[table] = maintenance.exclude_deleted_rows(tables[table], deleted)

    is_known = col("call_name").isin(
        [name for names in CALLS.values() for name in names]
    )
    unknown_calls = (
        calls.filter(~is_known)
        .withColumn("status", lit("UNKNOWN_CALL"))
        .select(*_OUTCOME_COLUMNS)
    )
    outcomes = union_allow_missing_columns(
        [*(df for df, _ in results.values()), unknown_calls]
    ).drop("stored_id")
    rekeys = union_all(resolved_moves.values()).filter("action = 'rekey'")
    max_ids = {table: max_id for table, (_, max_id) in results.items()}
    return ChangeLogResult(
        rekeying.apply_rekeys(tables, rekeys), outcomes, rekeys, max_ids
    )


def _call_action() -> Column:
    return substring_index("call_name", "_", 1)


def _moves(table: Table, calls: DataFrame) -> DataFrame:
    """Convert a table's calls to key moves. An update locates its row via a move to the same id."""
    action, key = _call_action(), col(table.id)
    is_create = action == "create"
    keeps_id = action.isin("update", "deactivate")
    table_calls = calls.filter(col("call_name").isin(*CALLS[table]))
    if _UPDATABLE_COLUMNS[table]:
        table_calls = table_calls.filter(
            ~is_create | (maintenance.create_status(table) == "CREATED")
        )
    return table_calls.select(
        "request_id",
        lit(_ID_SPACES[table]).alias("call_name"),
        action.alias("action"),
        when(~is_create, key).alias("old_id"),
        when(action == "rekey", col(f"new_{table.id}"))
        .when(keeps_id, key)
        .alias("new_id"),
    )


def _deleted_ids(table: Table, resolved_moves: DataFrame) -> DataFrame:
    """Return the original id of each deleted row and the `request_id` that deleted it."""
    deletes = resolved_moves.filter("action = 'delete' AND stored_id IS NOT NULL")
    return deletes.select(col("stored_id").alias(table.id), "request_id")


def _with_statuses(
    table: Table, calls: DataFrame, resolved_moves: DataFrame
) -> DataFrame:
    """Return a table's calls with statuses and assigned values. `stored_id` is null if rejected."""
    exists = col("move") != "NOT_FOUND"
    blocked_status = "HAS_INVOICES" if table is CUSTOMERS else "REFERENCED"
    has_moved = col("move") == "REKEYED"
    status_by_action = {
        "rekey": col("move"),
        "deactivate": when(exists, "DEACTIVATED").otherwise("NOT_FOUND"),
        "delete": when(has_moved, "DELETED")
        .when(exists, blocked_status)
        .otherwise("NOT_FOUND"),
    }
    values = {}
    if _UPDATABLE_COLUMNS[table]:
        id_overflow_status = when(~has_moved, "KEY_IN_USE")
        status_by_action["create"] = id_overflow_status.otherwise(
            maintenance.create_status(table)
        )
        status_by_action["update"] = maintenance.update_status(table, exists)
        values = maintenance.get_assigned_values(table, col("action"))
    moves = resolved_moves.selectExpr(
        "request_id",
        "status AS move",
        "stored_id",
        "coalesce(new_id, old_id) AS entity_id",
    )
    is_accepted = col("status").isin(*maintenance.ACCEPTED_STATUSES)
    return materialize(
        calls.filter(col("call_name").isin(*CALLS[table]))
        .join(moves, "request_id", "left")
        .withColumn("action", _call_action())
        .withColumn("status", select_by_name("action", status_by_action))
        .withColumns({"stored_id": when(is_accepted, col("stored_id")), **values})
        .select(*_OUTCOME_COLUMNS, "stored_id", "entity_id", *values)
    )


def _snapshots_after_calls(
    table: Table,
    stored: Mapping[Table, DataFrame],
    accepted_calls: DataFrame,
    deleted_children: DataFrame,
) -> DataFrame:
    """Return each accepted call with its row's values and child count as of that call."""
    column_names = [field.name for field in _UPDATABLE_COLUMNS[table]]
    events = union_allow_missing_columns([accepted_calls, deleted_children])
    history = Timeline.fit(events, "stored_id", ["request_id"]).with_preceding(
        events,
        sums={"lost": isnull("status").cast("int")},
        latest={f"earlier_{name}": col(name) for name in column_names},
    )
    key = col(table.id).alias("stored_id")
    children = union_all(stored[child].select(key) for child in CHILD_TABLES[table])
    initial_state = (
        stored[table]
        .select(key, *(col(name).alias(f"stored_{name}") for name in column_names))
        .join(
            count_children(children, accepted_calls, "stored_id", "children"),
            "stored_id",
            "full",
        )
    )
    child_count = coalesce("children", lit(0)) - col("lost")
    values = [
        coalesce(name, f"earlier_{name}", f"stored_{name}").alias(name)
        for name in column_names
    ]
    return materialize(
        join_summary(
            history.filter("status IS NOT NULL"), initial_state, "stored_id"
        ).select(
            *_OUTCOME_COLUMNS,
            "stored_id",
            "entity_id",
            child_count.alias("child_rows"),
            *values,
        )
    )


def _with_last_values(
    table: Table, stored_rows: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Upsert the latest snapshot of each row under its original id, retaining deleted rows."""
    row = struct(*table.columns)
    accepted = outcomes.filter("stored_id IS NOT NULL").withColumnRenamed(
        "stored_id", table.id
    )
    latest = accepted.groupBy(table.id).agg(max_by(row, "request_id").alias("last"))
    merged = stored_rows.join(latest, table.id, "full").select(
        coalesce("last", row).alias("row")
    )
    return merged.select("row.*")
