"""State persisted between runs: the outcome of each call and the last id issued.

A job publishes each call's outcome atomically with its changes and skips calls that already have
an outcome. This makes every job that applies calls idempotent.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from billwright.schemas import Table
from billwright.sources.store import Append
from billwright.sources.tables import Tables, distinct_calls

INVOICE_OUTCOMES = "invoice_outcomes"
CHANGE_OUTCOMES = "change_outcomes"
DOC_OUTCOMES = "doc_outcomes"
LOAD_OUTCOMES = "load_outcomes"
STOCK_HOLDS = "stock_holds"

LEDGER_BY_LOG = {
    "invoice_requests": INVOICE_OUTCOMES,
    "change_requests": CHANGE_OUTCOMES,
    "doc_requests": DOC_OUTCOMES,
    "staged_rows": LOAD_OUTCOMES,
}

_ID_RANGE_COUNT = 32


def pending_calls(tables: Tables, log_name: str, *call_names: str) -> DataFrame:
    """Return a log's deduplicated calls with no outcome yet, optionally filtered by call name."""
    return filter_unprocessed_calls(
        tables, tables[log_name], LEDGER_BY_LOG[log_name], *call_names
    )


def filter_unprocessed_calls(
    tables: Tables, log_df: DataFrame, ledger_name: str, *call_names: str
) -> DataFrame:
    """Deduplicate calls and drop those whose id (the first column) is already in the ledger."""
    calls = distinct_calls(log_df, *call_names)
    if ledger_name not in tables:
        return calls
    id_column = calls.columns[0]
    processed_calls = tables[ledger_name].filter(in_id_ranges(log_df, id_column))
    return calls.join(processed_calls, id_column, "left_anti")


def in_id_ranges(batch_df: DataFrame, id_column: str) -> Column:
    """Build a predicate that covers the batch's ids with a small number of ranges.

    Pushing it down to Parquet skips most of a long history, including the gap between a
    late-arriving id and the recent ones.
    """
    bounds = F.min(id_column), F.max(id_column)
    min_id, max_id = batch_df.agg(*bounds).first()
    width = (max_id - min_id) // _ID_RANGE_COUNT + 1 if max_id is not None else 1
    ranges = (
        batch_df.groupBy(expr(f"{id_column} div {width}"))
        .agg(*bounds)
        .dropna()
        .collect()
    )
    predicates = (
        col(id_column).between(lower, upper) for _, lower, upper in sorted(ranges)
    )
    return reduce(or_, predicates, lit(False))


def ledger_entries(outcomes: DataFrame, target_column: str) -> Append:
    """Build an append for a maintenance ledger with each call's id, status and target id."""
    return Append(
        outcomes.select("request_id", "status", col(target_column).alias("target_id"))
    )


def results_table_name(job_name: str) -> str:
    """Return the name of the table that accumulates a job's per-call results across runs."""
    return f"{job_name}_results"


def last_id_counter(table: Table) -> str:
    """Return the name of the counter that holds the last id issued for a table."""
    return f"last_{table.id}"


def last_id(tables: Tables, table: Table) -> int:
    """Return the highest id ever issued or currently stored, so that ids are never reused."""
    last_issued_id = tables.counter(last_id_counter(table))
    (max_stored_id,) = tables[table.name].agg(F.max(table.id)).first()
    return max((n for n in (last_issued_id, max_stored_id) if n is not None), default=0)
