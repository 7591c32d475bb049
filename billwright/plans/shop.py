"""Job that processes sales and maintenance calls together.

It shares its ledgers and id counters with the invoicing and maintenance jobs, so each job skips
calls that another has already applied.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from billwright.functions.money import STANDARD_TARIFF, Tariff
from billwright.operators import shop_log
from billwright.plans.invoicing_runs import build_run_changes, released_products
from billwright.schemas import CUSTOMERS, INVOICES, PRODUCTS, RELATIONAL_TABLES
from billwright.session import run_concurrently
from billwright.sources import ledgers
from billwright.sources.scratch import materialize
from billwright.sources.store import Append, Replace, Store

_CALL_NAMES_BY_LOG = {"invoice_requests": (), "change_requests": shop_log.CHANGE_CALLS}
_AUTO_INCREMENT_TABLES = (CUSTOMERS, PRODUCTS, INVOICES)
_CALL_COUNTER = "last_call_no"
_RESULTS_TABLE = ledgers.results_table_name("replay_shop_calls")


def replay_shop_calls(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Replay sales and maintenance calls together so each sale uses point-in-time prices and stock.

    Logs are merged by time, preserving order within each. Returns each call's position and outcome.
    """
    store = Store(spark, input_dir, output_dir)
    store.require(*_CALL_NAMES_BY_LOG, *(table.name for table in RELATIONAL_TABLES))
    tables = {table: store[table.name] for table in RELATIONAL_TABLES}
    tables[PRODUCTS] = released_products(store)

    def read_timestamped_calls(log: str) -> DataFrame:
        return shop_log.with_call_times(
            ledgers.pending_calls(store, log, *_CALL_NAMES_BY_LOG[log]), store[log]
        )

    read_tasks = [partial(read_timestamped_calls, log) for log in _CALL_NAMES_BY_LOG]
    read_tasks += [
        partial(ledgers.last_id, store, table) for table in _AUTO_INCREMENT_TABLES
    ]
    requests, calls, *last_ids = run_concurrently(spark, read_tasks)
    last_call_no = store.counter(_CALL_COUNTER) or 0
    result = shop_log.replay_calls(
        tables,
        requests,
        calls,
        dict(zip(_AUTO_INCREMENT_TABLES, last_ids)),
        last_call_no,
        tariff,
    )

    outcomes = materialize(result.outcomes)
    change_outcomes = outcomes.filter(col("call_name") != shop_log.SALE_CALL)
    changes, counters = build_run_changes(
        store, requests.drop("called_at"), result.sales
    )
    changes |= {
        "customers": Replace(result.customers),
        "phones": Replace(result.phones),
        ledgers.CHANGE_OUTCOMES: ledgers.ledger_entries(change_outcomes, "entity_id"),
        _RESULTS_TABLE: Append(outcomes),
    }
    counters |= {
        ledgers.last_id_counter(table): max_id
        for table, max_id in result.last_ids.items()
    }
    store.publish(changes, counters | {_CALL_COUNTER: result.last_call_no})
    return store[_RESULTS_TABLE]
