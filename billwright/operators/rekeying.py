"""Rekey customers, products and invoices, and cascade the new ids to their child rows.

Calls take effect sequentially in request order: a row may be rekeyed several times, and a freed id
may be reused. The log is split into slices that are replayed speculatively in parallel, each from
an assumed initial state mapping ids to rows. The first pass assumes the stored state.

A replay also records the source id of each id's row, even if the source was assumed to be vacant.
Resolving these links across all slices by pointer jumping gives the next initial states, so a row
that is rekeyed throughout the log is traced in one pass. Only slices whose initial state changed
are replayed. At convergence, the result is identical to sequential execution.

Each pass finalizes at least one more slice. Slices follow request order, so a hot key is spread
across all of them.
"""

import logging
from collections.abc import Iterator, Mapping
from itertools import repeat

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    first,
    greatest,
    isnotnull,
    isnull,
    last,
    least,
    lit,
    max_by,
    nvl2,
    struct,
    when,
)

from billwright.functions.conditions import select_by_name
from billwright.operators.joins import (
    count_children,
    join_summary,
    union_all,
    union_allow_missing_columns,
)
from billwright.operators.slices import SLICE_COLUMN, Slices
from billwright.schemas import CHILD_TABLES, CUSTOMERS, INVOICES, PRODUCTS, Table
from billwright.sources.scratch import materialize

logger = logging.getLogger(__name__)

REKEY_CALLS = {
    "rekey_customer": CUSTOMERS,
    "rekey_product": PRODUCTS,
    "rekey_invoice": INVOICES,
}
MAX_ID = 2**63 - 1

# Slices stay in Arrow format; only this many rows are converted to Python objects at a time.
_REPLAY_BATCH_SIZE = 2000
# Sentinel id used as the source of created rows and the target of deleted rows.
_OUTSIDE = "outside"
_REPLAY_RESULT_TYPE = pa.struct(
    {
        "status": pa.string(),
        "stored_id": pa.int64(),
        "carried": pa.struct({"origin": pa.int64(), "born": pa.int64()}),
        "created": pa.int64(),
    }
)


def decide_rekeys(tables: Mapping[Table, DataFrame], calls: DataFrame) -> DataFrame:
    """Extract each rekey call's `old_id` and `new_id` and resolve it with `decide_moves`."""
    old_id = select_by_name(
        "call_name", {call: col(t.id) for call, t in REKEY_CALLS.items()}
    )
    new_id = select_by_name(
        "call_name", {call: col(f"new_{t.id}") for call, t in REKEY_CALLS.items()}
    )
    changes = calls.select(
        "request_id", "call_name", old_id.alias("old_id"), new_id.alias("new_id")
    )
    stored_ids = union_all(
        tables[table].select(lit(call).alias("call_name"), col(table.id).alias("id"))
        for call, table in REKEY_CALLS.items()
    )
    return decide_moves(changes, stored_ids)


def decide_moves(
    changes: DataFrame,
    stored_ids: DataFrame,
    pinned: DataFrame | None = None,
    last_id: int = 0,
) -> DataFrame:
    """Add a `status` to each `old_id` -> `new_id` change. Each `call_name` has its own id space.

    The status is NOT_FOUND, MISSING_VALUE, KEY_IN_USE or REKEYED. For REKEYED, `stored_id` is the
    row's original id before any calls.

    Changes may have an `action`. A "create" inserts a row whose `new_id` and `stored_id` are one
    above the maximum of `last_id` and all ids assigned since. A "delete" has no `new_id` and removes
    its row, unless the row's stored id is in `pinned` with an `until` at or after this request.
    """
    changes = materialize(changes)
    slices = Slices.of_requests(changes)
    changes = slices.assign(changes).withColumn("highest", lit(last_id).cast("bigint"))
    referenced_ids = changes.select(
        "call_name", explode(array("old_id", "new_id")).alias("id"), SLICE_COLUMN
    )
    initial_states = stored_ids.join(
        referenced_ids.distinct(), ["id", "call_name"]
    ).withColumns({"stored_occupant": col("id"), "occupant": col("id")})
    replayed = materialize(
        _replay_slices_in_parallel(changes, initial_states, slices, pinned)
    )
    for pass_no in range(2, slices.count + 1):
        initial_states = materialize(_correct_assumptions(initial_states, replayed))
        stale_slices, corrected = (
            initial_states.filter("was_wrong").select(SLICE_COLUMN),
            changes,
        )
        if "action" in changes.columns:
            counters = materialize(_correct_counters(replayed, last_id))
            stale_slices = stale_slices.union(
                counters.filter("was_wrong").select(SLICE_COLUMN)
            )
            corrected = changes.drop("highest").join(
                counters, ["call_name", SLICE_COLUMN]
            )
            corrected = corrected.select(*changes.columns)
        stale_slices = stale_slices.distinct()
        if not (stale_count := stale_slices.count()):
            break
        logger.info("Rekeying: pass %d replays %d slices", pass_no, stale_count)
        replay_inputs = (
            df.join(stale_slices, SLICE_COLUMN, "left_semi")
            for df in (corrected, initial_states)
        )
        unchanged = replayed.join(stale_slices, SLICE_COLUMN, "left_anti")
        replayed = materialize(
            unchanged.unionByName(
                _replay_slices_in_parallel(*replay_inputs, slices, pinned)
            )
        )
    return replayed.drop(SLICE_COLUMN, "carried", "highest", "created")


def apply_rekeys(
    tables: Mapping[Table, DataFrame], resolved: DataFrame
) -> dict[Table, DataFrame]:
    """Return the five tables with the final ids applied to parent and child rows."""
    rekeyed_tables = dict(tables)
    for call, parent in REKEY_CALLS.items():
        # Spark would eliminate the empty join only after shuffling, leaving a hot key in one task.
        if _moved_rows(resolved, call).isEmpty():
            continue
        for table in (parent, *CHILD_TABLES[parent]):
            rekeyed_tables[table] = with_final_ids(
                rekeyed_tables[table], resolved, call
            )
    return rekeyed_tables


def with_final_ids(df: DataFrame, resolved: DataFrame, call: str) -> DataFrame:
    """Replace each customer, product or invoice id with its final value for the given call type."""
    key = REKEY_CALLS[call].id
    final_id = max_by("new_id", "request_id").alias("final_id")
    joined = join_summary(
        df, _moved_rows(resolved, call).groupBy(key).agg(final_id), key
    )
    return joined.withColumn(key, coalesce("final_id", key)).select(*df.columns)


def with_child_rows(
    tables: Mapping[Table, DataFrame], resolved: DataFrame
) -> DataFrame:
    """Add `child_rows`, the number of child rows that each resolved call cascades to."""

    def count_for_call(call: str, parent: Table) -> DataFrame:
        children = union_all(
            tables[child].select(parent.id) for child in CHILD_TABLES[parent]
        )
        counts = count_children(
            children, _moved_rows(resolved, call), parent.id, "children"
        )
        return counts.withColumnRenamed(parent.id, "stored_id").withColumn(
            "call_name", lit(call)
        )

    counts = union_all(
        count_for_call(call, parent) for call, parent in REKEY_CALLS.items()
    )
    child_rows = when(isnotnull("stored_id"), coalesce("children", lit(0)))
    joined = join_summary(resolved, counts, ["stored_id", "call_name"])
    return joined.select(*resolved.columns, child_rows.alias("child_rows"))


def _moved_rows(resolved: DataFrame, call: str) -> DataFrame:
    rekeyed = resolved.filter((col("call_name") == call) & (col("status") == "REKEYED"))
    return rekeyed.withColumnRenamed("stored_id", REKEY_CALLS[call].id)


def _replay_slices_in_parallel(
    changes: DataFrame,
    initial_states: DataFrame,
    slices: Slices,
    pinned: DataFrame | None,
) -> DataFrame:
    """Replay each slice from its initial state, which maps ids to stored row ids (`occupant`).

    For a call whose new id is free, `carried` records the lineage of its old id, even if vacant:
    `origin` is the source id at the start of the slice, and `born` is the id of a row created in
    the slice. If both are null, the slice had already vacated the old id. Creates increment the
    assumed `highest` id, and `created` is the running count of creates in the slice.
    """
    occupied = initial_states.filter(isnotnull("occupant")).select(
        SLICE_COLUMN, "call_name", "id", "occupant"
    )
    if pinned is None:
        occupied = occupied.withColumn("until", lit(None).cast("bigint"))
    else:
        pinned = pinned.selectExpr("call_name", "id AS occupant", "until")
        # A row created within the slice is also pinned if stored child rows reference its id.
        unallocated = (
            changes.filter("old_id > highest")
            .select(SLICE_COLUMN, "call_name", "old_id")
            .distinct()
        )
        occupied = union_allow_missing_columns(
            [occupied, unallocated.withColumnRenamed("old_id", "occupant")]
        )
        occupied = join_summary(occupied, pinned, ["occupant", "call_name"])
    result_ddl = (
        "status string, stored_id bigint, carried struct<origin: bigint, born: bigint>"
    )
    cogrouped = slices.group(changes).cogroup(slices.group(occupied))
    replayed = cogrouped.applyInArrow(
        _replay_slice, f"{changes.schema.toDDL()}, {result_ddl}, created bigint"
    )
    generated_id = when(isnull("old_id"), col("stored_id"))
    return replayed.withColumn("new_id", coalesce("new_id", generated_id))


def _replay_slice(calls: pa.Table, opening: pa.Table) -> pa.Table:
    """Replay one slice's calls, independently per `call_name`, and append the result columns."""
    schema = pa.schema([*calls.schema, *_REPLAY_RESULT_TYPE])
    batches = []
    for call_name in calls["call_name"].unique():
        group, state = (
            t.filter(pc.equal(t["call_name"], call_name)) for t in (calls, opening)
        )
        group = group.sort_by("request_id").to_batches(_REPLAY_BATCH_SIZE)
        for batch, results in zip(group, _verdicts(group, state)):
            batches.append(
                pa.record_batch([*batch.columns, *results.flatten()], schema=schema)
            )
    return pa.Table.from_batches(batches, schema)


def _verdicts(
    calls: list[pa.RecordBatch], opening: pa.Table
) -> Iterator[pa.StructArray]:
    """Yield the results for each batch of ordered calls in a single id space."""
    occupants = _as_dict(opening, "id", "occupant")
    pinned_until = _as_dict(opening, "occupant", "until")
    highest_id = calls[0]["highest"][0].as_py()
    create_count = 0
    origins = {}
    for batch in calls:
        actions = (
            batch["action"].to_pylist()
            if "action" in batch.column_names
            else repeat(None)
        )
        ids = (batch[name].to_pylist() for name in ("request_id", "old_id", "new_id"))
        results = []
        for action, request_id, old_id, new_id in zip(actions, *ids):
            if action == "create":
                create_count += 1
                new_id = highest_id + 1 if highest_id < MAX_ID else None
                old_id, occupants[_OUTSIDE], origins[_OUTSIDE] = (
                    _OUTSIDE,
                    new_id,
                    (None, new_id),
                )
            elif action == "delete" and old_id in occupants:
                occupants.pop(_OUTSIDE, None)
                until = pinned_until.get(occupants[old_id])
                new_id = _OUTSIDE if until is None or request_id > until else new_id
            lineage = stored_id = None
            if (
                None not in (old_id, new_id)
                and new_id != old_id
                and new_id not in occupants
            ):
                lineage = origins[new_id] = origins.get(old_id, (old_id, None))
                origins[old_id] = (None, None)
            if old_id not in occupants:
                status = "NOT_FOUND"
            elif new_id is None:
                status = "MISSING_VALUE"
            elif new_id != old_id and new_id in occupants:
                status = "KEY_IN_USE"
            else:
                status = "REKEYED"
                stored_id = occupants[new_id] = occupants.pop(old_id)
                if new_id != _OUTSIDE:
                    highest_id = max(highest_id, new_id)
            results.append((status, stored_id, lineage, create_count))
        yield pa.array(results, _REPLAY_RESULT_TYPE)


def _as_dict(table: pa.Table, key_col: str, value_col: str) -> dict[int, int]:
    """Build a dict from two columns, skipping rows where either is null."""
    table = table.select([key_col, value_col]).drop_null()
    return dict(
        zip(table[key_col].to_numpy().tolist(), table[value_col].to_numpy().tolist())
    )


def _correct_counters(replayed: DataFrame, last_id: int) -> DataFrame:
    """Compute the `highest` id at the start of each slice from the preceding slices.

    Every create increments it, so it equals the running create count plus the largest offset
    that `last_id` or any rekeyed id had over the count at that point.
    """
    is_rekey = (col("action") == "rekey") & (col("status") == "REKEYED")
    offset = when(is_rekey, col("new_id").cast("decimal(20,0)") - col("created"))
    preceding = Window.partitionBy("call_name").orderBy(SLICE_COLUMN)
    preceding = preceding.rowsBetween(Window.unboundedPreceding, -1)
    prior_creates = col("created_before")
    max_offset = greatest(
        F.max(col("lead") - prior_creates).over(preceding), lit(last_id)
    )
    highest_id = least(prior_creates + max_offset, lit(MAX_ID)).cast("bigint")
    is_stale = (col("created") > 0) & (highest_id != col("highest"))
    return (
        replayed.groupBy("call_name", SLICE_COLUMN)
        .agg(
            F.max(offset).alias("lead"),
            *(F.max(n).alias(n) for n in ("created", "highest")),
        )
        .withColumn(
            "created_before", coalesce(F.sum("created").over(preceding), lit(0))
        )
        .select(
            "call_name",
            SLICE_COLUMN,
            highest_id.alias("highest"),
            is_stale.alias("was_wrong"),
        )
    )


def _correct_assumptions(initial_states: DataFrame, replayed: DataFrame) -> DataFrame:
    """Derive the initial `occupant` of each id that a slice references from the preceding slices.

    Regardless of a stale slice's links, a row keeps its id until a slice references it as `old_id`.
    """
    effects = replayed.select(
        "call_name",
        SLICE_COLUMN,
        when(isnotnull("carried"), col("request_id")).alias("moved_by"),
        expr(
            "stack(2, new_id, carried, 0, old_id, NULL, 1) AS (id, carried, may_leave)"
        ),
    )
    slice_window = Window.partitionBy("id", "call_name").orderBy(SLICE_COLUMN)
    preceding = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    last_move = col("last_move")
    link = struct("last_move.carried.origin", f"last_move.{SLICE_COLUMN}")
    states = (
        effects.filter("id IS NOT NULL")
        .unionByName(initial_states, allowMissingColumns=True)
        .groupBy("id", "call_name", SLICE_COLUMN)
        .agg(
            max_by(struct("carried", SLICE_COLUMN), "moved_by").alias("last_move"),
            *(
                F.max(name).alias(name)
                for name in ("stored_occupant", "occupant", "may_leave")
            ),
        )
        .withColumn("last_move", last(last_move, ignorenulls=True).over(preceding))
        .withColumns(
            {
                "found": nvl2(last_move, "last_move.carried.born", "stored_occupant"),
                "link": when(isnotnull("last_move.carried.origin"), link),
                "stay": F.sum("may_leave").over(slice_window) - col("may_leave"),
            }
        )
    )
    occupancy_window = Window.partitionBy("id", "call_name", "stay").orderBy(
        SLICE_COLUMN
    )
    occupant = first("found", ignorenulls=True).over(occupancy_window)
    return (
        _follow_links(states.drop("last_move"))
        .withColumns(
            {"occupant": occupant, "was_wrong": ~occupant.eqNullSafe(col("occupant"))}
        )
        .drop("link", "found", "stay", "may_leave")
    )


def _follow_links(states: DataFrame) -> DataFrame:
    """Propagate `found` from each chain's root by pointer jumping, halving the chains each step."""
    while not (states := materialize(states)).filter("link IS NOT NULL").isEmpty():
        targets = states.select(
            "call_name",
            struct(col("id").alias("origin"), SLICE_COLUMN).alias("link"),
            struct("link", "found").alias("target"),
        )
        relinked = (
            states.join(targets, ["link", "call_name"])
            .withColumns({"link": col("target.link"), "found": col("target.found")})
            .drop("target")
        )
        states = states.filter("link IS NULL").unionByName(relinked)
    return states
