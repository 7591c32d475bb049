"""Tests that rekeying across many slices matches applying the ID changes sequentially."""

import random
import tracemalloc

import pytest
from pyspark.sql import PandasCogroupedOps

from billwright.operators.rekeying import decide_moves
from billwright.session import TASK_ROW_LIMIT
from tests.support import assert_same_rows, settings

pytestmark = pytest.mark.usefixtures("small_tasks")

CALL_NAME = "rekey_product"


def assert_matches_sequential_rekeying(spark, stored_ids, id_pairs):
    changes = [
        (request_id, CALL_NAME, *pair) for request_id, pair in enumerate(id_pairs)
    ]
    id_map = {key: key for key in stored_ids}
    expected = []
    for change in changes:
        *_, old_id, new_id = change
        if old_id not in id_map or new_id is None:
            expected.append(
                (*change, "MISSING_VALUE" if old_id in id_map else "NOT_FOUND", None)
            )
        elif new_id != old_id and new_id in id_map:
            expected.append((*change, "KEY_IN_USE", None))
        else:
            id_map[new_id] = id_map.pop(old_id)
            expected.append((*change, "REKEYED", id_map[new_id]))

    schema = "request_id bigint, call_name string, old_id bigint, new_id bigint"
    stored_df = spark.createDataFrame(
        [(CALL_NAME, key) for key in stored_ids], "call_name string, id long"
    )
    assert_same_rows(
        decide_moves(spark.createDataFrame(changes, schema), stored_df), expected
    )


def test_random_rekeys_with_frequent_id_reuse(spark):
    rng = random.Random(2)
    id_pairs = [
        (rng.randrange(5), rng.choice([0, 1, 2, 3, 4, None])) for _ in range(130)
    ]
    assert_matches_sequential_rekeying(spark, [0, 1, 2], id_pairs)


def passes(events):
    return sum("FlatMapCoGroupsInArrow" in plan for plan in events.plans())


@pytest.mark.parametrize("obstacles", [[], [2**62 + 333]])
def test_rekey_chain_spanning_all_slices_takes_few_passes(spark, events, obstacles):
    id_pairs = [(2**62 + n, 2**62 + n + 1) for n in range(25 * 50)]

    assert_matches_sequential_rekeying(spark, [2**62, *obstacles], id_pairs)

    assert passes(events) <= 2


def test_rekey_repeated_in_every_slice_takes_few_passes(spark, events):
    assert_matches_sequential_rekeying(spark, [1], [(1, 2)] * 1000 + [(2, 3)])

    assert passes(events) <= 4


def test_hot_key_in_every_call_takes_few_passes(spark, events):
    id_pairs = [pair for n in range(2, 502) for pair in ((1, -n), (n, 1))]

    assert_matches_sequential_rekeying(spark, range(1, 502), id_pairs)

    assert passes(events) <= 4


def test_slice_replay_python_memory_per_call_is_bounded(spark, monkeypatch):
    num_calls = 40_000
    peak_bytes = spark.sparkContext.accumulator(0)
    apply_in_arrow = PandasCogroupedOps.applyInArrow

    def apply_with_tracing(cogrouped, replay, schema):
        def replay_with_tracing(changes, initial_state):
            replay(changes[:1], initial_state[:1])
            tracemalloc.start()
            result = replay(changes, initial_state)
            peak_bytes.add(tracemalloc.get_traced_memory()[1])
            tracemalloc.stop()
            return result

        return apply_in_arrow(cogrouped, replay_with_tracing, schema)

    monkeypatch.setattr(PandasCogroupedOps, "applyInArrow", apply_with_tracing)
    stored_df = spark.range(1, num_calls + 1).selectExpr(
        f"'{CALL_NAME}' AS call_name", "id"
    )
    changes_df = stored_df.selectExpr(
        "id AS request_id", "call_name", "id AS old_id", "-id AS new_id"
    )

    with settings(spark, {TASK_ROW_LIMIT: num_calls}):
        resolved_df = decide_moves(changes_df, stored_df)

    assert (
        resolved_df.where("status = 'REKEYED' AND stored_id = old_id").count()
        == num_calls
    )
    assert 0 < peak_bytes.value < 450 * num_calls
