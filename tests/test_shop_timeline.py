"""Interleaved calls of different types give the same result as sequential execution."""

import json
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal as D

import pytest

from billwright.plans import invoicing, maintenance, shop
from billwright.session import TASK_ROW_LIMIT
from billwright.sources.tables import Tables
from tests.event_log import EventLog
from tests.models.shop import Shop
from tests.support import Dataset, assert_same_rows, records, settings

START_TIME = datetime(2026, 1, 5, tzinfo=timezone.utc)


def make_change_request(minute, call_name, **arguments):
    requested_at = START_TIME + timedelta(minutes=minute)
    return {
        "request_id": minute,
        "requested_at": requested_at,
        "call_name": call_name,
        **arguments,
    }


def make_invoice_request(minute, customer_id, quantity=1):
    items_json = json.dumps([{"product_id": 7, "quantity": quantity}])
    return minute, START_TIME + timedelta(minutes=minute), customer_id, items_json


def customers(*ids):
    """Return a synthetic customer row for each ID."""
    return [(customer_id, "Tam", "Orlo", None, True) for customer_id in ids]


def test_replay_matches_sequential_model(run, data):
    model = Shop(data)

    job = run(shop.replay_shop_calls)

    assert_same_rows(job.result, model.outcomes)
    expected = {
        "customers": model.database.rows["customer"].values(),
        "products": model.database.rows["product"].values(),
        "phones": [
            row
            for row in data.rows("phones")
            if row["customer_id"] not in model.deleted
        ],
        "invoices": data.rows("invoices") + model.invoices,
        "invoice_lines": data.rows("invoice_lines") + model.till.lines,
    }
    for name, rows in expected.items():
        assert_same_rows(job.published[name], rows)
    last_ids = model.database.last_id | {"invoice": model.till.last_id}
    assert {
        entity: job.published.counter(f"last_{entity}_id") for entity in last_ids
    } == last_ids


def test_interdependent_sales_and_deletes_are_applied_exactly_once(
    spark, tmp_path, out
):
    data = Dataset.write(
        tmp_path / "in",
        customers=customers(1, 2),
        products=[(7, "Okto", "Part", None, D(10), 1)],
        invoice_requests=[
            make_invoice_request(1, 1, quantity=2),
            make_invoice_request(3, 1),
            make_invoice_request(4, 2),
            make_invoice_request(6, 2, quantity=2),
        ],
        change_requests=[
            make_change_request(2, "delete_customer", customer_id=1),
            make_change_request(5, "delete_customer", customer_id=2),
            make_change_request(
                6, "update_product", product_id=7, price=D(20), stock=5
            ),
        ],
    )

    result = shop.replay_shop_calls(spark, data.dir, out)

    assert records(
        result.orderBy("call_no").select("status", "entity_id", "net_total")
    ) == [
        ("INSUFFICIENT_STOCK", None, None),
        ("DELETED", 1, None),
        ("INVALID_CUSTOMER", None, None),
        ("CREATED", 1, 10),
        ("HAS_INVOICES", None, None),
        ("UPDATED", 7, None),
        ("CREATED", 2, 40),
    ]
    assert_same_rows(shop.replay_shop_calls(spark, data.dir, out), result)
    invoicing.create_invoices(spark, data.dir, out)
    assert Tables(spark, out)["invoices"].count() == 2
    assert records(Tables(spark, out)["products"].select("price", "stock")) == [(20, 3)]


def test_mispredicted_delete_does_not_reshuffle_unrelated_sales(spark, tmp_path):
    high_stock_ids = range(100, 130)
    baskets = (
        json.dumps(
            [
                {"product_id": key, "quantity": n * key % 97 + 1}
                for key in high_stock_ids
            ]
        )
        for n in range(3000)
    )
    unrelated_requests = [
        (10 + n, START_TIME, 2, basket) for n, basket in enumerate(baskets)
    ]

    def measure_shuffle_bytes(first_quantity):
        data = Dataset.write(
            tmp_path / str(first_quantity),
            customers=customers(1, 2),
            products=[(7, "Okto", "Part", None, D(10), 1)]
            + [(key, "Okto", "Part", None, D(key), 10**9) for key in high_stock_ids],
            invoice_requests=[
                make_invoice_request(1, 1, first_quantity),
                make_invoice_request(3, 1),
                *unrelated_requests,
            ],
            change_requests=[make_change_request(2, "delete_customer", customer_id=1)],
        )
        events = EventLog(spark)
        assert_same_rows(shop.replay_shop_calls(spark, data.dir), Shop(data).outcomes)
        return events.shuffled_bytes()

    assert measure_shuffle_bytes(first_quantity=2) < 1.05 * measure_shuffle_bytes(
        first_quantity=1
    )


@pytest.mark.parametrize("row_limit", [3, 1000])
def test_rekey_advances_id_sequence_and_deleting_last_invoice_allows_customer_delete(
    spark, tmp_path, row_limit
):
    name = {"first_name": "Ida", "last_name": "Venn"}
    calls = [
        ("delete_customer", {"customer_id": 1}, ("HAS_INVOICES", None, None)),
        (
            "rekey_customer",
            {"customer_id": 1, "new_customer_id": 50},
            ("REKEYED", 50, 2),
        ),
        (
            "rekey_customer",
            {"customer_id": 1, "new_customer_id": 90},
            ("NOT_FOUND", None, None),
        ),
        ("delete_invoice", {"invoice_id": 4}, ("DELETED", 4, 0)),
        ("delete_customer", {"customer_id": 50}, ("DELETED", 50, 1)),
        ("create_customer", name, ("CREATED", 51, 0)),
        (
            "rekey_customer",
            {"customer_id": 51, "new_customer_id": 70},
            ("REKEYED", 70, 0),
        ),
        ("Create_customer", name, ("UNKNOWN_CALL", None, None)),
        ("create_customer", name, ("CREATED", 71, 0)),
        (
            "rekey_customer",
            {"customer_id": 71, "new_customer_id": 2**63 - 1},
            ("REKEYED", 2**63 - 1, 0),
        ),
        ("create_customer", name, ("KEY_IN_USE", None, None)),
    ]
    data = Dataset.write(
        tmp_path,
        customers=customers(1),
        phones=[(1, 11, "555", "M")],
        invoices=[(4, date(2025, 1, 1), D(0), D(0), D(0), 1)],
        change_requests=[
            make_change_request(n, call, **arguments)
            for n, (call, arguments, _) in enumerate(calls)
        ],
    )

    with settings(spark, {TASK_ROW_LIMIT: row_limit}):
        result = maintenance.apply_change_log(spark, data.dir).orderBy("request_id")

    assert records(result.select("status", "entity_id", "child_rows")) == [
        c[-1] for c in calls
    ]
