"""Tests that bulk document jobs match a reference model that applies calls sequentially."""

from decimal import Decimal

import pytest

from billwright.plans import doc_maintenance
from billwright.sources.tables import Tables
from tests.models.documents import Collection
from tests.models.json_rules import parse
from tests.support import Dataset, assert_same_rows, records

REJECTION_STATUSES = ("INVALID", "DUPLICATE_KEY", "BAD_PATCH", "NOT_FOUND")


def replay(data, *call_names):
    collection = Collection(data, call_names[0].split("_")[1])
    calls = data.calls("doc_requests", *call_names)
    return collection, [(call, *collection.apply(call)) for call in calls]


def refused_texts(results):
    return [
        (call["request_id"], call["call_name"], status, call["doc_json"])
        for call, status, _ in results
        if status in REJECTION_STATUSES
        and call["call_name"].startswith(("create", "update"))
    ]


@pytest.mark.parametrize(
    "call_name",
    [
        "create_customer",
        "create_product",
        "update_customer",
        "update_product",
        "deactivate_customer",
        "delete_customer",
    ],
)
def test_single_call_type_matches_model(run, data, call_name):
    collection, results = replay(data, call_name)

    job = run(getattr(doc_maintenance, f"doc_{call_name}s"))

    assert_same_rows(
        job.result, [(call["request_id"], *outcome) for call, *outcome in results]
    )
    assert_same_rows(
        job.published[f"{call_name.split('_')[1]}_docs"], collection.rows()
    )


@pytest.mark.parametrize(
    ("entity", "actions"),
    [
        ("customer", ["create", "update", "deactivate", "delete"]),
        ("product", ["create", "update"]),
    ],
)
def test_mixed_call_types_match_model(run, data, entity, actions):
    collection, results = replay(data, *(f"{action}_{entity}" for action in actions))

    job = run(getattr(doc_maintenance, f"doc_maintain_{entity}s"))

    assert_same_rows(job.result, collection.rows())
    expected_outcomes = [
        (call["request_id"], status, key) for call, status, key in results
    ]
    assert_same_rows(job.published["doc_outcomes"], expected_outcomes)
    assert_same_rows(job.published["doc_quarantine"], refused_texts(results))


def test_load_documents(run, data):
    collection, results = replay(data, "create_invoice")
    expected = [
        (
            (call["request_id"], "LOADED", *collection.row(key))
            if status == "INSERTED"
            else (call["request_id"], status, *[None] * 7)
        )
        for call, status, key in results
    ]

    job = run(doc_maintenance.load_documents)

    assert_same_rows(job.result, expected)
    assert_same_rows(job.published["invoice_docs"], collection.rows())
    assert_same_rows(job.published["doc_quarantine"], refused_texts(results))


@pytest.mark.parametrize(
    "job", [doc_maintenance.nest_customers, doc_maintenance.refresh_product_docs]
)
def test_refresh_is_idempotent(spark, awkward, out, job):
    first_df = job(spark, awkward.dir, out)
    second_df = job(spark, awkward.dir, out)

    assert {row[-1] for row in records(second_df)} <= {"UNCHANGED", "KEPT"}
    assert_same_rows(second_df.drop("merge_result"), first_df.drop("merge_result"))


def test_nest_invoices_preserves_history_and_is_idempotent(spark, awkward, out):
    inserted_rows = records(doc_maintenance.nest_invoices(spark, awkward.dir, out))

    assert doc_maintenance.nest_invoices(spark, awkward.dir, out).count() == 0
    assert_same_rows(
        Tables(spark, out)["invoice_docs"], awkward.rows("invoice_docs") + inserted_rows
    )


def test_update_preserves_unchanged_json_and_detects_last_digit_changes(
    spark, tmp_path, out
):
    serial = "9" * 39 + "0"
    next_serial = "9" * 39 + "1"
    stored = {1: "100", 2: serial, 3: "1e400"}
    patches = [(1, "1e2"), (2, next_serial), (3, "1e401")]
    dataset = Dataset.write(
        tmp_path / "in",
        product_docs=[
            (n, "", "", None, Decimal(1), 1, [("x", x)]) for n, x in stored.items()
        ],
        doc_requests=[
            (n, None, "update_product", None, n, f'{{"x":{x}}}') for n, x in patches
        ],
    )

    for _ in range(2):
        results = doc_maintenance.doc_update_products(spark, dataset.dir, out)
        assert_same_rows(
            results, [(1, "UNCHANGED", 1), (2, "MODIFIED", 2), (3, "MODIFIED", 3)]
        )

    extras = Tables(spark, out)["product_docs"].selectExpr(
        "product_id", "extras[0].field_json"
    )
    assert_same_rows(extras, [(1, "100"), (2, next_serial), (3, "1e401")])
