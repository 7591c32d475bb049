"""Tests that bulk maintenance jobs match a reference model that applies calls sequentially."""

import pytest

from billwright.plans import maintenance
from billwright.sources.tables import Tables
from tests.models.relational import FIELDS, Database
from tests.support import assert_same_rows, records

CUSTOMER_CALLS = (
    "create_customer",
    "update_customer",
    "deactivate_customer",
    "delete_customer",
)


def replay_calls(data, *call_names):
    """Apply the calls to the model and return it with (call, status, id, resulting row) tuples."""
    database = Database(data)
    calls = data.calls("change_requests", *call_names)
    return database, [(call, *database.apply(call)) for call in calls]


def assert_published(published, database, results, *entities):
    for entity in entities:
        assert_same_rows(published[f"{entity}s"], database.rows[entity].values())
    expected_outcomes = [
        (call["request_id"], status, key) for call, status, key, _ in results
    ]
    assert_same_rows(published["change_outcomes"], expected_outcomes)


def assert_rekeyed(job, database, tables):
    """Assert that the published tables match the given rows, remapped to the model's final IDs."""
    final_ids = {
        (f"{entity}_id", row[f"{entity}_id"]): key
        for entity, rows in database.rows.items()
        for key, row in rows.items()
    }
    for table, rows in tables.items():
        rekeyed_rows = [
            [final_ids.get(field, field[1]) for field in row.items()] for row in rows
        ]
        assert_same_rows(job.published[table], rekeyed_rows)


def get_remaining_phones(data, results):
    deleted_ids = {key for _, status, key, _ in results if status == "DELETED"}
    return [
        phone
        for phone in data.rows("phones")
        if phone["customer_id"] not in deleted_ids
    ]


@pytest.mark.parametrize(
    "call_name", [*CUSTOMER_CALLS[:3], "create_product", "update_product"]
)
def test_single_call_type_matches_model(run, data, call_name):
    entity = call_name.split("_")[1]
    database, results = replay_calls(data, call_name)
    expected = [
        (call["request_id"], status, key, *map(row.get, FIELDS[entity]))
        for call, status, key, row in results
    ]

    job = run(getattr(maintenance, f"{call_name}s"))

    assert_same_rows(job.result, expected)
    assert_published(job.published, database, results, entity)


def test_delete_customers_cascades_to_phones(run, data):
    database, results = replay_calls(data, "delete_customer")

    published = run(maintenance.delete_customers).published

    assert_published(published, database, results, "customer")
    assert_same_rows(published["phones"], get_remaining_phones(data, results))


def test_delete_restricted_keeps_rows_referenced_by_invoice_lines(run, data):
    database, results = replay_calls(data, "delete_product", "delete_invoice")

    published = run(maintenance.delete_restricted).published

    assert_published(published, database, results, "product", "invoice")


def test_maintain_customers(run, data):
    database, results = replay_calls(data, *CUSTOMER_CALLS)
    rows = database.rows["customer"]

    job = run(maintenance.maintain_customers)

    assert_same_rows(
        job.result, [(*rows[key].values(), database.phones[key]) for key in rows]
    )
    assert_published(job.published, database, results, "customer")
    assert_same_rows(job.published["phones"], get_remaining_phones(data, results))
    assert job.published.counter("last_customer_id") == database.last_id["customer"]


def test_maintain_products(run, data):
    database, results = replay_calls(data, "create_product", "update_product")
    rows = database.rows["product"]
    updates = database.updates

    job = run(maintenance.maintain_products)

    assert_same_rows(
        job.result, [(*rows[key].values(), updates["product", key]) for key in rows]
    )
    assert_published(job.published, database, results, "product")
    assert job.published.counter("last_product_id") == database.last_id["product"]


def test_skips_calls_already_applied_by_another_job(spark, awkward, out):
    database, results = replay_calls(awkward, "create_product", "update_product")

    maintenance.maintain_products(spark, awkward.dir, out)

    assert maintenance.create_products(spark, awkward.dir, out).count() == 0
    assert_published(Tables(spark, out), database, results, "product")


def test_cascade_key_updates(run, data):
    database, results = replay_calls(
        data, "rekey_customer", "rekey_product", "rekey_invoice"
    )
    expected = []
    for call, status, key, row in results:
        entity = call["call_name"].split("_")[1]
        stored_id = row.get(f"{entity}_id")
        child_count = database.blockers[entity][stored_id]
        child_count += database.phones[stored_id] if entity == "customer" else 0
        arguments = (
            call["request_id"],
            call["call_name"],
            key,
            call[f"new_{entity}_id"],
        )
        expected.append((*arguments, status, stored_id, child_count if row else None))

    job = run(maintenance.cascade_key_updates)

    assert_same_rows(job.result, expected)
    table_names = ("customers", "phones", "products", "invoices", "invoice_lines")
    assert_rekeyed(job, database, {name: data.rows(name) for name in table_names})


@pytest.mark.parametrize(
    "job",
    [
        maintenance.create_customers,
        maintenance.update_customers,
        maintenance.maintain_products,
    ],
)
def test_rerun_is_idempotent_and_preserves_per_call_results(spark, awkward, out, job):
    first_result = records(job(spark, awkward.dir, out))

    assert_same_rows(job(spark, awkward.dir, out), first_result)
    results = Tables(spark, out)[f"{job.__name__}_results"]
    assert_same_rows(
        results.select(results.columns[:3]), Tables(spark, out)["change_outcomes"]
    )


def test_apply_change_log(run, data):
    database = Database(data)
    outcomes = [database.report(call) for call in data.calls("change_requests")]

    job = run(maintenance.apply_change_log)

    assert_same_rows(job.result, outcomes)
    assert {
        e: job.published.counter(f"last_{e}_id") for e in FIELDS
    } == database.last_id
    tables = {f"{entity}s": rows.values() for entity, rows in database.rows.items()}
    customer_ids = {row["customer_id"] for row in tables["customers"]}
    tables["phones"] = [
        phone for phone in data.rows("phones") if phone["customer_id"] in customer_ids
    ]
    assert_rekeyed(
        job, database, tables | {"invoice_lines": data.rows("invoice_lines")}
    )
