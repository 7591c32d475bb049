"""Streaming jobs match the batch result regardless of micro-batch boundaries and restarts."""

import random
from collections import Counter, defaultdict
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from billwright.plans import doc_maintenance, equivalent_sql, streams
from billwright.sources.store import Store
from billwright.sources.tables import Tables
from billwright.streaming import jobs, landing, runner
from tests.models.invoicing import InvoicingModel
from tests.models.json_rules import MALFORMED, parse
from tests.support import assert_same_rows


def at_random(rows):
    rng = random.Random(len(rows))
    return [rng.randrange(3) for _ in rows]


def in_order_with_late_copies(rows):
    ids = sorted({row["request_id"] for row in rows})
    first_batch_by_id = {
        request_id: 3 * index // len(ids) for index, request_id in enumerate(ids)
    }
    return [first_batch_by_id.pop(row["request_id"], 2) for row in rows]


def write_input_batch(data, landing_dir, tables, batch_no, assign_batches=at_random):
    for name in tables:
        table = pq.read_table(f"{data.dir}/{name}.parquet")
        Path(landing_dir, name).mkdir(parents=True, exist_ok=True)
        batch = table.filter([n == batch_no for n in assign_batches(table.to_pylist())])
        pq.write_table(batch, f"{landing_dir}/{name}/{batch_no}.parquet")


@pytest.fixture
def run_with_stops(spark, awkward, tmp_path, out, monkeypatch):
    """Run a job on three batches, failing before the first commits and after the second commits."""
    original_commit = Store.commit

    def fail_before_commit(store, release):
        raise OSError("stopped")

    def fail_after_commit(store, release):
        original_commit(store, release)
        raise OSError("stopped")

    def run(job, *tables, assign_batches=at_random):
        landing_dir = str(tmp_path / "landing")
        for batch_no, failing_commit in enumerate(
            [fail_before_commit, fail_after_commit, None]
        ):
            write_input_batch(awkward, landing_dir, tables, batch_no, assign_batches)
            if failing_commit:
                monkeypatch.setattr(Store, "commit", failing_commit)
                with pytest.raises(StreamingQueryException, match="stopped"):
                    job(spark, awkward.dir, out, landing_dir=landing_dir)
                monkeypatch.setattr(Store, "commit", original_commit)
            if failing_commit is not fail_after_commit:
                result = job(spark, awkward.dir, out, landing_dir=landing_dir)
        return result

    return run


def replay_invoice_requests(data):
    model = InvoicingModel(data)
    return model, [model.bill(request) for request in data.calls("invoice_requests")]


def get_created_invoices(outcomes):
    return [
        (request_id, *header)
        for request_id, status, *header in outcomes
        if status == "CREATED"
    ]


def hourly_counts(data):
    delivery_counts = Counter(
        request["request_id"] for request in data.rows("invoice_requests")
    )
    valid_customers = InvoicingModel(data).buyers
    counts_by_hour = defaultdict(list)
    for request in data.calls("invoice_requests"):
        items_json = request["items_json"]
        redeliveries = delivery_counts[request["request_id"]] - 1
        is_malformed = items_json is not None and parse(items_json) is MALFORMED
        hour = request["requested_at"].replace(minute=0, second=0, microsecond=0)
        counts_by_hour[hour].append(
            (
                1,
                redeliveries,
                is_malformed,
                request["customer_id"] not in valid_customers,
            )
        )
    return [(hour, *map(sum, zip(*counts))) for hour, counts in counts_by_hour.items()]


def test_invoicing_matches_model_across_restarts(spark, awkward, out, run_with_stops):
    model, outcomes = replay_invoice_requests(awkward)

    invoices = run_with_stops(
        streams.stream_invoicing,
        "invoice_requests",
        assign_batches=in_order_with_late_copies,
    )

    assert_same_rows(invoices, get_created_invoices(outcomes))
    published = Tables(spark, out)
    assert_same_rows(
        published["invoice_lines"], awkward.rows("invoice_lines") + model.lines
    )
    assert_same_rows(
        published["products"].select("product_id", "stock"), model.stock.items()
    )
    rejected = [outcome[:2] for outcome in outcomes if outcome[1] != "CREATED"]
    assert_same_rows(
        published["rejected_requests"].select("request_id", "status"), rejected
    )


def test_request_monitor_matches_hourly_counts_across_restarts(awkward, run_with_stops):
    counts = run_with_stops(streams.stream_request_monitor, "invoice_requests")
    assert_same_rows(counts, hourly_counts(awkward))


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (streams.stream_customer_spend, ["invoices"]),
        (streams.stream_product_updates, ["change_requests"]),
        (streams.stream_invoice_copy, ["invoices", "invoice_lines"]),
    ],
)
def test_stream_matches_batch_sql_with_out_of_order_rows(
    awkward, run_with_stops, job, tables
):
    assert_same_rows(
        run_with_stops(job, *tables), awkward.sql(equivalent_sql()[job.__name__])
    )


def test_backfilled_invoicing_matches_model(run, data):
    assert_same_rows(
        run(streams.stream_invoicing).result,
        get_created_invoices(replay_invoice_requests(data)[1]),
    )


def test_resumed_backfill_delivers_each_row_exactly_once(spark, awkward, tmp_path):
    tables = Tables(spark, awkward.dir)
    sort_columns = {"invoice_requests": "requested_at"}
    next(landing.backfill(tables, sort_columns, str(tmp_path), deliveries=4))

    assert list(
        landing.backfill(tables, sort_columns, str(tmp_path), deliveries=4)
    ) == [0, 1, 2, 3]

    batches = [pq.read_table(path).to_pylist() for path in tmp_path.glob("*/?-of-4")]
    assert len(batches) == 4 and all(batches)
    assert_same_rows(sum(batches, []), awkward.rows("invoice_requests"))


def test_backfill_is_idempotent(spark, shop, out):
    for _ in range(2):
        assert_same_rows(
            streams.stream_request_monitor(spark, shop.dir, out), hourly_counts(shop)
        )


def test_running_job_compacts_output_table(spark, awkward, tmp_path, out, monkeypatch):
    monkeypatch.setattr(runner, "PARTS_PER_COMPACTION", 2)
    for batch_no in range(3):
        write_input_batch(awkward, tmp_path, ["invoices"], batch_no)
    store = Store(spark, awkward.dir, out)
    invoices = landing.read_stream(
        spark, str(tmp_path), "invoices", maxFilesPerTrigger="1"
    )

    query = jobs.customer_spend(store, invoices).start(
        processingTime="100 milliseconds"
    )
    query.processAllAvailable()
    query.stop()

    assert store.counter("customer_spend_batch") == 2
    assert len(store.release.tables["customer_totals"].parts) == 1
    expected = awkward.sql(equivalent_sql()["stream_customer_spend"])
    assert_same_rows(store["customer_totals"], expected)


def test_resume_fails_after_tables_are_reset(spark, awkward, tmp_path, out):
    write_input_batch(awkward, tmp_path, ["invoice_requests"], 0)
    streams.stream_request_monitor(spark, awkward.dir, out, landing_dir=str(tmp_path))
    store = Store(spark, awkward.dir, out)
    store.commit(replace(store.stage({}), tables={}, counters={}))
    write_input_batch(awkward, tmp_path, ["invoice_requests"], 1)

    with pytest.raises(StreamingQueryException, match="would lose or repeat rows"):
        streams.stream_request_monitor(
            spark, awkward.dir, out, landing_dir=str(tmp_path)
        )


def test_invoice_copy_preserves_documents_written_by_other_jobs(
    spark, awkward, tmp_path, out
):
    doc_maintenance.nest_invoices(spark, awkward.dir, out)
    original_docs = Tables(spark, out)["invoice_docs"]
    write_input_batch(awkward, tmp_path, ["invoices", "invoice_lines"], 0)

    streams.stream_invoice_copy(spark, awkward.dir, out, landing_dir=str(tmp_path))

    assert_same_rows(Tables(spark, out)["invoice_docs"], original_docs)
