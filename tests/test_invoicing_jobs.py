"""Tests that the invoicing jobs match a reference model that bills requests sequentially."""

from billwright.plans import invoicing
from billwright.sources.tables import Tables
from tests.models.invoicing import (
    InvoicingModel,
    parse_basket_items,
    sum_quantities_by_product,
)
from tests.support import assert_same_rows, records


def test_parse_items(run, data):
    expected = [
        (request["request_id"], item_no, *item)
        for request in data.calls("invoice_requests")
        for item_no, item in enumerate(
            parse_basket_items(request["items_json"]), start=1
        )
    ]
    assert_same_rows(run(invoicing.parse_items).result, expected)


def test_consolidate_items_and_number_lines(run, data):
    consolidated, numbered = [], []
    for request in data.calls("invoice_requests"):
        request_id = request["request_id"]
        quantities = sum_quantities_by_product(request["items_json"])
        product_ids = [
            product_id for product_id, *_ in parse_basket_items(request["items_json"])
        ]
        for line_no, product_id in enumerate(sorted(set(quantities) - {None}), start=1):
            consolidated.append(
                (
                    request_id,
                    product_id,
                    quantities[product_id],
                    product_ids.count(product_id),
                )
            )
            numbered.append((request_id, line_no, product_id, quantities[product_id]))

    assert_same_rows(run(invoicing.consolidate_items).result, consolidated)
    assert_same_rows(run(invoicing.number_lines).result, numbered)


def test_price_lines_and_total_invoices(run, data):
    model = InvoicingModel(data)
    lines = []
    totals = []
    for request in data.calls("invoice_requests"):
        quote, amounts = model.quote(request), model.totals(request)
        lines += [(request["request_id"], *line) for line in quote]
        if quote:
            totals.append(
                (request["request_id"], len(quote), *amounts, amounts[-1] >= 10**10)
            )

    assert_same_rows(run(invoicing.price_lines).result, lines)
    assert_same_rows(run(invoicing.total_invoices).result, totals)


def test_validate_requests(run, data):
    model = InvoicingModel(data)
    expected = [
        (r["request_id"], model.validate(r)) for r in data.calls("invoice_requests")
    ]
    assert_same_rows(run(invoicing.validate_requests).result, expected)


def test_allocate_stock(run, data):
    model, expected = InvoicingModel(data), []
    for request in data.calls("invoice_requests"):
        if model.validate(request) == "VALID":
            short_product_id = model.short_product(request)
            expected.append(
                (request["request_id"], short_product_id is None, short_product_id)
            )
            if short_product_id is None:
                model.take_stock(request)

    assert_same_rows(run(invoicing.allocate_stock).result, expected)


def test_create_invoices_publishes_all_outputs(run, data):
    model = InvoicingModel(data)
    requests = data.calls("invoice_requests")
    outcomes = [model.bill(request) for request in requests]
    assert len({status for _, status, *_ in outcomes}) == 10

    assert_same_rows(run(invoicing.create_invoices).result, outcomes)

    published = run(invoicing.create_invoices).published
    created = [outcome[2:] for outcome in outcomes if outcome[1] == "CREATED"]
    rejected = [
        (*r.values(), o[1]) for r, o in zip(requests, outcomes) if o[1] != "CREATED"
    ]
    products = [
        p | {"stock": model.stock[p["product_id"]]} for p in data.rows("products")
    ]
    assert_same_rows(published["invoices"], data.rows("invoices") + created)
    assert_same_rows(
        published["invoice_lines"], data.rows("invoice_lines") + model.lines
    )
    assert_same_rows(published["products"], products)
    assert_same_rows(published["rejected_requests"], rejected)
    assert published.counter("last_invoice_id") == model.last_id


def test_append_invoice_lines_is_idempotent(spark, awkward, out):
    model = InvoicingModel(awkward)
    for request in awkward.calls("invoice_requests"):
        model.bill(request)

    for _ in range(2):
        lines = invoicing.append_invoice_lines(spark, awkward.dir, out)
        assert_same_rows(lines, awkward.rows("invoice_lines") + model.lines)


def test_decrement_stock(run, data):
    model = InvoicingModel(data)
    opening_stock = dict(model.stock)
    for request in data.calls("invoice_requests"):
        model.bill(request)

    expected = [
        (
            key,
            opening_stock[key],
            opening_stock[key] - remaining,
            remaining,
            model.refused[key],
        )
        for key, remaining in model.stock.items()
    ]
    assert_same_rows(run(invoicing.decrement_stock).result, expected)
    products = [
        p | {"stock": model.stock[p["product_id"]]} for p in data.rows("products")
    ]
    assert_same_rows(run(invoicing.decrement_stock).published["products"], products)


def test_stock_is_decremented_once_across_reruns_and_invoicing(spark, awkward, out):
    model = InvoicingModel(awkward)
    outcomes = [model.bill(request) for request in awkward.calls("invoice_requests")]

    def assert_stock_decremented_once():
        stock = Tables(spark, out)["products"].select("product_id", "stock")
        assert_same_rows(stock, model.stock.items())

    first_result = records(invoicing.decrement_stock(spark, awkward.dir, out))
    assert_same_rows(invoicing.decrement_stock(spark, awkward.dir, out), first_result)
    assert_stock_decremented_once()
    assert_same_rows(invoicing.create_invoices(spark, awkward.dir, out), outcomes)
    invoicing.decrement_stock(spark, awkward.dir, out)
    assert_stock_decremented_once()


def test_resume_invoicing_handles_restart_and_rerun(spark, run, data):
    model, expected = InvoicingModel(data), []

    def get_run_number(request):
        return 1 if request["requested_at"] < invoicing.FIRST_RUN_CUTOFF else 2

    for request in sorted(data.calls("invoice_requests"), key=get_run_number):
        request_id, status, invoice_id, *_, gross_total, _ = model.bill(request)
        expected.append(
            (request_id, get_run_number(request), status, invoice_id, gross_total)
        )

    resumed = run(invoicing.resume_invoicing)
    assert_same_rows(resumed.result, expected)

    invoicing.create_invoices(spark, data.dir, resumed.published.folder)
    published = Tables(spark, resumed.published.folder)
    assert published.counter("invoicing_runs") == 2
    assert_same_rows(
        published["invoice_lines"], data.rows("invoice_lines") + model.lines
    )
    assert_same_rows(
        published["products"].select("product_id", "stock"), model.stock.items()
    )
