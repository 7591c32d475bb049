"""Test lookups, audits and sales reports on small synthetic inputs with hand-computed results."""

from datetime import date, datetime, timezone
from decimal import Decimal as D

import pyarrow.parquet as pq
import pytest

from billwright.plans import analytics, invoicing, storage
from billwright.sources.tables import Tables
from tests.support import Dataset, assert_same_rows, records, settings

JAN_1, JAN_5, JAN_31 = (date(2025, 1, day) for day in (1, 5, 31))
FEB_1 = date(2025, 2, 1)


@pytest.fixture
def result_of(spark, tmp_path):
    """Run a job on the given tables in a session time zone whose day boundaries differ from UTC."""
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        yield lambda job, **tables: job(spark, Dataset.write(tmp_path, **tables).dir)


def make_late_timestamp(day):
    return datetime(day.year, day.month, day.day, 23, 30, tzinfo=timezone.utc)


def invoice(invoice_id, invoice_date=JAN_5, net=0, vat=0, gross=0, customer=1):
    return invoice_id, invoice_date, D(net), D(vat), D(gross), customer


def line(invoice_id, line_no, product=7, quantity=1, price=0, discount=0, subtotal=0):
    return invoice_id, line_no, D(quantity), product, D(price), D(discount), D(subtotal)


def product(product_id, brand="Okto", name="Part"):
    return product_id, brand, name, None, D("1.50"), 4


def item(line_no, product=7, brand="Okto", name="Part", subtotal=D(0)):
    return line_no, product, brand, name, D(1), D(0), D(0), subtotal


def make_invoice_doc(
    invoice_id, invoice_date=JAN_5, items=(), gross=0, customer=1, name=("Tam", "Orlo")
):
    return (
        invoice_id,
        make_late_timestamp(invoice_date),
        (customer, *name),
        list(items),
        D(0),
        D(0),
        D(gross),
    )


def test_build_requests_serializes_lines_in_order(result_of):
    requests = result_of(
        invoicing.build_requests,
        invoices=[invoice(1, customer=4), invoice(2)],
        invoice_lines=[
            line(1, 10, quantity="0.5"),
            line(1, 2, quantity=12),
            line(9, 1),
        ],
    )

    items_json = '[{"product_id":7,"quantity":12.00},{"product_id":7,"quantity":0.50}]'
    assert_same_rows(requests, [(1, 4, JAN_5, items_json), (2, 1, JAN_5, "[]")])


def test_lookup_by_key_deduplicates_keys_and_does_not_apply_changes(result_of):
    call_keys = [
        ("delete_product", 7),
        ("update_customer", 7),
        ("other", 9),
        ("update_product", None),
    ]
    calls = [(n, None, call, None, key) for n, (call, key) in enumerate(call_keys)]

    result = result_of(
        storage.lookup_by_key, products=map(product, (7, 8)), change_requests=calls
    )

    assert_same_rows(result, [(7, True, *product(7)[1:]), (9, False, *[None] * 5)])


ACCOUNT_TABLES = {
    "customer_docs": [(n, "Tam", "Orlo", None, True, [], []) for n in (1, 2)],
    "invoice_docs": [
        *(make_invoice_doc(n, gross=n) for n in range(101, 0, -1)),
        *(
            make_invoice_doc(n, customer=customer_id)
            for n, customer_id in ((200, None), (201, 3))
        ),
    ],
}
ENTRIES = [(n, make_late_timestamp(JAN_5), D(n)) for n in range(1, 102)]


def test_lookup_nested_lists_all_invoices_of_known_customers(result_of):
    nested = result_of(storage.lookup_nested, **ACCOUNT_TABLES)

    assert_same_rows(nested, [(1, "Tam", "Orlo", ENTRIES), (2, "Tam", "Orlo", [])])


def test_lookup_nested_pages_limits_page_size_to_100(result_of):
    pages = result_of(storage.lookup_nested_pages, **ACCOUNT_TABLES).drop(
        "first_name", "last_name"
    )

    assert_same_rows(pages, [(1, 1, ENTRIES[:100]), (1, 2, ENTRIES[100:]), (2, 1, [])])


def test_brand_index_deduplicates_brands_per_document(result_of):
    items = [
        item(n, brand=brand) for n, brand in enumerate(["Okto", "okto", "Okto", None])
    ]
    documents = [make_invoice_doc(1, items=items), make_invoice_doc(2)]

    index = result_of(storage.index_item_brands, invoice_docs=documents)

    assert_same_rows(
        index,
        [
            ("Okto", make_late_timestamp(JAN_5), 1),
            ("okto", make_late_timestamp(JAN_5), 1),
        ],
    )


def test_brand_index_is_sorted_within_and_across_files(spark, awkward, out):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        paths = sorted(storage.index_item_brands(spark, awkward.dir, out).inputFiles())

    entries = [entry for path in paths for entry in records(pq.read_table(path))]
    assert len(paths) > 1 and entries == sorted(entries)


def test_audit_invoices_recomputes_each_value_from_its_stored_inputs(result_of):
    discrepancies = result_of(
        analytics.audit_invoices,
        invoices=[
            invoice(1, net="0.50", vat="0.11", gross="0.61"),
            invoice(2, net=100, vat="21.01", gross="121.01"),
            invoice(3, net=1, vat="0.21", gross="1.20"),
        ],
        invoice_lines=[
            line(1, 1, quantity=5, price="0.10", discount=5, subtotal="0.48"),
            line(1, 2, quantity="0.50", price="0.03", subtotal="0.02"),
            line(2, 1, quantity=10, price=10, discount=5, subtotal=95),
            line(2, 2, quantity="4.99", price=1, subtotal=5),
        ],
    )

    assert_same_rows(
        discrepancies,
        [
            (2, 1, "discount_pct", 5, 10),
            (2, 2, "subtotal", 5, D("4.99")),
            (2, None, "vat", D("21.01"), 21),
            (3, None, "net_total", 1, 0),
            (3, None, "gross_total", D("1.20"), D("1.21")),
        ],
    )


def test_reconciliation_reports_all_differences_except_item_order_and_snapshots(
    result_of,
):
    differences = result_of(
        analytics.reconcile_invoice_stores,
        invoices=[invoice(n) for n in (1, 2, 3, 5, 6, 7)],
        invoice_lines=[line(1, 1), line(1, 2), line(3, 1), line(6, 1), line(7, 1)],
        invoice_docs=[
            make_invoice_doc(
                1, items=[item(2, brand="Former"), item(1)], name=("Old", "Name")
            ),
            make_invoice_doc(2),
            make_invoice_doc(4, items=[item(1)]),
            make_invoice_doc(5, FEB_1, gross=1, customer=None),
            make_invoice_doc(6, items=[item(1), item(1)]),
            make_invoice_doc(7, items=[item(1, subtotal=None)]),
        ],
    )

    assert_same_rows(
        differences,
        [(3, "ONLY_IN_TABLES"), (4, "ONLY_IN_DOCUMENTS"), (6, "LINES"), (7, "LINES")]
        + [(5, "DATE"), (5, "CUSTOMER"), (5, "TOTALS")],
    )


def test_compare_customer_spend_splits_difference_into_unpublished_and_unexplained(
    result_of,
):
    comparison = result_of(
        analytics.compare_customer_spend,
        invoices=[
            invoice(1, gross=10),
            invoice(2, gross=20),
            invoice(3, gross=5, customer=2),
        ],
        invoice_docs=[
            make_invoice_doc(1, gross=9),
            make_invoice_doc(3, gross=5, customer=None),
            make_invoice_doc(8, name=("TAM", "Orlo")),
            make_invoice_doc(9, name=(None, None)),
        ],
    )

    assert_same_rows(
        comparison, [(1, 30, 9, 20, 1, 3), (2, 5, 0, 0, 5, 0), (None, 0, 5, 0, -5, 1)]
    )


def test_snapshot_drift_counts_documents_per_stale_brand_and_name(result_of):
    stale_item = item(1, brand="okto")
    drift = result_of(
        analytics.snapshot_drift,
        products=[product(7)],
        invoice_docs=[
            make_invoice_doc(
                1,
                JAN_5,
                [stale_item, stale_item, item(3), item(4, product=9, brand="Gone")],
            ),
            make_invoice_doc(2, JAN_31, [stale_item, item(2, name=None)]),
        ],
    )

    assert_same_rows(
        drift,
        [
            (7, "okto", "Part", "Okto", "Part", 2, JAN_5, JAN_31),
            (7, "Okto", None, "Okto", "Part", 1, JAN_31, JAN_31),
        ],
    )


def test_vat_ledger_sums_stored_amounts_and_counts_distinct_customers(result_of):
    ledger = result_of(
        analytics.vat_ledger,
        invoices=[
            invoice(1, JAN_5, 10, 3, 13),
            invoice(2, customer=2),
            invoice(3, FEB_1, 1, 1, 5),
        ],
    )

    assert_same_rows(
        ledger,
        [
            ("DAY", JAN_5, 2, 2, 10, 3, 13),
            ("DAY", FEB_1, 1, 1, 1, 1, 5),
            ("MONTH", JAN_1, 2, 2, 10, 3, 13),
            ("MONTH", FEB_1, 1, 1, 1, 1, 5),
            ("YEAR", JAN_1, 3, 2, 11, 4, 18),
            ("ALL", None, 3, 2, 11, 4, 18),
        ],
    )


def test_brand_revenue_groups_variants_under_spelling_of_lowest_product_id(result_of):
    revenue = result_of(
        analytics.brand_monthly_revenue,
        products=[product(6, "ÓKTO "), product(7), product(8, "okto")],
        invoices=[invoice(1, JAN_31), invoice(2, FEB_1)],
        invoice_lines=[
            line(1, 1, 7, quantity=10, price=1, subtotal=9),
            line(1, 2, 8, quantity="0.50", price="0.03", subtotal="0.01"),
            line(2, 1, 7, price=1, subtotal=3),
            line(2, 2, product=99, subtotal=50),
            line(99, 1, subtotal=50),
        ],
    )

    assert_same_rows(
        revenue,
        [
            ("ÓKTO ", JAN_1, 1, D("10.50"), D("9.01"), D("1.01")),
            ("ÓKTO ", FEB_1, 1, 1, 3, -2),
        ],
    )


def test_top_products_breaks_ties_by_id_and_computes_share_of_total_brand_revenue(
    result_of,
):
    sales = [(2, 1), (3, 2), (4, 2), (5, 2), (5, 3), (6, 0), (99, 8)]
    top_products = result_of(
        analytics.top_products_per_brand,
        products=[product(1, "OKTO"), *map(product, (2, 3, 4, 5)), product(6, "Free")],
        invoice_lines=[
            line(1, n, product_id, subtotal=amount)
            for n, (product_id, amount) in enumerate(sales)
        ],
    )

    assert_same_rows(
        top_products.drop("product_name"),
        [("OKTO", 1, 5, 5, 0.5), ("OKTO", 2, 3, 2, 0.2), ("OKTO", 3, 4, 2, 0.2)]
        + [("Free", 1, 6, 0, None)],
    )


def test_customer_statements_are_ordered_by_date_then_invoice_id(result_of):
    invoices = [
        invoice(1, JAN_31, gross=1),
        invoice(3, gross=10),
        invoice(2, gross=100),
    ]
    invoices.append(invoice(4, customer=2))

    statements = result_of(analytics.customer_statements, invoices=invoices)

    assert_same_rows(
        statements,
        [
            (2, 1, JAN_5, 100, 1, 100, None),
            (3, 1, JAN_5, 10, 2, 110, 0),
            (1, 1, JAN_31, 1, 3, 111, 26),
            (4, 2, JAN_5, 0, 1, 0, None),
        ],
    )


def test_price_history_starts_new_period_when_price_reverts(result_of):
    history = result_of(
        analytics.price_history,
        invoices=[invoice(1, FEB_1), invoice(2, JAN_5), invoice(3, JAN_31)],
        invoice_lines=[
            line(2, 1, price=5),
            line(3, 1, price=5, discount=10),
            line(3, 2, price=6),
            line(1, 1, price=5),
            line(99, 1, price=1),
        ],
    )

    assert_same_rows(
        history,
        [
            (7, 1, 5, None, JAN_5, JAN_31, 2),
            (7, 2, 6, 5, JAN_31, JAN_31, 1),
            (7, 3, 5, 6, FEB_1, FEB_1, 1),
        ],
    )


def test_review_inventory_splits_abc_classes_at_exact_revenue_thresholds(result_of):
    review = result_of(
        analytics.review_inventory,
        products=[product(key) for key in range(1, 6)],
        invoices=[invoice(1, JAN_1), invoice(2, JAN_5)],
        invoice_lines=[
            line(1, 1, product=1, quantity=10, subtotal=80),
            line(2, 1, product=3, subtotal=5),
            line(2, 2, product=2, subtotal=10),
            line(2, 3, product=4, subtotal=5),
            line(9, 1, product=5, subtotal=1000),
        ],
    )

    assert sorted(records(review)) == [
        (1, 6, 10, 80, 4, 2.0, "A"),
        (2, 6, 1, 10, 0, 4.0, "B"),
        (3, 6, 1, 5, 0, 4.0, "B"),
        (4, 6, 1, 5, 0, 4.0, "C"),
        (5, 6, 0, 0, None, None, "C"),
    ]


def test_customer_cohorts_use_first_purchase_date_and_include_inactive_months(
    result_of,
):
    march = date(2025, 3, 1)
    invoices = [
        invoice(1, march, -2),
        invoice(2, JAN_31, 5),
        invoice(3, JAN_1, 1, customer=2),
    ]

    assert sorted(
        records(result_of(analytics.customer_cohorts, invoices=invoices))
    ) == [
        (JAN_1, 0, 2, 2, 1.0, 6, 6),
        (JAN_1, 1, 2, 0, 0.0, 0, 6),
        (JAN_1, 2, 2, 1, 0.5, -2, 4),
    ]


def test_search_invoices_rebuilds_layout_only_when_input_changes(spark, tmp_path, out):
    def write_input(customer):
        Dataset.write(
            tmp_path / "in put",
            products=[product(7, "ÓKTO "), product(8, "okto")],
            invoices=[invoice(1, JAN_31, customer=customer), invoice(2, FEB_1)],
            invoice_lines=[line(1, 1), line(1, 2, product=8), line(2, 1)],
            invoice_docs=[
                make_invoice_doc(1, JAN_31, [item(1), item(2)]),
                make_invoice_doc(2, FEB_1, [item(1, brand="okto")], customer=None),
            ],
        )

    def search():
        period = {"first_day": "2025-01-05", "last_day": "2025-01-31"}
        result = storage.search_invoices(
            spark, tmp_path / "in put", out, brand="Okto", **period
        )
        return result.select("store_name", "search_name", "invoice_id")

    search_names = ("PERIOD", "BRAND", "BRAND_IN_PERIOD")
    expected = [
        (store, name, 1) for store in ("TABLES", "DOCUMENTS") for name in search_names
    ]
    expected.append(("TABLES", "BRAND", 2))
    write_input(customer=1)
    search()
    assert_same_rows(search(), expected)
    assert Tables(spark, out).release.number == 1

    write_input(customer=2)
    assert_same_rows(search(), [*expected, ("TABLES", "CUSTOMER", 1)])
    assert all("/out/search_" in path for path in search().inputFiles())


def test_search_invoices_prunes_month_partitions_and_pushes_down_brand_filter(
    spark, shop, out, capsys
):
    result = storage.search_invoices(spark, shop.dir, out)

    result.filter("search_name = 'BRAND_IN_PERIOD'").explain("formatted")

    plan = capsys.readouterr().out
    assert "IN (2025-02-01,2025-03-01,2025-04-01,2025-05-01)]\nPushedFilters" in plan
    assert "EqualTo(brand,Brivalto)" in plan
