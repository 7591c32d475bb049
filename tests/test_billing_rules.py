"""Tests for the billing rules, using synthetic data and hand-computed expected amounts."""

import json
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest

from billwright.functions.money import Tariff
from billwright.plans import (
    doc_maintenance,
    doc_reports,
    invoicing,
    maintenance,
    reports,
)
from billwright.sources.tables import Tables
from tests.support import Dataset, assert_same_rows, records

NOON = datetime(2026, 4, 3, 12, tzinfo=timezone.utc)
CUSTOMERS = [
    (1, "Velumar", "Dorquez", "Pier 1", True),
    (2, "Nirelia", "Ostravin", "Pier 2", True),
    (3, "Tam", "Orlo", None, True),
    (4, "Ines", "Varo", None, False),
]


def make_basket_json(*items):
    return json.dumps([dict(zip(("product_id", "quantity"), item)) for item in items])


def product(product_id, price, stock, brand="Okto"):
    return (product_id, brand, f"Part {product_id}", None, Decimal(price), stock)


# (customer, basket, status, net total and VAT if created), in billing order.
CASES = {
    "just below the first tier": (
        1,
        make_basket_json((1, 4.99)),
        "CREATED",
        "499.00",
        "104.79",
    ),
    "first tier": (1, make_basket_json((1, 5)), "CREATED", "475.00", "99.75"),
    "just below the second tier": (
        1,
        make_basket_json((1, 9.99)),
        "CREATED",
        "949.05",
        "199.30",
    ),
    "second tier": (1, make_basket_json((1, 10)), "CREATED", "900.00", "189.00"),
    "repeats reach a tier": (
        1,
        make_basket_json((1, 3), (1, 3)),
        "CREATED",
        "570.00",
        "119.70",
    ),
    "a negative entry nets out": (
        1,
        make_basket_json((1, 5), (1, -2)),
        "CREATED",
        "300.00",
        "63.00",
    ),
    "a null quantity is skipped": (
        1,
        make_basket_json((1, None), ("1", "2")),
        "CREATED",
        "200.00",
        "42.00",
    ),
    "half a cent of subtotal goes up": (
        1,
        make_basket_json((2, 5)),
        "CREATED",
        "1.43",
        "0.30",
    ),
    "half a cent of VAT goes up": (
        1,
        make_basket_json((3, 1)),
        "CREATED",
        "0.50",
        "0.11",
    ),
    "VAT is per invoice": (
        1,
        make_basket_json((4, 1), (5, 1)),
        "CREATED",
        "0.04",
        "0.01",
    ),
    "broken JSON": (99, "[{", "MALFORMED_JSON"),
    "text after the JSON": (1, make_basket_json((1, 1)) + " ,1]", "MALFORMED_JSON"),
    "no basket outranks no customer": (99, None, "EMPTY_BASKET"),
    "an empty object": (1, "{}", "EMPTY_BASKET"),
    "an unknown customer": (99, "7", "INVALID_CUSTOMER"),
    "an inactive customer": (4, make_basket_json((1, 1)), "INVALID_CUSTOMER"),
    "an item instead of an array": (
        1,
        '{"product_id":1,"quantity":2}',
        "NO_VALID_ITEMS",
    ),
    "the literal null": (1, "null", "NO_VALID_ITEMS"),
    "a missing key": (
        1,
        '[{"product_id":1},{"product_id":1,"quantity":1}]',
        "INVALID_ITEM",
    ),
    "a fractional product id": (1, make_basket_json((1.0, 1)), "INVALID_ITEM"),
    "a sum that is too large": (
        1,
        make_basket_json((1, 99999999), (1, 1)),
        "INVALID_ITEM",
    ),
    "zero outranks an unknown product": (
        1,
        make_basket_json((1, 0), (99, 1)),
        "NON_POSITIVE_QUANTITY",
    ),
    "an unknown product": (1, make_basket_json((1, 1), (99, 1)), "UNKNOWN_PRODUCT"),
    "half a unit cannot be sold": (1, make_basket_json((1, 0.5)), "INSUFFICIENT_STOCK"),
    "eight of ten": (1, make_basket_json((6, 8)), "CREATED", "7.60", "1.60"),
    "five of the two left": (1, make_basket_json((6, 5), (7, 1)), "INSUFFICIENT_STOCK"),
    "one and a half take one": (
        1,
        make_basket_json((6, 1.5)),
        "CREATED",
        "1.50",
        "0.32",
    ),
    "but need one and a half": (1, make_basket_json((6, 1.5)), "INSUFFICIENT_STOCK"),
    "too large an amount": (1, make_basket_json((8, 200), (7, 1)), "AMOUNT_OVERFLOW"),
    "refusals left the stock alone": (
        1,
        make_basket_json((7, 1), (6, 1)),
        "CREATED",
        "2.00",
        "0.42",
    ),
    "no stock outranks too large an amount": (
        1,
        make_basket_json((8, 200), (7, 1)),
        "INSUFFICIENT_STOCK",
    ),
}


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    prices = ["100.00", "0.30", "0.50", "0.02", "0.02", "1.00", "1.00", "99999999.99"]
    stocks = [500, 500, 500, 500, 500, 10, 1, 500]
    shop = Dataset.write(
        tmp_path_factory.mktemp("cases"),
        customers=CUSTOMERS,
        products=[
            product(n, *fields) for n, fields in enumerate(zip(prices, stocks), start=1)
        ],
        invoice_requests=[
            (n, NOON, *case[:2]) for n, case in enumerate(CASES.values())
        ],
    )
    return dict(
        zip(
            CASES,
            invoicing.create_invoices(spark, shop.dir).sort("request_id").collect(),
        )
    )


@pytest.mark.parametrize("name", CASES)
def test_request_has_expected_status_and_amounts(outcomes, name):
    _, _, status, *amounts = CASES[name]
    outcome = outcomes[name]

    assert outcome.status == status
    assert [outcome.net_total, outcome.vat] == (
        [Decimal(a) for a in amounts] or [None, None]
    )


def test_only_successful_requests_consume_invoice_ids(outcomes):
    invoice_ids = [
        outcome.invoice_id for outcome in outcomes.values() if outcome.invoice_id
    ]
    assert invoice_ids == list(range(1, 14))


def test_discount_tiers_and_vat_rate_are_configurable(spark, tmp_path):
    shop = Dataset.write(
        tmp_path,
        products=[product(1, "10.00", 0)],
        invoice_requests=[(1, NOON, 1, make_basket_json((1, 3)))],
    )
    tariff = Tariff(
        ((Decimal(3), Decimal("12.5")), (Decimal(2), Decimal(50))), Decimal("0.105")
    )

    totals = invoicing.total_invoices(spark, shop.dir, tariff=tariff).first()

    assert (totals.net_total, totals.vat) == (Decimal("26.25"), Decimal("2.76"))


@pytest.mark.parametrize(
    "terms", [{"vat_rate": 0.21}, {"vat_rate": -1}, {"discount_tiers": ((5, 101),)}]
)
def test_tariff_rejects_float_or_out_of_range_values(terms):
    with pytest.raises(ValueError):
        Tariff(**terms)


@pytest.fixture(scope="module")
def evening(spark, tmp_path_factory):
    """Return the output directory after three sales, a document sync, then name/price updates."""
    name_update = {
        "call_name": "update_customer",
        "customer_id": 2,
        "last_name": "Quill",
    }
    price_update = {
        "call_name": "update_product",
        "product_id": 1,
        "price": Decimal(18000),
    }
    shop = Dataset.write(
        tmp_path_factory.mktemp("morning"),
        customers=CUSTOMERS,
        phones=[(1, 11, "555-1", "M"), (1, 11, "555-2", "F"), (4, 12, "555-3", None)],
        products=[
            product(1, "15000.00", 25, "Brivalto"),
            product(2, "25000.00", 20, "Brivalto"),
            product(3, "32000.00", 18),
            product(4, "45000.00", 15),
            product(5, "120000.00", 12),
        ],
        invoice_requests=[
            (1, NOON, 2, make_basket_json((3, 1), (1, 2))),
            (2, NOON, 1, make_basket_json((2, 6))),
            (3, NOON, 3, make_basket_json((4, 10))),
        ],
        change_requests=[
            {"request_id": 1, **name_update},
            {"request_id": 2, **price_update},
        ],
    )
    output_dir = str(tmp_path_factory.mktemp("evening"))
    for job in (
        invoicing.create_invoices,
        doc_maintenance.nest_customers,
        doc_maintenance.refresh_product_docs,
        doc_maintenance.nest_invoices,
        maintenance.update_customers,
        maintenance.update_products,
    ):
        job(spark, shop.dir, output_dir)
    return output_dir


def test_invoices_in_each_discount_tier_keep_original_prices(spark, evening):
    tables = Tables(spark, evening)

    assert records(reports.invoices_by_date(spark, evening)) == [
        (1, date(2026, 4, 3), 62000, 13020, 75020, 2, 1),
        (2, date(2026, 4, 3), 142500, 29925, 172425, 1, 2),
        (3, date(2026, 4, 3), 405000, 85050, 490050, 3, 3),
    ]
    assert_same_rows(
        tables["invoice_lines"].filter("invoice_id = 1"),
        [(1, 1, 2, 1, 15000, 0, 30000), (1, 2, 1, 3, 32000, 0, 32000)],
    )
    assert [row[-1] for row in sorted(records(tables["products"]))] == [
        23,
        14,
        17,
        5,
        12,
    ]


# Check one column per report. Some relational and document store results differ by design.
@pytest.mark.parametrize(
    ("report", "column", "values"),
    [
        (reports.customers_with_phones, "customer_id", [1, 1, 4]),
        (doc_reports.doc_customers_with_phones, "customer_id", [1, 2, 3, 4]),
        (reports.phones_by_name, "customer_id", [1, 1]),
        (doc_reports.doc_phones_by_name, "customer_id", [1]),
        (reports.phones_with_customer, "customer_id", [1, 1, 4]),
        (doc_reports.doc_unwind_phones, "customer_id", [1, 1, 4]),
        (reports.customers_with_invoices, "customer_id", [1, 2, 3]),
        (doc_reports.doc_customers_with_invoices, "customer_id", [1, 2, 3]),
        (reports.customers_without_invoices, "customer_id", [4]),
        (doc_reports.doc_customers_without_invoices, "customer_id", [4]),
        (reports.invoice_counts, "invoice_count", [0, 1, 1, 1]),
        (doc_reports.doc_invoice_counts, "invoice_count", [0, 1, 1, 1]),
        (reports.invoices_by_name, "invoice_id", []),
        (doc_reports.doc_invoices_by_name, "invoice_id", [1]),
        (reports.invoiced_products, "product_id", [1, 2, 3, 4]),
        (doc_reports.doc_invoiced_products, "product_id", [1, 2, 3, 4]),
        (reports.invoices_by_brand, "invoice_id", [1, 2]),
        (doc_reports.doc_invoices_by_brand, "invoice_id", [1, 2]),
        (reports.customer_spend, "total_spent", [0, 75020, 172425, 490050]),
        (doc_reports.doc_customer_spend, "total_spent", [75020, 172425, 490050]),
        (doc_reports.doc_invoices_by_date, "invoice_id", [1, 2, 3]),
        (reports.uninvoiced_products, "product_id", [5]),
        (doc_reports.doc_uninvoiced_products, "product_id", [5]),
    ],
)
def test_report_returns_expected_values(spark, evening, report, column, values):
    assert sorted(row[column] for row in report(spark, evening).collect()) == values


def test_only_relational_reports_ignore_case_accents_and_trailing_spaces(
    spark, evening
):
    name = ("VELÚMAR ", "dorquez")

    assert reports.phones_by_name(spark, evening, phone_owner=name).count() == 2
    assert doc_reports.doc_phones_by_name(spark, evening, phone_owner=name).count() == 0
