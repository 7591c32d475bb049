"""Tests that the CLI passes directories and options through to the jobs."""

from datetime import datetime, timezone
from decimal import Decimal

import pytest

from billwright.cli import build_parser, main
from billwright.functions.money import Tariff
from billwright.plans import invoicing, reports
from billwright.sources.tables import Tables
from tests.support import assert_same_rows


@pytest.fixture
def command(spark, awkward, out):
    """Return a function that runs a CLI command and reads the output table named after it."""

    def run_command(name, *options):
        main([name, "--input", awkward.dir, "--output", out, *options])
        return Tables(spark, out)[name]

    return run_command


def test_report_is_published_and_printed(spark, awkward, command, capsys):
    published = command("phones_by_name", "--phone-owner", "Nirelia", "Ostravin")

    expected = reports.phones_by_name(
        spark, awkward.dir, phone_owner=("Nirelia", "Ostravin")
    )
    assert_same_rows(published, expected)
    assert "phone_number" in capsys.readouterr().out


def test_tier_and_vat_rate_options_set_tariff(spark, awkward, command):
    published = command("total_invoices", "--vat-rate", "0.1", "--tier", "2", "50")

    tariff = Tariff(((2, 50),), Decimal("0.1"))
    assert_same_rows(
        published, invoicing.total_invoices(spark, awkward.dir, tariff=tariff)
    )


def test_sql_command_exposes_views_and_matches_report_collation(
    spark, awkward, command
):
    query = """
        SELECT * EXCEPT (row_no) FROM invoices_by_date
        WHERE customer_id IN (SELECT customer_id FROM customers WHERE last_name = 'ostravín')
    """
    assert_same_rows(
        command("sql", "--query", query), reports.invoices_by_name(spark, awkward.dir)
    )


def test_naive_timestamp_is_parsed_as_utc():
    arguments = ["create_invoices", "--input", "x", "--requested-before", "2026-02-01"]
    options = build_parser().parse_args(arguments)
    assert options.requested_before == datetime(2026, 2, 1, tzinfo=timezone.utc)


@pytest.mark.parametrize(
    "option",
    [
        "--vat-rate much",
        "--vat-rate NaN",
        "--tier 5 200",
        "--requested-before soon",
        "--brand A",
    ],
)
def test_invalid_options_exit_with_usage_message(option, capsys):
    with pytest.raises(SystemExit):
        main(["create_invoices", "--input", "x", *option.split()])
    assert "usage:" in capsys.readouterr().err
