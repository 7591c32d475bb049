"""Tests that jobs that sample, count or train models handle empty input tables."""

import pytest

from billwright.plans import (
    analytics,
    doc_maintenance,
    invoicing,
    maintenance,
    reports,
    shop,
    storage,
    streams,
)
from tests.support import Dataset, records


@pytest.mark.parametrize(
    "job",
    [
        invoicing.create_invoices,
        reports.invoices_by_date,
        maintenance.maintain_customers,
        maintenance.cascade_key_updates,
        maintenance.apply_change_log,
        shop.replay_shop_calls,
        doc_maintenance.doc_set_nested_fields,
        storage.write_clustered,
        storage.search_invoices,
        analytics.review_inventory,
        analytics.customer_cohorts,
        analytics.evaluate_recommendations,
        analytics.link_customers_by_phone,
        analytics.forecast_product_demand,
        analytics.segment_customers,
        analytics.recommend_products,
        streams.stream_customer_spend,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert job(spark, Dataset.write(tmp_path).dir).collect() == []


def test_vat_ledger_returns_grand_total_row_for_empty_input(spark, tmp_path):
    ledger = analytics.vat_ledger(spark, Dataset.write(tmp_path).dir)
    assert records(ledger) == [("ALL", None, 0, 0, 0, 0, 0)]
