"""Analytics whose result SQL cannot state: groups, sketches and learned models."""

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal

import numpy as np
from pyspark.sql.functions import col

from billwright.operators.forecasting import forecast_product_demand
from billwright.operators.recommendation import (
    AssociationRuleConfig,
    companion_rules,
    recommend_products,
)
from billwright.operators.segmentation import segment_customers
from billwright.plans import analytics
from billwright.session import MIN_SLICE_ROWS
from billwright.sources.tables import Tables
from tests.support import Dataset, assert_same_rows, records, settings


def test_link_customers_by_phone(run, data):
    groups = {customer_id: {customer_id} for customer_id in data.by_id("customers")}
    first_holder, spend = {}, Counter()
    for phone in data.rows("phones"):
        customer_id, digits = phone["customer_id"], re.sub(
            "[^0-9]", "", phone["phone_number"]
        )
        if digits and customer_id in groups:
            other = first_holder.setdefault((phone["area_code"], digits), customer_id)
            merged = groups[customer_id] | groups[other]
            groups |= dict.fromkeys(merged, merged)
    for invoice in data.rows("invoices"):
        spend[invoice["customer_id"]] += invoice["gross_total"]

    expected = [
        (customer_id, min(group), len(group), sum(spend[member] for member in group))
        for customer_id, group in groups.items()
    ]
    assert_same_rows(run(analytics.link_customers_by_phone).result, expected)


def test_buyer_estimates_are_within_five_percent(run, data):
    buyers = defaultdict(list)
    for document in data.rows("invoice_docs"):
        customer_id = document["customer"]["customer_id"]
        month = document["invoice_date"].date().replace(day=1)
        for item in document["items"]:
            if item and None not in (item["brand"], customer_id):
                buyers[item["brand"], month].append(customer_id)
                buyers[item["brand"], None].append(customer_id)

    estimates = records(run(analytics.approx_brand_buyers).result)

    assert_same_rows(
        [row[:3] for row in estimates], [(*key, len(buyers[key])) for key in buyers]
    )
    for brand, month, _, estimate in estimates:
        exact = len(set(buyers[brand, month]))
        assert estimate >= 1 and abs(estimate - exact) <= max(2, 0.05 * exact)


def test_quantile_estimates_are_stored_totals_of_nearly_the_right_rank(run, data):
    totals = defaultdict(list)
    for invoice in data.rows("invoices"):
        totals[invoice["invoice_date"].replace(day=1)].append(invoice["gross_total"])

    estimates = records(run(analytics.approx_invoice_quantiles).result)

    assert_same_rows(
        [row[:2] for row in estimates], [(key, len(totals[key])) for key in totals]
    )
    for month, count, *values in estimates:
        ordered = sorted(totals[month])
        slack = 0.001 * count + 1
        for share, value in zip((0.5, 0.9, 0.99), values):
            first = bisect_left(ordered, value) + 1
            last = bisect_right(ordered, value)
            assert first <= last and first - slack <= share * count <= last + slack


def test_forecast_reports_what_was_sold(run, data):
    sold = data.sql("""
        WITH latest AS (SELECT date_trunc('month', max(invoice_date))::DATE AS start FROM invoices)
        SELECT product_id, start,
               sum(if(date_trunc('month', invoice_date) = start - INTERVAL 1 MONTH, quantity, 0)),
               sum(if(invoice_date >= start, quantity, 0))
        FROM invoice_lines JOIN invoices USING (invoice_id), latest
        GROUP BY ALL
        HAVING min(invoice_date) < start
        """)
    forecast = run(analytics.forecast_product_demand).result

    assert_same_rows(forecast.drop_columns("forecast_quantity"), sold)
    assert all(0 <= row[-1] < float("inf") for row in records(forecast))


def test_forecast_beats_last_month_without_seeing_the_month_it_predicts(spark, shop):
    invoices = Tables(spark, shop.dir)["invoices"]
    lines = Tables(spark, shop.dir)["invoice_lines"]
    forecast = records(forecast_product_demand(invoices, lines))

    error = sum(abs(predicted - float(actual)) for *_, actual, predicted in forecast)
    naive_error = sum(abs(previous - actual) for *_, previous, actual, _ in forecast)
    assert error <= 0.8 * float(naive_error)

    earlier = invoices.filter(col("invoice_date") < forecast[0][1])
    blind = forecast_product_demand(
        invoices, lines.join(earlier, "invoice_id", "left_semi")
    )
    predictions = [(product_id, predicted) for product_id, *_, predicted in forecast]
    assert_same_rows(blind.select("product_id", "forecast_quantity"), predictions)


def test_segments_are_tight_stable_and_ordered_by_spend(spark, shop):
    segments = records(analytics.segment_customers(spark, shop.dir))

    measures = shop.sql("""
        SELECT customer_id, max(max(invoice_date)) OVER () - max(invoice_date),
               count(*), sum(gross_total)
        FROM invoices GROUP BY customer_id
        """)
    assert_same_rows([row[:4] for row in segments], measures)
    points = np.log1p(np.array([row[1:4] for row in segments], dtype=float).clip(0))
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = np.array([row[4] for row in segments]) - 1
    assert set(labels) == set(range(5))
    means = np.array([points[labels == n].mean(axis=0) for n in range(5)])
    assert ((points - means[labels]) ** 2).sum() <= 0.5 * (points**2).sum()
    assert (
        ((points[:, None] - means) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.95
    assert list(means[:, 2]) == sorted(means[:, 2])
    reshuffled = Tables(spark, shop.dir)["invoices"].repartition(5)
    with settings(spark, {"spark.sql.shuffle.partitions": 3, MIN_SLICE_ROWS: 10}):
        assert_same_rows(segment_customers(reshuffled, 5), segments)


def test_customers_who_are_all_alike_share_one_segment(spark, tmp_path):
    invoices = [(n, date(2025, 1, 1), *[Decimal("0.10")] * 3, n) for n in range(9)]

    segments = analytics.segment_customers(
        spark, Dataset.write(tmp_path, invoices=invoices).dir
    )

    assert [row[-1] for row in records(segments)] == [1] * 9


def purchases(data, first_day=date.min, end=date.max):
    """The products that each customer bought within a period."""
    bought = defaultdict(set)
    invoices = data.by_id("invoices")
    for line in data.rows("invoice_lines"):
        invoice = invoices.get(line["invoice_id"])
        if invoice and first_day <= invoice["invoice_date"] < end:
            bought[invoice["customer_id"]].add(line["product_id"])
    return bought


def test_recommendations_equal_scoring_the_whole_catalogue(spark, run, data):
    bought = purchases(data)
    catalogue = data.by_id("products")
    customers = {invoice["customer_id"] for invoice in data.rows("invoices")}
    buyers = Counter(
        product for own in bought.values() for product in own if product in catalogue
    )
    popularity = {
        product: int(n / len(customers) * 1e6 + 0.5) for product, n in buyers.items()
    }
    rules = defaultdict(dict)
    for one, other, weight in records(
        companion_rules(Tables(spark, data.dir)["invoice_lines"])
    ):
        rules[one][other] = weight

    expected = []
    for customer_id in customers:
        scores = Counter(popularity)
        for product in bought[customer_id]:
            scores.update(rules[product])
        best = sorted(
            popularity.keys() - bought[customer_id], key=lambda p: (-scores[p], p)
        )[:10]
        expected += [
            (customer_id, n, p, scores[p] / 1e6) for n, p in enumerate(best, start=1)
        ]

    assert_same_rows(run(analytics.recommend_products).result, expected)


def test_recommendations_beat_best_sellers_on_held_out_purchases(spark, shop):
    cutoff = date(2025, 10, 1)
    tables = Tables(spark, shop.dir)
    before = purchases(shop, end=cutoff)
    after = purchases(shop, first_day=cutoff)
    past = tables["invoices"].filter(col("invoice_date") < cutoff)
    past_lines = tables["invoice_lines"].join(past, "invoice_id", "left_semi")

    recommendations = recommend_products(past, past_lines, tables["products"], 10)

    suggested = defaultdict(list)
    for customer_id, rank_no, product_id, _ in sorted(records(recommendations)):
        suggested[customer_id].append(product_id)
        assert rank_no == len(suggested[customer_id]) <= 10
    popular = Counter(
        product for bought in before.values() for product in bought
    ).most_common()
    hits = baseline = 0
    for customer_id, bought in before.items():
        assert suggested[customer_id] and bought.isdisjoint(suggested[customer_id])
        best_sellers = [product for product, _ in popular if product not in bought][:10]
        hits += len(after[customer_id].intersection(suggested[customer_id]))
        baseline += len(after[customer_id].intersection(best_sellers))
    assert hits > 1.05 * baseline


def test_sales_of_years_ago_can_change_a_forecast(spark, tmp_path):
    def forecast(old_quantity):
        quantities = [old_quantity] * 33 + [1] * 23 + [9] * 4
        days = [date(2021 + n // 12, n % 12 + 1, 1) for n in range(60)]
        shop = Dataset.write(
            tmp_path / str(old_quantity),
            invoices=[(n, day, *[Decimal(0)] * 3, 1) for n, day in enumerate(days)],
            invoice_lines=[
                (n, 1, Decimal(sold), 7) for n, sold in enumerate(quantities)
            ],
        )
        return (
            analytics.forecast_product_demand(spark, shop.dir).first().forecast_quantity
        )

    assert (forecast(old_quantity=8), forecast(old_quantity=7)) == (8, 7)


def test_giant_baskets_make_no_rule_alone_but_complete_the_evidence_of_others(spark):
    giants = spark.range(4000).selectExpr(
        "id % 2 AS invoice_id", "id DIV 2 AS product_id"
    )
    lines = giants.union(spark.createDataFrame([(2, 5), (2, 6)], giants.schema))

    assert companion_rules(lines).count() == 0
    weight = round(1e6 * 1.064 / 11.064)
    rules = companion_rules(lines, AssociationRuleConfig(min_support=1.05))
    assert_same_rows(rules, [(5, 6, weight), (6, 5, weight)])


def test_the_thresholds_of_a_rule_can_be_switched_off(spark):
    rows = [(0, 2), *((invoice_id, 1) for invoice_id in range(90))]
    lines = spark.createDataFrame(rows, "invoice_id bigint, product_id bigint")

    assert_same_rows(
        companion_rules(lines, AssociationRuleConfig(min_support=0)), [(2, 1, 90_909)]
    )
    assert_same_rows(
        companion_rules(lines, AssociationRuleConfig(0, 0)),
        [(2, 1, 90_909), (1, 2, 10_000)],
    )
