"""Tests the recommendation backtest against metrics computed in Python from the same tables."""

from collections import Counter, defaultdict

from billwright.plans import analytics
from tests.support import Dataset, assert_same_rows, records


def test_baseline_and_recommendations_use_only_training_data(
    spark, run, data, tmp_path
):
    invoices = data.by_id("invoices")
    products = data.by_id("products")
    dates = {key: invoice["invoice_date"] for key, invoice in invoices.items()}
    months = {key: 12 * day.year + day.month for key, day in dates.items()}
    last_training_month = max(months.values()) - 3
    train_ids = {key for key, month in months.items() if month <= last_training_month}
    train_lines, train, holdout = [], defaultdict(set), defaultdict(set)
    for line in data.rows("invoice_lines"):
        if line["invoice_id"] in invoices and line["product_id"] in products:
            is_training = line["invoice_id"] in train_ids
            customer = invoices[line["invoice_id"]]["customer_id"]
            (train if is_training else holdout)[customer].add(line["product_id"])
            train_lines += [line] * is_training
    sales = Counter(
        product
        for _, product in {
            (row["invoice_id"], row["product_id"]) for row in train_lines
        }
    )
    ranking = sorted(sales, key=lambda product: (-sales[product], product))
    train_data = Dataset.write(
        tmp_path,
        invoices=[invoices[key] for key in train_ids],
        invoice_lines=train_lines,
        products=products.values(),
    )
    recommended = defaultdict(list)
    for customer, _, product, _ in sorted(
        records(analytics.recommend_products(spark, train_data.dir))
    ):
        recommended[customer].append(product)
    relevant = {c: holdout[c] - train[c] for c in train if holdout[c] - train[c]}
    expected = {customer: [customer, len(relevant[customer])] for customer in relevant}
    for predictions in (
        {c: [p for p in ranking if p not in train[c]][:10] for c in relevant},
        recommended,
    ):
        hits = {
            customer: len(relevant[customer].intersection(predictions[customer]))
            for customer in relevant
        }
        hit_rate = sum(map(bool, hits.values())) / len(hits)
        for customer, row in expected.items():
            row += [predictions[customer], hits[customer], hit_rate]

    assert_same_rows(run(analytics.evaluate_recommendations).result, expected.values())
