"""Backtest product recommendations against customers' later purchases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    sign,
)

from billwright.functions.arrays import collect_ordered_list
from billwright.functions.dates import month_start
from billwright.operators.joins import join_in_small_tasks, join_summary
from billwright.operators.recommendation import (
    AssociationRuleConfig,
    recommend_products,
    unowned_best_sellers,
)
from billwright.schemas import DATE
from billwright.session import repartition_if_large
from billwright.sources.scratch import materialize

_PURCHASE_KEYS = ["customer_id", "product_id"]


def evaluate_recommendations(
    invoices: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    months: int,
    top: int,
    config: AssociationRuleConfig = AssociationRuleConfig(),
) -> DataFrame:
    """Evaluate the model and a baseline on a holdout of the latest calendar `months`.

    Both are trained on the earlier data and recommend `top` products. The baseline recommends the
    best sellers that the customer has not yet purchased.

    Return one row per customer who purchased in the training period and bought `new_products` in
    the holdout, with both recommendation lists and their hit counts. A list's hit rate is the
    fraction of all rows in which it has at least one hit.
    """
    if months < 1:
        raise ValueError("months must be at least 1")
    (split_date,) = invoices.agg(
        add_months(month_start(F.max("invoice_date")), 1 - months)
    ).first()
    is_training = col("invoice_date") < lit(split_date).cast(DATE)
    line_count = lines.count()
    catalog_lines = lines.join(products, "product_id", "left_semi")
    sales = materialize(
        join_in_small_tasks(catalog_lines, invoices, ["invoice_id"], line_count)
        .select("invoice_id", *_PURCHASE_KEYS, is_training.alias("is_training"))
        .distinct()
    )
    by_purchase = repartition_if_large(sales, line_count, *_PURCHASE_KEYS).groupBy(
        *_PURCHASE_KEYS
    )
    purchases = materialize(by_purchase.agg(bool_or("is_training").alias("is_old")))
    prior_purchases, new_purchases = (
        purchases.filter(cond).select(*_PURCHASE_KEYS)
        for cond in ("is_old", "NOT is_old")
    )
    scored = materialize(
        purchases.groupBy("customer_id")
        .agg(
            count_if(~col("is_old")).alias("new_products"),
            bool_or("is_old").alias("known"),
        )
        .filter("customer_id IS NOT NULL AND known AND new_products > 0")
        .drop("known")
    )

    training = sales.filter("is_training").select("invoice_id", "product_id")
    recommendations_by_name = {
        "baseline": unowned_best_sellers(
            scored.select("customer_id"), prior_purchases, training, top
        ),
        "model": recommend_products(
            invoices.filter(is_training), training, products, top, config
        ),
    }
    for name, recommendations in recommendations_by_name.items():
        scored = _with_hits(scored, recommendations, new_purchases, name)
    scored = materialize(scored)

    rates = scored.agg(
        *(avg(sign(f"{name}_hits")) for name in recommendations_by_name)
    ).first()
    columns = ["customer_id", "new_products"]
    for name, rate in zip(recommendations_by_name, rates):
        hit_rate = lit(rate).cast("double").alias(f"{name}_hit_rate")
        columns += [f"{name}_products", f"{name}_hits", hit_rate]
    return scored.select(*columns)


def _with_hits(
    customers: DataFrame,
    recommendations: DataFrame,
    new_purchases: DataFrame,
    prefix: str,
) -> DataFrame:
    hits_by_customer = (
        recommendations.join(
            new_purchases.withColumn("is_hit", lit(True)), _PURCHASE_KEYS, "left"
        )
        .groupBy("customer_id")
        .agg(
            collect_ordered_list(col("product_id"), ["rank_no"]).alias("products"),
            count("is_hit").cast("int").alias("hits"),
        )
    )
    return join_summary(customers, hits_by_customer, "customer_id").select(
        *customers.columns,
        coalesce("products", array()).alias(f"{prefix}_products"),
        coalesce("hits", lit(0)).alias(f"{prefix}_hits"),
    )
