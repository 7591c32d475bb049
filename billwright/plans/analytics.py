"""Audits, sales analytics and machine learning models over the stored invoices."""

from pyspark.sql import DataFrame, SparkSession

from billwright.functions.money import STANDARD_TARIFF, Tariff
from billwright.operators import (
    affinity,
    audits,
    backtesting,
    cohorts,
    forecasting,
    inventory,
    linking,
    recommendation,
    reconciliation,
    sales,
    segmentation,
)
from billwright.operators.recommendation import AssociationRuleConfig
from billwright.sources.tables import Tables


def audit_invoices(
    spark: SparkSession, input_dir: str, *, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Recompute the discounts, subtotals, totals and VAT of all invoices and list discrepancies."""
    tables = Tables(spark, input_dir)
    return audits.audit_invoices(tables["invoices"], tables["invoice_lines"], tariff)


def reconcile_invoice_stores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find invoices that differ between the relational tables and the document store."""
    tables = Tables(spark, input_dir)
    return reconciliation.reconcile_invoice_stores(
        tables["invoices"], tables["invoice_lines"], tables["invoice_docs"]
    )


def compare_customer_spend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Explain per customer why the relational and the document spend reports differ."""
    tables = Tables(spark, input_dir)
    return reconciliation.compare_customer_spend(
        tables["invoices"], tables["invoice_docs"]
    )


def snapshot_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the former brands and names under which products were sold."""
    tables = Tables(spark, input_dir)
    return reconciliation.detect_snapshot_drift(
        tables["invoice_docs"], tables["products"]
    )


def vat_ledger(spark: SparkSession, input_dir: str) -> DataFrame:
    """Roll up the VAT sales ledger by day, month and year, with a grand total."""
    return sales.vat_ledger(Tables(spark, input_dir)["invoices"])


def brand_monthly_revenue(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each brand's monthly revenue and discount cost."""
    tables = Tables(spark, input_dir)
    return sales.brand_monthly_revenue(
        tables["invoices"], tables["invoice_lines"], tables["products"]
    )


def top_products_per_brand(
    spark: SparkSession, input_dir: str, *, top: int = 3
) -> DataFrame:
    """Return each brand's best-selling products and their share of its revenue."""
    tables = Tables(spark, input_dir)
    return sales.top_products_per_brand(
        tables["invoice_lines"], tables["products"], top
    )


def customer_statements(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build each customer's account statement, with running spend and time between purchases."""
    return sales.customer_statements(Tables(spark, input_dir)["invoices"])


def price_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rebuild each product's price history from the prices recorded on invoice lines."""
    tables = Tables(spark, input_dir)
    return sales.price_history(tables["invoices"], tables["invoice_lines"])


def approx_brand_buyers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate each brand's distinct customer count, per month and overall."""
    return sales.approx_brand_buyers(Tables(spark, input_dir)["invoice_docs"])


def approx_invoice_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of invoice size per month."""
    return sales.approx_invoice_quantiles(Tables(spark, input_dir)["invoices"])


def products_bought_together(
    spark: SparkSession, input_dir: str, *, min_together: int = 3
) -> DataFrame:
    """Find the pairs of products that are invoiced together, with their lift."""
    lines = Tables(spark, input_dir)["invoice_lines"]
    return affinity.products_bought_together(lines, min_together)


def link_customers_by_phone(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group customers connected by shared phone numbers, to find duplicates and households."""
    tables = Tables(spark, input_dir)
    return linking.link_customers_by_phone(
        tables["customers"], tables["phones"], tables["invoices"]
    )


def forecast_product_demand(
    spark: SparkSession, input_dir: str, *, backtest_months: int = 3
) -> DataFrame:
    """Model each product's monthly demand and evaluate the forecast on the latest month."""
    tables = Tables(spark, input_dir)
    return forecasting.forecast_product_demand(
        tables["invoices"], tables["invoice_lines"], backtest_months
    )


def segment_customers(
    spark: SparkSession, input_dir: str, *, segments: int = 5
) -> DataFrame:
    """Segment customers by recency, frequency and monetary value (RFM)."""
    return segmentation.segment_customers(
        Tables(spark, input_dir)["invoices"], segments
    )


def recommend_products(
    spark: SparkSession,
    input_dir: str,
    *,
    top: int = 10,
    min_support: float = AssociationRuleConfig.min_support,
    min_confidence: float = AssociationRuleConfig.min_confidence,
    basket_size: int = AssociationRuleConfig.basket_size,
) -> DataFrame:
    """Recommend the products each customer is most likely to buy next, excluding past purchases.

    An association rule between two products requires `min_support` shared invoices and
    `min_confidence`; 0 disables either threshold. Invoices with more than `basket_size` products
    are down-weighted proportionally.
    """
    tables = Tables(spark, input_dir)
    config = AssociationRuleConfig(min_support, min_confidence, basket_size)
    return recommendation.recommend_products(
        tables["invoices"], tables["invoice_lines"], tables["products"], top, config
    )


def evaluate_recommendations(
    spark: SparkSession, input_dir: str, *, months: int = 3, top: int = 10
) -> DataFrame:
    """Backtest the `recommend_products` hit rate on recent months against a best-seller baseline."""
    tables = Tables(spark, input_dir)
    return backtesting.evaluate_recommendations(
        tables["invoices"], tables["invoice_lines"], tables["products"], months, top
    )


def review_inventory(
    spark: SparkSession, input_dir: str, *, a_share: float = 0.8, b_share: float = 0.95
) -> DataFrame:
    """Report stock value, stock cover, idle stock and each product's ABC class by revenue."""
    tables = Tables(spark, input_dir)
    return inventory.review_inventory(
        tables["products"],
        tables["invoices"],
        tables["invoice_lines"],
        a_share,
        b_share,
    )


def customer_cohorts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute retention and revenue for each monthly cohort of first-time buyers."""
    return cohorts.customer_cohorts(Tables(spark, input_dir)["invoices"])
