"""Sales analytics over stored invoices: ledgers, rankings, statements and sketches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    explode,
    expr,
    first,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    row_number,
    struct,
    try_divide,
)

from billwright.functions.dates import month_start, utc_day
from billwright.functions.money import or_zero
from billwright.functions.text import collated
from billwright.operators.joins import clear_output_partitioning, join_summary
from billwright.operators.timeline import Timeline
from billwright.schemas import AMOUNT_SUM
from billwright.sources.scratch import materialize

# 2^14 registers give a standard error of 0.8% for distinct counts.
SKETCH_LOG_REGISTERS = 14
# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 10_000


def vat_ledger(invoices: DataFrame) -> DataFrame:
    """Aggregate stored totals and exact customer counts per DAY, MONTH, YEAR and for ALL invoices.

    Amounts are rolled up from daily aggregates. Only the customer ids go through a large shuffle.
    """
    period_cols = ["period_kind", "period_start"]
    periods_expr = """stack(4,
        'DAY', invoice_date,
        'MONTH', trunc(invoice_date, 'month'),
        'YEAR', trunc(invoice_date, 'year'),
        'ALL', NULL) AS (period_kind, period_start)"""
    amount_cols = ["net_total", "vat", "gross_total"]
    sums = [or_zero(F.sum(name)).alias(name) for name in amount_cols]
    daily = invoices.groupBy("invoice_date").agg(
        count("*").alias("invoice_count"), *sums
    )
    buyers = invoices.selectExpr(periods_expr, "customer_id").distinct()
    default_total_row = invoices.sparkSession.sql(
        "SELECT 'ALL' AS period_kind, 0 AS invoice_count"
    )
    return (
        daily.selectExpr(periods_expr, "invoice_count", *amount_cols)
        .unionByName(buyers, allowMissingColumns=True)
        .unionByName(default_total_row, allowMissingColumns=True)
        .groupBy(*period_cols)
        .agg(
            F.sum("invoice_count").alias("invoice_count"),
            count("customer_id").alias("customer_count"),
            *sums,
        )
    )


def with_brand_groups(products: DataFrame) -> DataFrame:
    """Normalize brands that differ only in case, accents or padding to one canonical spelling.

    The lowest product id determines the spelling. The expensive collated comparison runs only on
    the distinct spellings.
    """
    spellings = products.groupBy("brand").agg(
        F.min("product_id").alias("first_product")
    )
    brand_window = Window.partitionBy(collated("brand")).orderBy("first_product")
    lookup = spellings.select("brand", first("brand").over(brand_window).alias("shown"))
    return (
        join_summary(products, lookup, "brand")
        .withColumn("brand", col("shown"))
        .drop("shown")
    )


def brand_monthly_revenue(
    invoices: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate invoice count, quantity, net revenue and discounts per current brand and month."""
    brands = with_brand_groups(products).select("product_id", "brand")
    months = invoices.select(
        "invoice_id", month_start("invoice_date").alias("invoice_month")
    )
    discount = expr("round(quantity * unit_price, 2) - subtotal").cast("decimal(18,2)")
    return (
        clear_output_partitioning(
            lines.join(brands, "product_id").join(months, "invoice_id")
        )
        .groupBy("brand", "invoice_month")
        .agg(
            count_distinct("invoice_id").alias("invoice_count"),
            F.sum("quantity").cast(AMOUNT_SUM).alias("quantity"),
            F.sum("subtotal").alias("net_revenue"),
            F.sum(discount).alias("discount_given"),
        )
    )


def top_products_per_brand(
    lines: DataFrame, products: DataFrame, top: int
) -> DataFrame:
    """Return each brand's `top` products by net revenue, with their share of brand revenue.

    Spark applies a per-partition top-N limit before the ranking shuffle, and brand totals are
    aggregated separately, so a skewed brand never needs a full sort.
    """
    revenue = lines.groupBy("product_id").agg(F.sum("subtotal").alias("net_revenue"))
    sales = with_brand_groups(products).join(revenue, "product_id")
    totals = sales.groupBy("brand").agg(
        F.sum("net_revenue").cast("double").alias("brand_revenue")
    )
    rank_window = Window.partitionBy("brand").orderBy(desc("net_revenue"), "product_id")
    share = try_divide(col("net_revenue").cast("double"), "brand_revenue")
    return (
        sales.withColumn("rank_no", row_number().over(rank_window))
        .filter(col("rank_no") <= top)
        .join(totals, "brand")
        .withColumn("revenue_share", share)
        .select(
            "brand",
            "rank_no",
            "product_id",
            "product_name",
            "net_revenue",
            "revenue_share",
        )
    )


def customer_statements(invoices: DataFrame) -> DataFrame:
    """Number each customer's invoices by date, with running spend and days since the last one."""
    entries = invoices.select(
        "invoice_id", "customer_id", "invoice_date", "gross_total"
    )
    history = Timeline.fit(
        entries, "customer_id", ["invoice_date", "invoice_id"]
    ).with_preceding(
        entries,
        sums={"earlier_entries": lit(1), "earlier_total": col("gross_total")},
        latest={"previous_date": col("invoice_date")},
    )
    return history.select(
        *entries.columns,
        (col("earlier_entries") + 1).alias("entry_no"),
        expr("earlier_total + gross_total").cast(AMOUNT_SUM).alias("running_total"),
        datediff("invoice_date", "previous_date").alias("days_since_previous"),
    )


def price_history(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each product's price periods: maximal runs of consecutive sales at one unit price.

    One pass over the sales finds the boundaries where a new price starts, and a closing boundary
    is added after the last sale. Each period spans two consecutive boundaries.
    """
    order_cols = ["invoice_date", "invoice_id", "line_no"]
    dated_lines = lines.join(invoices, "invoice_id")
    sales = materialize(dated_lines.select("product_id", *order_cols, "unit_price"))
    starts = (
        Timeline.fit(sales, "product_id", order_cols)
        .with_preceding(
            sales,
            sums={"sales_before": lit(1)},
            latest={
                "previous_price": col("unit_price"),
                "previous_date": col("invoice_date"),
            },
        )
        .filter("previous_price IS DISTINCT FROM unit_price")
        .drop("invoice_id", "line_no")
    )
    ends = sales.groupBy("product_id").agg(
        count("*").alias("sales_before"), F.max("invoice_date").alias("previous_date")
    )
    boundaries = materialize(starts.unionByName(ends, allowMissingColumns=True))
    period_start = struct(
        "unit_price", "previous_price", "invoice_date", "sales_before"
    )
    return (
        Timeline.fit(boundaries, "product_id", ["sales_before"])
        .with_preceding(
            boundaries, sums={"spell_no": lit(1)}, latest={"start": period_start}
        )
        .filter("spell_no > 0")
        .selectExpr(
            "product_id",
            "spell_no",
            "start.unit_price",
            "start.previous_price",
            "start.invoice_date AS first_sold",
            "previous_date AS last_sold",
            "sales_before - start.sales_before AS line_count",
        )
    )


def approx_brand_buyers(invoice_docs: DataFrame) -> DataFrame:
    """Estimate distinct buyers per snapshot brand and month, and over all time (null month).

    The all-time estimate merges the monthly HLL sketches instead of rescanning the items.
    """
    monthly = (
        invoice_docs.select(
            month_start(utc_day("invoice_date")).alias("invoice_month"),
            "customer.customer_id",
            explode("items.brand").alias("brand"),
        )
        .filter("customer_id IS NOT NULL AND brand IS NOT NULL")
        .groupBy("brand", "invoice_month")
        .agg(
            count("*").alias("item_count"),
            hll_sketch_agg("customer_id", SKETCH_LOG_REGISTERS).alias("sketch"),
        )
    )
    return (
        monthly.withColumn("invoice_month", explode(array("invoice_month", lit(None))))
        .groupBy("brand", "invoice_month")
        .agg(
            F.sum("item_count").alias("item_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers"),
        )
    )


def approx_invoice_quantiles(invoices: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of the gross total per month."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx(
        "gross_total", list(quantiles.values()), QUANTILE_ACCURACY
    )
    return invoices.groupBy(month_start("invoice_date").alias("invoice_month")).agg(
        count("*").alias("invoice_count"),
        *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
    )
