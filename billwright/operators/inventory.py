"""Inventory valuation, days of cover and ABC classification by revenue."""

import math
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, lit, when

from billwright.functions.money import or_zero
from billwright.operators.timeline import Timeline
from billwright.schemas import AMOUNT_SUM, DATE
from billwright.sources.scratch import materialize


def review_inventory(
    products: DataFrame,
    invoices: DataFrame,
    lines: DataFrame,
    a_share: float,
    b_share: float,
) -> DataFrame:
    """Return inventory metrics for each product as of the latest invoice date.

    `idle_days` is the number of days since the last sale. `cover_days` is the stock divided by
    average daily sales since the first sale. A product with positive revenue is class A if the
    cumulative revenue share of higher-ranked products is below `a_share`, or else class B if it is
    below `b_share`. All other products are class C.
    """
    if not 0 <= a_share <= b_share <= 1:
        raise ValueError("the shares must satisfy 0 <= a_share <= b_share <= 1")
    as_of_date = lit(invoices.agg(F.max("invoice_date")).first()[0]).cast(DATE)
    sales = (
        lines.join(invoices, "invoice_id")
        .groupBy("product_id")
        .agg(
            F.sum("quantity").alias("sold_quantity"),
            F.sum("subtotal").alias("net_revenue"),
            F.min("invoice_date").alias("first_sale"),
            F.max("invoice_date").alias("last_sale"),
        )
    )
    sold_quantity = col("sold_quantity")
    daily_rate = sold_quantity.cast("double") / (datediff(as_of_date, "first_sale") + 1)
    metrics = materialize(
        products.join(sales, "product_id", "left").select(
            "product_id",
            (col("stock") * col("price")).cast(AMOUNT_SUM).alias("stock_value"),
            or_zero(sold_quantity).alias("sold_quantity"),
            or_zero("net_revenue").alias("net_revenue"),
            datediff(as_of_date, "last_sale").alias("idle_days"),
            when(sold_quantity > 0, col("stock") / daily_rate).alias("cover_days"),
        )
    )
    has_revenue = col("net_revenue") > 0
    classified = _with_classes(metrics.filter(has_revenue), a_share, b_share)
    return classified.unionByName(
        metrics.filter(~has_revenue).withColumn("abc_class", lit("C"))
    )


def _with_classes(products: DataFrame, a_share: float, b_share: float) -> DataFrame:
    """Add `abc_class`, treating the ranking as one Timeline hot key to distribute its running sum."""
    (total_revenue,) = products.agg(or_zero(F.sum("net_revenue"))).first()
    sort_keys = {
        "millions": expr("-(net_revenue div 1000000)"),
        "cents": expr("-bigint(net_revenue % 1000000 * 100)"),
    }
    # Materialize so that Spark cannot optimize the constant key out of the window partitioning.
    ranked = materialize(products.withColumns({"ranking": lit(0), **sort_keys}))
    timeline = Timeline.fit(ranked, "ranking", [*sort_keys, "product_id"])
    ranked = timeline.with_preceding(
        ranked, sums={"revenue_before": col("net_revenue")}
    )

    def is_below(share: float) -> Column:
        threshold_cents = math.ceil(
            Fraction(str(share)) * Fraction(total_revenue) * 100
        )
        return col("revenue_before") < Decimal(threshold_cents).scaleb(-2)

    abc_class = when(is_below(a_share), "A").when(is_below(b_share), "B").otherwise("C")
    return ranked.select(*products.columns, abc_class.alias("abc_class"))
