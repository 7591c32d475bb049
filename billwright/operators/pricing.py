"""Price consolidated basket items and compute invoice totals. Neither step checks stock levels."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number
from pyspark.sql.types import DecimalType

from billwright.functions.money import STANDARD_TARIFF, Tariff, line_subtotal, overflows

# Quotes use a higher precision than stored amounts so they can report values that would overflow.
QUOTED_SUBTOTAL = DecimalType(20, 2)
QUOTED_TOTAL = DecimalType(24, 2)


def number_lines(items: DataFrame) -> DataFrame:
    """Add a 1-based `line_no` ordered by product id. The request text size bounds each window."""
    line_window = Window.partitionBy("request_id").orderBy("product_id")
    return items.withColumn("line_no", row_number().over(line_window))


def with_line_amounts(lines: DataFrame, tariff: Tariff) -> DataFrame:
    """Add `discount_pct` and `subtotal` to rows with a `quantity` and a `unit_price`."""
    quantity = col("quantity")
    subtotal = line_subtotal(quantity, col("unit_price"), col("discount_pct"))
    discounted = lines.withColumn("discount_pct", tariff.discount_pct(quantity))
    return discounted.withColumn("subtotal", subtotal.cast(QUOTED_SUBTOTAL))


def with_vat(totals: DataFrame, tariff: Tariff) -> DataFrame:
    """Add `vat` and `gross_total` to rows with a `net_total`. VAT is rounded once per invoice."""
    net_total = col("net_total")
    return (
        totals.withColumn("net_total", net_total.cast(QUOTED_TOTAL))
        .withColumn("vat", tariff.vat(net_total).cast(QUOTED_TOTAL))
        .withColumn("gross_total", (net_total + col("vat")).cast(QUOTED_TOTAL))
    )


def price_lines(
    items: DataFrame, products: DataFrame, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Number and price the consolidated items with a known product and a positive quantity."""
    prices = products.select("product_id", col("price").alias("unit_price"))
    valid_items = items.filter("quantity > 0").join(prices, "product_id")
    return with_line_amounts(number_lines(valid_items), tariff).select(
        "request_id",
        "line_no",
        "product_id",
        "quantity",
        "unit_price",
        "discount_pct",
        "subtotal",
    )


def total_invoices(lines: DataFrame, tariff: Tariff = STANDARD_TARIFF) -> DataFrame:
    """Aggregate priced lines per request and flag totals that are too large to invoice."""
    net_totals = lines.groupBy("request_id").agg(
        count("*").alias("line_count"), F.sum("subtotal").alias("net_total")
    )
    return with_vat(net_totals, tariff).withColumn(
        "too_large", overflows(col("gross_total"))
    )
