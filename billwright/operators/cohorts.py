"""Cohort analysis of customers by month of first purchase."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    explode,
    lit,
    months_between,
    sequence,
)

from billwright.functions.dates import month_start
from billwright.functions.money import or_zero
from billwright.schemas import DATE
from billwright.sources.scratch import materialize


def customer_cohorts(invoices: DataFrame) -> DataFrame:
    """Return monthly buyers and revenue per cohort, from its first to the latest invoiced month.

    Invoices are pre-aggregated by customer and month before the shuffle, so a window partition has
    at most one row per month, regardless of how many invoices a customer has.
    """
    activity = materialize(
        invoices.groupBy("customer_id", month_start("invoice_date").alias("month"))
        .agg(F.sum("net_total").alias("net_revenue"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", "month")
        .agg(count("*").alias("buyers"), F.sum("net_revenue").alias("net_revenue"))
    )
    last_month = lit(activity.agg(F.max("month")).first()[0]).cast(DATE)
    month_offsets = sequence(
        lit(0), months_between(last_month, "cohort_month").cast("int")
    )
    month_spine = (
        activity.filter("month = cohort_month")
        .select("cohort_month", col("buyers").alias("cohort_size"))
        .withColumn("month_no", explode(month_offsets))
        .withColumn("month", add_months("cohort_month", "month_no"))
    )
    buyers = coalesce("buyers", lit(0))
    cumulative_window = Window.partitionBy("cohort_month").orderBy("month_no")
    return month_spine.join(activity, ["cohort_month", "month"], "left").select(
        "cohort_month",
        "month_no",
        "cohort_size",
        buyers.alias("buyers"),
        (buyers / col("cohort_size")).alias("retention"),
        or_zero("net_revenue").alias("net_revenue"),
        or_zero(F.sum("net_revenue").over(cumulative_window)).alias(
            "cumulative_revenue"
        ),
    )
