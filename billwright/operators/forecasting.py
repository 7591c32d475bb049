"""Monthly demand forecasting per product.

Most products have intermittent demand, with many zero-sales months. Under absolute error, the best
forecast for such demand is a central quantile of recent months rather than their mean. The quantile
and lookback window (up to the full history) are chosen by backtesting on the months just before the
forecast month. Quantities are computed in integer hundredths, so results are deterministic.

History is stored sparsely: months without sales are counted but not stored, so a very old outlier
date adds no cost.
"""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    lit,
    months_between,
    sort_array,
    struct,
    when,
)

from billwright.functions.dates import month_start
from billwright.functions.money import or_zero
from billwright.sources.scratch import materialize

# Candidate rule parameters; None means the full history. Ties go to the earlier candidate, so the
# 12-month median is listed first.
WINDOW_MONTHS = (12, 24, 6, 48, None)
QUANTILE_PERCENTS = (50, 60, 70, 40)


def forecast_product_demand(
    invoices: DataFrame, lines: DataFrame, backtest_months: int = 3
) -> DataFrame:
    """Forecast demand for the latest month in `invoices` from prior months, alongside actuals.

    Returns one row per product with sales before that month.
    """
    month = month_start("invoice_date")
    forecast_month, span = invoices.agg(
        F.max(month), months_between(F.max(month), F.min(month)).cast("int")
    ).first()
    span = span or 1
    forecast_month = lit(forecast_month).cast("date")
    demand = materialize(_monthly_demand(invoices, lines, forecast_month))
    rule = _select_best_rule(demand, span, range(1, min(backtest_months + 1, span)))
    return demand.select(
        "product_id",
        forecast_month.alias("forecast_month"),
        "previous_quantity",
        "actual_quantity",
        (expr(_quantile_sql(*rule, span, skip=0)) / 100).alias("forecast_quantity"),
    )


def _monthly_demand(
    invoices: DataFrame, lines: DataFrame, forecast_month: Column
) -> DataFrame:
    """Build each product's monthly `history` of (`hundredths`, `age`), by descending quantity."""
    age = (
        months_between(forecast_month, month_start("invoice_date"))
        .cast("int")
        .alias("age")
    )
    entry = struct((col("quantity") * 100).cast("bigint").alias("hundredths"), "age")
    return (
        lines.join(invoices.select("invoice_id", age), "invoice_id")
        .groupBy("product_id", "age")
        .agg(F.sum("quantity").alias("quantity"))
        .groupBy("product_id")
        .agg(
            or_zero(expr("max(IF(age = 1, quantity, NULL))")).alias(
                "previous_quantity"
            ),
            or_zero(expr("max(IF(age = 0, quantity, NULL))")).alias("actual_quantity"),
            sort_array(collect_list(when(col("age") > 0, entry)), False).alias(
                "history"
            ),
        )
        .filter("size(history) > 0")
    )


def _select_best_rule(
    demand: DataFrame, span: int, backtest_ages: range
) -> tuple[int, int]:
    windows = dict.fromkeys(min(window or span, span) for window in WINDOW_MONTHS)
    rules = list(product(windows, QUANTILE_PERCENTS))
    if not backtest_ages:
        return rules[0]
    backtests = demand.withColumn(
        "trial", explode(lit(list(backtest_ages)))
    ).selectExpr(
        "*",
        "coalesce(get(filter(history, m -> m.age = trial), 0).hundredths, 0) AS sold",
    )
    errors = backtests.selectExpr(
        *(
            f"sum(abs({_quantile_sql(*rule, span, skip='trial')} - sold))"
            for rule in rules
        )
    ).first()
    return min(zip(rules, errors), key=lambda scored_rule: scored_rule[1] or 0)[0]


def _quantile_sql(window: int, percentile: int, span: int, skip: int | str) -> str:
    """Build SQL for a quantile over up to `window` of `span` months, excluding the latest `skip`.

    Indexes into the months in descending quantity order, yielding 0 beyond the months with sales.
    """
    month_count = f"least({window}, {span} - {skip})"
    sales_months = f"filter(history, m -> m.age - {skip} BETWEEN 1 AND {window})"
    quantile_index = f"int({month_count} - ceil({month_count} * {percentile} / 100))"
    return f"greatest(get({sales_months}, {quantile_index}).hundredths, 0)"
