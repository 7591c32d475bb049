"""First come, first served stock allocation, all or nothing per request.

A rejected request consumes no stock, so each decision depends on earlier ones about other products,
and a single running sum is incorrect: with 10 in stock, requests for 8, 5 and 2 are accepted,
rejected and accepted. This algorithm gives exactly the same result as sequential processing:

1. Drop the claims on products with enough stock for their total demand, since they cannot fail.
2. Partition the remaining claims into slices of consecutive requests and process them in parallel.
   A slice cannot know what earlier slices consume, but a running sum over their totals gives an
   upper bound. It accepts the requests that fit even at that bound, rejects those that are short
   even if earlier slices consume nothing, and leaves the rest open.
3. Deduct earlier accepted units from each open claim's available stock, repartition and repeat.

The first slice is always fully resolved, so every pass makes progress, and fewer slices are needed
as the open claims decrease. Slices follow request order, so a hot product is spread across them all.
"""

import logging
from collections import defaultdict
from decimal import Decimal
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, lit, when

from billwright.operators.joins import join_summary, union_all
from billwright.operators.slices import SLICE_COLUMN, Slices
from billwright.sources.scratch import materialize

logger = logging.getLogger(__name__)

# Stock is counted in whole units. A quantity at or below this rounds to zero, so it cannot be sold.
HALF_UNIT = Decimal("0.50")


def to_stock_units(quantity_column: str) -> Column:
    """Round a quantity half down to whole stock units: 1.50 becomes 1 and 1.51 becomes 2."""
    return ceil(col(quantity_column) - lit(HALF_UNIT)).cast("bigint")


def find_shortages(lines: DataFrame, takes_stock: Column | None = None) -> DataFrame:
    """Return each rejected `request_id` with the lowest product id that had insufficient stock.

    `lines` has one row per `request_id` and `product_id`, with a positive `quantity` and the
    product's opening `stock`. A request for which `takes_stock` is false is checked for shortages
    but does not consume stock.
    """
    return serve_claims(contested_claims(lines, takes_stock))


def contested_claims(lines: DataFrame, takes_stock: Column | None = None) -> DataFrame:
    """Return the claims that could fail (the first step of `find_shortages`).

    Removing requests cannot make other claims fail, so the result can be reused for any subset.
    """
    takes_stock = lit(True) if takes_stock is None else takes_stock
    return materialize(_filter_contested_claims(_claims(lines, takes_stock)))


def serve_claims(claims: DataFrame) -> DataFrame:
    """Allocate contested claims and return rejected requests (the second step of `find_shortages`)."""
    open_claims, pass_results = claims, []
    while True:
        slices = Slices.of_requests(open_claims)
        allocations = materialize(_allocate_slices_in_parallel(claims, slices))
        pass_results.append(allocations)
        logger.info(
            "Stock allocation: pass %d served %d slices",
            len(pass_results),
            slices.count,
        )
        if slices.count == 1:
            break
        open_claims = allocations.filter("verdict = 'OPEN'")
        claims = _deduct_accepted_claims(open_claims, allocations).select(
            *claims.columns
        )
    rejected = union_all(pass_results).filter("verdict = 'SHORT'")
    return rejected.select("request_id", col("product_id").alias("short_product_id"))


def decrement_stock(products: DataFrame, sold_lines: DataFrame) -> DataFrame:
    """Subtract the sold units from each product's `stock` and add a `units_sold` column."""
    units_sold = sold_lines.groupBy("product_id").agg(
        F.sum(to_stock_units("quantity")).alias("units_sold")
    )
    return (
        products.join(units_sold, "product_id", "left")
        .withColumn("units_sold", coalesce("units_sold", lit(0)))
        .withColumn("stock", (col("stock") - col("units_sold")).cast("int"))
    )


def _claims(lines: DataFrame, takes_stock: Column) -> DataFrame:
    """Convert lines to whole-unit claims: the stock `needed` and the `units` a sale consumes.

    `available` is the opening stock minus what earlier requests are known to have consumed.
    """
    is_sellable = col("quantity") > HALF_UNIT
    return lines.select(
        "request_id",
        "product_id",
        ceil("quantity").cast("bigint").alias("needed"),
        when(takes_stock, to_stock_units("quantity")).otherwise(0).alias("units"),
        when(is_sellable, col("stock")).otherwise(0).cast("bigint").alias("available"),
    )


def _filter_contested_claims(claims: DataFrame) -> DataFrame:
    """Keep the claims that exceed the available stock or are on a product that may run out."""
    exceeds_stock = col("needed") > col("available")
    scarce_products = (
        claims.filter(~exceeds_stock)
        .groupBy("product_id")
        .agg((F.sum("needed") > F.max("available")).alias("is_scarce"))
        .filter("is_scarce")
    )
    competing_claims = join_summary(
        claims.filter(~exceeds_stock), scarce_products, "product_id", "left_semi"
    )
    return claims.filter(exceeds_stock).unionByName(competing_claims)


def _allocate_slices_in_parallel(claims: DataFrame, slices: Slices) -> DataFrame:
    """Add each claim's `verdict` and the stock `left` after earlier accepted sales in its slice.

    All claims of an accepted request are TAKEN and those of an undecided one are OPEN. In a rejected
    request, the claim on the lowest product id with insufficient stock is SHORT, the rest RELEASED.
    """

    def allocate_slice(table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [("request_id", "ascending"), ("product_id", "ascending")]
        )
        columns = [
            "request_id",
            "product_id",
            "needed",
            "units",
            "available",
            "earlier_units",
        ]
        rows = zip(*(table[name].to_numpy().tolist() for name in columns))
        allocated_units = defaultdict(int)
        pending_units = defaultdict(int)
        remaining_stock, verdicts = [], []
        for _, request_claims in groupby(rows, itemgetter(0)):
            requested_units, uncertain_ids, shortage_ids = {}, [], []
            for (
                _,
                product_id,
                needed,
                units,
                available,
                earlier_units,
            ) in request_claims:
                requested_units[product_id] = units
                max_remaining = available - allocated_units[product_id]
                remaining_stock.append(max_remaining)
                if needed > max_remaining - earlier_units - pending_units[product_id]:
                    uncertain_ids.append(product_id)
                if needed > max_remaining:
                    shortage_ids.append(product_id)
            if shortage_ids and shortage_ids[0] == uncertain_ids[0]:
                verdicts += [
                    "SHORT" if product_id == shortage_ids[0] else "RELEASED"
                    for product_id in requested_units
                ]
            else:
                verdicts += ["OPEN" if uncertain_ids else "TAKEN"] * len(
                    requested_units
                )
            if not shortage_ids:
                unit_totals = pending_units if uncertain_ids else allocated_units
                for product_id, units in requested_units.items():
                    unit_totals[product_id] += units
        return table.append_column("left", [remaining_stock]).append_column(
            "verdict", [verdicts]
        )

    sliced = slices.assign(claims)
    if slices.count == 1:
        sliced = sliced.withColumn("earlier_units", lit(0))
    else:
        sliced = sliced.join(
            _sum_prior_slice_units(sliced, col("units")), ["product_id", SLICE_COLUMN]
        )
    schema = f"{sliced.schema.toDDL()}, left bigint, verdict string"
    return (
        slices.group(sliced).applyInArrow(allocate_slice, schema).drop("earlier_units")
    )


def _deduct_accepted_claims(
    open_claims: DataFrame, allocations: DataFrame
) -> DataFrame:
    """Reduce each open claim's `available` stock by the units accepted before it."""
    prior_units = _sum_prior_slice_units(
        allocations, when(col("verdict") == "TAKEN", col("units"))
    )
    joined = open_claims.join(prior_units, ["product_id", SLICE_COLUMN])
    return joined.withColumn("available", col("left") - col("earlier_units"))


def _sum_prior_slice_units(sliced: DataFrame, units: Column) -> DataFrame:
    """For each product and slice, sum `units` over the preceding slices as `earlier_units`."""
    window = Window.partitionBy("product_id").orderBy(SLICE_COLUMN)
    earlier_units = F.sum("units").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sliced.groupBy("product_id", SLICE_COLUMN)
        .agg(F.sum(units).alias("units"))
        .select(
            "product_id",
            SLICE_COLUMN,
            coalesce(earlier_units, lit(0)).alias("earlier_units"),
        )
    )
