"""Market basket analysis: co-occurrence counts and lift for products invoiced together."""

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    posexplode,
    sort_array,
    when,
    xxhash64,
)

from billwright.operators.joins import (
    clear_output_partitioning,
    join_summary,
    union_all,
)
from billwright.session import shuffle_partitions, repartition_if_large, task_row_limit
from billwright.sources.scratch import materialize

# Large baskets are always split into tiles of about this many products before generating pairs.
TILE_SIZE = 512
# Pair rows are narrow and only summed, so a task can handle this multiple of its row limit.
_PAIRS_PER_ROW = 4


def products_bought_together(
    lines: DataFrame,
    min_together: int,
    tile_size: int = TILE_SIZE,
    weight: Column | None = None,
) -> DataFrame:
    """Return every product pair that appears on at least `min_together` invoices, with its lift.

    If `weight` is given, each invoice counts that many times. It must be a positive integer
    expression of the basket's `size` that is constant for sizes up to `tile_size`.

    The result is exact for baskets of any size. Three optimizations reduce the cost:

    - Products on fewer than `min_together` invoices cannot qualify and are filtered out first.
    - Large baskets are split into tiles, and tile combinations are distributed across the cluster.
    - If large baskets dominate the cost, each product's largest baskets are pruned as long as their
      total weight stays below `min_together`. A qualifying pair is still generated from its smallest
      shared basket, so pruned baskets generate no candidates and are only probed to complete counts.
    """
    if min_together < 1:
        raise ValueError("min_together must be at least 1")
    weight = lit(1) if weight is None else weight
    items = lines.select("invoice_id", "product_id")
    items = materialize(
        repartition_if_large(items, items.count(), *items.columns).distinct()
    )
    basket_sizes = items.groupBy("invoice_id").agg(count("*").alias("size"))
    is_large = col("size") > tile_size
    cost = F.pow("size", 2)
    basket_count, total_cost, large_basket_cost = basket_sizes.agg(
        F.sum(weight), F.sum(cost), F.sum(when(is_large, cost))
    ).first()

    if large_basket_cost is None:
        items = items.withColumn("size", lit(0))
    else:
        items = materialize(
            join_summary(items, basket_sizes.filter(is_large), "invoice_id")
        )
    items = items.fillna({"size": 0}).withColumn("weight", weight)
    support = items.groupBy("product_id").agg(F.sum("weight").alias("invoices"))
    frequent_products = materialize(support.filter(col("invoices") >= min_together))
    items = clear_output_partitioning(
        join_summary(items, frequent_products, "product_id", "left_semi")
    )
    num_pairs = int(total_cost or 0) // 2
    max_distinct = frequent_products.count() ** 2 // 2
    if large_basket_cost is None:
        counts = _count_pairs(
            _pairs_within_tiles(_tiles(items, num_pairs)), min(num_pairs, max_distinct)
        )
    elif min_together > 1 and large_basket_cost > total_cost / 2:
        counts = _count_pairs_pruned(
            materialize(items), tile_size, min_together, max_distinct
        )
    else:
        counts = _count_pairs_tiled(
            materialize(items), tile_size, num_pairs, max_distinct
        )

    pairs = counts.filter(col("together") >= min_together)
    for side in ("a", "b"):
        support = frequent_products.toDF(f"product_{side}", f"invoices_{side}")
        pairs = join_summary(pairs, support, f"product_{side}", "inner")
    lift = expr(
        f"double(together) * {basket_count or 0} / (double(invoices_a) * invoices_b)"
    )
    return pairs.select(
        "product_a",
        "product_b",
        "together",
        "invoices_a",
        "invoices_b",
        lift.alias("lift"),
    )


def _count_pairs_pruned(
    items: DataFrame, tile_size: int, min_together: int, max_distinct: int
) -> DataFrame:
    """Like `_count_pairs_tiled`, but only for pairs found outside their products' largest baskets.

    Baskets of equal size are pruned or retained together, so a hot product needs one row per size.
    """
    large_basket_items = items.filter("size > 0")
    largest_first = Window.partitionBy("product_id").orderBy(desc("size"))
    pruned_sizes = (
        large_basket_items.groupBy("product_id", "size")
        .agg(F.sum(F.sum("weight")).over(largest_first).alias("so_far"))
        .filter(col("so_far") < min_together)
    )
    pruned = materialize(
        join_summary(
            large_basket_items, pruned_sizes, ["product_id", "size"], "left_semi"
        ).drop("size", "weight")
    )
    retained = materialize(items.join(pruned, pruned.columns, "left_anti"))
    (cost,) = (
        retained.groupBy("invoice_id").count().agg(F.sum(F.pow("count", 2))).first()
    )
    counts = materialize(
        _count_pairs_tiled(retained, tile_size, int(cost or 0) // 2, max_distinct)
    )

    def probe_pruned_baskets(pruned_col: str, other_col: str) -> DataFrame:
        """Return the baskets pruned for one product of a pair that also contain the other."""
        other_items = large_basket_items.withColumnRenamed("product_id", other_col)
        return (
            counts.join(pruned.withColumnRenamed("product_id", pruned_col), pruned_col)
            .join(other_items, ["invoice_id", other_col])
            .select("product_a", "product_b", "invoice_id", "weight")
        )

    column_orders = permutations(["product_a", "product_b"])
    pruned_matches = union_all(
        probe_pruned_baskets(*cols) for cols in column_orders
    ).distinct()
    partial_counts = [
        counts.withColumnRenamed("together", "weight"),
        pruned_matches.drop("invoice_id"),
    ]
    return _count_pairs(union_all(partial_counts), counts.count())


def _count_pairs_tiled(
    items: DataFrame, tile_size: int, num_pairs: int, max_distinct: int
) -> DataFrame:
    """Count pairs by tiling. Each item's `size` is its basket size for large baskets, otherwise 0.

    Tasks are sized for roughly `num_pairs` pairs, of which at most `max_distinct` are distinct.
    """
    tile_count = greatest(ceil(col("size") / tile_size), lit(1))
    tiled = items.withColumn("tile", pmod(xxhash64("product_id"), tile_count))
    large_basket_tiles = _tiles(tiled.filter("size > 0"), num_pairs, "tile")
    cross_tile_pairs = (
        large_basket_tiles.filter("tile > 0")
        .select(
            "invoice_id",
            "products",
            explode(expr("sequence(0, tile - 1)")).alias("tile"),
        )
        .join(
            large_basket_tiles.withColumnRenamed("products", "others"),
            ["invoice_id", "tile"],
        )
        .repartition(_pairing_tasks(items.sparkSession, num_pairs))
        .select(explode("products").alias("one"), "others", "weight")
        .select("one", explode("others").alias("other"), "weight")
        .selectExpr(
            "least(one, other) AS product_a",
            "greatest(one, other) AS product_b",
            "weight",
        )
    )
    within_tile_pairs = _pairs_within_tiles(_tiles(tiled, num_pairs, "tile"))
    return _count_pairs(
        within_tile_pairs.union(cross_tile_pairs), min(num_pairs, max_distinct)
    )


def _pairing_tasks(spark: SparkSession, num_pairs: int) -> int:
    return max(
        shuffle_partitions(spark),
        num_pairs // (_PAIRS_PER_ROW * task_row_limit(spark)) + 1,
    )


def _tiles(items: DataFrame, num_pairs: int, *tile_cols: str) -> DataFrame:
    """Collect sorted product arrays, in enough partitions to explode into `num_pairs` pairs."""
    repartitioned = items.repartition(
        _pairing_tasks(items.sparkSession, num_pairs), "invoice_id", *tile_cols
    )
    products = sort_array(collect_list("product_id")).alias("products")
    return repartitioned.groupBy("invoice_id", *tile_cols, "weight").agg(products)


def _pairs_within_tiles(tiles: DataFrame) -> DataFrame:
    """Pair each product with every preceding product in the same tile."""
    exploded = tiles.select("*", posexplode("products").alias("place", "product_b"))
    preceding_product = explode(F.slice("products", 1, "place")).alias("product_a")
    return exploded.select(preceding_product, "product_b", "weight")


def _count_pairs(pairs: DataFrame, max_distinct: int) -> DataFrame:
    """Sum weights per pair. If `max_distinct` is small, partial aggregation precedes the shuffle."""
    pairs = repartition_if_large(
        pairs, max_distinct // _PAIRS_PER_ROW, "product_a", "product_b"
    )
    return pairs.groupBy("product_a", "product_b").agg(
        F.sum("weight").alias("together")
    )
