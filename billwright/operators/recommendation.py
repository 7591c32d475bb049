"""Recommend products that each customer has not purchased yet.

The model combines association rules mined from invoices with product popularity. The top-N result
is exact without scoring each customer against the full catalogue: a product with no matching rule
is scored on popularity alone, so it can only qualify if it is among the top N best sellers that
the customer has not purchased.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from billwright.operators.affinity import products_bought_together
from billwright.operators.joins import (
    join_in_small_tasks,
    join_summary,
    union_allow_missing_columns,
    with_match_count,
)
from billwright.operators.numbering import with_row_numbers
from billwright.session import shuffle_partitions, repartition_if_large, task_row_limit
from billwright.sources.scratch import materialize

# Weights are fixed-point integers (millionths), so their sums do not depend on row order.
_WEIGHT_SCALE = 1_000_000
# Best-seller ranks per chunk, so customers with many purchases are spread across several tasks.
_RANKS_PER_ROW = 10_000
# Each task fits this many salt buckets of skewed customers or products, so hashing balances them.
_PARTS_PER_TASK = 4


@dataclass(frozen=True)
class AssociationRuleConfig:
    """Rule mining settings. Set `min_support` or `min_confidence` to 0 to disable that threshold.

    An invoice with up to `basket_size` products contributes 1 to support; larger invoices are
    down-weighted proportionally. This stops a few very large baskets from producing a rule on their
    own and caps the rule count at `basket_size` / `min_support` per invoice line. `damping` is a
    pseudocount of invoices without the consequent, which lowers confidence for rarely sold products.
    """

    min_support: float = 2.0
    min_confidence: float = 0.02
    basket_size: int = 64
    damping: float = 10.0


def recommend_products(
    invoices: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    top: int,
    config: AssociationRuleConfig = AssociationRuleConfig(),
) -> DataFrame:
    """Return the `top` catalogue products for each invoiced customer, ranked by `rank_no`.

    A product's `score` is the share of all customers who bought it, plus the confidence of each
    rule that recommends it from this customer's purchases. Products with no sales are excluded.
    """
    if top < 1:
        raise ValueError("top must be at least 1")
    line_count = lines.count()
    sales = join_in_small_tasks(lines, invoices, ["invoice_id"], line_count)
    pairs = sales.select("customer_id", "product_id")
    purchases = materialize(
        repartition_if_large(pairs, line_count, *pairs.columns).distinct()
    )
    customers = invoices.select("customer_id").distinct()
    ranking = best_sellers(purchases, products, customers.count())
    rules = materialize(
        companion_rules(lines, config).join(ranking.drop("place"), "product_id")
    )

    score = (F.max("popularity") + coalesce(F.sum("weight"), lit(0))) / _WEIGHT_SCALE
    scored = (
        _candidates(customers, purchases, rules, ranking, top)
        .groupBy("customer_id", "part", "product_id")
        .agg(score.alias("score"), count("owned").alias("owned"))
        .filter("owned = 0")
    )
    for partition_cols in (["customer_id", "part"], ["customer_id"]):
        rank_window = Window.partitionBy(*partition_cols).orderBy(
            desc("score"), "product_id"
        )
        scored = scored.withColumn("rank_no", row_number().over(rank_window))
        scored = scored.filter(col("rank_no") <= top)
    return scored.select("customer_id", "rank_no", "product_id", "score")


def companion_rules(
    lines: DataFrame, config: AssociationRuleConfig = AssociationRuleConfig()
) -> DataFrame:
    """Return association rules `bought_id` -> `product_id`, with scaled confidence as `weight`."""
    if config.basket_size < 1:
        raise ValueError("basket_size must be at least 1")
    size_threshold = lit(config.basket_size)
    basket_weight = ceil(
        size_threshold / greatest("size", size_threshold) * _WEIGHT_SCALE
    )
    scaled_min_support = max(1, round(config.min_support * _WEIGHT_SCALE))
    confidence = col("together") / (col("invoices") + config.damping * _WEIGHT_SCALE)
    both_directions = """stack(2, product_a, invoices_a, product_b, product_b, invoices_b, product_a)
        AS (bought_id, invoices, product_id)"""
    return (
        products_bought_together(
            lines, scaled_min_support, config.basket_size, basket_weight
        )
        .selectExpr(both_directions, "together")
        .filter(confidence >= config.min_confidence)
        .select(
            "bought_id", "product_id", _to_scaled_weight(confidence).alias("weight")
        )
    )


def best_sellers(
    purchases: DataFrame, products: DataFrame, customer_count: int
) -> DataFrame:
    """Rank sold catalogue products by `popularity`, with the 1-based rank in `place`."""
    # Spark would push a semi join below the aggregation and sort all purchases by product for it.
    catalogue = products.select("product_id").distinct()
    counts = purchases.groupBy("product_id").count().join(catalogue, "product_id")
    popularity = _to_scaled_weight(col("count") / max(customer_count, 1))
    sold = counts.select(
        "product_id", popularity.alias("popularity"), (-popularity).alias("order")
    )
    return with_row_numbers(materialize(sold), ["order", "product_id"], "place").drop(
        "order"
    )


def unowned_best_sellers(
    customers: DataFrame, purchases: DataFrame, lines: DataFrame, top: int
) -> DataFrame:
    """Return each customer's `top` unpurchased products, ranked by invoice line count."""
    sold = materialize(lines.groupBy("product_id").agg((-count("*")).alias("order")))
    ranking = with_row_numbers(sold, ["order", "product_id"], "place")
    rank_window = Window.partitionBy("customer_id").orderBy("place")
    candidates = _get_candidate_ranks(customers, purchases, top).join(ranking, "place")
    keys = ["customer_id", "product_id"]
    row_count = purchases.count() + top * customers.count()
    return (
        join_in_small_tasks(candidates, purchases, keys, row_count, "left_anti")
        .select(
            "customer_id", row_number().over(rank_window).alias("rank_no"), "product_id"
        )
        .filter(col("rank_no") <= top)
    )


def _candidates(
    customers: DataFrame,
    purchases: DataFrame,
    rules: DataFrame,
    ranking: DataFrame,
    top: int,
) -> DataFrame:
    """Return a row for each customer's rule matches, best sellers and purchases (marked `owned`).

    The output is far larger than the purchases, a fan-out that adaptive query execution cannot
    predict. Its size is computed up front to choose a partition count that keeps both the join and
    the output tasks small. Skewed products are salted by customer and skewed customers by product,
    with the salt in `part`.
    """
    spark = purchases.sparkSession
    row_limit = task_row_limit(purchases.sparkSession)
    antecedents = purchases.withColumnRenamed("product_id", "bought_id")
    fanout = join_summary(antecedents, rules.groupBy("bought_id").count(), "bought_id")
    # Each purchase yields one row per rule, plus its own row and one extra best-seller candidate.
    fanout = materialize(
        fanout.selectExpr(*antecedents.columns, "coalesce(count, 0) + 2 AS load")
    )
    row_count = (fanout.agg(F.sum("load")).first()[0] or 0) + top * customers.count()
    num_partitions = max(
        shuffle_partitions(spark), row_count // (_PARTS_PER_TASK * row_limit) + 1
    )
    salt_count = ceil(F.sum("load") / row_limit).alias("parts")
    skewed_keys = {
        key: materialize(fanout.groupBy(key).agg(salt_count).filter("parts > 1"))
        for key in antecedents.columns
    }

    def with_salt_count(df: DataFrame, key: str) -> DataFrame:
        return join_summary(df, skewed_keys[key], key).fillna({"parts": 1})

    def repartition_salted(df: DataFrame, key: str, salt: Column) -> DataFrame:
        return (
            df.withColumn("part", salt)
            .drop("parts")
            .repartition(num_partitions, key, "part")
        )

    def hash_to_salt(col_name: str) -> Column:
        return pmod(xxhash64(col_name), "parts")

    all_salts = explode(sequence(lit(0), col("parts") - 1))
    buyers = with_salt_count(antecedents, "customer_id").withColumnRenamed(
        "parts", "own_parts"
    )
    rule_matches = (
        repartition_salted(
            with_salt_count(buyers, "bought_id"),
            "bought_id",
            hash_to_salt("customer_id"),
        )
        .join(
            repartition_salted(
                with_salt_count(rules, "bought_id"), "bought_id", all_salts
            ),
            ["bought_id", "part"],
        )
        .selectExpr(
            "customer_id", "own_parts AS parts", "product_id", "popularity", "weight"
        )
    )
    ranks = _get_candidate_ranks(
        with_salt_count(customers, "customer_id"), purchases, top
    )
    owned = with_salt_count(purchases, "customer_id").withColumn("owned", lit(True))
    candidates = union_allow_missing_columns(
        [rule_matches, ranks.join(ranking, "place").drop("place"), owned]
    )
    return repartition_salted(candidates, "customer_id", hash_to_salt("product_id"))


def _get_candidate_ranks(
    customers: DataFrame, purchases: DataFrame, top: int
) -> DataFrame:
    """Generate enough best-seller ranks per customer to include `top` unpurchased products."""
    start = col("start")
    max_rank = col("owned") + top
    end = least(start + (_RANKS_PER_ROW - 1), max_rank)
    return (
        with_match_count(customers, purchases, "customer_id", "owned")
        .withColumn("start", explode(sequence(lit(1), max_rank, lit(_RANKS_PER_ROW))))
        .repartition("customer_id", "start")
        .select(*customers.columns, explode(sequence(start, end)).alias("place"))
    )


def _to_scaled_weight(probability: Column) -> Column:
    return F.round(probability * _WEIGHT_SCALE).cast("bigint")
