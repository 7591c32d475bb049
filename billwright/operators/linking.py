"""Record linkage: group customers that are connected through shared phone numbers."""

import logging
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from billwright.functions.money import or_zero
from billwright.functions.text import digits
from billwright.operators.joins import join_summary
from billwright.session import task_row_limit
from billwright.sources.scratch import materialize

logger = logging.getLogger(__name__)


def link_customers_by_phone(
    customers: DataFrame, phones: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Return each customer's group id (the lowest member id), group size and total group spend."""
    components = connected_components(phone_links(customers, phones))
    components = components.withColumnRenamed("node", "customer_id")
    customer_spend = invoices.groupBy("customer_id").agg(
        F.sum("gross_total").alias("spent")
    )
    group_stats = (
        components.join(customer_spend, "customer_id", "left")
        .groupBy("component")
        .agg(
            F.min("customer_id").alias("lowest"),
            count("*").alias("members"),
            F.sum("spent").alias("spent_together"),
        )
    )
    return (
        customers.join(customer_spend, "customer_id", "left")
        .join(join_summary(components, group_stats, "component"), "customer_id", "left")
        .select(
            "customer_id",
            coalesce("lowest", "customer_id").alias("group_id"),
            coalesce("members", lit(1)).alias("group_size"),
            or_zero(coalesce("spent_together", "spent")).alias("group_spend"),
        )
    )


def phone_links(customers: DataFrame, phones: DataFrame) -> DataFrame:
    """Return edges between customers with the same area code and phone number digits.

    Each customer is linked only to the lowest customer id sharing that number, so the edge count
    grows linearly rather than quadratically.
    """
    phone_key = ["area_code", "digits"]
    customer_phones = (
        phones.select(
            "customer_id", "area_code", digits("phone_number").alias("digits")
        )
        .filter("digits != ''")
        .join(customers, "customer_id", "left_semi")
    )
    shared = (
        customer_phones.groupBy(*phone_key)
        .agg(
            F.min("customer_id").alias("lowest"), F.max("customer_id").alias("highest")
        )
        .filter("lowest < highest")
    )
    return join_summary(customer_phones, shared, phone_key, "inner").select(
        "lowest", "customer_id"
    )


def connected_components(edges: DataFrame, level: int = 0) -> DataFrame:
    """Label each non-isolated `node` with a representative node of its `component`.

    Edges are distributed evenly across partitions of bounded size, even for a high-degree node.
    Each task computes local components, and each node is contracted into one of its local roots.
    Choosing that root by a hash salted per level shrinks even a long chain by a constant factor.
    The contracted graph is then labelled recursively.
    """
    edges = materialize(edges.toDF("a", "b").filter("a != b"))
    num_partitions = max(
        1, math.ceil(edges.count() / task_row_limit(edges.sparkSession))
    )
    logger.info("Connected components: level %d takes %d tasks", level, num_partitions)
    if num_partitions == 1:
        return materialize(_local_roots(edges.coalesce(1)).toDF("node", "component"))

    roots = _local_roots(edges.repartitionByRange(num_partitions, "a", "b"))
    leader = min_by("root", xxhash64("root", lit(level))).alias("leader")
    leaders = materialize(roots.groupBy("node").agg(leader))
    for endpoint in ("a", "b"):
        edges = edges.join(leaders.toDF(endpoint, f"leader_{endpoint}"), endpoint)
    contracted_edges = edges.select(
        least("leader_a", "leader_b"), greatest("leader_a", "leader_b")
    )
    labels = connected_components(contracted_edges.distinct(), level + 1)
    labelled = leaders.join(labels.toDF("leader", "component"), "leader", "left")
    return materialize(
        labelled.selectExpr("node", "coalesce(component, leader) AS component")
    )


def _local_roots(edges: DataFrame) -> DataFrame:
    """Run union-find per partition, mapping each `node` to the lowest node in its local component."""

    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent: dict[int, int] = {}

        def find_root(node: int) -> int:
            while (parent_node := parent.setdefault(node, node)) != node:
                parent[node] = parent[parent_node]
                node = parent_node
            return node

        for batch in batches:
            for a, b in zip(*(column.to_numpy().tolist() for column in batch)):
                root_a, root_b = find_root(a), find_root(b)
                parent[max(root_a, root_b)] = min(root_a, root_b)
        if parent:
            nodes = list(parent)
            yield pa.record_batch(
                {"node": nodes, "root": [find_root(node) for node in nodes]}
            )

    return edges.mapInArrow(union_find, "node bigint, root bigint")
