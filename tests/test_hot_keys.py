"""Data skew tests: a hot key on a third of the rows is split across tasks without broadcast joins.

The tables are synthetic, and Spark's skew thresholds are scaled down to match. The partition count
at which Spark starts averaging partition sizes is also lowered, in the session's startup config.
"""

import pytest
from pyspark.sql.functions import lit

from billwright.plans import (
    analytics,
    doc_maintenance,
    invoicing,
    maintenance,
    shop,
    streams,
)
from billwright.schemas import TABLES
from billwright.session import MIN_SLICE_ROWS, TASK_ROW_LIMIT
from billwright.sources.scratch import materialize
from billwright.sources.store import Replace, Store
from billwright.sources.tables import distinct_calls
from tests.support import settings

ROW_COUNT = 24_000
HOT_KEY_EXPR = "IF(id % 3 = 0, 1, id % 2000)"
BASKET_JSON_EXPR = (
    f"to_json(array(named_struct('product_id', {HOT_KEY_EXPR}, 'quantity', 1)))"
)
INVOICE_JSON_EXPR = f"to_json(named_struct('invoice_id', {HOT_KEY_EXPR}, 'customer_id', {HOT_KEY_EXPR}))"
CALL_COLUMN_EXPRS = {
    "request_id": "id",
    "customer_id": HOT_KEY_EXPR,
    "product_id": HOT_KEY_EXPR,
}

# SQL expressions that derive each table's columns from a sequential `id`. The rest are constant or null.
COLUMN_EXPRS_BY_TABLE = {
    "customers": {"customer_id": "id"},
    "phones": {"customer_id": "id"},
    "products": {
        "product_id": "id",
        "brand": HOT_KEY_EXPR,
        "stock": "IF(id = 1, 7990, 50)",
    },
    "invoices": {
        "invoice_id": "id",
        "customer_id": HOT_KEY_EXPR,
        "invoice_date": "'2025-01-01'",
    },
    "invoice_lines": {
        "invoice_id": "id DIV 4",
        "line_no": "id % 4",
        "product_id": HOT_KEY_EXPR,
    },
    "invoice_docs": {"invoice_id": "-id", "customer": "NULL", "items": "NULL"},
    "customer_docs": {"customer_id": "id", "phones": "array()", "extras": "array()"},
    "product_docs": {"product_id": "id", "extras": "array()"},
    "invoice_requests": CALL_COLUMN_EXPRS | {"items_json": BASKET_JSON_EXPR},
    "change_requests": CALL_COLUMN_EXPRS
    | {"call_name": "IF(id % 2 = 0, 'update_customer', 'delete_customer')"},
    "staged_rows": {
        "row_id": "id",
        "target_table": "'invoices'",
        "row_json": INVOICE_JSON_EXPR,
    },
    "doc_requests": CALL_COLUMN_EXPRS
    | {"call_name": "'update_product'", "doc_json": "to_json(struct(id))"},
}
CLUSTER_SETTINGS = {
    "spark.sql.shuffle.partitions": 16,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.files.minPartitionNum": 8,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1,
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 1.5,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    MIN_SLICE_ROWS: 100,
    TASK_ROW_LIMIT: 1000,
}


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("skewed")
    for name, columns in COLUMN_EXPRS_BY_TABLE.items():
        exprs = [
            f"CAST({columns.get(f.name, 'NULL' if f.nullable else 1)} AS {f.type.simpleString()})"
            for f in TABLES[name].fields
        ]
        df = (
            spark.range(ROW_COUNT, numPartitions=8)
            .selectExpr(*exprs)
            .toDF(*TABLES[name].columns)
        )
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def assert_balanced(events):
    large_stages = [
        counts for counts in events.shuffled_rows() if sum(counts) > ROW_COUNT / 4
    ]
    assert large_stages
    assert [counts for counts in large_stages if max(counts) > sum(counts) / 4] == []


@pytest.mark.parametrize(
    "job",
    [
        invoicing.allocate_stock,
        maintenance.update_customers,
        doc_maintenance.doc_update_products,
        doc_maintenance.doc_set_nested_fields,
        maintenance.apply_change_log,
        analytics.review_inventory,
        shop.replay_shop_calls,
        analytics.customer_statements,
        analytics.price_history,
        analytics.brand_monthly_revenue,
    ],
)
def test_hot_key_is_split_across_tasks(spark, skewed, events, job):
    with settings(spark, CLUSTER_SETTINGS):
        job(spark, skewed).write.format("noop").mode("append").save()

    assert_balanced(events)


def test_hot_product_is_still_split_after_upsert(
    spark, skewed, events, out, monkeypatch
):
    """Micro-batches are small, so more partitions are needed for the skew to show in byte sizes."""
    monkeypatch.setattr(streams, "BACKFILL_DELIVERIES", 2)
    store = Store(spark, skewed, out)
    store.publish({"products": Replace(store["products"].filter("product_id < 2000"))})

    with settings(spark, CLUSTER_SETTINGS | {"spark.sql.shuffle.partitions": 40}):
        streams.stream_invoicing(spark, skewed, out)
        for job in (invoicing.price_lines, doc_maintenance.nest_invoices):
            job(spark, out).write.format("noop").mode("append").save()

    assert_balanced(events)


def test_cascading_rekey_of_hot_key_is_split_across_tasks(spark, skewed, events, out):
    store = Store(spark, skewed, out)
    rekey_cols = {
        "call_name": lit("rekey_product"),
        "new_product_id": lit(-1).cast("bigint"),
    }
    calls = store["change_requests"].filter("request_id = 0").withColumns(rekey_cols)
    store.publish({"change_requests": Replace(calls)})

    with settings(spark, CLUSTER_SETTINGS):
        outcome = maintenance.apply_change_log(spark, skewed, out).first()

    assert outcome.child_rows >= ROW_COUNT / 3
    assert_balanced(events)


def test_calls_are_deduplicated_before_shuffle(spark, events):
    calls = spark.range(ROW_COUNT).selectExpr(
        "IF(id < 100, id, 1) AS request_id", "'[]' AS items_json"
    )

    assert len(distinct_calls(materialize(calls)).collect()) == 100
    assert max(map(sum, events.shuffled_rows())) < 200
