"""Hourly health metrics for incoming purchase requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit

from billwright.functions.dates import utc_hour
from billwright.functions.json_values import with_parsed_json
from billwright.operators.joins import with_match_flag

COUNT_COLUMNS = ("requests", "redeliveries", "malformed", "barred")


def hourly_counts(
    deliveries: DataFrame,
    new_requests: DataFrame,
    customers: DataFrame,
    previous: DataFrame | None = None,
) -> DataFrame:
    """Add a batch to the `previous` counts per UTC hour of `requested_at`.

    `deliveries` holds all rows in the batch, and `new_requests` its deduplicated, first-seen
    requests. Redeliveries are counted as deliveries minus new requests.
    """
    hour = utc_hour("requested_at").alias("hour_start")
    is_malformed = isnotnull("items_json") & isnull("basket")
    flagged = with_parsed_json(new_requests, "items_json", "basket").select(
        hour, "customer_id", is_malformed.cast("int").alias("malformed")
    )
    flagged = with_match_flag(
        flagged, customers.filter("active"), "customer_id", "may_buy"
    )
    request_deltas = flagged.select(
        "hour_start",
        lit(1).alias("requests"),
        lit(-1).alias("redeliveries"),
        "malformed",
        (~col("may_buy")).cast("int").alias("barred"),
    )
    delivery_deltas = deliveries.select(hour, lit(1).alias("redeliveries"))
    deltas = request_deltas.unionByName(
        delivery_deltas, allowMissingColumns=True
    ).fillna(0)
    if previous is not None:
        deltas = deltas.unionByName(previous)
    return deltas.groupBy("hour_start").agg(
        *(F.sum(name).alias(name) for name in COUNT_COLUMNS)
    )
