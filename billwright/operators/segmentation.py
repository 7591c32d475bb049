"""Customer segments from recency, frequency and spend, learned with k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    datediff,
    expr,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from billwright.sources.scratch import materialize

RFM_COLUMNS = ("recency_days", "invoice_count", "total_spent")
# Training stops once no centre moves by more than this many standard deviations.
TOLERANCE = 0.01
MAX_ITERATIONS = 100

_POINTS_PER_PARTITION = 250_000


def segment_customers(invoices: DataFrame, segments: int, seed: int = 0) -> DataFrame:
    """Each invoiced customer's three measures and `segment_no`, from 1 by ascending spend.

    The measures are compared on a standardized logarithmic scale, which keeps one dominant account
    from claiming the whole range.
    """
    latest_day = invoices.agg(F.max("invoice_date")).scalar()
    profiles = materialize(
        invoices.groupBy("customer_id")
        .agg(
            F.max("invoice_date").alias("last_day"),
            F.count("*").alias("invoice_count"),
            F.sum("gross_total").alias("total_spent"),
        )
        .withColumn("recency_days", datediff(latest_day, "last_day"))
        .select("customer_id", *RFM_COLUMNS)
    )
    logs = [log1p(greatest(col(name).cast("double"), lit(0.0))) for name in RFM_COLUMNS]
    count, *scales = profiles.agg(
        F.count("*"),
        *(struct(F.round(avg(log), 12), F.round(stddev_pop(log), 12)) for log in logs),
    ).first()
    if count == 0:
        return profiles.withColumn("segment_no", lit(1))

    point = [
        (log - mean) / deviation if deviation else lit(0.0)
        for log, (mean, deviation) in zip(logs, scales)
    ]
    placed = profiles.withColumn("point", array(*point))
    centres = _fit_centres(placed, count, segments, seed)
    return placed.select(
        *profiles.columns, _nearest_centroid(centres).alias("segment_no")
    )


def _fit_centres(
    placed: DataFrame, count: int, segments: int, seed: int
) -> list[list[float]]:
    """The seeded start samples by row position, so the rows get a layout that no setting alters."""
    points = (
        placed.repartition(count // _POINTS_PER_PARTITION + 1, "customer_id")
        .sortWithinPartitions("customer_id")
        .select(array_to_vector("point").alias("features"))
    )
    model = KMeans(k=segments, seed=seed, tol=TOLERANCE, maxIter=MAX_ITERATIONS).fit(
        points
    )
    return sorted(
        (centre.tolist() for centre in model.clusterCenters()), key=lambda c: c[::-1]
    )


def _nearest_centroid(centres: list[list[float]]) -> Column:
    def distance(centre: list[float]) -> Column:
        return expr(
            " + ".join(f"pow(point[{n}] - ({x!r}D), 2)" for n, x in enumerate(centre))
        )

    distances = array(*map(distance, centres))
    return array_position(distances, array_min(distances)).cast("int")
