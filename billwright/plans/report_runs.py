"""Default filter values and write logic shared by the relational and document reports."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, element_at, lit

from billwright.operators.joins import union_all
from billwright.sources.store import Replace, Store

# Default report filter values: two (first, last) names and a brand.
PHONE_OWNER = ("Velumar", "Dorquez")
BUYER = ("Nirelia", "Ostravin")
BRAND = "Brivalto"


def write_reports(
    store: Store, reports: Mapping[str, DataFrame], file_format: str
) -> DataFrame:
    """Overwrite each report under its name, then read it back and return the row counts."""
    store.publish({name: Replace(df, file_format) for name, df in reports.items()})

    names = list(reports)
    written_rows = union_all(
        store[name].selectExpr(f"{report_no} AS report_no", "1 AS one")
        for report_no, name in enumerate(names, start=1)
    )
    report_numbers = store.spark.range(1, len(names) + 1, numPartitions=1)
    placeholder_rows = report_numbers.select(col("id").cast("int").alias("report_no"))
    return (
        written_rows.unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy("report_no")
        .agg(
            element_at(lit(names), col("report_no")).alias("report_name"),
            count("one").alias("row_count"),
        )
    )
