"""Parquet partitioning and clustering for data skipping, in place of secondary indexes."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from billwright.functions.dates import month_start, utc_day
from billwright.sources.store import Replace
from billwright.sources.tables import Tables

MONTH = "invoice_month"


def clustered(rows: DataFrame, sort_by: Sequence[Column | str]) -> Replace:
    """Range-partition and sort rows by `sort_by` so that filters can skip row groups.

    End `sort_by` with a unique key so that a skewed value is spread across adjacent files.
    """
    return Replace(rows.repartitionByRange(*sort_by).sortWithinPartitions(*sort_by))


def clustered_by_month(invoices: DataFrame, sort_by: Sequence[Column | str]) -> Replace:
    """Partition invoices or invoice documents by UTC month and cluster them by `sort_by`."""
    month_df = invoices.withColumn(MONTH, month_of_invoice(invoices))
    return Replace(clustered(month_df, [MONTH, *sort_by]).rows, partition_by=[MONTH])


def read_month(tables: Tables, name: str, day: date) -> DataFrame:
    """Read the invoices or documents for the month containing `day`, with partition pruning."""
    return read_months(tables, name, [day])


def read_months(tables: Tables, name: str, days: Sequence[date]) -> DataFrame:
    """Read the invoices or documents for the months containing `days`, with partition pruning."""
    months = [day.replace(day=1) for day in days]
    df = tables.read(name, partition={MONTH: months})
    return df.filter(month_of_invoice(df).isin(months))


def month_of_invoice(invoices: DataFrame) -> Column:
    """Return the first day of the UTC month of `invoice_date`, which may be a date or timestamp."""
    is_date = dict(invoices.dtypes)["invoice_date"] == "date"
    return month_start(col("invoice_date") if is_date else utc_day("invoice_date"))
