"""Register tables and reports as Spark SQL temporary views."""

from pyspark.sql import DataFrame

from billwright.functions.text import collated
from billwright.schemas import RELATIONAL_TABLES
from billwright.sources.tables import Tables


def register_temp_view(df: DataFrame, name: str) -> DataFrame:
    """Register `df` as a temporary view and return a DataFrame that reads from the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def register_tables(tables: Tables) -> None:
    """Register each table as a temporary view with the same collation that the reports use.

    String comparisons in relational tables ignore case, accents and trailing spaces. All other
    tables use exact comparison.
    """
    relational_names = {table.name for table in RELATIONAL_TABLES}
    for name in tables.names():
        df = tables[name]
        if name in relational_names:
            string_columns = [
                column for column, data_type in df.dtypes if data_type == "string"
            ]
            df = df.withColumns({column: collated(column) for column in string_columns})
        register_temp_view(df, name)
