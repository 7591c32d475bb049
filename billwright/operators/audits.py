"""Audit stored tables against their declared constraints and the billing rules.

Parquet enforces neither, so rows from other writers may violate both.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    isnotnull,
    length,
    lit,
    struct,
    to_json,
)

from billwright.functions.conditions import any_of, true_condition_names
from billwright.functions.money import STANDARD_TARIFF, Tariff, line_subtotal, or_zero
from billwright.functions.text import collated
from billwright.operators.joins import union_all
from billwright.schemas import AMOUNT, AMOUNT_SUM, FOREIGN_KEYS, TEXT, Table

UNIQUE_KEY = "UNIQUE_KEY"


def constraint_names(table: Table) -> list[str]:
    """List the constraints `find_violations` checks for a table, such as `NOT_NULL(first_name)`."""
    return [*_broken_column_rules(table), UNIQUE_KEY, *_parents(table)]


def find_violations(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return one row per stored row and violated `rule`, with `table_name` and a JSON `row_key`.

    Each duplicate key is reported only once.
    """

    def find_table_violations(table: Table, df: DataFrame) -> DataFrame:
        def format_violations(invalid_rows: DataFrame, rule: Column) -> DataFrame:
            row_key = to_json(struct(*table.key), {"ignoreNullFields": "false"})
            return invalid_rows.select(
                lit(table.name).alias("table_name"),
                rule.alias("rule"),
                row_key.alias("row_key"),
            )

        is_violated = _broken_column_rules(table)
        collated_keys = {
            f.name: collated(f.name) for f in table.key_fields if f.type == TEXT
        }
        key_counts = df.withColumns(collated_keys).groupBy(*table.key).count()
        violations = [
            format_violations(
                df.filter(any_of(is_violated.values())),
                explode(true_condition_names(is_violated)),
            ),
            format_violations(key_counts.filter(col("count") > 1), lit(UNIQUE_KEY)),
        ]
        for rule, parent in _parents(table).items():
            child_rows = df.filter(isnotnull(parent.id))
            violations.append(
                format_violations(
                    child_rows.join(tables[parent], parent.id, "left_anti"), lit(rule)
                )
            )
        return union_all(violations)

    return union_all(find_table_violations(table, df) for table, df in tables.items())


def audit_invoices(
    invoices: DataFrame, lines: DataFrame, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Return one row per stored amount that differs from the value the billing rules produce.

    Each amount is recomputed from its stored inputs, so an incorrect value is reported once rather
    than again in every downstream total.
    """
    quantity = col("quantity")
    net_total = col("net_total")
    line_mismatches = _deviations(
        lines,
        discount_pct=tariff.discount_pct(quantity),
        subtotal=line_subtotal(quantity, col("unit_price"), col("discount_pct")),
    )
    line_totals = lines.groupBy("invoice_id").agg(F.sum("subtotal").alias("line_sum"))
    header_mismatches = _deviations(
        invoices.join(line_totals, "invoice_id", "left").withColumn(
            "line_no", lit(None).cast("int")
        ),
        net_total=or_zero("line_sum"),
        vat=tariff.vat(net_total),
        gross_total=net_total + col("vat"),
    )
    return line_mismatches.unionByName(header_mismatches)


def _broken_column_rules(table: Table) -> dict[str, Column]:
    rules = {}
    for field in table.fields:
        value = col(field.name)
        if not field.nullable:
            rules[f"NOT_NULL({field.name})"] = value.isNull()
        if field.max_length:
            rules[f"MAX_LENGTH({field.name})"] = length(value) > field.max_length
        if field.check:
            rules[f"CHECK({field.name})"] = ~field.check(value)
    return rules


def _parents(table: Table) -> dict[str, Table]:
    return {
        f"FOREIGN_KEY({parent.id})": parent
        for child, parent in FOREIGN_KEYS
        if child is table
    }


def _deviations(df: DataFrame, **expected: Column) -> DataFrame:
    def build_comparison(name: str) -> Column:
        return struct(
            lit(name).alias("column_name"),
            col(name).cast(AMOUNT).alias("stored_value"),
            expected[name].cast(AMOUNT_SUM).alias("expected_value"),
        )

    comparisons = df.select(
        "invoice_id", "line_no", inline(array(*map(build_comparison, expected)))
    )
    return comparisons.filter("stored_value != expected_value")
