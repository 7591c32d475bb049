"""Query plan tests: jobs avoid unscalable operators; reports prune columns and push down filters."""

import re

import pytest

from billwright.cli import all_jobs

UNSCALABLE_PLAN_PATTERNS = {
    "a cross join": r"CartesianProduct|BroadcastNestedLoopJoin",
    "a row-by-row Python function": r"BatchEvalPython",
    "a window over one partition": r"Window .*\n.*Sort .*\n.*Exchange SinglePartition",
}


@pytest.mark.parametrize("name", all_jobs())
def test_job_plans_have_no_unscalable_operators(run, name):
    plans = run(all_jobs()[name]).plans

    assert plans
    for issue, pattern in UNSCALABLE_PLAN_PATTERNS.items():
        assert not [
            plan for plan in plans if re.search(pattern, plan)
        ], f"{name} runs {issue}"


def scan_details(spark, dataset, capsys, job_name, label):
    all_jobs()[job_name](spark, dataset.dir).explain("formatted")
    return " ".join(re.findall(f"{label}: (.*)", capsys.readouterr().out))


@pytest.mark.parametrize(
    ("name", "schema"),
    [
        ("customer_spend", "struct<gross_total:decimal(12,2),customer_id:bigint>"),
        ("uninvoiced_products", "struct<product_id:bigint>"),
        ("doc_invoice_counts", "struct<customer:struct<customer_id:bigint>>"),
        ("doc_uninvoiced_products", "struct<items:array<struct<product_id:bigint>>>"),
        (
            "doc_invoiced_products",
            "<product_id:bigint,brand:string,product_name:string>>>",
        ),
    ],
)
def test_unused_columns_are_pruned(spark, shop, capsys, name, schema):
    assert schema in scan_details(spark, shop, capsys, name, "ReadSchema")


@pytest.mark.parametrize(
    ("name", "condition"),
    [
        ("doc_phones_by_name", "EqualTo(last_name,Dorquez)"),
        ("doc_invoices_by_name", "EqualTo(customer.last_name,Ostravin)"),
    ],
)
def test_filters_are_pushed_down(spark, shop, capsys, name, condition):
    assert condition in scan_details(spark, shop, capsys, name, "PushedFilters")
