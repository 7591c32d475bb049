"""CLI for `billwright JOB --input DIR [--output DIR] [options]` and `billwright sql`.

Each job is exposed as a subcommand, with its keyword-only parameters as options.
"""

import argparse
import inspect
import logging
import re
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from decimal import Decimal, InvalidOperation

from pyspark.sql import DataFrame, SparkSession

from billwright.functions.money import DISCOUNT_TIERS, VAT_RATE, Tariff
from billwright.plans import (
    analytics,
    doc_maintenance,
    doc_reports,
    invoicing,
    maintenance,
    quality,
    reports,
    shop,
    storage,
    streams,
)
from billwright.session import build_session
from billwright.sources.store import Replace, Store
from billwright.sources.tables import Tables
from billwright.sources.views import register_tables

Job = Callable[..., DataFrame]

JOB_MODULES = (
    invoicing,
    reports,
    doc_reports,
    maintenance,
    shop,
    doc_maintenance,
    quality,
    storage,
    analytics,
    streams,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    input_dir = options.pop("input")
    output_dir = options.pop("output")
    if "vat_rate" in options:
        tiers = tuple(map(tuple, options.pop("tier") or DISCOUNT_TIERS))
        try:
            options["tariff"] = Tariff(tiers, options.pop("vat_rate"))
        except ValueError as error:
            parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("billwright").setLevel(logging.INFO)
    spark = build_session(f"billwright {job.__name__}")
    if "output_dir" in inspect.signature(job).parameters:
        result_df = job(spark, input_dir, output_dir, **options)
    else:
        result_df = job(spark, input_dir, **options)
        if output_dir:
            store = Store(spark, input_dir, output_dir)
            store.publish({job.__name__: Replace(result_df)})
            result_df = store[job.__name__]
    result_df.show(truncate=40)


def all_jobs() -> dict[str, Job]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def sql(spark: SparkSession, input_dir: str, *, query: str) -> DataFrame:
    """Run a Spark SQL query over the tables and the four report views."""
    register_tables(Tables(spark, input_dir))
    query_tokens = re.findall(r"\w+", query.lower())
    for view in storage.VIEWS:
        if view.__name__ in query_tokens:
            view(spark, input_dir)
    return spark.sql(query)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="billwright", description="Run a billing job on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in (*all_jobs().values(), sql):
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(
            job.__name__, help=summary, description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--input", required=True, help="tables, or an earlier job's output"
        )
        subparser.add_argument(
            "--output", help="where to publish; without it nothing is kept"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name == "tariff":
                _add_tariff_options(subparser)
            elif parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter)
    return parser


def _add_tariff_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--vat-rate", type=_number, default=VAT_RATE, help=f"default {VAT_RATE}"
    )
    parser.add_argument(
        "--tier",
        type=_number,
        nargs=2,
        action="append",
        metavar=("QUANTITY", "PERCENT"),
        help="a volume discount; repeat the option to give several",
    )


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    full_name_kwargs = {"nargs": 2, "metavar": ("FIRST", "LAST")}
    overrides = {
        "phone_owner": full_name_kwargs,
        "buyer": full_name_kwargs,
        "requested_before": {"type": _instant, "metavar": "TIME"},
        "mode": {"choices": ["append", "rebuild"]},
        "file_format": {"choices": ["parquet", "json"]},
    }
    arg_type = parameter.annotation if parameter.annotation in (int, float) else str
    kwargs = overrides.get(parameter.name, {"type": arg_type})
    if parameter.default is parameter.empty:
        kwargs |= {"required": True}
    else:
        kwargs |= {"default": parameter.default, "help": "default %(default)s"}
    parser.add_argument("--" + parameter.name.replace("_", "-"), **kwargs)


def _number(text: str) -> Decimal:
    try:
        number = Decimal(text)
    except InvalidOperation:
        number = None
    if number is None or not number.is_finite():
        raise argparse.ArgumentTypeError(f"{text!r} is not a number")
    return number


def _instant(text: str) -> datetime:
    """Parse an ISO 8601 date or timestamp, defaulting to UTC if no time zone is given."""
    try:
        parsed = datetime.fromisoformat(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not an ISO 8601 date or time"
        ) from error
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)
