"""Command-line interface: `duebook <command> --source ... [--target ...]`.

Each job and report is exposed as a subcommand named after its function. The function's parameters
become the options and its docstring becomes the help text.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import re
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from types import NoneType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame

from duebook.analytics import (
    audiences,
    customers,
    dashboards,
    merchants,
    revenue,
    sales,
    slices,
    star,
)
from duebook.cleaning import jobs as cleaning_jobs
from duebook.cleaning import previews
from duebook.cleaning import tables as cleaning
from duebook.errors import ConcurrentUpdateError, ConstraintError
from duebook.ingest import catalog, changes, operational, transfer
from duebook.models import (
    forecast,
    late_plans,
    order_amounts,
    recommendations,
    segments,
    unusual_orders,
)
from duebook.plans import (
    balances,
    borrowing,
    delinquency,
    ledger,
    outlook,
    receipts,
    schedule,
    vintages,
)
from duebook.quality import (
    constraints,
    defects,
    duplicates,
    extracts,
    identity,
    outliers,
    profile,
)
from duebook.session import build_session
from duebook.sources import upkeep
from duebook.sources.database import Database
from duebook.sources.store import publish_table
from duebook.streaming import cash, monitor
from duebook.streaming import credit as live_credit
from duebook.streaming import sales as live_sales
from duebook.streaming import warehouse as live_warehouse
from duebook.streaming.runner import Pace
from duebook.warehouse import (
    corrections,
    dimensions,
    exports,
    history,
    hourly,
    installments,
    model,
    rebuild,
)

COMMANDS: list[Callable[..., DataFrame]] = [
    operational.load_operational_tables,
    catalog.flatten_catalog,
    catalog.load_product_catalog,
    transfer.extract_tables,
    transfer.database_round_trip,
    transfer.control_totals,
    changes.extract_source_changes,
    cleaning_jobs.clean_operational_tables,
    cleaning_jobs.clean_database_in_place,
    cleaning_jobs.repair_log,
    *cleaning.CLEANERS.values(),
    *previews.PREVIEWS,
    defects.audit_defects,
    extracts.audit_extracts,
    constraints.check_primary_keys,
    constraints.check_foreign_keys,
    constraints.check_domains,
    duplicates.duplicate_repayments,
    duplicates.duplicate_orders,
    identity.customer_identity_groups,
    outliers.outlier_limits,
    profile.approx_column_profile,
    profile.approx_dominant_accounts,
    model.fact_orders,
    rebuild.rebuild_warehouse,
    rebuild.full_refresh,
    dimensions.upsert_dim_customers,
    dimensions.upsert_dim_merchants,
    hourly.recent_orders,
    hourly.hourly_load,
    hourly.hourly_schedule,
    hourly.missed_orders,
    corrections.catch_up_load,
    corrections.warehouse_drift,
    corrections.restate_fact_months,
    history.customer_history,
    installments.build_installment_facts,
    exports.publish_warehouse_files,
    exports.export_warehouse,
    exports.sync_warehouse_database,
    upkeep.compact_tables,
    star.star_join,
    dashboards.refresh_dashboards,
    sales.executive_kpis,
    sales.monthly_trend,
    sales.calendar_daily_sales,
    sales.orders_by_hour,
    sales.peak_hour,
    sales.period_comparison,
    slices.sales_by,
    slices.gmv_by_city,
    slices.orders_by_weekday,
    slices.interest_by_terms,
    slices.kpi_slices,
    slices.interest_drivers,
    merchants.merchant_volume,
    merchants.merchant_peak_hours,
    merchants.merchant_rank_by_year,
    merchants.merchant_statements,
    merchants.commission_at_order_time,
    customers.top_customers,
    customers.top_customers_per_merchant,
    customers.customer_concentration,
    customers.avg_credit_limit,
    customers.signup_cohorts,
    revenue.interest_decomposition,
    revenue.interest_accrual,
    revenue.effective_yield,
    revenue.gmv_bridge,
    audiences.approx_active_customers,
    audiences.approx_merchant_overlap,
    schedule.installment_schedule,
    schedule.book_installments,
    schedule.schedule_reconciliation,
    balances.repayment_reconciliation,
    balances.delinquency_aging,
    balances.credit_exposure,
    balances.merchant_delinquency,
    balances.receivables_ladder,
    balances.refresh_installment_statuses,
    vintages.vintage_curves,
    vintages.first_payment_defaults,
    delinquency.roll_rates,
    outlook.delinquency_projection,
    outlook.loss_provisions,
    ledger.plan_statement,
    receipts.monthly_collections,
    receipts.payment_delay_quantiles,
    borrowing.order_velocity,
    borrowing.over_limit_orders,
    live_warehouse.stream_warehouse_load,
    live_warehouse.stream_clean_load,
    live_warehouse.stream_dim_customers,
    live_sales.stream_hourly_sales,
    live_sales.stream_merchant_leaderboard,
    live_sales.stream_order_sessions,
    live_credit.stream_order_plan_match,
    live_credit.stream_plan_balances,
    live_credit.stream_limit_alerts,
    cash.stream_daily_collections,
    monitor.stream_defect_monitor,
    late_plans.late_plan_model,
    order_amounts.order_amount_model,
    forecast.gmv_forecast,
    segments.customer_segments,
    recommendations.merchant_recommendations,
    unusual_orders.unusual_order_scores,
]

DURATION_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show the first rows of its result. Reports are also published if a target is given."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    num_rows = options.pop("show")
    parameters = inspect.signature(command).parameters
    if "pace" in parameters:
        options["pace"] = Pace(options.pop("every"), options.pop("files_per_batch"))
    report_target = None if "target" in parameters else options.pop("target")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("duebook").setLevel(logging.INFO)
    try:
        result = command(build_session(f"duebook {command.__name__}"), **options)
    except (ConstraintError, ConcurrentUpdateError) as error:
        raise SystemExit(f"duebook: {error}") from error
    if report_target:
        result = publish_table(result, report_target, command.__name__)
    if num_rows:
        result.show(num_rows, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subparser per command."""
    parser = argparse.ArgumentParser(
        prog="duebook", description="Jobs and reports for installment lending data."
    )
    subparsers = parser.add_subparsers(metavar="command", required=True)
    for command in COMMANDS:
        docstring = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=docstring.splitlines()[0],
            description=docstring,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        parameters = inspect.signature(command, eval_str=True).parameters
        subparser.add_argument(
            "--source",
            type=source,
            required=True,
            help="a folder, JDBC URL or connection file",
        )
        subparser.add_argument(
            "--target", required="target" in parameters, help="the folder to publish to"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="result rows to print (default: 20)"
        )
        for name, parameter in parameters.items():
            if name not in ("spark", "source", "target"):
                _add_parameter_option(subparser, parameter)
    return parser


def duration(text: str) -> timedelta:
    """Parse a duration like '90s', '30m', '1h' or '7d'."""
    if not (match := re.fullmatch(r"([0-9]+)([smhd])", text)):
        raise ValueError(text)
    return timedelta(**{DURATION_UNITS[match[2]]: int(match[1])})


def database(text: str) -> Database:
    """Parse a JDBC URL, or the path to a JSON file of `Database` fields, which may include a password."""
    return (
        Database(text)
        if text.startswith("jdbc:")
        else Database(**json.loads(Path(text).read_text()))
    )


def source(text: str) -> str | Database:
    """Parse a source location, treating a path that ends in '.json' as a connection file."""
    return (
        database(text) if text.startswith("jdbc:") or text.endswith(".json") else text
    )


PARSERS: dict[type, Callable[[str], Any]] = {
    str: str,
    int: int,
    float: float,
    Decimal: Decimal,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    timedelta: duration,
    Database: database,
}
EXAMPLES = {
    date: "like 2026-07-01",
    datetime: "like 2026-07-01T20:00",
    timedelta: "like 90s, 30m, 1h or 7d",
    Database: "a JDBC URL or connection file",
}


def _add_parameter_option(
    options: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    param_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
    if param_type is Pace:
        options.add_argument(
            "--every",
            type=duration,
            help="keep running, a batch this often (default: drain)",
        )
        options.add_argument(
            "--files-per-batch", type=int, help="most files per input in one batch"
        )
    elif get_origin(parameter.annotation) is tuple:
        options.add_argument(
            flag, type=PARSERS[param_type], nargs="*", default=parameter.default
        )
    elif param_type is bool:
        options.add_argument(flag, action="store_true")
    elif parameter.default is parameter.empty or param_type is datetime:
        # Scheduled loads must specify their run time; a default would silently repeat an old run.
        options.add_argument(
            flag, type=PARSERS[param_type], required=True, help=EXAMPLES.get(param_type)
        )
    else:
        accepts_none = (
            NoneType in get_args(parameter.annotation) and parameter.default is not None
        )
        parse = (
            (lambda text: None if text == "none" else PARSERS[param_type](text))
            if accepts_none
            else PARSERS[param_type]
        )
        help_text = f"{EXAMPLES.get(param_type, '')}{', or none' * accepts_none} (default: %(default)s)"
        options.add_argument(
            flag, type=parse, default=parameter.default, help=help_text
        )
