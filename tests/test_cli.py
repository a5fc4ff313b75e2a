import json
from datetime import timedelta
from pathlib import Path

import pytest

from duebook import cli
from duebook.sources.database import Database
from duebook.sources.store import Store
from tests.tables import after_snapshot, values, write_tables


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


def test_pipeline_runs_end_to_end_from_raw_tables_to_report(
    spark, source, tmp_path, capsys
):
    raw = write_tables(
        source,
        customers=[(1,)],
        loan_orders=[
            (1, 1, 1, 100, after_snapshot(-5)),
            (2, 1, 1, None, after_snapshot(-5)),
        ],
        payment_plans=[(1, 1, 3, 10), (2, 2, 3, 0), (3, 3, 3, 0)],
        order_feed=[(3, 1, 1, 50, after_snapshot(1), after_snapshot(3))],
    )
    clean, warehouse, reports = (
        str(tmp_path / name) for name in ("clean", "warehouse", "reports")
    )

    cli.main(
        ["clean-operational-tables", "--source", raw, "--target", clean, "--show", "0"]
    )
    cli.main(
        ["rebuild-warehouse", "--source", clean, "--target", warehouse, "--show", "0"]
    )
    assert capsys.readouterr().out == ""
    cli.main(
        [
            "hourly-load",
            "--source",
            raw,
            "--target",
            warehouse,
            "--run-at",
            str(after_snapshot(3)),
            "--lookback",
            "2h",
        ]
    )
    cli.main(["executive-kpis", "--source", warehouse, "--target", reports])

    assert values(Store(spark, reports)["executive_kpis"]) == [(3, "250.00", "10.00")]
    assert "250.00" in capsys.readouterr().out


def test_streaming_command_accepts_files_per_batch_option(spark, source, target):
    tables = write_tables(
        source, order_feed=[(1, 1, 1, 10, after_snapshot(1), after_snapshot(1))]
    )
    cli.main(
        [
            "stream-hourly-sales",
            "--source",
            tables,
            "--target",
            target,
            "--files-per-batch",
            "1",
        ]
    )
    assert Store(spark, target)["hourly_sales"].count() == 1


def test_report_accepts_multiple_group_by_columns(spark, source, target):
    tables = write_tables(
        source,
        customers=[(1,)],
        loan_orders=[(1, 1, 1, 100, after_snapshot(-5))],
        payment_plans=[(1, 1, 3, 5)],
    )
    cli.main(
        [
            "sales-by",
            "--source",
            tables,
            "--target",
            target,
            "--by",
            "city",
            "quarter",
            "hour",
        ]
    )
    assert values(Store(spark, target)["sales_by"]) == [
        ("Unknown", 2, 19, 1, "100.00", "5.00")
    ]


@pytest.mark.parametrize(
    ("arguments", "expected"),
    [
        (
            ["installment-schedule", "--step-days", "7", "--fallback", "90"],
            [(1, 1, 1, str(after_snapshot(163)), "90.00")],
        ),
        (
            ["interest-decomposition", "--levels", "city"],
            [(0, None, 1, "5.00"), (1, "Unknown", 1, "5.00")],
        ),
        (["avg-credit-limit", "--by"], [(2, "150.00")]),
        (
            ["recent-orders", "--run-at", str(after_snapshot(1)), "--lookback", "none"],
            [(1, 1, 1, None, str(after_snapshot(-5))), (2, 1, 1, "100.00", None)],
        ),
    ],
    ids=["schedule", "levels", "overall", "no lookback"],
)
def test_report_applies_cli_options(spark, source, target, arguments, expected):
    tables = write_tables(
        source,
        customers=[(1, None, None, None, 100), (2, None, "Vela", None, 200)],
        loan_orders=[(1, 1, 1, None, after_snapshot(-5)), (2, 1, 1, 100)],
        payment_plans=[(1, 1, 1, 5)],
    )
    cli.main([*arguments, "--source", tables, "--target", target, "--show", "0"])
    (report_df,) = Store(spark, target).values()
    assert values(report_df) == expected


def test_strict_rebuild_exits_with_failed_check_name(source, target):
    tables = write_tables(source, loan_orders=[(1, 7)], payment_plans=[(1, 1)])
    with pytest.raises(SystemExit, match="unmatched_facts"):
        cli.main(
            ["rebuild-warehouse", "--source", tables, "--target", target, "--strict"]
        )


def test_readme_lists_every_command():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    names = [command.__name__.replace("_", "-") for command in cli.COMMANDS]
    assert [name for name in names if f"`{name}`" not in readme] == []


def test_connection_file_is_parsed_as_database_source(tmp_path):
    # The URL and password are dummy values.
    config = {
        "url": "jdbc:postgresql://db.example/lending",
        "options": {"password": "sesame"},
        "connections": 2,
    }
    config_path = tmp_path / "lending.json"
    config_path.write_text(json.dumps(config))
    args = cli.build_parser().parse_args(
        ["order-velocity", "--source", str(config_path), "--span", "90m"]
    )
    assert (args.source, args.span) == (Database(**config), timedelta(minutes=90))


@pytest.mark.parametrize(
    "arguments",
    [
        ["rebuild-warehouse", "--source", "raw"],
        ["hourly-load", "--source", "raw", "--target", "warehouse"],
        ["order-velocity", "--source", "raw", "--span", "soon"],
        [],
    ],
    ids=[
        "job without a target",
        "load without a run time",
        "unreadable duration",
        "no command",
    ],
)
def test_invalid_arguments_exit_with_usage_message(arguments, capsys):
    with pytest.raises(SystemExit):
        cli.main(arguments)
    assert "usage: duebook" in capsys.readouterr().err
