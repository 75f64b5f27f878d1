"""End-to-end tests that chain CLI commands as a user would."""

import pytest

from clickledger import cli
from clickledger.sources.tables import Table
from tests import small_export
from tests.comparing import assert_rows
from tests.samples import event, write_csv, write_rows


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a CLI runner that expands `@` to the test's temp directory and reads back `@out` if used."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    write_csv(tmp_path / "csv" / "day.csv", *small_export.LINES)

    def run_command(command, *extra_args):
        cli.main(
            [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
            + list(extra_args)
        )
        return Table(spark, tmp_path / "out").read() if "@out" in command else None

    return run_command


def test_run_chain_resets_stores_on_each_run(run):
    expected = [
        ("brand", "samsung", 2, 1, 1),
        ("brand", "hp", 0, 0, 0),
        ("live", "all", 5, 2, 2),
    ]
    for _ in range(2):
        assert_rows(
            run("run-chain @csv @stores --output @out --brands samsung hp"), expected
        )


def test_pipeline_from_csv_through_event_and_count_topics(run):
    run("publish @csv @topic")
    run("quarantine @topic @rejects --strict")
    run("live-counts @topic @live @history @counts --once")
    run("recount-history @topic @history")
    run("compact-history @history")
    assert_rows(
        run("show-history @history --output @out").drop("window_end_ms"),
        [(5, 2, 2, 1, 0)],
    )
    run("follow recent-activity @counts @chart --once")
    run("compact-job recent-activity @chart")
    chart_df = run("result recent-activity @chart --output @out")
    assert_rows(chart_df.drop("window_end_ms", "received_ms"), [(1, 5, 2, 2)])


def test_loaded_events_can_be_queried_and_replayed(run):
    run("load @csv @events")
    sql = "SELECT event_type, count(*) AS n FROM log GROUP BY event_type"
    totals_df = run("sql --view log --output @out @events", sql)
    assert_rows(totals_df, small_export.TYPE_TOTALS.items())
    run("replay @events @topic")
    live_df = run("live-brands @topic @job --once --output @out --brands msi")
    assert live_df.first()[:5] == (1, "msi", 1, 1, 0)
    run("watch-exports @csv @watcher @report --once")
    assert_rows(
        run("serve-report @report --output @out --brands msi"), [(1, "msi", 1, 1, 0)]
    )


def test_sql_runs_directly_on_csv_files(run):
    sql = "SELECT event_type, count(price) AS n FROM shop_events GROUP BY event_type"
    assert_rows(
        run("sql-csv --output @out @csv", sql), small_export.TYPE_TOTALS.items()
    )


def test_run_chain_handles_extract_with_multiline_fields(run, tmp_path):
    category_codes = {"view": "a\nb", "cart": 'c\r\n"d",\n', "purchase": "e"}
    rows = [
        event(0, event_type, category_code=code, brand="hp")
        for event_type, code in category_codes.items()
    ]
    write_rows(tmp_path / "log" / "day.parquet", "shop_events", rows)
    run("extract @log @listed")
    panels_df = run("run-chain @listed @stores --output @out --brands hp")
    assert_rows(panels_df, [("brand", "hp", 1, 1, 1), ("live", "all", 1, 1, 1)])
    assert run("validate @listed --output @out").first().data_lines == 3


def test_query_command_prints_results_and_rejects_unknown_names(run, shop_dir, capsys):
    run("query event_type_totals", shop_dir)
    assert "|purchase" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="brand_funnel"):
        run("query no_such_query", shop_dir)
