"""Tests that each CLI command runs its job with the given arguments."""

import re
import shlex

import pytest

from tests.tables import action, list_data_files, write_table
from tidegauge import Warehouse, cli

# Maps each command line to the subdirectory of ``out`` where it must write data.
CLI_CASES = {
    "daily-load {source} --target {out} --as-of '2024-12-28 13:00'": "event_date=2024-12-27",
    "backfill {source} --target {out} --first 2025-01-01": "event_date=2025-01-03",
    "recover {source} --target {out} --first 2024-12-27 --last 2024-12-28": "event_date=2024-12-28",
    "load-arrivals {source} --target {out} --until 2024-10-01": "event_date=2024-09-27",
    "feed-report {source} --output {out} --as-of 2024-12-28T11:00": "outbox/topic=feed_report",
    "app-report {source} --output {out} --as-of 2024-12-28T11:00": "charts/app_report",
    "alert-check {source} --output {out} --as-of 2025-01-03T19:25 --min-diff 1": "outbox",
    "export-series {source} --output {out}": "series=feed_share",
    "copy-by-day {source} --target {out}": "message_actions.parquet",
    "ingest-exports --files {tmp}/files --target {out}": "actions/event_date=2025-01-01",
    "merge-feed --delivery {tmp}/inbox/feed_actions --target {out}": "event_date=2025-01-01",
    "first-seen {source} --target {out} --since 2025-01-01": "",
    "sketch-users --source catalog:global_temp --target {out} --day 2025-01-03": "",
    "stream --job new-users --inbox {tmp}/inbox --output {out} --batch-bytes 9 --complete": "",
    "replay --job new-users {source} --output {out} --deliveries 1": "result",
    "replay --job alert-outbox {source} --output {tmp}/job --outbox {out} --deliveries 1 "
    "--min-diff 1 --inner-factor 2 --dashboard-url https://example.com": "outbox/topic=live_alert",
    "query --name sticky_factor {source} --as-of 2024-12-01 --output {out}": "",
}


def test_cli_cases_cover_all_commands():
    assert len({line.split()[0] for line in CLI_CASES}) == len(cli.COMMANDS)


@pytest.mark.parametrize("line", CLI_CASES, ids=lambda line: line.split()[0])
def test_command_writes_output(spark, awkward, tmp_path, line):
    write_table(
        tmp_path / "inbox/feed_actions/1.parquet",
        "feed_actions",
        [action("2025-01-01")],
    )
    Warehouse.in_folder(spark, awkward).feed.createOrReplaceGlobalTempView(
        "feed_actions"
    )
    (tmp_path / "files").mkdir()
    (tmp_path / "files/a.tsv").write_text(
        "5\t2025-01-01 10:00:00\tview\t1\t30\tiOS\tads"
    )

    command = line.format(
        source=f"--source {awkward}", out=tmp_path / "out", tmp=tmp_path
    )
    args = cli.build_parser().parse_args(shlex.split(command))
    args.run(spark, args)

    assert list_data_files(tmp_path / "out" / CLI_CASES[line])


@pytest.mark.parametrize(
    "as_of", [[], ["--as-of", "tomorrow"], ["--as-of", "2025-01-03T11:00Z"]]
)
def test_job_requires_naive_as_of_timestamp(capsys, as_of):
    with pytest.raises(SystemExit):
        cli.main(["feed-report", "--source", "in", "--output", "out", *as_of])
    assert "--as-of" in capsys.readouterr().err.splitlines()[-1]


@pytest.mark.parametrize(
    "line, complaint",
    [
        (
            "stream --job slot-metrics --inbox in --output {out} --batch-bytes 9",
            "no --batch-bytes",
        ),
        (
            "stream --job slot-alerts --inbox in --output {out} --batch-bytes 9",
            "no --batch-bytes",
        ),
        (
            "stream --job new-users --inbox in --output {out} --min-diff 1",
            "takes no rule",
        ),
        ("query --name sticky_factor --source in", "needs --as-of"),
    ],
)
def test_rejects_invalid_option_combinations(spark, tmp_path, line, complaint):
    args = cli.build_parser().parse_args(line.format(out=tmp_path).split())
    with pytest.raises(SystemExit, match=complaint):
        args.run(spark, args)


def test_query_prints_earliest_rows_in_order(spark, awkward, capsys):
    argv = ["query", "--name", "daily_app_share", "--source", awkward]
    args = cli.build_parser().parse_args(argv)
    args.run(spark, args)
    dates = re.findall(r"\d{4}-\d\d-\d\d", capsys.readouterr().out)
    assert len(dates) == 20 and dates == sorted(dates)
