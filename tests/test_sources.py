"""Tests for schema validation and the parsers for raw exports and queue records."""

import pytest
from pyspark.sql.functions import col, lit, to_date

from tests.compare import assert_same_rows
from tests.tables import action, at, day, message
from tidegauge import Warehouse
from tidegauge.sources.exports import parse_export_lines, read_export_lines
from tidegauge.sources.filters import filter_by_weekly_slot, filter_by_dates
from tidegauge.sources.queue import parse_queue_records
from tidegauge.sources.schemas import SchemaError
from tidegauge.sources.warehouse import build_activity_log


def test_schema_error_lists_all_missing_and_mistyped_columns(spark, warehouse):
    invalid_df = (
        warehouse().feed.drop("os").withColumn("age", col("age").cast("string"))
    )
    with pytest.raises(
        SchemaError, match="feed_actions: age is string, not int; os is missing"
    ):
        Warehouse(spark, lambda name: invalid_df).table("feed_actions")


def test_reads_catalog_table_and_ignores_extra_columns(spark, warehouse):
    row = action("2025-01-01")
    extra_column_df = warehouse(feed_actions=[row]).feed.withColumn("city", lit("Oslo"))
    extra_column_df.createOrReplaceGlobalTempView("feed_actions")
    assert_same_rows(Warehouse.in_catalog(spark, "global_temp").feed, [row])


def test_date_filter_keeps_both_sources_when_only_one_is_partitioned(warehouse):
    date = "2025-01-01"
    sources = warehouse(feed_actions=[action(date)], message_actions=[message(date)])
    feed_df = sources.feed.withColumn("event_date", to_date("time"))
    assert (
        filter_by_dates(
            build_activity_log(feed_df, sources.messages), [day(date)]
        ).count()
        == 2
    )


def test_weekly_slot_filter_covers_full_history(warehouse):
    inside = [
        "2015-01-02 19:14:59",
        "2024-07-05 19:00",
        "2024-07-12 19:14",
        "2025-01-03 19:09",
    ]
    outside = [
        "2015-01-02 19:15",
        "2015-01-01 19:05",
        "2024-12-27 18:59:59",
        "2025-01-03 19:10",
    ]
    feed_df = warehouse(feed_actions=[action(time) for time in inside + outside]).feed
    filtered_df = filter_by_weekly_slot(feed_df, at("2025-01-03 19:10")).select("time")
    assert_same_rows(filtered_df, [(at(time),) for time in inside])


def test_export_parser_assigns_first_matching_status(warehouse):
    # Synthetic lines, deliberately corrupted for this test.
    valid_line = "5\t2025-01-01 10:00:00\tview\t1\t30\tiOS\tads"
    cases = [
        (valid_line, "ok"),
        (valid_line + "\r", "ok"),
        (valid_line + "\t", "bad_shape"),
        (valid_line.replace("\t", ","), "bad_shape"),
        (None, "bad_shape"),
        ("user_id\ttime\taction\tgender\tage\tos\tsource", "header"),
        ("USER_ID\ttime\taction\tgender\tage\tos\tsource", "bad_time"),
        ("x\t\\N\tview\t1\t30\tiOS\tads", "bad_time"),
        (valid_line.replace("5\t", '"5"\t'), "bad_number"),
        (valid_line.replace("5\t", f"{2**63}\t"), "bad_number"),
        (valid_line.replace("\t30", "\t"), "bad_number"),
    ]
    sources = warehouse(
        feed_export_lines=[(n, "a", line) for n, (line, _) in enumerate(cases)]
    )
    parsed_df = parse_export_lines(sources.table("feed_export_lines"))
    assert_same_rows(parsed_df.select("line", "status"), cases)
    assert_same_rows(parsed_df.select("source").dropna(), [("ads",)] * 2)


def test_export_fields_are_neither_trimmed_nor_unescaped(warehouse):
    # Synthetic line with extra whitespace, quotes and escape sequences.
    line = '\\N\t2025-01-01 10:00:00\t\t-0\t\\N\t "iOS"\t\\\\N\r\r'
    lines_df = warehouse(feed_export_lines=[(1, "a", line)]).table("feed_export_lines")
    fields_df = parse_export_lines(lines_df).drop(*lines_df.columns)
    expected = ("ok", None, at("2025-01-01 10:00"), "", 0, None, ' "iOS"', "\\\\N\r")
    assert_same_rows(fields_df, [expected])


def test_line_numbers_are_independent_of_input_splits(spark, tmp_path):
    files = {"a.tsv": [f"row {n}\r" for n in range(300)], "b.tsv": ["", "x\ry", "last"]}
    for name, lines in files.items():
        (tmp_path / name).write_bytes("\n".join(lines).encode())
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    paths = {f"file:{tmp_path / name}": lines for name, lines in files.items()}
    expected = [
        (n, path, line)
        for path, rows in paths.items()
        for n, line in enumerate(rows, 1)
    ]
    for session in (spark, small_split_session):
        assert_same_rows(read_export_lines(session, str(tmp_path)), expected)


def test_queue_parser_assigns_first_matching_status(warehouse):
    # Synthetic payloads, deliberately corrupted for this test.
    def make_payload(fields: str) -> str:
        return '{"time": "2025-01-01 10:00:00", ' + fields + "}"

    cases = [
        (make_payload('"user_id": 7'), "ok", 7),
        (
            " \n" + make_payload('"user_id": -9223372036854775808') + "\t",
            "ok",
            -(2**63),
        ),
        (make_payload('"user_id": null, "source": null'), "ok", None),
        (
            make_payload('"User_Id": "x", "more": {"user_id": 1, "user_id": 2}'),
            "ok",
            None,
        ),
        (make_payload('"user_id": 7, "user_id": 7'), "ok", 7),
        (make_payload('"user_id": "7"'), "bad_field", None),
        (make_payload('"user_id": 7.0'), "bad_field", None),
        (make_payload('"user_id": 7e0'), "bad_field", None),
        (make_payload('"user_id": true'), "bad_field", None),
        (
            make_payload('"user_id": 7, "reciever_id": 9223372036854775808'),
            "bad_field",
            None,
        ),
        (make_payload('"source": 5'), "bad_field", None),
        (make_payload('"source": {"a": 1, "a": 2}'), "bad_field", None),
        ('{"time": 1735725600, "user_id": "x"}', "bad_time", None),
        ("{}", "bad_time", None),
        (make_payload('"user_id": 7') + " x", "malformed", None),
        (make_payload('"user_id": 7') + "{}", "malformed", None),
        (make_payload('"user_id": 7') + ",{}", "malformed", None),
        (make_payload('"user_id": 7') + "]", "malformed", None),
        (make_payload('"user_id": 7')[:-1], "malformed", None),
        (make_payload("'user_id': 7"), "malformed", None),
        (make_payload('"user_id": 07'), "malformed", None),
        (make_payload('"more": NaN'), "malformed", None),
        ("[{}]", "malformed", None),
        ("[]", "malformed", None),
        ("null", "malformed", None),
        ('""', "malformed", None),
        ("", "malformed", None),
        (None, "malformed", None),
    ]
    records = [(n, at("2025-01-01"), case[0]) for n, case in enumerate(cases)]
    parsed_df = parse_queue_records(
        warehouse(message_queue=records).table("message_queue")
    )
    assert_same_rows(parsed_df.select("payload", "status", "user_id"), cases)
