"""Test queries on small datasets against manually calculated results."""

import math
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pytest

from tests.compare import assert_same_rows
from tests.tables import action, at, day, message, write_tables
from tidegauge.functions.timeparts import WEEK
from tidegauge.plans import all_plans

JAN_1, JAN_2, JAN_3, JAN_8 = (day(f"2025-01-0{n}") for n in (1, 2, 3, 8))
DEC_23, DEC_30, JAN_6, JAN_13 = (day("2024-12-23") + n * WEEK for n in range(4))


class Example(NamedTuple):
    tables: dict
    expected: list
    where: str = "true"


def friday(time_of_day: str, weeks_back: int = 0):
    return at(f"2025-01-03 {time_of_day}") - weeks_back * WEEK


def feed(*rows) -> dict:
    return {"feed_actions": list(rows)}


def totals(date, *dimensions, views=1) -> list[tuple]:
    return [(date, dimension, "x", views, 0, 0, 0, 0, 0) for dimension in dimensions]


# One user's views in four slots on six baseline Fridays and the current one. Over all seven, the
# 19:15 slot has quartiles 4 and 6 and median 4, so 10 views fall between its upper fences, 9 and 12.
BASELINE_VIEWS = {
    "19:00": [4] * 6,
    "19:15": [4, 4, 4, 4, 6, 6],
    "19:30": [4] * 6,
    "19:45": [4] * 6,
}
FRIDAY_TABLES = {
    "feed_actions": [
        *(
            action(friday(time_of_day, weeks_back))
            for time_of_day, weekly_views in BASELINE_VIEWS.items()
            for weeks_back, views in enumerate(weekly_views, 1)
            for _ in range(views)
        ),
        *[action(friday("19:00"))] * 3,
        *[action(friday("19:05"), os="Web", ingested=friday("19:12"))] * 6,
        *[action(friday("19:15"))] * 10,
        *[action(friday("19:30"))] * 5,
        *[action(friday("19:45"))] * 2,
    ],
    "job_runs": [
        (1, "slot_alert", friday("19:10"), 1, friday("19:10"), None, "success"),
        (2, "slot_alert", friday("19:10"), 2, friday("19:13"), None, "success"),
        (3, "slot_alert", friday("19:25"), 1, friday("19:25"), None, "failed"),
        (4, "feed_report", friday("19:25"), 1, friday("19:25"), None, "success"),
    ],
    "incident_labels": [
        (1, friday("19:07:30"), friday("19:22:30"), None, None),
        (2, friday("19:00"), friday("19:10"), None, None),
        (3, friday("19:00"), None, None, None),
    ],
}

EXAMPLES = {
    "alert_episodes": Example(
        FRIDAY_TABLES,
        [
            ("views count", friday("19:00"), friday("19:15"), 2, 1),
            ("views count", friday("19:45"), friday("19:45"), 1, 1),
        ],
    ),
    "alert_threshold_sweep": Example(
        FRIDAY_TABLES,
        [
            ("views count", 2.0, 0.25, 4, 1),
            ("views count", 2.0, 0.5, 3, 1),
            ("views count", 2.0, 1.0, 2, 1),
            ("views count", 3.0, 0.25, 3, 1),
            ("views count", 3.0, 0.5, 2, 1),
            ("views count", 3.0, 1.0, 1, 1),
        ],
        "factor >= 2 AND alerts > 0",
    ),
    "alert_run_replay": Example(
        FRIDAY_TABLES,
        [
            (1, "views count", friday("19:00"), 3.0, 4.0, "none"),
            (2, "views count", friday("19:00"), 9.0, 4.0, "probable"),
        ],
        "name = 'views count'",
    ),
    "alert_segment_drilldown": Example(
        FRIDAY_TABLES,
        [
            ("os", "Web", 6, 0.0, 6.0, 1.2, 1),
            ("os", "iOS", 3, 4.0, -1.0, -0.2, 2),
            ("gender", "male", 9, 4.0, 5.0, 1.0, 1),
            ("age", "30", 9, 4.0, 5.0, 1.0, 1),
            ("source", "ads", 9, 4.0, 5.0, 1.0, 1),
        ],
    ),
    "segment_slot_alerts": Example(
        FRIDAY_TABLES,
        [
            ("os", "iOS", "views count", friday("19:15"), 10.0, 4.0, "possible"),
            ("os", "iOS", "views count", friday("19:45"), 2.0, 4.0, "probable"),
            ("source", "ads", "views count", friday("19:00"), 9.0, 4.0, "probable"),
            ("source", "ads", "views count", friday("19:15"), 10.0, 4.0, "possible"),
            ("source", "ads", "views count", friday("19:45"), 2.0, 4.0, "probable"),
        ],
    ),
    "slot_pace_check": Example(
        feed(
            *(
                action(friday(time, weeks))
                for time in ("19:09", "19:10")
                for weeks in range(1, 7)
            ),
            *[action(friday("19:01"))] * 2,
        ),
        [("views count", friday("19:00"), 2.0, 1.0, 1.0, 1.0, 1.0, "probable")],
        "severity <> 'none'",
    ),
    "silent_slot_gaps": Example(
        feed(
            *(
                action(f"2025-01-{t}", None)
                for t in ("01 23:29:59", "02 00:15", "02 00:30")
            )
        )
        | {"message_actions": [message("2025-01-01 23:50")]},
        [("feed", at("2025-01-01 23:30"), at("2025-01-02 00:15"), 3)],
    ),
    "cohort_retention": Example(
        feed(
            action("2024-12-29", 1, source=None),
            action("2024-12-29", 1),
            action("2024-12-23", 2),
        )
        | {
            "message_actions": [
                message("2025-01-06", 1, 3),
                message("2024-12-30", 4, source=None),
            ]
        },
        [
            (DEC_23, "ads", 0, 2, 2, 1.0),
            (DEC_23, "ads", 2, 2, 1, 0.5),
            (DEC_30, None, 0, 1, 1, 1.0),
        ],
    ),
    "weekly_audience_flow": Example(
        feed(action("2024-12-29", 1), action("2024-12-23", 2), action("2025-01-13", 2))
        | {"message_actions": [message("2024-12-30", 1), message("2025-01-06", None)]},
        [
            (DEC_23, 2, 2, 0, 0, 0),
            (DEC_30, 1, 0, 1, 0, 1),
            (JAN_6, 0, 0, 0, 0, 1),
            (JAN_13, 1, 0, 0, 1, 0),
        ],
    ),
    "active_days_histogram": Example(
        feed(
            *(action("2025-01-01", user) for user in (1, 1, 2, 3)),
            action("2025-01-05", 2),
        )
        | {"message_actions": [message("2025-01-31", 3), message("2025-02-01", 3)]},
        [
            (JAN_1, "feed", 1, 1, 1.0),
            (JAN_1, "feed", 2, 1, 0.5),
            (JAN_1, "both", 2, 1, 1.0),
            (day("2025-02-01"), "message", 1, 1, 1.0),
        ],
    ),
    # User 1 completes all steps at the same time, user 2 likes too early and user 3 views too late.
    # For users 4 and 5, the qualifying like or message is neither the first nor the last of its day.
    "new_user_activation": Example(
        feed(
            *(action("2025-01-01 10:00", user) for user in (1, 2, 4, 5)),
            action("2025-01-01 10:00", 1, "like"),
            action("2025-01-01 09:00", 2, "like"),
            action("2025-01-01 10:00", 3, "share"),
            action("2025-01-08 10:00", 3),
            *(
                action(f"2025-01-01 {hour}:00", 4, "like")
                for hour in ("09", "11", "13")
            ),
            action("2025-01-08 08:00", 5, "like"),
        )
        | {
            "message_actions": [
                message("2025-01-01 10:00", 1, None),
                message("2025-01-01 12:00", 2),
                message("2025-01-01 12:00", 4),
                *(message(f"2025-01-08 {hour}:00", 5) for hour in ("07", "09", "10")),
            ]
        },
        [(JAN_1, 5, 4, 3, 3)],
    ),
    "rolling_active_users": Example(
        feed(
            *(action(f"2025-01-{n:02d}", n) for n in (1, 7, 8, 31)),
            action("2025-01-08", 7),
            action("2025-01-09", None),
        ),
        [
            (JAN_1, 1, 1, 1, 1.0),
            (day("2025-01-07"), 1, 2, 2, 0.5),
            (JAN_8, 2, 2, 3, 2 / 3),
            (day("2025-01-31"), 1, 1, 3, 1 / 3),
        ],
    ),
    "period_to_date_users": Example(
        feed(action("2024-11-30", 1), action("2024-12-25", 1), action("2024-12-31", 2)),
        [
            ("week", day("2024-12-25"), 3, 1, 0, math.inf),
            ("month", day("2024-12-25"), 25, 1, 0, math.inf),
            ("week", day("2024-12-31"), 2, 1, 0, math.inf),
            ("month", day("2024-12-31"), 31, 2, 1, 1.0),
        ],
        "month(date) = 12",
    ),
    "segment_cube": Example(
        feed(
            *[action("2025-01-05", 1)] * 2,
            action("2025-01-06", 1, "like", os=None, gender=None),
            action("2025-01-07", None, "share", os="ios"),
        ),
        [
            (JAN_1, "", None, None, None, None, 1, 2, 1, 0.5),
            (JAN_1, "os,gender", "iOS", "male", None, None, 1, 2, 0, 0.0),
            (JAN_1, "os,gender", None, "female", None, None, 1, 0, 1, math.inf),
            (JAN_1, "os,gender", "ios", "male", None, None, 0, 0, 0, None),
        ],
        "grouped_by IN ('', 'os,gender')",
    ),
    "feed_metric_changes": Example(
        feed(
            action("2025-01-01"),
            action("2025-01-02", kind="like"),
            *[action("2025-01-08")] * 3,
        ),
        [
            (JAN_1, "views", 1.0, None, None),
            (JAN_2, "views", 0.0, -1.0, None),
            (JAN_8, "views", 3.0, None, 2.0),
            (JAN_1, "likes", 0.0, None, None),
            (JAN_2, "likes", 1.0, math.inf, None),
            (JAN_8, "likes", 0.0, None, None),
            (JAN_1, "ctr", 0.0, None, None),
            (JAN_2, "ctr", math.inf, None, None),
            (JAN_8, "ctr", 0.0, None, None),
        ],
        "name <> 'dau'",
    ),
    "user_ctr_quartiles": Example(
        feed(
            *(action("2025-01-01", user) for user in (1, 2, 2, 3, None)),
            *(action("2025-01-01", user, "like") for user in (2, 3, 3, 4)),
        ),
        [(JAN_1, 3, 0.75, 2.5 / 3, 0.25, 0.5, 1.25)],
    ),
    "heavy_user_outliers": Example(
        feed(
            *(
                action("2025-01-01", user)
                for user in (1, 2, 3, 3, 4, 4, 5, 5, 5, 5, 5, None)
            ),
            *(action("2025-01-02", user) for user in (1, 2, 3)),
        ),
        [("feed", JAN_1, 5, 5, 2.0, 5.0, 5 / 11)],
    ),
    "daily_visit_metrics": Example(
        feed(
            action("2025-01-01 23:45"),
            action("2025-01-02 00:45:01"),
            action("2025-01-01", 2, "like"),
        )
        | {"message_actions": [message("2025-01-02 00:15")]},
        [(JAN_1, 2, 900.0, 0.5, 0.5, 0.5), (JAN_2, 1, 0.0, 1.0, 0.0, 0.0)],
    ),
    "message_pair_totals": Example(
        {
            "message_actions": [
                *[message("2025-01-01", 2, 1)] * 2,
                *(message("2025-01-03", 1, receiver) for receiver in (2, 1, None, 0)),
            ]
        },
        [
            (1, 2, 1, 2, True, 2, at("2025-01-01"), at("2025-01-03")),
            (0, 1, 0, 1, False, 1, at("2025-01-03"), at("2025-01-03")),
        ],
    ),
    "messages_by_sender_profile": Example(
        feed(action("2025-01-02 23:00"), action("2025-01-05", os=None))
        | {"message_actions": [message(f"2025-01-0{n}") for n in (1, 2, 3, 3, 8)]},
        [
            (JAN_1, "os", "unknown", 1, 1),
            (JAN_2, "os", "iOS", 1, 1),
            (JAN_3, "os", "iOS", 1, 2),
            (JAN_8, "os", "0", 1, 1),
        ],
        "dimension = 'os'",
    ),
    "user_attribute_history": Example(
        feed(
            action("2025-01-01 09:00", os="Web"),
            action("2025-01-01 10:00", age=None),
            action("2025-01-02", age=None),
            action("2025-01-03", age=None),
            action("2025-01-03", os="Android"),
            action("2025-01-08", age=None),
        ),
        [
            (1, JAN_1, JAN_3, 1, None, "iOS"),
            (1, JAN_3, JAN_8, 1, 30, "Android"),
            (1, JAN_8, None, 1, None, "iOS"),
        ],
    ),
    "source_quality_profile": Example(
        feed(
            action(
                "2025-01-01 10:00", None, "View", gender=2, ingested="2025-01-01 11:00"
            ),
            action(
                "2025-01-01 10:00",
                None,
                "View",
                gender=2,
                ingested="2025-01-01 11:00:01",
            ),
            action(
                "2025-01-01 10:00", os=None, source="ads ", ingested="2025-01-01 09:59"
            ),
        )
        | {"message_actions": [message("2025-01-01", 1, None, source=None)]},
        [
            ("feed", JAN_1, 3, 1, 2, 1, 1, 1, 2, 2, 1, 0),
            ("message", JAN_1, 1, 0, 0, 1, 0, 0, 0, 0, 0, 1),
        ],
    ),
    "dimension_totals_audit": Example(
        feed(
            action("2025-01-04"),
            action("2025-01-04", kind="like"),
            action("2025-01-05"),
        )
        | {
            "dimension_totals": totals(JAN_1, "os", "gender", "age")
            + totals(JAN_2, "os", "os", "gender")
            + totals(JAN_3, "os", "gender")
            + totals(JAN_3, "age", views=2)
            + totals(JAN_8, "gender", "age", views=0)
        },
        [
            (JAN_1, 3, "ok", 1, 0, 0, 0),
            (JAN_2, 3, "repeated", 2, 0, 0, 0),
            (JAN_3, 3, "unbalanced", 1, 0, 0, 0),
            (day("2025-01-04"), 0, "missing", 0, 0, 1, 1),
            (JAN_8, 2, "unbalanced", 0, 0, 0, 0),
        ],
        "year(event_date) = 2025",
    ),
    "feed_report_restatement": Example(
        feed(
            action("2025-01-01", 1, ingested="2025-01-02 10:59:59"),
            action("2025-01-01", 1, "like", ingested="2025-01-02 11:00"),
            action("2025-01-01", 2, "share", ingested="2025-01-04"),
        ),
        [(JAN_1, 1, 1, 0, 2, 1, 1, 2, at("2025-01-04"))],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the examples concurrently, since one small query leaves most cores idle."""

    def run_example(name: str, data_dir: str) -> list:
        return (
            all_plans()[name](spark.newSession(), data_dir)
            .filter(EXAMPLES[name].where)
            .collect()
        )

    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            name: pool.submit(
                run_example, name, write_tables(tmp_path_factory.mktemp(name), **tables)
            )
            for name, (tables, _, _) in EXAMPLES.items()
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name].expected)
