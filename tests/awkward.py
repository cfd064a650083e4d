"""Edge-case data for a small test warehouse. All rows, including corrupt ones, are synthetic.

Most rows fall in a few weekly slots so that the time series are long enough to trigger alerts. The
data covers timestamps on and around slot, day and run boundaries, extreme IDs, strings that differ
only in case or whitespace, and frequent nulls in every nullable column.
"""

from __future__ import annotations

import datetime as dt
import json
import random

from tests.tables import action, at, day, message

MICROSECOND = dt.timedelta(microseconds=1)
MINUTE = dt.timedelta(minutes=1)
HOUR = dt.timedelta(hours=1)
DAY = dt.timedelta(days=1)

USERS = [None, 0, -5, 2**63 - 1, -(2**63), 7, 7, 7, 7, *range(100, 112)]
ACTIONS = ["view"] * 5 + ["like"] * 4 + ["View", "view ", "", None]
EDGE_CASE_OS_VALUES = ["ios", "", "0", "unknown", "\uff49OS", "\U0001f4f1", None]
OS_VALUES = ["iOS"] * 4 + ["Android"] * 3 + EDGE_CASE_OS_VALUES
SOURCES = ["organic"] * 8 + ["Ads", "organic ", "", None]
OFFSETS = [
    0 * MICROSECOND,
    MICROSECOND,
    5 * MINUTE,
    10 * MINUTE - MICROSECOND,
    10 * MINUTE,
    15 * MINUTE - MICROSECOND,
]
DELAYS = [0 * MICROSECOND] * 8 + [
    MINUTE,
    HOUR,
    HOUR + MICROSECOND,
    9 * DAY,
    -MICROSECOND,
    -3 * HOUR,
]
BOUNDARIES = [
    "2024-03-10 02:30",
    "2024-11-03 01:30",
    "2024-12-04 11:00",
    "2024-12-23 00:00",
    "2024-12-26 00:00",
    "2025-01-01 00:00",
    "2025-01-02 00:00",
    "2025-01-03 00:00",
    "2025-01-03 11:00",
    "2025-01-03 13:00",
]


def _generate_timestamps(rng: random.Random) -> list[dt.datetime]:
    times = [
        at(boundary) + offset * MICROSECOND
        for boundary in BOUNDARIES
        for offset in (-1, 0, 0, 1)
    ]
    for week in range(15):
        friday = at("2024-09-27 19:00") + 7 * week * DAY
        for slot in (0, 1, 2, 4, 19, 20, 96):
            is_surge = (week, slot) in ((14, 0), (14, 1), (11, 19), (11, 20))
            num_rows = 70 if is_surge else rng.choice([0, 1, 2, 5, 6, 6, 7, 8])
            times += [
                friday + 15 * slot * MINUTE + rng.choice(OFFSETS)
                for _ in range(num_rows)
            ]
    return times + [
        at("2024-12-20") + rng.randrange(16 * 48) * 30 * MINUTE for _ in range(150)
    ]


def _generate_new_user_rows(rng: random.Random) -> tuple[list, list]:
    """Generate a few feed and message rows per new user, many at the end of their first week."""
    feed, messages = [], []
    offsets = [
        0 * MICROSECOND,
        0 * MICROSECOND,
        MICROSECOND,
        DAY,
        DAY + MICROSECOND,
        7 * DAY - MICROSECOND,
        7 * DAY,
    ]
    for user in range(1000, 1060):
        start = at("2024-12-10 12:00") + rng.randrange(18) * DAY
        for action_type in rng.choices(["view", "like", "share"], k=rng.randrange(5)):
            source = rng.choice(["ads", *SOURCES])
            feed.append(
                action(start + rng.choice(offsets), user, action_type, source=source)
            )
        for receiver in rng.sample([user - 1, user + 1, user + 2, None], k=2):
            messages.append(message(start + rng.choice(offsets), user, receiver))
    return feed, messages


def _stored_totals() -> list[tuple]:
    def make_daily_totals(date: str, age_likes: int = 2) -> list[tuple]:
        return [
            (day(date), "os", "iOS", 5, 2, 1, 1, 1, 1),
            (day(date), "gender", "male", 5, 2, 1, 1, 1, 1),
            (day(date), "age", "30", 5, age_likes, 1, 1, 1, 1),
        ]

    return [
        *make_daily_totals("2023-01-01"),
        *make_daily_totals("2024-09-17"),
        *make_daily_totals("2024-12-27") * 2,
        *make_daily_totals("2024-12-28", age_likes=3),
        *make_daily_totals("2024-12-29"),
        (day("2024-12-29"), "city", "", 9, 9, 9, 9, 9, 9),
        *make_daily_totals("2025-01-02")[:2],
    ]


def _job_runs() -> list[tuple]:
    runs = [
        ("dimension_load", at("2024-12-28 13:00"), "success"),
        ("dimension_load", at("2024-12-29 13:00"), "failed"),
        ("dimension_load", at("2024-12-30 13:00"), None),
        ("feed_report", at("2025-01-03 11:00"), "success"),
        ("slot_alert", at("2025-01-03 19:12"), "failed"),
    ]
    for friday in ("2024-12-13", "2024-12-27", "2025-01-03"):
        for time_of_day in (
            "19:00",
            "19:05",
            "19:10",
            "19:10",
            "19:25",
            "21:10",
            "23:55",
        ):
            runs.append(("slot_alert", at(f"{friday} {time_of_day}"), "success"))
    return [
        (n, job, time, 1, time, None, outcome)
        for n, (job, time, outcome) in enumerate(runs)
    ]


def generate_edge_case_tables(seed: int = 11) -> dict[str, list[tuple]]:
    """Generate edge-case rows for every table, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice
    feed, messages = _generate_new_user_rows(rng)
    for time in _generate_timestamps(rng):
        demographics = {
            "gender": choice([1, 1, 0, 2, None]),
            "age": choice([9, 10, 10, 0, -1, None]),
        }
        metadata = {
            "os": choice(OS_VALUES),
            "source": choice(SOURCES),
            "ingested": time + choice(DELAYS),
        }
        feed.append(
            action(time, choice(USERS), choice(ACTIONS), **demographics, **metadata)
        )
    for time in _generate_timestamps(rng):
        metadata = {"source": choice(SOURCES), "ingested": time + choice(DELAYS)}
        messages.append(message(time, choice(USERS), choice(USERS), **metadata))
    feed += rng.sample(feed, 30)
    feed.append(action("2025-01-14 00:00", 7, ingested="2024-12-31 00:00"))
    feed.append(action("2025-01-14 03:00", None, "like", ingested="2025-01-01 00:00"))
    feed.append(action("1969-12-31 23:59:59", 7, ingested="2025-01-04 00:00"))
    messages += rng.sample(messages, 30)

    lines = [
        "user_id\ttime\taction\tgender\tage\tos\tsource\r",
        "-007\t2025-01-01 23:59:59\t\t\\N\t30\tiOS \t\\N\r",
        *["1\t2025-01-02 00:00:00\tview\t1\t30\tiOS\tads"] * 2,
        "1\t2025-02-30 00:00:00\tview\t1\t30\tiOS\tads",
        "1\t2025-01-02 00:00:00\tview\t1\t2147483648\tiOS\tads",
        "",
        None,
    ]
    valid_json = json.dumps(
        {"time": "2025-01-02 10:00:00", "user_id": 1, "source": " ads"}
    )
    payloads = [
        valid_json,
        valid_json,
        valid_json + "x",
        valid_json.replace(": 1", ": 1.0"),
        "{}",
        f"[{valid_json}]",
        None,
    ]
    queue = [
        (n, at("2025-01-02") + n * DAY, payload) for n, payload in enumerate(payloads)
    ]
    return {
        "feed_actions": feed,
        "message_actions": messages,
        "feed_export_lines": [
            (n, f"{n % 2}.tsv", line) for n, line in enumerate(lines)
        ],
        "message_queue": queue + queue[1:4],
        "dimension_totals": _stored_totals(),
        "job_runs": _job_runs(),
        "incident_labels": [
            (1, at("2025-01-03 19:07:30"), at("2025-01-03 19:22:30"), "surge", None),
            (2, at("2025-01-03 19:00"), at("2025-01-03 19:10"), None, None),
            (3, at("2024-12-13 23:00"), None, "outage", "never closed"),
            (4, at("2024-12-21"), at("2024-12-20"), "outage", "ends before it starts"),
            (5, at("2024-10-30"), at("2024-12-01"), "outage", "spans three months"),
        ],
    }
