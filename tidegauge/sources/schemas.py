"""Input table schemas and schema validation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

Schema = Mapping[str, str]

# The partition column of date-partitioned tables.
DAY_PARTITION = "event_date"

# Optional pruning columns for activity tables. Scans can use Parquet statistics to skip data on
# these columns, but not on timestamp_ntz columns.
SLOT_HINT = "slot_of_day"
ARRIVAL_HINT = "arrival_second"
PRUNING_FIELDS: Schema = {
    SLOT_HINT: "int",
    ARRIVAL_HINT: "bigint",
    DAY_PARTITION: "date",
}

FEED_FIELDS: Schema = {
    "user_id": "bigint",
    "time": "timestamp_ntz",
    "action": "string",
    "gender": "int",
    "age": "int",
    "os": "string",
    "source": "string",
}
FEED_ACTIONS_SCHEMA: Schema = {**FEED_FIELDS, "ingested_at": "timestamp_ntz"}

# "reciever_id" is how the app spells it.
MESSAGE_FIELDS: Schema = {
    "user_id": "bigint",
    "reciever_id": "bigint",
    "time": "timestamp_ntz",
    "source": "string",
}
MESSAGE_ACTIONS_SCHEMA: Schema = {**MESSAGE_FIELDS, "ingested_at": "timestamp_ntz"}

FEED_EXPORT_LINES_SCHEMA: Schema = {
    "line_id": "bigint",
    "file_name": "string",
    "line": "string",
}

MESSAGE_QUEUE_SCHEMA: Schema = {
    "record_id": "bigint",
    "queued_at": "timestamp_ntz",
    "payload": "string",
}

DIMENSION_TOTALS_SCHEMA: Schema = {
    "event_date": "date",
    "dimension": "string",
    "dimension_value": "string",
    "views": "bigint",
    "likes": "bigint",
    "messages_received": "bigint",
    "messages_sent": "bigint",
    "users_received": "bigint",
    "users_sent": "bigint",
}

JOB_RUNS_SCHEMA: Schema = {
    "run_id": "bigint",
    "job": "string",
    "scheduled_at": "timestamp_ntz",
    "attempt": "int",
    "started_at": "timestamp_ntz",
    "ended_at": "timestamp_ntz",
    "outcome": "string",
}

INCIDENT_LABELS_SCHEMA: Schema = {
    "incident_id": "bigint",
    "started_at": "timestamp_ntz",
    "ended_at": "timestamp_ntz",
    "kind": "string",
    "note": "string",
}

TABLE_SCHEMAS: Mapping[str, Schema] = {
    "feed_actions": FEED_ACTIONS_SCHEMA,
    "message_actions": MESSAGE_ACTIONS_SCHEMA,
    "companion_actions": FEED_ACTIONS_SCHEMA,
    "feed_export_lines": FEED_EXPORT_LINES_SCHEMA,
    "message_queue": MESSAGE_QUEUE_SCHEMA,
    "dimension_totals": DIMENSION_TOTALS_SCHEMA,
    "job_runs": JOB_RUNS_SCHEMA,
    "incident_labels": INCIDENT_LABELS_SCHEMA,
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from a table or has the wrong type."""


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def get_schema(df: DataFrame) -> Schema:
    """Return a mapping of the DataFrame's column names to their types."""
    return dict(df.dtypes)


def validate_schema(df: DataFrame, schema: Schema, table_name: str) -> None:
    """Raise a :class:`SchemaError` listing any missing columns and type mismatches.

    Extra columns are allowed. Reading with an explicit schema is no substitute for this check:
    Spark would fill a missing column with nulls and the metrics would silently drop to zero.
    """
    actual_schema = get_schema(df)
    errors = [
        (
            f"{name} is {actual_schema[name]}, not {dtype}"
            if name in actual_schema
            else f"{name} is missing"
        )
        for name, dtype in schema.items()
        if actual_schema.get(name) != dtype
    ]
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
