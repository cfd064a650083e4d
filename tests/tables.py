"""Helpers for building small input tables in tests."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tidegauge.sources.schemas import TABLE_SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

day = dt.date.fromisoformat


def at(time: str | dt.datetime) -> dt.datetime:
    return dt.datetime.fromisoformat(time) if isinstance(time, str) else time


def action(
    time,
    user=1,
    kind="view",
    *,
    gender=1,
    age=30,
    os="iOS",
    source="ads",
    ingested=None,
):
    """Build a ``feed_actions`` row. Ingestion time defaults to the event time."""
    return (user, at(time), kind, gender, age, os, source, at(ingested or time))


def message(time, sender=1, receiver=2, *, source="organic", ingested=None):
    """Build a ``message_actions`` row. Ingestion time defaults to the event time."""
    return (sender, receiver, at(time), source, at(ingested or time))


def write_table(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the table's declared schema."""
    schema = pa.schema(
        [
            (column, ARROW_TYPES[dtype])
            for column, dtype in TABLE_SCHEMAS[table_name].items()
        ]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write_tables(warehouse_dir: Path, **tables: list[tuple]) -> str:
    """Write every warehouse table (empty if omitted) and return the warehouse directory."""
    assert set(tables) <= set(TABLE_SCHEMAS)
    for name in TABLE_SCHEMAS:
        write_table(warehouse_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(warehouse_dir)


def list_data_files(directory: Path | str) -> set[Path]:
    """List data files recursively. Spark never reuses file names, so rewrites are detectable."""
    return set(Path(directory).rglob("part-*"))
