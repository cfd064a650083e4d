"""Durable markers that track completed units of work."""

from __future__ import annotations

from urllib.parse import quote, unquote

from pyspark.sql import SparkSession

from tidegauge.sinks.files import Folder

MARKER_PREFIX = "done-"


class MarkerStore:
    """An append-only set of keys, each stored as an empty marker file."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def __contains__(self, key: str) -> bool:
        return self._folder.has(_marker_file_name(key))

    def entries(self) -> set[str]:
        """Return all recorded keys."""
        return {
            unquote(name.removeprefix(MARKER_PREFIX)) for name in self._folder.names()
        }

    def record(self, key: str) -> None:
        """Write a marker for ``key`` if none exists."""
        if key not in self:
            self._folder.write_text(_marker_file_name(key), "")


def _marker_file_name(key: str) -> str:
    return MARKER_PREFIX + quote(key, safe="")
