"""Strict string parsers that return null for malformed input Spark's casts would accept."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when

TIME_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)
INTEGER_PATTERN = r"\A-?[0-9]+\z"
EARLIEST_YEAR = "1970"


def parse_strict_timestamp(text: Column) -> Column:
    """Parse a valid timestamp from 1970 onward in the exact format ``yyyy-MM-dd HH:mm:ss``."""
    is_well_formed = text.rlike(TIME_PATTERN) & (text >= EARLIEST_YEAR)
    return when(is_well_formed, text.try_cast("timestamp_ntz"))


def parse_strict_integer(text: Column, dtype: str) -> Column:
    """Parse ASCII digits with an optional minus sign as ``dtype``, returning null on overflow."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast(dtype))
