"""Read and parse tab-separated exports of feed actions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_replace,
    row_number,
    size,
    split,
    when,
)

from tidegauge.functions.parsing import parse_strict_integer, parse_strict_timestamp
from tidegauge.sources.schemas import FEED_FIELDS

OK, HEADER = "ok", "header"
BAD_SHAPE = "bad_shape"
BAD_TIME = "bad_time"
BAD_NUMBER = "bad_number"

NULL_MARKER = r"\N"
NUMERIC_FIELDS = ("user_id", "gender", "age")


def read_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of text files, adding each line's 1-based number in its file as ``line_id``.

    ``file_name`` is the file's full path. Large files are read in parallel splits. A line's number
    is its position in its split plus the line count of the file's earlier splits, so it does not
    depend on split boundaries.
    """
    lines_df = spark.read.text(folder, lineSep="\n").select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split"),
        col("value").alias("line"),
    )
    split_keys = ["file_name", "split"]
    cumulative_count = F.sum("count").over(
        Window.partitionBy("file_name").orderBy("split")
    )
    line_counts_df = lines_df.groupBy(*split_keys).count()
    offsets_df = line_counts_df.select(
        *split_keys, (cumulative_count - col("count")).alias("offset")
    )
    return (
        lines_df.withColumn("order", monotonically_increasing_id())
        .withColumn(
            "place", row_number().over(Window.partitionBy(*split_keys).orderBy("order"))
        )
        .join(offsets_df, split_keys)
        .select((col("offset") + col("place")).alias("line_id"), "file_name", "line")
    )


def parse_export_lines(lines_df: DataFrame) -> DataFrame:
    """Add a ``status`` to each line, and the seven typed feed fields where it is ``'ok'``.

    One trailing carriage return is dropped; nothing else is trimmed, unquoted or unescaped.
    """
    fields = col("fields")
    raw_columns = {
        name: nullif(get(fields, index), lit(NULL_MARKER))
        for index, name in enumerate(FEED_FIELDS)
    }
    typed_columns: dict[str, Column] = {
        **raw_columns,
        "time": parse_strict_timestamp(raw_columns["time"]),
        **{
            name: parse_strict_integer(raw_columns[name], FEED_FIELDS[name])
            for name in NUMERIC_FIELDS
        },
    }
    has_invalid_number = greatest(
        *(raw_columns[name].isNotNull() & isnull(name) for name in NUMERIC_FIELDS)
    )
    status = (
        when(fields.isNull() | (size(fields) != len(FEED_FIELDS)), BAD_SHAPE)
        .when(fields == lit(list(FEED_FIELDS)), HEADER)
        .when(isnull("time"), BAD_TIME)
        .when(has_invalid_number, BAD_NUMBER)
        .otherwise(OK)
    )
    return (
        lines_df.withColumn("fields", split(regexp_replace("line", r"\r\z", ""), "\t"))
        .withColumns(typed_columns)
        .withColumn("status", status)
        .select(
            *lines_df.columns,
            "status",
            *(when(col("status") == OK, col(name)).alias(name) for name in FEED_FIELDS),
        )
    )
