"""Parse JSON message events from a queue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    greatest,
    isnull,
    json_array_length,
    lit,
    lower,
    schema_of_variant,
    when,
)

from tidegauge.functions.parsing import parse_strict_timestamp
from tidegauge.sources.schemas import MESSAGE_FIELDS, to_ddl

OK = "ok"
MALFORMED = "malformed"
BAD_TIME = "bad_time"
BAD_FIELD = "bad_field"

NON_TIME_FIELDS = {
    name: dtype for name, dtype in MESSAGE_FIELDS.items() if name != "time"
}

# Fields are parsed as variants to preserve their JSON type: 7, 7.0 and "7" stay distinct.
VARIANT_SCHEMA_DDL = to_ddl(
    {**dict.fromkeys(MESSAGE_FIELDS, "variant"), "_unparsed": "string"}
)
STRING_SCHEMA_DDL = "time string, _unparsed string"
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_unparsed",
}


def _is_single_json_value(payload: Column) -> Column:
    """Check that nothing follows the first JSON value, which Spark's parsers do not verify.

    Wrapped in an array, the payload must parse as exactly one element. Trying two suffixes catches
    a payload that closes the array itself.
    """

    def array_length(suffix: str) -> Column:
        return json_array_length(concat(lit("["), payload, lit(suffix)))

    return array_length("]").eqNullSafe(1) & array_length(",0]").eqNullSafe(2)


def parse_queue_records(records_df: DataFrame) -> DataFrame:
    """Add a ``status`` to each record, and the four typed message fields where it is ``'ok'``."""
    fields = col("members")

    def json_type(name: str) -> Column:
        return lower(coalesce(schema_of_variant(fields[name]), lit("void")))

    def extract_field(name: str, dtype: str) -> Column:
        return when(json_type(name) == dtype, fields[name].cast(dtype))

    # Valid JSON can still fail variant parsing, e.g. when a field is an object with duplicate keys.
    # Only failed payloads are reparsed, with a string schema, to tell this from malformed JSON.
    variant_parse_failed = fields["_unparsed"].isNotNull()
    string_fields = col("as_text")
    typed_columns = {
        name: extract_field(name, dtype) for name, dtype in NON_TIME_FIELDS.items()
    }
    typed_columns["time"] = parse_strict_timestamp(
        coalesce(string_fields["time"], extract_field("time", "string"))
    )
    type_mismatches = (
        ~json_type(name).isin(dtype, "void") for name, dtype in NON_TIME_FIELDS.items()
    )
    status = (
        when(
            string_fields["_unparsed"].isNotNull()
            | ~_is_single_json_value(col("payload")),
            MALFORMED,
        )
        .when(isnull("time"), BAD_TIME)
        .when(greatest(variant_parse_failed, *type_mismatches), BAD_FIELD)
        .otherwise(OK)
    )
    return (
        records_df.withColumn(
            "members", from_json("payload", VARIANT_SCHEMA_DDL, STRICT_JSON_OPTIONS)
        )
        .withColumn(
            "as_text",
            when(
                variant_parse_failed,
                from_json("payload", STRING_SCHEMA_DDL, STRICT_JSON_OPTIONS),
            ),
        )
        .withColumns(typed_columns)
        .withColumn("status", status)
        .select(
            *records_df.columns,
            "status",
            *(
                when(col("status") == OK, col(name)).alias(name)
                for name in MESSAGE_FIELDS
            ),
        )
    )
