"""Parse the JSON event notifications that object storage sends when files arrive."""

import uuid
from functools import reduce
from operator import getitem

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    schema_of_variant,
    size,
    substr,
    transform,
    when,
    zip_with,
)

from marketlake.functions.numbers import column
from marketlake.functions.paths import decode_key

# Keep records as JSON strings so that one with an unexpected schema does not affect the others.
NOTIFICATION_SCHEMA = "struct<Records: array<string>, seal: string>"

# Random, so a payload cannot forge the end of the array that ``_parse_record_array`` wraps it in.
_SENTINEL = uuid.uuid4().hex

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_TRIGGER_PREFIX = "trigger-"
_JOB_PREFIX = "refine-"


def parse_records(payload: Column | str) -> Column:
    """Return the ``Records`` array as strings, or null if the payload is invalid JSON or lacks the array."""
    # A string element may contain a serialized object, but only with escaped quotes. Masking escape
    # sequences leaves it with no quotes, which distinguishes it from a real object.
    records = _parse_record_array(payload)
    masked_records = _parse_record_array(regexp_replace(payload, r"(?s)\\.", "_"))
    objects = zip_with(
        records,
        masked_records,
        lambda record, masked: when(masked.contains('"'), record),
    )
    return when(column(payload).contains("\\"), objects).otherwise(records)


def bucket_of(record: Column | str) -> Column:
    """Extract the bucket name from a record."""
    return _extract_string(record, "s3.bucket.name")


def file_key_of(record: Column | str) -> Column:
    """Extract the URL-decoded object key from a record."""
    return decode_key(_extract_string(record, "s3.object.key"))


def event_time_of(record: Column | str) -> Column:
    """Extract the event time from a record as an unparsed string."""
    return _extract_string(record, "eventTime")


def get_job_name(function_name: Column | str) -> Column:
    """Map the function name ``trigger-X`` to the job name ``refine-X``. Other names map to null."""
    feed = substr(function_name, lit(len(_TRIGGER_PREFIX) + 1))
    is_trigger = column(function_name).startswith(_TRIGGER_PREFIX)
    return when(is_trigger, concat(lit(_JOB_PREFIX), feed))


def _parse_record_array(payload: Column | str) -> Column:
    # ``from_json`` ignores trailing content after the first value. Wrapping the payload in an array that
    # ends with a sentinel forces it to parse the whole payload.
    wrapped = concat(lit("["), payload, lit(f',{{"seal":"{_SENTINEL}"}}]'))

    def unwrap_if_valid(values: Column) -> Column:
        return when(
            (size(values) == 2) & (get(values, 1)["seal"] == _SENTINEL),
            values[0]["Records"],
        )

    return transform(
        array(
            from_json(wrapped, f"array<{NOTIFICATION_SCHEMA}>", _STRICT_JSON_OPTIONS)
        ),
        unwrap_if_valid,
    )[0]


def _extract_string(record: Column | str, path: str) -> Column:
    """Extract the string at a dotted path. Parsing it as a variant avoids coercing numbers to strings."""
    fields = path.split(".")
    schema = reduce(
        lambda inner_type, field: f"struct<{field}: {inner_type}>",
        reversed(fields),
        "variant",
    )
    value = reduce(getitem, fields, from_json(record, schema))
    return when(schema_of_variant(value) == "STRING", value.cast("string"))
