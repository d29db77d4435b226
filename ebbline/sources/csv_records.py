"""Parse CSV records from raw text rows and assign each a validation status."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.functions.text import (
    matches_fully,
    parse_decimal,
    parse_time,
    parse_whole_number,
)
from ebbline.schemas import LINE_SCHEMA

# Matches one field and its trailing comma, anchored to the previous match. The quantifiers never
# backtrack, so a field of any length is matched in linear time.
_FIELD = r'\G("(?:[^"]++|"")*+"|(?!")[^,]*+),'
# Matches any sequence of fields with no unterminated opening quote.
_CLOSED_FIELDS = r'(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+'
_PARSERS = {
    "bigint": parse_whole_number,
    "double": parse_decimal,
    "timestamp_ntz": parse_time,
}


def _unquote_field(field: Column, dtype: str) -> Column:
    """Unquote a CSV field, returning null for empty values and for NaN in numeric fields."""
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    null_values = (
        ["", '""', "NaN", '"NaN"'] if dtype in ("bigint", "double") else ["", '""']
    )
    return (
        F.when(field.isin(null_values), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def parse_records(records_df: DataFrame) -> DataFrame:
    """Parse the CSV record in ``raw_text``, adding ``status`` and typed invoice line columns.

    The status is 'malformed' for too few fields or invalid quoting, 'bad_value' if a number or
    timestamp cannot be parsed, and 'ok' otherwise. The typed columns are null unless the status is
    'ok'. Fields after the eighth are ignored, unless one has an unterminated quote.
    """
    text = F.concat("raw_text", F.lit(","))
    fields = F.col("_fields")
    split_df = records_df.withColumn(
        "_fields", F.regexp_extract_all(text, F.lit(_FIELD), 1)
    )
    unquoted_df = split_df.withColumns(
        {
            f"_{name}": _unquote_field(F.get(fields, i), LINE_SCHEMA[name])
            for i, name in enumerate(LINE_SCHEMA)
        }
    )
    typed_df = unquoted_df.withColumns(
        {
            name: (
                _PARSERS[dtype](F.col(f"_{name}"))
                if dtype in _PARSERS
                else F.col(f"_{name}")
            )
            for name, dtype in LINE_SCHEMA.items()
        }
    )
    is_malformed = (F.size(fields) < len(LINE_SCHEMA)) | ~matches_fully(
        text, _CLOSED_FIELDS
    )
    has_bad_value = reduce(
        or_,
        (F.col(f"_{name}").isNotNull() & F.col(name).isNull() for name in LINE_SCHEMA),
    )
    validated_df = typed_df.withColumn(
        "status",
        F.when(is_malformed, "malformed")
        .when(has_bad_value, "bad_value")
        .otherwise("ok"),
    )
    value_cols = [
        F.when(F.col("status") == "ok", F.col(name)).alias(name) for name in LINE_SCHEMA
    ]
    return validated_df.select(*records_df.columns, "status", *value_cols)
