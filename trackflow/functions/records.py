"""Parse CSV and JSON text into maps of field name to string value.

Source schemas vary and are not known in advance. A map keeps every field under its exact name,
and keeping values as strings preserves identifiers such as ``007``.
"""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

from trackflow.functions import ColumnOrName, as_column

# The closing quote is optional, because a line may be truncated inside a field.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_CSV_FIELD = rf'(?:"{_QUOTED_TEXT}"?+)?+[^,\r\n]*+'
_CSV_RECORD = rf"(?=[^\r\n]){_CSV_FIELD}(?:,{_CSV_FIELD})*+"
# Patterns for the contents of a JSON string and for a JSON number (RFC 8259).
_JSON_TEXT = r'(?:[^"\\]++|\\.)*+'
_JSON_NUMBER = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_JSON_NAME = rf'"{_JSON_TEXT}"(?=\s*:)'
# A random field name, so that no payload can collide with it.
_SENTINEL = uuid.uuid4().hex


def csv_records(text: ColumnOrName) -> Column:
    """Split CSV text into non-blank records. A line break inside quotes does not end a record."""
    records = F.regexp_extract_all(text, F.lit(_CSV_RECORD), 0)
    return F.filter(records, lambda record: record.rlike(r"\S"))


def _unquote(field: Column) -> Column:
    inner = F.regexp_replace(field, rf'\A"({_QUOTED_TEXT})"?', "$1")
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def csv_values(record: ColumnOrName) -> Column:
    """Split a CSV record into unquoted values. Unlike ``from_csv``, this needs no fixed schema."""
    record = F.rtrim(record, F.lit("\r\n"))
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_CSV_FIELD})"), 1
    )
    has_quotes = record.contains('"')
    return F.when(has_quotes, F.transform(fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def deduplicate_header_names(names: ColumnOrName) -> Column:
    """Suffix duplicate header names with their column number, as in ``speed.7``."""
    names = as_column(names)

    def suffix_duplicate(name: Column, index: Column) -> Column:
        is_duplicate = F.array_position(names, name) <= index
        return F.when(
            is_duplicate, F.format_string("%s.%d", name, index + 1)
        ).otherwise(name)

    return F.transform(names, suffix_duplicate)


def csv_fields(header: ColumnOrName, record: ColumnOrName) -> Column:
    """Map header names to values. Empty or missing values are null; extra values are ignored."""
    values = F.slice(csv_values(record), 1, F.size(header))
    padded = F.zip_with(header, values, lambda _, value: F.when(value != "", value))
    return F.map_from_arrays(header, padded)


def json_records(text: ColumnOrName) -> Column:
    """Parse a JSON array of objects into records. Return null for any other input."""
    # Spark stops parsing after one value, so append a sentinel to detect trailing content.
    parsed = F.from_json(
        F.concat(F.lit("["), as_column(text), F.lit(f',[{{"{_SENTINEL}":1}}]]')),
        "array<array<map<string,string>>>",
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )

    def validate(values: Column) -> Column:
        objects = F.get(values, 0)
        sentinel = F.get(F.get(values, 1), 0)[_SENTINEL]
        return F.when(sentinel.isNotNull() & F.forall(objects, F.isnotnull), objects)

    # Bind the result to a lambda variable so the text is parsed once, not once per reference.
    return F.transform(F.array(parsed), validate)[0]


def marked_json_records(text: ColumnOrName) -> Column:
    """Parse like ``json_records``, adding type markers: ``7|`` is a number and ``|7`` a string.

    Without markers, the parser returns the same value for both and reformats numbers like ``1.50``.
    """
    value = rf'"({_JSON_TEXT})"|({_JSON_NUMBER})(?!\s*:)'
    next_value = rf'\G((?:[^"\d-]++|{_JSON_NAME})*+)(?:{value})'
    return json_records(F.regexp_replace(text, next_value, '$1"$3|$2"'))


def is_marked_number(value: Column) -> Column:
    return value.endswith("|") & ~value.startswith("|")


def strip_type_marker(value: Column) -> Column:
    """Strip the markers from a ``marked_json_records`` value. Non-strings are returned as JSON."""
    inner_value = rf'(")\|({_JSON_TEXT}")|"({_JSON_NUMBER})\|"'
    nested = F.regexp_replace(
        value, rf'\G((?:[^"]++|{_JSON_NAME})*+)(?:{inner_value})', "$1$2$3$4"
    )
    return (
        F.when(value.startswith("|"), F.substr(value, F.lit(2)))
        .when(value.endswith("|"), F.rtrim(value, F.lit("|")))
        .otherwise(nested)
    )
