"""Strict parsing and canonical serialization of CSV records.

Spark's CSV reader and casts are lenient: they accept ``yes`` as a boolean, ``2026-01`` as a date and a timestamp
with no time zone. Ingestion must reject these, so each value's format is validated before casting.

The patterns use possessive quantifiers, which avoid backtracking and stack overflows on long fields.
"""

from collections.abc import Iterable

from tieout.functions.money import RATE_TYPE
from tieout.functions.sql import any_of, literal

_QUOTED_CONTENT = r'[^"]*+(?:""[^"]*+)*+'
_QUOTED_FIELD = f'"{_QUOTED_CONTENT}"'
# Text after a closing quote continues the field, and a quote inside an unquoted field is a literal character.
_FIELD = rf'(?:(?:{_QUOTED_FIELD}|[^,"])[^,]*+|)'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
_FIELD_IN_FILE = rf"(?:{_QUOTED_FIELD})?+[^,\r\n]*+(?:\r(?!\n)[^,\r\n]*+)*+"

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOURS_MINUTES = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_TIME_AND_ZONE = (
    rf"[T ]{_HOURS_MINUTES}:[0-5][0-9](?:\.[0-9]++)?(?:Z|[+-]{_HOURS_MINUTES})"
)
NUMBER_PATTERN = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)"

# Required format for each SQL type.
_TYPE_PATTERNS = {
    "BIGINT": r"[+-]?[0-9]++",
    "BOOLEAN": r"(?i:true|false)",
    "DATE": _DATE,
    "TIMESTAMP": _DATE + _TIME_AND_ZONE,
    RATE_TYPE: NUMBER_PATTERN,
}

# Common formats that can be validated without a cast. Excludes leap days and numbers near their type's limit.
_FAST_PATH_DATE = r"[12][0-9]{3}-(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31)"
_FAST_PATH_PATTERNS = {
    "STRING": rf'[^,"]++|{_QUOTED_FIELD}',
    "BIGINT": r"-?[0-9]{1,18}+",
    "BOOLEAN": _TYPE_PATTERNS["BOOLEAN"],
    "DATE": _FAST_PATH_DATE,
    "TIMESTAMP": _FAST_PATH_DATE + _TIME_AND_ZONE,
    RATE_TYPE: r"[0-9]{1,9}+\.[0-9]++",
}


def matches(text: str, pattern: str) -> str:
    """Check whether ``text`` fully matches the regular expression."""
    anchored = rf"\A{pattern}\z"
    return f"({text} RLIKE {literal(anchored)})"


def split_records(file_text: str) -> str:
    """Split a file's contents into an array of non-empty records. A quoted line break does not end a record."""
    record_pattern = rf"({_FIELD_IN_FILE}(?:,{_FIELD_IN_FILE})*+)(?:\r?\n|\z)"
    return (
        f"array_remove(regexp_extract_all({file_text}, {literal(record_pattern)}), '')"
    )


def split_fields(record: str) -> str:
    """Split a record into an array of fields, preserving quotes. Returns null on an unterminated quote."""
    regex_fields = (
        f"regexp_extract_all(concat(',', {record}), {literal(f',({_FIELD})')})"
    )
    return (
        f"""CASE WHEN NOT contains({record}, '"') THEN split({record}, ',') """
        f"WHEN {matches(record, _RECORD)} THEN {regex_fields} END"
    )


def ends_inside_quotes(line: str, starts_inside: bool = False) -> str:
    """Check whether a line ends inside a quoted field. The line starts a record unless ``starts_inside`` is set."""
    record = f"""concat('"', {line})""" if starts_inside else line
    return f"""IF(contains({line}, '"'), NOT {matches(record, _RECORD)}, {starts_inside})"""


def first_field(record: str) -> str:
    """Extract the first field as :func:`split_fields` would, without splitting the rest of the record."""
    quoted_field = f"regexp_extract({record}, {literal(_FIELD)}, 0)"
    return f"""IF(startswith({record}, '"'), {quoted_field}, substring_index({record}, ',', 1))"""


def unquote(field: str) -> str:
    """Unquote and unescape a field from :func:`split_fields`. Returns null if the field is empty."""
    pattern = literal(rf'(?s)\A"({_QUOTED_CONTENT})"(.*)')
    content, suffix = (
        f"regexp_extract({field}, {pattern}, {group})" for group in (1, 2)
    )
    return (
        f"""CASE WHEN {field} IN ('', '""') THEN NULL """
        f"""WHEN startswith({field}, '"') THEN concat(replace({content}, '""', '"'), {suffix}) """
        f"ELSE {field} END"
    )


def parse(text: str, sql_type: str) -> str:
    """Parse text as ``sql_type``. The result is only meaningful where :func:`is_parseable` is true."""
    if sql_type != "TIMESTAMP":
        return text if sql_type == "STRING" else f"try_cast({text} AS {sql_type})"
    # Apply the UTC offset manually because a cast rejects offsets beyond 18 hours.
    local_time = f"try_cast(concat(left({text}, length({text}) - 6), 'Z') AS TIMESTAMP)"
    offset = f"try_cast(right({text}, 6) AS INTERVAL HOUR TO MINUTE)"
    return f"IF(endswith({text}, 'Z'), try_cast({text} AS TIMESTAMP), {local_time} - {offset})"


def is_parseable(text: str, sql_type: str) -> str:
    """Check whether text has the format required for ``sql_type`` and parses to a valid, in-range value."""
    return f"IF({matches(text, _TYPE_PATTERNS[sql_type])}, {parse(text, sql_type)} IS NOT NULL, false)"


def is_parseable_fast(record: str, sql_types: Iterable[str]) -> str:
    """Validate a record with a single regex as a fast path.

    True only if the first field is non-empty and every field is empty or parseable as its type. Valid records in
    less common formats may return false.
    """
    return matches(
        record,
        '(?=[^,"])'
        + ",".join(f"(?:{_FAST_PATH_PATTERNS[sql_type]})?+" for sql_type in sql_types),
    )


def to_canonical_text(value: str, sql_type: str) -> str:
    """Format a value as its canonical string, empty for null. Timestamps require a UTC session time zone."""
    if sql_type == "TIMESTAMP":
        pattern = literal("yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        return f"coalesce(replace(date_format({value}, {pattern}), '.000000', ''), '')"
    return f"coalesce(CAST({value} AS STRING), '')"


def to_csv_field(value: str, sql_type: str) -> str:
    """Format a value as a CSV field using :func:`to_canonical_text`, quoting it only when necessary."""
    if sql_type != "STRING":
        return to_canonical_text(value, sql_type)
    needs_quotes = any_of(f"contains({value}, {literal(char)})" for char in ',"\r\n')
    return f"""IF({needs_quotes}, concat('"', replace({value}, '"', '""'), '"'), {to_canonical_text(value, sql_type)})"""
