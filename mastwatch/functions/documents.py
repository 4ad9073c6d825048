"""SQL expressions for parsing and serializing JSON."""

from __future__ import annotations

from collections.abc import Iterable

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    " 'columnNameOfCorruptRecord', '_unparsed')"
)
_LOSSLESS_JSON_OPTIONS = (
    "map('ignoreNullFields', 'false', 'timeZone', 'UTC',"
    " 'timestampFormat', 'yyyy-MM-dd\\'T\\'HH:mm:ss.SSSSSSxxx')"
)

# Resumes at the previous match. Captures the text before the next unquoted number, then the number.
_NEXT_NUMBER_PATTERN = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?+(?>0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?!\s*:)"
)


def decode_utf8(data: str) -> str:
    """Decode bytes as UTF-8, returning null for invalid input."""
    return f"try_validate_utf8(string({data}))"


def parse_json_fields(raw_json: str, field_names: Iterable[str]) -> str:
    """Parse the given top-level fields into a struct of strings; missing or null fields are null."""
    schema = ", ".join(
        f"{field_name} string" for field_name in [*field_names, "_unparsed"]
    )
    return f"from_json({raw_json}, '{schema}', {_STRICT_JSON_OPTIONS})"


def null_if_malformed(parsed_fields: str) -> str:
    """Return the :func:`parse_json_fields` struct, or null if the input was not a valid JSON object.

    Spark would otherwise return partial results for a corrupt record.
    """
    return f"IF({parsed_fields}._unparsed IS NULL, {parsed_fields}, NULL)"


def is_string_field(raw_json: str, field_name: str) -> str:
    """Check whether a field is a JSON string. Reparses the JSON, so use only for ambiguous values."""
    return f"(schema_of_variant(try_variant_get(try_parse_json({raw_json}), '$.{field_name}')) = 'STRING')"


def extract_json_field(raw_json: str, field_name: str) -> str:
    """Extract a top-level field as JSON, preserving numeric literals exactly; null if missing.

    Parsing would round numbers that no Spark type can represent. To avoid this, each number is
    temporarily quoted and delimited by the input's hash, which cannot occur in the input itself.
    """
    prefix = f"'\"' || md5({raw_json})"
    suffix = f"md5({raw_json}) || '\"'"
    escaped_json = f"regexp_replace({raw_json}, r'{_NEXT_NUMBER_PATTERN}', '$1' || {prefix} || '$2~' || {suffix})"
    field_json = (
        f"to_json(try_variant_get(try_parse_json({escaped_json}), '$.{field_name}'))"
    )
    return f"replace(replace({field_json}, {prefix}), '~' || {suffix})"


def strip_trailing_text(raw_json: str) -> str:
    """Strip trailing content after a JSON object, returning the input unchanged if there is none."""
    is_single_value = f"json_array_length(concat('[', {raw_json}, ',0]')) = 2"
    return f"IF({is_single_value}, {raw_json}, get_json_object({raw_json}, '$'))"


def serialize_json(value: str) -> str:
    """Serialize to single-line JSON with explicit nulls and microsecond ISO-8601 timestamps."""
    return f"to_json({value}, {_LOSSLESS_JSON_OPTIONS})"
