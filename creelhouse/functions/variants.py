"""Strict JSON parsing using Spark's VARIANT type.

Spark's JSON reader coerces values to the given schema: an object becomes a string, an invalid array
becomes null. A variant preserves the JSON type, so a value can be validated before it is cast.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from creelhouse.functions.sql import literal, literals
from creelhouse.functions.text import matches

# The property in which portals echo the API key used for a download.
SECRET_PROPERTY = "apiKey"

_DECIMAL_PATTERN = r"-?[0-9]+(\.[0-9]+)?"
_ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'

# Spark's parsers stop after the first value and ignore trailing content. To detect it, the text is
# parsed as the first of exactly two array elements, the second being a random sentinel.
_END_SENTINEL = f"end_{uuid.uuid4().hex}"


def parse(text: str) -> str:
    """Parse a single JSON value of any type; extract the result with ``parsed_value``."""
    return as_list(parse_document(text))


def parsed_value(parsed: str) -> str:
    """Extract the variant from a ``parse`` result; null if the text was not a single JSON value."""
    has_sentinel = f"array_size({parsed}) = 2 AND try_cast(get({parsed}, 1) AS STRING) = '{_END_SENTINEL}'"
    return f"IF({has_sentinel}, {parsed}[0], NULL)"


def parse_document(text: str) -> str:
    """Like ``parse``, but for a large document that is read selectively with ``document_property``.

    Extracting a nested variant rebuilds it, which costs about as much as parsing it.
    """
    return f"""try_parse_json(concat('[', {text}, ',"{_END_SENTINEL}"]'))"""


def is_valid_document(parsed: str) -> str:
    """Check whether a ``parse_document`` result came from exactly one JSON value."""
    has_sentinel = f"try_variant_get({parsed}, '$[1]', 'STRING') <=> '{_END_SENTINEL}'"
    return f"({has_sentinel} AND variant_get({parsed}, '$[2]') IS NULL)"


def document_property(parsed: str, name: str, data_type: str = "VARIANT") -> str:
    """Get a property of a ``parse_document`` result; null if missing or not a ``data_type``."""
    return f"try_variant_get({parsed}, '$[0].{name}', '{data_type}')"


def parse_record(text: str, fields: str) -> str:
    """Parse a single object with ``from_json``; extract the result with ``parsed_record``."""
    wrapped = (
        f"""concat('{{"{_END_SENTINEL}":[', {text}, ',{{"{_END_SENTINEL}":true}}]}}')"""
    )
    schema = f"{_END_SENTINEL} ARRAY<STRUCT<{fields}, {_END_SENTINEL} BOOLEAN>>, misfit STRING"
    options = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
                     'columnNameOfCorruptRecord', 'misfit')"""
    return f"from_json({wrapped}, '{schema}', {options})"


def parsed_record(parsed: str) -> str:
    """Extract the struct from a ``parse_record`` result, including its trailing sentinel field.

    The result is null if the text was not a single object or any value did not match the schema.
    """
    items = f"{parsed}.{_END_SENTINEL}"
    has_sentinel = f"array_size({items}) = 2 AND get({items}, 1).{_END_SENTINEL}"
    return f"IF({parsed}.misfit IS NULL AND {has_sentinel}, {items}[0], NULL)"


def may_coerce(text: str, columns: Mapping[str, str]) -> str:
    """Check whether ``parse_record`` might accept a column value that ``strict_cast`` rejects.

    Spark's reader is strict about doubles, integers and booleans, but not about the other types.
    """
    expected_prefixes = {
        "STRING": '"',
        "DATE": f'"{_ISO_DATE_PATTERN}"',
        "DECIMAL": "[-0-9]",
    }
    mismatch_patterns = [
        rf'(?:{"|".join(names)})"\s*+:\s*+(?!null|{prefix})'
        for type_name, prefix in expected_prefixes.items()
        if (
            names := [
                name
                for name, data_type in columns.items()
                if data_type.startswith(type_name)
            ]
        )
    ]
    pattern = f'"(?:{"|".join(mismatch_patterns)})'
    return f"({text} RLIKE {literal(pattern)})"


def get(value: str, name: str) -> str:
    """Get a property by exact name; null if it is missing or ``value`` is not an object."""
    return f"variant_get({value}, '$.{name}')"


def as_list(value: str) -> str:
    """Cast a JSON array to an array of variants; null for any other type."""
    return f"try_cast({value} AS ARRAY<VARIANT>)"


def as_properties(value: str) -> str:
    """Cast a JSON object to a map of its properties; null for any other type."""
    return f"try_cast({value} AS MAP<STRING, VARIANT>)"


def is_object(value: str) -> str:
    return f"(try_cast({value} AS STRUCT<>) IS NOT NULL)"


def is_present(value: str) -> str:
    """Check whether a property is present and not JSON null."""
    return f"({value} IS NOT NULL AND NOT is_variant_null({value}))"


def strict_cast(value: str, data_type: str) -> str:
    """Cast ``value`` to ``data_type`` if the conversion is unambiguous, otherwise return null.

    Strings and booleans must have that JSON type. Dates are yyyy-MM-dd strings. Numbers may also
    be plain decimal strings, and integers must have no fractional part.
    """
    variant_type = f"schema_of_variant({value})"
    text = f"try_cast({value} AS STRING)"
    converted = f"try_cast({value} AS {data_type})"
    if data_type in ("STRING", "BOOLEAN"):
        is_castable = f"{variant_type} = '{data_type}'"
    elif data_type == "DATE":
        is_castable = matches(text, _ISO_DATE_PATTERN)
    else:
        is_castable = f"({variant_type} NOT IN ('STRING', 'BOOLEAN') OR {matches(text, _DECIMAL_PATTERN)})"
        if data_type in ("INT", "BIGINT"):
            is_castable += f" AND try_cast({value} AS DOUBLE) = {converted}"
    return f"IF({is_castable}, {converted}, NULL)"


def cast_identifier(value: str, data_type: str) -> str:
    """Like ``strict_cast``, but reject quoted numbers for numeric identifiers."""
    if data_type == "STRING":
        return strict_cast(value, data_type)
    return f"IF(schema_of_variant({value}) = 'STRING', NULL, {strict_cast(value, data_type)})"


def normalise_numbers(json: str) -> str:
    """Normalise the numbers in a variant's JSON text so equal values are formatted identically.

    Variants serialise as plain decimals without trailing zeros, unless the input had an exponent.
    """
    tokens = f"regexp_extract_all({json}, {literal(_JSON_STRING_PATTERN + '|[-0-9][-0-9.E]*+|.')}, 0)"
    float_pattern = literal(r"\A[-0-9.]+(?:E|\.0\z)")
    normalised = (
        f"IF(t RLIKE {float_pattern}, format_number(double(t) + 0, '0.{'#' * 340}'), t)"
    )
    prefilter = literal(r"[0-9](?:E-?[0-9]+|\.0)[,}\]]")
    return f"IF({json} RLIKE {prefilter}, array_join(transform({tokens}, t -> {normalised}), ''), {json})"


def mask_secret(json: str) -> str:
    """Mask the value of every ``apiKey`` property in JSON text, regardless of its type."""
    key_pattern = rf'"{SECRET_PROPERTY}"\s*+:\s*+'
    masked = f'"{SECRET_PROPERTY}":"***"'
    scalars_masked = f"regexp_replace(doc, {literals([f'{key_pattern}(?:{_JSON_STRING_PATTERN}|[-+.0-9a-zE]++)', masked])})"
    # A regex cannot match nested brackets, so arrays and objects are skipped token by token.
    open_pattern = key_pattern + r"[\[{]"
    token_pattern = rf'{open_pattern}|[\[\]{{}}]|(?:(?!{open_pattern}){_JSON_STRING_PATTERN}|[^"\[\]{{}}]++)++'
    depth_delta = "CASE WHEN right(t, 1) IN ('[', '{') THEN 1 WHEN t IN (']', '}') THEN -1 ELSE 0 END"
    in_secret = f"s.depth > 0 OR t RLIKE {literal('^' + open_pattern)}"
    merge_expr = f"""CASE WHEN {in_secret}
        THEN (IF(s.depth = 0, s.kept || '{masked}', s.kept) AS kept, s.depth + {depth_delta} AS depth)
        ELSE (s.kept || t AS kept, 0 AS depth) END"""
    tokens = f"regexp_extract_all({scalars_masked}, {literal(token_pattern)}, 0)"
    nested_masked = (
        f"aggregate({tokens}, ('' AS kept, 0 AS depth), (s, t) -> {merge_expr}).kept"
    )
    masked_json = (
        f"IF(doc RLIKE {literal(open_pattern)}, {nested_masked}, {scalars_masked})"
    )
    return f"transform(array({json}), doc -> IF(contains(doc, '{SECRET_PROPERTY}'), {masked_json}, doc))[0]"
