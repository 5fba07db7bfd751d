"""CSV parsing rules for the daily exports.

A field is either unquoted (no comma, quote, CR or LF) or fully enclosed in double quotes, with
inner quotes doubled. Whitespace is not trimmed and backslash is not an escape character. Spark's
``from_csv`` repairs malformed quoting, loses decimal precision and supports only one null marker,
so the rules are implemented as expressions instead.

The functions take and return SQL strings, so a whole table can be parsed in one ``selectExpr``.
"""

from __future__ import annotations

import re

# Strings treated as null, quoted or not. Matching is case- and whitespace-sensitive.
MISSING_MARKERS = (
    "",
    "NULL",
    "null",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|[^,"\r\n]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_FIELD_CONTENT_PATTERN = rf'"?+((?<="){_QUOTED_CONTENT_PATTERN}|[^,]*+)"?+,'


def split_fields(record: str) -> str:
    """Return SQL that splits a record into fields, or yields null if its quoting is malformed.

    Enclosing quotes are stripped. Inner quotes stay doubled; apply ``unescape_field`` as needed.
    """
    needs_regex = " OR ".join(
        f"contains({record}, '{char}')" for char in ('"', r"\r", r"\n")
    )
    return f"""CASE WHEN NOT ({needs_regex}) THEN split({record}, ',')
                    WHEN {record} RLIKE r'{_RECORD_PATTERN}'
                    THEN regexp_extract_all({record} || ',', r'{_FIELD_CONTENT_PATTERN}') END"""


def matches_quote_state(line: str, starts_open: bool, ends_open: bool) -> str:
    """Return SQL that checks whether a line is valid for the given start and end quote states."""
    last_field = f'"{_QUOTED_CONTENT_PATTERN}' if ends_open else rf"{_FIELD_PATTERN}\r?"
    pattern = f"(?:{_FIELD_PATTERN},)*+{last_field}"
    if starts_open:
        single_field_end = "" if ends_open else r'"\r?'
        pattern = f'{_QUOTED_CONTENT_PATTERN}(?:",{pattern}|{single_field_end})'
    state_unchanged = starts_open == ends_open
    return rf"""if(contains({line}, '"'), {line} RLIKE r'\A{pattern}\z', {state_unchanged})"""


def reorder_fields(record: str, indices: str) -> str:
    """Return SQL that reorders a record's fields by an array of indices.

    The record is left unchanged if the array is null or the record is malformed.
    """
    fields = f"regexp_extract_all({record} || ',', r'({_FIELD_PATTERN}),')"
    reordered = f"array_join(transform({indices}, place -> given[place]), ',')"
    return f"""CASE WHEN {indices} IS NOT NULL AND {record} RLIKE r'{_RECORD_PATTERN}'
        THEN transform(
            array({fields}), given -> if(size(given) = size({indices}), {reordered}, {record}))[0]
        ELSE {record} END"""


def unescape_field(field: str) -> str:
    """Return SQL that unescapes doubled quotes in a field from ``split_fields``."""
    return f"""replace({field}, '""', '"')"""


def is_missing(field: str) -> str:
    """Return SQL that checks whether a field is a missing-value marker."""
    markers = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
    return f"({field} IN ({markers}))"


def strict_cast(text: str, sql_type: str) -> str:
    """Return SQL that casts a string to a number or date; null if malformed or out of range."""
    pattern = _get_type_pattern(sql_type)
    return rf"CASE WHEN {text} RLIKE r'\A{pattern}\z' THEN try_cast({text} AS {sql_type}) END"


def parse_field(field: str, sql_type: str) -> str:
    """Return SQL that parses a field as ``sql_type``; null if it is missing or invalid."""
    if sql_type == "string":
        return f"CASE WHEN NOT {is_missing(field)} THEN {unescape_field(field)} END"
    return strict_cast(field, sql_type)


def is_cast_failure(field: str, value: str) -> str:
    """Return SQL that checks whether a non-missing field was parsed to a null ``value``."""
    return f"({value} IS NULL AND NOT {is_missing(field)})"


def _get_type_pattern(sql_type: str) -> str:
    if re.fullmatch(r"int|bigint|decimal\(\d+,0\)", sql_type):
        return "-?[0-9]+"
    if sql_type == "date":
        return "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    decimal_match = re.fullmatch(r"decimal\(\d+,([1-9]\d*)\)", sql_type)
    if decimal_match:
        return rf"-?[0-9]+(?:\.[0-9]{{1,{decimal_match[1]}}})?"
    raise ValueError(f"no CSV form is defined for the type {sql_type}")
