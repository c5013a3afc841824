"""The CSV grammar as SQL expressions. Each function takes and returns a SQL expression string.

A field either contains no double quotes, or is fully quoted with inner quotes doubled. Only quoted
fields may contain commas and line breaks. Whitespace is not trimmed.
"""

from collections.abc import Sequence

# Representations of null in external files.
NULL_VALUES = ("", "NA", '""', '"NA"')

_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"


def split_fields(record: str) -> str:
    """Split a record into fields, preserving quotes; null if the quoting is malformed."""
    return f"""CASE WHEN NOT contains({record}, '"') THEN split({record}, ',')
                    WHEN ({record}) RLIKE r'{_RECORD}'
                    THEN regexp_extract_all({record} || ',', r'({_FIELD}),') END"""


def unquote_field(field: str) -> str:
    """Strip a field's enclosing quotes and unescape its inner quotes."""
    unescaped = f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""if(startswith({field}, '"'), {unescaped}, {field})"""


def parse_field_value(field: str, null_values: Sequence[str] = NULL_VALUES) -> str:
    """Unquote a field; null if its raw text is one of ``null_values``."""
    null_literals = ", ".join(f"'{value}'" for value in null_values)
    return f"if({field} IN ({null_literals}), NULL, {unquote_field(field)})"


def parse_header(header: str) -> str:
    """Parse a header line into column names; null if the quoting is malformed."""
    return f"transform({split_fields(header)}, name -> {unquote_field('name')})"
