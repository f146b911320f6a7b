"""Column expressions for parsing edge list lines. None of them raise on malformed input."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_integer(text: Column) -> Column:
    """Parse an optional sign and ASCII digits as a 64-bit integer, returning null for anything else."""
    return F.when(text.rlike(r"\A[+-]?[0-9]++\z"), text.try_cast("bigint"))


def normalise_keyword(text: Column) -> Column:
    """Trim spaces and lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(F.trim(text), string.ascii_uppercase, string.ascii_lowercase)


def is_blank_or_comment(line: Column) -> Column:
    return line.rlike(r"\A[ \t\r]*+(?:#|\z)")


def split_text_fields(line: Column, sep: str | None = None) -> Column:
    """Split a line into its first two fields and the rest, on ``sep`` or by default on spaces, tabs and CRs."""
    if sep is None:
        return F.split(F.btrim(line, F.lit(" \t\r")), r"[ \t\r]+", 3)
    return F.split(F.rtrim(line, F.lit("\r")), escape_regex(sep), 3)


def is_valid_csv(line: Column, sep: str = ",") -> Column:
    """Check whether all quoting in the line follows RFC 4180."""
    field_pattern = _csv_field_pattern(sep)
    return line.rlike(rf"\A{field_pattern}(?:{escape_regex(sep)}{field_pattern})*+\z")


def split_csv_fields(line: Column, sep: str = ",") -> Column:
    """Split a CSV line into fields, preserving quotes, or return null if its quoting is malformed."""
    pattern = F.lit(f"({_csv_field_pattern(sep)}){escape_regex(sep)}")
    return F.when(
        is_valid_csv(line, sep),
        F.regexp_extract_all(F.concat(line, F.lit(sep)), pattern),
    )


def unquoted(field: Column) -> Column:
    """Strip the enclosing quotes from a CSV field and unescape doubled quotes."""
    return F.replace(F.regexp_replace(field, r'\A"|"\z', ""), F.lit('""'), F.lit('"'))


def escape_regex(text: str) -> str:
    """Return a Java regular expression that matches ``text`` literally."""
    return "".join(f"\\x{{{ord(character):x}}}" for character in text)


def _csv_field_pattern(sep: str) -> str:
    # Possessive quantifiers never backtrack, which avoids a stack overflow on very long lines.
    return f'(?>"[^"]*+(?:""[^"]*+)*+"|[^"{escape_regex(sep)}]*+)'
