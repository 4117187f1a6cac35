"""String helpers, mainly strict parsers that return null for malformed input and never raise.

Spark's built-in casts accept values that the feeds don't allow (``1d``, ``Infinity``,
``2025-3``), so each parser validates the format before casting.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from doorstep.functions.numbers import is_finite

_DECIMAL_PATTERN = r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?"
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"

# The contents of a quoted CSV field. Possessive quantifiers avoid backtracking on long fields.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def _parse_utc_timestamp(text: Column) -> Column:
    return F.concat(text, F.lit("Z")).try_cast("timestamp")


def empty_to_null(text: Column) -> Column:
    return F.when(text != "", text)


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the conditions that are true, in the given order."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number with optional sign, point, exponent and surrounding spaces."""
    number = text.try_cast("double")
    return F.when(
        _is_full_match(text, f" *+{_DECIMAL_PATTERN} *+") & is_finite(number), number
    )


def parse_number_or_nan(text: Column) -> Column:
    return F.when(F.trim(text) == "NaN", float("nan")).otherwise(parse_number(text))


def parse_whole_int(text: Column) -> Column:
    """Parse a 32-bit integer, accepting ``29.0`` but not ``27.5``."""
    return F.when(text.try_cast("double") % 1 == 0, parse_truncated_int(text))


def parse_truncated_int(text: Column) -> Column:
    """Parse a number as a 32-bit integer, truncating any fractional part."""
    return parse_number(text).try_cast("int")


def parse_date(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date, ignoring surrounding spaces."""
    return F.when(_is_full_match(F.trim(text), _DATE_PATTERN), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Trim and parse a UTC timestamp with a space or ``T`` and optional fractional seconds."""
    trimmed = F.trim(text)
    return F.when(
        _is_full_match(trimmed, rf"{_DATE_PATTERN}[ T]{_TIME_PATTERN}(?:\.\d++)?"),
        _parse_utc_timestamp(trimmed),
    )


def parse_iso_seconds(text: Column) -> Column:
    """Parse a valid UTC timestamp in the exact format ``yyyy-MM-ddTHH:mm:ss``."""
    return F.when(
        _is_full_match(text, f"{_DATE_PATTERN}T{_TIME_PATTERN}"),
        _parse_utc_timestamp(text),
    )


def csv_cells(line: Column) -> Column:
    """Split one CSV line into a variable-length array of fields.

    A field may be double-quoted, with inner quotes escaped by doubling. An unclosed quote extends
    to the end of the line. Lines without quotes, by far the most common case, use a plain split.
    """

    def unquote(field: Column) -> Column:
        quoted_text = F.regexp_extract(field, rf'\A"({_QUOTED_TEXT_PATTERN})', 1)
        suffix = F.substr(field, F.length(quoted_text) + 3)
        text = F.concat(F.replace(quoted_text, F.lit('""'), F.lit('"')), suffix)
        return F.when(field.startswith('"'), text).otherwise(field)

    field_pattern = F.lit(f',((?:"{_QUOTED_TEXT_PATTERN}"?)?[^,]*+)')
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), field_pattern, 1)
    return F.when(line.contains('"'), F.transform(fields, unquote)).otherwise(
        F.split(line, ",")
    )
