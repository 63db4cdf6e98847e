"""Field extraction and parsing for tab-separated check-in and friendship data.

Input lines are headerless and unquoted: fields are the parts of a line split
at every tab, by position, and extra fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer field: optional surrounding ASCII white space (code points up to
# U+0020, which covers a trailing carriage return), an optional sign and ASCII
# digits. Anything else (empty text, '7.0', full-width digits, a byte order
# mark) is not an integer.
_INTEGER_TEXT = r"^[\x00-\x20]*([+-]?[0-9]+)[\x00-\x20]*\z"

# A coordinate: decimal number text, optionally with an exponent.
_DECIMAL_TEXT = r"^[\x00-\x20]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[\x00-\x20]*\z"

# An instant: ISO 8601 date and time, optional fraction of a second, and 'Z'
# or a +HH:MM / -HH:MM offset.
_INSTANT_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})\z"

# Title-free label of an hour slot, e.g. '[07:00, 08:00)'; 23 gives '[23:00, 24:00)'.
_HOUR_LABEL_FORMAT = "[%02d:00, %02d:00)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line: Column | str) -> Column:
    """Split a line at every tab, keeping empty and trailing fields."""
    return F.split(_col(line), "\t", -1)


def field(line: Column | str, position: int) -> Column:
    """Field at 1-based ``position`` of a tab-separated line; null when absent."""
    return F.get(split_fields(line), position - 1)


def parse_long(text: Column | str) -> Column:
    """Strict 64-bit integer parse; null for anything that is not an integer."""
    digits = F.regexp_extract(_col(text), _INTEGER_TEXT, 1)
    return digits.try_cast("long")


def require_long(text: Column | str, what: str) -> Column:
    """Like :func:`parse_long`, but fails the query on a value that is not an integer."""
    c = _col(text)
    message = F.concat(
        F.lit(f"{what} is not an integer: "),
        F.coalesce(c, F.lit("<missing field>")),
    )
    return F.coalesce(parse_long(c), F.raise_error(message).cast("long"))


def parse_double(text: Column | str) -> Column:
    """Decimal number text to double; null for anything else."""
    number = F.regexp_extract(_col(text), _DECIMAL_TEXT, 1)
    return number.try_cast("double")


def has_key(name: str) -> Column:
    """A condition that holds for every row and fails the query on a null key: such a row can't be counted anywhere."""
    return F.col(name).isNotNull() | F.raise_error(F.lit(f"{name} is null")).cast("boolean")


def hour_of_text(time_text: Column | str) -> Column:
    """Hour written at characters 12-13 (1-based) of a time text, or null.

    No time-zone conversion and no range check: '2010-13-45T99:00:00Z' gives 99.
    """
    two = F.substring(_col(time_text), 12, 2)
    return F.when(two.rlike("^[0-9]{2}$"), two.cast("int"))


def require_hour(time_text: Column | str) -> Column:
    """Like :func:`hour_of_text`, but fails the query on unreadable time text."""
    c = _col(time_text)
    message = F.concat(
        F.lit("check-in time has no two-digit hour at characters 12-13: "),
        F.coalesce(c, F.lit("<missing field>")),
    )
    return F.coalesce(hour_of_text(c), F.raise_error(message).cast("int"))


def hour_label(hour: Column | str) -> Column:
    """Half-open hour slot label such as '[07:00, 08:00)'."""
    h = _col(hour)
    return F.format_string(_HOUR_LABEL_FORMAT, h, h + F.lit(1))


def parse_instant(time_text: Column | str) -> Column:
    """ISO 8601 text with 'Z' or an offset to a UTC instant; fails the query otherwise."""
    c = _col(time_text)
    parsed = F.when(c.rlike(_INSTANT_TEXT), c.try_cast("timestamp"))
    message = F.concat(
        F.lit("check-in time is not an ISO 8601 instant: "),
        F.coalesce(c, F.lit("<missing field>")),
    )
    return F.coalesce(parsed, F.raise_error(message).cast("timestamp"))


def report_line(key: Column | str, measure: Column | str) -> Column:
    """One report line: the two values joined by a comma and one space."""
    return F.concat_ws(", ", _col(key).cast("string"), _col(measure).cast("string"))
