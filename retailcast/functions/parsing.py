"""Strict parsing of text into CSV fields, numbers and dates. Invalid values become null.

Spark's casts alone are too permissive for hand-edited exports: they parse ``1d`` as 1.0, accept
``NaN`` and treat ``2021`` as a date. Each cast is therefore guarded by a regex.
"""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, IntegralType

_INTEGER = r"[+-]?[0-9]+"
_DECIMAL = r"[+-]?([0-9]++(\.[0-9]*+)?|\.[0-9]++)([eE][+-]?[0-9]++)?"
_ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
# A quoted CSV field, with inner quotes escaped by doubling. The quantifiers are possessive, so
# matching stays linear on very long lines.
QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+"'


def csv_fields(line: Column) -> Column:
    """Split a CSV line into all its fields, stripping enclosing quotes and surrounding spaces."""

    def unquote(field: Column) -> Column:
        inner = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.trim(
            F.when(field.rlike(rf"\A{QUOTED_FIELD}\z"), inner).otherwise(field)
        )

    pattern = F.lit(rf", *+({QUOTED_FIELD}(?= *+(?:,|\z))|[^,]*+)")
    return F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), line), pattern), unquote
    )


def _null_unless_matches(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(rf"\A *{pattern} *\z"), text)


def parse_double(text: Column, allow_overflow: bool = False) -> Column:
    """Parse ASCII digits with an optional sign, decimal point and exponent as a double.

    Values that overflow become null, or infinite if ``allow_overflow`` is set.
    """
    number = _null_unless_matches(text, _DECIMAL).try_cast("double")
    return (
        number
        if allow_overflow
        else F.when(F.abs(number) <= sys.float_info.max, number)
    )


def parse_as(text: Column, data_type: DataType, allow_overflow: bool = False) -> Column:
    """Parse text as a ``yyyy-MM-dd`` date, an integer that fits ``data_type``, or a double."""
    if isinstance(data_type, DateType):
        return _null_unless_matches(text, _ISO_DATE).try_cast(data_type)
    if isinstance(data_type, IntegralType):
        return _null_unless_matches(text, _INTEGER).try_cast(data_type)
    return parse_double(text, allow_overflow)


def is_blank(text: Column) -> Column:
    """Return true where the text is null, empty or only spaces."""
    return F.coalesce(F.trim(text), F.lit("")) == ""
