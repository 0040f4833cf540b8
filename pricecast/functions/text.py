"""Parse numbers, fees and labels from raw text. Malformed input yields null or a default value."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    from_json,
    length,
    regexp_extract,
    regexp_replace,
    rint,
    when,
)
from pyspark.sql.types import DataType, DoubleType, IntegralType

from pricecast.sources.schemas import SERVICE_FEES

_INTEGER = r"^\s*[+-]?\d+\s*$"
_DECIMAL = r"^\s*[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*$"
# Matches a Python string literal; the capture group excludes the optional u prefix.
_STRING_LITERAL = r"""u?('(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+")"""
# Matches None outside string literals; the capture group holds the text since the previous match.
_NONE_LITERAL = r"""\G((?:[^'"N]|'(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+")*+)None"""
# Matches a \xNN escape whose backslash is not itself escaped.
_HEX_ESCAPE = r"(?<!\\)((?:\\\\)*)\\x"


def to_double(text: Column) -> Column:
    """Parse a finite double. Special values that a cast would accept, such as ``NaN`` or ``inf``, become null."""
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL) & (F.abs(number) < float("inf")), number)


def to_whole(text: Column, data_type: str = "bigint") -> Column:
    """Parse an integer, accepting forms like ``240.0``. Fractional and out-of-range values become null."""
    number = to_double(text)
    # Check the format before casting, since a failed cast throws a costly exception internally.
    integer_cast = when(text.rlike(_INTEGER), text.try_cast(data_type))
    return integer_cast.when(number == rint(number), number.try_cast(data_type))


def cast_csv_field(text: Column, data_type: DataType) -> Column:
    """Cast a CSV field to its declared type."""
    if isinstance(data_type, DoubleType):
        return to_double(text)
    if isinstance(data_type, IntegralType):
        return to_whole(text, data_type.simpleString())
    return fee_list(text) if data_type == SERVICE_FEES else text.try_cast(data_type)


def percent_number(text: Column) -> Column:
    """Parse a percentage like ``25%`` as 25.0. Anything else, including null, means no surcharge and returns 0."""
    digits = regexp_extract(text, r"\A([0-9]+)%\z", 1)
    return when(digits != "", digits.cast("double")).otherwise(0.0)


def csv_field_count(line: Column) -> Column:
    """Count the fields in a CSV line, ignoring commas inside double quotes."""
    return length(regexp_replace(line, r'"[^"]*"?|[^,"][^,]*', "")) + 1


def fee_list(text: Column) -> Column:
    """Fees written as a Python literal, ``[{u'fee': 1.6, u'name': u'Booking'}]``, as a typed list.

    The text is rewritten as JSON and parsed as data. It is never evaluated.
    """
    as_json = regexp_replace(text, _STRING_LITERAL, "$1")
    as_json = regexp_replace(as_json, _NONE_LITERAL, "$1null")
    as_json = regexp_replace(as_json, _HEX_ESCAPE, r"$1\\u00")
    options = {"allowSingleQuotes": "true", "allowNonNumericNumbers": "false"}
    return from_json(
        when(text.rlike(r"(?s)^\s*\[.*\]\s*$"), as_json), SERVICE_FEES, options
    )


def file_tag(file_name: Column) -> Column:
    """Extract the batch tag from a file name: the text between the last underscore and the extension."""
    return regexp_extract(file_name, r"([^_]*?)(?:\.(?:json|csv)(?:\.\w+)?)?$", 1)
