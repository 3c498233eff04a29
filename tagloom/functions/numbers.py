"""Parse and format weights, tag ids and base 62 codes. Invalid input yields null, not an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    get,
    instr,
    length,
    lit,
    lpad,
    ltrim,
    pmod,
    regexp_extract,
    rpad,
    split,
    substring,
    substring_index,
    translate,
    when,
)

BASE62_DIGITS = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Six base 62 digits are enough for any 32-bit integer.
_BASE62_WIDTH = 6
_DECIMAL_PATTERN = r"^[+-]?([0-9]++(\.[0-9]*+)?|\.[0-9]++)([eE][+-]?[0-9]++)?\z"
_DECIMAL_PARTS_PATTERN = r"^([+-]?[0-9]*+)\.?([0-9]*+)[eE]?(.*)"


def truncate_decimal(text: Column) -> Column:
    """Parse a decimal string with magnitude below 10^13 and truncate it toward zero."""
    # The double only guards against extreme exponents. Truncate the string to avoid rounding.
    magnitude = F.abs(text.try_cast("double"))
    integer, fraction, exponent = (
        regexp_extract(text, _DECIMAL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    shifted = rpad(
        concat(integer, fraction), length(integer) + exponent.try_cast("int"), "0"
    )
    has_exponent = text.contains("e") | text.contains("E")
    digits = when(has_exponent, shifted).otherwise(substring_index(text, ".", 1))
    truncated = coalesce(digits.try_cast("bigint"), lit(0))
    return when(
        text.rlike(_DECIMAL_PATTERN),
        when(magnitude < 0.5, 0).when(magnitude < 1e13, truncated),
    )


def parse_tag_id(piece: Column) -> Column:
    """Parse ASCII digits as a tag id (1 to 2147483647), allowing a leading + and space padding."""
    return when(piece.rlike(r"^ *+\+?0*+[1-9][0-9]{0,9}+ *+\z"), piece.try_cast("int"))


def integer_divide(number: Column | str, divisor: int) -> Column:
    """Perform integer division without converting to floating point."""
    return call_function("div", number, lit(divisor))


def to_base62(number: Column | str, digits: str = BASE62_DIGITS) -> Column:
    """Encode a positive 32-bit integer in base 62, without padding."""
    alphabet = split(lit(digits), "")
    base = lit(62)
    encoded_digits = [
        get(alphabet, pmod(integer_divide(number, 62**power), base).cast("int"))
        for power in reversed(range(_BASE62_WIDTH))
    ]
    return ltrim(concat(*encoded_digits), lit(digits[0]))


def from_base62(code: Column, digits: str = BASE62_DIGITS) -> Column:
    """Decode a base 62 string to a 32-bit integer, or null if it is invalid or out of range."""
    padded = lpad(code, _BASE62_WIDTH, digits[0])
    number = lit(0).cast("bigint")
    for position in range(1, _BASE62_WIDTH + 1):
        number = number * 62 + instr(lit(digits), substring(padded, position, 1)) - 1
    is_valid = length(code).between(1, _BASE62_WIDTH) & (
        translate(code, digits, "") == ""
    )
    return when(is_valid, number.try_cast("int"))
