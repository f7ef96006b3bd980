"""Integer arithmetic, number formatting and number parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_PLAIN_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"


def floor_to(value: Column, step: Column | int) -> Column:
    """Round ``value`` down to a multiple of ``step``."""
    return value - F.pmod(value, F.lit(step))


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact for all 64-bit values."""
    return F.call_function("div", floor_to(value, divisor), F.lit(divisor))


def bitmap_word_index(number: Column) -> Column:
    """Return the index of the 64-bit word containing ``number`` in a bitmap of all integers."""
    return F.shiftright(number, 6)


def bitmap_bit_mask(number: Column) -> Column:
    """Return the bit mask for ``number`` within its bitmap word."""
    bit_offset = number.bitwiseAND(63).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_offset)


def round_to_tenths(difference: Column) -> Column:
    """Round a difference of decimals half up to one place, ignoring floating-point error."""
    return F.round(F.round(difference, 9), 1)


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp a value to ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, since Spark orders NaN above every number."""
    return F.when(~F.isnan(value), value)


def has_needless_exponent(value: Column) -> Column:
    """Check whether the JVM prints a double in scientific notation despite a short plain form."""
    magnitude = F.abs(value)
    return ((magnitude >= 1e7) & (magnitude < 1e16)) | (
        (magnitude >= 1e-4) & (magnitude < 1e-3)
    )


def format_double(value: Column) -> Column:
    """Format a double in its shortest form with at least one decimal: ``8.0``, ``12.3``, ``NaN``."""
    padded = value.cast("decimal(38,21)").cast("string")
    trimmed = F.regexp_replace(padded, r"(\.[0-9]+?)0*\z", "$1")
    return F.when(has_needless_exponent(value), trimmed).otherwise(value.cast("string"))


def parse_plain_decimal(text: Column) -> Column:
    """Parse a decimal like ``-12.5``. Return null for ``7,5``, ``1e3``, ``NaN`` or padded input."""
    return F.when(text.rlike(_PLAIN_DECIMAL_PATTERN), text.try_cast("double"))
