"""String cleaning and parsing for the yearly source files."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from aidlens.functions.expressions import as_column

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Artefacts of decoding UTF-8 text with a single-byte encoding.
MOJIBAKE_MARKERS = ("Ã", " Â")
# Accented place names that indicate the text was decoded correctly.
CANARY_WORDS = ("Región", "Ñuble", "Ñuñoa", "Biobío", "Los Ríos", "Araucanía")

_DECIMAL_PATTERN = r"([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)"


def trim_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    text = as_column(text)
    # Fast path: most values start and end with visible ASCII, and checking that is much cheaper than trimming.
    is_trimmed = text.between("!", "~") & F.substring(text, -1, 1).between("!", "~")
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITE_SPACE)))


def normalise_code(text: Column | str) -> Column:
    """Trim and uppercase a code or name for comparison."""
    return F.upper(trim_whitespace(text))


def parse_decimal(text: Column | str, padded: bool = True) -> Column:
    """Parse a string as a finite decimal number, returning null if it is invalid.

    Accepts a sign, decimal point and exponent, plus surrounding whitespace if `padded` is true. A plain cast would
    also accept '1d', '0x1p3', 'NaN' and 'inf'.
    """
    text = as_column(text)
    pattern = (
        rf"(?U)\A\s*+{_DECIMAL_PATTERN}\s*+\z" if padded else rf"\A{_DECIMAL_PATTERN}\z"
    )
    # The modulo converts an overflow to infinity into NaN, and adding 0.0 normalises -0.0 to 0.0.
    number = F.regexp_extract(text, pattern, 1).try_cast("double") % math.inf + 0.0
    return F.when(text.rlike(r"\A[0-9]{1,9}\z"), text.try_cast("int")).otherwise(
        F.nanvl(number, F.lit(None))
    )


def number_to_label(number: Column) -> Column:
    """Format a number as a category label, omitting the decimal point for integer values of any numeric type."""
    int_value = number.try_cast("bigint")
    return F.when(int_value == number, int_value.cast("string")).otherwise(
        number.cast("string")
    )


def has_mojibake(text: Column) -> Column:
    """Check whether the text shows signs of double encoding."""
    return text.rlike("|".join(MOJIBAKE_MARKERS))


def has_canary(text: Column) -> Column:
    """Check whether the text contains a correctly accented place name."""
    return text.rlike("|".join(CANARY_WORDS))
